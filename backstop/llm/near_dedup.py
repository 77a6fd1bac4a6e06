"""Exact Jaccard join of documents on word shingles, with a token-group matrix.

Finding groups.  Two linked sets share most of their shingles, so also several
of the least ones in hash order: each set posts a prefix of its order, and how
many of those a partner must share is known.  Posted shingles that no other set
has are dropped; of the others, all but the needed number less one can be missed,
so each set keeps its rarest.  Two sets with a kept shingle in common are tied,
unless their sizes or the parities of their shingles show that they differ in
too many; tied sets form a group.  No link is lost, and what unlike documents
have in common by chance ties none of them, however many documents there are.

Joining within groups.  The sets of a group are put in an order in which similar
ones stand together, and taken in parts of ``PART_SETS``.  Each part's token
union bounds what a set can share with any of its members; only sets for which
that reaches the threshold open the part, and are compared with all of it by one
product of token matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backstop.llm.staging import BROADCAST_IDS, column, stage, utf8, without
from backstop.llm.text_hashes import LOWER, PrefixHash, blocks, mix, word_ranges
from backstop.operators.graph import connected_components

# Sets compared in one task; a larger group is worked in blocks of this size.
BLOCK_SETS = 2000
# Sets whose token union is kept together.
PART_SETS = 64
_COMPARED = 256
# A set's parities take at most this many words of 64 bits.
PARITY_WORDS = 8
# Sets with one shingle in common that are compared in pairs; more are all tied.
PAIRED_SETS = 1000

_ODD = [np.uint64(x) for x in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63, 0xFF51AFD7ED558CCD)]


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words (A-Z in
    lower case); a shorter text is one shingle, a blank one has none."""
    for data, bounds in blocks(texts):
        starts, ends = word_ranges(data)
        token = PrefixHash(LOWER[data]).ranges(starts, ends)
        runs = np.zeros(max(0, len(token) - words + 1), np.uint64)
        for k in range(words):
            runs += token[k : k + len(runs)] * _ODD[k % len(_ODD)] ** np.uint64(1 + k // len(_ODD))
        runs = mix(runs)
        first = np.searchsorted(starts, bounds)
        for a, b in zip(first, first[1:]):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            elif b > a:
                yield mix(np.array([b - a], np.uint64) + (token[a:b] * np.array(_ODD * words)[: b - a]).sum(dtype=np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def posted(n: int, percent: int) -> int:
    """How many of its least shingles a set of ``n`` posts.

    A partner misses at most ``n - shared`` of them, so each one beyond that
    number is one more that both have.
    """
    shared = -(-percent * n // 100)
    return min(n, n - shared + _votes(n, percent))


def _votes(n: int, percent: int) -> int:
    return 1 + (100 - percent) * n // 100


def least_common(n: int, percent: int) -> int:
    """How many posted shingles a set of ``n`` has in common with any partner,
    at least: the smallest partner has as many shingles as both must share."""
    shared = -(-percent * n // 100)
    return min(shared, _votes(shared, percent))


def most_missed(n: int, percent: int) -> int:
    """How many shingles only one of two linked sets has, at most, if the smaller one has ``n``."""
    return (100 - percent) * n // percent


def parities(shingles: np.ndarray, percent: int) -> np.ndarray:
    """For each of a number of buckets a bit: whether an odd number of shingles falls into it.

    Every shingle that only one of two sets has changes one bit.  There are
    several times as many bits as linked sets can differ by, up to a limit.
    """
    words = 1
    while 64 * words < 4 * most_missed(len(shingles), percent) and words < PARITY_WORDS:
        words *= 2
    odd = np.bincount((mix(shingles + _ODD[4]) % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def folded(parity: np.ndarray, lengths: np.ndarray) -> dict[int, np.ndarray]:
    """Parities of ``lengths`` words each, end to end, as a matrix for each number
    of words; sets that have fewer words are left out of it (zeros)."""
    starts = np.cumsum(lengths) - lengths
    levels, words, above = {}, PARITY_WORDS, None
    while words:
        levels[words] = np.zeros((len(lengths), words), np.uint64)
        if above is not None:
            # Halves combined are the parities for half the number of buckets.
            levels[words] ^= above[:, :words] ^ above[:, words:]
        own = np.flatnonzero(lengths == words)
        levels[words][own] = parity[starts[own, None] + np.arange(words)]
        above, words = levels[words], words // 2
    return levels


def likely_pairs(key: np.ndarray, size: np.ndarray, parity: np.ndarray, lengths: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of rows that have the same key and may link by their sizes and
    parities.  Rows come by key; pairs that others tie together are left out."""
    levels = folded(parity, lengths)
    top, i, found = np.arange(len(key)), np.arange(len(key)), [np.zeros((2, 0), np.int64)]
    for shift in range(1, len(key)):
        i = i[: np.searchsorted(i, len(key) - shift)]
        i = i[key[i] == key[i + shift]]
        if not len(i):
            break
        a = i[top[i] != top[i + shift]]
        small, large = np.minimum(size[a], size[a + shift]), np.maximum(size[a], size[a + shift])
        a, small = (x[100 * small >= percent * large] for x in (a, small))
        allowed, common = most_missed(small, percent), np.minimum(lengths[a], lengths[a + shift])
        fits = np.zeros(len(a), bool)
        for words, odd in levels.items():
            at = common == words
            fits[at] = np.bitwise_count(odd[a[at]] ^ odd[a[at] + shift]).sum(axis=1, dtype=np.int64) <= allowed[at]
        a = a[fits]
        found.append(np.stack([a, a + shift]))
        top[a + shift] = top[a]
    return tuple(np.concatenate(found, axis=1))


def joined_sets(sets: list[np.ndarray], percent: int, labels: list[int] | None = None) -> list[int]:
    """For each set the index of the first set of its component.

    ``labels`` names components known already: sets of equal label are joined.
    """
    top = np.arange(len(sets))

    def join(a: int, b: int) -> None:
        a, b = top[a], top[b]
        if a != b:
            top[top == max(a, b)] = min(a, b)

    known: dict[int, int] = {}
    for i, label in enumerate(labels or ()):
        join(i, known.setdefault(label, i))

    # Shingles that two sets have, as columns of a matrix with a row for each set.
    sizes = np.array([len(s) for s in sets])
    if len(sets) < 2:
        return top.tolist()
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    shared = (times > 1)[column]
    first = [int(c[k].min()) if (k := shared[a:b]).any() else len(times) for a, b in zip(ends, ends[1:]) for c in (column[a:b],)]
    order = np.argsort(first, kind="stable")
    columns = [column[ends[i] : ends[i + 1]][shared[ends[i] : ends[i + 1]]] for i in order]
    sizes = sizes[order]
    row = np.repeat(np.arange(len(sets)), [len(c) for c in columns])
    column = np.concatenate(columns)

    place = np.full(len(times), -1)
    for at in range(0, len(sets), PART_SETS):
        members = slice(at, min(at + PART_SETS, len(sets)))
        start = np.searchsorted(row, at)
        union = np.unique(column[start : np.searchsorted(row, members.stop)])
        place[union] = np.arange(len(union))
        held = place[column[start:]]
        inside = held >= 0
        rows, held = row[start:][inside], held[inside]
        place[union] = -1
        most = np.bincount(rows, minlength=len(sets))
        opening = np.flatnonzero((100 * most >= percent * sizes) & (most > 0))
        tokens = np.zeros((members.stop - at, len(union)), np.float32)
        own = rows < members.stop
        tokens[rows[own] - at, held[own]] = 1
        for k in range(0, len(opening), _COMPARED):
            queries = opening[k : k + _COMPARED]
            matrix = np.zeros((len(queries), len(union)), np.float32)
            those = slice(*np.searchsorted(rows, [queries[0], queries[-1] + 1]))
            which = np.searchsorted(queries, rows[those])
            asked = queries[which] == rows[those]
            matrix[which[asked], held[those][asked]] = 1
            both = (matrix @ tokens.T).astype(np.int64)
            i, j = np.nonzero((100 * both >= percent * (sizes[queries, None] + sizes[None, members] - both)) & (both > 0))
            # One link from a set to each component it meets is enough.
            a, b = order[queries[i]], order[j + at]
            _, once = np.unique(a * len(sets) + top[b], return_index=True)
            for x, y in zip(a[once].tolist(), b[once].tolist()):
                join(x, y)
    return top.tolist()


def _measured(docs: DataFrame, text_col: str, words: int, percent: int) -> DataFrame:
    """``id, digest, n_shingles, needed, node, keys, parity``: how many posted shingles a
    partner has in common at least, a number for the set, and, where the task meets
    the set for the first time, the shingles it posts and their parities."""
    schema = T.StructType([
        T.StructField("id", docs.schema["id"].dataType), T.StructField("digest", T.LongType()), T.StructField("n_shingles", T.LongType()),
        T.StructField("needed", T.LongType()), T.StructField("node", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType())),
        T.StructField("parity", T.ArrayType(T.LongType())),
    ])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, nodes, keys, odd = [], [], [], []
            for s in shingle_sets(utf8(batch, text_col), words):
                node = int(mix((mix(s + _ODD[3])).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None
                sizes.append(len(s))
                nodes.append(node)
                new = node is not None and node not in seen
                keys.append(s[: posted(len(s), percent)].view(np.int64) if new else None)
                odd.append(parities(s, percent) if new else None)
                seen.add(node)
            yield pa.RecordBatch.from_arrays(
                [column(batch, "id"), column(batch, "digest"), pa.array(sizes, pa.int64()),
                 pa.array([least_common(n, percent) for n in sizes], pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(odd, pa.list_(pa.int64()))],
                names=schema.names,
            )

    return docs.mapInArrow(measure, schema)


def _met_again(keys: DataFrame) -> DataFrame:
    """The distinct rows ``key, node`` whose key several nodes have.

    Rows are dealt by ranges of (key, node), so even a key of very many nodes
    spreads over tasks; the first and last row of a range are always kept, as
    their key may go on in the next one.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, node, again = np.zeros(0, np.int64), np.zeros(0, np.int64), True
        for batch in batches:
            key, node = (np.concatenate([x, batch.column(i).to_numpy()]) for i, x in enumerate((key, node)))
            if not len(key):
                continue
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])])
            key, node = key[new], node[new]
            same = key[1:] == key[:-1]
            keep = np.concatenate([[again], same])[:-1] | same
            yield pa.RecordBatch.from_arrays([pa.array(key[:-1][keep]), pa.array(node[:-1][keep])], names=["key", "node"])
            again = bool(same[-1]) if len(same) else again
            key, node = key[-1:], node[-1:]
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(node)], names=["key", "node"])

    return keys.repartitionByRange("key", "node").sortWithinPartitions("key", "node").mapInArrow(repeated, "key long, node long")


def _telling(keys: DataFrame, sets: DataFrame) -> DataFrame:
    """``key, node, n_shingles, parity``: of each node's posted shingles, the
    rarest ones, of which it shares at least one with every partner.  ``sets``
    says for each node how many it shares at least (``needed``)."""
    again = stage(_met_again(keys), "near-posted")
    counts = again.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    lists = again.join(counts, "key").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("common"))
    spare = F.size("common") - F.col("needed") + 1
    enough = lists.join(sets, "node").where(spare > 0)
    return enough.select(F.explode(F.slice("common", F.lit(1), spare.cast("int"))).alias("c"), "node", "n_shingles", "parity").select(
        "c.key", "node", "n_shingles", "parity"
    )


def _tied(keys: DataFrame, percent: int) -> DataFrame:
    """``src, dst``: nodes with a key in common that may link, tied directly or through others.

    Rows are dealt by ranges of (key, node), so even a key of very many nodes
    spreads over tasks.  Such a key, and one that may go on in the next range,
    ties all its nodes to the first one; what it has in several ranges is tied
    together by the first and last rows of the ranges.
    """
    names = ["key", "src", "dst"]

    def end(key: int, node: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([int(x)], pa.int64()) for x in (key, node, node)], names=names)

    def links(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
        apart = src != dst
        return pa.RecordBatch.from_arrays([pa.nulls(int(apart.sum()), pa.int64()), pa.array(src[apart]), pa.array(dst[apart])], names=names)

    def whole_runs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        key, node = (rows.column(c).to_numpy() for c in ("key", "node"))
        first = np.searchsorted(key, key)
        many = np.bincount(first, minlength=len(key))[first] > PAIRED_SETS
        yield links(node[many], node[first[many]])
        few = rows.filter(pa.array(~many))
        lengths = pc.list_value_length(few.column("parity")).to_numpy().astype(np.int64)
        a, b = likely_pairs(key[~many], few.column("n_shingles").to_numpy(), pc.list_flatten(few.column("parity")).to_numpy().view(np.uint64), lengths, percent)
        yield links(node[~many][b], node[~many][a])

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = None  # key and first node of a run whose nodes are all tied
        rows = None  # any other run that may go on
        for batch in batches:
            begun, table = rows is not None, pa.Table.from_batches([batch])
            rows = pa.concat_tables([rows, table]) if begun else table
            if not len(rows):
                rows = rows if begun else None
                continue
            key, node = (rows.column(c).to_numpy() for c in ("key", "node"))
            if not begun:
                hub = (key[0], node[0])
                yield end(*hub)
            at = 0
            if hub:
                at = int(np.searchsorted(key, hub[0], "right"))
                yield links(node[:at], np.full(at, hub[1]))
                hub = hub if at == len(key) else None
            last = max(at, int(np.searchsorted(key, key[-1])))
            if last > at:
                yield from whole_runs(rows.slice(at, last - at))
            if len(key) - last > PAIRED_SETS:
                hub = (key[last], node[last])
                yield links(node[last:], np.full(len(key) - last, hub[1]))
                last = len(key)
            rows = rows.slice(last)
        if rows is not None and len(rows):
            node = rows.column("node").to_numpy()
            hub = (rows.column("key")[0].as_py(), node[0])
            yield links(node, np.full(len(node), hub[1]))
        if hub:
            yield end(*hub)

    ordered = keys.repartitionByRange("key", "node").sortWithinPartitions("key", "node")
    found = stage(ordered.mapInArrow(tie, "key long, src long, dst long"), "near-ties")
    ends = found.where("key is not null")
    across = ends.join(ends.groupBy("key").agg(F.min("src").alias("hub")), "key").select("src", F.col("hub").alias("dst"))
    ties = found.where("key is null").select("src", "dst").unionByName(across).where("src != dst")
    # A node ties all its partners together, so it needs a link to one of them only.
    partners = stage(ties.groupBy("src").agg(F.array_sort(F.collect_set("dst")).alias("all")), "near-partners")
    between = partners.where("size(all) > 1").select(F.explode(F.slice("all", F.lit(2), F.size("all"))).alias("src"), F.col("all")[0].alias("dst"))
    return partners.select("src", F.col("all")[0].alias("dst")).unionByName(between.distinct())


def _join_groups(members: DataFrame, by: list[str], words: int, percent: int) -> DataFrame:
    """``node, root`` for members ``(*by, node, label, text)`` compared within each group.

    Comparing takes long for few bytes, so the groups are dealt to a set number
    of tasks, which adaptive execution leaves as they are.
    """

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        texts = [t or b"" for t in table.column("text").cast(pa.binary()).to_pylist()]
        roots = joined_sets(list(shingle_sets(texts, words)), percent, table.column("label").to_pylist())
        return pa.table({"node": pa.array(nodes, pa.int64()), "root": pa.array([nodes[r] for r in roots], pa.int64())})

    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(tasks, *by).groupBy(*by).applyInArrow(compare, "node long, root long")


def _large_groups(members: DataFrame, words: int, percent: int, block_sets: int) -> DataFrame:
    """Components within groups too large for one task: ``node, label``.

    Blocks of a group are joined by themselves, then the first sets of the
    unions found.  That ties a group of near copies into one large component;
    every set outside its group's largest component is then compared with all
    blocks, which finds whatever links are left.
    """
    blocks_of = F.ceil(F.col("group_sets") / block_sets).cast("long")
    members = members.withColumns({"blocks": blocks_of, "block": F.pmod(F.xxhash64("node"), blocks_of)})

    def labelled(edges: DataFrame) -> DataFrame:
        nodes = members.select("node")
        return stage(connected_components(nodes, edges.select(F.col("node").alias("src"), F.col("root").alias("dst"))), "near-labels")

    inner = stage(_join_groups(members.withColumn("label", F.col("node")), ["group", "block"], words, percent), "near-inner")
    heads = members.join(inner.select(F.col("root").alias("node")).distinct(), "node", "left_semi")
    heads = heads.withColumns({"label": F.col("node"), "block": F.floor(F.pmod(F.xxhash64(F.lit(1), "node"), "blocks"))})
    edges = inner.unionByName(stage(_join_groups(heads, ["group", "block"], words, percent), "near-heads"))
    labels = labelled(edges)

    known = members.join(labels, "node")
    sizes = known.groupBy("group", "label").agg(F.count(F.lit(1)).alias("n"))
    core = sizes.groupBy("group").agg(F.max_by("label", F.struct("n", "label")).alias("core"))
    outside = stage(known.join(core, "group").where("label != core").drop("core"), "near-outside")
    parts = outside.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block_sets).cast("long").alias("parts"))
    queries = outside.join(parts, "group").withColumn("part", F.pmod(F.xxhash64(F.lit(2), "node"), "parts"))
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    others = known.join(parts, "group").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    columns = ["group", "block", "part", "node", "label", "text"]
    rest = queries.select(columns).unionByName(others.select(columns)).dropDuplicates(["group", "block", "part", "node"])
    return labelled(edges.unionByName(stage(_join_groups(rest, ["group", "block", "part"], words, percent), "near-rest")))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                    block_sets: int = BLOCK_SETS) -> DataFrame:
    """One row per input row: ``id_col, n_shingles, component_id``.

    Two documents link when ``100 * shared >= percent * united`` over their
    distinct shingles of ``words`` words; ``component_id`` is the smallest id
    reachable by links, the document's own included.  Null, empty and blank
    texts have no shingles and link with nothing.  A null id is never the
    smallest unless its component has no other.  Rows repeated with one id are
    kept; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest"))
    measured = stage(_measured(texts, "text", words, percent), "near-measured")
    keys = measured.where("keys is not null").select(F.explode("keys").alias("key"), "node")
    needed = measured.where("keys is not null").select("node", "needed", "n_shingles", "parity").distinct()
    ties = stage(_tied(_telling(keys, needed), percent), "near-edges")
    sets = measured.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.min("digest").alias("digest"))
    tied = ties.select(F.col("src").alias("node")).unionByName(ties.select(F.col("dst").alias("node"))).distinct()
    groups = connected_components(tied, ties).withColumnRenamed("label", "group")
    group_sets = groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_sets"))
    picked = stage(groups.join(group_sets, "group").join(sets, "node").select("digest", "node", "group", "group_sets"), "near-groups")

    few = picked.count() <= BROADCAST_IDS
    members = texts.drop("id").join(F.broadcast(picked) if few else picked, "digest").dropDuplicates(["node"])
    small = members.where(F.col("group_sets") <= block_sets).withColumn("label", F.col("node"))
    labels = stage(_join_groups(small, ["group"], words, percent), "near-small").withColumnRenamed("root", "label")
    if not picked.where(F.col("group_sets") > block_sets).isEmpty():
        large = stage(members.where(F.col("group_sets") > block_sets), "near-large")
        labels = labels.unionByName(_large_groups(large, words, percent, block_sets))

    rooted = sets.join(labels, "node", "left").select("node", "id", F.coalesce("label", "node").alias("root"))
    first = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    component = stage(rooted.join(first, "root").select("node", "component_id"), "near-components")
    return measured.select("id", "n_shingles", "node").join(component, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the smallest id of each component of near duplicates; columns unchanged."""
    found = near_duplicates(docs, words, percent, id_col, text_col)
    return without(docs, found.where(F.col("component_id") != F.col(id_col)), id_col)
