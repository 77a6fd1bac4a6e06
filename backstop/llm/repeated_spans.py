"""Removal of byte spans that an earlier document already has.

A byte goes when it lies in a run of ``SPAN_BYTES`` bytes that also starts in a
document of smaller id.  Runs are compared by prefix polynomial hashes.

Whole copies of an earlier document are set aside first.  The other documents
are cut by ranges of their id into parts of bounded size, and the parts agree on
what they share in two exchanges:

1. Every run holds a seed, the substring of ``SEED_BYTES`` bytes with the least
   hash, so equal runs have equal seeds.  Each part posts its distinct seeds,
   about one per 16 bytes, and learns which ones other parts have too.
2. Only runs around shared seeds can repeat.  Each part posts the distinct
   hashes of those and learns which ones an earlier part has.

Posts are sorted hashes of distinct values, so a passage that stands in very
many documents costs one value per part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backstop.llm.staging import open_store, stage, utf8
from backstop.llm.text_hashes import PrefixHash, blocks
from backstop.session import new_run_dir

SPAN_BYTES = 50
SEED_BYTES = 20
PART_BYTES = 12 << 20


def packed(values: np.ndarray) -> bytes:
    """Sorted hashes byte plane by byte plane, so that what neighbours share compresses away."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], 8 * n, "zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, n).T).view(np.uint64).reshape(n)


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The least value of every window of ``width`` values."""
    n, size = len(x) - width + 1, 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:n], x[width - size : width - size + n])


def bucket_edges(n_buckets: int, seeds: bool) -> np.ndarray:
    """The hashes at which buckets of about equal content begin, but for the first.

    Hashes of runs are spread evenly.  Seeds are the least of several hashes, so
    small values are more frequent: a value stays if all others of some window
    around it are greater.
    """
    x = np.linspace(0, 1, 1 << 16)
    others = SPAN_BYTES - SEED_BYTES if seeds else 0
    share = np.cumsum((1 - x) ** others * (1 + others * x))
    return (np.interp(np.arange(1, n_buckets) / n_buckets, share / share[-1], x) * 2.0**64).astype(np.uint64)


def _side_table(folder: str, part: int, columns: list[str]) -> pa.Table | None:
    """What was written for ``part`` in a folder with one subfolder per part."""
    system, path = open_store(f"{folder}/part={part}")
    if system.get_file_info(path).type == fs.FileType.NotFound:
        return None
    return ds.dataset(path, filesystem=system, format="parquet").to_table(columns=columns)


class Part:
    """The documents of one part in order of their id."""

    def __init__(self, folder: str, part: int):
        table = _side_table(folder, part, ["id", "text"])
        self.ids = table.column("id")
        keys = self.ids.to_pylist()
        self.texts = utf8(table.combine_chunks().to_batches()[0], "text") if len(table) else []
        # A whole copy of an earlier document has nothing of its own to compare.
        copies = _side_table(f"{folder}-copies", part, ["id"])
        copied = set(copies.column("id").to_pylist()) if copies else set()
        self.copy = [k in copied for k in keys]
        self.own = [b"" if c else t for c, t in zip(self.copy, self.texts)]
        # Documents of equal id are one as far as "earlier" goes.
        self.rank = np.cumsum([0, *(a != b for a, b in zip(keys, keys[1:]))]) if keys else np.zeros(0, int)

    def runs(self) -> Iterator[tuple[PrefixHash, np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
        """By block: prefix hashes; per stretch of starts with one seed the
        seed, first start, number of starts and document; the first document."""
        at = 0
        for data, bounds in blocks(self.own):
            if len(data) >= SPAN_BYTES:
                hashes = PrefixHash(data)
                seeds = _least(hashes.windows(SEED_BYTES), SPAN_BYTES - SEED_BYTES + 1)
                breaks = np.concatenate([[True], seeds[1:] != seeds[:-1]])
                breaks[bounds[:-1][bounds[:-1] < len(seeds)]] = True
                first = np.flatnonzero(breaks)
                doc = np.searchsorted(bounds, first, "right") - 1
                # A run must end before the line break that closes its document.
                until = np.minimum(np.concatenate([first[1:], [len(seeds)]]), bounds[doc + 1] - SPAN_BYTES)
                real = until > first
                first, doc = first[real], doc[real]
                yield hashes, seeds[first], first, until[real] - first, doc, at
            at += len(bounds) - 1

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct seeds in order, and which of them several documents here have."""
        found = [(seed, self.rank[doc + at]) for _, seed, _, _, doc, at in self.runs()]
        if not found:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        seed, rank = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(seed, kind="stable")
        seed, rank = seed[order], rank[order]
        first = np.flatnonzero(np.concatenate([[True], seed[1:] != seed[:-1]]))
        return seed[first], np.minimum.reduceat(rank, first) < np.maximum.reduceat(rank, first)

    def candidates(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, document and start of every run whose seed is one of ``shared``."""
        found = [(np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int))]
        sizes = np.cumsum([0, *(len(t) + 1 for t in self.own)])
        for hashes, seed, first, count, doc, at in self.runs():
            near = np.searchsorted(shared, seed)
            hit = (shared[np.minimum(near, len(shared) - 1)] == seed) if len(shared) else np.zeros(len(seed), bool)
            first, count, doc = first[hit], count[hit], doc[hit] + at
            start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            doc = np.repeat(doc, count)
            found.append((hashes.ranges(start, start + SPAN_BYTES), doc, start - (sizes[doc] - sizes[at])))
        return tuple(np.concatenate(x) for x in zip(*found))


def _exchange(parts: DataFrame, folder: str, n_parts: int, post: Callable[[Part, int], np.ndarray], seeds: bool, name: str) -> str:
    """Each part posts distinct sorted hashes; returns the folder with one bit
    for each: whether another part posted it too (for runs, one before it)."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = bucket_edges(n_parts, seeds)
        for part in (p for b in batches for p in b.column(0).to_pylist()):
            values = post(Part(folder, part), part)
            group, first = np.unique(np.searchsorted(edges, values, "right"), return_index=True)
            for g, a, b in zip(group.tolist(), first, [*first[1:], len(values)]):
                yield pa.RecordBatch.from_pydict({"bucket": [g], "part": [part], "values": [packed(values[a:b])]})

    def agree(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        posts = [unpacked(v) for v in table.column("values").to_pylist()]
        values = np.concatenate(posts)
        order = np.argsort(values, kind="stable")
        same = values[order][1:] == values[order][:-1]
        flags = np.zeros(len(values), bool)
        flags[order[1:][same]] = True
        if seeds:
            flags[order[:-1][same]] = True
        bits = [np.packbits(f).tobytes() for f in np.split(flags, np.cumsum([len(p) for p in posts])[:-1])]
        return pa.table({"part": table.column("part"), "bucket": table.column("bucket"), "bits": pa.array(bits, pa.binary()),
                         "n": pa.array([len(p) for p in posts], pa.int64())})

    posted = parts.mapInArrow(send, "bucket long, part long, values binary")
    answers = posted.groupBy("bucket").applyInArrow(agree, "part long, bucket long, bits binary, n long")
    out = new_run_dir(parts.sparkSession, name)
    answers.repartition(n_parts, "part").write.partitionBy("part").parquet(out)
    return out


def _answer(folder: str, part: int, n: int) -> np.ndarray:
    """The bits for the ``n`` hashes that ``part`` posted, in their order."""
    if not n:
        return np.zeros(0, bool)
    table = _side_table(folder, part, ["bucket", "bits", "n"]).sort_by("bucket")
    return np.concatenate([
        np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)
        for bits, size in zip(table.column("bits").to_pylist(), table.column("n").to_pylist())
    ])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False,
                   part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per input row: ``id_col, n_bytes, spans, kept_sha256, kept``.

    ``spans`` are the removed ``(start, end)`` byte ranges of the UTF-8 text,
    as long as they can be; ``kept`` is what remains (only ``with_text``, else
    null) and ``kept_sha256`` its digest in lower-case hex.  Null texts are
    empty.  Rows without an id come first; rows of equal id count as one
    document and take nothing from each other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    n_parts = 1 + size // part_bytes
    folder = new_run_dir(spark, "spans-parts")
    ordered = rows.repartitionByRange(n_parts, "id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
    ordered.write.option("compression", "zstd").partitionBy("part").parquet(folder)
    written = spark.read.schema(T.StructType([*rows.schema, T.StructField("part", T.LongType())])).parquet(folder)
    digests = stage(written.select("part", "id", F.unhex(F.sha2("text", 256)).alias("digest")), "spans-digests")
    first = digests.groupBy("digest").agg(F.min(F.struct("id")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = digests.join(stage(first, "spans-first"), "digest").where(F.struct("id") > F.col("first"))
    copies.select("id", "part").repartition(n_parts, "part").write.partitionBy("part").parquet(f"{folder}-copies")
    found = [r.part for r in written.select("part").distinct().collect()]
    parts = spark.createDataFrame([(p,) for p in sorted(found)], "part long").repartition(max(1, len(found)), "part")

    def post_seeds(part: Part, _: int) -> np.ndarray:
        # 48 bits do: a seed taken for shared by mistake only adds runs to compare.
        return part.seeds()[0] & ~np.uint64(0xFFFF)

    shared_seeds = _exchange(parts, folder, n_parts, post_seeds, True, "spans-seeds")

    def runs(part: Part, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seeds, several = part.seeds()
        return part.candidates(seeds[several | _answer(shared_seeds, number, len(seeds))])

    def post_runs(part: Part, number: int) -> np.ndarray:
        return np.unique(runs(part, number)[0])

    earlier_runs = _exchange(parts, folder, n_parts, post_runs, False, "spans-runs")
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))), T.StructField("kept_sha256", T.StringType()),
        T.StructField("kept", T.BinaryType()),
    ])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (p for b in batches for p in b.column(0).to_pylist()):
            part = Part(folder, number)
            value, doc, start = runs(part, number)
            distinct, at = np.unique(value, return_inverse=True)
            first = np.full(len(distinct), len(part.texts))
            np.minimum.at(first, at, part.rank[doc])
            gone = _answer(earlier_runs, number, len(distinct))[at] | (first[at] < part.rank[doc])
            doc, start = doc[gone], start[gone]
            bounds = np.searchsorted(doc, np.arange(len(part.texts) + 1))
            spans, digests, kept = [], [], []
            for i, text in enumerate(part.texts):
                own = start[bounds[i] : bounds[i + 1]]
                cut = np.flatnonzero(np.diff(own) > SPAN_BYTES) + 1
                spans.append([[int(x[0]), int(x[-1]) + SPAN_BYTES] for x in np.split(own, cut)] if len(own) else [])
                if part.copy[i] and len(text) >= SPAN_BYTES:
                    spans[-1] = [[0, len(text)]]
                edges = [0, *(e for span in spans[-1] for e in span), len(text)]
                rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                digests.append(hashlib.sha256(rest).hexdigest())
                kept.append(rest if with_text else None)
            for at in range(0, len(spans), 4096):
                take = slice(at, at + 4096)
                yield pa.RecordBatch.from_arrays([
                    part.ids.slice(at, 4096).combine_chunks(), pa.array([len(t) for t in part.texts[take]], pa.int64()),
                    pa.array(spans[take], pa.list_(pa.list_(pa.int64()))), pa.array(digests[take]), pa.array(kept[take], pa.binary()),
                ], names=schema.names)

    return parts.mapInArrow(remove, schema)
