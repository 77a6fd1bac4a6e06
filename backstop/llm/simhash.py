"""SimHash fingerprints and an exact join of those that differ in few bits.

Fingerprints are put into tiles by their population counts, taken for each
quarter of their bits.  Every bit in which two fingerprints differ moves one
count by one, so tiles whose counts are further apart than the radius cannot
hold a pair and never meet.  The others are compared whole, all fingerprints of
one with all of the other, by exclusive-or and bit counts on arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from backstop.llm.staging import column, stage, utf8
from backstop.operators.graph import connected_components

SEED = 42
PARTS = 4
# A tile holds 0 to 16 set bits in each part, so there are at most 17 ** 4 of them.
PART_BITS = 64 // PARTS
# About the number of fingerprints of a tile that are compared at once.
TILE = 4096
_HASHED = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """Bit k is set if it is set in over half of the hashes of the text's runs
    of ``words`` words, repeats included; 0 for a text without words."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    runs = list(zip(starts[:n].tolist(), ends[min(words, len(found)) - 1 :].tolist()))
    counts = np.zeros(64, np.int64)
    for at in range(0, n, _HASHED):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in runs[at : at + _HASHED]], np.uint64)
        counts += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint`` for every row, the 64 bits as a signed number."""
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, words) for t in utf8(batch, "text")]
            yield pa.RecordBatch.from_arrays([column(batch, "id"), pa.array(prints, pa.int64())], names=schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(measure, schema)


def _tile(bits: Column) -> Column:
    """The set bits of each part, in 5 binary digits each."""
    counts = [F.bit_count(F.shiftright(bits, PART_BITS * k).bitwiseAND((1 << PART_BITS) - 1)) * (1 << 5 * k) for k in range(PARTS)]
    return sum(counts[1:], counts[0]).cast("int")


def _near_tiles(radius: int) -> list[int]:
    """What to add to a tile's number to get itself and those above it within ``radius``."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, s)) <= radius]
    return sorted(n for n in (sum(x << 5 * k for k, x in enumerate(s)) for s in steps) if n >= 0)


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Pairs ``(x, y)`` of ``a`` and ``b`` that tie together all whose bits
    differ in 1 to ``radius`` places; pairs that others tie already are left out."""
    top: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := top.setdefault(x, x)) != x:
            top[x] = top[up]
            x = up
        return x

    rows = max(1, (1 << 20) // max(1, len(b)))
    for at in range(0, len(a), rows):
        differing = np.bitwise_count((a[at : at + rows, None] ^ b[None, :]).view(np.uint64))
        i, j = np.nonzero((differing <= radius) & (differing > 0))
        for x, y in zip(a[at + i].tolist(), b[j].tolist()):
            u, v = find(x), find(y)
            if u != v:
                top[u] = v
                yield x, y


def close_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """``src, dst``: pairs that tie together all distinct values of
    ``fingerprint`` that differ in at most ``radius`` bits."""
    tiled = prints.select("fingerprint", _tile(F.col("fingerprint")).alias("tile"))
    blocks = stage(tiled.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("blocks")), "simhash-tiles")
    parted = tiled.join(F.broadcast(blocks), "tile").withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int"))
    tiles = stage(parted.groupBy("tile", "block").agg(F.collect_list("fingerprint").alias("prints")), "simhash-blocks")

    near = tiles.withColumn("above", F.explode(F.array(*map(F.lit, _near_tiles(radius))))).select(
        (F.col("tile") + F.col("above")).alias("tile"), "above", F.col("block").alias("from_block"), F.col("prints").alias("others")
    )
    near = near.join(F.broadcast(blocks), "tile").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = near.where("above > 0 or block >= from_block").join(tiles, ["tile", "block"]).select("others", "prints")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in batch.columns]
            found = []
            for k in range(batch.num_rows):
                found += close_pairs(*(values[at[k] : at[k + 1]] for at, values in sides), radius)
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], names=["src", "dst"])

    return met.mapInArrow(compare, "src long, dst long")


def simhash_duplicates(docs: DataFrame, words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col, fingerprint, component_id``.

    ``component_id`` is the smallest id reachable by links between fingerprints
    that differ in at most ``radius`` bits, the row's own included.  Texts
    without words, null ones too, have the fingerprint 0, which links like any
    other.  A null id is never the smallest unless its component has no other;
    rows repeated with one id are kept.  Other columns are ignored.
    """
    found = stage(fingerprints(docs, words, id_col, text_col), "simhash-prints")
    distinct = stage(found.groupBy("fingerprint").agg(F.min("id").alias("first")), "simhash-distinct")
    links = stage(close_fingerprints(distinct, radius), "simhash-links")
    labels = connected_components(distinct.select(F.col("fingerprint").alias("node")), links)
    labelled = stage(distinct.join(labels, F.col("fingerprint") == F.col("node")).select("fingerprint", "first", "label"), "simhash-labels")
    components = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    by_print = labelled.join(components, "label").select("fingerprint", "component_id")
    return found.join(by_print, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
