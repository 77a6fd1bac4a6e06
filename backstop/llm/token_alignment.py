"""Align the tokens of two tokenizers over the same texts.

Both tokenizers encode whole texts.  Their tokens cover the same bytes, so the
bytes at which tokens end say everything else: between two such bytes lies one
token of each vocabulary, which are linked, and where tokens of both end, a group
of tokens is complete.  This is worked out with arrays over a few hundred
thousand characters at a time, so a task needs the same memory however many
texts it reads.

The links between overlapping tokens, counted over all documents, tell which
tokens of one vocabulary stand for which of the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backstop.llm.packing import byte_names
from backstop.llm.staging import column, stage

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longest table of linked pairs shipped to every executor (16 bytes each); a
# longer one is joined by a shuffle.
BROADCAST_PAIRS = 4_000_000

# Bytes of text that a task aligns at once; a longer text is aligned alone.
TEXT_BYTES = 500_000
SUMS = ("n_links", "n_best", "count_sum")


def default_tokenizers() -> tuple[str, str]:
    """The byte-level and the piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _piece_bytes(piece: str) -> bytes:
    return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()


def _joined(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """``values`` put together, the first ``counts[0]`` of them, then the next ``counts[1]``, and so on."""
    ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, values), pa.scalar(b"", values.type))


class TokenAligner:
    """Two vocabularies, with the bytes of their tokens and how their ids are written."""

    def __init__(self, byte_level: str, pieces: bytes):
        names, model = byte_names(), json.loads(byte_level)
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(names[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.byte_level = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.piece_bytes = pa.array([_piece_bytes(self.pieces.id_to_piece(i)) for i in range(len(self.pieces))], pa.binary())
        self.piece_sizes = pc.binary_length(self.piece_bytes).to_numpy()
        self.byte_level_sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        self.byte_level_sizes[list(ranks.values())] = list(map(len, ranks))
        # Every id with each sign that may follow it in a list of groups.
        written = [f"{i}{sign}" for i in range(len(self.byte_level_sizes)) for sign in (",", "|")]
        self.first_piece = len(written)
        self.written = pa.array(written + [f"{i}{sign}" for i in range(len(self.pieces)) for sign in (",", ";", "")])

    def _encode(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of all texts in both vocabularies, and how many each text has; none for
        a text that is empty or that the pieces do not give back byte by byte."""
        texts = texts.fill_null("")
        plain = texts.to_pylist()
        ids = self.pieces.encode(plain, num_threads=1)
        counts = np.array(list(map(len, ids)), np.int64)
        b = np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())
        spaced = pc.binary_join_element_wise("", texts, " ").cast(pa.binary())
        whole = pc.equal(_joined(self.piece_bytes.take(pa.array(b)), counts), spaced).to_numpy(zero_copy_only=False)
        # Byte-level tokens always give every byte back.
        ids = [self.byte_level.encode_ordinary(" " + text) if kept else () for text, kept in zip(plain, whole)]
        a_counts = np.array(list(map(len, ids)), np.int64)
        a = np.fromiter(chain.from_iterable(ids), np.int64, a_counts.sum())
        return [a, b[np.repeat(whole, counts)]], [a_counts, counts * whole]

    def align(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, pa.Array]:
        """For each text its tokens in both vocabularies, its groups, the groups
        written out, and how often which ids are linked."""
        (a, b), (n_a, n_b) = self._encode(texts)
        ends = [np.cumsum(sizes[ids]) for sizes, ids in ((self.byte_level_sizes, a), (self.piece_sizes, b))]
        ending = np.zeros((2, ends[0][-1] + 1 if len(a) else 0), bool)
        for side, at in zip(ending, ends):
            side[at] = True
        ending = ending[:, ending.any(0)]
        # The token of each vocabulary that covers the bytes before each end.
        i, j = np.cumsum(ending, 1) - ending
        text_of = np.repeat(np.arange(len(texts)), n_a)
        found, times = np.unique((text_of[i] * len(self.byte_level_sizes) + a[i]) * len(self.piece_sizes) + b[j], return_counts=True)
        found, linked_b = np.divmod(found, len(self.piece_sizes))
        found, linked_a = np.divmod(found, len(self.byte_level_sizes))
        fields = [pa.array(linked_a, pa.int32()), pa.array(linked_b, pa.int32()), pa.array(times, pa.int64())]
        bounds = pa.array(np.searchsorted(found, np.arange(len(texts) + 1)), pa.int32())
        links = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, ["a", "b", "n"]))

        last_a, last_b = (side[ending.all(0)] for side in (i, j))
        size_a, size_b = (np.diff(last, prepend=-1) for last in (last_a, last_b))
        signs = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        signs[0][last_a] = signs[1][last_b] = 1
        signs[1][np.cumsum(n_b)[n_b > 0] - 1] = 2
        # Each group lists its tokens of the first vocabulary before those of the second.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)] = a * 2 + signs[0]
        order[np.arange(len(b)) + np.repeat(last_a + 1, size_b)] = self.first_piece + b * 3 + signs[1]
        groups = _joined(self.written.take(pa.array(order)), n_a + n_b)
        return n_a, n_b, np.bincount(text_of[last_a], minlength=len(texts)), groups, links


@lru_cache(1)
def _aligner(byte_level: str, pieces: bytes) -> TokenAligner:
    return TokenAligner(byte_level, pieces)


def _aligned_rows(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``id, n_a, n_b, n_groups, groups, links`` for ``id, text``; ``links``
    counts how often each token of one vocabulary overlaps one of the other."""
    with open(byte_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    schema = T.StructType([docs.schema["id"], *T._parse_datatype_string(
        "n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: long>>"
    ).fields])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value)
        for batch in batches:
            ids, texts = column(batch, "id"), column(batch, "text")
            read = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)) // TEXT_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(read)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                found = aligner.align(texts[start:end])
                yield pa.RecordBatch.from_arrays([ids[start:end], *map(pa.array, found)], names=schema.names)

    return docs.select("id", "text").mapInArrow(align, schema)


def linked_pairs(rows: DataFrame) -> DataFrame:
    """``a, b, count, best``: how often each pair of ids is linked in all
    documents, and whether no other token links more often with ``b``."""
    links = rows.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.sum("l.n").alias("count"))
    links = stage(links, "alignment-pairs")
    return links.join(links.groupBy("b").agg(F.max("count").alias("most")), "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def _scored_by_lookup(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``rows`` with sums over their links, looked up in a table that every task gets."""
    table = pairs.orderBy("a", "b").toArrow()
    a, b, count, best = (table.column(n).to_numpy() for n in ("a", "b", "count", "best"))
    known = rows.sparkSession.sparkContext.broadcast((a.astype(np.int64) << 32 | b, count, best))
    schema = T.StructType([*(f for f in rows.schema if f.name != "links"), *(T.StructField(n, T.LongType()) for n in SUMS)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, count, best = known.value
        for batch in batches:
            links = column(batch, "links")
            a, b, n = (links.values.field(k).to_numpy() for k in range(3))
            at = np.searchsorted(keys, a.astype(np.int64) << 32 | b)
            ends = links.offsets.to_numpy()
            sums = [np.concatenate([[0], np.cumsum(x)])[ends] for x in (n, n * best[at], n * count[at])]
            batch = batch.drop_columns("links")
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(np.diff(s), pa.int64()) for s in sums)], names=schema.names)

    return rows.mapInArrow(score, schema)


def _scored_by_join(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The same by a join, for pair tables of any size."""
    links = rows.select("row", F.explode("links").alias("l")).select("row", "l.a", "l.b", "l.n").join(pairs, ["a", "b"])
    values = dict(zip(SUMS, (F.col("n"), F.when(F.col("best"), F.col("n")).otherwise(0), F.col("n") * F.col("count"))))
    sums = links.groupBy("row").agg(*(F.sum(v).alias(name) for name, v in values.items()))
    return rows.drop("links").join(sums, "row", "left").fillna(0, list(SUMS))


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
                 digest: bool = False, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """One row per input row: ``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``a`` is the byte-level vocabulary, ``b`` the one of pieces.  ``groups``
    lists the ids between bytes where tokens of both end, as
    ``a1,a2|b1;a3|b2,b3``, or with ``digest`` the SHA-256 of that.  A link is a
    token of ``a`` and one of ``b`` that overlap; its count is how often their
    ids are linked in all documents.  ``n_best`` counts the links that no other
    id of ``a`` outdoes for their ``b``, and ``count_sum`` adds up all counts.

    A text that is null, empty or not written byte by byte by a vocabulary has
    no tokens: its numbers are 0 and ``groups`` is empty.  Repeated and null ids
    keep a row each; other columns are ignored.
    """
    found = _aligned_rows(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), byte_path, piece_path)
    if digest:
        found = found.withColumn("groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))
    found = stage(found.withColumn("row", F.monotonically_increasing_id()), "alignment-rows")
    pairs = stage(linked_pairs(found), "alignment-best")
    scored = (_scored_by_lookup if pairs.count() <= broadcast_pairs else _scored_by_join)(found, pairs)
    return scored.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", *SUMS, "groups")
