"""Exact duplicates by progressive refinement.

Texts are equal when identical after each run of white space is replaced by
one space.  Rows are told apart by ever more expensive marks: the length of
the normalised text, then the hash of its first characters, and only rows
still sharing both with another row have their full content hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backstop.llm.staging import stage, without

WHITE_SPACE = r"[\x20\x09-\x0D]+"
HEAD_CHARS = 128
# Longest list of suspect marks shipped to every executor; a longer list is
# joined by a shuffle instead.
BROADCAST_MARKS = 1_000_000


def normalised(text: str | Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(col, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     broadcast_marks: int = BROADCAST_MARKS, with_digest: bool = False) -> DataFrame:
    """One row per input row: ``id_col, keep_id, group_size, kept``.

    ``keep_id`` is the smallest id among rows with an equal text and
    ``group_size`` their number.  Null texts equal empty ones.  A row with a
    null id is kept only in a group that has no other id; rows repeated with
    the same id count each and are all ``kept`` if that id is.
    ``with_digest`` adds ``text_sha256``, the digest of the row's normalised
    text, which then is taken of every row.  Other columns of ``docs`` are ignored.
    """
    text = normalised(F.col(text_col))
    digest = F.unhex(F.sha2("t", 256)).alias("digest")
    carried = ["digest"] if with_digest else []
    marked = docs.select(F.col(id_col).alias("id"), text.alias("t")).select(
        "id", F.length("t").alias("len"), F.xxhash64(F.substring("t", 1, HEAD_CHARS)).alias("head"), *([digest] if with_digest else [])
    )
    marks = stage(marked, "exact-marks")
    same_length = marks.groupBy("len", "head").agg(F.count(F.lit(1)).alias("n"))
    suspects = stage(same_length.where("n > 1").select("len", "head"), "exact-suspects")

    full = marks if with_digest else docs.select(F.col(id_col).alias("id"), text.alias("t")).withColumns(
        {"len": F.length("t"), "head": F.xxhash64(F.substring("t", 1, HEAD_CHARS))}
    )
    few = suspects.count() <= broadcast_marks
    full = full.join(F.broadcast(suspects) if few else suspects, ["len", "head"], "left_semi")
    hashed = stage(full.select("id", "digest" if with_digest else digest), "exact-digests")

    groups = hashed.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stage(groups.where("group_size > 1"), "exact-groups")
    resolved = hashed.join(groups, "digest", "left").select(
        "id",
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), *carried,
    )
    alone = marks.join(F.broadcast(suspects) if few else suspects, ["len", "head"], "left_anti").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), *carried
    )
    return alone.unionByName(resolved).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *(F.lower(F.hex(c)).alias("text_sha256") for c in carried),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text an earlier id already has; columns unchanged.

    Rows with a null id cannot be told apart and all stay.
    """
    return without(docs, exact_duplicates(docs, id_col, text_col).where(~F.col("kept")), id_col)
