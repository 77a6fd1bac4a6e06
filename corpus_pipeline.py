"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns what it keeps, with
the columns of ``documents``; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backstop.llm import decontamination, exact_dedup, near_dedup, packing, quality
from backstop.llm.staging import bound_batches, stage

GOOD_SCORE = 0.3


def drop_poor_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose quality score reaches ``GOOD_SCORE``."""
    bound_batches(spark)
    features = stage(quality.feature_table(docs), "quality-features")
    model = quality.fit_on(features, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return quality.keep_scored(docs, model, GOOD_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its 5-word shingles."""
    bound_batches(spark)
    return near_dedup.drop_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without any benchmark item in them."""
    return decontamination.drop_matches(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of the remaining documents in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
