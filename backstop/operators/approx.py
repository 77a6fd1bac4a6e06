"""Approximate and sampled aggregates with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_guarantors(allocations: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct guarantor names per country, with the exact row count.

    Uses mergeable HLL sketches (``hll_sketch_agg``): each executor builds a
    sketch per country and only sketches are shuffled.  In its coupon modes
    the sketch counts small cardinalities exactly; with ``lg_config_k = 14``
    the relative standard error for large ones is about 0.8%.  Names go in behind
    a fixed mark, as a sketch leaves out empty text.
    """
    return allocations.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "guarantor_name"), lg_config_k)).alias("approx_guarantors"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_allocation_quantiles(allocations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of allocation amounts per lower-cased
    class; each is an input value whose rank is within n/accuracy of the target."""
    a = allocations.where(F.col("amount").isNotNull()).withColumn("txn_class", F.lower("txn_type"))
    agg = a.groupBy("txn_class").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "txn_class", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def top_receivers(ledger: DataFrame, k: int = 20, tracked: int = 8192) -> DataFrame:
    """The k receiver accounts with the most ledger rows, from a sketch of fixed size.

    Every task keeps counters for at most ``tracked`` accounts and only those
    counters are merged, however many accounts there are. With N rows,
    ``approx_rows`` is never below the true count and at most
    ``3.5 * N / tracked`` above it; it is exact while all accounts fit.
    """
    named = ledger.where(F.col("receiver_name").isNotNull())
    sketch = named.agg(F.call_function("approx_top_k", F.col("receiver_name"), F.lit(tracked), F.lit(tracked)).alias("top"))
    found = sketch.select(F.inline("top")).select(F.col("item").alias("receiver_name"), F.col("count").alias("approx_rows"))
    return found.orderBy(F.col("approx_rows").desc(), F.col("receiver_name").asc()).limit(k)


def sampled_class_counts(open_candidates: DataFrame, dedup, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Estimated open-transaction counts per (country, txn_type) from a
    Bernoulli sample of transaction ids.

    ``open_candidates`` are the filtered ledger rows before deduplication and
    ``dedup`` the function that keeps one row per id.  Each id is kept with
    probability ``fraction`` from a seeded hash of the id, before the
    deduplication shuffle, so all loads of a sampled id stay together (the
    surviving row is exact) and only the sample is shuffled.  The estimate is
    sampled / fraction.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    u = F.xxhash64(F.lit(seed), "transaction_id").cast("double") / F.lit(18446744073709551616.0) + F.lit(0.5)
    sample = dedup(open_candidates.where(u < F.lit(fraction)))
    return sample.groupBy("country", "txn_type").agg(
        F.count(F.lit(1)).alias("sampled"),
        (F.count(F.lit(1)) / F.lit(float(fraction))).alias("estimate"),
    )
