"""Approximate and sampled jobs checked against exact brute-force answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from backstop import jobs
from backstop.operators import approx, selection
from backstop.sources.tables import Sources


@pytest.fixture(scope="module")
def allocations(spark, data_root):
    return jobs._stages(spark, os.path.join(data_root, "sf0.01"), "2025-02-25").allocations.cache()


def test_distinct_guarantors_within_bounds(spark, allocations):
    got = {r.country: r for r in approx.approx_distinct_guarantors(allocations).collect()}
    exact = allocations.groupBy("country").agg(F.countDistinct("guarantor_name").alias("n"), F.count("*").alias("rows"))
    for r in exact.collect():
        est = got[r.country].approx_guarantors
        assert got[r.country].exact_rows == r.rows
        if r.n < 100:
            assert est == r.n
        else:
            assert abs(est - r.n) <= 0.05 * r.n


def test_quantiles_rank_error(spark, allocations):
    got = {r.txn_class: r for r in approx.approx_allocation_quantiles(allocations).collect()}
    pdf = allocations.where(F.col("amount").isNotNull()).select(F.lower("txn_type").alias("c"), "amount").toPandas()
    for cls, grp in pdf.groupby("c", dropna=False):
        values = sorted(grp["amount"])
        n = len(values)
        row = got[None if isinstance(cls, float) and math.isnan(cls) else cls]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1


def test_top_receivers_bounds(spark, data_root):
    ledger = Sources(spark, os.path.join(data_root, "sf0.01")).ledger
    got = {r.receiver_name: r.approx_rows for r in approx.top_receivers(ledger, 20).collect()}
    exact = {r.receiver_name: r["count"] for r in ledger.where(F.col("receiver_name").isNotNull()).groupBy("receiver_name").count().collect()}
    n = sum(exact.values())
    assert len(got) <= 20
    for name, est in got.items():
        assert exact[name] <= est <= exact[name] + 0.001 * n
    for name, c in exact.items():
        if c > n / 20 + 0.001 * n:
            assert name in got


def test_top_receivers_with_more_accounts_than_counters(spark):
    n = 60_000
    name = F.when(F.col("id") % 5 == 0, "hub").when(F.col("id") % 17 == 0, "port").when(F.col("id") % 1000 == 1, F.lit(None)).otherwise(F.col("id").cast("string"))
    rows = spark.range(0, n, 1, 8).select(name.alias("receiver_name"))
    exact = {r.receiver_name: r["count"] for r in rows.groupBy("receiver_name").count().where("count > 100").collect()}
    found = approx.top_receivers(rows, 10, tracked=4096).collect()
    assert [r.receiver_name for r in found][:2] == ["hub", "port"] and len(found) <= 10
    assert all(exact.get(r.receiver_name, 1) <= r.approx_rows <= exact.get(r.receiver_name, 1) + 0.001 * n for r in found)
    assert approx.top_receivers(rows.where("receiver_name is null")).count() == 0


def test_sampled_counts_close_to_truth(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    p = 0.2
    got = jobs.sampled_class_counts(spark, src, fraction=p).collect()
    truth = {
        (r.country, r.txn_type): r["count"]
        for r in selection.open_transactions(Sources(spark, src).ledger, "2025-02-25").groupBy("country", "txn_type").count().collect()
    }
    for r in got:
        n = truth[(r.country, r.txn_type)]
        assert r.estimate == pytest.approx(r.sampled / p)
        assert abs(r.estimate - n) <= 5 * math.sqrt(n * (1 - p) / p) + 1e-9
    # Sampling is per transaction id and seeded: the same call gives the same sample.
    again = jobs.sampled_class_counts(spark, src, fraction=p).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))
