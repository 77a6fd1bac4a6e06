"""Plan shape: filters reach the scan, dimensions are broadcast only when
small, and the report runs without Python workers."""

import os

import pytest

from backstop import jobs
from backstop.operators.joins import fits_broadcast


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.fixture(scope="module")
def report_plan(spark, data_root):
    return formatted(jobs.guarantee_report(spark, os.path.join(data_root, "sf0.001")))


def test_ledger_filters_are_pushed_down(report_plan):
    assert "PushedFilters: [IsNotNull(status), IsNotNull(initiation_date), EqualTo(status,OPEN)" in report_plan
    assert "GreaterThanOrEqual(initiation_date,2025-01-01)" in report_plan


def test_dimensions_are_broadcast_when_small(report_plan):
    assert report_plan.count("BroadcastHashJoin") >= 2


def test_no_python_in_report(report_plan):
    assert "ArrowEvalPython" not in report_plan and "BatchEvalPython" not in report_plan


def test_large_dimension_is_not_broadcast(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    registry = spark.read.parquet(os.path.join(src, "receiver_registry.parquet"))
    assert fits_broadcast(registry, 10**6)
    assert not fits_broadcast(registry, 10)
    # With a tiny limit the registry check shuffles instead of broadcasting.
    from backstop.operators import enrich, selection
    from backstop.sources.tables import Sources

    s = Sources(spark, src)
    open_ = selection.open_transactions(s.ledger, "2025-02-25")
    joined = enrich.registered_receivers(open_, selection.current_registry(s.registry, "2025-02-25"), 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = formatted(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in text.split("LeftSemi")[0] or "SortMergeJoin" in text


def test_report_has_one_shuffle_per_aggregate(report_plan):
    # Dedup of open transactions, the registry snapshot, the rate snapshot and
    # the pivot, each with a partial aggregate before its shuffle.
    assert report_plan.count("Arguments: hashpartitioning(") == 4
    assert report_plan.count("Arguments: hashpartitioning(guarantor_name") == 1
    assert "partial_min" in report_plan and "partial_sum" in report_plan


def test_shuffle_partition_sizing():
    from backstop.session import shuffle_partitions_for

    assert shuffle_partitions_for(10) == 200
    assert shuffle_partitions_for(100 * 1024**4) == 819200


def test_snapshot_choice_prunes_a_partitioned_registry(spark, small_dir, scratch):
    from backstop.operators import selection
    from backstop.sources.tables import Sources, read_parquet_table
    from backstop.schemas import REGISTRY
    from tests.frames import compare

    flat = Sources(spark, small_dir).registry
    folder = os.path.join(scratch, "receiver_registry.parquet")
    flat.write.partitionBy("partition_date").parquet(folder)
    parted = read_parquet_table(spark, folder, REGISTRY)
    assert dict(parted.dtypes)["partition_date"] == "string"
    now = selection.current_registry(parted, "2025-02-25")
    text = formatted(now)
    filters = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert any("isnotnull(partition_date" in f and "Subquery subquery" in f for f in filters)
    assert compare(now.collect(), selection.current_registry(flat, "2025-02-25").collect()) is None


def test_large_dimension_join_salts_hot_keys(spark, data_root):
    from backstop.operators import enrich, joins, selection
    from backstop.sources.tables import Sources
    from tests.frames import compare

    s = Sources(spark, os.path.join(data_root, "sf0.01"))
    open_ = selection.open_transactions(s.ledger, "2025-02-25")
    reg = selection.current_registry(s.registry, "2025-02-25")
    hot = joins.hot_keys(open_, ["receiver_name", "country"], fraction=0.2)
    assert ("ACC-HUB-000001", "ES") in hot and len(hot) <= 64
    small = enrich.registered_receivers(open_, reg)
    large = enrich.registered_receivers(open_, reg, max_broadcast_rows=0)
    assert "_salt" in formatted(large)
    assert compare(small.collect(), large.collect()) is None
    rates = selection.current_rates(s.rates, "2025-02-25")
    assert compare(enrich.convert_currency(small, rates).collect(),
                   enrich.convert_currency(small, rates, max_broadcast_rows=0).collect()) is None


def test_report_without_broadcasts_is_unchanged(spark, data_root):
    from backstop.plans import report
    from backstop.sources.tables import Sources
    from tests.frames import compare

    s = Sources(spark, os.path.join(data_root, "sf0.01"))
    a = report.guarantee_report(s.ledger, s.registry, s.rates, "2025-02-25").collect()
    b = report.guarantee_report(s.ledger, s.registry, s.rates, "2025-02-25", max_broadcast_rows=0).collect()
    assert compare(a, b) is None
