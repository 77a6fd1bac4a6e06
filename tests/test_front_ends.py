"""Properties of the report on the given tables: the SQL statement and the
DataFrame front end agree under the SQL rules; repartitioning, exact
duplicates and snapshots dated after D change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from backstop import jobs
from backstop.config import SQL_RULES
from backstop.plans import report
from backstop.sources.tables import Sources
from tests.frames import compare

D = "2025-02-25"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sql_statement_equals_dataframe_preset(spark, data_root, folder):
    s = Sources(spark, os.path.join(data_root, folder))
    by_sql = report.guarantee_report_sql(spark, s.ledger, s.registry, s.rates, D).collect()
    by_df = report.guarantee_report(s.ledger, s.registry, s.rates, D, SQL_RULES).collect()
    assert len(by_sql) > 0
    assert compare(by_sql, by_df) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lenient_totals_match_sql_rules_without_cutoff(spark, data_root, folder):
    s = Sources(spark, os.path.join(data_root, folder))
    totals = jobs.pivot_totals(spark, os.path.join(data_root, folder)).collect()
    rules = SQL_RULES.with_(partition_cutoff=False)
    assert compare(totals, report.guarantee_report(s.ledger, s.registry, s.rates, D, rules).collect()) is None


def test_repartitioning_duplicates_and_future_snapshots_change_nothing(spark, small_dir):
    s = Sources(spark, small_dir)
    base = report.guarantee_report(s.ledger, s.registry, s.rates, D).collect()
    shuffled = s.ledger.repartition(13, "receiver_name")
    doubled = shuffled.unionByName(s.ledger.where(F.col("amount") > 1000))
    future_registry = s.registry.unionByName(
        s.registry.where(F.col("partition_date") == "2024-01-01").withColumn("partition_date", F.lit("2025-03-01"))
    )
    future_rates = s.rates.unionByName(
        s.rates.where(F.col("partition_date") == "2025-02-25").withColumn("partition_date", F.lit("2025-02-26"))
        .withColumn("rate", F.col("rate") * 2)
    )
    again = report.guarantee_report(doubled, future_registry.repartition(3), future_rates, D).collect()
    assert compare(base, again) is None


def test_late_loads_are_what_sql_rules_drop(spark, small_dir):
    late = {r.transaction_id for r in jobs.late_loads_effect(spark, small_dir).collect()}
    open_ = jobs.open_transactions(spark, small_dir)
    kept = {r.transaction_id for r in open_.where(F.col("partition_date") <= D).collect()}
    assert late.isdisjoint(kept)
    assert late | kept == {r.transaction_id for r in open_.collect()}
