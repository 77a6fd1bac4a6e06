"""Where the two report paths disagree, and how the guarantor texts read."""

import math

from backstop import jobs
from backstop.operators import analytics
from backstop.schemas import MEASURES, REPORT


def test_diff_gives_pairs_of_one_side_and_changed_measures(spark):
    row = lambda name, country, *sums: (name, country, "2025-02-25", *sums, *[0.0] * (len(MEASURES) - len(sums)))
    left = spark.createDataFrame([row("same", "ES", 1.0), row("near", "ES", 1.0), row("far", "ES", 1.0), row("left", "ES", 2.0), row(None, "ES", 3.0)], REPORT)
    right = spark.createDataFrame(
        [row("same", "ES", 1.0), row("near", "ES", 1.0 + 1e-12), row("far", "ES", 1.0 + 1e-6), row("left", "US", 2.0), row(None, "ES", 3.0)], REPORT
    )
    found = {(r.guarantor_name, r.country): (r.only_in, r.df_class_a_sum, r.sql_class_a_sum) for r in analytics.report_paths_diff(left, right).collect()}
    assert found == {("far", "ES"): (None, 1.0, 1.0 + 1e-6), ("left", "ES"): ("df", 2.0, None), ("left", "US"): ("sql", None, 2.0)}


def test_diff_of_the_ledgers_reports(spark, small_dir):
    sides = [{(r.guarantor_name, r.country): r for r in job(spark, small_dir).collect()} for job in (jobs.guarantee_report, jobs.guarantee_report_sql_rules)]
    expected = {
        k for k in sides[0].keys() | sides[1].keys()
        if not all(k in s for s in sides) or any(not math.isclose(sides[0][k][m], sides[1][k][m], rel_tol=1e-9) for m in MEASURES)
    }
    rows = jobs.report_paths_diff(spark, small_dir).collect()
    assert {(r.guarantor_name, r.country) for r in rows} == expected and len(rows) == len(expected) > 0
