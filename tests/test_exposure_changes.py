"""Limits, restatements, drivers and currency risk against plain computations."""

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from backstop import jobs
from backstop.functions.dates import month_ends
from backstop.operators import allocation, enrich, exposure_changes, history, selection
from backstop.plans.many_reports import ReportView, reports_for_dates, view_allocations
from backstop.plans.report import guarantee_report
from backstop.schemas import LIMITS, MEASURES
from backstop.sources.tables import Sources
from tests import rows as R
from tests.frames import compare

CLASSES = ("class_a", "class_b", "class_c", "class_d")


def totals(allocations):
    """Exact totals of the counted classes by guarantor and country."""
    found = defaultdict(Decimal)
    for r in allocations.select("guarantor_name", "country", "txn_type", "converted_amount", "share").collect():
        found[r.guarantor_name, r.country] += (
            r.converted_amount * Decimal(repr(r.share)) if r.converted_amount is not None and (r.txn_type or "").lower() in CLASSES else 0
        )
    return dict(found)


def near(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_entries_are_shuffled_before_they_are_copied_for_each_date(spark, small_dir):
    s = Sources(spark, small_dir)
    reports = reports_for_dates(s.ledger, s.registry, s.rates, month_ends("2024-06-01", "2024-12-31"))
    later, earlier = reports._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")
    assert "_k#" in later and "_k#" not in earlier


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_of_many_dates_equal_single_ones(spark, data_root, folder):
    s = Sources(spark, os.path.join(data_root, folder))
    dates = [*month_ends("2024-11-01", "2025-03-31"), "2023-01-01", "2025-02-25"]
    together = reports_for_dates(s.ledger, s.registry, s.rates, dates)
    assert sum("txn_ledger" in f for f in together.select("guarantor_name").inputFiles()) == 1
    rows = together.collect()
    for d in dates:
        single = guarantee_report(s.ledger, s.registry, s.rates, d)
        assert compare([r for r in rows if r.partition_date == d], single.collect()) is None


def test_large_registry_is_joined_before_loads_are_copied(spark):
    ledger, registry, rates = R.ledger(spark, R.SEED_LEDGER), R.registry(spark, R.SEED_REGISTRY), R.rates(spark, R.SEED_RATES)
    views = [ReportView.on(d) for d in ("2025-01-31", "2025-02-28")]
    found = view_allocations(ledger, registry, rates, views, max_broadcast_rows=0)
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    copied = next(i for i, line in enumerate(plan) if "getbit" in line and "Generate" in line)
    checked = next(i for i, line in enumerate(plan) if "Join" in line and "_acct" in line)
    assert copied < checked  # a plan lists later steps first
    assert sorted(map(str, found.collect())) == sorted(map(str, view_allocations(ledger, registry, rates, views).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restatement_equals_two_reports(spark, data_root, folder):
    source, d, until = os.path.join(data_root, folder), "2025-02-25", "2025-05-31"
    s = Sources(spark, source)
    reports = []
    for known in (d, until):
        ledger = s.ledger.where((F.col("partition_date") <= known) & (F.col("initiation_date") <= F.lit(d).cast("date")))
        reports.append({(r.guarantor_name, r.country): r for r in guarantee_report(ledger, s.registry, s.rates, d).collect()})
    old, new = reports
    expected = {}
    for k in old.keys() | new.keys():
        if k not in old or k not in new or any(not math.isclose(old[k][m], new[k][m], rel_tol=1e-9) for m in MEASURES):
            expected[k] = "added" if k not in old else "removed" if k not in new else "changed"
    found = {(r.guarantor_name, r.country): r for r in jobs.report_restatement(spark, source, d, until).collect()}
    assert {k: r.change for k, r in found.items()} == expected and expected
    for k, r in found.items():
        assert all(near(r[m], new[k][m] if k in new else 0) for m in MEASURES)
        sums = [sum(side[k][f"{c}_sum"] for c in CLASSES) if k in side else 0 for side in (old, new)]
        assert math.isclose(r.correction, sums[1] - sums[0], rel_tol=1e-6, abs_tol=1e-9 * max(map(abs, sums)) + 1e-9)
    assert jobs.report_restatement(spark, source, d, d).count() == 0


def test_drivers_add_up(spark, small_dir):
    s = Sources(spark, small_dir)
    a, b = "2025-01-31", "2025-04-11"

    def exposure(window, registry, rates):
        open_ = selection.open_transactions(s.ledger, window)
        known = enrich.registered_receivers(open_, selection.current_registry(s.registry, registry))
        return totals(allocation.allocate(enrich.convert_currency(known, selection.current_rates(s.rates, rates))))

    steps = [exposure(*x) for x in ((a, a, a), (b, a, a), (b, b, a), (b, b, b))]
    found = {(r.guarantor_name, r.country): tuple(r)[2:] for r in jobs.exposure_change_drivers(spark, small_dir, a, b).collect()}
    assert found.keys() == steps[0].keys() | steps[3].keys()
    for k, got in found.items():
        e = [x.get(k, 0) for x in steps]
        assert all(near(g, float(x)) for g, x in zip(got, (e[0], e[1] - e[0], e[2] - e[1], e[3] - e[2], e[3])))
    assert any(r[1] for r in found.values()) and any(r[2] for r in found.values()) and any(r[3] for r in found.values())
    same = jobs.exposure_change_drivers(spark, small_dir, b, b).collect()
    assert same and all(r.window_effect == r.registry_effect == r.rate_effect == 0 for r in same)


def test_limits_in_force(spark):
    ledger = R.ledger(spark, [
        R.txn("T1", R.g(("G1", "0.1"), ("G2", "0.2"), ("G3", "0.3"), ("G4", "0.4")), amount="100"),
        R.txn("T2", R.g(("G1", "1"),), amount="5", cls="CLASS_E"),
        R.txn("T3", R.g(("G5", "0.1"), ("G5", "0.2"), ("G6", "-1")), amount="1"),
    ])
    report = [R.registry(spark, [("R1", "ES", "2025-01-01")]), R.rates(spark, [("EUR", "EUR", "1", "2025-01-01")])]
    day = dt.date.fromisoformat
    limit = lambda name, amount, start, end=None, country="ES": (name, country, amount and Decimal(amount), day(start), end and day(end))
    limits = spark.createDataFrame([
        limit("G1", "10", "2024-01-01"),  # equal to the exposure: no breach
        limit("G2", "1", "2024-01-01"), limit("G2", "19.99", "2025-02-25", "2025-02-25"), limit("G2", "30", "2025-02-25"),
        limit("G2", "19.99", "2025-02-25", "2025-02-25"), limit("G2", None, "2025-02-25"), limit("G2", "1", "2025-02-26"),
        limit("G3", "1", "2024-01-01", "2025-02-24"), limit("G4", "1", "2024-01-01", country="es"), limit("G4 ", "1", "2024-01-01"),
        limit("G5", "0.3", "2024-01-01"), limit("G6", "0", "2024-01-01"),
    ], LIMITS)
    from backstop.plans.report import report_stages

    allocations = report_stages(ledger, *report, "2025-02-25").allocations
    found = exposure_changes.limit_breaches(allocations, limits, "2025-02-25").collect()
    assert [(r.guarantor_name, r.country, str(r.limit_eur), r.exposure, r.excess) for r in found] == [("G2", "ES", "19.99", 20.0, 0.01)]


def test_limits_on_the_ledger(spark, small_dir):
    s, d = Sources(spark, small_dir), dt.date(2025, 2, 25)
    best = {}
    for r in s.limits.collect():
        if r.limit_eur is not None and r.valid_from <= d and (r.valid_to is None or r.valid_to >= d):
            k = r.guarantor_name, r.country
            best[k] = max(best.get(k, (dt.date.min, 0)), (r.valid_from, -r.limit_eur))
    exposure = totals(jobs._stages(spark, small_dir, "2025-02-25").allocations)
    expected = {k: (float(x), float(x + best[k][1])) for k, x in exposure.items() if k in best and x > -best[k][1]}
    found = {(r.guarantor_name, r.country): (r.exposure, r.excess) for r in jobs.guarantor_limit_breaches(spark, small_dir).collect()}
    assert found.keys() == expected.keys() and expected
    assert all(near(x, y) for k in found for x, y in zip(found[k], expected[k]))


@pytest.mark.parametrize("level", [0.99, 0.5, 1.0])
def test_currency_risk_replays_every_day(spark, small_dir, level):
    d = "2025-02-25"
    changes = defaultdict(dict)
    for r in history.rate_daily_change(Sources(spark, small_dir).rates).where(F.col("partition_date") <= d).collect():
        changes[r.partition_date][r.from_currency] = r.change_pct or 0
    book = defaultdict(list)
    for r in jobs._stages(spark, small_dir, d).allocations.collect():
        if r.amount is not None and (r.txn_type or "").lower() in CLASSES:
            book[r.guarantor_name, r.country].append((r.amount, r.currency))
    found = {(r.guarantor_name, r.country): r for r in jobs.exposure_currency_risk(spark, small_dir, d, level).collect()}
    assert found.keys() == book.keys()
    for k, held in book.items():
        gains = sorted(sum(x * day.get(c, 0) / 100 for x, c in held) for day in changes.values())
        expected = sum(x for x, _ in held), gains[-1], gains[math.ceil(Decimal(str(level)) * len(gains)) - 1]
        slack = 1e-9 * sum(abs(x) for x, _ in held)
        assert all(abs(x - y) <= slack for x, y in zip(tuple(found[k])[2:], expected))


def test_currency_risk_without_past_rates(spark, small_dir):
    changes = history.rate_daily_change(Sources(spark, small_dir).rates).where("false")
    found = exposure_changes.currency_risk(jobs._stages(spark, small_dir, "2025-02-25").allocations, changes).collect()
    assert found and all(r.worst_gain is None and r.level_gain is None for r in found)
