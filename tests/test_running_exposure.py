"""Daily peaks, used-up limits and the default cascade against plain computations."""

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from backstop import jobs
from backstop.operators import default_cascade, running_exposure
from backstop.plans.report import report_stages
from backstop.schemas import CLOSINGS, LIMITS
from backstop.sources.tables import Sources
from tests import rows as R

CLASSES = ("class_a", "class_b", "class_c", "class_d")
DAY = dt.date.fromisoformat


def counted(allocations):
    """Exact allocations of the counted classes, as dictionaries."""
    for r in allocations.collect():
        if r.amount is not None and (r.txn_type or "").lower() in CLASSES:
            yield {**r.asDict(), "exact": r.converted_amount * Decimal(repr(r.share))}


def near(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_peaks_equal_a_walk_over_all_days(spark, data_root, folder, monkeypatch):
    source, first, last = os.path.join(data_root, folder), DAY("2024-12-01"), DAY("2025-02-25")
    seen = {}
    plain = running_exposure.exposure_peaks
    monkeypatch.setattr(running_exposure, "exposure_peaks", lambda a, *days: seen.setdefault("a", a) and plain(a, *days))
    found = {(r.guarantor_name, r.country): tuple(r)[2:] for r in jobs.exposure_peaks(spark, source).collect()}

    closed = {}
    for r in Sources(spark, source).closings.collect():
        if r.closed_on is not None:
            closed[r.transaction_id] = min(closed.get(r.transaction_id, r.closed_on), r.closed_on)
    days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    daily = defaultdict(lambda: [Decimal(0)] * len(days))
    for a in counted(seen["a"]):
        for i, day in enumerate(days):
            if a["initiation_date"] <= day < closed.get(a["transaction_id"], dt.date.max):
                daily[a["guarantor_name"], a["country"]][i] += a["exact"]
    assert found.keys() == daily.keys() and found
    for k, exposure in daily.items():
        peak, day, mean, end = found[k]
        assert day == days[exposure.index(max(exposure))]
        assert near(peak, float(max(exposure))) and near(mean, float(sum(exposure) / len(days))) and near(end, float(exposure[-1]))


def test_peaks_of_short_and_negative_exposures(spark):
    ledger = R.ledger(spark, [
        R.txn("T1", R.g(("G1", "1")), amount="10", initiated="2025-02-02"), R.txn("T2", R.g(("G1", "1")), amount="10", initiated="2025-02-04"),
        R.txn("T3", R.g(("G2", "-1")), amount="5", initiated="2025-02-03"), R.txn("T4", R.g(("G3", "1")), initiated="2025-02-02"),
        R.txn("T5", R.g(("G4", "1")), initiated="2025-02-06"),
    ])
    closings = spark.createDataFrame(
        [("T1", DAY("2025-02-04"), "2025-02-04"), ("T1", None, "2025-02-04"), ("T1", DAY("2025-02-09"), "2025-02-09"), ("T4", DAY("2025-02-02"), "2025-02-02")],
        CLOSINGS,
    )
    stages = report_stages(ledger, R.registry(spark, [("R1", "ES", "2025-01-01")]), R.rates(spark, [("EUR", "EUR", "1", "2025-01-01")]), "2025-02-05")
    dated = stages.allocations.join(running_exposure.first_closings(closings), "transaction_id", "left")
    found = sorted(tuple(r) for r in running_exposure.exposure_peaks(dated, "2025-02-01", "2025-02-05").collect())
    assert found == [("G1", "ES", 10.0, DAY("2025-02-02"), 8.0, 10.0), ("G2", "ES", 0.0, DAY("2025-02-01"), -3.0, -5.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_overruns_equal_a_running_total_and_add_up_to_the_breach(spark, data_root, folder):
    source, d = os.path.join(data_root, folder), "2025-02-25"
    limits = {(r.guarantor_name, r.country): r.limit_eur
              for r in running_exposure.limits_in_force(Sources(spark, source).limits, d).collect()}
    book = defaultdict(lambda: defaultdict(Decimal))
    for a in counted(jobs._stages(spark, source, d).allocations):
        book[a["guarantor_name"], a["country"]][a["initiation_date"], a["transaction_id"]] += a["exact"]
    expected = {}
    for k in book.keys() & limits.keys():
        total = over = Decimal(0)
        for (day, transaction), amount in sorted(book[k].items()):
            total += amount
            now = max(total - limits[k], Decimal(0))
            if now != over:
                expected[(*k, transaction)] = day, limits[k], amount, now - over
            over = now
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.limit_overrun_transactions(spark, source, d).collect()}
    assert found.keys() == expected.keys() and (found or folder == "odd")
    for k, (day, limit, amount, uncovered) in expected.items():
        assert found[k][:2] == (day, limit) and near(found[k][2], float(amount)) and near(found[k][3], float(uncovered))
    excess = {(r.guarantor_name, r.country): r.excess for r in jobs.guarantor_limit_breaches(spark, source, d).collect()}
    sums = defaultdict(float)
    for k, row in found.items():
        sums[k[:2]] += row[3]
    assert all(math.isclose(x, excess.get(k, 0), rel_tol=1e-9, abs_tol=1e-6) for k, x in sums.items())


def plain_cascade(parts, first, growth):
    before = defaultdict(float)
    for held in parts.values():
        for g, a in held.items():
            before[g] += a
    rounds, carried, n = {first: 0} if first in before else {}, dict(before), 0
    while n in rounds.values():
        n += 1
        load = defaultdict(float)
        for held in parts.values():
            standing = sum(a for g, a in held.items() if g not in rounds)
            for g, a in held.items():
                if g not in rounds:
                    load[g] += a / standing * sum(held.values())
        carried |= load
        rounds |= {g: n for g, x in load.items() if x > before[g] * (1 + growth) * (1 + 1e-9)}
    return {g: (b, rounds.get(g), carried[g]) for g, b in before.items()}


@pytest.mark.parametrize("growth, limit", [(0.2, 10_000), (0.01, 0)])
def test_cascade_equals_a_plain_one(spark, small_dir, growth, limit):
    allocations = jobs._stages(spark, small_dir, "2025-02-25").allocations
    parts = defaultdict(lambda: defaultdict(float))
    for a in counted(allocations):
        if a["exact"] > 0:
            parts[a["transaction_id"]][a["guarantor_name"]] += float(a["exact"])
    expected = plain_cascade(parts, "GRT-HUB-0001", growth)
    rows = default_cascade.default_cascade(allocations, "GRT-HUB-0001", growth, max_broadcast_rows=limit).collect()
    found = {r.guarantor_name: tuple(r)[1:] for r in rows}
    assert found.keys() == expected.keys() and len(rows) == len(found)
    for g, (before, failed, carried) in expected.items():
        assert found[g][1] == failed and near(found[g][0], before) and near(found[g][2], carried)
    assert max(r[1] or 0 for r in found.values()) >= 1


def test_cascade_without_the_first_guarantor(spark, small_dir):
    allocations = jobs._stages(spark, small_dir, "2025-02-25").allocations
    rows = default_cascade.default_cascade(allocations, "nobody").collect()
    assert rows and all(r.failed_round is None and r.carried_eur == r.before_eur for r in rows)


def test_overruns_of_equal_days_and_lowered_totals(spark):
    ledger = R.ledger(spark, [
        R.txn("T2", R.g(("G1", "1")), amount="10", initiated="2025-02-01"), R.txn("T1", R.g(("G1", "1")), amount="8", initiated="2025-02-01"),
        R.txn("T0", R.g(("G1", "-1")), amount="5", initiated="2025-02-03"), R.txn("T9", R.g(("G2", "1")), amount="5"),
    ])
    stages = report_stages(ledger, R.registry(spark, [("R1", "ES", "2025-01-01")]), R.rates(spark, [("EUR", "EUR", "1", "2025-01-01")]), "2025-02-25")
    limits = spark.createDataFrame([("G1", "ES", Decimal("10"), DAY("2024-01-01"), None)], LIMITS)
    found = running_exposure.limit_overruns(stages.allocations, limits, "2025-02-25").orderBy(F.col("initiation_date")).collect()
    assert [(r.transaction_id, r.amount, r.uncovered) for r in found] == [("T2", 10.0, 8.0), ("T0", -5.0, -5.0)]
