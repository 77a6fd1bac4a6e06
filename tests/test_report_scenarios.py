"""The exposure report on hand-built inputs: the end-to-end seed at several
report dates, the per-stage unit scenarios, and the two rule presets."""

import datetime as dt
from decimal import Decimal

import pytest

from backstop.config import SQL_RULES
from backstop.operators import allocation, enrich, pivot, selection
from backstop.plans import report
from backstop.schemas import MEASURES
from tests import rows as R


def as_report(df):
    return {(r.guarantor_name, r.country): tuple(round(r[m], 6) for m in MEASURES) for r in df.collect()}


@pytest.fixture()
def seed(spark):
    return (
        R.ledger(spark, R.SEED_LEDGER),
        R.registry(spark, R.SEED_REGISTRY),
        R.rates(spark, R.SEED_RATES),
    )


def test_seed_report_dataframe_rules(seed):
    out = report.guarantee_report(*seed, "2025-02-25")
    assert as_report(out) == {k: tuple(float(x) for x in v) for k, v in R.SEED_REPORT.items()}
    assert {r.partition_date for r in out.collect()} == {"2025-02-25"}


def test_seed_report_sql_statement_and_preset(spark, seed):
    by_sql = report.guarantee_report_sql(spark, *seed, "2025-02-25")
    by_df = report.guarantee_report(*seed, "2025-02-25", SQL_RULES)
    expected = {k: tuple(float(x) for x in v) for k, v in R.SEED_REPORT.items()}
    assert as_report(by_sql) == expected
    assert as_report(by_df) == expected


def test_seed_stage_counts(spark, seed):
    st = report.report_stages(*seed, "2025-02-25")
    counts = {r.stage: r.row_count for r in report.stage_counts(st, seed[0]).collect()}
    assert counts == {
        "read": 10, "filtered": 8, "deduplicated": 7, "registered": 6,
        "converted": 6, "allocations": 8, "reported": 6,
    }


def test_seed_older_rates_and_registry(spark, seed):
    jan16 = as_report(report.guarantee_report(*seed, "2025-01-16"))
    assert jan16[("G_005", "US")][0] == pytest.approx(1900) and jan16[("G_005", "US")][6] == pytest.approx(2850)
    assert jan16[("G_006", "US")][0] == pytest.approx(1330) and len(jan16) == 6
    assert report.guarantee_report_sql(spark, *seed, "2025-01-16").count() == 0
    jan10 = as_report(report.guarantee_report(*seed, "2025-01-10"))
    assert set(jan10) == {("G_001", "ES"), ("G_004", "ES"), ("G_005", "US"), ("G_006", "US"), ("G_007", "US")}
    assert jan10[("G_005", "US")][0] == 0


@pytest.mark.parametrize("d", ["2024-12-31", "2025-03-01"])
def test_seed_empty_dates(spark, seed, d):
    assert report.guarantee_report(*seed, d).count() == 0
    assert report.guarantee_report_sql(spark, *seed, d).count() == 0


@pytest.mark.parametrize("bad", ["2025-2-25", "25-02-2025", "2025-02-30", "2025-02-25'; DROP", ""])
def test_report_date_is_validated(seed, bad):
    with pytest.raises(ValueError):
        report.guarantee_report(*seed, bad)


def test_report_date_defaults_to_today(seed):
    st = report.report_stages(*seed, None)
    assert st.report_date == dt.date.today().isoformat()
    assert {r.partition_date for r in st.report.collect()} <= {st.report_date}


# --- unit scenarios -----------------------------------------------------------


def test_open_transactions_filters_status_and_lookback(spark):
    ledger = R.ledger(spark, [
        R.txn("TX1", initiated="2025-02-15", partition="2025-02-15"),
        R.txn("TX2", status="CLOSED", initiated="2025-02-15", partition="2025-02-15"),
        R.txn("TX3", initiated="2024-12-20", partition="2024-12-20"),
    ])
    assert [r.transaction_id for r in selection.open_transactions(ledger, "2025-02-25").collect()] == ["TX1"]


def test_current_rates_latest_snapshot_to_eur(spark):
    rates = R.rates(spark, [
        ("USD", "JPY", "0.008", "2025-01-25"), ("USD", "EUR", "0.9", "2025-01-25"), ("CAD", "EUR", "0.7", "2024-12-25"),
    ])
    out = selection.current_rates(rates, "2025-02-25").collect()
    assert [(r.from_currency, r.rate) for r in out] == [("USD", Decimal("0.90000000"))]


def test_current_registry_latest_snapshot(spark):
    reg = R.registry(spark, [("COMP_001", "ES", "2025-01-25"), ("COMP_003", "ES", "2025-01-25"), ("COMP_002", "ES", "2024-11-25")])
    out = sorted(r.receiver_account for r in selection.current_registry(reg, "2025-02-25").collect())
    assert out == ["COMP_001", "COMP_003"]


def _alloc(spark, rows):
    return spark.createDataFrame(rows, "guarantor_name string, country string, txn_type string, amount double")


def test_class_pivot_sums_and_true_means(spark):
    a = _alloc(spark, [
        ("G_001", "US", "CLASS_A", 100.0), ("G_001", "US", "CLASS_C", 400.0), ("G_002", "US", "CLASS_B", 200.0),
        ("G_003", "US", "CLASS_B", 300.0), ("G_003", "US", "CLASS_B", 100.0),
    ])
    out = as_report(pivot.class_pivot(a, "2025-02-25"))
    assert out[("G_001", "US")] == (100, 100, 0, 0, 400, 400, 0, 0)
    assert out[("G_003", "US")] == (0, 0, 400, 200, 0, 0, 0, 0)


def test_class_pivot_fills_zero_and_keeps_unknown_classes(spark):
    a = _alloc(spark, [("G_003", "US", "CLASS_D", 500.0), ("G_009", "US", "CLASS_E", 7.0), ("G_010", "US", None, 1.0)])
    out = as_report(pivot.class_pivot(a, "2025-02-25"))
    assert out[("G_003", "US")] == (0, 0, 0, 0, 0, 0, 500, 500)
    assert out[("G_009", "US")] == (0,) * 8 and out[("G_010", "US")] == (0,) * 8


def test_allocation_multiplies_amount_by_share(spark):
    conv = R.ledger(spark, [R.txn(guarantors=R.g(("A", "0.5"), ("B", "0.3")))])
    out = sorted((r.guarantor_name, r.amount) for r in allocation.allocate_guarantors(conv).collect())
    assert out == [("A", 50.0), ("B", 30.0)]


def test_allocation_rejects_unknown_keys(spark):
    conv = R.ledger(spark, [R.txn(guarantors='[{"OTHER": "x"}]')])
    assert allocation.allocate_guarantors(conv).count() == 0


def test_registry_check_keeps_registered_pairs(spark):
    t = R.ledger(spark, [R.txn("T1", receiver="Receiver1", country="US"), R.txn("T2", receiver="Receiver2", country="ES")])
    reg = R.registry(spark, [("Receiver1", "US", "2025-01-01"), ("Receiver3", "MX", "2025-01-01")])
    out = enrich.registered_receivers(t, selection.current_registry(reg, "2025-02-25"))
    assert [r.transaction_id for r in out.collect()] == ["T1"]


def test_conversion(spark):
    t = R.ledger(spark, [R.txn("T1", currency="USD", amount="100"), R.txn("T2", currency="JPY", amount="200")])
    rates = R.rates(spark, [("USD", "EUR", "0.85", "2025-01-01"), ("JPY", "EUR", "0.0075", "2025-01-01")])
    out = {r.transaction_id: r.amount for r in enrich.convert_currency(t, selection.current_rates(rates, "2025-02-25")).collect()}
    assert out == {"T1": Decimal("85.000000000000"), "T2": Decimal("1.500000000000")}
    assert {r.currency for r in enrich.convert_currency(t, selection.current_rates(rates, "2025-02-25")).collect()} == {"USD", "JPY"}
