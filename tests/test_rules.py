"""Where the DataFrame rules and the SQL rules differ, and edge cases both share.

Unless a case says otherwise a transaction is open, registered, class A,
100 EUR at rate 1, with one guarantor at share 1; D is 2025-02-25.
"""

import pytest

from backstop.config import DATAFRAME_RULES, SQL_RULES
from backstop.plans import report
from tests import rows as R

D = "2025-02-25"


def run(spark, txns, rules, registry=None, rates=None):
    ledger = R.ledger(spark, txns)
    reg = R.registry(spark, registry or [("R1", "ES", "2025-01-01"), ("R1", "US", "2025-01-01")])
    rt = R.rates(spark, rates or [("EUR", "EUR", "1", "2025-01-01")])
    if rules is SQL_RULES:
        # Both front ends must agree under the SQL rules.
        a = report.guarantee_report_sql(spark, ledger, reg, rt, D)
        b = report.guarantee_report(ledger, reg, rt, D, SQL_RULES)
        assert {tuple(r) for r in a.collect()} == {tuple(r) for r in b.collect()}
        df = a
    else:
        df = report.guarantee_report(ledger, reg, rt, D, rules)
    return {(r.guarantor_name, r.country): (round(r.class_a_sum, 9), round(r.class_a_avg, 9)) for r in df.collect()}


both = pytest.mark.parametrize("rules", [DATAFRAME_RULES, SQL_RULES], ids=["df", "sql"])


@both
def test_mean_versus_sum_of_per_transaction_means(spark, rules):
    out = run(spark, [R.txn("T1", amount="300"), R.txn("T2", amount="100")], rules)
    assert out[("G1", "ES")] == ((400, 200) if rules is DATAFRAME_RULES else (400, 400))


@both
def test_guarantor_twice_in_one_list(spark, rules):
    out = run(spark, [R.txn(guarantors=R.g(("G1", "0.2"), ("G1", "0.4")))], rules)
    assert out[("G1", "ES")] == (60, 30)


@both
def test_late_partition(spark, rules):
    out = run(spark, [R.txn(partition="2025-02-26")], rules)
    assert out == ({("G1", "ES"): (100, 100)} if rules is DATAFRAME_RULES else {})


@both
def test_share_precision(spark, rules):
    out = run(spark, [R.txn(guarantors=R.g(("G1", "0.335")))], rules)
    assert out[("G1", "ES")] == ((33.5, 33.5) if rules is DATAFRAME_RULES else (34, 34))


@both
def test_class_case(spark, rules):
    out = run(spark, [R.txn(cls="class_a")], rules)
    assert out[("G1", "ES")] == ((100, 100) if rules is DATAFRAME_RULES else (0, 0))


@both
def test_entry_without_name(spark, rules):
    out = run(spark, [R.txn(guarantors='[{"PERCENTAGE": 1}]')], rules)
    assert out == ({} if rules is DATAFRAME_RULES else {(None, "ES"): (100, 100)})


@both
def test_open_then_closed_load_still_counts(spark, rules):
    out = run(spark, [R.txn(partition="2025-02-01"), R.txn(status="CLOSED", partition="2025-02-02")], rules)
    assert out[("G1", "ES")] == (100, 100)


@both
def test_newest_load_wins(spark, rules):
    out = run(spark, [R.txn(amount="100", partition="2025-02-01"), R.txn(amount="200", partition="2025-02-02")], rules)
    assert out[("G1", "ES")] == (200, 200)


@both
def test_account_in_two_countries_keeps_smallest(spark, rules):
    out = run(spark, [R.txn("T1", country="ES"), R.txn("T2", country="US")], rules)
    assert set(out) == {("G1", "ES")}


@both
def test_newest_rate_snapshot_without_eur_empties(spark, rules):
    rates = [("EUR", "EUR", "1", "2025-01-01"), ("USD", "JPY", "150", "2025-02-01")]
    assert run(spark, [R.txn()], rules, rates=rates) == {}


@both
def test_no_identity_rate(spark, rules):
    assert run(spark, [R.txn()], rules, rates=[("USD", "EUR", "0.9", "2025-01-01")]) == {}


@both
def test_negative_share(spark, rules):
    assert run(spark, [R.txn(guarantors=R.g(("G1", "-0.5")))], rules)[("G1", "ES")] == (-50, -50)


@both
def test_unknown_class_gives_zeros(spark, rules):
    assert run(spark, [R.txn(cls="CLASS_E")], rules)[("G1", "ES")] == (0, 0)


@both
def test_exact_duplicates_count_once(spark, rules):
    assert run(spark, [R.txn(), R.txn()], rules)[("G1", "ES")] == (100, 100)


@both
def test_null_amount_propagates(spark, rules):
    assert run(spark, [R.txn(amount=None)], rules)[("G1", "ES")] == (0, 0)


def test_amounts_are_exact_before_the_final_double(spark):
    from decimal import Decimal, getcontext

    from backstop.operators import allocation, enrich, selection

    getcontext().prec = 60
    amount, rate, share = "987654321098.7654", "0.12345678", "0.333333"
    t = R.ledger(spark, [R.txn(currency="USD", amount=amount, guarantors=R.g(("G1", share)))])
    rates = selection.current_rates(R.rates(spark, [("USD", "EUR", rate, "2025-01-01")]), D)
    conv = enrich.convert_currency(t, rates)
    assert conv.first().amount == Decimal(amount) * Decimal(rate)
    got = allocation.allocate_guarantors(conv).first().amount
    exact = Decimal(amount) * Decimal(rate) * Decimal(share)
    assert got == pytest.approx(float(exact), rel=4e-16)
