"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from backstop.schemas import LEDGER, RATES, REGISTRY


def g(*entries) -> str:
    """A guarantor list in the fixed shape: g(("G_001", "0.6"), ...)."""
    return "[" + ", ".join(f'{{"NAME": "{n}", "PERCENTAGE": {p}}}' for n, p in entries) + "]"


def txn(
    tid="T1",
    guarantors=None,
    sender="S",
    receiver="R1",
    cls="CLASS_A",
    country="ES",
    currency="EUR",
    amount="100",
    status="OPEN",
    initiated="2025-02-01",
    partition="2025-02-01",
):
    return (
        tid,
        g(("G1", "1")) if guarantors is None else guarantors,
        sender,
        receiver,
        cls,
        country,
        currency,
        None if amount is None else Decimal(amount),
        status,
        dt.date.fromisoformat(initiated),
        partition,
    )


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


def registry(spark, rows):
    return spark.createDataFrame(rows, REGISTRY)


def rates(spark, rows):
    return spark.createDataFrame(
        [(f, t, None if r is None else Decimal(r), d) for f, t, r, d in rows], RATES
    )


# The end-to-end seed: ten transactions loaded on 2025-01-25, two registry
# snapshots and two rate snapshots.
SEED_LEDGER = [
    txn("T_001", g(("G_001", "0.6")), "COMP_1", "COMP_2", "CLASS_A", "ES", "EUR", "1000", "OPEN", "2025-01-01", "2025-01-25"),
    txn("T_001", g(("G_001", "0.6")), "COMP_1", "COMP_2", "CLASS_A", "ES", "EUR", "1000", "OPEN", "2025-01-01", "2025-01-25"),
    txn("T_002", g(("G_002", "0.5")), "COMP_2", "COMP_3", "CLASS_B", "ES", "EUR", "2000", "OPEN", "2025-01-03", "2025-01-25"),
    txn("T_003", g(("G_001", "0.5"), ("G_003", "0.5")), "COMP_1", "COMP_4", "CLASS_C", "ES", "EUR", "3000", "CLOSED", "2025-01-05", "2025-01-25"),
    txn("T_004", g(("G_005", "0.5")), "COMP_5", "COMP_6", "CLASS_A", "US", "USD", "4000", "OPEN", "2025-01-07", "2025-01-25"),
    txn("T_005", g(("G_005", "0.6")), "COMP_5", "COMP_7", "CLASS_D", "US", "USD", "5000", "OPEN", "2025-01-09", "2025-01-25"),
    txn("T_006", g(("G_007", "0.5")), "COMP_5", "COMP_8", "CLASS_B", "US", "USD", "6000", "OPEN", "2025-01-11", "2025-01-25"),
    txn("T_007", g(("G_006", "0.2"), ("G_007", "0.2")), "COMP_6", "COMP_7", "CLASS_A", "US", "USD", "7000", "OPEN", "2025-01-13", "2025-01-25"),
    txn("T_008", g(("G_001", "0.5"), ("G_004", "0.5")), "COMP_3", "COMP_2", "CLASS_B", "ES", "EUR", "8000", "OPEN", "2025-01-15", "2025-01-25"),
    txn("T_009", g(("G_002", "0.5")), "COMP_4", "COMP_3", "CLASS_B", "ES", "EUR", "9000", "OPEN", "2022-01-03", "2025-01-25"),
]
SEED_REGISTRY = (
    [(f"COMP_{i}", "ES", "2025-01-15") for i in (1, 2, 3, 4)]
    + [(f"COMP_{i}", "US", "2025-01-15") for i in (5, 6, 7)]
    + [("COMP_1", "ES", "2024-08-01"), ("COMP_2", "ES", "2024-08-01"), ("COMP_7", "US", "2024-08-01")]
)
SEED_RATES = [
    ("EUR", "EUR", "1", "2025-01-20"),
    ("USD", "EUR", "0.9", "2025-01-20"),
    ("GBP", "EUR", "1.2", "2025-01-20"),
    ("EUR", "EUR", "1", "2025-01-01"),
    ("USD", "EUR", "0.95", "2025-01-01"),
    ("GBP", "EUR", "1.25", "2025-01-01"),
]

# (guarantor, country) -> (a_sum, a_avg, b_sum, b_avg, c_sum, c_avg, d_sum, d_avg) on 2025-02-25.
SEED_REPORT = {
    ("G_001", "ES"): (600, 600, 4000, 4000, 0, 0, 0, 0),
    ("G_002", "ES"): (0, 0, 1000, 1000, 0, 0, 0, 0),
    ("G_004", "ES"): (0, 0, 4000, 4000, 0, 0, 0, 0),
    ("G_005", "US"): (1800, 1800, 0, 0, 0, 0, 2700, 2700),
    ("G_006", "US"): (1260, 1260, 0, 0, 0, 0, 0, 0),
    ("G_007", "US"): (1260, 1260, 0, 0, 0, 0, 0, 0),
}
