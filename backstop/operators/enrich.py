"""Checking receivers against the registry and converting currencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstop.config import DEFAULT_BROADCAST_ROWS, DEFAULT_TARGET_CURRENCY
from backstop.functions.dates import resolve_report_date
from backstop.operators.joins import join_dimension
from backstop.schemas import CONVERTED_AMOUNT, LEDGER_COLUMNS


def registered_receivers(
    transactions: DataFrame,
    registry_now: DataFrame,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    broadcast: bool | None = None,
    hot: list[tuple] | None = None,
) -> DataFrame:
    """Transactions whose (receiver_name, country) is a row of the current registry.

    A semi join: each transaction is kept at most once and keeps its columns.
    Nulls never match.
    """
    keys = registry_now.select(
        F.col("receiver_account").alias("_acct"), F.col("country").alias("_ctry")
    )
    cond = (F.col("receiver_name") == F.col("_acct")) & (F.col("country") == F.col("_ctry"))
    return join_dimension(
        transactions, keys, cond, "left_semi", max_broadcast_rows, broadcast,
        keys=(["receiver_name", "country"], ["_acct", "_ctry"]), hot=hot,
    )


def registered_receivers_any_snapshot(
    transactions: DataFrame,
    registry: DataFrame,
    report_date: str,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Transactions whose receiver and country appear in any registry row dated
    on or before D (an existence test over raw rows, every snapshot counting)."""
    d = resolve_report_date(report_date)
    keys = (
        registry.where(F.col("partition_date") <= F.lit(d))
        .select(F.col("receiver_account").alias("_acct"), F.col("country").alias("_ctry"))
        .distinct()
    )
    cond = (F.col("receiver_name") == F.col("_acct")) & (F.col("country") == F.col("_ctry"))
    return join_dimension(
        transactions, keys, cond, "left_semi", max_broadcast_rows, keys=(["receiver_name", "country"], ["_acct", "_ctry"])
    )


def convert_currency(
    transactions: DataFrame,
    rates_now: DataFrame,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    broadcast: bool | None = None,
    hot: list[tuple] | None = None,
) -> DataFrame:
    """Restate ``amount`` in the target currency at the current rate.

    Rows without a rate are dropped; ``currency`` keeps the original code.  The
    product of a (17,4) amount and a (12,8) rate is exact in (38,12).
    """
    r = rates_now.select(F.col("from_currency").alias("_from"), F.col("rate").alias("_rate"))
    joined = join_dimension(
        transactions, r, F.col("currency") == F.col("_from"), "inner", max_broadcast_rows, broadcast,
        keys=(["currency"], ["_from"]), hot=hot,
    )
    converted = (F.col("amount") * F.col("_rate")).cast(CONVERTED_AMOUNT).alias("amount")
    return joined.select(*[converted if c == "amount" else F.col(c) for c in LEDGER_COLUMNS])


def unconverted(
    transactions: DataFrame,
    rates_now: DataFrame,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Transactions whose currency has no current rate (null currency included)."""
    r = rates_now.select(F.col("from_currency").alias("_from"))
    return join_dimension(transactions, r, F.col("currency") == F.col("_from"), "left_anti", max_broadcast_rows)


__all__ = [
    "registered_receivers",
    "registered_receivers_any_snapshot",
    "convert_currency",
    "unconverted",
    "DEFAULT_TARGET_CURRENCY",
]
