"""Selecting and deduplicating ledger rows and dimension snapshots.

Rules shared by every function here:

* ``partition_date`` and the report date are ISO text and compare as text.
* A dimension table holds full snapshots; the snapshot in force on D is the
  greatest ``partition_date`` not after D in the *whole* table.  It is written
  as a scalar subquery, so the plan stays lazy and, on a folder partitioned by
  ``partition_date``, Spark prunes every other snapshot at file-listing time.
* One row per key is ``row_number() = 1``, which Spark applies within each task
  before the shuffle and again after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backstop.config import DEFAULT_MONTHS_BACK, DEFAULT_STATUS, DEFAULT_TARGET_CURRENCY
from backstop.functions.dates import lookback_start, resolve_report_date
from backstop.schemas import LEDGER_COLUMNS

# Tie-break order among differing loads of one transaction with the same
# newest partition_date: these columns ascending, nulls last.
LEDGER_TIE_BREAK = [
    "guarantors",
    "sender_name",
    "receiver_name",
    "txn_type",
    "country",
    "currency",
    "amount",
    "status",
    "initiation_date",
]


def status_filter(ledger: DataFrame, status: str = DEFAULT_STATUS) -> DataFrame:
    """Rows whose status equals ``status`` exactly (case and spaces count)."""
    return ledger.where(F.col("status") == F.lit(status))


def month_lookback(ledger: DataFrame, report_date: str, months_back: int = DEFAULT_MONTHS_BACK) -> DataFrame:
    """Rows initiated on or after the first day of the month ``months_back``
    months before D's month.  There is no upper bound."""
    start = lookback_start(report_date, months_back)
    return ledger.where(F.col("initiation_date") >= F.lit(start))


def partition_cutoff(df: DataFrame, report_date: str) -> DataFrame:
    """Rows loaded on or before D (ISO text order)."""
    return df.where(F.col("partition_date") <= F.lit(resolve_report_date(report_date)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows removed; nulls equal nulls."""
    return df.distinct()


def load_order() -> list[Column]:
    """The order in which a transaction's loads are preferred, best first."""
    return [F.col("partition_date").desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in LEDGER_TIE_BREAK)]


def latest_load_per_transaction(ledger: DataFrame) -> DataFrame:
    """One row per transaction_id: the newest partition_date wins, then the
    smallest of the other columns in ``LEDGER_TIE_BREAK`` order, nulls last."""
    newest = F.row_number().over(Window.partitionBy("transaction_id").orderBy(*load_order()))
    return ledger.select(*LEDGER_COLUMNS, newest.alias("_load")).where(F.col("_load") == 1).select(*LEDGER_COLUMNS)


def dedup_by_key(ledger: DataFrame) -> DataFrame:
    """The current state of the ledger: one row per transaction id."""
    return latest_load_per_transaction(ledger)


def open_transactions(
    ledger: DataFrame,
    report_date: str,
    status: str = DEFAULT_STATUS,
    months_back: int = DEFAULT_MONTHS_BACK,
) -> DataFrame:
    """Open transactions of the look-back window, one row per id.

    Filtering comes before deduplication, so a later CLOSED load does not hide
    an earlier OPEN one.  Both filters reach the Parquet scan.
    """
    selected = month_lookback(status_filter(ledger, status), report_date, months_back)
    return latest_load_per_transaction(selected)


def snapshot_date(table: DataFrame, report_date: str) -> Column:
    """Scalar subquery: greatest partition_date not after D, or null."""
    d = resolve_report_date(report_date)
    return table.where(F.col("partition_date") <= F.lit(d)).agg(F.max("partition_date")).scalar()


def snapshot_dates(registry: DataFrame, rates: DataFrame, report_date: str) -> DataFrame:
    """One row per dimension: the snapshot date used for D and its row count."""
    d = resolve_report_date(report_date)

    def one(name: str, table: DataFrame) -> DataFrame:
        dates = table.select("partition_date").where(F.col("partition_date") <= F.lit(d))
        # Rows of the newest snapshot: count per date, keep the greatest date.
        per_date = dates.groupBy("partition_date").agg(F.count(F.lit(1)).alias("n"))
        best = per_date.agg(F.max(F.struct("partition_date", "n")).alias("b"))
        return best.select(
            F.lit(name).alias("table_name"),
            F.col("b.partition_date").alias("snapshot_date"),
            F.coalesce(F.col("b.n"), F.lit(0)).cast("bigint").alias("snapshot_rows"),
        )

    return one("receiver_registry", registry).unionByName(one("fx_rates", rates))


def current_registry(registry: DataFrame, report_date: str) -> DataFrame:
    """Registry snapshot in force on D, one row per receiver_account.

    An account accepted for several countries keeps the smallest country in
    code-point order.  Text is neither trimmed nor case-folded.
    """
    s = snapshot_date(registry, report_date)
    snap = registry.where(F.col("partition_date") == s)
    return snap.groupBy("receiver_account", "partition_date").agg(F.min("country").alias("country")).select(
        "receiver_account", "country", "partition_date"
    )


def current_rates(rates: DataFrame, report_date: str, target: str = DEFAULT_TARGET_CURRENCY) -> DataFrame:
    """Rates to ``target`` from the snapshot in force on D, one per currency.

    The snapshot is chosen before looking at ``to_currency``: a newest snapshot
    without rates to the target gives no rows.  Among several rates for one
    currency the smallest wins; a null rate survives only when it is the sole
    one.  No identity, inverse or cross rates are derived.
    """
    s = snapshot_date(rates, report_date)
    snap = rates.where((F.col("partition_date") == s) & (F.col("to_currency") == F.lit(target)))
    return snap.groupBy("from_currency", "to_currency", "partition_date").agg(F.min("rate").alias("rate")).select(
        "from_currency", "to_currency", "rate", "partition_date"
    )
