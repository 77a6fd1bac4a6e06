"""The guarantor exposure report.

For a report date D: keep open transactions of the look-back window (one row
per id), keep those whose receiver is in the current registry, convert them at
the current rates, split each across its guarantor list and pivot the
allocations into sum and mean per class for each (guarantor, country).

Two front ends produce it: ``guarantee_report`` (DataFrame API, any rule
preset) and ``guarantee_report_sql`` (one SQL statement with bound
parameters, SQL rules).  Both leave physical planning to Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backstop.config import (
    DATAFRAME_RULES,
    DEFAULT_BROADCAST_ROWS,
    DEFAULT_MONTHS_BACK,
    DEFAULT_STATUS,
    DEFAULT_TARGET_CURRENCY,
    ReportRules,
)
from backstop.functions.dates import lookback_start, resolve_report_date
from backstop.operators.allocation import allocate
from backstop.operators.enrich import convert_currency, registered_receivers
from backstop.operators.joins import fit_broadcast_all, hot_keys
from backstop.operators.pivot import class_pivot, pivot_totals, transaction_pivot
from backstop.operators.selection import (
    current_rates,
    current_registry,
    open_transactions,
    partition_cutoff,
)
from backstop.schemas import REPORT_COLUMNS


@dataclass(frozen=True)
class ReportStages:
    """The DataFrames of each step of one report run (all lazy)."""

    report_date: str
    filtered: DataFrame
    open: DataFrame
    registered: DataFrame
    converted: DataFrame
    allocations: DataFrame
    report: DataFrame


def report_stages(
    ledger: DataFrame,
    registry: DataFrame,
    rates: DataFrame,
    report_date: str | None = None,
    rules: ReportRules = DATAFRAME_RULES,
    status: str = DEFAULT_STATUS,
    months_back: int = DEFAULT_MONTHS_BACK,
    target: str = DEFAULT_TARGET_CURRENCY,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> ReportStages:
    d = resolve_report_date(report_date)
    filtered = ledger.where(
        (F.col("status") == F.lit(status)) & (F.col("initiation_date") >= F.lit(lookback_start(d, months_back)))
    )
    open_ = open_transactions(ledger, d, status, months_back)
    if rules.partition_cutoff:
        open_ = partition_cutoff(open_, d)
    registry_now = current_registry(registry, d)
    rates_now = current_rates(rates, d, target)
    # Both dimension sizes are measured in one job before planning the joins.
    small_registry, small_rates = fit_broadcast_all([registry_now, rates_now], max_broadcast_rows)
    # A dimension too large to broadcast is joined with its hot keys salted;
    # they are sampled from the filtered rows, before the deduplication.
    hot_receivers = None if small_registry else hot_keys(filtered, ["receiver_name", "country"])
    hot_currencies = None if small_rates else hot_keys(filtered, ["currency"])
    registered = registered_receivers(open_, registry_now, max_broadcast_rows, small_registry, hot_receivers)
    converted = convert_currency(registered, rates_now, max_broadcast_rows, small_rates, hot_currencies)
    allocations = allocate(converted, rules.json_mode, rules.share_scale)
    if rules.average == "mean":
        report = class_pivot(allocations, d, rules.fold_case)
    elif rules.average == "per_transaction":
        report = pivot_totals(transaction_pivot(allocations, rules.fold_case), d)
    else:
        raise ValueError(f"unknown average rule {rules.average!r}")
    return ReportStages(d, filtered, open_, registered, converted, allocations, report.select(*REPORT_COLUMNS))


def guarantee_report(
    ledger: DataFrame,
    registry: DataFrame,
    rates: DataFrame,
    report_date: str | None = None,
    rules: ReportRules = DATAFRAME_RULES,
    **options,
) -> DataFrame:
    """The report for D (today when None) under ``rules``; one row per
    (guarantor_name, country) with an allocation, ``partition_date`` = D."""
    return report_stages(ledger, registry, rates, report_date, rules, **options).report


def report_sql_text() -> str:
    """The report statement under the SQL rules, with bound parameters."""
    return resources.files("backstop.plans").joinpath("guarantee_report.sql").read_text()


def guarantee_report_sql(
    spark: SparkSession,
    ledger: DataFrame,
    registry: DataFrame,
    rates: DataFrame,
    report_date: str | None = None,
    status: str = DEFAULT_STATUS,
    months_back: int = DEFAULT_MONTHS_BACK,
    target: str = DEFAULT_TARGET_CURRENCY,
) -> DataFrame:
    """The report under the SQL rules, run as one ``spark.sql`` statement.

    The report date is validated and bound as a parameter, never spliced into
    the text.
    """
    d = resolve_report_date(report_date)
    return spark.sql(
        report_sql_text(),
        args={"report_date": d, "status": status, "months_back": int(months_back), "target": target},
        txn_ledger=ledger,
        receiver_registry=registry,
        fx_rates=rates,
    )


def stage_counts(stages: ReportStages, ledger: DataFrame) -> DataFrame:
    """Row counts at each step of one report run, as seven rows.

    Built as a union of single-row aggregates, so Spark runs it as one job.
    """
    steps = [
        ("read", ledger),
        ("filtered", stages.filtered),
        ("deduplicated", stages.open),
        ("registered", stages.registered),
        ("converted", stages.converted),
        ("allocations", stages.allocations),
        ("reported", stages.report),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("stage"), F.lit(i).cast("int").alias("step"), "row_count"
        )
        for i, (name, df) in enumerate(steps, start=1)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
