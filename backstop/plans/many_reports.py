"""Several readings of the exposure report from one pass over the ledger.

A report picks its inputs by date: the start of its look-back window, the
registry snapshot, the rate snapshot and, where asked, the last load that it
may know of.  A ``ReportView`` names those dates.  All views are worked out
together: the ledger is read and sorted once, each row learns in which views it
is the load that counts, and only then is copied for those.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backstop.config import (
    DATAFRAME_RULES, DEFAULT_BROADCAST_ROWS, DEFAULT_MONTHS_BACK, DEFAULT_STATUS, DEFAULT_TARGET_CURRENCY, ReportRules,
)
from backstop.functions.dates import lookback_start, resolve_report_date
from backstop.functions.guarantors import strict_guarantors
from backstop.functions.ordering import with_computed_once
from backstop.operators.allocation import allocate_entries
from backstop.operators.joins import fits_broadcast, hot_keys, join_dimension
from backstop.operators.pivot import class_pivot
from backstop.operators.selection import load_order
from backstop.plans.report import guarantee_report
from backstop.schemas import CONVERTED_AMOUNT, REPORT_COLUMNS

# Views worked out together: a row's views are the bits of one number.
MAX_VIEWS = 60
# From so many views on, guarantor entries meet by guarantor before they are copied for each view.
GATHERED_VIEWS = 4


@dataclass(frozen=True)
class ReportView:
    """The dates by which one report picks its inputs; ``name`` marks its rows."""

    name: str
    window: str
    registry: str
    rates: str
    loaded_until: str | None = None
    initiated_until: str | None = None

    @classmethod
    def on(cls, report_date: str, name: str | None = None, **limits: str) -> ReportView:
        """The report for one date."""
        d = resolve_report_date(report_date)
        return cls(name or d, d, d, d, **limits)


def _selected(view: ReportView, months_back: int) -> Column:
    chosen = F.col("initiation_date") >= F.lit(lookback_start(view.window, months_back))
    if view.loaded_until:
        chosen &= F.col("partition_date") <= F.lit(view.loaded_until)
    if view.initiated_until:
        chosen &= F.col("initiation_date") <= F.lit(view.initiated_until).cast("date")
    return F.coalesce(chosen, F.lit(False))


def counting_loads(ledger: DataFrame, views: Sequence[ReportView], status: str = DEFAULT_STATUS,
                   months_back: int = DEFAULT_MONTHS_BACK) -> DataFrame:
    """Ledger rows with ``views``, a number whose bit k is set where the row is
    the load of its transaction that counts in view k; rows without any are dropped.

    A load counts in a view that selects it unless the view selects a better one.
    """
    selected = [_selected(v, months_back) for v in views]
    bits = F.lit(0).cast("long")
    for k, chosen in enumerate(selected):
        bits = bits.bitwiseOR(F.when(chosen, F.lit(1 << k).cast("long")).otherwise(F.lit(0).cast("long")))
    any_view = selected[0]
    for chosen in selected[1:]:
        any_view |= chosen
    rows = ledger.where((F.col("status") == F.lit(status)) & any_view).withColumn("views", bits)
    better = Window.partitionBy("transaction_id").orderBy(*load_order()).rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.bit_or("views").over(better), F.lit(0).cast("long"))
    return rows.withColumn("taken", taken).withColumn("views", F.col("views").bitwiseAND(F.bitwise_not("taken"))).where("views != 0").drop("taken")


def _snapshots(table: DataFrame, dates: Sequence[str]) -> list[str | None]:
    """For each date the snapshot of ``table`` in force then."""
    newest = [F.max(F.when(F.col("partition_date") <= F.lit(d), F.col("partition_date"))) for d in dates]
    return list(table.agg(*(c.alias(f"s{i}") for i, c in enumerate(newest))).first())


def view_allocations(
    ledger: DataFrame,
    registry: DataFrame,
    rates: DataFrame,
    views: Sequence[ReportView],
    status: str = DEFAULT_STATUS,
    months_back: int = DEFAULT_MONTHS_BACK,
    target: str = DEFAULT_TARGET_CURRENCY,
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The allocations of every view, with the view's name in ``view``."""
    if not 0 < len(views) <= MAX_VIEWS:
        raise ValueError(f"from 1 to {MAX_VIEWS} views at once, got {len(views)}")
    registries, conversions = _snapshots(registry, [v.registry for v in views]), _snapshots(rates, [v.rates for v in views])
    loads = counting_loads(ledger, views, status, months_back)

    # The registry is looked up once per load, before the copies: one number says which views accept the receiver.
    accepting = F.lit(0).cast("long")
    for snapshot in {s for s in registries if s}:
        bits = sum(1 << k for k, s in enumerate(registries) if s == snapshot)
        accepting = F.when(F.col("_snap") == F.lit(snapshot), F.lit(bits).cast("long")).otherwise(accepting)
    known = registry.where(F.col("partition_date").isin({s for s in registries if s}))
    known = known.groupBy(F.col("receiver_account").alias("_acct"), F.col("partition_date").alias("_snap")).agg(F.min("country").alias("_ctry"))
    known = known.groupBy("_acct", "_ctry").agg(F.bit_or(accepting).alias("_accepting"))
    on, small = (["receiver_name", "country"], ["_acct", "_ctry"]), fits_broadcast(known, max_broadcast_rows)
    hot = None if small else hot_keys(ledger.where(F.col("status") == F.lit(status)), on[0])
    registered = join_dimension(loads, known, (F.col("receiver_name") == F.col("_acct")) & (F.col("country") == F.col("_ctry")), "inner",
                                broadcast=small, keys=on, hot=hot)
    registered = registered.withColumn("views", F.col("views").bitwiseAND(F.col("_accepting"))).where("views != 0")

    registered = with_computed_once(registered, "entries", strict_guarantors("guarantors")).withColumn("entry", F.explode("entries"))
    if len(views) >= GATHERED_VIEWS:
        # One entry is moved instead of its copies, and the copies add up where they are made. The key is a
        # hash, so later sums don't rely on this placement and adaptive execution may split a large guarantor.
        registered = registered.withColumn("_place", F.xxhash64("entry.name", "country")).hint("rebalance", "_place")
    numbers = F.filter(F.array(*map(F.lit, range(len(views)))), lambda k: F.getbit("views", k) == 1)
    copies = registered.withColumn("_k", F.explode(numbers))
    of_view = lambda values: F.element_at(F.array(*(F.lit(v).cast("string") for v in values)), F.col("_k") + 1)
    copies = copies.withColumns({"view": of_view([v.name for v in views]), "_rates": of_view(conversions)})

    in_force = rates.where(F.col("partition_date").isin({s for s in conversions if s}) & (F.col("to_currency") == F.lit(target)))
    in_force = in_force.groupBy(F.col("from_currency").alias("_from"), F.col("partition_date").alias("_day")).agg(F.min("rate").alias("_rate"))
    converted = join_dimension(copies, in_force, (F.col("currency") == F.col("_from")) & (F.col("_rates") == F.col("_day")), "inner",
                               max_broadcast_rows, keys=(["currency", "_rates"], ["_from", "_day"]))
    converted = converted.withColumn("amount", (F.col("amount") * F.col("_rate")).cast(CONVERTED_AMOUNT))
    return allocate_entries(converted, F.array("entry"), "percentage", keep=["view"])


def reports_for_dates(ledger: DataFrame, registry: DataFrame, rates: DataFrame, dates: Sequence[str],
                      rules: ReportRules = DATAFRAME_RULES) -> DataFrame:
    """The reports for all ``dates``, each row with its date in ``partition_date``.

    Under the DataFrame rules the ledger is read once for up to ``MAX_VIEWS``
    dates; other rules take one pass for each date.
    """
    parts = []
    if rules == DATAFRAME_RULES:
        for at in range(0, len(dates), MAX_VIEWS):
            views = [ReportView.on(d) for d in dates[at : at + MAX_VIEWS]]
            parts.append(class_pivot(view_allocations(ledger, registry, rates, views), F.col("view")))
    else:
        parts = [guarantee_report(ledger, registry, rates, d, rules) for d in dates]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.select(*REPORT_COLUMNS)
