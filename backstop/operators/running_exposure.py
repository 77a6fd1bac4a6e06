"""Exposure followed over time: daily peaks, and limits used up transaction by transaction.

A hub guarantor may hold a large part of all allocations, so no window ever
runs over a guarantor's single allocations: they are first added up by day, and
only those day totals are followed in order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backstop.config import DEFAULT_BROADCAST_ROWS
from backstop.operators.exposure_changes import GROUP, counted, exact_amount, limits_in_force
from backstop.operators.joins import join_dimension
from backstop.session import cut_lineage


def _counting(allocations: DataFrame) -> DataFrame:
    return allocations.where(counted() & F.col("amount").isNotNull())


def first_closings(closings: DataFrame) -> DataFrame:
    """``transaction_id, closed_on``: the earliest closing date of each transaction that has one."""
    return closings.where(F.col("closed_on").isNotNull()).groupBy("transaction_id").agg(F.min("closed_on").alias("closed_on"))


def exposure_peaks(allocations: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """The highest, mean and last daily exposure of each guarantor and country.

    ``allocations`` carry ``closed_on``, null while the transaction is open. An
    allocation counts from its ``initiation_date`` to the day before
    ``closed_on``; a day without any has exposure 0. Groups without an open
    allocation from ``first_day`` to ``last_day`` have no row. Of equal peaks the
    first day is given.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    after = F.date_add(last, 1)
    held = _counting(allocations).select(
        *GROUP, exact_amount().alias("a"), F.greatest("initiation_date", first).alias("start"), F.least("closed_on", after).alias("end")
    ).where(F.col("start") < F.col("end"))
    # The entry for the first day lets every group begin there, if only with 0.
    step = lambda day, change: F.struct(day.alias("day"), change.alias("change"))
    steps = F.array(step(F.col("start"), F.col("a")), step(F.col("end"), F.negate("a")), step(first, F.lit(Decimal(0)).cast("decimal(38,17)")))
    changes = held.select(*GROUP, F.explode(steps).alias("s")).where(F.col("s.day") <= last)
    by_day = changes.groupBy(*GROUP, F.col("s.day").alias("day")).agg(F.sum("s.change").alias("change"))

    in_order = Window.partitionBy(*GROUP).orderBy("day")
    exposure = F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = F.datediff(F.coalesce(F.lead("day").over(in_order), after), "day")
    levels = by_day.select(*GROUP, "day", exposure.alias("exposure"), days.alias("days"))
    # Exact below 10^15; anything larger is multiplied in floating point.
    product = F.col("exposure").try_cast("decimal(32,17)") * F.col("days").cast("decimal(5,0)")
    rough = (F.col("exposure").cast("double") * F.col("days")).try_cast("decimal(38,17)")
    peak = F.min(F.struct(F.negate("exposure").alias("below"), "day"))
    found = levels.groupBy(*GROUP).agg(
        peak.alias("peak"), F.sum(F.coalesce(product, rough)).alias("sum"), F.sum("days").alias("n_days"), F.max_by("exposure", "day").alias("last")
    )
    return found.select(
        *GROUP, F.negate("peak.below").cast("double").alias("peak_eur"), F.col("peak.day").alias("peak_day"),
        (F.col("sum").cast("double") / F.col("n_days")).alias("mean_eur"), F.col("last").cast("double").alias("last_eur"),
    )


def _over(total: Column) -> Column:
    return F.greatest(total - F.col("limit_eur"), F.lit(Decimal(0)))


def limit_overruns(allocations: DataFrame, limits: DataFrame, report_date: str,
                   max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The transactions that changed by how much a guarantor is above its limit in a country.

    A guarantor's transactions use up the limit in force on D in the order of
    ``initiation_date`` and ``transaction_id``. ``uncovered`` is what each adds to
    the part above the limit, negative where a negative amount lowers it.
    Guarantors without a limit in the country have no rows.
    """
    known = limits_in_force(limits, report_date).select(F.col("guarantor_name").alias("_name"), F.col("country").alias("_country"), "limit_eur")
    met = (F.col("guarantor_name") == F.col("_name")) & (F.col("country") == F.col("_country"))
    limited = join_dimension(_counting(allocations), known, met, "inner", max_broadcast_rows, keys=(GROUP, ["_name", "_country"]))
    day = [*GROUP, "initiation_date"]
    # Written once, as both the day totals and the order within a day need them.
    amounts = cut_lineage(limited.groupBy(*day, "transaction_id", "limit_eur").agg(F.sum(exact_amount()).alias("amount")))

    earlier = Window.partitionBy("_name", "_country").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = amounts.groupBy(*(F.col(c).alias(n) for c, n in zip(day, ("_name", "_country", "_day")))).agg(F.sum("amount").alias("on_day"))
    days = days.select("_name", "_country", "_day", F.coalesce(F.sum("on_day").over(earlier), F.lit(Decimal(0))).alias("before_day"))
    within = Window.partitionBy(*day).orderBy("transaction_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = amounts.withColumn("so_far", F.sum("amount").over(within))
    running = running.join(days, met & (F.col("initiation_date") == F.col("_day")))
    after = F.col("before_day") + F.col("so_far")
    uncovered = _over(after) - _over(after - F.col("amount"))
    return running.withColumn("uncovered", uncovered).where("uncovered != 0").select(
        *GROUP, "transaction_id", "initiation_date", "limit_eur", F.col("amount").cast("double"), F.col("uncovered").cast("double")
    )
