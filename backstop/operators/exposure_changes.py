"""What moves a guarantor's exposure: limits, late loads, dates and exchange rates.

Totals that are subtracted or compared are added up as decimals, so equal parts
cancel and the order of the rows does not matter.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backstop.config import DEFAULT_BROADCAST_ROWS
from backstop.operators.joins import join_dimension
from backstop.operators.pivot import class_label, class_pivot
from backstop.schemas import MEASURES, STRICT_SHARE

GROUP = ["guarantor_name", "country"]


def exact_amount(converted: str = "converted_amount", share: str = "share") -> Column:
    """Converted amount times share as a decimal, right to 17 places.

    No decimal type holds all digits of the product, so the share is multiplied
    in two parts: its first six places and the rest.  An amount of 10^16 or a
    share of 1000 and more falls back to floating point.
    """
    amount, whole = F.col(converted).try_cast("decimal(28,12)"), F.col(share).cast(STRICT_SHARE)
    first = whole.try_cast("decimal(9,6)")
    product = amount * first + amount * (whole - first).try_cast("decimal(10,10)")
    rough = F.col(converted).cast("double") * F.col(share)
    return F.coalesce(product.cast("decimal(38,17)"), rough.try_cast("decimal(38,17)"))


def counted() -> Column:
    """True for allocations of a class that the report adds up."""
    return class_label(F.col("txn_type"), fold_case=True).isNotNull()


def _total(when: Column) -> Column:
    """Sum of the counted allocations where ``when`` holds; 0 without any."""
    return F.coalesce(F.sum(F.when(when & counted(), exact_amount())), F.lit(Decimal(0)))


def limits_in_force(limits: DataFrame, report_date: str) -> DataFrame:
    """The approval that counts on D for each guarantor and country.

    Of several in force the one that began last counts, then the smallest;
    approvals without an amount do not count.
    """
    d = F.lit(report_date).cast("date")
    valid = limits.where(F.col("limit_eur").isNotNull() & (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") >= d)))
    best = F.max_by("limit_eur", F.struct("valid_from", -F.col("limit_eur")))
    return valid.groupBy(*GROUP).agg(best.alias("limit_eur"))


def limit_breaches(allocations: DataFrame, limits: DataFrame, report_date: str,
                   max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Guarantors whose exposure in a country is above their limit there on D."""
    exposure = allocations.groupBy(*GROUP).agg(_total(F.lit(True)).alias("exposure"))
    known = limits_in_force(limits, report_date).select(F.col("guarantor_name").alias("_name"), F.col("country").alias("_country"), "limit_eur")
    met = (F.col("guarantor_name") == F.col("_name")) & (F.col("country") == F.col("_country"))
    joined = join_dimension(exposure, known, met, "inner", max_broadcast_rows)
    above = joined.where(F.col("exposure") > F.col("limit_eur"))
    return above.select(
        *GROUP, "limit_eur", F.col("exposure").cast("double").alias("exposure"),
        (F.col("exposure") - F.col("limit_eur")).cast("double").alias("excess"),
    )


def restated_rows(allocations: DataFrame, report_date: str, filed: str = "filed", restated: str = "restated",
                  tolerance: float = 1e-9) -> DataFrame:
    """Report rows for D that differ between the views ``filed`` and ``restated``.

    ``change`` says whether a row was added, removed or changed; the measures
    are the restated ones and ``correction`` the change of the total.
    """
    pivot = class_pivot(allocations, F.col("view"))
    sides = [F.max(F.when(F.col("partition_date") == v, F.struct(*MEASURES))) for v in (filed, restated)]
    both = pivot.groupBy(*GROUP).agg(sides[0].alias("old"), sides[1].alias("new"))
    of_view = lambda v: _total(F.col("view") == v)
    corrections = allocations.groupBy(F.col("guarantor_name").alias("_name"), F.col("country").alias("_country")).agg(
        (of_view(restated) - of_view(filed)).cast("double").alias("correction")
    )
    differs = F.lit(False)
    for m in MEASURES:
        old, new = F.col(f"old.{m}"), F.col(f"new.{m}")
        differs |= F.abs(new - old) > tolerance * F.greatest(F.abs(old), F.abs(new))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "changed")
    rows = both.withColumn("change", change).where("change is not null")
    met = F.col("guarantor_name").eqNullSafe(F.col("_name")) & F.col("country").eqNullSafe(F.col("_country"))
    measures = [F.coalesce(F.col(f"new.{m}"), F.lit(0.0)).alias(m) for m in MEASURES]
    return rows.join(corrections, met).select(*GROUP, F.lit(report_date).alias("partition_date"), "change", *measures, "correction")


def change_drivers(allocations: DataFrame, before: str, window: str, registry: str, now: str) -> DataFrame:
    """The steps from the total in view ``before`` to that in view ``now``.

    ``window`` is the view that takes only the look-back window from the later
    date, ``registry`` the one that takes the registry too.  Groups that stand
    in none of the two reports are left out.
    """
    totals = [_total(F.col("view") == v).alias(f"e{i}") for i, v in enumerate((before, window, registry, now))]
    reported = F.max(F.col("view").isin(before, now))
    groups = allocations.groupBy(*GROUP).agg(*totals, reported.alias("reported")).where("reported")
    step = lambda a, b: (F.col(b) - F.col(a)).cast("double")
    return groups.select(
        *GROUP, F.col("e0").cast("double").alias("total_before"), step("e0", "e1").alias("window_effect"), step("e1", "e2").alias("registry_effect"),
        step("e2", "e3").alias("rate_effect"), F.col("e3").cast("double").alias("total_now"),
    )


def currency_risk(allocations: DataFrame, changes: DataFrame, level: float = 0.99) -> DataFrame:
    """How much each group's exposure would gain if a past day's rate changes came again.

    ``changes`` has ``from_currency, partition_date, change_pct``; each date in
    it is a scenario.  The book is first added up by currency, so a group holds
    one amount for each of its currencies however many allocations it has, and
    every scenario is replayed on those.  ``worst_gain`` is the greatest gain,
    ``level_gain`` the smallest that at least ``level`` of the scenarios do not
    exceed; both are null without scenarios.

    The changes reach every task as one table of a number per currency and day.
    """
    days = changes.select("partition_date").distinct().agg(F.array_sort(F.collect_list("partition_date"))).scalar()
    on_day = F.map_from_entries(F.collect_list(F.struct("partition_date", "change_pct")))
    by_currency = changes.where(F.col("change_pct").isNotNull()).groupBy("from_currency").agg(on_day.alias("on_day")).withColumn("days", days)
    factors = F.transform("days", lambda day: F.coalesce(F.try_element_at("on_day", day), F.lit(0.0)) / 100)
    factors = by_currency.select("from_currency", factors.alias("factors"))
    moves = factors.agg(F.map_from_entries(F.collect_list(F.struct("from_currency", "factors")))).scalar()

    book = allocations.where(counted() & F.col("amount").isNotNull()).groupBy(*GROUP, "currency").agg(F.sum("amount").alias("amount"))
    groups = book.groupBy(*GROUP).agg(F.sum("amount").alias("exposure"), F.array_sort(F.collect_list(F.struct("currency", "amount"))).alias("held"))
    groups = groups.withColumns({"n_days": F.size(days), "moves": moves})

    def gain(day: Column) -> Column:
        factor = lambda h: F.coalesce(F.try_element_at(F.try_element_at("moves", h["currency"]), day), F.lit(0.0))
        return F.aggregate("held", F.lit(0.0), lambda total, h: total + h["amount"] * factor(h))

    steps = F.when(F.col("n_days") > 0, F.sequence(F.lit(1), F.col("n_days"))).otherwise(F.array().cast("array<int>"))
    nth = F.greatest(F.ceil(F.lit(Decimal(str(level))) * F.col("n_days")).cast("int"), F.lit(1))
    return groups.withColumn("gains", F.array_sort(F.transform(steps, gain))).select(
        *GROUP, "exposure", F.try_element_at("gains", F.lit(-1)).alias("worst_gain"), F.try_element_at("gains", nth).alias("level_gain")
    )
