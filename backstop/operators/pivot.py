"""Pivoting allocations into one row per guarantor and country.

The pivot is written as conditional aggregation (``sum(when(class = x, amount))``)
over a fixed class list.  That is one aggregate with a map-side partial step,
so a hub guarantor present in a tenth of all lists is pre-summed on every
executor before the single shuffle on (guarantor, country).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backstop.config import CLASS_VALUES
from backstop.functions.dates import resolve_report_date
from backstop.schemas import CLASSES, MEASURES, REPORT_COLUMNS


def class_label(txn_type: Column, fold_case: bool) -> Column:
    """The class a txn_type counts in (class_a ... class_d), else null."""
    if fold_case:
        low = F.lower(txn_type)
        return F.when(low.isin(*CLASSES), low)
    upper = dict(zip(CLASS_VALUES, CLASSES))
    expr = None
    for raw, label in upper.items():
        expr = (F.when if expr is None else expr.when)(txn_type == F.lit(raw), F.lit(label))
    return expr


def _measures(cls: Column, amount: Column) -> list[Column]:
    out = []
    for c in CLASSES:
        v = F.when(cls == F.lit(c), amount)
        out.append(F.sum(v).alias(f"{c}_sum"))
        # Not avg(), which would carry a second copy of the sum through the shuffle.
        out.append((F.sum(v) / F.count(v)).alias(f"{c}_avg"))
    return out


def class_pivot(allocations: DataFrame, report_date: str | Column, fold_case: bool = True) -> DataFrame:
    """Sum and mean per class of the allocations of each (guarantor, country).

    Allocations of any other class still create their group, with zeros.
    ``partition_date`` is D, not the input's.  For the reports of several dates
    in one, ``report_date`` is the column that holds each allocation's date.
    """
    several = isinstance(report_date, Column)
    groups = [F.col("guarantor_name"), F.col("country"), *([report_date.alias("_date")] if several else [])]
    cls = class_label(F.col("txn_type"), fold_case)
    agg = allocations.groupBy(*groups).agg(*_measures(cls, F.col("amount")))
    return agg.select(
        "guarantor_name",
        "country",
        (F.col("_date") if several else F.lit(resolve_report_date(report_date))).alias("partition_date"),
        *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in MEASURES],
    )


def transaction_pivot(allocations: DataFrame, fold_case: bool = False) -> DataFrame:
    """Sum and mean per class at the (transaction, guarantor, country) grain;
    null where the row has no allocation of that class."""
    cls = class_label(F.col("txn_type"), fold_case)
    agg = allocations.groupBy("transaction_id", "guarantor_name", "country").agg(*_measures(cls, F.col("amount")))
    return agg.select(
        "transaction_id", "guarantor_name", "country", *[F.col(m).cast("double").alias(m) for m in MEASURES]
    )


def pivot_totals(per_transaction: DataFrame, report_date: str) -> DataFrame:
    """Add the per-transaction pivot up per (guarantor, country), nulls as 0,
    so an average column becomes a sum of per-transaction means."""
    d = resolve_report_date(report_date)
    agg = per_transaction.groupBy("guarantor_name", "country").agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0.0))).alias(m) for m in MEASURES]
    )
    return agg.select("guarantor_name", "country", F.lit(d).alias("partition_date"), *MEASURES).select(*REPORT_COLUMNS)
