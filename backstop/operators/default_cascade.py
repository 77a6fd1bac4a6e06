"""Stress test: guarantors that fail one after another.

When a guarantor fails, the others of each of its transactions take over its
part. Whoever then carries too much fails in the next round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstop.config import DEFAULT_BROADCAST_ROWS
from backstop.operators.exposure_changes import counted, exact_amount
from backstop.operators.joins import join_dimension
from backstop.session import cut_lineage

# A load counts as too high only if it is more than this share above the allowed one.
TOLERANCE = 1e-9


def _taken_over(parts: DataFrame, standing: DataFrame, max_broadcast_rows: int | None) -> DataFrame:
    """``name, extra``: what each standing guarantor carries for failed ones."""
    left = join_dimension(parts, standing, F.col("guarantor_name") == F.col("name"), "left_semi", max_broadcast_rows,
                          keys=(["guarantor_name"], ["name"]))
    # A transaction's guarantors come from its one list, so they fit a row.
    each = left.groupBy("transaction_id", "total").agg(
        F.sum("amount").alias("standing"), F.collect_list(F.struct("guarantor_name", "amount")).alias("held")
    ).where(F.col("standing") < F.col("total"))
    missing = (F.col("total") - F.col("standing")).cast("double") / F.col("standing").cast("double")
    return each.select(missing.alias("missing"), F.explode("held").alias("h")).groupBy(F.col("h.guarantor_name").alias("name")).agg(
        F.sum(F.col("h.amount").cast("double") * F.col("missing")).alias("extra")
    )


def default_cascade(allocations: DataFrame, first: str, growth: float = 0.2,
                    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One row per guarantor: ``guarantor_name, before_eur, failed_round, carried_eur``.

    ``first`` fails in round 0. After each round the standing guarantors carry
    the whole of their transactions, split by their own amounts; all whose load
    is above ``before_eur * (1 + growth)`` fail together in the next one.
    ``failed_round`` is null for those that never fail. ``carried_eur`` is the
    load at failure or at the end, for ``first`` what it had before. Only
    amounts above 0 count. If ``first`` has none, nobody fails.

    Every round passes over the transactions that still have a guarantor and
    fails at least one, so there are at most as many rounds as guarantors.
    """
    amount = exact_amount()
    counts = counted() & F.col("amount").isNotNull() & (amount > 0)
    parts = allocations.where(counts).groupBy("transaction_id", "guarantor_name").agg(F.sum(amount).alias("amount"))
    totals = parts.groupBy(F.col("transaction_id").alias("_id")).agg(F.sum("amount").alias("total"))
    parts = cut_lineage(parts.join(totals, F.col("transaction_id") == F.col("_id")).drop("_id"))

    failed = F.col("name") == F.lit(first)
    before = parts.groupBy(F.col("guarantor_name").alias("name")).agg(F.sum("amount").cast("double").alias("before"))
    state = cut_lineage(before.select("name", "before", F.when(failed, 0).alias("round"), F.col("before").alias("carried")))
    n = 0
    while not state.where(F.col("round") == n).isEmpty():
        n += 1
        extra = _taken_over(parts, state.where("round is null").select("name"), max_broadcast_rows)
        load = F.when(F.col("round").isNull(), F.col("before") + F.coalesce("extra", F.lit(0.0))).otherwise(F.col("carried"))
        fails = F.col("carried") > F.col("before") * (1 + growth) * (1 + TOLERANCE)
        state = state.join(extra, "name", "left").withColumn("carried", load)
        state = cut_lineage(state.select("name", "before", F.when(F.col("round").isNull() & fails, n).otherwise(F.col("round")).alias("round"), "carried"))
    return state.select(
        F.col("name").alias("guarantor_name"), F.col("before").alias("before_eur"), F.col("round").alias("failed_round"),
        F.col("carried").alias("carried_eur"),
    )
