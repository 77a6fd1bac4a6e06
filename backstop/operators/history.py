"""How the sources change over time: registry snapshots, statuses, rates, load lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backstop.functions.dates import is_iso_date
from backstop.functions.ordering import descending_text_key


def snapshot_calendar(table: DataFrame) -> DataFrame:
    """Distinct snapshot dates with their position and the previous and next date.

    The calendar has one row per snapshot day, so ordering it globally is cheap
    whatever the size of the table.
    """
    dates = table.select("partition_date").distinct()
    w = Window.orderBy("partition_date")
    return dates.select(
        "partition_date",
        F.row_number().over(w).alias("snapshot_index"),
        F.lag("partition_date").over(w).alias("previous_date"),
        F.lead("partition_date").over(w).alias("next_date"),
    )


def registry_changes(registry: DataFrame) -> DataFrame:
    """Pairs added or removed between each snapshot and the one before."""
    cal = snapshot_calendar(registry)
    pairs = registry.select("partition_date", "receiver_account", "country").distinct()
    steps = cal.where(F.col("previous_date").isNotNull()).select("partition_date", "previous_date")
    now = pairs.join(steps, "partition_date")
    before = pairs.select(
        F.col("partition_date").alias("previous_date"), "receiver_account", "country"
    ).join(steps, "previous_date")
    keys = ["partition_date", "previous_date", "receiver_account", "country"]
    added = now.join(before, keys, "left_anti").withColumn("change", F.lit("added"))
    removed = before.join(now, keys, "left_anti").withColumn("change", F.lit("removed"))
    return added.select(*keys, "change").unionByName(removed.select(*keys, "change"))


def registry_validity(registry: DataFrame) -> DataFrame:
    """Maximal runs of consecutive snapshots listing each (account, country).

    Gaps and islands: within a pair, snapshot position minus row number is
    constant along a run.  A pair has at most one row per snapshot, so each
    window partition is bounded by the number of snapshots.
    """
    cal = snapshot_calendar(registry)
    last_index = cal.agg(F.max("snapshot_index")).scalar()
    pairs = registry.select("partition_date", "receiver_account", "country").distinct().join(
        cal.select("partition_date", "snapshot_index"), "partition_date"
    )
    w = Window.partitionBy("receiver_account", "country").orderBy("snapshot_index")
    runs = pairs.withColumn("_run", F.col("snapshot_index") - F.row_number().over(w))
    agg = runs.groupBy("receiver_account", "country", "_run").agg(
        F.min("partition_date").alias("valid_from"),
        F.count(F.lit(1)).cast("int").alias("snapshots"),
        F.max("snapshot_index").alias("_last"),
    )
    nxt = cal.select(F.col("snapshot_index").alias("_after_idx"), F.col("partition_date").alias("_after"))
    j = agg.join(nxt, F.col("_after_idx") == F.col("_last") + 1, "left")
    return j.select(
        "receiver_account",
        "country",
        "valid_from",
        F.when(F.col("_last") < last_index, F.col("_after")).alias("valid_to"),
        "snapshots",
    )


def transaction_status_history(ledger: DataFrame) -> DataFrame:
    """Per id: loads, first and last status, first close and whether an OPEN
    load came after a CLOSED one.  One aggregate, combined map-side."""
    pd = F.col("partition_date")
    is_closed = F.col("status") == F.lit("CLOSED")
    is_open = F.col("status") == F.lit("OPEN")
    agg = ledger.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.min(F.struct(pd.isNull(), pd, F.col("status").isNull(), F.col("status")))["status"].alias("first_status"),
        F.min(F.struct(descending_text_key(pd).alias("k"), F.col("status").isNull(), F.col("status")))["status"].alias(
            "last_status"
        ),
        F.min(F.when(is_closed, pd)).alias("closed_date"),
        F.max(F.when(is_open, pd)).alias("_last_open"),
    )
    return agg.select(
        "transaction_id",
        "loads",
        "first_status",
        "last_status",
        "closed_date",
        F.coalesce(F.col("_last_open") > F.col("closed_date"), F.lit(False)).alias("reopened"),
    )


def rate_daily_change(rates: DataFrame, target: str = "EUR") -> DataFrame:
    """Each currency's rate to ``target`` against its previous snapshot that had it."""
    r = (
        rates.where((F.col("to_currency") == F.lit(target)) & F.col("rate").isNotNull())
        .groupBy("from_currency", "partition_date")
        .agg(F.min("rate").alias("rate"))
    )
    w = Window.partitionBy("from_currency").orderBy("partition_date")
    out = r.withColumn("previous_date", F.lag("partition_date").over(w)).withColumn(
        "previous_rate", F.lag("rate").over(w)
    )
    return out.select(
        "from_currency",
        "partition_date",
        "rate",
        "previous_date",
        "previous_rate",
        ((F.col("rate").cast("double") / F.col("previous_rate").cast("double") - 1) * 100).alias("change_pct"),
    )


def partition_lag_profile(ledger: DataFrame) -> DataFrame:
    """Rows and distinct ids per number of days between initiation and load."""
    valid = ledger.where(is_iso_date("partition_date"))
    lag = F.datediff(F.try_to_date("partition_date", "yyyy-MM-dd"), F.col("initiation_date")).cast("int")
    return (
        valid.select(lag.alias("lag_days"), "transaction_id")
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("transaction_id").alias("ids"))
    )
