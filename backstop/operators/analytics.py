"""Views built on the report chain: rankings, subtotals, flows and diffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backstop.config import DEFAULT_BROADCAST_ROWS
from backstop.functions.dates import resolve_report_date
from backstop.functions.guarantors import strict_guarantors
from backstop.functions.ordering import with_computed_once
from backstop.operators.joins import join_dimension
from backstop.schemas import CLASSES, CONVERTED_AMOUNT, MEASURES


def report_total(report: DataFrame) -> Column:
    """Sum of the four class sums of a report row."""
    return sum((F.col(f"{c}_sum") for c in CLASSES), F.lit(0.0))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, salt_buckets: int = 64
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with ``rank`` added.

    Two rounds: first the top k inside (group, hash bucket of the row), then the
    top k of those survivors per group.  A group holding a large share of the
    rows is thus ranked by many tasks, and the final window sees at most
    ``k * salt_buckets`` rows per group.
    """
    salt = F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % F.lit(salt_buckets)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.drop("_salt", "_r").withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)


def top_guarantors(report: DataFrame, k: int = 10) -> DataFrame:
    """The k guarantors with the largest total per country; ties by name."""
    totals = report.select("country", "guarantor_name", report_total(report).alias("total"))
    ranked = top_k_per_group(totals, ["country"], [F.col("total").desc(), F.col("guarantor_name").asc()], k)
    return ranked.select("country", F.col("rank").cast("int"), "guarantor_name", "total")


def guarantor_concentration(report: DataFrame) -> DataFrame:
    """Per country: number of guarantors, total, top share and HHI.

    HHI = sum((t / T)^2) = sum(t^2) / T^2, so everything is one aggregate.
    """
    t = report_total(report)
    agg = report.groupBy("country").agg(
        F.count(F.lit(1)).alias("guarantors"),
        F.sum(t).alias("country_total"),
        F.max(t).alias("_top"),
        F.sum(t * t).alias("_sq"),
    )
    ct = F.col("country_total")
    return agg.select(
        "country",
        "guarantors",
        ct,
        F.when(ct != 0, F.col("_top") / ct).alias("top_share"),
        F.when(ct != 0, F.col("_sq") / (ct * ct)).alias("hhi"),
    )


def _class_lower(allocations: DataFrame) -> DataFrame:
    return allocations.withColumn("txn_class", F.lower("txn_type"))


def exposure_rollup(allocations: DataFrame) -> DataFrame:
    """Country x class totals with country subtotals and a grand total."""
    a = _class_lower(allocations)
    agg = a.rollup("country", "txn_class").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("allocations"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return agg.select(level.cast("int").alias("level"), "country", "txn_class", "allocations", "amount")


def exposure_cube(allocations: DataFrame) -> DataFrame:
    """Totals over every subset of {country, currency, class}; grouping_id has
    4 for country, 2 for currency and 1 for class when rolled up."""
    a = _class_lower(allocations)
    agg = a.cube("country", "currency", "txn_class").agg(
        F.grouping_id().alias("grouping_id"),
        F.count(F.lit(1)).alias("allocations"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
    )
    return agg.select(
        F.col("grouping_id").cast("int"), "country", "currency", "txn_class", "allocations", "amount"
    )


def receiver_exposure(converted: DataFrame) -> DataFrame:
    """Per (receiver, country): transactions, euro amount, guaranteed euros and
    distinct guarantors.

    The guaranteed amount of a transaction is summed inside its own list with
    a higher-order function, so only the distinct-guarantor count needs the
    exploded entries; it is a two-level aggregate, not a collected set.
    """
    converted = with_computed_once(converted, "_parsed", strict_guarantors("guarantors"))
    entries = F.col("_parsed")
    amount_d = F.col("amount").cast("double")
    per_txn = converted.select(
        "receiver_name",
        "country",
        F.col("amount"),
        F.aggregate(
            F.transform(F.coalesce(entries, F.array()), lambda e: amount_d * e["percentage"].cast("double")),
            F.lit(None).cast("double"),
            lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + x),
        ).alias("_guaranteed"),
        entries.alias("_entries"),
    )
    totals = per_txn.groupBy("receiver_name", "country").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(F.col("amount").cast("double")), F.lit(0.0)).alias("amount_eur"),
        F.coalesce(F.sum("_guaranteed"), F.lit(0.0)).alias("guaranteed_eur"),
    )
    names = (
        per_txn.select("receiver_name", "country", F.explode("_entries.name").alias("_name"))
        .groupBy("receiver_name", "country")
        .agg(F.count_distinct("_name").alias("guarantors"))
    )
    joined = totals.join(
        names.withColumnRenamed("receiver_name", "_r").withColumnRenamed("country", "_c"),
        (F.col("receiver_name").eqNullSafe(F.col("_r"))) & (F.col("country").eqNullSafe(F.col("_c"))),
        "left",
    )
    return joined.select(
        "receiver_name",
        "country",
        "transactions",
        "amount_eur",
        "guaranteed_eur",
        F.coalesce(F.col("guarantors"), F.lit(0)).cast("bigint").alias("guarantors"),
    )


def sender_receiver_flows(converted: DataFrame) -> DataFrame:
    """Euro flows per (sender, receiver) of the converted transactions."""
    return converted.groupBy("sender_name", "receiver_name").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(F.col("amount").cast("double")), F.lit(0.0)).alias("amount_eur"),
        F.min("initiation_date").alias("first_initiation"),
        F.max("initiation_date").alias("last_initiation"),
    )


def exposure_by_initiation_month(allocations: DataFrame) -> DataFrame:
    """Allocations and their euro amount per guarantor and initiation month."""
    return (
        allocations.withColumn("initiation_month", F.trunc("initiation_date", "month"))
        .groupBy("guarantor_name", "initiation_month")
        .agg(
            F.count(F.lit(1)).alias("allocations"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
        )
    )


def guarantor_co_exposure(allocations: DataFrame) -> DataFrame:
    """Unordered pairs of guarantors listed together, with the number of such
    transactions and their converted amount (each transaction once).

    Pairs come from a self-join of each transaction's distinct names on the
    transaction id; a list of n distinct names yields its n(n-1)/2 pairs, which
    is exactly the output's own grain, and the pair totals are pre-aggregated
    map-side before the shuffle on the pair.
    """
    names = allocations.select("transaction_id", "guarantor_name", "converted_amount").distinct()
    a = names.select("transaction_id", F.col("guarantor_name").alias("guarantor_a"), "converted_amount")
    b = names.select(F.col("transaction_id").alias("_t"), F.col("guarantor_name").alias("guarantor_b"))
    pairs = a.join(b, (F.col("transaction_id") == F.col("_t")) & (F.col("guarantor_a") < F.col("guarantor_b")))
    return pairs.groupBy("guarantor_a", "guarantor_b").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(F.col("converted_amount").cast("double")), F.lit(0.0)).alias("amount_eur"),
    )


def month_over_month(report_now: DataFrame, report_before: DataFrame) -> DataFrame:
    """Full match of two reports on (guarantor, country) with the change of total."""
    now = report_now.select(
        F.col("guarantor_name").alias("_gn"), F.col("country").alias("_cn"), report_total(report_now).alias("total_now")
    )
    before = report_before.select(
        F.col("guarantor_name").alias("_gb"),
        F.col("country").alias("_cb"),
        report_total(report_before).alias("total_before"),
    )
    j = now.join(before, F.col("_gn").eqNullSafe(F.col("_gb")) & F.col("_cn").eqNullSafe(F.col("_cb")), "full")
    present_now = F.col("total_now").isNotNull()
    tn = F.coalesce(F.col("total_now"), F.lit(0.0))
    tb = F.coalesce(F.col("total_before"), F.lit(0.0))
    return j.select(
        F.when(present_now, F.col("_gn")).otherwise(F.col("_gb")).alias("guarantor_name"),
        F.when(present_now, F.col("_cn")).otherwise(F.col("_cb")).alias("country"),
        tn.alias("total_now"),
        tb.alias("total_before"),
        (tn - tb).alias("delta"),
    )


def report_paths_diff(df_report: DataFrame, sql_report: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Pairs where two reports disagree: present in one only, or a measure
    differing by more than ``rel_tol`` relative."""
    left = df_report.select(
        F.col("guarantor_name").alias("_g1"), F.col("country").alias("_c1"),
        *[F.col(m).alias(f"df_{m}") for m in MEASURES], F.lit(True).alias("_in_df"),
    )
    right = sql_report.select(
        F.col("guarantor_name").alias("_g2"), F.col("country").alias("_c2"),
        *[F.col(m).alias(f"sql_{m}") for m in MEASURES], F.lit(True).alias("_in_sql"),
    )
    j = left.join(right, F.col("_g1").eqNullSafe(F.col("_g2")) & F.col("_c1").eqNullSafe(F.col("_c2")), "full")
    in_df = F.coalesce(F.col("_in_df"), F.lit(False))
    in_sql = F.coalesce(F.col("_in_sql"), F.lit(False))
    differs = F.lit(False)
    for m in MEASURES:
        a, b = F.col(f"df_{m}"), F.col(f"sql_{m}")
        scale = F.greatest(F.abs(a), F.abs(b))
        differs = differs | (F.abs(a - b) > F.lit(rel_tol) * scale)
    only_in = F.when(in_df & ~in_sql, F.lit("df")).when(in_sql & ~in_df, F.lit("sql"))
    out = j.where((in_df != in_sql) | differs)
    return out.select(
        F.when(in_df, F.col("_g1")).otherwise(F.col("_g2")).alias("guarantor_name"),
        F.when(in_df, F.col("_c1")).otherwise(F.col("_c2")).alias("country"),
        only_in.alias("only_in"),
        *[F.col(f"df_{m}") for m in MEASURES],
        *[F.col(f"sql_{m}") for m in MEASURES],
    )


def late_loads(open_txn: DataFrame, report_date: str) -> DataFrame:
    """Open transactions whose surviving load is dated after D."""
    d = resolve_report_date(report_date)
    return open_txn.where(F.col("partition_date") > F.lit(d)).select(
        "transaction_id",
        "initiation_date",
        "partition_date",
        F.datediff(F.try_to_date("partition_date", "yyyy-MM-dd"), F.lit(d).cast("date")).cast("int").alias("lag_days"),
    )


def unregistered_receivers(
    open_txn: DataFrame, registry_now: DataFrame, max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """(receiver, country) pairs of open transactions the registry check drops,
    and whether the account is listed under another country."""
    keys = registry_now.select(F.col("receiver_account").alias("_acct"), F.col("country").alias("_ctry"))
    cond = (F.col("receiver_name") == F.col("_acct")) & (F.col("country") == F.col("_ctry"))
    dropped = join_dimension(open_txn, keys, cond, "left_anti", max_broadcast_rows)
    accounts = registry_now.select(F.col("receiver_account").alias("_acct"), F.lit(True).alias("_listed"))
    flagged = join_dimension(dropped, accounts, F.col("receiver_name") == F.col("_acct"), "left", max_broadcast_rows)
    return flagged.groupBy("receiver_name", "country").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.max("_listed"), F.lit(False)).alias("account_listed"),
    )


def unconverted_by_currency(unconverted_txn: DataFrame) -> DataFrame:
    """Registered transactions without a current rate, per currency."""
    return unconverted_txn.groupBy("currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("amount"),
    )


def rate_validity(rates: DataFrame, target: str = "EUR") -> DataFrame:
    """Per currency and snapshot with a non-null rate to ``target``: the rate
    (smallest of the snapshot) valid from that snapshot until the next one
    holding the currency."""
    r = (
        rates.where((F.col("to_currency") == F.lit(target)) & F.col("rate").isNotNull())
        .groupBy("from_currency", "partition_date")
        .agg(F.min("rate").alias("rate"))
    )
    w = Window.partitionBy("from_currency").orderBy("partition_date")
    return r.withColumn("valid_to", F.lead("partition_date").over(w))


def rate_asof_conversion(
    registered: DataFrame,
    rates: DataFrame,
    target: str = "EUR",
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    last_day: Column | None = None,
) -> DataFrame:
    """Convert each transaction at the rate in force on its own initiation date.

    An as-of join written as an equi-join on (currency, month) plus a range
    filter: each validity interval of a rate is listed under every calendar
    month it overlaps, so a transaction only meets the few intervals of its
    own month instead of the currency's whole history.
    """
    valid = rate_validity(rates, target)
    start = F.try_to_date("partition_date", "yyyy-MM-dd")
    # The interval [partition_date, valid_to) covers months up to the day before valid_to;
    # an open interval runs to the end of the data.
    # The open interval of a currency's newest rate runs to ``last_day``: any
    # bound on the transactions' initiation dates (a lazy scalar subquery; by
    # default over the transactions themselves, cheaper over the raw ledger).
    last_init = last_day if last_day is not None else registered.agg(F.max("initiation_date")).scalar()
    end = F.coalesce(F.date_sub(F.try_to_date("valid_to", "yyyy-MM-dd"), 1), last_init)
    first_month = F.trunc(start, "month")
    last_month = F.greatest(first_month, F.coalesce(F.trunc(end, "month"), first_month))
    bucketed = valid.where(start.isNotNull()).select(
        F.col("from_currency").alias("_cur"),
        F.col("partition_date").alias("rate_date"),
        "rate",
        F.col("valid_to").alias("_to"),
        F.explode(F.sequence(first_month, last_month, F.expr("interval 1 month"))).alias("_month"),
    )
    txn = registered.select(
        "transaction_id", "currency", "initiation_date", "amount",
        F.trunc("initiation_date", "month").alias("_tm"),
        F.date_format("initiation_date", "yyyy-MM-dd").alias("_init"),
    )
    cond = (
        (F.col("currency") == F.col("_cur"))
        & (F.col("_tm") == F.col("_month"))
        & (F.col("rate_date") <= F.col("_init"))
        & (F.col("_to").isNull() | (F.col("_to") > F.col("_init")))
    )
    j = join_dimension(txn, bucketed, cond, "inner", max_broadcast_rows)
    return j.select(
        "transaction_id",
        "currency",
        "initiation_date",
        "rate_date",
        "rate",
        (F.col("amount") * F.col("rate")).cast(CONVERTED_AMOUNT).alias("amount_eur"),
    )


def uncovered_exposure(converted: DataFrame) -> DataFrame:
    """Per country: the converted open book, the part its guarantors back and
    the part no guarantor backs.

    ``guaranteed_eur`` sums amount x share over strictly valid lists, so it
    reconciles with the report's class sums; a transaction whose list is
    invalid or empty is wholly unbacked.  ``uncovered_eur`` is the book minus
    the guaranteed amount (negative where shares add up to more than 1).
    """
    parsed = with_computed_once(converted, "_parsed", strict_guarantors("guarantors"))
    amount_d = F.col("amount").cast("double")
    guaranteed = F.aggregate(
        F.transform(F.coalesce(F.col("_parsed"), F.array()), lambda e: amount_d * e["percentage"].cast("double")),
        F.lit(0.0),
        lambda acc, x: acc + F.coalesce(x, F.lit(0.0)),
    )
    per_txn = parsed.select(
        "country",
        F.coalesce(amount_d, F.lit(0.0)).alias("_amount"),
        guaranteed.alias("_guaranteed"),
        F.coalesce(F.size("_parsed") > 0, F.lit(False)).alias("_backed"),
    )
    agg = per_txn.groupBy("country").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(~F.col("_backed"), 1)).alias("unbacked_transactions"),
        F.sum("_amount").alias("amount_eur"),
        F.sum("_guaranteed").alias("guaranteed_eur"),
    )
    return agg.select(
        "country", "transactions", "unbacked_transactions", "amount_eur", "guaranteed_eur",
        (F.col("amount_eur") - F.col("guaranteed_eur")).alias("uncovered_eur"),
    )
