"""Scoring and forecasting jobs built on Spark built-ins and Spark ML."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstop.functions.dates import is_iso_date, month_ends, resolve_report_date
from backstop.functions.guarantors import strict_guarantors
from backstop.functions.ordering import ascending_nulls_last, first_per_key
from backstop.operators.selection import LEDGER_TIE_BREAK
from backstop.session import cut_lineage

# Modified z-score (Iglewicz and Hoaglin): 0.6745 * (x - median) / MAD, with
# |score| above 3.5 marking an outlier.
MAD_SCALE = 0.6745
OUTLIER_SCORE = 3.5


def amount_anomaly_scores(current_ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Score each transaction's amount against the amounts of the same sender
    in the same currency.

    Median and median absolute deviation per (sender, currency) come from
    ``percentile_approx``, a mergeable sketch computed map-side, so a sender
    with a large share of the ledger is summarised on every executor before
    one small row per group is shuffled.  Groups whose MAD is 0 score 0 for
    amounts at the median and are not scored otherwise.
    """
    rows = current_ledger.where(F.col("amount").isNotNull()).select(
        "transaction_id", "sender_name", "currency", F.col("amount").cast("double").alias("amount")
    )
    keys = ["sender_name", "currency"]

    def same_group(stats: DataFrame) -> DataFrame:
        # Group keys renamed so the join back is unambiguous; nulls form groups.
        return stats.withColumnRenamed("sender_name", "_s").withColumnRenamed("currency", "_c")

    def on_group():
        return F.col("sender_name").eqNullSafe(F.col("_s")) & F.col("currency").eqNullSafe(F.col("_c"))

    med = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.percentile_approx("amount", 0.5, accuracy).alias("median_amount"),
    )
    with_med = rows.join(same_group(med), on_group()).drop("_s", "_c")
    mad = with_med.groupBy(*keys).agg(
        F.percentile_approx(F.abs(F.col("amount") - F.col("median_amount")), 0.5, accuracy).alias("mad")
    )
    scored = with_med.join(same_group(mad), on_group()).drop("_s", "_c")
    deviation = F.col("amount") - F.col("median_amount")
    score = (
        F.when(F.col("mad") > 0, F.lit(MAD_SCALE) * deviation / F.col("mad"))
        .when(deviation == 0, F.lit(0.0))
    )
    return scored.withColumn("score", score).withColumn(
        "is_outlier", F.coalesce(F.abs(F.col("score")) > F.lit(OUTLIER_SCORE), F.lit(False))
    )


def closure_candidates(ledger: DataFrame, horizon_days: int = 30) -> DataFrame:
    """One row per transaction: its first OPEN load, labelled 1 when a CLOSED
    load of the same id follows within ``horizon_days`` days, else 0.

    ``window_over`` tells whether the whole label window lies inside the
    ledger's history; before that, a transaction not closed yet has a null label.
    """
    valid = ledger.where(is_iso_date("partition_date"))
    last_load = valid.agg(F.max(F.try_to_date("partition_date", "yyyy-MM-dd"))).scalar()
    order = [F.col("partition_date")]
    for c in LEDGER_TIE_BREAK:
        order += ascending_nulls_last(c)
    opens = first_per_key(
        valid.where(F.col("status") == F.lit("OPEN")), ["transaction_id"], order,
        [c for c in ledger.columns if c != "transaction_id"],
    )
    closes = valid.where(F.col("status") == F.lit("CLOSED")).select(
        F.col("transaction_id").alias("_cid"), F.try_to_date("partition_date", "yyyy-MM-dd").alias("_closed")
    )
    opened = F.try_to_date("partition_date", "yyyy-MM-dd")
    labelled = opens.join(
        closes,
        (F.col("transaction_id") == F.col("_cid"))
        & (F.col("_closed") > opened)
        & (F.col("_closed") <= F.date_add(opened, horizon_days)),
        "left",
    ).groupBy(*opens.columns).agg(F.max(F.col("_cid").isNotNull().cast("int")).alias("label"))
    entries = strict_guarantors("guarantors")
    window_over = F.date_add(opened, horizon_days) <= last_load
    return labelled.select(
        "transaction_id",
        F.col("partition_date").alias("observed_date"),
        window_over.alias("window_over"),
        F.when(window_over | (F.col("label") == 1), F.col("label").cast("double")).alias("label"),
        F.log1p(F.abs(F.coalesce(F.col("amount").cast("double"), F.lit(0.0)))).alias("log_amount"),
        F.coalesce(F.col("amount") < 0, F.lit(False)).cast("double").alias("negative_amount"),
        F.coalesce(F.size(entries), F.lit(-1)).cast("double").alias("guarantors"),
        F.datediff(opened, F.col("initiation_date")).cast("double").alias("load_lag_days"),
        F.coalesce(F.lower(F.trim("txn_type")), F.lit("none")).alias("txn_class"),
        F.coalesce(F.col("country"), F.lit("none")).alias("country"),
        F.coalesce(F.col("currency"), F.lit("none")).alias("currency"),
    )


def closure_examples(ledger: DataFrame, horizon_days: int = 30) -> DataFrame:
    """The candidates to learn from: those whose label window is over, so a
    recent open transaction is never counted as "not closed"."""
    return closure_candidates(ledger, horizon_days).where("window_over").drop("window_over")


def closure_pipeline() -> Pipeline:
    cats = ["txn_class", "country", "currency"]
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["log_amount", "negative_amount", "guarantors", "load_lag_days"] + [f"{c}_vec" for c in cats],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def closure_propensity(ledger: DataFrame, horizon_days: int = 30, test_fraction: float = 0.2, seed: int = 7):
    """Train on a random part of the examples and score every transaction.

    Returns (scores, held-out AUC): scores has transaction_id, observed_date,
    label (null while the outcome is open), split ('train', 'test', or 'recent'
    where the horizon is not over yet) and score, the probability of closing
    within the horizon.
    """
    # Fitting and scoring read the candidates many times, so they are worked out once.
    candidates = cut_lineage(closure_candidates(ledger, horizon_days))
    examples, recent = (candidates.where(c).drop("window_over") for c in ("window_over", "NOT window_over"))
    train, test = examples.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    model = closure_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    parts = [part.withColumn("split", F.lit(name)) for name, part in (("train", train), ("test", test), ("recent", recent))]
    scored = model.transform(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    out = scored.select(
        "transaction_id", "observed_date", "label", "split",
        vector_to_array("probability")[1].alias("score"),
    )
    return out, auc


def exposure_trend(history: DataFrame, next_month_end: str, n_months: int) -> DataFrame:
    """Linear-trend forecast of each (guarantor, country) total for the next
    month-end from its month-end history.

    ``history`` holds guarantor_name, country, month_index (0 to
    ``n_months - 1``) and total.  A month without a row counts as a total of 0,
    so every group is forecast for the same month.  The least-squares line
    needs two sums per group, taken in one aggregate; with one month of history
    its total is carried forward.
    """
    x, y = F.col("month_index").cast("double"), F.col("total")
    agg = history.groupBy("guarantor_name", "country").agg(
        F.count(F.lit(1)).alias("months"), F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"),
        F.coalesce(F.sum(F.when(F.col("month_index") == n_months - 1, y)), F.lit(0.0)).alias("last_total"),
    )
    sx = n_months * (n_months - 1) / 2
    spread = n_months * sum(i * i for i in range(n_months)) - sx * sx
    slope = (n_months * F.col("sxy") - sx * F.col("sy")) / spread if spread else F.lit(0.0)
    return agg.withColumn("slope", slope).select(
        "guarantor_name", "country", "months", "last_total", "slope",
        F.lit(next_month_end).alias("forecast_date"),
        ((F.col("sy") - F.col("slope") * sx) / n_months + F.col("slope") * n_months).alias("forecast_total"),
    )


def forecast_history_dates(report_date: str, months: int = 12) -> list[str]:
    """The last ``months`` month-ends on or before D."""
    d = _dt.date.fromisoformat(resolve_report_date(report_date))
    start = _dt.date(d.year - months // 12 - 1, d.month, 1).isoformat()
    return month_ends(start, d.isoformat())[-months:]


def forecast_from_reports(reports: DataFrame, report_date: str, months: int = 12) -> DataFrame:
    """Trend forecast for the month-end after the last of ``months`` month-ends
    up to D, from a table of reports (report columns, ``partition_date`` = the
    report date)."""
    dates = forecast_history_dates(report_date, months)
    index = {d: i for i, d in enumerate(dates)}
    last = _dt.date.fromisoformat(dates[-1])
    following = month_ends((last + _dt.timedelta(days=1)).isoformat(), (last + _dt.timedelta(days=62)).isoformat())[0]
    position = F.element_at(F.create_map(*[x for d, i in index.items() for x in (F.lit(d), F.lit(i))]),
                            F.col("partition_date"))
    total = sum((F.col(f"{c}_sum") for c in ("class_a", "class_b", "class_c", "class_d")), F.lit(0.0))
    history = reports.where(F.col("partition_date").isin(*dates)).select(
        "guarantor_name", "country", position.alias("month_index"), total.alias("total")
    )
    return exposure_trend(history, following, len(dates))
