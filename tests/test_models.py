"""Scores and forecasts against brute-force answers and held-out accuracy."""

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from backstop import jobs
from backstop.operators import models, selection
from backstop.sources.tables import Sources
from tests import rows as R


def _lower_median(values):
    values = sorted(values)
    return values[max(0, math.ceil(0.5 * len(values)) - 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_anomaly_scores_match_brute_force(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    got = {r.transaction_id: r for r in jobs.amount_anomaly_scores(spark, src).collect()}
    cur = selection.dedup_by_key(Sources(spark, src).ledger).where(F.col("amount").isNotNull()).toPandas()
    cur["amount"] = cur["amount"].astype(float)
    for (_, _), grp in cur.groupby(["sender_name", "currency"], dropna=False):
        med = _lower_median(list(grp["amount"]))
        mad = _lower_median([abs(a - med) for a in grp["amount"]])
        for tid, amount in zip(grp["transaction_id"], grp["amount"]):
            r = got[tid]
            assert r.history_rows == len(grp) and r.median_amount == med and r.mad == pytest.approx(mad)
            if mad > 0:
                assert r.score == pytest.approx(0.6745 * (amount - med) / mad)
            elif amount == med:
                assert r.score == 0
            else:
                assert r.score is None
    assert len(got) == len(cur)


def test_closure_model_learns_a_planted_signal(spark):
    # Made-up ledger: class D transactions are closed 10 days after opening,
    # others stay open.
    rng = random.Random(3)
    rows = []
    start = dt.date(2024, 1, 1)
    for i in range(3000):
        opened = start + dt.timedelta(days=rng.randrange(300))
        cls = rng.choice(["CLASS_A", "CLASS_B", "CLASS_C", "CLASS_D"])
        rows.append(R.txn(f"T{i}", cls=cls, initiated=opened.isoformat(), partition=opened.isoformat()))
        if cls == "CLASS_D" or rng.random() < 0.02:
            closed = (opened + dt.timedelta(days=10)).isoformat()
            rows.append(R.txn(f"T{i}", cls=cls, status="CLOSED", initiated=opened.isoformat(), partition=closed))
    rows.append(R.txn("LAST", initiated="2024-12-31", partition="2024-12-31"))
    scores, auc = models.closure_propensity(R.ledger(spark, rows))
    assert auc > 0.9
    test = scores.where(F.col("split") == "test").toPandas()
    assert len(test) > 300 and test["score"].between(0, 1).all()


def test_closure_examples_respect_the_horizon(spark):
    ledger = R.ledger(spark, [
        R.txn("A", partition="2025-01-01", initiated="2025-01-01"),
        R.txn("A", status="CLOSED", partition="2025-01-20", initiated="2025-01-01"),
        R.txn("B", partition="2025-01-01", initiated="2025-01-01"),
        R.txn("B", status="CLOSED", partition="2025-03-01", initiated="2025-01-01"),
        R.txn("C", partition="2025-02-20", initiated="2025-02-20"),
        R.txn("Z", partition="2025-03-10", initiated="2025-03-10"),
    ])
    got = {r.transaction_id: r.label for r in models.closure_examples(ledger, 30).collect()}
    assert got == {"A": 1.0, "B": 0.0}


def test_recent_open_transactions_are_scored(spark):
    # Made-up ledger: every third transaction closes after 10 days; the last month's horizon is not over.
    start, rows = dt.date(2025, 1, 1), []
    for i in range(90):
        opened, closed = (start + dt.timedelta(days=i)).isoformat(), start + dt.timedelta(days=i + 10)
        rows.append(R.txn(f"T{i}", initiated=opened, partition=opened))
        if i % 3 == 0 and closed < start + dt.timedelta(days=90):
            rows.append(R.txn(f"T{i}", status="CLOSED", initiated=opened, partition=closed.isoformat()))
    scores, _ = models.closure_propensity(R.ledger(spark, rows))
    got = {int(r.transaction_id[1:]): r for r in scores.collect()}
    assert sorted(got) == list(range(90)) and all(0 <= r.score <= 1 for r in got.values())
    assert {i for i, r in got.items() if r.split == "recent"} == set(range(60, 90))
    assert all(got[i].label == (1.0 if i % 3 == 0 and i < 80 else None if i >= 60 else 0.0) for i in got)


def test_scoring_does_not_read_the_ledger_again(spark, scratch):
    # Made-up ledger: every other transaction closes after 5 days.
    rows = [R.txn(f"T{i}", partition="2025-01-01", initiated="2025-01-01") for i in range(60)]
    rows += [R.txn(f"T{i}", status="CLOSED", partition="2025-01-06", initiated="2025-01-01") for i in range(0, 60, 2)]
    rows.append(R.txn("LAST", partition="2025-03-01", initiated="2025-03-01"))
    R.ledger(spark, rows).write.parquet(f"{scratch}/ledger")
    scores, _ = models.closure_propensity(spark.read.parquet(f"{scratch}/ledger"))
    assert scores.inputFiles() == [] and scores.count() == 61


def test_closure_scores_are_calibrated_on_the_ledger(spark, data_root):
    scores, auc = models.closure_propensity(Sources(spark, os.path.join(data_root, "sf0.01")).ledger)
    test = scores.where(F.col("split") == "test").toPandas()
    assert 0.0 <= auc <= 1.0
    assert abs(test["score"].mean() - test["label"].mean()) < 0.02


def test_forecast_matches_least_squares(spark):
    hist = [("G", "ES", i, 100.0 + 10 * i + (3 if i % 2 else -3)) for i in range(6)] + [("H", "US", 0, 5.0)]
    df = spark.createDataFrame(hist, "guarantor_name string, country string, month_index int, total double")
    got = {(r.guarantor_name, r.country): r for r in models.exposure_trend(df, "2025-03-31", 6).collect()}
    xs = np.arange(6)
    ys = np.array([h[3] for h in hist[:6]])
    slope, intercept = np.polyfit(xs, ys, 1)
    assert got[("G", "ES")].slope == pytest.approx(slope)
    assert got[("G", "ES")].forecast_total == pytest.approx(intercept + slope * 6)
    # Absent months count as 0, and the forecast is for the same month.
    slope, intercept = np.polyfit(xs, [5.0, 0, 0, 0, 0, 0], 1)
    gone = got[("H", "US")]
    assert gone.forecast_total == pytest.approx(intercept + slope * 6) and (gone.months, gone.last_total) == (1, 0.0)


def test_forecast_job_uses_month_end_reports(spark, small_dir):
    out = jobs.exposure_forecast(spark, small_dir, "2025-02-25", months=3)
    assert {r.forecast_date for r in out.collect()} <= {"2025-02-28"}
    assert out.where(F.col("months") > 3).count() == 0
