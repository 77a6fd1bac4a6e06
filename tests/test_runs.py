"""Report runs: append, replace-by-date, resumable backfill, JDBC, file ingest."""

import os

from backstop import jobs
from backstop.schemas import REPORT
from backstop.session import work_root
from backstop.sources import files
from backstop.sources.files import read_report
from tests.frames import compare


def test_replacing_dates_writes_rows_once(spark, scratch):
    target = os.path.join(scratch, "g")
    report = lambda *dates: spark.createDataFrame([{"guarantor_name": "G", "country": "ES", "partition_date": d} for d in dates], REPORT)
    dates = ["2025-01-31", "2025-02-28", "2025-03-31"]
    files.write_report(report(*dates), target, "replace_dates", dates)
    kept = work_root(spark).removeprefix("file:")
    before = os.listdir(kept)
    # No rows for the first date now, the last one is not asked for.
    files.write_report(report(dates[1], dates[1]), target, "replace_dates", dates[:2])
    assert os.listdir(kept) == before
    assert [read_report(spark, target, d).count() for d in dates] == [0, 2, 1]


def test_overwrite_job_is_idempotent(spark, small_dir, scratch):
    target = os.path.join(scratch, "g")
    a = jobs.guarantee_report_overwrite(spark, small_dir, target=target).collect()
    b = jobs.guarantee_report_overwrite(spark, small_dir, target=target).collect()
    assert compare(a, b) is None and len(a) == len(b)


def test_ingest_quarantines_bad_rows(spark, scratch):
    from tests import rows as R

    # Made-up rows: one good, one with null columns, the others with bad load dates.
    ledger = R.ledger(spark, [R.txn("T1"), R.txn("T2", sender=None, amount=None), R.txn("T3", partition="2025-02-30"),
                              R.txn("T4", partition=""), R.txn("T5", partition=None)])
    src = os.path.join(scratch, "raw")
    ledger.write.parquet(src)
    target = os.path.join(scratch, "ingested")
    files.ingest_ledger_files(spark, src, target)
    good = files.read_ingested(spark, target)
    bad = {r.transaction_id: r.reason for r in files.read_ingested(spark, target, "quarantine").collect()}
    assert [r.transaction_id for r in good.collect()] == ["T1"]
    assert bad == {"T2": "sender_name,amount", "T3": "bad_partition_date", "T4": "bad_partition_date", "T5": "partition_date"}
    # No value is changed on the way.
    both = good.unionByName(files.read_ingested(spark, target, "quarantine").drop("reason"))
    assert compare(both.collect(), ledger.collect()) is None
