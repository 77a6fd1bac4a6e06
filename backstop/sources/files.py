"""Parquet sinks and the raw-file ingest of the ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backstop.functions.dates import is_iso_date, resolve_report_date
from backstop.schemas import LEDGER, LEDGER_COLUMNS, REPORT


def _report_files(spark: SparkSession, path: str) -> set[str]:
    try:
        return set(spark.read.schema(REPORT).parquet(path).inputFiles())
    except AnalysisException:
        return set()


def write_report(report: DataFrame, path: str, mode: str = "append", dates: Sequence[str] = ()) -> None:
    """Write report rows into a Parquet folder partitioned by ``partition_date``.

    ``mode="append"`` adds the rows (a rerun for the same date appends again);
    ``mode="replace_dates"`` replaces the partitions of the dates present in
    ``report`` and of ``dates``, and leaves every other date untouched.  The
    partition of a date of ``dates`` without rows is left with an empty file.
    """
    if mode == "append":
        report.write.partitionBy("partition_date").mode("append").parquet(path)
    elif mode == "replace_dates":
        spark = report.sparkSession
        before = _report_files(spark, path)
        report.write.partitionBy("partition_date").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
        # A date with rows has new files now.
        written = {f.rsplit("/", 2)[-2] for f in _report_files(spark, path) - before}
        for d in sorted(set(dates)):
            if f"partition_date={d}" not in written:
                empty = spark.createDataFrame([], report.drop("partition_date").schema)
                empty.coalesce(1).write.mode("overwrite").parquet(f"{path}/partition_date={d}")
    else:
        raise ValueError(f"unknown mode {mode!r}")


def read_report(spark: SparkSession, path: str, report_date: str | None = None) -> DataFrame:
    """Read a report folder back with ``partition_date`` as ISO text.

    The declared schema stops Spark from inferring the partition column as a
    date, and a date filter prunes the other partitions at listing time.
    """
    df = spark.read.schema(REPORT).parquet(path)
    if report_date is not None:
        df = df.where(F.col("partition_date") == F.lit(resolve_report_date(report_date)))
    return df.select(*REPORT.fieldNames())


def ledger_row_reason(columns=LEDGER_COLUMNS):
    """Null when a ledger row meets the source constraints, else the reason:
    its null columns in table order (comma separated), or 'bad_partition_date'."""
    nulls = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return F.when(nulls != F.lit(""), nulls).when(~is_iso_date("partition_date"), F.lit("bad_partition_date"))


def ingest_ledger_files(spark: SparkSession, source: str, target: str) -> dict[str, str]:
    """Load raw ledger files with the declared schema, split good rows from
    rows that break the source constraints, and store both in one pass.

    Rows land in ``target`` partitioned by ``outcome`` ('good' or
    'quarantine') and ``partition_date``, appended to what the target already
    holds, so each set of raw files is loaded once.  Quarantined rows share one
    partition and keep their date as sent in ``sent_date``: a folder name can't
    tell an empty text from null.  Returns the paths of the good and the
    quarantine tables.
    """
    raw = spark.read.schema(LEDGER).parquet(source)
    reason = ledger_row_reason()
    classified = raw.select(
        *(c for c in LEDGER_COLUMNS if c != "partition_date"),
        F.when(reason.isNull(), F.col("partition_date")).alias("partition_date"),
        F.when(reason.isNotNull(), F.col("partition_date")).alias("sent_date"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("good")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    classified.write.partitionBy("outcome", "partition_date").mode("append").parquet(target)
    return {"good": f"{target}/outcome=good", "quarantine": f"{target}/outcome=quarantine"}


INGESTED = T.StructType(
    [f for f in LEDGER.fields if f.name != "partition_date"]
    + [T.StructField(c, T.StringType()) for c in ("sent_date", "reason", "outcome", "partition_date")]
)


def read_ingested(spark: SparkSession, target: str, outcome: str = "good") -> DataFrame:
    """Rows of an ingest target with ``partition_date`` kept as text."""
    df = spark.read.schema(INGESTED).parquet(target).where(F.col("outcome") == F.lit(outcome))
    if outcome == "good":
        return df.select(*LEDGER_COLUMNS)
    return df.withColumn("partition_date", F.col("sent_date")).select(*LEDGER_COLUMNS, "reason")
