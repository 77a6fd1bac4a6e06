"""A current-state copy of the ledger, merged in place with feed messages.

The table is stored as Parquet partitioned by a hash bucket of the
transaction id.  The number of buckets grows with the table and is stored in
its folder names, so a small feed rewrites a small part of it.  A merge rewrites only the buckets the feed touches
(copy-on-write): for each touched bucket the existing rows and the feed's
winning messages are combined, one row per id is kept, the result is
materialised in the checkpoint folder and then swapped in with a dynamic
partition overwrite.  Applying the same feed twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backstop.functions.ordering import descending_text_key, first_per_key
from backstop.schemas import LEDGER
from backstop.session import cut_lineage

STATE_COLUMNS = [f.name for f in LEDGER.fields if f.name != "partition_date"]
STATE = T.StructType(
    [f for f in LEDGER.fields if f.name != "partition_date"]
    + [
        T.StructField("source", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("buckets", T.IntegerType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
OUTPUT_COLUMNS = STATE_COLUMNS + ["source", "updated_at"]


MIN_BUCKETS = 64
ROWS_PER_BUCKET = 250_000


def buckets_for(rows: int) -> int:
    """The number of buckets for a table of about ``rows`` transactions."""
    return max(MIN_BUCKETS, -(-rows // ROWS_PER_BUCKET))


def _placed(rows: DataFrame, buckets: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("transaction_id"), F.lit(buckets)).cast("int")
    return rows.withColumns({"buckets": F.lit(buckets), "bucket": bucket}).select(*STATE.fieldNames())


def _writer(rows: DataFrame) -> DataFrameWriter:
    # One task for each bucket, so that a bucket is one file.
    return rows.repartition("bucket").write.partitionBy("buckets", "bucket")


def create_state(current_ledger: DataFrame, path: str, buckets: int = MIN_BUCKETS) -> None:
    """Write the ledger's current state (one row per id) as a new table at
    ``path``; an existing table there is an error, never overwritten."""
    rows = current_ledger.select(
        *STATE_COLUMNS,
        F.lit("ledger").alias("source"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("string").alias("message_id"),
    )
    _writer(_placed(rows, buckets)).mode("errorifexists").parquet(path)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATE).parquet(path)


def _winner_order():
    # Feed rows beat ledger rows; among feed rows the greatest updated_at,
    # then received_at, then message_id.
    return [
        F.col("source") != F.lit("feed"),
        F.col("updated_at").isNull(),
        -F.unix_micros("updated_at"),
        F.col("received_at").isNull(),
        -F.unix_micros("received_at"),
        descending_text_key("message_id"),
    ]


def merge_feed(spark: SparkSession, path: str, accepted: DataFrame) -> None:
    """Merge accepted feed messages into the state table at ``path``."""
    state = read_state(spark, path)
    stored = state.select("buckets").first()
    feed_rows = accepted.select(*STATE_COLUMNS, F.lit("feed").alias("source"), "updated_at", "received_at", "message_id")
    feed_rows = _placed(feed_rows, stored.buckets if stored else MIN_BUCKETS)
    touched = feed_rows.select("bucket").distinct()
    # At most one row for each bucket, so broadcasting it is bounded; the semi join on
    # the partition column lets Spark prune untouched buckets from the scan.
    existing = state.join(F.broadcast(touched), "bucket", "left_semi")
    combined = existing.unionByName(feed_rows)
    merged = first_per_key(
        combined, ["transaction_id"], _winner_order(), [c for c in STATE.fieldNames() if c != "transaction_id"]
    ).select(*STATE.fieldNames())
    staged = cut_lineage(merged)
    # Copy-on-write: only the touched bucket partitions are replaced, each by
    # its merged rows; every other bucket is left as it is.
    _writer(staged).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def current_state_view(spark: SparkSession, path: str) -> DataFrame:
    return read_state(spark, path).select(*OUTPUT_COLUMNS)
