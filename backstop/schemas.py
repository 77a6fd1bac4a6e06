"""Declared schemas of the source tables and of the report."""

from pyspark.sql import types as T

AMOUNT = T.DecimalType(17, 4)
RATE = T.DecimalType(12, 8)
# Exact product of an amount and a rate: (17,4) x (12,8) needs (30,12); the
# report widens it to (38,12) so sums stay exact.
CONVERTED_AMOUNT = T.DecimalType(38, 12)
STRICT_SHARE = T.DecimalType(20, 10)
LENIENT_SHARE = T.DecimalType(5, 2)

LEDGER = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("guarantors", T.StringType()),
        T.StructField("sender_name", T.StringType()),
        T.StructField("receiver_name", T.StringType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount", AMOUNT),
        T.StructField("status", T.StringType()),
        T.StructField("initiation_date", T.DateType()),
        T.StructField("partition_date", T.StringType()),
    ]
)

REGISTRY = T.StructType(
    [
        T.StructField("receiver_account", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("partition_date", T.StringType()),
    ]
)

RATES = T.StructType(
    [
        T.StructField("from_currency", T.StringType()),
        T.StructField("to_currency", T.StringType()),
        T.StructField("rate", RATE),
        T.StructField("partition_date", T.StringType()),
    ]
)

FEED = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

# Columns the source declares NOT NULL.
LEDGER_REQUIRED = LEDGER_COLUMNS

CLASSES = ("class_a", "class_b", "class_c", "class_d")
MEASURES = [f"{c}_{m}" for c in CLASSES for m in ("sum", "avg")]
REPORT_COLUMNS = ["guarantor_name", "country", "partition_date"] + MEASURES

REPORT = T.StructType(
    [
        T.StructField("guarantor_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("partition_date", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

LIMITS = T.StructType(
    [
        T.StructField("guarantor_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("limit_eur", T.DecimalType(17, 2)),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)

CLOSINGS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("partition_date", T.StringType()),
    ]
)

SCHEMAS = {
    "txn_ledger": LEDGER,
    "receiver_registry": REGISTRY,
    "fx_rates": RATES,
    "txn_feed": FEED,
    "guarantor_limits": LIMITS,
    "txn_closings": CLOSINGS,
}
