"""Source tables: Parquet reads and binding to the declared schemas.

``bind_schema`` finds every declared column by name, casts it to its declared
type and drops the rest; a missing column or a value that cannot take its type
fails the job.  The check is an expression (``raise_error``), so it holds
whether or not the session runs in ANSI mode, and it adds no extra pass.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backstop.functions.dates import is_iso_date
from backstop.schemas import FEED, LEDGER, RATES, REGISTRY, SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column."""


def _fits(src: Column, src_type: T.DataType, dst_type: T.DataType, name: str) -> Column:
    """``src`` as ``dst_type``; a value that would change on the way fails."""
    cast = src.try_cast(dst_type)
    # Text has no single spelling of a number, so it is compared as a wide decimal.
    text_number = isinstance(src_type, T.StringType) and isinstance(dst_type, T.DecimalType)
    same = src.try_cast("decimal(38,18)") == cast if text_number else cast.try_cast(src_type) == src
    if isinstance(src_type, T.StringType) and not text_number:
        # A cast to a date would cut off a time behind it.
        same = is_iso_date(src) if isinstance(dst_type, T.DateType) else F.lit(True)
    return F.when(
        src.isNotNull() & (cast.isNull() | ~F.coalesce(same, F.lit(False))),
        F.raise_error(F.concat(F.lit(f"column {name} cannot take type {dst_type.simpleString()}: "), src.cast("string"))),
    ).otherwise(cast)


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, cast and checked.

    A date-typed column declared as text (a partition column read back from a
    folder) is turned into ISO text.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"missing columns: {', '.join(missing)}")
    out = []
    for f in schema.fields:
        src_type = present[f.name]
        c = F.col(f.name)
        if src_type == f.dataType:
            out.append(c)
        elif isinstance(f.dataType, T.StringType) and isinstance(src_type, T.DateType):
            out.append(F.date_format(c, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(c.cast("string").alias(f.name))
        else:
            out.append(_fits(c, src_type, f.dataType, f.name).alias(f.name))
    return df.select(*out)


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet file or folder bound to ``schema``.

    A folder partitioned by a text column (``partition_date=2025-01-01/``) is
    read with that column as text, so filters on it stay partition filters and
    prune folders at listing time instead of being applied to a cast.
    """
    df = spark.read.parquet(path)
    declared = {f.name: f.dataType for f in schema.fields}
    retyped = [
        T.StructField(f.name, declared[f.name], f.nullable)
        if f.name in declared and isinstance(declared[f.name], T.StringType)
        and isinstance(f.dataType, (T.DateType, T.TimestampType, T.IntegerType, T.LongType))
        else f
        for f in df.schema.fields
    ]
    if retyped != list(df.schema.fields):
        df = spark.read.schema(T.StructType(retyped)).parquet(path)
    return bind_schema(df, schema)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` (a file or a partitioned folder)
    bound to its declared schema."""
    return read_parquet_table(spark, table_path(source_dir, name), SCHEMAS[name])


@dataclass
class Sources:
    """The three report inputs plus the feed, read lazily from one folder."""

    spark: SparkSession
    source_dir: str

    # Each table is listed and bound once per Sources object; DataFrames are
    # immutable plans, so sharing one between several queries is safe.

    @cached_property
    def ledger(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "txn_ledger")

    @cached_property
    def registry(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "receiver_registry")

    @cached_property
    def rates(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "fx_rates")

    @cached_property
    def limits(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "guarantor_limits")

    @cached_property
    def closings(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "txn_closings")

    @cached_property
    def feed(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "txn_feed")


__all__ = ["bind_schema", "read_table", "Sources", "SchemaMismatch", "LEDGER", "REGISTRY", "RATES", "FEED"]
