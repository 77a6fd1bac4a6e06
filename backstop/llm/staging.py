"""Written intermediate tables and text access shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backstop.session import new_run_dir


# Longest list of ids shipped to every executor; a longer one is joined by a shuffle.
BROADCAST_IDS = 1_000_000
# Documents handed to Python at once.
TEXTS_PER_BATCH = 1000


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    Later steps start from the written files: a lost executor costs a re-read,
    and a join on the result gets fresh exchanges on both sides, which adaptive
    execution can split where one key holds many rows.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession, rows: int = TEXTS_PER_BATCH) -> None:
    """From now on hand at most ``rows`` rows at once to Python, so that a batch
    of long documents fits beside the executor's heap."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null counts as empty."""
    values = batch.column(batch.schema.get_field_index(column))
    return [v or b"" for v in values.cast(pa.binary()).to_pylist()]


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def without(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """``docs`` without the rows whose id stands in ``dropped``; rows without an id stay."""
    name = "dropped_id"
    while name in docs.columns:
        name += "_"
    ids = stage(dropped.select(F.col(id_col).alias(name)).distinct(), "dropped")
    few = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, F.col(id_col) == F.col(name), "left_anti")
