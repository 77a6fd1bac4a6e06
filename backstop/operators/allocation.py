"""Splitting each transaction across its guarantors.

One allocation per list entry (repeats kept): amount x share, with the share
not validated (negative shares and totals other than 1 stay as written).
Rejected, null and empty lists give no rows (``explode``, not ``explode_outer``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backstop.functions.guarantors import lenient_guarantors, strict_guarantors

ALLOCATION_COLUMNS = [
    "transaction_id",
    "guarantor_name",
    "share",
    "country",
    "currency",
    "txn_type",
    "partition_date",
    "amount",
]


def parse_strict(ledger: DataFrame) -> DataFrame:
    """Per ledger row: the strictly parsed list, or null when invalid."""
    return ledger.select("transaction_id", "partition_date", strict_guarantors("guarantors").alias("guarantors"))


def parse_lenient(ledger: DataFrame, share_scale: int | None = 2) -> DataFrame:
    """Per ledger row: the leniently parsed list, or null when rejected."""
    return ledger.select(
        "transaction_id", "partition_date", lenient_guarantors("guarantors", share_scale).alias("guarantors")
    )


def allocate_entries(converted: DataFrame, entries: Column, share_field: str, share_scale: int | None = None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Allocations by parsed ``entries``; ``keep`` names further columns to carry along."""
    exploded = converted.select(
        "transaction_id",
        "country",
        "currency",
        "txn_type",
        "partition_date",
        "initiation_date",
        *keep,
        F.col("amount").alias("_converted"),
        F.explode(entries).alias("_e"),
    )
    share = F.col(f"_e.{share_field}")
    if share_scale is not None:
        share = F.round(share, share_scale)
    share_d = share.cast("double")
    return exploded.select(
        "transaction_id",
        F.col("_e.name").alias("guarantor_name"),
        share_d.alias("share"),
        "country",
        "currency",
        "txn_type",
        "partition_date",
        (F.col("_converted").cast("double") * share_d).alias("amount"),
        "initiation_date",
        F.col("_converted").alias("converted_amount"),
        *keep,
    )


def allocate(converted: DataFrame, json_mode: str = "strict", share_scale: int | None = None) -> DataFrame:
    """Allocations of converted transactions, keeping ``initiation_date`` and
    the converted transaction amount for downstream views."""
    if json_mode == "strict":
        return allocate_entries(converted, strict_guarantors("guarantors"), "percentage", share_scale)
    if json_mode == "lenient":
        return allocate_entries(converted, lenient_guarantors("guarantors", share_scale), "share", None)
    raise ValueError(f"unknown json_mode {json_mode!r}")


def allocate_guarantors(converted: DataFrame) -> DataFrame:
    """Strict allocations with the published columns."""
    return allocate(converted, "strict").select(*ALLOCATION_COLUMNS)


def allocate_guarantors_lenient(converted: DataFrame, share_scale: int = 2) -> DataFrame:
    """Lenient allocations (null names and shares kept) with the published columns."""
    return allocate(converted, "lenient", share_scale).select(*ALLOCATION_COLUMNS)
