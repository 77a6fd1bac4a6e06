"""Deterministic "first row per key" as an aggregate.

Keeping one row per key is written as ``min(struct(sort keys..., columns...))``
grouped by the key rather than as ``row_number()`` over a window.  An aggregate
runs a partial (map-side) step before the shuffle, so a key that holds a large
share of the rows, or many exact copies of one row, is collapsed on every
executor first instead of being sorted inside a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def descending_text_key(col: Column | str) -> Column:
    """A value whose ascending order is the descending code-point order of ``col``.

    The text becomes the array of its negated code points followed by a
    terminator larger than any of them, so a longer text sorts before its own
    prefix.  Nulls get a flag that puts them last.
    """
    c = F.col(col) if isinstance(col, str) else col
    codes = F.transform(F.split(c, ""), lambda ch: -F.ascii(ch))
    return F.struct(
        c.isNull().alias("is_null"),
        F.when(c == F.lit(""), F.array(F.lit(1)))
        .otherwise(F.concat(codes, F.array(F.lit(1))))
        .alias("codes"),
    )


def ascending_nulls_last(col: Column | str) -> list[Column]:
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is smallest.

    ``order`` is a list of column expressions compared left to right; ties on
    all of them keep an arbitrary but identical row, so ``order`` should cover
    every output column when the result must be deterministic.
    """
    columns = list(columns or [c for c in df.columns if c not in keys])
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(f"_v{i}") for i, c in enumerate(columns)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    out = [F.col(k) for k in keys] + [
        F.col(f"_best._v{i}").alias(c) for i, c in enumerate(columns)
    ]
    return best.select(*out)


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    Catalyst inlines a projected expression into every later reference and
    into filters it pushes down, so an expensive parse (JSON, a long regular
    expression) referenced by many derived columns would run many times.
    Producing the value through a generator (``explode`` of a one-element
    array) makes it an attribute that later expressions only read.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
