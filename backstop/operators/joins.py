"""Joining the fact table to a dimension.

A dimension is broadcast only after its row count has been measured and found
under a limit; a larger one is joined by shuffling both sides on the join keys,
where adaptive execution splits skewed partitions (a hub receiver account can
carry a tenth of all ledger rows).  The count is one small aggregate over the
dimension, never over the fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backstop.config import DEFAULT_BROADCAST_ROWS


def fits_broadcast(dim: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows (counted, not guessed)."""
    if max_rows is None or max_rows <= 0:
        return False
    return dim.limit(max_rows + 1).count() <= max_rows


def fit_broadcast_all(dims: Sequence[DataFrame], max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> list[bool]:
    """``fits_broadcast`` for several dimensions in one Spark job."""
    if max_rows is None or max_rows <= 0 or not dims:
        return [False] * len(dims)
    counts = None
    for i, d in enumerate(dims):
        c = d.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        counts = c if counts is None else counts.unionByName(c)
    found = {r.i: r.n for r in counts.collect()}
    return [found[i] <= max_rows for i in range(len(dims))]


def hot_keys(fact: DataFrame, keys: Sequence[str], fraction: float = 0.01, min_share: float = 0.01,
             seed: int = 11) -> list[tuple]:
    """Key values holding at least ``min_share`` of a Bernoulli sample of
    ``fact`` (only the key columns are read), so at most ``1 / min_share``."""
    sample = fact.select(*keys).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = sample.agg(F.count(F.lit(1))).scalar()
    rows = counts.where(F.col("_n") >= F.lit(min_share) * total).collect()
    return [tuple(r[k] for k in keys) for r in rows]


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_keys: Sequence[str],
    dim_keys: Sequence[str],
    how: str,
    hot: Sequence[tuple],
    salts: int = 32,
) -> DataFrame:
    """Equi-join with the rows of hot keys spread over ``salts`` tasks.

    Fact rows of a hot key get a salt from a hash of the row, the same however
    often a task is repeated; the dimension rows of hot keys
    are replicated once per salt, every other row keeps salt 0.  Each fact row
    still meets each matching dimension row exactly once, so inner, left,
    semi and anti joins keep their meaning.
    """
    if not hot:
        cond = None
        for fk, dk in zip(fact_keys, dim_keys):
            c = F.col(fk) == F.col(dk)
            cond = c if cond is None else cond & c
        return fact.join(dim, cond, how)

    def is_hot(cols: Sequence[str]) -> Column:
        match = F.lit(False)
        for values in hot:
            one = F.lit(True)
            for c, v in zip(cols, values):
                one = one & (F.col(c) == F.lit(v))
            match = match | one
        return F.coalesce(match, F.lit(False))

    row = [F.col(f.name) for f in fact.schema if isinstance(f.dataType, T.AtomicType)]
    salt = F.pmod(F.xxhash64(*row), F.lit(salts)).cast("int")
    salted_fact = fact.withColumn("_salt", F.when(is_hot(fact_keys), salt).otherwise(F.lit(0)))
    salted_dim = dim.withColumn(
        "_dsalt",
        F.explode(F.when(is_hot(dim_keys), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    )
    cond = F.col("_salt") == F.col("_dsalt")
    for fk, dk in zip(fact_keys, dim_keys):
        cond = cond & (F.col(fk) == F.col(dk))
    out = salted_fact.join(salted_dim, cond, how)
    return out.drop("_salt", "_dsalt")


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Column | Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    broadcast: bool | None = None,
    keys: tuple[Sequence[str], Sequence[str]] | None = None,
    hot: Sequence[tuple] | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when its size is proven small.

    ``broadcast`` passes an answer already measured (see ``fit_broadcast_all``);
    when None the dimension is counted here.  When the dimension is too large
    and ``keys`` gives the equi-join columns (fact side, dimension side), the
    shuffle join salts the hot keys: ``hot`` when given (e.g. sampled from
    the raw rows upstream of an aggregate), else those found in a sample of
    the fact side.
    """
    if broadcast is None:
        broadcast = fits_broadcast(dim, max_broadcast_rows)
    if broadcast:
        return fact.join(F.broadcast(dim), on=on, how=how)
    if keys is not None:
        fact_keys, dim_keys = keys
        return salted_join(fact, dim, fact_keys, dim_keys, how, hot if hot is not None else hot_keys(fact, fact_keys))
    return fact.join(dim, on=on, how=how)
