"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row has a leaf digest.  The leaves of one split (say, a language) form a
binary tree in the order of their ids; the roots of the splits form another
tree, whose root stands for the whole dataset.

Only one level in every few is kept (``stride``).  Between two kept levels the tree falls
into aligned subtrees of at most ``2 ** stride`` nodes, each of which one task
can rebuild from the kept nodes below it.  Taking the proofs goes from the top
down: a subtree is rebuilt, the siblings along each path are added to what its
top has already, and the nodes in between are forgotten again.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backstop.llm.staging import stage

# Levels from one kept level to the next.
STRIDE = 10

# What stands before and after a digest where it is joined with its sibling.
STEPS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for a null, else UTF-8 bytes, colon, value."""
    marked = []
    for value in values:
        text = value.cast("string")
        marked.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*marked), 256)


@dataclass
class Manifest:
    """The kept levels of all trees, lowest first, and the digest of the dataset.

    ``levels`` have ``tree, pos, size, node``: the tree, a node's place in its
    level, the nodes there and the digest; the lowest also has ``row``.
    ``splits`` has ``tree, split, subroot``.  Without rows ``root`` is null.
    """

    stride: int
    levels: list[DataFrame]
    splits: DataFrame
    split_levels: list[DataFrame]
    root: str | None


def _placed(rows: DataFrame, split: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``pos``, their place among those of equal ``split``, and
    ``size``, the number of those.

    Rows are dealt by ranges of (split, order), so one large split spreads over
    many tasks; only the row counts of the ranges are added up.
    """
    sorted_rows = rows.repartitionByRange(split, *order).sortWithinPartitions(split, *order)
    placed = stage(sorted_rows.withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33)
    runs = placed.groupBy(F.col(split).alias("of"), part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("of")
    runs = runs.withColumns({"size": F.sum("n").over(whole), "before": F.sum("n").over(whole.orderBy("part")) - F.col("n")})
    met = (part == F.col("part")) & F.col(split).eqNullSafe(F.col("of"))
    return placed.join(runs, met).withColumn("pos", F.col("at") - F.col("first") + F.col("before")).drop("at", "of", "part", "first", "n", "before")


def _subtree(nodes: list[str], size: int, stride: int) -> list[list[str]]:
    """The levels over ``nodes`` up to the next kept one; ``size`` counts the
    nodes of the whole level, of which these may be a part."""
    levels = [nodes]
    for _ in range(min(stride, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _kept_levels(nodes: DataFrame, stride: int, name: str) -> list[DataFrame]:
    """``nodes`` and every ``stride``-th level above, the last with one node a tree."""
    schema = "tree long, pos long, size long, node string"

    def top(key: tuple, table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        digest = _subtree(table.sort_by("pos").column("node").to_pylist(), size, stride)[-1][0]
        values = (key[0].as_py(), key[1].as_py(), -(-size >> stride) if size > 1 else 1, digest)
        return pa.table({n: [v] for n, v in zip(("tree", "pos", "size", "node"), values)})

    levels = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        below = levels[-1].select("tree", "pos", "size", "node")
        levels.append(stage(below.groupBy("tree", F.shiftright("pos", stride).alias("above")).applyInArrow(top, schema), name))
        largest = -(-largest >> stride)
    return levels


def _steps(nodes: list[str], size: int, above: list[dict], stride: int) -> pa.Array:
    """For each node the steps to the top of its subtree, followed by ``above``."""
    levels = _subtree(nodes, size, stride)
    known, first = [""], []
    for level in levels[:-1]:
        first.append(len(known))
        known += level
    rise = len(first)
    before, after = (np.zeros((len(nodes), rise + len(above)), np.int64) for _ in range(2))
    at = np.arange(len(nodes))
    for j, (level, start) in enumerate(zip(levels, first)):
        sibling = at ^ 1
        there = sibling < len(level)
        before[:, j] = np.where(there & (sibling < at), start + sibling, 0)
        after[:, j] = np.where(there & (sibling > at), start + sibling, 0)
        at = at >> 1
    for j, step in enumerate(above, rise):
        for side, column in (("before", before), ("after", after)):
            column[:, j] = len(known)
            known.append(step[side])
    digests = pa.array(known)
    steps = pa.StructArray.from_arrays([digests.take(pa.array(x.ravel())) for x in (before, after)], ["before", "after"])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1) * before.shape[1], pa.int32()), steps)


def _with_steps(levels: list[DataFrame], tops: DataFrame, stride: int, name: str) -> DataFrame:
    """The lowest of ``levels`` with ``steps``, each node's way to the root;
    ``tops`` has those of the trees' own roots as ``tree, pos, steps``."""
    found = tops
    for depth in range(len(levels) - 2, -1, -1):
        nodes = levels[depth]
        schema = T.StructType([*nodes.schema.fields, T.StructField("steps", STEPS)])

        def descend(members: pa.Table, above: pa.Table) -> pa.Table:
            members = members.sort_by("pos")
            steps = _steps(members.column("node").to_pylist(), members.column("size")[0].as_py(), above.column("steps")[0].as_py(), stride)
            return members.append_column("steps", steps)

        subtrees = nodes.withColumn("above", F.shiftright("pos", stride)).groupBy("tree", "above")
        found = subtrees.cogroup(found.groupBy("tree", "pos")).applyInArrow(
            lambda members, above: descend(members.drop_columns("above"), above), schema
        )
        if depth:
            found = stage(found.select("tree", "pos", "steps"), name)
    if len(levels) == 1:
        found = levels[0].join(tops.select("tree", "steps"), "tree")
    return found


def build_manifest(leaves: DataFrame, split: str, order: str, leaf: str, stride: int = STRIDE) -> Manifest:
    """The manifest of rows with a digest ``leaf``, split by ``split`` and in the order of ``order``.

    Rows with a null split form a split of their own, before the others; null
    ids come first, and rows of equal id are ordered by their digest.  Other
    columns are kept beside the leaves, whatever their names.
    """
    rows = leaves.select(
        F.col(split).alias("split"), F.col(order).alias("order"), F.col(leaf).alias("node"), F.struct(*leaves.columns).alias("row")
    )
    placed = _placed(rows, "split", ["order", "node"], "manifest-order")
    splits = placed.where("pos = 0").select("split", F.lit(0).cast("long").alias("forest"))
    splits = _placed(splits, "forest", ["split"], "manifest-splits").select("split", F.col("pos").alias("tree"))
    splits = stage(splits, "manifest-trees")
    numbered = placed.join(splits.withColumnRenamed("split", "of"), F.col("split").eqNullSafe(F.col("of")))
    levels = _kept_levels(stage(numbered.select("tree", "pos", "size", "node", "row"), "manifest-nodes"), stride, "manifest-level")

    subroots = splits.join(levels[-1].where("pos = 0").select("tree", F.col("node").alias("subroot")), "tree")
    subroots = stage(subroots, "manifest-subroots")
    n_splits = subroots.count()
    tops = subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(n_splits).cast("long").alias("size"), F.col("subroot").alias("node")
    )
    split_levels = _kept_levels(tops, stride, "manifest-split-level")
    return Manifest(stride, levels, subroots, split_levels, split_levels[-1].first().node if n_splits else None)


def row_proofs(manifest: Manifest) -> DataFrame:
    """``row, subroot, steps`` for every row: what it takes to get from its leaf to the root."""
    spark = manifest.splits.sparkSession
    root = spark.range(1).select(F.col("id").alias("tree"), F.col("id").alias("pos"), F.array().cast(STEPS).alias("steps"))
    of_splits = _with_steps(manifest.split_levels, root, manifest.stride, "manifest-split-steps")
    tops = of_splits.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), "steps")
    found = _with_steps(manifest.levels, stage(tops, "manifest-top-steps"), manifest.stride, "manifest-steps")
    return found.join(manifest.splits.select("tree", "subroot"), "tree").select("row", "subroot", "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to along ``steps``."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def siblings_digest(steps: Column) -> Column:
    """One digest of all siblings along ``steps``, from the leaf up."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)
