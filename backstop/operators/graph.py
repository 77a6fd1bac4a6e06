"""Graph jobs on DataFrames: guarantor clusters and account importance.

Both iterate joins and aggregates until a fixed point.  Each iteration's
state is checkpointed into the shared checkpoint folder, so the lineage stays
one step long and a lost executor costs one step, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstop.functions.guarantors import strict_guarantors
from backstop.session import cut_lineage


def guarantor_links(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every name in a strictly valid list) and undirected edges.

    A list of n names is linked as a star around its smallest name: n - 1
    edges carry the same connectivity as all n(n-1)/2 pairs.
    """
    lists = ledger.select(F.array_distinct(F.transform(strict_guarantors("guarantors"), lambda e: e["name"])).alias("names"))
    lists = lists.where(F.size("names") > 0).distinct()
    nodes = lists.select(F.explode("names").alias("node")).distinct()
    star = lists.select(F.array_min("names").alias("hub"), F.explode("names").alias("node")).where(
        F.col("hub") != F.col("node")
    )
    edges = star.select(F.col("hub").alias("src"), F.col("node").alias("dst")).distinct()
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame, max_iterations: int = 100) -> DataFrame:
    """``node, label``: label is the smallest node of the node's component.

    ``edges`` has one row ``src, dst`` per link, in either direction or both.
    Each round hangs every node below its smallest neighbour, then below that
    one's, until all components are stars around their smallest node.  A round
    only looks up one value per node, and never gathers a node's neighbours, so
    a node with very many of them is joined like any table with a hot key:
    broadcast while the values are few, split by adaptive execution beyond.
    """
    ends = edges.where(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low"))
    ends = cut_lineage(ends.distinct())
    lowest = lambda e: e.groupBy(F.col("node").alias("of")).agg(F.min("low").alias("lowest"))
    for _ in range(max_iterations):
        own = ends.join(lowest(ends), F.col("node") == F.col("of"))
        first = F.col("low") == F.col("lowest")
        own = own.select(F.when(first, F.col("node")).otherwise(F.col("low")).alias("node"), F.col("lowest").alias("low"), (~first).alias("moved"))
        own = own.groupBy("node", "low").agg(F.max("moved").alias("moved"))
        lower = own.join(lowest(own), F.col("low") == F.col("of"), "left")
        lower = lower.select("node", F.coalesce("lowest", "low").alias("low"), (F.col("moved") | F.col("lowest").isNotNull()).alias("moved"))
        found = cut_lineage(lower.groupBy("node", "low").agg(F.max("moved").alias("moved")))
        ends = found.select("node", "low")
        if found.where("moved").isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    return nodes.select("node").join(ends, "node", "left").select("node", F.coalesce("low", "node").alias("label"))


def guarantor_clusters(ledger: DataFrame) -> DataFrame:
    """Each guarantor with the smallest name of its cluster and the cluster size."""
    nodes, edges = guarantor_links(ledger)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("guarantor_name"), F.col("label").alias("cluster"), "cluster_size"
    )


def payment_graph_rank(current_ledger: DataFrame, damping: float = 0.85, tolerance: float = 1e-13,
                       max_iterations: int = 200) -> DataFrame:
    """PageRank of accounts in the sender -> receiver graph, weights = transaction counts.

    With uniform teleport and dangling mass spread uniformly, the ranks are
    the normalised solution y / sum(y) of y = 1 + d * P^T y (no dangling
    term), so each step is one join and one aggregate, and on an acyclic
    payment graph the iteration is exact after (longest path + 1) steps.
    """
    pairs = current_ledger.where(F.col("sender_name").isNotNull() & F.col("receiver_name").isNotNull())
    w = pairs.groupBy(F.col("sender_name").alias("src"), F.col("receiver_name").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )
    out_weight = w.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = cut_lineage(w.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    nodes = cut_lineage(
        w.select(F.col("src").alias("node")).unionByName(w.select(F.col("dst").alias("node"))).distinct()
    )
    y = nodes.select("node", F.lit(1.0).alias("y"))
    for _ in range(max_iterations):
        inflow = (
            edges.join(y.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("y") * F.col("p")).alias("c"))
        )
        new = cut_lineage(
            nodes.join(inflow, "node", "left").select(
                "node", (F.lit(1.0) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("y")
            )
        )
        stats = new.join(y.withColumnRenamed("y", "old"), "node").agg(
            F.sum(F.abs(F.col("y") - F.col("old"))).alias("diff"), F.sum("y").alias("total")
        ).first()
        y = new
        if stats.total is None or stats.diff <= tolerance * stats.total:
            break
    else:
        raise RuntimeError("account ranks did not converge")
    total = y.agg(F.sum("y")).scalar()
    return y.select(F.col("node").alias("account"), (F.col("y") / total).alias("rank"))
