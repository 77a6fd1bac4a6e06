"""Graph jobs against brute-force answers computed in plain Python."""

import os

import numpy as np
import pytest

from backstop import jobs
from backstop.functions.guarantors import strict_guarantors
from backstop.operators import graph, selection
from backstop.sources.tables import Sources


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_match_union_find(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    lists = [
        [e.name for e in r.g]
        for r in Sources(spark, src).ledger.select(strict_guarantors("guarantors").alias("g")).collect()
        if r.g
    ]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for names in lists:
        for n in names:
            find(n)
        for a, b in zip(names, names[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.guarantor_name: (r.cluster, r.cluster_size) for r in jobs.guarantor_clusters(spark, src).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # A path of 64 nodes needs many propagation steps without pointer jumping.
    names = [f"n{i:03d}" for i in range(64)]
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    pairs = [(a, b) for a, b in zip(names[::-1], names[-2::-1])]
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src string, dst string")
    labels = {r.node: r.label for r in graph.connected_components(nodes, edges).collect()}
    assert set(labels.values()) == {"n000"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pagerank_matches_dense_power_iteration(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    cur = selection.dedup_by_key(Sources(spark, src).ledger)
    rows = [(r.sender_name, r.receiver_name) for r in cur.collect() if r.sender_name is not None and r.receiver_name is not None]
    accounts = sorted({a for pair in rows for a in pair})
    idx = {a: i for i, a in enumerate(accounts)}
    n = len(accounts)
    w = np.zeros((n, n))
    for s, r in rows:
        w[idx[s], idx[r]] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = rank[out == 0].sum()
        flow = (rank[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - rank).sum() < 1e-15:
            rank = new
            break
        rank = new
    got = {r.account: r.rank for r in jobs.payment_graph_rank(spark, src).collect()}
    assert set(got) == set(accounts)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
    for a, i in idx.items():
        assert got[a] == pytest.approx(rank[i], rel=1e-9, abs=1e-15)
