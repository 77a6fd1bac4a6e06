import random
from hashlib import sha256

from pyspark.sql import functions as F

from backstop.llm.merkle_manifest import build_manifest, folded, leaf_digest, row_proofs, siblings_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def top_and_proofs(nodes):
    """The root over ``nodes`` and for each of them the siblings on its way up, built whole in memory."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, k in enumerate(at):
            if k ^ 1 < len(nodes):
                proofs[i].append(nodes[k ^ 1])
            at[i] = k // 2
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return (nodes or [None])[0], proofs


def whole_tree(rows):
    """Root, and subroot and siblings by row, of rows ``(split, id, leaf)``."""
    by_split = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        by_split.setdefault(row[0], []).append(row)
    tops = {s: top_and_proofs([r[2] for r in members]) for s, members in by_split.items()}
    root, upper = top_and_proofs([top for top, _ in tops.values()])
    found = []
    for (split, (top, proofs)), above in zip(tops.items(), upper):
        found += [(*r, top, digest(*p, *above)) for r, p in zip(by_split[split], proofs)]
    return root, found


def check(spark, rows, **options):
    table = spark.createDataFrame(rows, "steps string, id long, leaf string")
    manifest = build_manifest(table, "steps", "id", "leaf", **options)
    proofs = row_proofs(manifest)
    found = proofs.select(
        "row.steps", "row.id", "row.leaf", "subroot", siblings_digest(F.col("steps")), folded(F.col("row.leaf"), F.col("steps")),
        folded(F.lit("another leaf"), F.col("steps")),
    ).collect()
    root, expected = whole_tree(rows)
    assert manifest.root == root
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r[:5]) for r in found), key=key) == sorted(expected, key=key)
    assert all(r[5] == root and r[6] != root for r in found)


def test_trees_match_ones_built_in_memory(spark):
    rng = random.Random(3)
    sizes = {"a": 1, "b": 2, "é": 33, "z": 64, None: 17, "": 5, "ab": 8}
    rows = [(s, i, digest(str(rng.random()))) for s, n in sizes.items() for i in rng.sample(range(1000), n)]
    rows += rows[:3] + [("b", None, digest("1")), ("b", None, digest("2")), ("b", 7, digest("3")), ("b", 7, digest("4"))]
    rng.shuffle(rows)
    check(spark, rows, stride=2)


def test_wide_subtrees(spark):
    check(spark, [("x", i, digest(str(i))) for i in range(1500)] + [("y", 1, digest("y"))])


def test_one_row_and_none(spark):
    check(spark, [("x", 1, digest("x"))])
    empty = build_manifest(spark.createDataFrame([], "s string, id long, leaf string"), "s", "id", "leaf")
    assert empty.root is None and row_proofs(empty).count() == 0


def test_leaf_tells_null_from_text(spark):
    rows = [(1, "-", None), (None, "", "é"), (10, None, "")]
    found = spark.createDataFrame(rows, "a long, b string, c string").select(leaf_digest(F.col("a"), F.col("b"), F.col("c"))).collect()
    assert [r[0] for r in found] == [digest("1:1", "1:-", "-"), digest("-", "0:", "2:é"), digest("2:10", "-", "0:")]
