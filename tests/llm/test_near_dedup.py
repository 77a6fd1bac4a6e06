import random
import re

import numpy as np
import pytest

from backstop.llm import near_dedup
from backstop.llm.near_dedup import drop_near_duplicates, near_duplicates


def shingles(text, words):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(rows, words, percent):
    sets = {i: shingles(t, words) for i, t in rows}
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * len(sets[a] | sets[b]):
                    x, y = find(a), find(b)
                    top[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited_copies(seed, n_texts=12, n_copies=14, length=90):
    """Made-up texts, each with copies that had a few words changed."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(n_texts):
        base = rng.choices(vocabulary, k=rng.randint(5, length))
        for _ in range(n_copies):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words))
    rng.shuffle(rows)
    odd = [None, "", " \n\t", "one", "One", "one two", "one  two", "é É", "x " * 3000, "X\n" * 3000]
    return list(enumerate([*rows, *odd]))


@pytest.mark.parametrize("words, percent, block_sets", [(3, 90, 2000), (5, 80, 2000), (3, 90, 4), (5, 80, 5)])
def test_components_match_all_pairs(spark, words, percent, block_sets):
    rows = edited_copies(words * percent)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = near_duplicates(docs, words, percent, block_sets=block_sets).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, words, percent)
    assert len(found) == len(rows)


@pytest.mark.parametrize("paired", [1, 5])
def test_shingles_of_many_sets_tie_them_all(spark, monkeypatch, paired):
    monkeypatch.setattr(near_dedup, "PAIRED_SETS", paired)
    rows = edited_copies(paired)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 3, 90)


def test_chance_overlaps_tie_no_sets():
    """Made-up sets that all share one shingle and little else, with a near copy of the first."""
    rng = np.random.default_rng(5)
    sets = [np.unique(np.append(rng.integers(0, 1 << 63, 400, np.uint64), np.uint64(7))) for _ in range(60)]
    sets.append(np.append(sets[0][10:], np.uint64(8)))
    odd = [near_dedup.parities(s, 90) for s in sets]
    sizes, lengths = (np.array([len(x) for x in xs]) for xs in (sets, odd))
    a, b = near_dedup.likely_pairs(np.zeros(61, np.int64), sizes, np.concatenate(odd).view(np.uint64), lengths, 90)
    assert list(zip(a.tolist(), b.tolist())) == [(0, 60)]


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f g"), (2, "A b c d e f g"), (3, "z y x w v"), (4, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [1, 3, 4, 5]


def test_other_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c", 7), (2, "a b c", 8)], "doc_id long, text string, dropped_id int")
    assert [tuple(r) for r in drop_near_duplicates(docs).collect()] == [(1, "a b c", 7)]


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_null_and_repeated_ids_keep_their_own_texts(spark):
    base = [f"w{i}" for i in range(60)]
    copy, other = " ".join(["x", *base]), " ".join(f"v{i}" for i in range(60))
    rows = [(None, " ".join(base)), (None, copy), (5, other), (5, " ".join([*base, "y"])), (7, other + " z")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found) == [
        ("5", 58, 5), ("5", 59, 5), ("7", 59, 5), ("None", 58, 5), ("None", 59, 5)
    ]
