import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from backstop.llm.simhash import fingerprint, simhash_duplicates


def plain_fingerprint(text, words=3):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", low)
    runs = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    top = {i: i for i in prints}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= radius:
                x, y = find(a), find(b)
                top[max(x, y)] = min(x, y)
    return {i: find(i) for i in prints}


def test_fingerprint_by_its_definition(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["Ab", "É", "cd\t", "e", "\n"], k=n)) for n in (0, 1, 2, 3, 4, 9, 50)] + [" \n", "x " * 200_000]
    assert [fingerprint(t.encode(), 3) % 2**64 for t in texts[:-1]] == [plain_fingerprint(t) for t in texts[:-1]]
    assert fingerprint(texts[-1].encode(), 3) % 2**64 == xxhash.xxh64(b"x x x", seed=42).intdigest()
    by_spark = spark.createDataFrame([("a é c",)], "t string").select(F.xxhash64("t")).first()[0]
    assert fingerprint("A é\tc".encode(), 3) == by_spark


@pytest.mark.parametrize("radius", [2, 3])
def test_components_match_all_pairs(spark, radius):
    rng = random.Random(radius)
    texts = []
    for _ in range(25):
        base = rng.choices([f"w{i}" for i in range(300)], k=rng.randint(4, 150))
        for _ in range(12):
            edited = list(base)
            for _ in range(rng.choice([0, 1, 1, 2])):
                edited[rng.randrange(len(edited))] = rng.choice("abc")
            texts.append(" ".join(edited))
    rng.shuffle(texts)
    rows = list(enumerate([*texts, None, "", " ", "one", "one two"]))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fingerprint int")
    found = {r.doc_id: r for r in simhash_duplicates(docs, radius=radius).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    expected = components(prints, radius)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len(set(expected.values())) < len({*prints.values()})


def test_repeated_and_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (None, "a b c"), (None, "z y x w"), (2, None)], "doc_id long, text string")
    found = sorted((str(r.doc_id), str(r.component_id)) for r in simhash_duplicates(docs).collect())
    assert found == [("2", "2"), ("3", "3"), ("3", "3"), ("None", "3"), ("None", "None")]
    assert simhash_duplicates(docs.limit(0)).count() == 0
