import hashlib
import random
import re

import numpy as np
import pytest

from backstop.llm.repeated_spans import SEED_BYTES, SPAN_BYTES, _least, bucket_edges, packed, repeated_spans, unpacked
from backstop.llm.text_hashes import PrefixHash


def brute_force(rows):
    seen, found = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone, own = bytearray(len(data)), set()
        for k in range(len(data) - SPAN_BYTES + 1):
            run = data[k : k + SPAN_BYTES]
            own.add(run)
            if run in seen:
                gone[k : k + SPAN_BYTES] = b"\1" * SPAN_BYTES
        seen |= own
        kept = bytes(c for c, g in zip(data, gone) if not g)
        found[i] = (len(data), [[m.start(), m.end()] for m in re.finditer(b"\1+", bytes(gone))], hashlib.sha256(kept).hexdigest(), kept)
    return found


def overlapping_texts():
    """Made-up texts that share passages, lines and whole copies."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("aeinrstlé", k=rng.randint(2, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(rng.randint(8, 40)) for _ in range(6)]
    rows = []
    for _ in range(60):
        parts = [text(rng.randint(0, 30)), rng.choice(passages), text(rng.randint(0, 10)), rng.choice(passages)[: rng.randint(0, 90)]]
        rows.append("\n".join(parts))
    rows += rows[:8] + [None, "", "x" * 49, "x" * 50, "x" * 5000, "ab" * 300, "x" * 51, passages[0], passages[0][1:]]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("part_bytes", [1 << 24, 3000])
def test_matches_byte_by_byte_search(spark, part_bytes):
    rows = overlapping_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, id int")
    found = repeated_spans(docs, with_text=True, part_bytes=part_bytes).collect()
    assert {r.doc_id: (r.n_bytes, r.spans, r.kept_sha256, bytes(r.kept)) for r in found} == brute_force(rows)
    assert len(found) == len(rows)


def test_rows_of_one_id_take_nothing_from_each_other(spark):
    text = "a passage that is certainly longer than fifty bytes in all"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text), (2, text)], "doc_id long, text string")
    found = repeated_spans(docs).collect()
    assert sorted((r.doc_id or 0, len(r.spans)) for r in found) == [(0, 0), (0, 0), (1, 1), (1, 1), (2, 1)]


def test_no_rows(spark):
    assert repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_packing_round_trip():
    import numpy as np

    values = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 1000, np.uint64))
    assert (unpacked(packed(values)) == values).all()
    assert len(unpacked(packed(values[:0]))) == 0


def test_buckets_hold_about_the_same():
    data = np.random.default_rng(5).integers(32, 127, 400_000, np.uint8)
    windows = PrefixHash(data).windows(SEED_BYTES)
    seeds = np.unique(_least(windows, SPAN_BYTES - SEED_BYTES + 1))
    for values, are_seeds in ((seeds, True), (windows, False)):
        held = np.bincount(np.searchsorted(bucket_edges(64, are_seeds), values, "right"), minlength=64)
        assert len(held) == 64 and held.min() > 0.7 * held.mean() and held.max() < 1.3 * held.mean()
