import os
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from backstop.llm.packing import byte_names
from backstop.llm.token_alignment import TokenAligner, align_tokens, default_tokenizers

ODD = [
    None, "", " ", "  ", "\n", "\n\n b", "\n  b", "a\n  b", "a \nb", "a \n b  c\t d \r\n", "x" * 3000, "  lead", "trail  ", "é▁x", "don't I'll",
    "<|endoftext|> <s> </s> <0x41>", "日本語 テキスト", "a b   c", "a\x1c b\x1d  c", "🙂 🙃🙂", "1234567 89", "á b", "\x00 \x01",
]


def plain_alignments(texts):
    """Groups and links of every text with both libraries as they are, byte by byte."""
    a_path, b_path = default_tokenizers()
    byte_level = Tokenizer.from_file(a_path)
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=b_path)
    names = byte_names()

    def piece(i):
        p = pieces.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()

    found = []
    for text in texts:
        data = (" " + (text or "")).encode()
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        sides = [[(i, bytes(names[c] for c in byte_level.id_to_token(i))) for i in a], [(i, piece(i)) for i in b]]
        if not text or any(b"".join(t for _, t in side) != data for side in sides):
            found.append((0, 0, [], Counter()))
            continue
        owner = [[k for k, (_, t) in enumerate(side) for _ in t] for side in sides]
        links = Counter((a[i], b[j]) for i, j in set(zip(*owner)))
        ends = [{sum(len(t) for _, t in side[: k + 1]): k + 1 for k in range(len(side))} for side in sides]
        groups, last = [], (0, 0)
        for at in sorted(set(ends[0]) & set(ends[1])):
            now = ends[0][at], ends[1][at]
            groups.append("|".join(",".join(map(str, ids[m:n])) for ids, m, n in zip((a, b), last, now)))
            last = now
        found.append((len(a), len(b), groups, links))
    return found


def test_alignments_match_plain_ones(spark, small_dir):
    texts = [r.text[:3000] for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).orderBy("doc_id").limit(60).collect()]
    rng = random.Random(12)
    signs = [" ", "  ", "\n", "\t", "a", "Be", "é", "'s", "9", ".", "▁", "　", "the", "\r\n"]
    texts += ODD + ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(3)
    plain = plain_alignments(texts)
    counts = Counter()
    for *_, links in plain:
        counts.update(links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = {
        i: (n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if counts[p] == most[p[1]]),
            sum(n * counts[p] for p, n in links.items()), ";".join(groups))
        for i, (n_a, n_b, groups, links) in enumerate(plain)
    }
    for bound in (10**6, 0):
        found = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *default_tokenizers(), broadcast_pairs=bound).collect()}
        assert found == expected


def test_repeated_and_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (None, "two words"), (2, None)], "doc_id long, text string")
    found = align_tokens(docs, *default_tokenizers(), digest=True)
    assert sorted((str(r.doc_id), r.n_links, len(r.groups)) for r in found.collect()) == [("1", 1, 64), ("1", 1, 64), ("2", 0, 0), ("None", 2, 64)]
    assert align_tokens(docs.limit(0), *default_tokenizers()).count() == 0


def test_aligned_texts_leave_nothing_in_memory():
    byte_path, piece_path = default_tokenizers()
    with open(byte_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
        aligner = TokenAligner(a.read(), b.read())
    rng = random.Random(3)
    tracemalloc.start()
    try:
        for _ in range(20):
            # Made-up words, so that hardly any comes twice.
            aligner.align(pa.array([" ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(1000))]))
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_long_texts_between_short_ones(spark):
    texts = ["one " * 150_000, "one", None, "one two " * 40_000, "two", "", "one " * 40_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: (r.n_links, r.groups.count("|")) for r in align_tokens(docs, *default_tokenizers()).collect()}
    # The space at the end of a text is a token too.
    assert found == {i: (n, n) for i, n in enumerate([150_001, 1, 0, 80_001, 1, 0, 40_001])}
