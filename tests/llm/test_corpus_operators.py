import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from backstop.llm import decontamination, exact_dedup, license_scan, packing, quality, secret_scan, token_counts, web_archive
from backstop.llm import queries as corpus

# Made-up texts with the odd cases every operator must take.
ODD = [None, "", " ", "\n\t \r\n", "é", "x", "word " * 5000, "a" * 20000, "same text", "same  text", "same\ttext", "Ünï çödé 漢字"]


def frame(spark, texts, extra="start int"):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], f"doc_id long, text string, {extra}")


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD)


def test_exact_duplicates(spark):
    texts = [*ODD, "same text", None, "b" * 300 + "1", "b" * 300 + "2", "b" * 300 + "1"]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    for limit in (1_000_000, 0):
        found = exact_dedup.exact_duplicates(frame(spark, texts, "keep_id int"), broadcast_marks=limit).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    kept = exact_dedup.drop_exact_duplicates(frame(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(min(g) for g in groups.values())


def test_exact_duplicates_give_one_row_per_document(spark, tmp_path):
    rows = [(1, "a b"), (1, "other"), (None, "a  b"), (None, "alone"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus.exact_duplicates(spark, str(tmp_path)).collect()
    expected = [(i, hashlib.sha256((t or "").replace("  ", " ").encode()).hexdigest()) for i, t in rows]
    assert sorted((str(r.doc_id), r.text_sha256) for r in found) == sorted((str(i), d) for i, d in expected)


def best_split(word, scores, unknown):
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(best[end - 1][0] + unknown, best[end - 1][1] + len(word[end - 1].encode()))]
        options += [(best[s][0] + scores[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in scores]
        best.append(max(options, key=lambda x: x[0]))
    return best[-1][1]


def test_token_counts_match_plain_scoring(spark, odd):
    rng = random.Random(3)
    scores = {"".join(rng.choices("▁aber", k=rng.randint(1, 4))): -rng.random() * 9 for _ in range(120)} | {"a": -5.0}
    texts = [" ".join("".join(rng.choices("abeßr", k=rng.randint(1, 9))) for _ in range(20)) for _ in range(30)]
    trie = token_counts.PrefixTrie(scores, max_nodes=50)
    for word in {"▁" + w for t in texts for w in t.split()}:
        assert trie.count(word) == best_split(word, scores, trie.unknown)
    found = {r.doc_id: r for r in token_counts.count_tokens(odd, scores).collect()}
    assert [found[i].n_tokens for i in range(4)] == [0] * 4 and found[6].n_pre_tokens == 5000


def test_packing_keeps_every_token(odd):
    from tokenizers import Tokenizer

    model = packing.default_tokenizer()
    plain = Tokenizer.from_str(model)
    pieces = packing.pack_documents(odd, model, capacity=64, block_tokens=3000).collect()
    for i, text in enumerate(ODD):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length > 0
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 64


def test_packing_balances_cost():
    plan = packing.plan_block([900, 800, 300, 200, 100, 50], 1200)
    assert {doc for doc, *_ in plan if doc in (0, 1)} == {0, 1}
    assert plan[0][3] != plan[1][3]  # the two long documents part


def test_quality_model_learns_and_odd_texts_score(odd):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, len(quality.FEATURES)))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)  # only the pair tells
    model = quality.fit(x[:2000], y[:2000])
    assert ((model.scores(x[2000:]) > 0.5) == y[2000:]).mean() > 0.85
    rows = quality.score(quality.feature_table(odd), model).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert quality.keep_scored(odd, model, 0.0).count() == len(ODD)
    assert quality.fit(x[:0], y[:0]).scores(x[:2]).tolist() == [0.5, 0.5]


def test_reparameterised_items_are_found(spark):
    # Made-up items; the second text changes the numbers and the name consistently, the third does not.
    items = [("q1", "When the train leaves with Anna it takes 40 km to pass the old bridge and then 40 km more to town"), ("q2", None)]
    texts = [
        "intro words. " + items[0][1] + " and more",
        "When the train leaves with Peter it takes 75 km to pass the old bridge and then 75 km more to town",
        "When the train leaves with Peter it takes 75 km to pass the old bridge and then 80 km more to town",
        "nothing of the kind stands here at all, only other words", *ODD,
    ]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.benchmark_matches(frame(spark, texts), benchmark, block_items=1).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in found) == [(0, "q1", True), (1, "q1", False)]
    assert decontamination.drop_matches(frame(spark, texts), benchmark).count() == len(texts) - 2


def test_very_short_items_match_only_whole_documents(spark):
    items = frame(spark, ["yes", "four words stand here"]).withColumnRenamed("doc_id", "item_id")
    docs = frame(spark, ["oh yes it is", "yes", "well four words stand here", "four words stand here"])
    found = sorted((r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, items).collect())
    assert found == [(1, 0), (3, 1)]


def test_edited_and_partial_items_are_found(spark):
    # Made-up words; the copies have words added, left out, or only a part of the item.
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    item, long = words[:38], words
    texts = [
        [*item[:13], "extra", *item[13:25], "extra", *item[25:]], item[10:28], long[20:49],
        [*item[:9], *item[10:19], *item[20:26]], item[:10], [*item[:6], "extra", *item[6:12]],
    ]
    benchmark = spark.createDataFrame([("q", " ".join(item)), ("long", " ".join(long[38:] + long[:38]))], "item_id string, text string")
    found = decontamination.benchmark_matches(frame(spark, [" ".join(t) for t in texts]), benchmark).collect()
    covered = {r.doc_id: r.covered for r in found if r.item_id == "q"}
    assert covered == pytest.approx({0: 1.0, 1: 18 / 38, 2: 18 / 38, 3: 24 / 38})


def test_items_with_other_names_at_sentence_starts_are_found(spark):
    # Made-up question; the copies change names and numbers, one gives two numbers the same value.
    item = "Tom has 3 red apples. Anna has 4 green apples. Ben has twice as many as Anna. How many in all?"
    texts = [
        "Lea has 7 red apples. Paul has 9 green apples. Kim has twice as many as Paul. How many in all?",
        "Tom has 5 red apples. Anna has 5 green apples. Ben has twice as many as Anna. How many in all?",
        "So Lea has 7 red apples, Paul has 9 green apples, Kim has twice as many as Paul, how many in all?",
        "Lea has a red house. Paul has green eyes. Kim has twice the luck of Paul. Who is it?",
    ]
    benchmark = spark.createDataFrame([("q", item), ("name", "Anna"), ("list", "Tom\nAnna\nBen\nLea\nKim\nPaul\nIda\nMax")], "item_id string, text string")
    found = decontamination.benchmark_matches(frame(spark, [*texts, "Rome\nOslo\nBern\nParis\nVienna\nMadrid\nLima\nCairo"]), benchmark).collect()
    assert sorted((r.doc_id, r.covered, r.verbatim) for r in found if r.item_id == "q") == [(i, 1.0, False) for i in range(3)]
    assert not [r for r in found if r.item_id == "list"]


def test_archives_round_trip(spark):
    texts = [*ODD, "a" * 20000, "word " * 5000, "s" * 999, "s" * 999]
    pages = spark.createDataFrame([(i, f"http://x/{i} é", t, 0) for i, t in enumerate(texts)], "page_id long, url string, html string, data int")
    files = web_archive.write_archives(web_archive.record_chunks(pages, chunk_bytes=700), web_archive.new_run_dir(spark, "test-warc"))
    rows = web_archive.read_archives(files, chunk_bytes=1000).collect()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = sorted((r for r in rows if r.record_key == str(i)), key=lambda r: r.chunk_no)
        newest = max(j for j, t in enumerate(texts) if (t or "").encode() == data) if len(data) >= 1000 else i
        assert own[-1].last and own[-1].payload_bytes == len(data) and own[-1].payload_digest == hashlib.sha1(data).hexdigest()
        assert own[-1].refers_to == (None if newest == i else str(newest))
        assert b"".join(r.data for r in own) == (data if newest == i else b"")


def test_weak_secrets_need_a_partner(spark):
    # Made-up credentials.
    key, access = "wJalrXUtnFEMI" + "K7MDENGbPxRfiCYEXAMPLEKEYab", "AKIA" + "ABCDEFGHIJKLMNOP"
    texts = [f"é {access} then {key}", f"only {key}", f"{access} {'far ' * 100}{key}", "token=abc api_key: 'abcdef' " + "0a" * 12, *ODD]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.secret_spans(frame(spark, texts)).collect()}
    assert found[0] == [("access", 2, 22), ("weak_key", 28, 68)]
    assert found[1] == [] and [k for k, *_ in found[2]] == ["access"]
    assert [k for k, *_ in found[3]] == ["assign", "hex"]
    assert {i: found[i] for i in range(4, len(texts)) if found[i]} == {4 + ODD.index("a" * 20000): [("hex", 0, 20000)]}


def test_user_beside_an_address_is_no_credential(spark):
    # Made-up users and credentials.
    plain = "Written by user: bob, see https://example.org/page"
    found = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.secret_spans(frame(spark, [plain, plain + " password: hunter22"])).collect()}
    assert found == {0: [], 1: ["weak_user", "endpoint", "assign"]}


def test_licenses(spark):
    texts = ["x Licensed under CC BY-NC 4.0.", license_scan.TEMPLATES[0][1], "the MIT license, the mit License", *ODD]
    found = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    assert found[0].labels == ["cc-by", "cc-by-nc"] and found[0].places == [3]
    assert found[1].labels == ["mit"] and found[1].phrase_labels == [] and found[1].score > 0.9
    assert found[2].places == [1, 4] and not any(found[i].labels for i in range(3, len(texts)))


def test_licences_with_added_words():
    numbered = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."""
    named = "To the extent possible under law, Jane Mary Doe has waived all copyright and related or neighboring rights to this work"
    prefixed = "\n".join("dnl " + license_scan.TEMPLATES[0][1][i : i + 70] for i in range(0, 420, 70))
    scattered = " and other words that say nothing ".join(license_scan.TEMPLATES[3][1].split())
    index = license_scan.LicenseIndex()
    found = [index.scan(text.encode())[2] for text in (numbered, named, prefixed, scattered)]
    assert [list(scores) for scores in found] == [["bsd"], ["cc0"], ["mit"], []]
    assert found[0]["bsd"] == pytest.approx(1.0) and found[1]["cc0"] > 0.8


def test_no_rows(spark):
    none = frame(spark, ["x"]).where("false")
    pages = none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("html"))
    results = [
        exact_dedup.exact_duplicates(none), token_counts.count_tokens(none, {"a": -1.0}), quality.feature_table(none),
        packing.pack_documents(none, packing.default_tokenizer()), secret_scan.secret_spans(none), license_scan.scan_licenses(none),
        decontamination.benchmark_matches(none, none.withColumnRenamed("doc_id", "item_id")),
        web_archive.read_archives(web_archive.archive(pages, url_col=None)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_remembered_words_have_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    model = packing.default_tokenizer()
    plain = Tokenizer.from_str(model)
    plain.encode_special_tokens = True
    rng = random.Random(11)
    alphabet = "aabeeilnrstthEIİßéÉŉªΣσς漢éH̱1７'.,!*<|>-_\x0b\xa0\n\t "
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["it's <|endoftext|> I'LL", "don't!!! ... (x)", "aaaaaaaaaaaa bananananas Mississippi", *(t or "" for t in ODD)]
    for text, ids in zip(texts, packing.WordTokenizer(model).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text
