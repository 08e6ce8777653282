"""Operators with one right answer, against brute force on small made-up texts and odd rows."""

import os
import random
import re

import pytest
import tiktoken
import xxhash

from driverlens.llm import decontaminate, licenses, simhash, substring_dedup, suffix_dedup
from driverlens.llm.bpe import SPLIT_PATTERN, BytePairCodec, _encoding, default_rank_file

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def corpus():
    """Made-up texts that share passages, with copies, repeats inside one text and odd rows."""
    rng = random.Random(1)
    say = lambda n: " ".join(rng.choice(["The", "of", "Éte", "x1", "sea", "and", "日本", "run,", "b-c", "is\n"]) + rng.choice(["", "s", "ing", "ed"]) for _ in range(n))
    shared, other = say(80), say(70)
    texts = [say(30) + " " + shared + " " + say(20), shared, say(5) + " " + shared[:300] + say(60), other, other, other + " more", say(200)]
    texts += ["", None, " \t\n", "a", "ab " * 400, "z" * 1500, shared + " " + shared, say(3000), "Une  fin \x1c \x85   ici.\n\n\n  x"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), "doc_id bigint, text string").selectExpr("*", "'kept' n_words", "'kept' source").repartition(3)


def test_benchmark_matches(spark, docs):
    items = [(1, corpus()[0][1][100:400]), (2, "b c"), (3, None), (4, "?!"), (1, corpus()[6][1][50:250])]
    window, hits = 10, {}
    for item, text in items:
        words = PLAIN.findall((text or "").lower())
        size = min(window, len(words))
        for a in range(len(words) - size + 1 if words else 0):
            hits.setdefault(tuple(words[a : a + size]), set()).add(str(item))
    for block in (1 << 20, 1):  # one block of items, and one for each
        found = decontaminate.find_matches(docs, spark.createDataFrame(items, "item_id bigint, text string"), block_bytes=block, shard_bytes=500)
        for row in found.collect():
            words, hit, named = PLAIN.findall((dict(corpus())[row["doc_id"]] or "").lower()), set(), set()
            for size in {len(k) for k in hits}:
                for a in range(len(words) - size + 1):
                    if own := hits.get(tuple(words[a : a + size])):
                        hit |= set(range(a, a + size))
                        named |= own
            assert (row["n_words"], row["n_hit"], {m["item_id"] for m in row["matches"]}) == (len(words), len(hit), named)
            assert row["source"] == "kept"
    assert decontaminate.find_matches(docs, spark.createDataFrame([], "item_id bigint, text string")).where("n_hit > 0").count() == 0


@pytest.mark.parametrize(("chunk", "overlap"), [(65_536, 1_024), (200, 40), (64, 8)])
def test_bpe_equals_whole_text_and_round_trips(spark, docs, chunk, overlap):
    with open(default_rank_file(), "rb") as f:
        whole: tiktoken.Encoding = _encoding(f.read(), SPLIT_PATTERN)
    codec = BytePairCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rows = codec.decode(codec.encode(docs, chunk, overlap)).collect()
    assert len(rows) == len(corpus())
    for row in rows:
        text = dict(corpus())[row["doc_id"]] or ""
        ids = b"".join(i.to_bytes(4, "little") for i in whole.encode_ordinary(text))
        assert bytes(row["token_ids"]) == ids and bytes(row["decoded"]) == text.encode()


def test_simhash_groups(docs):
    prints = {}
    for doc, text in corpus():
        words = SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[a : a + 3]).encode(), 42) for a in range(max(1, len(words) - 2))] if words else []
        prints[doc] = sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))
    group = {doc: doc for doc in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == prints
    assert {r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()} == set(group.values())


def test_words_in_runs_of_earlier_documents_go(docs):
    first, texts = {}, {doc: SPACED.findall(text or "") for doc, text in corpus()}
    for doc, words in sorted(texts.items()):
        for a in range(len(words) - 49):
            first.setdefault(tuple(words[a : a + 50]), doc)
    for row in substring_dedup.drop_repeated_runs(docs).collect():
        words, gone = texts[row["doc_id"]], set()
        for a in range(len(words) - 49):
            if first[tuple(words[a : a + 50])] < row["doc_id"]:
                gone |= set(range(a, a + 50))
        assert (row["text"], row["n_removed"]) == (" ".join(w for i, w in enumerate(words) if i not in gone), len(gone))


def test_bytes_of_repeated_passages_go(docs):
    count, texts = {}, {doc: (text or "").encode() for doc, text in corpus()}
    for data in texts.values():
        for a in range(len(data) - 199):
            count[data[a : a + 200]] = count.get(data[a : a + 200], 0) + 1
    for row in suffix_dedup.drop_repeated_passages(docs).collect():
        data = texts[row["doc_id"]]
        gone = bytearray(len(data))
        for a in range(len(data) - 199):
            if count[data[a : a + 200]] > 1:
                gone[a : a + 200] = b"\x01" * 200
        assert bytes(row["kept"]) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (row["n_removed"], row["n_spans"]) == (sum(gone), len(re.findall(b"\x01+", gone)))


def test_license_spans(spark):
    rows = [(1, "CC BY cc-by"), (2, "the general public, license"), (3, None), (None, "All rights   RESERVED."), (4, "general public domain license"), (4, "cc by")]
    rows += [(5, "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    spans = {(r["doc_id"], r["n_words"]): [(s["label"], s["exact"]) for s in r["spans"] or ()] for r in found}
    assert spans == {(1, 4): [("cc-by", [0, 2])], (2, 4): [("gpl", [1])], (3, 0): [], (None, 3): [("reserved", [0])], (4, 4): [], (4, 2): [("cc-by", [0])], (5, 17): [("mit-text", [])]}


def test_empty_table(docs, spark):
    none = docs.where("doc_id < 0")
    assert simhash.near_duplicates(none).count() == 0
    assert suffix_dedup.drop_repeated_passages(none).count() == 0
    assert BytePairCodec(spark).encode(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
