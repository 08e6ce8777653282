"""Rows that share a ``doc_id`` and columns named like an operator's own, on made-up texts."""

import random

import pytest

from driverlens.llm import decontaminate, simhash, substring_dedup, suffix_dedup

rng = random.Random(5)
say = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
SHARED, UNIQUE, LATER = say(80), say(60), say(70)
# Under id 1 lie a text with a passage that id 2 has too, a unique one, and one that stands there twice.
ROWS = [(1, SHARED), (1, UNIQUE), (2, SHARED + " " + say(5)), (1, LATER), (1, LATER), (3, say(9)), (None, SHARED), (1, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id bigint, text string")
    return rows.selectExpr("*", "'x' part", "'y' starts", "'z' places", "7 component").repartition(3)


def test_passages_are_taken_out_of_their_own_text_only(docs):
    found = suffix_dedup.drop_repeated_passages(docs).collect()
    kept = sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["starts"]) for r in found)
    size = lambda text: len(text or "")
    gone = [size(SHARED), 0, size(SHARED), size(LATER), size(LATER), 0, 0, 0]
    assert kept == sorted((str(doc), size(text), n, "y") for (doc, text), n in zip(ROWS, gone, strict=True))


def test_runs_are_taken_out_of_later_documents_only(docs):
    found = substring_dedup.drop_repeated_runs(docs).collect()
    removed = sorted((str(r["doc_id"]), r["n_words"], r["n_removed"]) for r in found)
    words = lambda text: len((text or "").split())
    assert removed == sorted((str(doc), words(text), 80 if doc == 2 else 0) for doc, text in ROWS)


def test_one_text_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"] or "") for r in kept.select("doc_id", "text").collect()) == sorted(
        {(doc, text or "") for doc, text in ROWS if doc and (doc != 2 or simhash.simhash(text.encode()) != simhash.simhash(SHARED.encode()))}
    )


def test_clean_rows_keep_all_their_columns(spark, docs):
    named = docs.selectExpr("*", "999 n_words", "'m' matches", "'r' row", "true n_hit")
    benchmark = spark.createDataFrame([("a", SHARED)], "item_id string, text string")
    kept = decontaminate.remove_contaminated(named, benchmark)
    assert kept.columns == named.columns
    assert kept.where("n_words = 999 and matches = 'm' and n_hit").count() == kept.count() == 5
