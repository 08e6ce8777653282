"""The whole pipeline on a small made-up corpus with one planted case for each stage."""

import random

import pytest

import corpus_pipeline
from driverlens.llm.bpe import BytePairCodec

rng = random.Random(11)
LETTERS = {"en": "etaoinshrd", "ru": "оеаинтсрвл"}
say = lambda lang, n: " ".join("".join(rng.choices(LETTERS[lang], k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage, line, copied = say("en", 20), say("en", 12), say("en", 200)
    texts = {n: say(lang, 40) for n, lang in enumerate(["en", "ru"] * 10)}
    texts |= {20: "12 34 :: 56", 21: None, 22: say("en", 30) + "\n" + line, 23: say("en", 30) + "\n" + line}
    texts |= {24: copied, 25: copied.replace(" ", "\n", 100), 26: say("en", 9) + " " + passage, 27: ""}
    rows = [(n, text, ("en", "ru")[n % 2] if n < 16 else None, "made up", len(text or "")) for n, text in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, line


def test_each_stage_removes_its_case_and_keeps_clean_documents(spark, tables):
    folder, texts, line = tables
    found = {r["doc_id"]: r for r in BytePairCodec(spark).decode(corpus_pipeline.run(spark, folder)).collect()}
    # 20, 21 and 27 have no letters, 25 copies 24 with other line breaks, 26 holds the benchmark passage.
    assert set(found) == set(texts) - {20, 21, 25, 26, 27}
    texts[23] = texts[23].removesuffix("\n" + line)
    assert all(bytes(r["decoded"]).decode() == texts[n] == r["text"] for n, r in found.items())
    assert {n: r["lang"] for n, r in found.items() if 16 <= n < 20} == {16: "en", 17: "ru", 18: "en", 19: "ru"}


def test_without_any_label_the_first_stage_keeps_all(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet").withColumn("lang", corpus_pipeline.F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, docs, tables[0]).count() == docs.count()


def test_texts_are_encoded_and_decoded_by_one_python_process_at_a_time(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    plan = corpus_pipeline.encode(spark, docs, tables[0])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_each_text_is_put_to_the_language_model_once(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    plan = corpus_pipeline.keep_known_languages(spark, docs, tables[0])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
