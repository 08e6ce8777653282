"""Corpus jobs by name, each over the tables in one folder: ``(spark, tables_dir) -> DataFrame``.

Each job applies one operator to its whole table and adds digests, so that results
can be compared without storing texts or ids twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.llm import (
    decontaminate,
    fill_in_middle,
    language,
    licenses,
    line_dedup,
    neighbours,
    secret_scan,
    simhash,
    source_divergence,
    substring_dedup,
    suffix_dedup,
)
from driverlens.llm.bpe import BytePairCodec
from driverlens.tables import read_table

BASE_LICENSES = ("cc-by", "gpl", "reserved")
BASIC_SECRETS = ("assign", "access", "hex")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document shares ten or more consecutive words with, and how many words that hits."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_matches(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.array_distinct("matches.item_id")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document and the bytes they decode to, as counts and digests."""
    codec = BytePairCodec(spark)
    rows = codec.decode(codec.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text")))
    return rows.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases in each document: labels, where the short standard phrases stand, and how sure the best match is."""
    found = licenses.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.coalesce("spans", F.array())
    base = F.filter(spans, lambda s: s["label"].isin(*BASE_LICENSES) & (F.size(s["exact"]) > 0))
    places = F.flatten(F.transform(base, lambda s: s["exact"]))
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).cast("bigint").alias("first_word"),
        F.array_max(places).cast("bigint").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(spans).alias("labels"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document, learned from three quarters of them; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.train(docs.where("not held_out"))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 64-bit SimHash of each document and the smallest document id that chains of close fingerprints reach."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that repeat, or nearly repeat, an earlier line of the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte passages that stand anywhere else."""
    found = suffix_dedup.drop_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the runs of 50 words that an earlier document has."""
    found = substring_dedup.drop_repeated_runs(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
    return found.select(F.col("query_id").cast("bigint"), "rank", F.col("vec_id").cast("bigint"), "score")


def rearranged_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle forms of each document, with digests of the output and of the text restored from it."""
    found = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restored(F.col("output"), F.col("form"))
    return found.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ from each other, and the terms that each one uses most above average."""
    return source_divergence.divergence(read_table(spark, tables_dir, "documents").select("text", "lang", "source"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts and a digest of the three basic kinds, and where all secrets stand."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    basic = F.filter("secrets", lambda s: s["kind"].isin(*BASIC_SECRETS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASIC_SECRETS), F.sha2(places(basic), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
