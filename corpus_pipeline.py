"""A corpus pipeline from raw documents to token ids.

``run`` applies the stages of ``STAGES`` in order; each takes
``(spark, docs, tables_dir)`` and its result is written as Parquet and read again
as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.llm import decontaminate, language, line_dedup, simhash
from driverlens.llm.bpe import BytePairCodec
from driverlens.operators.rows import rows_where
from driverlens.session import materialize
from driverlens.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language; fill in the language where it is missing.

    Null and empty texts and those without a letter go.  If no document names its
    language, none can be told from another, and all documents stay.
    """
    model = language.train(docs)
    if not model.families:
        return docs
    found = rows_where(language.identify(docs, model), F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one, and documents of which nothing is left."""
    found = line_dedup.drop_repeated_lines(docs).where("n_removed = 0 or n_removed < n_lines")
    return found.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with close fingerprints."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each document; ids that don't decode to the text are an error.

    The ids are written before they are decoded: a task that did both at once would
    hold two Python processes, each with its own rank table and its own batch of texts.
    """
    codec = BytePairCodec(spark)
    rows = codec.decode(materialize(codec.encode(docs)))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    checked = F.when(same, F.col("token_ids")).otherwise(F.raise_error(F.lit("token ids do not decode to the text")))
    return rows.withColumn("token_ids", checked).drop("decoded")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
