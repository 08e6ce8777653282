"""License scans by diagonal voting.

Every pair of neighbouring words in a document is hashed and joined to the places
where known license phrases have that pair.  Pairs from one occurrence agree on
the difference between both places, its diagonal.  Votes are gathered by diagonal,
neighbouring diagonals (a word added or left out) are merged, and a span is kept if
enough of the phrase's pairs, compared as words, stand in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases by license label, in the words of the published texts; 64 words at most.
PHRASES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by": "cc by",
    "cc-by-nc": "cc by nc",
    "cc-by-sa": "cc by sa",
    "gpl": "general public license",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2.0": "mozilla public license version 2 0",
    "reserved": "all rights reserved",
}
MIN_SHARE = 0.8
MAX_SHIFT = 2
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_word_list(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _GAPS), "")


def phrase_pairs(spark: SparkSession, phrases: dict[str, str]) -> DataFrame:
    """A row for each pair of neighbouring words in each phrase."""
    rows = [(label, at, len(words) - 1, *words[at : at + 2]) for label, words in ((k, v.split()) for k, v in phrases.items()) for at in range(len(words) - 1)]
    pairs = spark.createDataFrame(rows, "label string, place int, pairs int, first string, second string")
    return pairs.withColumn("hash", F.xxhash64("first", "second"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, min_share: float = MIN_SHARE) -> DataFrame:
    """Add ``n_words`` and ``spans`` to every row of ``docs`` (``doc_id``, ``text``).

    A span has the ``label``, the word it ``start``s at, the ``share`` of the
    phrase's word pairs found, and the places ``exact`` where the whole phrase
    stands word for word.  A null or empty text has no words and no spans; rows may
    repeat or lack a ``doc_id``; other columns stay, except earlier ones named like
    the added ones.
    """
    docs = docs.drop("n_words", "spans").withColumn("_text", F.xxhash64("text"))
    key = ["doc_id", "_text"]
    words = docs.select(*key, plain_word_list(F.col("text")).alias("words"))
    pair = F.zip_with("words", F.slice("words", 2, F.greatest(F.lit(1), F.size("words"))), lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    pairs = words.select(*key, F.posexplode(pair).alias("at", "pair")).select(*key, "at", "pair.*")
    known = F.broadcast(phrase_pairs(docs.sparkSession, phrases).withColumnsRenamed({"first": "known_first", "second": "known_second"}))
    same_words = "first = known_first and second = known_second"
    votes = pairs.withColumn("hash", F.xxhash64("first", "second")).join(known, "hash").where(same_words)
    votes = votes.withColumn("diagonal", F.col("at") - F.col("place"))
    diagonals = votes.groupBy(*key, "label", "pairs", "diagonal").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("found"))

    along = Window.partitionBy(*key, "label").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT, F.lit(True))
    numbered = diagonals.withColumn("apart", apart).withColumn("span", F.count_if("apart").over(along))
    whole = F.bit_count("found") == F.col("pairs")
    spans = numbered.groupBy(*key, "label", "pairs", "span").agg(
        F.min("diagonal").alias("start"),
        (F.bit_count(F.bit_or("found")) / F.first("pairs")).alias("share"),
        F.sort_array(F.collect_list(F.when(whole, F.col("diagonal")))).alias("exact"),
    )
    spans = spans.where(F.col("share") >= min_share).groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("start", "label", "share", "exact"))).alias("spans"))

    counted = docs.withColumn("n_words", F.size(plain_word_list(F.col("text"))).cast("bigint")).alias("d")
    same_row = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d._text") == F.col("s._text"))
    return counted.join(spans.alias("s"), same_row, "left").select("d.*", "s.spans").drop("_text")
