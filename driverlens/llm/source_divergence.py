"""How far the sources of a language differ in their words, by count-level bitmaps.

How much a term adds to the difference between two sources depends only on how
often each has it.  So the terms are numbered, and a bitmap for every source and
count marks the terms that the source has that often; the terms it lacks are the
complement.  AND and a bit count of two bitmaps give how many terms have a pair of
counts, and each such cell is weighted once.  Terms are dealt into blocks, so that
bitmaps stay short and blocks run on their own.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driverlens.llm.words import letter_words
from driverlens.session import discard, materialize

MIN_DOCUMENTS = 10
TOP_TERMS = 10
_SCALE = 1_000_000_000
_BLOCK_TERMS = 1_024
_HELD_TERMS = 200_000  # terms that a task counts before it hands them on


def word_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """How often (``n``) each ``lang`` and ``source`` has each ``term`` that is in enough rows of the language, and the language (``lang_n``).

    Every group also has a row for the empty term, with ``n`` 0.
    """

    def table(held: dict) -> pa.RecordBatch:
        rows = [(*group, term, n, in_docs[term]) for group, (words, in_docs) in held.items() for term, n in [*words.items(), (b"", 0)]]
        columns = zip(*rows, strict=True)
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "docs"])

    def rows(batches):
        held = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
                words = letter_words(text)
                counts, in_docs = held[lang, source]
                counts.update(words)
                in_docs.update(set(words))
            if sum(len(counts) for counts, _ in held.values()) > _HELD_TERMS:
                yield table(held)
                held.clear()
        if held:
            yield table(held)

    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = filled.mapInArrow(rows, "lang string, source string, term string, n bigint, docs bigint")
    # Dealt by language and term, rows needn't move again for the sums over the language.
    counts = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_lang = Window.partitionBy("lang", "term")
    counts = counts.withColumns({"lang_n": F.sum("n").over(in_lang), "docs": F.sum("docs").over(in_lang)})
    return counts.where((F.col("docs") >= min_documents) | (F.col("term") == "")).drop("docs")


def smoothed_share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share of all occurrences in billionths, as if each term stood twice more; exact for any counts."""
    above = F.lit(_SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")
    return F.call_function("div", above, (total + 2 * terms).cast("decimal(20,0)")) + 1


def numbered_terms(counts: DataFrame) -> DataFrame:
    """``lang`` and ``term`` of ``counts`` with ``lang_n``, ``lang_total``, ``terms``, and a ``block`` and ``bit``."""
    kept = counts.where("term <> ''").groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
    # As a written table its size is known, so that Spark broadcasts it only if it is small.
    sizes = materialize(kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")))
    blocks = F.ceil(F.col("terms") / _BLOCK_TERMS)
    dealt = kept.join(sizes, "lang").withColumn("block", F.pmod(F.xxhash64("term"), blocks))
    bit = F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")) - 1
    return dealt.withColumn("bit", bit)


def _block_differences(rows: pa.Table) -> pa.Table:
    """The summed difference of every two sources over one block of terms.

    ``rows`` has the ``bit`` of each term that a ``source`` has, with its ``share``,
    which is equal for equal counts, and one row without a bit for the terms it lacks.
    """
    bits, block_terms = rows["bit"].to_numpy(), rows["block_terms"][0].as_py()
    named = rows["source"].combine_chunks().dictionary_encode()
    sources = named.dictionary
    levels, level = np.unique(named.indices.to_numpy().astype(np.int64) << 32 | rows["share"].to_numpy(), return_inverse=True)
    source, shares = levels >> 32, levels & 0xFFFFFFFF
    has = bits >= 0
    marks = np.zeros((len(levels), -(-block_terms // 64) * 64), bool)
    marks[level[has], bits[has]] = True
    first = np.searchsorted(source, np.arange(len(sources)))  # where the levels of each source start
    lacking = level[~has]
    marks[lacking] |= ~np.logical_or.reduceat(marks, first, axis=0)[source[lacking]]
    marks[:, block_terms:] = False
    bitmaps = np.packbits(marks, axis=1).view(np.uint64)

    total = np.zeros((len(sources), len(sources)), np.int64)
    for own, share, bitmap in zip(source, shares, bitmaps, strict=True):
        joint = np.bitwise_count(bitmaps & bitmap).sum(axis=1, dtype=np.int64)
        total[own] += np.add.reduceat(joint * ((shares - share) ** 2 // (shares + share)), first)
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    lang = pa.array([rows["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": sources.take(pa.array(a)), "item": sources.take(pa.array(b)), "value": total[a, b]})


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets the sources of each language apart.

    Part ``pair`` has every other source of the language, the most different first;
    part ``term`` the ``top_terms`` terms that a source uses more than its language
    does.  A difference is the squared distance of two shares divided by their sum,
    in billionths, and all arithmetic is exact.  Only terms in at least
    ``min_documents`` rows of a language count.  A null text, language or source
    counts as an empty one; every row counts as a document, repeated ones too.  A
    language without such terms has differences of 0 and no terms, one with a single
    source no pairs, and an empty table gives no rows.  Other columns aren't read.
    """
    counts = materialize(word_counts(docs, min_documents))
    terms = materialize(numbered_terms(counts))
    used = counts.drop("lang_n").join(terms, ["lang", "term"])
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").fillna(0, ["total"]))
    used = materialize(used.join(groups, ["lang", "source"]).withColumn("share", smoothed_share(F.col("n"), F.col("total"), F.col("terms"))))

    blocks = terms.groupBy("lang", "block", "terms").agg(F.count("*").alias("block_terms"))
    absent = blocks.join(groups, "lang").withColumns({"bit": F.lit(-1), "share": smoothed_share(F.lit(0), F.col("total"), F.col("terms"))})
    columns = ["lang", "block", "source", "bit", "share"]
    rows = used.select(*columns).union(absent.select(*columns)).join(blocks.drop("terms"), ["lang", "block"])
    found = rows.groupBy("lang", "block").applyInArrow(_block_differences, "lang string, source string, item string, value bigint")
    found = found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(found, ["lang", "source", "item"], "left").fillna(0, ["value"])

    usual = smoothed_share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    above = used.withColumn("usual", usual).where("share > usual")
    above = above.select("lang", "source", F.col("term").alias("item"), F.expr("(share - usual) * (share - usual) div (share + usual)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda part, table: table.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    result = materialize(ranked("pair", pairs).union(ranked("term", above).where(F.col("rank") <= top_terms)))
    for table in (counts, terms, groups, used):
        discard(table)
    return result
