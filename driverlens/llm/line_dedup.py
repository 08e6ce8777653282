"""Fuzzy line de-duplication by MinHash.

Every character of a line starts a shingle of up to eight characters.  Minima of
their hashes put a line into a few buckets, and similar lines meet in at least one of
them with high probability.  In each bucket all lines are compared with one hub first,
which joins whole groups of near copies; then those lines are compared that are still
apart.  A pair counts if the exact Jaccard similarity of its shingles is high enough.
Distributed union-find joins what was verified, and the earliest line of each
component stays.  Equal lines are one line throughout.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driverlens.llm.components import connected_components
from driverlens.session import discard, materialize

MIN_SIMILARITY = 0.8
SHINGLE_CHARS = 8
#: At a similarity of 0.8, two lines share one of 10 buckets of 4 minima with a probability of 0.995.
BANDS, ROWS = 10, 4
_FACTORS = np.random.default_rng(8).integers(1 << 63, size=(BANDS * ROWS + ROWS + 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHUNK_CHARS = 1 << 18  # characters hashed at once, but for longer lines; few enough to stay in a core's cache


def shingles(line: str) -> set[str]:
    """Up to eight characters from every place in a line."""
    return {line[at : at + SHINGLE_CHARS] for at in range(len(line))}


def band_hashes(lines: list[str]) -> np.ndarray:
    """The buckets of each line, which mustn't be empty: a row a line and a column a band."""
    gap = "\0" * (SHINGLE_CHARS - 1)
    chars = np.frombuffer((gap.join(lines) + gap).encode("utf-32-le"), np.uint32)
    size = len(chars) - len(gap)
    hashes = np.zeros(size, np.uint64)
    for ahead in range(SHINGLE_CHARS):
        hashes *= _FACTORS[-1]
        hashes += chars[ahead : ahead + size]
    hashes ^= hashes >> np.uint64(32)
    short = (hashes * _FACTORS[-1] >> np.uint64(32)).astype(np.uint32)
    stops = np.cumsum([len(line) + len(gap) for line in lines]) - len(gap)
    edges = np.column_stack([np.concatenate([[0], stops[:-1] + len(gap)]), stops]).ravel()[:-1]  # what lies between lines is left out
    buckets = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lines), 1))
    for number, factor in enumerate(_FACTORS[: BANDS * ROWS]):
        least = np.minimum.reduceat(short * np.uint32(factor >> np.uint64(32) | np.uint64(1)) ^ np.uint32(factor & np.uint64(0xFFFFFFFF)), edges)[::2]
        buckets[:, number // ROWS] += least * _FACTORS[BANDS * ROWS + number % ROWS]
    return (buckets ^ buckets >> np.uint64(29)).view(np.int64)


def buckets_of(line: Column) -> Column:
    """The buckets that a line falls into."""

    @F.arrow_udf("array<bigint>")
    def banded(lines: pa.Array) -> pa.Array:
        held, size, found = [], 0, [np.zeros((0, BANDS), np.int64)]
        for line in lines.to_pylist():
            held.append(line)
            size += len(line)
            if size > _CHUNK_CHARS:
                found.append(band_hashes(held))
                held, size = [], 0
        if held:
            found.append(band_hashes(held))
        values = np.concatenate(found)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * BANDS, pa.int32()), pa.array(values.ravel()))

    return banded(line)


def text_lines(docs: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``line_no``, ``line`` and its hash ``line_key`` for every line that isn't blank."""
    lines = docs.select(*keys, F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")).where(r"line rlike '\\S'")
    return lines.withColumn("line_key", F.xxhash64("line"))


def shared_buckets(lines: DataFrame) -> DataFrame:
    """``bucket``, ``line_key`` and the bucket's ``hub``, its most frequent line, for buckets of two distinct lines or more.

    Edited copies are often more alike to what they were copied from than to each
    other, and that line has exact copies too.
    """
    found = lines.select("line_key", buckets_of(F.col("line")).alias("found"))
    # Equal lines have equal buckets: they become one row before it is copied into each bucket.
    distinct = found.groupBy("line_key").agg(F.count("*").alias("n"), *(F.first(F.col("found")[i]).alias(f"b{i}") for i in range(BANDS)))
    members = distinct.select("line_key", "n", F.explode(F.array(*(f"b{i}" for i in range(BANDS)))).alias("bucket"))
    line, bucket = F.struct("n", "line_key"), Window.partitionBy("bucket")
    hubs = members.withColumns({"rarest": F.min(line).over(bucket), "hub": F.max(line).over(bucket)}).where("rarest <> hub")
    return materialize(hubs.select("bucket", "line_key", F.col("hub.line_key").alias("hub")))


def verified(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of lines whose shingles have a Jaccard similarity of ``min_similarity`` or more."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        known, found = lru_cache(maxsize=16)(shingles), []
        for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
            a, b = known(a), known(b)
            fits = min(len(a), len(b)) >= min_similarity * max(len(a), len(b))
            common = len(a & b) if fits else 0
            found.append(fits and common >= min_similarity * (len(a) + len(b) - common))
        return pa.array(found, pa.bool_())

    lines = pairs.join(texts.toDF("b", "right"), "b").join(texts.toDF("a", "left"), "a")
    return materialize(lines.where(similar("left", "right")).select("a", "b"))


def pairs_apart(shared: DataFrame, joined: DataFrame) -> DataFrame:
    """Pairs of lines that share a bucket but aren't in one component of ``joined``, except those with its hub."""
    members = shared.join(joined.withColumnRenamed("node", "line_key"), "line_key", "left")
    members = members.withColumn("component", F.coalesce("component", "line_key"))
    mixed = members.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    members = materialize(members.where("line_key <> hub").join(mixed.select("bucket"), "bucket").select("bucket", "line_key", "component"))
    x, y = members.alias("x"), members.alias("y")
    apart = F.expr("x.bucket = y.bucket and x.line_key < y.line_key and x.component <> y.component")
    pairs = materialize(x.join(y, apart).select(F.col("x.line_key").alias("a"), F.col("y.line_key").alias("b")).distinct())
    discard(members)
    return pairs


def similar_lines(lines: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Verified links ``a``, ``b`` between distinct lines (``line_key``, ``line``) that join those of ``min_similarity`` or more."""
    shared = shared_buckets(lines)
    texts = materialize(lines.select("line_key", "line").join(shared.select("line_key").distinct(), "line_key").dropDuplicates(["line_key"]))
    pair = F.least("hub", "line_key").alias("a"), F.greatest("hub", "line_key").alias("b")
    links = verified(shared.where("line_key <> hub").select(*pair).distinct(), texts, min_similarity)
    pairs = pairs_apart(shared, connected_components(links))
    links = links.union(verified(pairs, texts, min_similarity))
    for table in (shared, texts, pairs):
        discard(table)
    return links


def drop_repeated_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Take every line out of ``text`` that repeats an earlier one, and add ``n_lines`` and ``n_removed``.

    Earlier means in a smaller ``doc_id`` or further up in the same document.
    Blank lines always stay and are not counted.  A null text stays null and has no
    lines.  Rows that share a ``doc_id``, or lack one, are documents of their own if
    their texts differ, in the order of a hash; equal ones count as one document.
    Other columns stay, except earlier ones named like the added ones.
    """
    docs = docs.drop("n_lines", "n_removed").withColumn("_text", F.xxhash64("text"))
    lines = text_lines(docs, "doc_id", "_text")
    place = F.struct("doc_id", "_text", "line_no")
    firsts = lines.groupBy("line_key").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    linked = connected_components(similar_lines(lines, min_similarity))
    firsts = materialize(firsts.join(linked.withColumnRenamed("node", "line_key"), "line_key", "left").where("first <> last or component is not null"))
    firsts = firsts.withColumn("component", F.coalesce("component", "line_key"))
    kept = firsts.join(firsts.groupBy("component").agg(F.min("first").alias("kept")), "component").select("line_key", "kept")
    repeated = lines.drop("line").join(kept, "line_key").where(~place.eqNullSafe(F.col("kept")))
    removed = repeated.groupBy("doc_id", "_text").agg(F.collect_set("line_no").alias("removed")).toDF("_doc", "_same", "removed")

    found = docs.join(removed, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_same")), "left")
    split = F.split("text", "\n", -1)
    stays = F.filter(split, lambda line, at: ~F.array_contains("removed", at))
    return found.withColumns(
        {
            "n_lines": F.coalesce(F.size(F.filter(split, lambda line: line.rlike(r"\S"))), F.lit(0)),
            "n_removed": F.coalesce(F.size("removed"), F.lit(0)),
            "text": F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")),
        }
    ).drop("_text", "_doc", "_same", "removed")
