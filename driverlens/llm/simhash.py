"""SimHash near-duplicates by multi-index hashing.

A 64-bit fingerprint is split into two halves.  If two fingerprints differ in
three bits at most, one of the halves differs in one bit at most.  So every
fingerprint looks up, for each half, the 33 values within one bit of its own in a
table of all halves, and the complete distance of what it finds is verified.  A
32-bit key keeps the lists short however many documents there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driverlens.llm.components import connected_components
from driverlens.llm.words import spaced_words
from driverlens.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in over half the hashes of the word shingles, repeats included."""
    words = spaced_words(text, lower=True)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], "<u8")
    ones = [np.bincount(byte, minlength=256) @ _BITS_OF_BYTE for byte in hashes.view(np.uint8).reshape(-1, 8).T]
    return int(np.packbits(2 * np.concatenate(ones) > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a whole text as a bigint; null and empty texts have 0."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash((t.as_py() or "").encode(), shingle_words) for t in texts], pa.int64())

    return hashed(text)


def close_pairs(prints: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct ``fingerprint`` values that differ in ``MAX_BITS`` bits at most."""
    low, high = F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32)
    halves = prints.select("fingerprint", F.posexplode(F.array(low, high)).alias("half", "value"))
    ball = F.explode(F.array(F.lit(0), *(F.lit(1 << bit) for bit in range(32))))
    probes = halves.select("half", "value", F.col("fingerprint").alias("a"), ball.alias("flip"))
    probes = probes.select("half", F.col("value").bitwiseXOR(F.col("flip")).alias("value"), "a")
    # Each fingerprint has 66 probes, far more than the size of its table suggests, so they are never broadcast.
    found = probes.hint("merge").join(halves.withColumnRenamed("fingerprint", "b"), ["half", "value"])
    return found.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in three bits at most are linked, and
    ``component_id`` is the smallest ``doc_id`` that links reach.  Texts without
    words have fingerprint 0 and are linked like others.  Rows with the same
    ``doc_id`` count as one document with several texts; a null ``doc_id`` never
    names a component unless nothing else is in it.
    """
    return _grouped(docs, shingle_words).select("doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """The result of ``near_duplicates`` with a hash of each row's text, ``text_key``, and its ``component``."""
    marked = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    linked = connected_components(close_pairs(prints)).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component", "component_id")
    return marked.join(named, "fingerprint")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of ``docs`` for each component: that with the smallest ``doc_id``.

    Of several texts with that ``doc_id`` in the component one stays, of rows that
    repeat a text one too, and a row without ``doc_id`` only if no other has one.
    A text that shares its ``doc_id`` with a near copy, but isn't one, stays.
    """
    row = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_key")
    rows = _grouped(docs, shingle_words).groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("n"))
    rows = materialize(rows.withColumn("row", row))
    first = rows.groupBy("component").agg(F.min("row").alias("first"))
    # Few rows go or repeat, so these are what the texts are joined with.
    marked = rows.join(first, "component").where("row <> first or n > 1")
    marked = materialize(marked.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"), (F.col("row") == F.col("first")).alias("_stays")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text"))
    once = docs.join(marked.where("_stays"), same).dropDuplicates(["_id", "_text"])
    return docs.join(marked, same, "left_anti").union(once.select(*docs.columns))
