"""Removal of long runs of words that an earlier document has too.

``passages`` finds the runs by grouping them under their smallest inner k-mer and
comparing hashes; here their places are turned into the words that go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.llm.passages import covered, with_repeated_runs
from driverlens.llm.words import spaced_words

WINDOW_WORDS = 50


def word_symbols(text: str) -> np.ndarray:
    words = spaced_words(text.encode())
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def drop_repeated_runs(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Take out every word inside a run of ``window`` words that also starts in a smaller ``doc_id``.

    ``text`` keeps the other words, joined by one space; ``n_words`` and
    ``n_removed`` are added.  A null text has no words and becomes empty, and a text
    shorter than a run keeps all its words.  Rows without ``doc_id`` take no part and
    keep theirs; texts that share one aren't earlier than each other.  Other columns stay,
    except earlier ones named like the added ones.
    """

    @F.arrow_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
    def keep(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        rows = []
        for text, start, stop in zip(texts.to_pylist(), starts.to_pylist(), stops.to_pylist(), strict=True):
            words = spaced_words((text or "").encode())
            gone = covered(len(words), start, stop, window)
            kept = b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g)
            rows.append({"text": kept.decode(), "n_words": len(words), "n_removed": int(gone.sum())})
        return pa.array(rows, pa.struct({"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}))

    docs = docs.drop("n_words", "n_removed")
    found = with_repeated_runs(docs, word_symbols, window, (window // 2,), only_later=True)
    found = found.withColumn("_kept", keep("text", "_starts", "_stops"))
    return found.select(*(c for c in docs.columns if c != "text"), "_kept.*")
