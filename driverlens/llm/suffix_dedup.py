"""Removal of every passage of bytes that stands more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.llm.passages import covered, with_repeated_runs

WINDOW_BYTES = 200
_BYTE_SYMBOLS = np.random.default_rng(200).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_symbols(text: str) -> np.ndarray:
    return _BYTE_SYMBOLS[np.frombuffer(text.encode(), np.uint8)]


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Add what is ``kept`` (binary) of each text without the bytes of any passage that stands elsewhere too.

    A passage is a string of ``window`` bytes; it may repeat in the same document,
    and all its places go.  ``n_bytes``, ``n_removed`` and ``n_spans`` (removed
    stretches) are added.  A null text counts as empty.  Rows without ``doc_id`` take
    no part and stay whole; rows that share one are places like any other.  Other
    columns stay, except earlier ones named like the added ones.
    """

    @F.arrow_udf("struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>")
    def keep(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        rows = []
        for text, start, stop in zip(texts.to_pylist(), starts.to_pylist(), stops.to_pylist(), strict=True):
            data = np.frombuffer((text or "").encode(), np.uint8)
            gone = covered(len(data), start, stop, window)
            spans = np.count_nonzero(np.diff(gone, prepend=False) & gone)
            rows.append({"kept": data[~gone].tobytes(), "n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": int(spans)})
        return pa.array(rows, pa.struct({"kept": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64()}))

    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    found = with_repeated_runs(docs, byte_symbols, window, (window // 2, window * 7 // 8), only_later=False)
    return found.withColumn("_kept", keep("text", "_starts", "_stops")).select(*docs.columns, "_kept.*")
