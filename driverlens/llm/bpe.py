"""Byte-level BPE encoding and decoding of whole texts.

Most texts are encoded where they lie.  A text longer than one chunk is cut into
overlapping chunks that tasks pre-tokenise in parallel.  Two neighbours may
disagree at first where they overlap, but from the first pre-token start that
both have they agree for good, so the text is cut there.  The pieces between the
cuts are then encoded in parallel and their ids put together again.

The split pattern must look ahead only, never back, and match every character.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from driverlens.session import materialize

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
_KEY = "_text_sha256"


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(maxsize=2)
def _encoding(rank_lines: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


class BytePairCodec:
    """Spark functions that encode with, and decode by, the ranks of one file.

    Ids travel as binary: little-endian unsigned 32-bit integers, one after another.
    The driver alone reads the file; tasks get its content by broadcast.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None, pattern: str = SPLIT_PATTERN):
        with open(rank_file or default_rank_file(), "rb") as f:
            ranks = spark.sparkContext.broadcast(f.read())

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            codec = _encoding(ranks.value, pattern)
            ids = (codec.encode_to_numpy(t.as_py() or "", disallowed_special=()) for t in texts)
            return pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            codec = _encoding(ranks.value, pattern)
            return pa.array([codec.decode_bytes(np.frombuffer(i.as_py() or b"", "<u4").tolist()) for i in ids], pa.binary())

        self.encode_column, self.decode_column, self.pattern = encode, decode, pattern

    def encode(self, docs: DataFrame, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
        """Add ``token_ids`` to every row of ``docs`` (``text``).

        A null text counts as empty, and an empty text has no ids.  Repeated rows
        are each answered.  Other columns stay, except an earlier ``token_ids``.
        """
        docs = docs.drop("token_ids")
        is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
        long = docs.where(is_long).withColumn(_KEY, F.sha2("text", 256))
        pieces = self._pieces(materialize(long.select(_KEY, "text").dropDuplicates([_KEY])), chunk_chars, overlap_chars)
        encoded = pieces.select(_KEY, "piece_no", self.encode_column("piece").alias("ids"))
        encoded = encoded.groupBy(_KEY).agg(F.sort_array(F.collect_list(F.struct("piece_no", "ids"))).alias("parts"))
        encoded = encoded.select(_KEY, _joined("parts.ids").alias("token_ids"))
        short = docs.where(~is_long).withColumn("token_ids", self.encode_column("text"))
        return short.unionByName(long.join(encoded, _KEY).drop(_KEY))

    def decode(self, rows: DataFrame) -> DataFrame:
        """Add ``decoded``, the bytes that ``token_ids`` stand for; null ids decode to no bytes."""
        return rows.withColumn("decoded", self.decode_column("token_ids"))

    def _pieces(self, texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
        """Pieces of long texts that can be encoded apart, spread over all tasks."""
        number = F.ceil(F.length("text") / chunk).cast("int")
        chunks = texts.select(
            _KEY, F.posexplode(F.transform(F.sequence(F.lit(0), number - 1), lambda i: F.substring("text", i * chunk + 1, chunk + overlap))).alias("chunk_no", "part")
        )
        starts = _token_starts(self.pattern, chunk, overlap)
        marks = chunks.repartition(_KEY, "chunk_no").select(_KEY, "chunk_no", starts("part").alias("starts"))
        before = Window.partitionBy(_KEY).orderBy("chunk_no")
        shared = F.array_min(F.array_intersect(F.lag("starts.tail").over(before), "starts.head"))
        cuts = marks.select(_KEY, "chunk_no", (shared + F.col("chunk_no") * chunk).alias("cut")).where("chunk_no > 0")
        # Past neighbours that never agree nothing is sure any more: the rest stays one piece.
        sure = F.max(F.col("cut").isNull()).over(before.rowsBetween(Window.unboundedPreceding, 0))
        cuts = cuts.withColumn("unsure", sure).where("not unsure").groupBy(_KEY).agg(F.sort_array(F.collect_list("cut")).alias("cuts"))
        from_ = F.concat(F.array(F.lit(0)), F.coalesce("cuts", F.array().cast("array<int>")))
        to = F.concat(F.coalesce("cuts", F.array().cast("array<int>")), F.array(F.length("text")))
        spans = F.zip_with(from_, to, lambda a, b: F.substring("text", a + 1, b - a))
        return texts.join(cuts, _KEY, "left").select(_KEY, F.posexplode(spans).alias("piece_no", "piece")).repartition(_KEY, "piece_no")


@F.arrow_udf(BinaryType())
def _joined(parts: pa.Array) -> pa.Array:
    return pa.array([b"".join(p) for p in parts.to_pylist()], pa.binary())


def _token_starts(pattern: str, chunk: int, overlap: int) -> Column:
    """Where pre-tokens start in the first and the last ``overlap`` characters of a chunk.

    Starts after white space are left out: how white space splits depends on what
    follows it, which an earlier piece would no longer see.
    """
    zones = pa.struct({"head": pa.list_(pa.int32()), "tail": pa.list_(pa.int32())})

    @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
    def starts(chunks: pa.Array) -> pa.Array:
        split, out = regex.compile(pattern), []
        for text in chunks.to_pylist():
            at = [m.start() for m in split.finditer(text) if not text[m.start() - 1 : m.start()].isspace()]
            out.append({"head": [a for a in at if a < overlap], "tail": [a - chunk for a in at if a >= chunk]})
        return pa.array(out, zones)

    return starts
