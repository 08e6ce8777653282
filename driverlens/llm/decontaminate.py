"""Benchmark decontamination by suffix arrays over the training text.

Every shard of documents (part of one Arrow batch) gets a suffix array over its
words.  Every suffix of every benchmark item is binary-searched in it, one word
deeper at a time for all suffixes together, which yields the longest verbatim
matches and where they stand.  Documents are never shuffled.

Two facts keep the arrays small without losing a match: a word that no item has
ends every match, and a run of item words shorter than the shortest window holds
none.  Items are searched in blocks of bounded size, one pass over the documents
for each, so a benchmark of any size can be used.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.llm.words import plain_words
from driverlens.session import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20
SHARD_BYTES = 8 << 20
MATCHES = "array<struct<item_id: string, start: int, length: int>>"
_DOCUMENT_END = np.array([-1], np.int32)


class TestBlock:
    """The words of some benchmark items as numbers, with a 0 after each item."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.ids = [item for item, _ in items]
        self.numbers = {w: n for n, w in enumerate(dict.fromkeys(w for _, ws in items for w in ws), 1)}
        self.words = np.array([n for _, ws in items for n in (*map(self.numbers.get, ws), 0)], np.int32)
        sizes = np.array([len(ws) for _, ws in items])
        self.item = np.repeat(np.arange(len(items)), sizes + 1)
        left = np.concatenate([np.arange(n, -1, -1) for n in sizes])
        need = np.minimum(window, sizes)[self.item]
        self.suffixes = np.flatnonzero(left >= np.maximum(need, 1))
        self.need = need[self.suffixes]


def test_blocks(items: DataFrame, window: int, block_bytes: int) -> Iterator[TestBlock]:
    """The items that have words, streamed to the driver and cut into blocks of bounded size."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        if words := plain_words(row["text"].encode()):
            block.append((row["item_id"], words))
            size += len(row["text"])
        if size >= block_bytes:
            yield TestBlock(block, window)
            block, size = [], 0
    if block:
        yield TestBlock(block, window)


def suffix_array(words: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """``positions`` sorted by the ``depth`` words that follow, by prefix doubling."""
    rank = np.zeros(len(words) + depth, np.int64)
    rank[positions] = words[positions]
    known = 1
    while True:
        pair = rank[positions] * (rank.max() + 1) + (rank[positions + known] if known < depth else 0)
        names, place = np.unique(pair, return_inverse=True)
        rank[positions] = place + 1
        known *= 2
        if known >= depth or len(names) == len(positions):
            return positions[np.argsort(rank[positions], kind="stable")]


def _bound(column, low: np.ndarray, high: np.ndarray, word: np.ndarray, after: bool) -> np.ndarray:
    """For each suffix, the first place in [low, high) whose word isn't smaller (or, ``after``, is larger)."""
    low, high = low.copy(), high.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        found = column(middle)
        right = found <= word[open_] if after else found < word[open_]
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


def verbatim_matches(words: np.ndarray, block: TestBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal common runs of at least a window: their start in ``words``, item and length."""
    none = np.zeros(0, np.int64)
    if not len(block.suffixes):
        return none, none, none
    edge = np.flatnonzero(np.concatenate([[True], words <= 0, [True]]))
    runs = np.diff(edge) - 1
    long_run = np.flatnonzero(runs >= block.need.min())
    if not len(long_run):
        return none, none, none
    positions = np.repeat(edge[long_run] - np.concatenate([[0], np.cumsum(runs[long_run])[:-1]]), runs[long_run])
    positions = positions + np.arange(len(positions))
    depth = int(block.need.max())
    order = suffix_array(words, positions, depth)
    padded = np.concatenate([words, np.zeros(depth, words.dtype)])

    suffix, need = block.suffixes, block.need
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order))
    ends = []
    for deep in range(depth):
        word = block.words[suffix + deep]
        column = lambda at, deep=deep: padded[order[at] + deep]
        low, high = _bound(column, low, high, word, False), _bound(column, low, high, word, True)
        done = (low < high) & (need == deep + 1)
        ends.append((suffix[done], low[done], high[done]))
        going = (low < high) & (need > deep + 1)
        suffix, need, low, high = suffix[going], need[going], low[going], high[going]
    suffix, low, high = (np.concatenate(x) for x in zip(*ends, strict=True))

    count = high - low
    at = order[np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())]
    suffix = np.repeat(suffix, count)
    by_run = np.lexsort((at, at - suffix))  # windows on one diagonal, side by side, are one longer match
    at, suffix = at[by_run], suffix[by_run]
    first = np.ones(len(at), bool)
    first[1:] = (np.diff(at) != 1) | (np.diff(suffix) != 1)
    first = np.flatnonzero(first)
    need_at = np.zeros(len(block.words), np.int64)
    need_at[block.suffixes] = block.need
    length = np.diff(np.append(first, len(at))) - 1 + need_at[suffix[first]]
    return at[first], block.item[suffix[first]], length


def _shards(texts: pa.Array, numbers: dict[bytes, int], size: int) -> Iterator[np.ndarray]:
    """The words of some texts as numbers, 0 for words that no item has, and a -1 after each text.

    Only the numbers of a shard are held, and the words of one text at a time.
    """
    shard, held = [], 0
    for text in texts:
        text = (text.as_py() or "").encode()
        found = plain_words(text)
        shard += np.fromiter(map(numbers.get, found, repeat(0)), np.int32, len(found)), _DOCUMENT_END
        held += len(text)
        if held >= size:
            yield np.concatenate(shard)
            shard, held = [], 0
    if shard:
        yield np.concatenate(shard)


def _matches_in(block, shard_bytes: int):
    @F.arrow_udf(f"struct<n_words: bigint, matches: {MATCHES}>")
    def search(texts: pa.Array) -> pa.Array:
        test, out = block.value, []
        for words in _shards(texts, test.numbers, shard_bytes):
            end = np.flatnonzero(words < 0)
            start = np.concatenate([[0], end[:-1] + 1])
            rows = [{"n_words": int(n), "matches": []} for n in end - start]
            at, item, length = verbatim_matches(words, test)
            for doc, a, i, n in zip(np.searchsorted(end, at), at, item, length, strict=True):
                rows[doc]["matches"].append({"item_id": test.ids[i], "start": int(a - start[doc]), "length": int(n)})
            out += rows
        return pa.array(out, pa.struct({"n_words": pa.int64(), "matches": pa.list_(pa.struct({"item_id": pa.string(), "start": pa.int32(), "length": pa.int32()}))}))

    return search


def find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``n_words``, ``matches`` and ``n_hit`` to every row of ``docs`` (``text``).

    ``matches`` lists the longest runs of words that a document shares verbatim
    with an item of ``benchmark`` (``item_id``, ``text``), of ``window`` words at
    least or the whole of a shorter item; ``n_hit`` counts the words inside any.
    Words are lower-cased runs of letters, digits and characters beyond ASCII.
    A null or empty text has no words and no matches; an item without words
    matches nothing; repeated rows are each answered; other columns stay, except
    that earlier ones named like the added ones are replaced.
    """
    blocks = test_blocks(benchmark, window, block_bytes)
    found = docs.withColumn("matches", F.array().cast(MATCHES))
    found = _search(found, next(blocks, TestBlock([("", [])], window)), shard_bytes)
    for block in blocks:  # each in a pass of its own, so that a task holds one block at a time
        found = _search(materialize(found), block, shard_bytes)
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("stop"))))
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop")),
        lambda a, m: F.struct(
            (a["n"] + F.greatest(F.lit(0), m["stop"] - F.greatest(a["stop"], m["start"]))).alias("n"), F.greatest(a["stop"], m["stop"]).alias("stop")
        ),
        lambda a: a["n"].cast("bigint"),
    )
    return found.withColumn("n_hit", covered)


def _search(found: DataFrame, block: TestBlock, shard_bytes: int) -> DataFrame:
    search = _matches_in(found.sparkSession.sparkContext.broadcast(block), shard_bytes)
    found = found.withColumn("_found", search("text"))
    return found.withColumns({"n_words": F.col("_found.n_words"), "matches": F.concat("matches", "_found.matches")}).drop("_found")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, unchanged, that share no window of words with ``benchmark``; options as in ``find_matches``."""
    rows = docs.select("text", F.struct("*").alias("row"))
    return find_matches(rows, benchmark, **options).where("n_hit = 0").select("row.*")
