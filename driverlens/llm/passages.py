"""Finding passages that stand in several places, for texts of any kind of symbol.

A passage repeats if a run of ``window`` symbols (words or bytes) does.  Comparing
every run would shuffle a row for each symbol, so runs are first gathered in paths:
neighbouring runs whose smallest inner k-mer, their node, is the same one.  Equal
runs have equal nodes, so what repeats can only lie in paths of one node:

* a node met once in the corpus holds nothing repeated,
* a node whose paths all read the same doesn't branch, and whole paths compare,
* only the paths of a branching node are taken apart, into shorter paths with
  longer nodes and at last into single runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.session import discard, materialize

Symbols = Callable[[str], np.ndarray]
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 20  # symbols hashed at once, so that a long text needs little memory
_PLACE_BITS = 31  # no text has more symbols; higher bits of a place tell texts of one doc_id apart


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    bases = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    steps = np.repeat(bases, 2 * _SEGMENT, axis=1)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


class RollingHash:
    """Hashes of any stretch of a sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _powers()[0][: len(symbols)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * _powers()[1][start])

    def runs(self, size: int) -> np.ndarray:
        count = len(self.sums) - size
        return _mixed((self.sums[size:] - self.sums[:count]) * _powers()[1][:count])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each ``reach`` neighbouring values."""
    rows = np.pad(values, (0, -len(values) % reach), constant_values=np.iinfo(values.dtype).max).reshape(-1, reach)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - reach + 1
    return np.minimum(behind[:count], ahead[reach - 1 : reach - 1 + count])


def paths(symbols: np.ndarray, counts: np.ndarray, window: int, node_size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Node, content hash, first run, end and count of each path among the runs whose count isn't 0."""
    for at in range(0, len(counts), _SEGMENT):
        hashed, count = RollingHash(symbols[at : at + _SEGMENT + window - 1]), counts[at : at + _SEGMENT]
        inner = hashed.runs(node_size)
        nodes = smallest_in_reach(inner, window - node_size + 1)
        # A new path starts where the smallest k-mer is another one, be it of the same words.
        starts = (nodes[1:] != nodes[:-1]) | (inner[: len(nodes) - 1] == nodes[:-1]) | (count[1:] != count[:-1])
        start = np.flatnonzero(np.concatenate([[True], starts]))
        stop = np.append(start[1:], len(nodes))
        start, stop = start[count[start] > 0], stop[count[start] > 0]
        yield nodes[start].view(np.int64), hashed.of(start, stop + window - 1).view(np.int64), start + at, stop + at, count[start]


def _run_counts(runs: int, places: list[dict] | None) -> np.ndarray:
    """How often each run is known to stand, up to 2: once if ``places`` is null, else 0 outside of them."""
    counts = np.full(max(runs, 0), places is None, np.int64)
    for place in places or ():
        counts[place["start"] : place["stop"]] = min(place["n"], 2)
    return counts


def document_paths(docs: DataFrame, symbols: Symbols, window: int, node_size: int) -> DataFrame:
    """Every path in the ``places`` of ``docs``, with its ``node``, content hash, ``start``, ``stop`` and count ``n``."""

    def rows(batches):
        for batch in batches:
            held, size = [], 0
            columns = (batch[name].to_pylist() for name in ("text", "part", "places"))
            for number, (text, part, places) in enumerate(zip(*columns, strict=True)):
                whole = symbols(text)
                for node, path, start, stop, n in paths(whole, _run_counts(len(whole) - window + 1, places), window, node_size):
                    before = part << _PLACE_BITS
                    held.append((np.full(len(node), number), node, path, start + before, stop + before, n))
                    size += len(node)
                if held and (size >= 100_000 or number == len(batch) - 1):
                    numbers, *columns = map(np.concatenate, zip(*held, strict=True))
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(numbers)), *map(pa.array, columns)], ["doc_id", "node", "path", "start", "stop", "n"])
                    held, size = [], 0

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "part", "text", "places").mapInArrow(rows, f"doc_id {id_type}, node bigint, path bigint, start bigint, stop bigint, n bigint")


def _with_part(docs: DataFrame) -> DataFrame:
    """Add ``_part``: 0, or 32 bits of the text's hash where different texts have the row's ``doc_id``."""
    key = F.xxhash64("text")
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg((F.min(key) < F.max(key)).alias("_shared"))
    shared = materialize(ids.where("_shared"))  # written first, so that the join knows how few these are
    part = F.when(F.col("_shared"), F.shiftrightunsigned(key, 32)).otherwise(F.lit(0).cast("bigint"))
    return docs.join(shared, "doc_id", "left").withColumn("_part", part).drop("_shared")


def _spans_of_texts(places: DataFrame, *others: str) -> DataFrame:
    """Gather ``start``, ``stop`` and ``others`` by text, counted from its first symbol: ``doc_id``, ``part``, ``places``."""
    own = [F.col(c).bitwiseAND((1 << _PLACE_BITS) - 1).alias(c) for c in ("start", "stop")]
    part = F.shiftrightunsigned("start", _PLACE_BITS).alias("part")
    return places.groupBy("doc_id", part).agg(F.collect_list(F.struct(*own, *others)).alias("places"))


def with_repeated_runs(docs: DataFrame, symbols: Symbols, window: int, node_sizes: tuple[int, ...], only_later: bool) -> DataFrame:
    """Add where runs of ``window`` symbols start that also start elsewhere, as ``_starts`` and ``_stops``.

    With ``only_later``, elsewhere means in a document with a smaller ``doc_id``;
    otherwise anywhere else, the same document included.  ``node_sizes`` grow, and
    runs that are still open after the last are compared one by one.  Both are null
    where nothing repeats.
    """
    docs = _with_part(docs)
    texts = docs.select("doc_id", F.col("_part").alias("part"), "text").where("doc_id is not null and text is not null")
    asked = texts.withColumn("places", F.lit(None).cast("array<struct<start: bigint, stop: bigint, n: bigint>>"))
    stands = (F.min("doc_id").alias("first"), F.sum("n").alias("stands"))
    is_repeated = "doc_id > first" if only_later else "stands > 1"
    repeated = []
    for node_size in (*node_sizes, window):
        found = materialize(document_paths(asked, symbols, window, node_size))
        nodes = found.groupBy("node").agg(F.count("*").alias("met"), (F.min("path") < F.max("path")).alias("branches"), *stands)
        met = materialize(found.join(nodes.where("met > 1").drop("met"), "node"))
        discard(found)
        repeated.append(met.where(f"not branches and {is_repeated}").select("doc_id", "start", "stop"))
        if node_size < window:  # else nodes are whole runs, and none branches
            branching = met.where("branches").drop("first", "stands")
            branching = materialize(branching.join(branching.groupBy("path").agg(*stands), "path").drop("node", "path"))
            repeated.append(branching.where(is_repeated).select("doc_id", "start", "stop"))
            # One document stands for all that have a path.
            known = branching.where("doc_id = first").withColumn("n", F.col("stands"))
            asked = texts.join(_spans_of_texts(known, "n"), ["doc_id", "part"])
    spans = _spans_of_texts(reduce(DataFrame.union, repeated))
    spans = spans.select("doc_id", F.col("part").alias("_part"), F.col("places.start").alias("_starts"), F.col("places.stop").alias("_stops"))
    return docs.join(spans, ["doc_id", "_part"], "left").drop("_part")


def covered(length: int, starts: list[int] | None, stops: list[int] | None, window: int) -> np.ndarray:
    """Which of ``length`` symbols lie in a run of ``window`` that starts in any [start, stop)."""
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, np.minimum(starts or [], length).astype(np.int64), 1)
    np.add.at(edges, np.minimum(np.add(stops or [], window - 1), length).astype(np.int64), -1)
    return np.cumsum(edges[:-1]) > 0
