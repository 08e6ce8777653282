"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample, then every vector is put into its leaf.  A
search goes best bin first: a priority queue holds the branches seen so far by the
distance of their centres, and leaves are visited in the order they come out.  How
many are visited is calibrated: it is widened until, for some queries with neighbours
known from a full scan, the leaves hold the share asked for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driverlens.session import materialize

NEIGHBOURS = 10
SAMPLE_ROWS = 20_000
LEAF_ROWS = 64
BRANCHES = 8
RECALL = 0.95
BLOCK_ROWS = 10_000
CALIBRATION_QUERIES = 100


class KMeansTree:
    """Centres in one matrix; ``children`` has the rows of a node's branches, or none for a leaf."""

    def __init__(self, points: np.ndarray, leaf_rows: int, branches: int = BRANCHES, seed: int = 4):
        rng, centres, self.children, todo = np.random.default_rng(seed), [points.mean(axis=0)], [range(0)], [(0, points)]
        while todo:
            node, own = todo.pop()
            parts = _k_means(own, branches, rng) if len(own) > leaf_rows else []
            if len(parts) > 1:
                self.children[node] = range(len(centres), len(centres) + len(parts))
                todo += zip(self.children[node], parts, strict=True)
                centres += [part.mean(axis=0) for part in parts]
                self.children += [range(0)] * len(parts)
        self.centres = np.array(centres)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaf, todo = np.zeros(len(points), np.int32), [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            leaf[rows] = node
            if len(rows) and (branches := self.children[node]):
                best = _squares(points[rows], self.centres[branches.start : branches.stop]).argmin(axis=1)
                todo += [(child, rows[best == i]) for i, child in enumerate(branches)]
        return leaf

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, by and by, the most promising first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if branches := self.children[node]:
                far = _squares(query[None], self.centres[branches.start : branches.stop])[0]
                for item in zip(far.tolist(), branches, strict=True):
                    heapq.heappush(queue, item)
            else:
                yield node


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> list[np.ndarray]:
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        near = _squares(points, centres).argmin(axis=1)
        centres = np.array([points[near == i].mean(axis=0) for i in np.unique(near)])
    near = _squares(points, centres).argmin(axis=1)
    return [points[near == i] for i in np.unique(near)]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable(vector: Column) -> Column:
    """Vectors with components other than 0, none of them null, NaN or infinite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest_in_block(asked: pa.Table, index: pa.Table, k: int) -> pa.Table:
    """The exact distances of the ``k`` nearest rows of ``index`` for each query in ``asked``, in the leaves it visits."""
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(asked) and len(index):
        queries, rows = _matrix(asked["query"].combine_chunks()), _matrix(index["embedding"].combine_chunks())
        ids, leaf = index["vec_id"].to_numpy(), index["leaf"].to_numpy()
        for query_id, leaves, query in zip(asked["query_id"].to_pylist(), asked["leaves"].to_pylist(), queries, strict=True):
            own = np.flatnonzero(np.isin(leaf, leaves) & (ids != query_id))
            rough = _squares(query[None], rows[own])[0]
            limit = np.partition(rough, k - 1)[k - 1] if len(own) > k else np.inf
            near = own[rough <= limit + 1e-9 * (1 + abs(limit))]  # rounding may part equals
            score = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:k]
            found["query_id"] += [query_id] * len(best)
            found["vec_id"] += ids[near[best]].tolist()
            found["score"] += score[best].tolist()
    return pa.table(found, pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}))


def _in_blocks(visits: DataFrame, queries: DataFrame, index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deal queries and rows into blocks of bounded size: small leaves share one, and large leaves are split."""
    own = lambda key, n: F.pmod(F.xxhash64(key), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    leaves = index.groupBy("leaf").agg(F.count("*").alias("n"), F.ceil(F.count("*") / BLOCK_ROWS).alias("row_parts"))
    block = F.floor(F.sum("n").over(Window.orderBy("leaf")) / BLOCK_ROWS)  # over a row for each leaf of the tree
    leaves = F.broadcast(materialize(leaves.select("leaf", "row_parts", block.alias("block"))))
    asked = visits.join(leaves, "leaf").withColumn("row_part", every("row_parts"))
    asked = asked.groupBy("query_id", "block", "row_part").agg(F.collect_set("leaf").alias("leaves")).join(queries, "query_id")
    asked = materialize(asked)
    parts = F.broadcast(asked.groupBy("block", "row_part").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("query_parts")))
    index = index.join(leaves, "leaf").withColumn("row_part", own("vec_id", "row_parts"))
    asked = asked.join(parts, ["block", "row_part"]).withColumn("query_part", own("query_id", "query_parts"))
    index = index.join(parts, ["block", "row_part"]).withColumn("query_part", every("query_parts"))
    return asked.drop("query_parts"), index.drop("query_parts", "row_parts")


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest by query, ties to the smaller id; Spark cuts each task's share before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and Euclidean ``score`` of the ``k`` nearest found for each query.

    Both tables have ``vec_id`` and ``embedding``; a query isn't its own neighbour.
    Vectors that are null, zero, hold a null or non-finite component, or differ in
    length from most, take no part, nor do rows without ``vec_id``.  With fewer than
    ``k`` candidates all are returned; with none, or no queries, the result is empty.
    Rows repeated with their ``vec_id`` are returned as often as they stand.
    """
    spark = vectors.sparkSession
    usable_rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    sizes = usable_rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = sizes or (0, 0)
    right_size = F.size("embedding") == size
    # Of equal vectors, no query can need more than the k + 1 with the smallest ids.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    rows = usable_rows.where(right_size).withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
    queries = queries.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & right_size)
    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")).dropDuplicates(["query_id"])

    sample = usable_rows.where(right_size).where(F.rand(4) < SAMPLE_ROWS / max(total, 1)).select("embedding").toArrow()
    points = _matrix(sample["embedding"].combine_chunks()) if len(sample) else np.zeros((1, max(size, 1)))
    tree = KMeansTree(np.unique(points, axis=0), max(2, LEAF_ROWS * len(points) // max(total, 1)))
    shared = spark.sparkContext.broadcast(tree)

    @F.arrow_udf("int")
    def leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(shared.value.leaf_of(_matrix(embeddings)) if len(embeddings) else [], pa.int32())

    index = materialize(rows.withColumn("leaf", leaf("embedding")))
    visits = _calibrated_visits(index, queries, tree, k, recall)
    held = dict(map(tuple, index.groupBy("leaf").count().collect()))  # the sample bounds the number of leaves

    def visited(query: np.ndarray) -> list[int]:
        """The leaves to search: as many as calibrated, and more until they hold ``k`` vectors beside the query's own."""
        leaves, rows = [], 0
        for leaf in shared.value.best_bins(query):
            if len(leaves) >= visits and rows > k:
                break
            leaves.append(leaf)
            rows += held.get(leaf, 0)
        return leaves

    @F.arrow_udf("array<int>")
    def bins(embeddings: pa.Array) -> pa.Array:
        return pa.array([visited(q) for q in _matrix(embeddings)] if len(embeddings) else [], pa.list_(pa.int32()))

    asked, index = _in_blocks(queries.select("query_id", F.explode(bins("query")).alias("leaf")), queries, index)
    block = ["block", "row_part", "query_part"]
    pairs = asked.groupBy(*block).cogroup(index.groupBy(*block))
    pairs = pairs.applyInArrow(lambda a, b: _nearest_in_block(a, b, k), "query_id bigint, vec_id bigint, score double")
    return _nearest(pairs, k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(index: DataFrame, queries: DataFrame, tree: KMeansTree, k: int, recall: float) -> int:
    """How many leaves must be visited so that they hold ``recall`` of the true neighbours of some queries."""
    known = queries.orderBy(F.xxhash64("query_id")).limit(CALIBRATION_QUERIES).toArrow()
    if not len(known):
        return 1
    ids, matrix = known["query_id"].to_numpy(), _matrix(known["query"].combine_chunks())

    def scan(batches):
        for batch in batches:
            far = np.sqrt(np.maximum(_squares(matrix, _matrix(batch["embedding"])), 0))
            near = np.argsort(far, axis=1)[:, : k + 1]
            row = np.repeat(np.arange(len(ids)), near.shape[1])
            columns = [row, batch["vec_id"].to_numpy()[near.ravel()], batch["leaf"].to_numpy()[near.ravel()], far[row, near.ravel()]]
            other = columns[1] != ids[row]
            yield pa.RecordBatch.from_arrays([pa.array(c[other]) for c in columns], ["query_id", "vec_id", "leaf", "score"])

    nearest = _nearest(index.mapInArrow(scan, "query_id bigint, vec_id bigint, leaf int, score double"), k).collect()
    place = [{leaf: n for n, leaf in enumerate(tree.best_bins(q), 1)} for q in matrix]
    needed = sorted(place[r["query_id"]][r["leaf"]] for r in nearest)
    return needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1
