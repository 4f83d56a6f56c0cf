"""Approximate nearest neighbours by inner product, with a pruned graph for each shard.

Vectors are dealt to shards by a hash of their id.  A shard's graph is directed
and of bounded degree: a greedy search from a few entry points proposes
neighbours for each vector, and robust pruning keeps the nearest, then only
those that no kept neighbour is nearer to by the factor ``slack``.  That leaves
short edges around a vector and some long ones that lead a search across the
shard.  Equal vectors are one point of the graph, which stands for all their
ids.  Every query runs a beam search in every shard, and the shards' best are
ranked together by their inner products in double precision.

Largest inner product is made nearest point by one more component that lifts
all vectors to the same length; a query has zero there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Fewest shards, so that small tables use several tasks.
SHARDS = 24
#: Most vectors in a shard, up to which the graph's recall is measured, and most bytes of them: a task holds a few copies.
SHARD_ROWS, SHARD_BYTES = 10_000, 64 << 20
DEGREE, BEAM, SLACK = 32, 64, 1.2
#: Queries searched together.
BLOCK = 256


def _distinct(ids: np.ndarray) -> np.ndarray:
    """Which places hold the first of equal ids in their row; -1 is none."""
    order = np.argsort(ids, axis=1, kind="stable")
    ranked = np.take_along_axis(ids, order, 1)
    first = np.ones(ids.shape, bool)
    first[:, 1:] = ranked[:, 1:] != ranked[:, :-1]
    found = np.empty(ids.shape, bool)
    np.put_along_axis(found, order, first & (ranked >= 0), 1)
    return found


class NeighbourGraph:
    """A searchable graph over vectors of equal length."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, slack: float = SLACK):
        rng = np.random.default_rng(len(vectors))
        self.vectors, self.beam, self.slack = vectors.astype(np.float32), beam, slack
        n = len(vectors)
        self.edges = rng.integers(0, n, (n, degree))
        self.entries = rng.permutation(n)[:beam]
        for block in np.array_split(rng.permutation(n), n // BLOCK + 1):
            near, passed = self.search(self.vectors[block])
            self._connect(block, np.hstack([near, passed, self.edges[block]]))

    def search(self, queries: np.ndarray, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best vectors found for each query, and of those the search passed; -1 fills up."""
        row = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors)), bool)
        ids = np.broadcast_to(self.entries, (len(queries), len(self.entries)))
        near, unused = queries @ self.vectors[self.entries].T, np.ones(ids.shape, bool)
        seen[row, ids] = True
        passed = []
        while True:
            ready = np.where(unused, near, -np.inf)
            best = np.argpartition(-ready, min(width, ready.shape[1]) - 1, axis=1)[:, :width]
            usable = np.take_along_axis(ready, best, 1) > -np.inf
            if not usable.any():
                return np.where(near > -np.inf, ids, -1), np.hstack(passed)
            unused[row, best] = False
            at = np.take_along_axis(ids, best, 1)
            passed.append(np.where(usable, at, -1))
            ahead = np.where(usable[:, :, None], self.edges[at], -1).reshape(len(queries), -1)
            new = _distinct(ahead) & ~seen[row, ahead]
            seen[row, np.where(new, ahead, at[:, :1])] = True
            nearness = np.einsum("qcd,qd->qc", self.vectors[ahead], queries)
            ids, near = np.hstack([ids, ahead]), np.hstack([near, np.where(new, nearness, -np.inf)])
            unused = np.hstack([unused, new])
            keep = np.argpartition(-near, min(self.beam, near.shape[1]) - 1, axis=1)[:, :self.beam]
            ids, near, unused = (np.take_along_axis(x, keep, 1) for x in (ids, near, unused))

    def _connect(self, points: np.ndarray, candidates: np.ndarray) -> None:
        """Choose the points' edges, and offer each chosen neighbour an edge back."""
        self.edges[points] = self._pruned(points, candidates)
        back, source = self.edges[points].ravel(), np.repeat(points, self.edges.shape[1])
        source, back = source[back >= 0], back[back >= 0]
        order = np.argsort(back, kind="stable")
        source, back = source[order], back[order]
        while len(back):
            ends, first, count = np.unique(back, return_index=True, return_counts=True)
            place = np.arange(len(back)) - np.repeat(first, count)
            now = place < self.edges.shape[1]
            offers = np.full((len(ends), self.edges.shape[1]), -1)
            offers[np.repeat(np.arange(len(ends)), count)[now], place[now]] = source[now]
            self.edges[ends] = self._pruned(ends, np.hstack([self.edges[ends], offers]))
            source, back = source[~now], back[~now]

    def _pruned(self, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """The nearest candidate, again and again, without those much nearer to it than to the point."""
        chosen = np.full((len(points), self.edges.shape[1]), -1)
        others = self.vectors[candidates]
        length = np.einsum("nd,nd->n", self.vectors, self.vectors).max()
        away = 2 * (length - np.einsum("pcd,pd->pc", others, self.vectors[points]))  # squared, as all have one length
        left = np.where(_distinct(candidates) & (candidates != points[:, None]), away, np.inf)
        row = np.arange(len(points))
        for i in range(chosen.shape[1]):
            best = left.argmin(axis=1)
            some = left[row, best] < np.inf
            if not some.any():
                break
            chosen[some, i] = candidates[row, best][some]
            apart = 2 * (length - np.einsum("pcd,pd->pc", others, others[row, best]))
            left[(self.slack ** 2 * apart <= away) | (np.arange(left.shape[1]) == best[:, None])] = np.inf
        return chosen


class _Names:
    """The ids of each distinct vector, ascending: the first ``k`` and one more, as a query leaves out its own."""

    def __init__(self, ids: np.ndarray, point: np.ndarray, k: int):
        order = np.lexsort((ids, point))
        ids, point = ids[order], point[order]
        new = np.r_[True, (ids[1:] != ids[:-1]) | (point[1:] != point[:-1])]
        ids, point = ids[new], point[new]
        near = np.arange(len(ids)) - np.searchsorted(point, point) <= k
        self.ids, self.k = ids[near], k
        self.first = np.searchsorted(point[near], np.arange(point[-1] + 2))

    def best(self, found: np.ndarray, score: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, id and score of the ``k`` best ids for each row of points found; ties go to the smaller id."""
        row, score, found = np.nonzero(found >= 0)[0], score[found >= 0], found[found >= 0]
        count = self.first[found + 1] - self.first[found]
        ids = self.ids[np.arange(count.sum()) + np.repeat(self.first[found] - np.cumsum(count) + count, count)]
        row, score = np.repeat(row, count), np.repeat(score, count)
        order = np.lexsort((-score, ids, row))
        order = order[ids[order] != asked[row[order]]]
        once = np.ones(len(order), bool)
        once[1:] = (ids[order[1:]] != ids[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
        order = order[once]
        order = order[np.lexsort((ids[order], -score[order], row[order]))]
        order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < self.k]
        return row[order], ids[order], score[order]


def _search_shards(batches: Iterator[pa.RecordBatch], k: int, longest: float) -> Iterator[pa.RecordBatch]:
    """Build the graph of each shard from its first rows, and answer the queries after them."""
    shard, rows, graph = None, [], None

    def vectors(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids = part.column("vec_id").to_numpy()
        return ids, part.column("vector").flatten().to_numpy().reshape(len(ids), -1)

    for batch in batches:
        keys = np.column_stack([batch.column(c).to_numpy() for c in ("size", "shard", "asks")])
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(keys)]):
            if start == stop:
                continue
            part, key = batch.slice(start, stop - start), tuple(keys[start, :2])
            if key != shard:
                shard, rows, graph = key, [], None
            if not keys[start, 2]:
                rows.append(vectors(part))
                continue
            if not rows:
                continue
            if graph is None:
                ids, own = map(np.concatenate, zip(*rows))
                own = np.ascontiguousarray(own + 0.0)  # makes -0.0 equal to 0.0 in its bytes too
                _, first, point = np.unique(own.view(f"V{own.strides[0]}").ravel(), return_index=True, return_inverse=True)
                own, known = own[first], _Names(ids, point, k)
                lift = np.sqrt(np.maximum(longest ** 2 - np.einsum("nd,nd->n", own, own), 0))
                graph = NeighbourGraph(np.column_stack([own, lift]) / longest, beam=max(BEAM, 2 * k))
            asked, queries = vectors(part)
            for at in range(0, len(asked), BLOCK):
                block, names = queries[at:at + BLOCK], asked[at:at + BLOCK]
                scale = np.linalg.norm(block, axis=1, keepdims=True)
                found, _ = graph.search(np.column_stack([block / scale, np.zeros(len(block))]).astype(np.float32))
                score = np.einsum("qcd,qd->qc", own[found], block)
                row, near, score = known.best(found, score, names)
                yield pa.RecordBatch.from_arrays([pa.array(names[row]), pa.array(near), pa.array(score)],
                                                 ["query_id", "vec_id", "score"])


def nearest(base: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` largest inner products found for each query.

    Both tables have ``vec_id`` and ``embedding``.  A vector that is null or
    zero, or holds a null or non-finite component, takes no part, and vectors
    of different lengths do not meet.  A query never finds its own id; rows
    that repeat an id count once, by their best score.  Ties go to the smaller id.
    """
    def usable(frame: DataFrame) -> DataFrame:
        vectors = frame.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    rows, asked = usable(base), usable(queries)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest, width = rows.agg(F.count("*"), F.sqrt(F.max(square)), F.max(F.size("vector"))).first()
    shards = max(SHARDS, -(-count // SHARD_ROWS), -(-count * 8 * (width or 0) // SHARD_BYTES))
    dealt = (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("asks", F.lit(0))
             .unionByName(asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(1)))
             .withColumn("size", F.size("vector")))
    found = (dealt.repartitionByRange(shards, "size", "shard").sortWithinPartitions("size", "shard", "asks")
             .mapInArrow(partial(_search_shards, k=k, longest=longest or 1.0), "query_id long, vec_id long, score double"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of the ``embeddings`` table for every row whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
