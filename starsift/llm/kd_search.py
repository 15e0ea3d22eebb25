"""Exact top-k search by inner product, with a KD-tree on each shard.

A query first searches one shard. The k-th score found there travels with it to all other shards,
where it prunes from the first node on. Trees prune well on clustered or low-dimensional vectors;
on uniform ones in many dimensions the search degrades to a scan, and stays exact.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.vectors import (
    Shards,
    best_k,
    finite_vectors,
    matrix,
    one_per_id,
    ranked,
)
from starsift.sources.scratch import materialize

_LOWEST_SCORE, _HIGHEST_ID = -(2**63), 2**63 - 1


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    scale: int = 256,
    leaf_rows: int = 512
) -> DataFrame:
    """Each query's `k` largest inner products: `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding`. Every component x counts as floor(`scale` * x), so
    scores are exact integers. Ties go to the smaller id, and a query never finds its own id. With
    fewer than `k` candidates a query gets them all; with none it gets no row.

    A row takes no part if its id is null, or its vector is null, empty, not of the commonest
    length, holds a null or non-finite component, or is so long that its square overflows a bigint.
    The zero vector does take part. Rows that share an id count as one, with the greatest vector.
    """
    if k < 1 or leaf_rows < 1:
        raise ValueError("k and leaf_rows must be at least 1")
    shards = Shards.of(_quantized(vectors, scale))
    asking = shards.comparable(_quantized(queries, scale))
    search = partial(_search_shard, k=k, leaf_rows=leaf_rows)

    unbounded = F.lit(None).cast("struct<score: long, vec_id: long>")
    at_home = asking.withColumns({"shard": shards.home(), "bar": unbounded})
    first_hits = materialize(
        ranked(shards.search(at_home, search, "long"), k), "first-hits"
    )
    bars = first_hits.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.struct("score", "vec_id").alias("bar")
    )
    abroad = shards.everywhere(asking.join(bars, "vec_id", "left"))
    other_hits = shards.search(
        abroad.filter(F.col("shard") != shards.home()), search, "long"
    )
    return ranked(first_hits.drop("rank").unionByName(other_hits), k)


@dataclass(frozen=True)
class _Node:
    """Rows `first` to `last` of a tree, with the corners of their tight bounding box."""

    first: int
    last: int
    corners: np.ndarray
    smallest_id: int
    children: tuple["_Node", ...]


class KDTree:
    """Integer points, halved at the median of their widest dimension until few are left."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int):
        self._ids = ids.copy()
        self._points = points.copy()
        self._leaf_rows = leaf_rows
        self._root = self._build(0, len(ids))
        self._reach = np.abs(points).max(0).astype(float)
        self.rows_scored = 0

    def search(
        self, query: np.ndarray, k: int, own_id: int, bar: tuple[int, int] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The best `k` rows, of those that beat the (score, id) pair `bar` if there is one.

        Nodes are opened in the order of the highest score that their box allows, until the next
        cannot beat the k-th result. Comparing ids as well keeps equal vectors from being searched.
        """
        # A box scores highest at its upper corner where the query is positive, else at its lower.
        sides = np.concatenate([np.minimum(query, 0), np.maximum(query, 0)]).astype(
            float
        )
        # Doubles hold the bounds exactly unless they are huge, and then this covers the rounding.
        slack = int(np.abs(query) @ self._reach * len(query) * 2**-50)

        def promise(node: _Node) -> tuple[int, int, _Node]:
            return -int(node.corners @ sides) - slack, node.smallest_id, node

        kth_score, kth_id = bar or (_LOWEST_SCORE, _HIGHEST_ID)
        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        frontier = [promise(self._root)]
        while frontier and frontier[0][:2] < (-kth_score, kth_id):
            node = heapq.heappop(frontier)[2]
            for child in node.children:
                heapq.heappush(frontier, promise(child))
            if node.children:
                continue
            leaf_ids = self._ids[node.first : node.last]
            leaf_scores = self._points[node.first : node.last] @ query
            self.rows_scored += len(leaf_ids)
            good = (leaf_scores >= kth_score) & (leaf_ids != own_id)
            if good.any():
                good &= (leaf_scores > kth_score) | (leaf_ids < kth_id)
                ids = np.append(ids, leaf_ids[good])
                scores = np.append(scores, leaf_scores[good])
                ids, scores = best_k(ids, scores, k)
                if len(ids) == k:
                    kth_score, kth_id = int(scores[-1]), int(ids[-1])
        return ids, scores

    def _build(self, first: int, last: int) -> _Node:
        points = self._points[first:last]
        ids = self._ids[first:last]
        low, high = points.min(0), points.max(0)
        children = ()
        if len(ids) > self._leaf_rows:
            half = len(ids) // 2
            order = np.argsort(points[:, (high - low).argmax()], kind="stable")
            points[:], ids[:] = points[order], ids[order]
            children = self._build(first, first + half), self._build(first + half, last)
        corners = np.concatenate([low, high]).astype(float)
        return _Node(first, last, corners, int(ids.min()), children)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, leaf_rows: int
) -> Iterator[tuple]:
    tree = KDTree(shard["vec_id"].to_numpy(), matrix(shard), leaf_rows)
    asked = zip(matrix(block), block["vec_id"].to_pylist(), block["bar"].to_pylist())
    for query, own_id, bar in asked:
        yield tree.search(query, k, own_id, bar and (bar["score"], bar["vec_id"]))


def _quantized(rows: DataFrame, scale: int) -> DataFrame:
    square = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + (F.abs(x * scale) + 1) ** 2
    )
    fitting = finite_vectors(rows).filter(square < 0.999 * 2.0**63)
    integers = F.transform("vector", lambda x: F.floor(x * scale))
    return one_per_id(fitting).withColumn("vector", integers)
