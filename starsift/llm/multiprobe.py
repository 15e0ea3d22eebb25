"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH.

Each hash table quantizes a few Gaussian projections of the unit vectors into equal-width cells. A
neighbour outside the query's bucket most likely lies just across the cell boundaries closest to the
query, so buckets are probed in order of the summed squared distances to those boundaries.
Candidates from all tables are merged and ranked by exact cosine similarity. See Lv et al.,
"Multi-Probe LSH", VLDB 2007.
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
    ShardSearchFn,
    Shards,
    select_top_k,
    select_finite_vectors,
    to_matrix,
    deduplicate_vectors,
    ranked,
)
from starsift.llm.workers import concat_ranges
from starsift.sources.scratch import materialize

_PROBES_PER_TABLE = 64
_MAX_PROJECTIONS = 24
# Cell width, as a multiple of the 90th percentile of neighbour distances.
_WIDTH_PER_DISTANCE = 2.0


class HashFamily:
    """The LSH functions for all tables. Each key identifies a (table, bucket) pair."""

    def __init__(
        self, dimensions: int, tables: int, projections: int, width: float, seed: int
    ):
        rng = np.random.default_rng(seed)
        self._directions = (
            rng.standard_normal((dimensions, tables * projections)) / width
        )
        self._shifts = rng.random((tables, projections))
        self._multipliers = rng.integers(2**64, size=projections, dtype=np.uint64)
        self._table_keys = rng.integers(2**64, size=tables, dtype=np.uint64)
        self._perturbations = perturbation_sets(projections, _PROBES_PER_TABLE)

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        chunks = np.array_split(unit_vectors, len(unit_vectors) // 1024 + 1)
        return np.concatenate(
            [self._keys_at(self._positions(chunk)) for chunk in chunks]
        )

    def probes(self, unit_vector: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for a query across all tables, lowest cost first."""
        position = self._positions(unit_vector[None])[0]
        cell_offsets = position % 1
        distances = np.hstack([cell_offsets, 1 - cell_offsets])
        boundary_order = distances.argsort(1)
        key_deltas = np.concatenate([-self._multipliers, self._multipliers])[
            boundary_order
        ]
        costs = (
            np.take_along_axis(distances, boundary_order, 1) ** 2
            @ self._perturbations.T
        )
        keys = self._keys_at(position)[:, None] + key_deltas @ self._perturbations.T
        return keys.ravel()[costs.argsort(None, kind="stable")]

    def _positions(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors @ self._directions).reshape(
            -1, *self._shifts.shape
        ) + self._shifts

    def _keys_at(self, positions: np.ndarray) -> np.ndarray:
        # The key is linear in the cell indices, so moving to the next cell just adds a multiplier.
        cells = np.floor(positions).astype(np.int64).view(np.uint64)
        return cells @ self._multipliers + self._table_keys


@dataclass(frozen=True)
class NeighbourIndex:
    """A tuned LSH index over sharded vectors. `sample_recall` is measured against brute force."""

    shards: Shards
    family: HashFamily
    probes: int
    k: int
    sample_recall: float

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

        The score is the exact cosine similarity. Ties are broken by the smaller id, and a query's
        own id is excluded. A query with fewer than `k` candidates falls back to a full scan, so it
        gets `k` rows whenever that many exist. Queries are cleaned like the indexed vectors.
        """
        valid_queries = self.shards.comparable(_prepare_nonzero_vectors(queries))
        probe_fn = partial(_probe_shard, self.family, self.probes, self.k)
        lsh_results = materialize(
            _search_top_k(self.shards, valid_queries, probe_fn, self.k), "neighbours"
        )
        complete_ids = lsh_results.filter(F.col("rank") == self.k).select("query_id")
        fallback_queries = valid_queries.join(
            complete_ids.toDF("vec_id"), "vec_id", "left_anti"
        )
        if fallback_queries.isEmpty():
            return lsh_results
        scan_results = _search_top_k(
            self.shards, fallback_queries, partial(_scan_shard, self.k), self.k
        )
        return lsh_results.join(complete_ids, "query_id", "left_semi").unionByName(
            scan_results
        )

    def recall(self, queries: DataFrame) -> float:
        """Return the fraction of true neighbours that `search` finds, or 1 if there are none."""
        join_keys = ["query_id", "vec_id"]
        valid_queries = self.shards.comparable(_prepare_nonzero_vectors(queries))
        exact = _search_top_k(
            self.shards, valid_queries, partial(_scan_shard, self.k), self.k
        ).select(*join_keys)
        joined = exact.join(self.search(queries), join_keys, "left")
        num_expected, num_found = joined.agg(F.count("*"), F.count("rank")).first()
        return num_found / num_expected if num_expected else 1.0


def build_neighbour_index(
    vectors: DataFrame,
    k: int,
    *,
    target_recall: float = 0.98,
    tables: int = 32,
    sample_rows: int = 256,
    seed: int = 42,
) -> NeighbourIndex:
    """Build a `k`-nearest-neighbour index over rows of `vec_id` and `embedding`.

    The LSH parameters are tuned on at most `sample_rows` vectors, whose true neighbours among all
    rows are found by brute force. Tuning selects the most projections, then the fewest probes, that
    still reach `target_recall`. Buckets and candidate lists are never truncated.

    A row is dropped if its id is null, or if its vector is null, empty, zero, not of the most
    common length, or has a null or non-finite component. Rows are deduplicated by id, keeping the
    greatest vector. An empty index returns no results.
    """
    if min(k, tables, sample_rows) < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "k, tables and sample_rows must be positive, and target_recall in (0, 1]"
        )
    shards = Shards.of(_prepare_nonzero_vectors(vectors))
    samples, neighbours = _sample_neighbour_pairs(shards, k, sample_rows, seed)
    p90_distance = np.quantile(np.linalg.norm(samples - neighbours, axis=1), 0.9)
    width = _WIDTH_PER_DISTANCE * max(p90_distance, 1e-3)

    index = None
    for projections in range(1, _MAX_PROJECTIONS + 1):
        family = HashFamily(shards.dimensions, tables, projections, width, seed)
        required_probes = _count_required_probes(family, samples, neighbours)
        probes = np.quantile(required_probes, target_recall, method="inverted_cdf")
        if index and np.isinf(probes):
            break
        probes = int(np.clip(probes, tables, tables * _PROBES_PER_TABLE))
        index = NeighbourIndex(
            shards, family, probes, k, float(np.mean(required_probes <= probes))
        )
    return index


def perturbation_sets(projections: int, count: int) -> np.ndarray:
    """Return the `count` perturbation sets with the lowest expected cost, as rows of 0 and 1.

    Column j represents the query's j-th nearest cell boundary. Columns j and -1 - j are opposite
    sides of one cell, so they are mutually exclusive. The first set is empty.
    """
    num_boundaries = 2 * projections
    rank = np.arange(1, projections + 1)
    near_costs = rank * (rank + 1) / (4 * (projections + 1) * (projections + 2))
    expected_costs = np.concatenate(
        [near_costs, (1 - rank / (projections + 1) + near_costs)[::-1]]
    )
    valid_sets = [()]
    heap = [(expected_costs[0], (0,))]
    while heap and len(valid_sets) < count:
        _, candidate = heapq.heappop(heap)
        if all(
            num_boundaries - 1 - boundary not in candidate for boundary in candidate
        ):
            valid_sets.append(candidate)
        if (next_boundary := candidate[-1] + 1) < num_boundaries:
            for successor in (
                (*candidate[:-1], next_boundary),
                (*candidate, next_boundary),
            ):
                heapq.heappush(heap, (expected_costs[list(successor)].sum(), successor))
    return np.array(
        [np.isin(range(num_boundaries), candidate) for candidate in valid_sets],
        np.uint64,
    )


def _search_top_k(
    shards: Shards, queries: DataFrame, search_fn: ShardSearchFn, k: int
) -> DataFrame:
    return ranked(shards.search(shards.everywhere(queries), search_fn, "double"), k)


def _sample_neighbour_pairs(
    shards: Shards, k: int, sample_rows: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return up to `sample_rows * k` pairs of a sampled unit vector and a true neighbour."""
    spark = shards.vectors.sparkSession
    lazy_sample = shards.vectors.orderBy(
        F.xxhash64(F.lit(seed), "vec_id"), "vec_id"
    ).limit(sample_rows)
    sample = spark.createDataFrame(lazy_sample.toArrow(), lazy_sample.schema)
    neighbours = _search_top_k(shards, sample, partial(_scan_shard, k), k)
    query_neighbours = neighbours.join(
        F.broadcast(sample.toDF("query_id", "query")), "query_id"
    )
    pairs = (
        shards.vectors.join(F.broadcast(query_neighbours), "vec_id")
        .select("query", "vector")
        .toArrow()
    )
    if not len(pairs):
        return (np.eye(1, shards.dimensions),) * 2
    return _l2_normalize(to_matrix(pairs, "query")), _l2_normalize(to_matrix(pairs))


def _count_required_probes(
    family: HashFamily, queries: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Count the probes needed to find the neighbour in each (query, neighbour) pair."""
    unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
    keys = family.keys(neighbours)
    required_probes = np.empty(len(queries))
    for i, query in enumerate(unique_queries):
        probe_keys = family.probes(query)
        target_keys = keys[query_indices == i]
        order = probe_keys.argsort()
        ranks = order[
            np.searchsorted(probe_keys, target_keys, sorter=order) % len(probe_keys)
        ]
        required_probes[query_indices == i] = np.where(
            probe_keys[ranks] == target_keys, ranks + 1, np.inf
        ).min(1)
    return required_probes


def _probe_shard(
    family: HashFamily, probes: int, k: int, shard: pa.Table, block: pa.Table
) -> Iterator[tuple]:
    ids = shard["vec_id"].to_numpy()
    unit_vectors = _l2_normalize(to_matrix(shard))
    keys = family.keys(unit_vectors)
    order = keys.argsort(None)
    row_indices = order // keys.shape[1]
    buckets, offsets, sizes = np.unique(
        keys.ravel()[order], return_index=True, return_counts=True
    )
    for query_id, query in zip(
        block["vec_id"].to_numpy(), _l2_normalize(to_matrix(block))
    ):
        probe_keys = family.probes(query)[:probes]
        positions = np.searchsorted(buckets, probe_keys) % len(buckets)
        positions = positions[buckets[positions] == probe_keys]
        is_candidate = np.zeros(len(ids), bool)
        is_candidate[
            row_indices[concat_ranges(offsets[positions], sizes[positions])]
        ] = True
        candidates = np.flatnonzero(is_candidate & (ids != query_id))
        yield select_top_k(
            ids[candidates], _cosine_similarities(unit_vectors[candidates], query), k
        )


def _scan_shard(k: int, shard: pa.Table, block: pa.Table) -> Iterator[tuple]:
    ids = shard["vec_id"].to_numpy()
    unit_vectors = _l2_normalize(to_matrix(shard))
    for query_id, query in zip(
        block["vec_id"].to_numpy(), _l2_normalize(to_matrix(block))
    ):
        is_candidate = ids != query_id
        yield select_top_k(
            ids[is_candidate],
            _cosine_similarities(unit_vectors, query)[is_candidate],
            k,
        )


def _cosine_similarities(unit_vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    # Unlike a BLAS product, einsum rounds every row the same way, so equal vectors tie exactly.
    return np.einsum("ij,j->i", unit_vectors, query)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _prepare_nonzero_vectors(df: DataFrame) -> DataFrame:
    return deduplicate_vectors(
        select_finite_vectors(df).filter(F.exists("vector", lambda x: x != 0))
    )
