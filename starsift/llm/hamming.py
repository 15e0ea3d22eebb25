"""Link 64-bit fingerprints by Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and give partition i a threshold t_i >= -1, so that the thresholds
sum to d - m + 1. Two fingerprints within distance d then differ in at most t_i bits of some
partition i. Every such allocation finds all matches, so each fingerprint uses its lowest-cost
allocation: it skips partitions in which its value is common (t = -1) and uses a larger search
radius where it is rare. See Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.components import union_sets
from starsift.llm.workers import (
    Batches,
    map_batches,
    map_groups,
    concat_ranges,
    aggregate_counts,
)
from starsift.operators.lookups import broadcast_if_small
from starsift.session import get_shuffle_partitions
from starsift.sources.scratch import materialize

BITS = 64
MAX_DISTANCE = 15

# Relative cost of a probe: it is shuffled, whereas a candidate costs one XOR inside a task.
PROBE_COST = 50
# Average and maximum number of rows that a task compares at once.
CELL_ROWS = 4096
TILE_ROWS = 16384

_CHUNK_BITS = 16
_PAIRS_AT_ONCE = 2**20


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions, split into `chunks` of up to 16, with each chunk's distribution.

    `shares[c][d, v]` is the fraction of fingerprints whose chunk `c` is `d` bits from value `v`.
    """

    chunks: list[np.ndarray]
    shares: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        """The partition's bit positions."""
        return np.concatenate(self.chunks).tolist()

    def flips(self, threshold: int) -> np.ndarray:
        """Return every XOR mask that flips up to `threshold` of the partition's bits."""
        bit_subsets = (
            c for n in range(threshold + 1) for c in combinations(self.bits, n)
        )
        return np.array(
            [sum(1 << bit for bit in bits) for bits in bit_subsets], np.uint64
        )

    def share_within(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the fraction of all fingerprints within each threshold of each given one.

        The result is indexed by [threshold, fingerprint]. It is exact for a single chunk; multiple
        chunks are assumed to be independent.
        """
        values = (_extract_bits(fingerprints, chunk) for chunk in self.chunks)
        pmf, *other_pmfs = (
            shares[:, value] for shares, value in zip(self.shares, values)
        )
        for other_pmf in other_pmfs:
            pmf = np.stack(
                [(pmf[: d + 1] * other_pmf[d::-1]).sum(0) for d in range(len(pmf))]
            )
        return pmf.cumsum(0)


@dataclass(frozen=True)
class SearchPlan:
    """A plan for indexing and probing a set of `count` fingerprints."""

    partitions: list[BitPartition]
    count: int
    max_distance: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest-cost thresholds with full recall, by partition and fingerprint."""
        costs = []
        for partition in self.partitions:
            width = len(partition.bits)
            probes = np.cumsum(
                [math.comb(width, n) for n in range(self.max_distance + 1)]
            )
            cost = (
                self.count * partition.share_within(fingerprints)
                + PROBE_COST * probes[:, None]
            )
            costs.append(np.vstack([np.zeros(len(fingerprints)), cost]))
        return find_min_cost_allocation(np.stack(costs)) - 1

    def postings(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield batches of index entries and probes as (`key`, `fingerprint`, `probe`) rows."""
        for partition, thresholds in zip(
            self.partitions, self.thresholds(fingerprints)
        ):
            mask = np.uint64(sum(1 << bit for bit in partition.bits))
            # Set all bits outside the partition to separate the keys of different partitions.
            keys = fingerprints | ~mask
            yield _build_postings(keys, fingerprints, probe=False)
            for threshold in np.unique(thresholds[thresholds >= 0]):
                selected = thresholds == threshold
                for flip in partition.flips(threshold):
                    yield _build_postings(
                        keys[selected] ^ flip, fingerprints[selected], probe=True
                    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, num_partitions: int | None = None
) -> DataFrame:
    """Return edges (`node`, `root`) with the same components as all pairs within `max_distance`.

    `fingerprints` has one bigint column of distinct values, and is scanned several times. Each task
    returns a spanning forest of its verified pairs, so a dense cluster produces few edges.
    `num_partitions` is the number of bit partitions and defaults to the cheapest for the input
    size; it affects performance but never the connected components.
    """
    fingerprints = fingerprints.toDF("fingerprint")
    spark = fingerprints.sparkSession
    plan = plan_search(fingerprints, max_distance, num_partitions)
    broadcast_plan = spark.sparkContext.broadcast(plan)

    def generate_postings(batches: Batches) -> Batches:
        for batch in batches:
            yield from broadcast_plan.value.postings(_to_uint64(batch["fingerprint"]))

    postings = map_batches(
        fingerprints, generate_postings, "key long, fingerprint long, probe boolean"
    )
    estimated_rows = plan.count * _rows_per_fingerprint(
        len(plan.partitions), max_distance
    )
    num_cells = max(
        8 * get_shuffle_partitions(spark), math.ceil(estimated_rows / CELL_ROWS)
    )
    verify = partial(_verify_candidates, max_distance=max_distance)
    return map_groups(
        _assign_tiles(postings, num_cells),
        ["cell", "tile"],
        verify,
        "node long, root long",
    )


def plan_search(
    fingerprints: DataFrame, max_distance: int, num_partitions: int | None = None
) -> SearchPlan:
    """Partition the bits and compute each partition's value distribution over all fingerprints."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    count = fingerprints.count()
    pair_counts = aggregate_counts(fingerprints, BITS * BITS, _count_bit_pairs).reshape(
        BITS, BITS
    )
    groups = group_correlated_bits(
        _compute_bit_correlations(pair_counts / max(count, 1)),
        num_partitions or _choose_partition_count(count, max_distance),
    )
    chunked = [
        np.array_split(group, math.ceil(len(group) / _CHUNK_BITS)) for group in groups
    ]
    chunks = [chunk for group in chunked for chunk in group]

    def count_values(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for counts, chunk in zip(totals.reshape(len(chunks), -1), chunks):
            np.add.at(counts, _extract_bits(_to_uint64(batch[0]), chunk), 1)

    counts = aggregate_counts(fingerprints, len(chunks) << _CHUNK_BITS, count_values)
    frequencies = iter(counts.reshape(len(chunks), -1) / max(count, 1))
    partitions = [
        BitPartition(
            group,
            [
                _compute_distance_distribution(next(frequencies), len(c), max_distance)
                for c in group
            ],
        )
        for group in chunked
    ]
    return SearchPlan(partitions, count, max_distance)


def group_correlated_bits(correlations: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits into groups of nearly equal size, greedily keeping correlated bits together.

    The resulting partitions are nearly independent and differ in selectivity, which threshold
    allocation can exploit.
    """
    abs_corr = np.abs(correlations) * (1 - np.eye(len(correlations)))
    unassigned = list(range(len(abs_corr)))
    groups = []
    for remaining_groups in range(num_groups, 0, -1):
        size = len(unassigned) // remaining_groups
        group = [
            unassigned.pop(abs_corr[np.ix_(unassigned, unassigned)].max(1).argmax())
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(1).argmax())
            )
        groups.append(group)
    return groups


def find_min_cost_allocation(costs: np.ndarray) -> np.ndarray:
    """Allocate a budget across partitions at minimum cost, vectorised over queries.

    `costs[p, u, q]` is the cost for query `q` of allocating `u` units to partition `p`; the budget
    is the largest `u`. Uses the knapsack recurrence and returns the units by partition and query.
    """
    num_partitions, num_options, num_queries = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_options)
        ]
        choices.append(np.stack([total.argmin(0) for total in totals]))
        min_costs = np.stack([total.min(0) for total in totals])
    units = np.empty((num_partitions, num_queries), np.int64)
    remaining = np.full(num_queries, num_options - 1)
    for partition in range(num_partitions - 1, 0, -1):
        units[partition] = choices[partition - 1][remaining, np.arange(num_queries)]
        remaining -= units[partition]
    units[0] = remaining
    return units


def _assign_tiles(postings: DataFrame, num_cells: int) -> DataFrame:
    """Hash-partition the keys into cells, and split each skewed cell into a square grid of tiles.

    An index entry is replicated across one row of the grid and a probe across one column, so every
    pair is compared in exactly one tile.
    """
    bucketed = postings.withColumn("cell", F.pmod(F.xxhash64("key"), F.lit(num_cells)))
    skewed_cells = bucketed.groupBy("cell").agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("side")
    )
    skewed_cells = materialize(skewed_cells.filter("side > 1"), "overfull-cells")
    grid_size = F.coalesce("side", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), grid_size)
    replica = F.col("other")
    tile = F.when(F.col("probe"), replica * grid_size + salt).otherwise(
        salt * grid_size + replica
    )
    return (
        bucketed.join(broadcast_if_small(skewed_cells), "cell", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), grid_size - 1)))
        .select("cell", tile.alias("tile"), *postings.columns)
    )


def _verify_candidates(tile: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with the smaller indexed fingerprints that share its key.

    A pair with a larger fingerprint is found by that fingerprint's own probes.
    """
    nodes, node_idx = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    _, key_idx = np.unique(tile["key"].to_numpy(), return_inverse=True)
    is_probe = tile["probe"].to_numpy()
    entries = key_idx * len(nodes) + node_idx
    index = np.sort(entries[~is_probe])
    probe_nodes = node_idx[is_probe]
    starts = np.searchsorted(index, entries[is_probe] - probe_nodes)
    lengths = np.searchsorted(index, entries[is_probe]) - starts

    bits = nodes.view(np.uint64)
    indexed_nodes = index % len(nodes)
    roots = np.arange(len(nodes))
    split_points = np.flatnonzero(np.diff(np.cumsum(lengths) // _PAIRS_AT_ONCE)) + 1
    for batch in np.split(np.arange(len(probe_nodes)), split_points):
        left = np.repeat(probe_nodes[batch], lengths[batch])
        right = indexed_nodes[concat_ranges(starts[batch], lengths[batch])]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = union_sets(roots, left[is_match], right[is_match])
    return pa.table({"node": nodes, "root": nodes[roots]}).filter(nodes[roots] != nodes)


def _choose_partition_count(count: int, max_distance: int) -> int:
    """Return the lowest-cost number of bit partitions, assuming uniform fingerprints."""

    def estimate_cost(num_partitions: int) -> float:
        rows = _rows_per_fingerprint(num_partitions, max_distance)
        return PROBE_COST * rows + (rows - num_partitions) * count / 2 ** (
            BITS // num_partitions
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def _rows_per_fingerprint(num_partitions: int, max_distance: int) -> int:
    """Count index entries and probes per fingerprint, with thresholds as even as possible."""
    units = [(max_distance + 1 + p) // num_partitions for p in range(num_partitions)]
    return num_partitions + sum(
        math.comb(BITS // num_partitions, n) for u in units for n in range(u)
    )


def _count_bit_pairs(totals: np.ndarray, batch: pa.RecordBatch) -> None:
    bits = (
        _to_uint64(batch[0])[:, None] >> np.arange(BITS, dtype=np.uint64) & 1
    ).astype(float)
    totals += (bits.T @ bits).astype(np.int64).ravel()


def _compute_bit_correlations(joint_probs: np.ndarray) -> np.ndarray:
    marginals = np.diag(joint_probs)
    stddev = np.sqrt(np.maximum(marginals * (1 - marginals), 1e-12))
    return (joint_probs - np.outer(marginals, marginals)) / np.outer(stddev, stddev)


def _compute_distance_distribution(
    frequencies: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """Return the fraction of fingerprints at each exact Hamming distance from each chunk value."""
    values = np.arange(1 << width)
    table = np.zeros((max_distance + 1, len(values)), np.float32)
    table[0] = frequencies[: len(values)]
    for bit in range(width):
        table[1:] += table[:-1, values ^ (1 << bit)]
    return table


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the given bits of each fingerprint into a small integer."""
    signed = fingerprints.view(np.int64)
    return sum((signed >> bit & 1) << position for position, bit in enumerate(bits))


def _build_postings(
    keys: np.ndarray, fingerprints: np.ndarray, probe: bool
) -> pa.RecordBatch:
    columns = [
        keys.view(np.int64),
        fingerprints.view(np.int64),
        np.full(len(keys), probe),
    ]
    return pa.record_batch(columns, ["key", "fingerprint", "probe"])


def _to_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
