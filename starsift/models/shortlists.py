"""Top-n candidate pruning per customer, using a subset of edges and an upper bound on the rest.

Implements the threshold algorithm of Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for
Middleware". Product ids are popularity ranks, and score ties go to the lower id.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from starsift.session import get_shuffle_partitions

# Pickle this module by value so that workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SHORTLIST_SCHEMA = """
    user_id string, open boolean, contenders array<struct<next: int, score: double>>,
    lookups array<struct<product: int, next: int>>
"""
# Keeps an upper bound above its score regardless of floating-point summation order.
_TOLERANCE_FACTOR = 1 + 1e-12


@dataclass(frozen=True)
class ProductShares:
    """Run-length encoded review shares by product id: run `values` and their exclusive `ends`."""

    ends: np.ndarray
    values: np.ndarray

    def of(self, products: np.ndarray) -> np.ndarray:
        """Return each product's review share, or 0 for ids beyond the last product."""
        return np.append(self.values, 0.0)[
            np.searchsorted(self.ends, products, "right")
        ]


def shortlists(sources: DataFrame, shares: ProductShares, n: int) -> DataFrame:
    """Return each customer's top-`n` candidates as `contenders`, by descending partial score.

    Each source row is a `product` reviewed by a `user_id`, with its prior weight (`doubt`), weight
    per co-occurrence (`unit`), and the targets (`nexts`) and `counts` of its included edges. `rest`
    and `rest_next` are the count and target of its strongest excluded edge, or 0 if there is none.

    If `lookups` is empty the ranking is final; otherwise those edges' weights must be added first.
    Unresolved (`open`) customers have no candidates or lookups and need a pass with more edges.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_shortlists(batch, shares, n)
            for batch in _rebatch_by_customer(batches)
        )

    by_customer = sources.repartition(
        get_shuffle_partitions(sources.sparkSession), "user_id"
    )
    return by_customer.sortWithinPartitions("user_id").mapInArrow(
        process_partition, _SHORTLIST_SCHEMA
    )


def _rebatch_by_customer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `user_id` so that no customer spans multiple batches."""
    buffer = []
    for batch in filter(len, batches):
        split_index = pc.index(batch["user_id"], batch["user_id"][-1]).as_py()
        if split_index or (buffer and buffer[-1]["user_id"][-1] != batch["user_id"][0]):
            yield from pa.Table.from_batches(
                [*buffer, batch[:split_index]]
            ).combine_chunks().to_batches()
            buffer = []
        buffer.append(batch[split_index:])
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _build_shortlists(
    sources: pa.RecordBatch, shares: ProductShares, n: int
) -> pa.RecordBatch:
    user_ids = sources["user_id"].dictionary_encode()
    source_customer = user_ids.indices.to_numpy().astype(np.int64)
    num_customers = len(user_ids.dictionary)
    product = sources["product"].to_numpy()
    pair_weight = sources["unit"].to_numpy()
    tail_bound = sources["rest"].to_numpy() * pair_weight
    num_products = shares.ends[-1]
    prior_weight = np.bincount(source_customer, sources["doubt"].to_numpy())
    slack = np.bincount(source_customer, tail_bound)
    truncated_sources = np.flatnonzero(tail_bound)
    num_truncated = np.bincount(
        source_customer[truncated_sources], minlength=num_customers
    )

    # Candidates are the edge targets plus enough popular products to fill the top n.
    edge_source = pc.list_parent_indices(sources["nexts"]).to_numpy()
    num_popular = np.minimum(np.bincount(source_customer) + n, num_products)
    keys = (
        source_customer[edge_source] * num_products
        + sources["nexts"].flatten().to_numpy()
    )
    keys = np.append(
        keys, _concatenate_ranges(np.arange(num_customers) * num_products, num_popular)
    )
    keys, edge_target = np.unique(keys, return_inverse=True)
    edge_target, (customer, candidate) = edge_target[: len(edge_source)], np.divmod(
        keys, num_products
    )
    edge_score = np.bincount(
        edge_target,
        sources["counts"].flatten().to_numpy() * pair_weight[edge_source],
        len(keys),
    )
    score = edge_score + prior_weight[customer] * shares.of(candidate)
    num_unseen = num_truncated[customer] - np.bincount(
        edge_target, tail_bound[edge_source] > 0, len(keys)
    )
    max_score = (
        score
        + slack[customer]
        - np.bincount(edge_target, tail_bound[edge_source], len(keys))
    )
    lower = _to_comparable(score)
    upper = _to_comparable(np.where(num_unseen, max_score * _TOLERANCE_FACTOR, score))

    def can_reach_rank(
        bounds: np.ndarray, ids: np.ndarray, reference: np.ndarray
    ) -> np.ndarray:
        return bounds - (ids > candidate[reference]) >= lower[reference]

    order = np.flatnonzero(
        ~np.isin(keys, source_customer * num_products + product, assume_unique=True)
    )
    order = order[np.lexsort((-lower[order], customer[order]))]
    num_candidates = np.bincount(customer[order], minlength=num_customers)
    nth_best = np.zeros(num_customers, np.int64)
    nth_best[num_candidates > 0] = order[
        (_start_offsets(num_candidates) + np.minimum(num_candidates, n) - 1)[
            num_candidates > 0
        ]
    ]
    order = order[
        can_reach_rank(upper[order], candidate[order], nth_best[customer[order]])
    ]

    # A non-candidate can gain the full slack only if its id is at least every source's `rest_next`.
    source_offsets = _start_offsets(np.bincount(source_customer))
    min_full_slack_id = np.maximum(
        np.maximum.reduceat(sources["rest_next"].to_numpy(), source_offsets),
        num_popular,
    )
    is_unresolved = np.zeros(num_customers, bool)
    for unseen_id, edge_bound in (min_full_slack_id, slack), (
        num_popular,
        slack - np.minimum.reduceat(pair_weight, source_offsets),
    ):
        bound = _to_comparable(
            (edge_bound + prior_weight * shares.of(unseen_id)) * _TOLERANCE_FACTOR
        )
        is_unresolved |= (
            (slack > 0)
            & (unseen_id < num_products)
            & can_reach_rank(bound, unseen_id, nth_best)
        )

    preceding, following = order[:-1], order[1:]
    can_outrank = can_reach_rank(upper[following], candidate[following], preceding)
    can_outrank &= customer[preceding] == customer[following]
    is_ambiguous = np.bincount(customer[following], can_outrank, num_customers) > 0
    # Lookups grow as candidates times sources, so beyond a point a deeper pass is cheaper.
    num_lookups = np.bincount(customer[order], num_unseen[order], num_customers)
    is_unresolved |= is_ambiguous & (
        num_lookups
        > np.bincount(source_customer[edge_source], minlength=num_customers)
        + num_popular
    )
    order = order[~is_unresolved[customer[order]]]

    needs_lookup = np.zeros(len(keys), bool)
    needs_lookup[order] = is_ambiguous[customer[order]] & (num_unseen[order] > 0)
    lookup_target = np.flatnonzero(needs_lookup)
    counts = num_truncated[customer[lookup_target]]
    lookup_source = truncated_sources[
        _concatenate_ranges(
            _start_offsets(num_truncated)[customer[lookup_target]], counts
        )
    ]
    lookup_target = lookup_target.repeat(counts)
    edge_mask = needs_lookup[edge_target]
    seen_edges = edge_target[edge_mask] * len(source_customer) + edge_source[edge_mask]
    is_unseen = ~np.isin(
        lookup_target * len(source_customer) + lookup_source,
        seen_edges,
        assume_unique=True,
    )
    lookup_target = lookup_target[is_unseen]
    lookup_source = lookup_source[is_unseen]

    def group_by_customer(indices: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
        offsets = np.searchsorted(
            customer[indices], np.arange(num_customers + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )

    candidate_ids = candidate.astype(np.int32)
    return pa.record_batch(
        {
            "user_id": user_ids.dictionary,
            "open": is_unresolved,
            "contenders": group_by_customer(
                order, next=candidate_ids[order], score=score[order]
            ),
            "lookups": group_by_customer(
                lookup_target,
                product=product[lookup_source],
                next=candidate_ids[lookup_target],
            ),
        }
    )


def _to_comparable(scores: np.ndarray) -> np.ndarray:
    """Round scores for comparison; the NumPy equivalent of `functions.columns.comparable`."""
    return np.rint(scores * 1e9)


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - _start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )
