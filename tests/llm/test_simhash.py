"""Test SimHash, Hamming search and connected components against brute-force references."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from starsift.llm import components, hamming
from starsift.llm.components import connected_components
from starsift.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.helpers import assert_same_rows, make_df, read_table_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in set_bits))


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return {node: min(group) for node, group in groups.items()}


def reference_clusters(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def reference_dedup_result(rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    roots = reference_clusters(fingerprints)
    ids_by_root = {}
    for row, fp in zip(rows, fingerprints):
        ids_by_root.setdefault(roots[fp], []).extend({row[0]} - {None})
    return [
        (row[0], fp, min(ids_by_root[roots[fp]], default=None))
        for row, fp in zip(rows, fingerprints)
    ]


def skewed_fingerprints():
    """Generate fingerprints by random walks from starting points that share their lower 24 bits."""
    rng, fingerprints = random.Random(4), set()
    for _ in range(40):
        bits = rng.getrandbits(40) << 24
        for _ in range(15):
            bits ^= sum(
                1 << bit for bit in rng.sample(range(16, 64), rng.randint(1, 5))
            )
            fingerprints.add(to_signed_int64(bits ^ (rng.random() < 0.1)))
    return sorted(fingerprints)


@pytest.mark.parametrize(
    ("distance", "partitions"), [(3, None), (3, 2), (3, 7), (5, 4), (0, None)]
)
def test_hamming_clusters_match_brute_force(spark, monkeypatch, distance, partitions):
    monkeypatch.setattr(hamming, "TILE_ROWS", 300)
    fingerprints = skewed_fingerprints()
    edges_df = hamming.find_hamming_edges(
        make_df(spark, zip(fingerprints), "bits long"), distance, partitions
    )
    expected = [
        (node, root)
        for node, root in reference_clusters(fingerprints, distance).items()
        if node != root
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_search_plan_reallocates_threshold_from_skewed_partition(spark):
    fingerprints = (
        np.random.default_rng(1).integers(2**48, size=5000, dtype=np.uint64) << 16
    )
    fingerprints[::2] |= 0xFFFF
    df = make_df(spark, zip(fingerprints.view(np.int64).tolist()), "fingerprint long")
    plan = hamming.plan_search(df, max_distance=3)
    thresholds = plan.thresholds(fingerprints)
    assert sorted(plan.partitions[0].bits) == list(range(16))
    assert (thresholds[0] == -1).all() and (thresholds.sum(0) == 3 - 4 + 1).all()


def test_min_cost_allocation_matches_brute_force():
    costs = np.random.default_rng(2).random((4, 5, 30))
    options = [units for units in product(range(5), repeat=4) if sum(units) == 4]
    for query, allocation in enumerate(hamming.find_min_cost_allocation(costs).T):
        assert tuple(allocation) == min(
            options, key=lambda option: costs[range(4), option, query].sum()
        )


def test_partition_count_decreases_with_more_fingerprints():
    assert [
        hamming._choose_partition_count(count, 3) for count in (10**5, 10**10)
    ] == [4, 2]


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_on_chain_star_and_random_edges(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_PART", 100)
    rng = random.Random(6)
    chain = rng.sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(500, 800)), (5, 5)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    expected = [
        pair
        for pair in reference_connected_components(range(1300), edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a long, b long")), expected
    )


def test_near_duplicate_groups_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    rows += [(-doc_id, f"{text} and a footer") for doc_id, text in rows[1:100]]
    expected = reference_dedup_result(rows)
    assert (
        len({row[2] for row in expected})
        < len({row[1] for row in expected})
        < len(rows)
    )
    assert_same_rows(near_duplicate_groups(documents(spark, rows)), expected)


def test_near_duplicate_groups_on_edge_cases(odd):
    assert_same_rows(near_duplicate_groups(odd), reference_dedup_result(EDGE_CASE_ROWS))


@pytest.mark.usefixtures("as_if_large")
def test_drop_near_duplicates_keeps_one_full_row_per_group(odd):
    rows = odd.collect()
    expected = [row for row in rows[:-2] if row.doc_id not in (2, 3, 2**63 - 1)]
    assert_same_rows(drop_near_duplicates(odd), expected)


def test_empty_input_returns_no_rows(empty):
    assert (
        near_duplicate_groups(empty).collect()
        == drop_near_duplicates(empty).collect()
        == []
    )
