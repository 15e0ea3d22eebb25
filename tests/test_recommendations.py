"""Test product recommendations on synthetic customers, including two preference segments."""

import logging
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.jobs.training import recommend_products
from starsift.models import recommendations
from starsift.models.recommendations import fit_recommender
from starsift.queries import customers
from tests import exact_models as exact
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_review,
    read_table_rows,
    write_table,
)


def test_recommender_outperforms_popularity_baseline(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "starsift")
    rng = random.Random(1)
    pairs = [(f"u{n % 400}", f"{'ab'[n % 2]}{rng.randrange(20)}") for n in range(2400)]
    rows = [
        make_review(n, user_id=user, parent_asin=item, rating=5.0)
        for n, (user, item) in enumerate(pairs)
    ]
    reviews_path = write_table(tmp_path / "reviews.parquet", rows)
    recs = recommend_products(spark, reviews_path, str(tmp_path / "lists")).collect()
    held_out = {pair for n, pair in enumerate(pairs) if exact.bucket(n) >= 80}
    assert all(row.hit == ((row.user_id, row.parent_asin) in held_out) for row in recs)
    hits, baseline_hits = map(
        int, re.search(r"Hits: (\d+), against (\d+)", caplog.text).groups()
    )
    assert sum(row.hit for row in recs) == hits > 1.5 * baseline_hits


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_recommends_up_to_ten_unseen_products_per_user(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    seen_by_user = {}
    for row in read_table_rows(data_dir, "reviews"):
        if exact.bucket(row["review_id"]) < 80 and None not in (
            row["user_id"],
            row["parent_asin"],
        ):
            seen_by_user.setdefault(row["user_id"], set()).add(row["parent_asin"])
    recs = customers.recommend_products(spark, data_dir).collect()
    assert {row.user_id for row in recs} <= seen_by_user.keys()
    for user, seen in seen_by_user.items():
        unseen = set().union(*seen_by_user.values()) - seen
        ranks = {row.parent_asin: row.place for row in recs if row.user_id == user}
        assert ranks.keys() <= unseen
        assert sorted(ranks.values()) == list(range(1, min(10, len(unseen)) + 1))


@pytest.mark.parametrize("neighbours", [1, 12])
def test_neighbour_limit_does_not_change_recommendations(spark, neighbours):
    rng = random.Random(2)
    items = rng.choices(range(60), [1 / (1 + item) for item in range(60)], k=900)
    rows = [
        make_review(n, user_id=f"u{rng.randrange(300)}", parent_asin=f"p{item}")
        for n, item in enumerate(items)
    ]
    reviews = make_df(spark, rows)
    expected = fit_recommender(reviews, neighbours=60).recommend(3).collect()
    assert_same_rows(
        fit_recommender(reviews, neighbours=neighbours).recommend(3), expected
    )


def make_reviews_df(spark, sequences):
    rows = [
        (user, *event)
        for user, items in enumerate(sequences)
        for event in enumerate(items)
    ]
    return make_df(
        spark,
        [
            make_review(n, user_id=f"u{user}", timestamp=time, parent_asin=item)
            for n, (user, time, item) in enumerate(rows)
        ],
    )


def reference_recommendations(sequences, n):
    reviewer_counts = Counter(item for items in sequences for item in items)
    pair_counts = {item: Counter() for item in reviewer_counts}
    for items in sequences:
        for i, item in enumerate(items):
            pair_counts[item].update(items[max(i - 5, 0) : i] + items[i + 1 : i + 6])
    totals = {item: pair_counts[item].total() + 100 for item in pair_counts}
    num_interactions = reviewer_counts.total()

    def get_sort_key(items, candidate):
        prior = 100 * reviewer_counts[candidate] / num_interactions
        score = sum(
            (pair_counts[item][candidate] + prior) / totals[item] for item in items
        )
        return -round(score * 1e9), -reviewer_counts[candidate], candidate

    for user, items in enumerate(sequences):
        ranked = sorted(
            get_sort_key(items, candidate)
            for candidate in reviewer_counts.keys() - items
        )
        yield from (
            (f"u{user}", rank, row[2]) for rank, row in enumerate(ranked[:n], 1)
        )


def test_recommendations_match_brute_force_scoring(spark, as_if_large, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(4)
    weights = [1 / (1 + item) for item in range(200)]
    samples = (
        rng.choices(range(200), weights, k=k) for k in [1, 2, 2, 3, 9] * 120 + [300]
    )
    sequences = [[f"p{item}" for item in dict.fromkeys(items)] for items in samples]
    recs = fit_recommender(make_reviews_df(spark, sequences), neighbours=20).recommend(
        5
    )
    assert_same_rows(recs, list(reference_recommendations(sequences, 5)))


def test_popular_product_has_bounded_candidate_fan_out(spark, monkeypatch):
    sequences = [["bestseller", f"p{n}"] for n in range(600)]
    candidate_counts = []
    original_shortlists = recommendations.shortlists

    def shortlists_spy(sources, *args):
        candidate_counts.append(sources.agg(F.sum(F.size("nexts"))).first()[0])
        return original_shortlists(sources, *args)

    monkeypatch.setattr(recommendations, "shortlists", shortlists_spy)
    recs = fit_recommender(make_reviews_df(spark, sequences)).recommend()
    assert_same_rows(recs, list(reference_recommendations(sequences, 10)))
    assert sum(candidate_counts) <= 51 * len(sequences)


def test_baseline_counts_distinct_reviewers_and_breaks_ties_by_product(spark):
    pairs = ["xc", "xc", "xc", "yb", "za", "wb"]
    rows = [
        make_review(n, user_id=user, parent_asin=item)
        for n, (user, item) in enumerate(pairs)
    ]
    baseline = fit_recommender(make_df(spark, rows)).most_popular(1)
    assert_same_rows(
        baseline, [("x", 1, "b"), ("y", 1, "a"), ("z", 1, "b"), ("w", 1, "a")]
    )
