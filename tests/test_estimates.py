"""Test the error bounds of approximate queries against exact results."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from starsift.models.metrics import with_roc_columns, downsampled_roc_curve
from starsift.plans import estimates as plans
from starsift.queries import estimates
from tests import exact_models as exact
from tests.helpers import make_df


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request, as_if_large):
    return request.getfixturevalue(request.param)


@pytest.fixture
def reviews(data_dir):
    """Load the reviews and add `words` and `year` columns. `year` is 0 for null timestamps."""
    reviews_pdf = pd.read_parquet(f"{data_dir}/reviews.parquet")
    return reviews_pdf.assign(
        year=pd.to_datetime(reviews_pdf.timestamp, unit="ms").dt.year.fillna(0),
        words=[(text or "").lower().split() for text in reviews_pdf.text],
    )


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_downsampled_curve(curve_df, scores, labels, bins):
    points = np.array(sorted(curve_df.collect(), reverse=True))
    assert len(set(points[:, 0])) == len(points) <= 2 * bins
    assert set(points[:, 0]) <= set(scores) and points[-1, 0] == scores.min()
    for threshold, *rates in points:
        predictions = scores >= threshold
        assert rates == pytest.approx(
            [predictions[labels].mean(), predictions[~labels].mean()]
        )
    auc = np.trapezoid([0, *points[:, 1]], [0, *points[:, 2]])
    assert auc == pytest.approx(exact.auc(scores, labels), abs=1 / (2 * bins))


def test_approx_distinct_customers_and_products(spark, data_dir, reviews):
    groups = {("year", year): rows for year, rows in reviews.groupby("year")}
    groups["total", 0] = reviews
    result = estimates.approx_distinct_reviewers(spark, data_dir).collect()
    assert len(result) == len(groups)
    for level, year, *counts in result:
        rows = groups[level, year or 0]
        customer_count = rows.user_id.nunique()
        product_count = rows.parent_asin.nunique()
        assert counts == [
            len(rows),
            approx_count(customer_count),
            approx_count(product_count),
        ]


def test_approx_vocabulary_growth(spark, data_dir, reviews):
    expected, vocab = [], set()
    for year, rows in reviews[reviews.year > 0].groupby("year"):
        words = [word for review_words in rows.words for word in review_words]
        vocab.update(words)
        expected.append(
            (year, len(words), approx_count(len(set(words))), approx_count(len(vocab)))
        )
    assert (
        sorted(estimates.approx_vocabulary_growth(spark, data_dir).collect())
        == expected
    )


def test_approx_length_quantiles(spark, data_dir, reviews):
    result = estimates.approx_length_quantiles(spark, data_dir).collect()
    assert len(result) == reviews.year.nunique()
    for year, count, *quantiles in result:
        lengths = reviews.words[reviews.year == (year or 0)].map(len)
        assert count == len(lengths) and set(quantiles) <= set(lengths)
        for prob, length in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                (lengths < length).mean() - 0.005
                <= prob
                <= (lengths <= length).mean() + 0.005
            )


def test_approx_top_words(spark, data_dir, reviews):
    exact_counts = Counter(
        word for review_words in reviews.words for word in review_words
    )
    assert_top_words(estimates.approx_top_words(spark, data_dir), exact_counts)


@pytest.mark.parametrize(
    "common_words", [150, 3], ids=["sketched", "too flat to sketch"]
)
def test_approx_top_words_when_vocabulary_exceeds_sketch_size(
    spark, monkeypatch, common_words
):
    monkeypatch.setattr(plans, "TASKS_PER_MERGE", 2)
    words = [f"rare{n}" for n in range(200_000)]
    words += [
        f"common{rank}"
        for rank in range(1, common_words)
        for _ in range(20_000 // rank)
    ]
    random.Random(1).shuffle(words)
    texts_df = make_df(
        spark, [(" ".join(words[n::100]),) for n in range(100)], "text string"
    )
    assert_top_words(plans.approx_top_words(texts_df), Counter(words))


def assert_top_words(result_df, exact_counts):
    actual = dict(result_df.collect())
    tolerance = exact_counts.total() / 10_000
    assert len(actual) == min(100, len(exact_counts))
    assert actual == pytest.approx(
        {word: exact_counts[word] for word in actual}, abs=tolerance
    )
    max_omitted_count = max(
        (count for word, count in exact_counts.items() if word not in actual), default=0
    )
    assert (
        max_omitted_count <= min(exact_counts[word] for word in actual) + 2 * tolerance
    )


def test_approx_roc_curve_for_product_baseline(spark, data_dir, reviews):
    examples = reviews.dropna(subset=["text", "rating"]).assign(
        positive=reviews.rating >= 4
    )
    is_train = examples.review_id.map(exact.bucket) < 80
    product_labels = examples[is_train].groupby("parent_asin").positive
    test_pdf = examples[~is_train]
    scores = test_pdf.parent_asin.map(
        (product_labels.sum() + 1) / (product_labels.count() + 2)
    ).fillna(0.5)
    curve_df = estimates.approx_roc_curve(spark, data_dir)
    assert_downsampled_curve(
        curve_df, scores.to_numpy(), test_pdf.positive.to_numpy(), bins=1000
    )


@pytest.mark.usefixtures("as_if_large")
def test_downsampling_preserves_auc_with_many_tied_scores(spark):
    rng = np.random.default_rng(1)
    labels = rng.random(4000) < 0.9
    scores = np.where(rng.random(4000) < 0.4, 0.5, rng.normal(labels, 1))
    scored_df = make_df(
        spark, zip(labels.astype(int), scores), "label int, probability double"
    )
    assert_downsampled_curve(
        downsampled_roc_curve(with_roc_columns(scored_df), bins=50),
        scores,
        labels,
        bins=50,
    )


def test_roc_curve_is_empty_for_single_class(spark):
    scored_df = make_df(spark, [(1, 0.2), (1, 0.7)], "label int, probability double")
    assert downsampled_roc_curve(with_roc_columns(scored_df)).collect() == []


@pytest.mark.parametrize(
    "name", [name for name in dir(estimates) if name.startswith("approx_")]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(estimates, name)(spark, empty_dir).collect() == []
