"""Validate the models against exact reference solutions and held-out reviews."""

import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starsift.functions.text import lowercase
from starsift.models import features, metrics, rating, sentiment
from starsift.models.linear import (
    NoTrainingDataError,
    load_model,
    save_model,
    term_weights,
)
from starsift.models.split import train_test_split
from starsift.models.topics import complaint_topics
from starsift.queries import model_steps, models, streams
from tests import exact_models as exact
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_review,
    collect_rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def stop_words(sample_dir):
    return {row["word"] for row in read_table_rows(sample_dir, "stop_words")}


@pytest.fixture(scope="module")
def reviews(sample_dir):
    reviews_pdf = (
        pd.read_parquet(f"{sample_dir}/reviews.parquet")
        .set_index("review_id")
        .sort_index()
    )
    return reviews_pdf.assign(
        training=[exact.bucket(review_id) < 80 for review_id in reviews_pdf.index],
        label=(reviews_pdf.rating >= 4).astype(int),
    )


@pytest.fixture(scope="module")
def best(reviews, stop_words):
    """Return the exact reference sentiment model and its test set probabilities."""
    examples = reviews.dropna(subset=["text", "rating"])
    vectorizer = exact.Vectorizer(examples.text, exact.split_tokens, stop_words)
    return fit_reference_sentiment_model(examples, vectorizer)


def fit_reference_sentiment_model(examples, vectorizer):
    counts = vectorizer.counts(examples.text)
    train_mask = examples.training.to_numpy()
    objective = exact.Objective(
        counts[train_mask], examples.label.to_numpy()[train_mask], 0.1, True
    )
    weights = objective.minimiser()

    def predict_proba(texts):
        return exact.sigmoid(exact.with_intercept(vectorizer.counts(texts)) @ weights)

    return SimpleNamespace(
        examples=examples,
        counts=counts,
        vectorizer=vectorizer,
        objective=objective,
        probabilities=predict_proba,
        test=examples[~train_mask].assign(
            probability=lambda test: predict_proba(test.text)
        ),
    )


def to_indexed_pandas(df, key="review_id"):
    return pd.DataFrame(df.collect(), columns=df.columns).set_index(key).sort_index()


def assert_near_optimal(weights_df, terms, objective):
    weights = dict(weights_df.collect())
    assert weights.keys() == {*terms, None}
    fitted = np.array([weights[term] for term in [*terms, None]])
    assert objective.value(fitted) <= 1.01 * objective.value(objective.minimiser())
    assert not fitted[~objective.free].any()


def make_sentiment_reviews(count=200):
    """Build synthetic reviews in which a single word determines the rating."""
    return [
        make_review(
            n,
            text=f"{'good' if n % 2 else 'bad'}  item{n % 5}",
            rating=5.0 if n % 2 else 1.0,
        )
        for n in range(count)
    ]


def test_sentiment_classification(spark, sample_dir, best):
    result = to_indexed_pandas(models.sentiment_classification(spark, sample_dir))
    unchanged_cols = ["text", "rating", "verified_purchase", "label"]
    pd.testing.assert_frame_equal(result[unchanged_cols], best.test[unchanged_cols])
    assert list(result.words) == [
        " ".join(exact.split_tokens(text)) for text in result.text
    ]
    assert (result.probability - best.test.probability).abs().max() < 0.005
    assert (result.prediction == (result.probability > 0.5)).all()
    assert result.auc.unique() == pytest.approx(
        [exact.auc(result.probability, result.label)]
    )


def test_sentiment_score_explanations(spark, sample_dir, best):
    result = to_indexed_pandas(models.explain_sentiment_scores(spark, sample_dir))
    *weights, intercept = best.objective.minimiser()
    counts = best.vectorizer.counts(best.test.text)
    contributions = pd.DataFrame(
        counts * weights, best.test.index, best.vectorizer.terms
    )
    assert list(result.raw_score) == pytest.approx(
        list(contributions.sum(axis=1) + intercept), abs=0.03
    )
    assert list(result.top_term.notna()) == list(counts.any(axis=1))
    for review_id, row in result.dropna().iterrows():
        review_contributions = contributions.loc[review_id]
        assert row.contribution == pytest.approx(
            review_contributions[row.top_term], abs=0.03
        )
        assert abs(row.contribution) == pytest.approx(
            review_contributions.abs().max(), abs=0.03
        )


def test_tokenization_is_locale_independent(spark):
    locale = spark._jvm.java.util.Locale
    icu = spark._jvm.com.ibm.icu.util.ULocale
    original_locale = icu.getDefault()
    texts = make_df(spark, [("I LIKE IT",), ("CAFÉ II",)], "text string")
    icu.setDefault(icu.forLanguageTag("tr-TR"))
    try:
        assert locale.getDefault().getLanguage() == "tr"
        for tokenizer in (features.whitespace_tokenizer, features.letter_tokenizer):
            tokens = features.build_token_stages(tokenizer, ["i", "it"]).transform(
                texts
            )
            assert collect_rows(tokens.select("filtered_tokens")) == [
                (["like"],),
                (["café", "ii"],),
            ]
        assert collect_rows(texts.select(lowercase("text"))) == [
            ("i like it",),
            ("café ii",),
        ]
    finally:
        icu.setDefault(original_locale)


def test_sentiment_weights(spark, sample_dir, best):
    weights_df = models.sentiment_model_weights(spark, sample_dir)
    assert_near_optimal(weights_df, best.vectorizer.terms, best.objective)


def test_yearly_sentiment_report(spark, sample_dir, best):
    years = pd.to_datetime(best.test.timestamp, unit="ms").dt.year.fillna(0)
    result = models.sentiment_model_report(spark, sample_dir)
    report = {row.year or 0: row for row in result.collect()}
    assert report.keys() == set(years)
    for year, rows in best.test.groupby(years):
        actual = report[year]
        classes = [
            (1, actual.positives, actual.true_positives),
            (0, actual.negatives, actual.true_negatives),
        ]
        for label, count, correct_count in classes:
            errors = (label - rows.probability[rows.label == label]).abs()
            assert count == len(errors)
            assert (errors < 0.495).sum() <= correct_count <= (errors < 0.505).sum()
        assert actual.auc == pytest.approx(
            exact.auc(rows.probability, rows.label), abs=0.02
        )


def test_mismatches_have_highest_disagreement(spark, sample_dir, best):
    result = to_indexed_pandas(models.rating_text_mismatches(spark, sample_dir))
    disagreement = (best.test.label - best.test.probability).abs()
    assert len(result) == 100
    assert (result.disagreement - disagreement[result.index]).abs().max() < 0.005
    assert (
        disagreement.drop(result.index).max() < disagreement[result.index].min() + 0.01
    )


def test_calibration_bands(spark, sample_dir, best):
    expected = best.test.groupby(np.floor(best.test.probability * 10) / 10)
    result = to_indexed_pandas(
        models.sentiment_calibration(spark, sample_dir), "band_start"
    )
    assert dict(result.review_count) == pytest.approx(dict(expected.size()), abs=2)
    mean_probability = dict(expected.probability.mean())
    assert dict(result.avg_probability) == pytest.approx(mean_probability, abs=0.01)
    assert result.positive_share @ result.review_count == pytest.approx(
        best.test.label.sum()
    )


def test_stored_reviews_are_scored_by_saved_model(spark, sample_dir, reviews, best):
    texts = reviews.text.dropna()
    result = to_indexed_pandas(models.score_stored_reviews(spark, sample_dir))
    assert list(result.index) == list(texts.index)
    assert (result.probability - best.probabilities(texts)).abs().max() < 0.005


def test_cross_validation(spark, sample_dir, best):
    folds = np.array([exact.bucket(review_id, 3) for review_id in best.examples.index])
    labels = best.examples.label.to_numpy()

    def compute_fold_auc(penalty, held_out):
        objective = exact.Objective(
            best.counts[~held_out], labels[~held_out], penalty, True
        )
        scores = exact.with_intercept(best.counts[held_out]) @ objective.minimiser()
        return exact.auc(scores, labels[held_out])

    result = to_indexed_pandas(
        models.tune_sentiment_model(spark, sample_dir), "penalty"
    )
    assert list(result.index) == [0.01, 0.1, 1]
    for penalty, mean_auc in result.mean_auc.items():
        expected = np.mean(
            [compute_fold_auc(penalty, folds == fold) for fold in range(3)]
        )
        assert mean_auc == pytest.approx(expected, abs=0.003)
    assert list(result.index[result.chosen]) == [result.mean_auc.idxmax()]


def test_streaming_sentiment_scores(spark, sample_dir, best):
    feed = pd.read_parquet(f"{sample_dir}/review_feed.parquet").dropna(subset="text")
    feed = feed.drop_duplicates("delivery_id").set_index("delivery_id").sort_index()
    result = to_indexed_pandas(
        streams.stream_sentiment_scores(spark, sample_dir), "delivery_id"
    )
    pd.testing.assert_series_equal(result.review_id, feed.review_id)
    assert (result.probability - best.probabilities(feed.text)).abs().max() < 0.005


def test_sentiment_with_training_only_vocabulary(spark, sample_dir, best, stop_words):
    training_texts = best.examples.text[best.examples.training]
    vectorizer = exact.Vectorizer(training_texts, exact.split_tokens, stop_words)
    reference = fit_reference_sentiment_model(best.examples, vectorizer)
    weights_df = model_steps.fit_sentiment_model(spark, sample_dir)
    assert_near_optimal(weights_df, reference.vectorizer.terms, reference.objective)
    predictions = to_indexed_pandas(model_steps.predict_sentiment(spark, sample_dir))
    pd.testing.assert_series_equal(
        predictions.probability, reference.test.probability, atol=0.005
    )
    assert list(exact.sigmoid(predictions.raw_score)) == pytest.approx(
        list(predictions.probability)
    )
    auc = model_steps.roc_auc(spark, sample_dir).first().auc
    assert auc == pytest.approx(exact.auc(predictions.probability, predictions.label))


@pytest.mark.parametrize(
    ("query", "penalty"),
    [(models.rating_model_weights, 0.1), (model_steps.fit_rating_model, 0)],
)
def test_rating_weights(spark, sample_dir, reviews, stop_words, query, penalty):
    train = reviews[reviews.training].dropna(
        subset=["text", "rating", "verified_purchase"]
    )
    vectorizer = exact.Vectorizer(train.text, exact.split_terms, stop_words)
    tf_idf = vectorizer.counts(train.text) * vectorizer.idf
    objective = exact.Objective(tf_idf, train.rating.to_numpy(), penalty, False)
    assert_near_optimal(query(spark, sample_dir), vectorizer.terms, objective)


def test_rating_regression(spark, sample_dir, reviews):
    test = reviews[~reviews.training].dropna(
        subset=["text", "rating", "verified_purchase"]
    )
    result = to_indexed_pandas(models.rating_regression(spark, sample_dir))
    pd.testing.assert_series_equal(result.rating, test.rating)
    assert np.isfinite(result.prediction).all()
    assert result.prediction.groupby(test.text).nunique().max() == 1
    assert exact.auc(result.prediction, test.label) > 0.58
    expected_rmse = np.sqrt(np.mean((result.prediction - result.rating) ** 2))
    assert result.rmse.unique() == pytest.approx([expected_rmse])


def test_reported_rmse_matches_predictions(spark, tiny_dir):
    result = to_indexed_pandas(model_steps.predict_rating(spark, tiny_dir))
    expected_rmse = np.sqrt(np.mean((result.prediction - result.rating) ** 2))
    assert_same_rows(
        model_steps.rmse(spark, tiny_dir),
        [(len(result), expected_rmse)],
        tolerance=1e-3,
    )


def test_estimated_ratings_outperform_mean_baseline(spark, sample_dir, reviews):
    texts = reviews.dropna(subset="text")
    result = to_indexed_pandas(models.estimate_missing_ratings(spark, sample_dir))
    expected = texts[texts.rating.isna() | ~texts.training]
    pd.testing.assert_series_equal(result.rating, expected.rating)
    assert ((result.role == "unrated") == result.rating.isna()).all()
    assert result.estimate.between(1, 5).all()
    mean_baseline = texts.rating[texts.training].mean()
    mse = ((result.estimate - result.rating) ** 2).mean()
    assert mse < 0.9 * ((mean_baseline - result.rating) ** 2).mean()


def test_estimates_ignore_case_stop_words_and_held_out_ratings(spark):
    original_rows = make_sentiment_reviews()
    perturbed_rows = [
        {
            **row,
            "text": (
                f"Don't {row['text'].upper()}" if row["rating"] == 1 else row["text"]
            ),
            "rating": row["rating"] if exact.bucket(row["review_id"]) < 80 else 3.0,
        }
        for row in original_rows
    ]
    original_estimates, perturbed_estimates = (
        rating.estimate_missing_ratings(make_df(spark, rows), ["don't"]).drop("rating")
        for rows in (original_rows, perturbed_rows)
    )
    assert_same_rows(original_estimates, perturbed_estimates.collect())


def test_topics_recover_synthetic_complaints_and_count_every_review(spark):
    # Synthetic reviews: two complaint topics, plus common words that positive reviews also use.
    topic_terms = [
        ["battery", "drains", "dead", "charge"],
        ["parcel", "late", "crushed", "lost"],
    ]
    rng = random.Random(5)
    complaints = [rng.choices(topic_terms[n % 3 == 0], k=8) for n in range(21_000)]
    texts = [(" ".join(["my phone", *words]), 1.0) for words in complaints]
    texts += [("my phone", 2.0)] * 7000 + [("my phone rocks", 5.0)] * 400
    rows = [
        make_review(n, text=text, rating=stars) for n, (text, stars) in enumerate(texts)
    ]
    topics = complaint_topics(
        make_df(spark, rows), ["my"], topics=2, leading_terms=4
    ).collect()
    assert [set(row.terms.split()) for row in topics[:2]] == [
        set(terms) for terms in topic_terms
    ]
    sizes = [(row.topic, row.review_count, row.review_share) for row in topics]
    assert sizes == [(1, 14_000, 0.5), (2, 7000, 0.25), (None, 7000, 0.25)]


def test_topics_cover_all_sample_complaints(spark, sample_dir, best):
    topics = models.complaint_topics(spark, sample_dir).collect()
    assert len({row.terms for row in topics}) == len(topics) > 5
    assert sum(row.review_count for row in topics) == (best.examples.label == 0).sum()
    assert sum(row.review_share for row in topics if row.topic) > 0.8


def test_empty_input_returns_no_topics(spark, empty_dir):
    assert models.complaint_topics(spark, empty_dir).collect() == []


def test_vocabulary_size_limit_breaks_ties_by_term(spark):
    texts = make_df(spark, [("d c b e e",), ("b c d a",)], "text string").repartition(2)
    settings = features.FeatureSettings(features.whitespace_tokenizer, size=2, min_df=2)
    assert collect_rows(features.fit_vocabulary(texts, [], settings)) == [
        ("b", 0, 2, 2),
        ("c", 1, 2, 2),
    ]


def test_model_save_load_round_trip(spark, tmp_path):
    df = make_df(spark, make_sentiment_reviews())
    model = rating.fit_rating_model(df, ["item1"])
    save_model(spark, model, str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"))
    assert features.get_vocabulary(loaded) == features.get_vocabulary(model)
    predictions = rating.predict_rating(loaded, df).select("review_id", "prediction")
    assert_same_rows(
        predictions, df.select("review_id", "rating").collect(), tolerance=1e-3
    )


def test_loading_incomplete_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))


def test_fits_intercept_only_without_common_terms(spark):
    rows = [
        make_review(n, text=f"word{n}", rating=5.0 if n % 4 else 1.0) for n in range(40)
    ]
    labels = [row["rating"] == 5 for row in rows if exact.bucket(row["review_id"]) < 80]
    log_odds = np.log(np.mean(labels) / (1 - np.mean(labels)))
    model = sentiment.fit_sentiment_model(make_df(spark, rows), [])
    assert_same_rows(term_weights(spark, model), [(None, log_odds)], tolerance=1e-6)


def test_single_class_has_probability_one_and_null_auc(spark):
    df = make_df(spark, [{**row, "rating": 5.0} for row in make_sentiment_reviews()])
    scored_df = sentiment.score_test_reviews(sentiment.fit_sentiment_model(df, []), df)
    assert set(collect_rows(scored_df.select("probability", "prediction"))) == {
        (1.0, 1)
    }
    assert metrics.roc_auc(metrics.with_roc_columns(scored_df)).first().auc is None


def test_fitting_without_training_data_raises(spark):
    with pytest.raises(NoTrainingDataError):
        sentiment.fit_sentiment_model(
            make_df(spark, [make_review(1, text="unrated")]), []
        )


def test_scoring_works_in_session_with_observed_metrics(spark):
    df = make_df(spark.newSession(), make_sentiment_reviews())
    df.observe(Observation(), F.count("*")).collect()
    assert sentiment.score_test_reviews(
        sentiment.fit_sentiment_model(df, []), df
    ).collect()


def test_train_test_split_is_random_without_key(spark):
    train, test = train_test_split(spark.range(1000), key=None)
    assert sorted(collect_rows(train) + collect_rows(test)) == list(zip(range(1000)))
    assert 150 < test.count() < 250


def test_metrics_match_known_values(spark):
    scored_df = make_df(
        spark, [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "label int, probability double"
    )
    assert collect_rows(metrics.roc_auc(metrics.with_roc_columns(scored_df))) == [
        (2, 2, 0.875)
    ]
    assert scored_df.agg(metrics.rmse("label", "probability")).first()[
        0
    ] == pytest.approx(0.13**0.5)
