"""Queries for the rating, sentiment and topic models and their evaluation baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import training
from starsift.models import baselines, metrics, rating, sentiment, topics
from starsift.models.split import train_test_split
from starsift.queries import _sql as sql
from starsift.queries._tables import (
    load_reviews,
    load_stop_words,
    load_texts,
    table_path,
)
from starsift.sources.scratch import scratch_path


def rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set ratings from TF-IDF features and add the test RMSE as a column."""
    predictions, rmse = training.evaluate_rating_model(
        spark, *_job_paths(spark, data_dir)
    )
    return predictions.withColumn("rmse", F.lit(rmse).cast("double"))


def rating_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term weights, in stars, of a compact regularized rating model."""
    return training.train_rating_model(spark, *_job_paths(spark, data_dir))


def estimate_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from text for unrated reviews, and for held-out reviews as validation."""
    reviews = load_texts(spark, data_dir)
    return rating.estimate_missing_ratings(reviews, load_stop_words(spark, data_dir))


def sentiment_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test reviews as positive or negative and add the test AUC as a column."""
    predictions, auc = training.evaluate_sentiment_model(
        spark, *_job_paths(spark, data_dir)
    )
    return predictions.withColumn("auc", F.lit(auc).cast("double"))


def sentiment_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment model's term weights, as the change in log odds per occurrence."""
    return training.train_sentiment_model(spark, *_job_paths(spark, data_dir))


def sentiment_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sentiment model's correct predictions per class and its AUC for each year."""
    return sentiment.yearly_report(_score_test_reviews(spark, data_dir))


def sentiment_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment model's calibration curve on the test set, using ten bins."""
    return metrics.calibration_curve(_score_test_reviews(spark, data_dir))


def score_stored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a sentiment model, then score every review that has text, rated or not."""
    reviews_path, model_path, stop_words_path = _job_paths(spark, data_dir)
    training.train_sentiment_model(spark, reviews_path, model_path, stop_words_path)
    return training.score_reviews(
        spark, reviews_path, model_path, scratch_path(spark, "scores")
    )


def rating_text_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 held-out reviews whose predicted sentiment most contradicts their rating."""
    return sentiment.top_misclassifications(_score_test_reviews(spark, data_dir))


def explain_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test review's raw sentiment score and top contributing term."""
    reviews = load_texts(spark, data_dir)
    model = sentiment.fit_sentiment_model(reviews, load_stop_words(spark, data_dir))
    _, test = train_test_split(sentiment.sentiment_examples(reviews))
    explanations = sentiment.explain_scores(model, test)
    return explanations.select(
        "review_id", "label", "raw_score", "top_term", "contribution"
    )


def tune_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the sentiment model's regularization with three-fold cross-validation."""
    reviews = load_texts(spark, data_dir)
    return sentiment.cross_validate_penalties(reviews, load_stop_words(spark, data_dir))


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from negative reviews, with each topic's top terms and share."""
    return topics.complaint_topics(
        load_texts(spark, data_dir), load_stop_words(spark, data_dir)
    )


def rating_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the global, per-product and per-customer mean rating baselines."""
    return baselines.rating_baseline_rmse(load_reviews(spark, data_dir))


RATING_BASELINE_RMSE_SQL = f"""
WITH train AS (SELECT * FROM reviews WHERE {sql.IS_COMPLETE} AND {sql.IS_TRAINING}), predicted AS (
    SELECT rating, (SELECT avg(rating) FROM train) AS overall,
           (SELECT avg(rating) FROM train WHERE parent_asin = test.parent_asin) AS product,
           (SELECT avg(rating) FROM train WHERE user_id = test.user_id) AS customer
    FROM reviews AS test WHERE {sql.IS_COMPLETE} AND NOT {sql.IS_TRAINING})
SELECT 'overall' AS baseline, count(*) AS test_count, sqrt(avg((overall - rating) ** 2)) AS rmse
FROM predicted
UNION ALL
SELECT 'product', count(*), sqrt(avg((coalesce(product, overall) - rating) ** 2)) FROM predicted
UNION ALL
SELECT 'reviewer', count(*), sqrt(avg((coalesce(customer, overall) - rating) ** 2)) FROM predicted
"""


def sentiment_baseline_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact test AUC of the per-product and per-customer positive rate baselines."""
    return baselines.sentiment_baseline_auc(load_reviews(spark, data_dir))


SENTIMENT_BASELINE_AUC_SQL = f"""
WITH keyed AS (
    SELECT unnest(['product', 'reviewer']) AS baseline, unnest([parent_asin, user_id]) AS key,
           {sql.LABEL} AS label, {sql.IS_TRAINING} AS training
    FROM reviews WHERE {sql.HAS_RATED_TEXT}
), shares AS (
    SELECT baseline, key, (sum(label) + 1) / (count(*) + 2) AS share
    FROM keyed WHERE training GROUP BY baseline, key
), ranked AS (
    SELECT baseline, label, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM keyed LEFT JOIN shares USING (baseline, key) WHERE NOT training
    WINDOW by_score AS (PARTITION BY baseline ORDER BY coalesce(share, 0.5)))
SELECT baseline, count(*) FILTER (label = 1) AS positive_count,
       count(*) FILTER (label = 0) AS negative_count,
       (sum(mid_rank * label) - positive_count * (positive_count + 1) / 2)
       / nullif(positive_count * negative_count, 0) AS auc
FROM (VALUES ('product'), ('reviewer')) AS names(baseline) LEFT JOIN ranked USING (baseline)
GROUP BY baseline
"""


def _job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """Return the input, new scratch output and stop words paths, in training job argument order."""
    output_path = scratch_path(spark, "training")
    return (
        table_path(data_dir, "reviews"),
        output_path,
        table_path(data_dir, "stop_words"),
    )


def _score_test_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = load_texts(spark, data_dir)
    model = sentiment.fit_sentiment_model(reviews, load_stop_words(spark, data_dir))
    return sentiment.score_test_reviews(model, reviews)
