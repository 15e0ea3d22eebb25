"""Jobs that fit, evaluate, save and apply the text models."""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.models import rating, sentiment
from starsift.models.features import (
    fit_features,
    vocabulary_coverage,
    with_filtered_tokens,
)
from starsift.models.linear import load_model, save_model, term_weights
from starsift.models.metrics import with_roc_columns, rmse, roc_auc
from starsift.models.recommendations import fit_recommender, with_hits
from starsift.models.split import train_test_split
from starsift.plans.selection import drop_incomplete, filter_rated_text
from starsift.sources import files
from starsift.sources.csv_files import write_csv
from starsift.sources.inputs import read_feed, read_reviews, read_stop_words
from starsift.sources.parquet import write_table
from starsift.sources.scratch import materialize

log = logging.getLogger(__name__)

_TRAINING_COLUMNS = ("review_id", "text", "rating", "verified_purchase")


class Evaluation(NamedTuple):
    """Test set predictions and the evaluation score, which is None if it cannot be computed."""

    predictions: DataFrame
    score: float | None


def evaluate_rating_model(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_words_path: str | None = None,
    vocabulary_size: int = rating.FULL_FEATURES.size,
    penalty: float = 0.0,
) -> Evaluation:
    """Predict ratings from TF-IDF features, log the test RMSE and write a new CSV directory."""
    files.require_path_absent(spark, output_path)
    examples = drop_incomplete(_read_for_training(spark, input_path))
    flag_counts = dict(
        examples.groupBy(F.col("verified_purchase").cast("string")).count().collect()
    )
    flags_by_frequency = sorted(
        flag_counts, key=lambda flag: (-flag_counts[flag], flag)
    )
    indexed_flags = [
        (flag, float(index)) for index, flag in enumerate(flags_by_frequency)
    ]
    log.info("Indexed verified flags, not used as a feature: %s", indexed_flags)

    feature_config = replace(rating.FULL_FEATURES, size=vocabulary_size)
    stop_words = read_stop_words(spark, stop_words_path)
    model = rating.fit_rating_model(
        examples,
        stop_words,
        penalty,
        feature_config,
        example_count=sum(flag_counts.values()),
    )
    _, test_df = train_test_split(examples)
    scored_df = rating.predict_rating(model, test_df).select(
        "review_id", "rating", "prediction"
    )
    predictions = materialize(scored_df, "rating-predictions")

    test_rmse = predictions.agg(rmse()).first()[0]
    log.info("Test RMSE: %s", test_rmse)
    write_csv(predictions.select("rating", "prediction"), output_path, overwrite=False)
    return Evaluation(predictions, test_rmse)


def evaluate_sentiment_model(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_words_path: str | None = None,
    penalty: float = sentiment.L2_PENALTY,
    single_file: bool = True,
) -> Evaluation:
    """Classify reviews as positive or negative, log the test AUC and write the test rows as CSV.

    With `single_file`, one task writes the entire output; disable it for large exports.
    """
    files.require_disjoint_paths(spark, output_path, input_path, stop_words_path)
    reviews = _read_for_training(spark, input_path)
    model = sentiment.fit_sentiment_model(
        reviews, read_stop_words(spark, stop_words_path), penalty
    )
    scored_df = sentiment.score_test_reviews(model, reviews).drop("raw_score")
    predictions = materialize(scored_df, "sentiment-predictions")

    metrics = roc_auc(with_roc_columns(predictions)).first()
    log.info("Test AUC: %s", metrics.auc)
    write_csv(predictions, output_path, overwrite=True, single_file=single_file)
    return Evaluation(predictions, metrics.auc)


def train_sentiment_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    stop_words_path: str | None = None,
    penalty: float = sentiment.L2_PENALTY,
) -> DataFrame:
    """Fit the sentiment model, save it with its vocabulary to a new path and return its weights."""
    files.require_path_absent(spark, model_path)
    reviews = _read_for_training(spark, input_path)
    model = sentiment.fit_sentiment_model(
        reviews, read_stop_words(spark, stop_words_path), penalty
    )
    save_model(spark, model, model_path)
    return term_weights(spark, model)


def train_rating_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    stop_words_path: str | None = None,
    penalty: float = rating.COMPACT_L2_PENALTY,
) -> DataFrame:
    """Fit a compact, regularized rating model, save it to a new path and return its weights."""
    files.require_path_absent(spark, model_path)
    model = rating.fit_rating_model(
        drop_incomplete(_read_for_training(spark, input_path)),
        read_stop_words(spark, stop_words_path),
        penalty,
        rating.COMPACT_FEATURES,
        hide_test_texts=True,
    )
    save_model(spark, model, model_path)
    return term_weights(spark, model)


def score_reviews(
    spark: SparkSession, input_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Apply a saved rating or sentiment model to every review with text and write a new table."""
    files.require_path_absent(spark, output_path)
    model = load_model(spark, model_path)
    columns = ["review_id", "parent_asin", "rating", "text"]
    reviews = drop_incomplete(
        read_reviews(spark, input_path, columns, spread=True), ["text"]
    )
    is_classifier = isinstance(model.stages[-1], LogisticRegressionModel)
    predict = sentiment.predict_sentiment if is_classifier else rating.predict_rating
    return write_table(predict(model, reviews).drop("text", "words"), output_path)


def fit_text_features(
    spark: SparkSession,
    input_path: str,
    features_path: str,
    stop_words_path: str | None = None,
) -> None:
    """Fit the sentiment tokenizer, stop word filter and vocabulary and save them as a pipeline."""
    files.require_path_absent(spark, features_path)
    examples = filter_rated_text(
        read_reviews(spark, input_path, ["rating", "text"], spread=True)
    )
    stop_words = read_stop_words(spark, stop_words_path)
    feature_model = fit_features(examples, stop_words, sentiment.FEATURES)
    save_model(spark, with_filtered_tokens(feature_model, stop_words), features_path)


def measure_feed_coverage(
    spark: SparkSession, feed_path: str, features_path: str, output_path: str
) -> DataFrame:
    """Write the saved feature model's vocabulary coverage for each delivery that has text."""
    files.require_disjoint_paths(spark, output_path, feed_path, features_path)
    feed = drop_incomplete(read_feed(spark, feed_path), ["text"])
    feature_model = load_model(spark, features_path)
    # Deduplicate last, so that only five numeric columns are shuffled instead of the text.
    coverage = vocabulary_coverage(
        feature_model, feed, ["delivery_id", "review_id"]
    ).distinct()
    return write_table(coverage, output_path, overwrite=True)


def recommend_products(
    spark: SparkSession, input_path: str, output_path: str, n: int = 10
) -> DataFrame:
    """Recommend new products to every customer and log the hit count on held-out reviews.

    Recommendations are generated from the training split only and written to a new table.
    """
    files.require_path_absent(spark, output_path)
    columns = ["review_id", "user_id", "parent_asin", "rating", "timestamp"]
    train_df, test_df = train_test_split(
        read_reviews(spark, input_path, columns, reread=True)
    )
    recommender = fit_recommender(train_df)
    recommendations = write_table(
        with_hits(recommender.recommend(n), test_df), output_path
    )
    baseline = with_hits(recommender.most_popular(n), test_df)
    hit_counts = (df.filter("hit").count() for df in (recommendations, baseline))
    log.info("Hits: %d, against %d for the most popular products", *hit_counts)
    return recommendations


def _read_for_training(spark: SparkSession, path: str) -> DataFrame:
    """Read the training columns, prepared for the repeated scans that fitting requires."""
    return read_reviews(spark, path, _TRAINING_COLUMNS, reread=True, spread=True)
