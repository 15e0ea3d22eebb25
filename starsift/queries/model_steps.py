"""Individual modeling steps, fitted on the training set only to prevent data leakage.

The main model queries fit their vocabulary on all examples. These queries fit it on the training
reviews alone, which simulates scoring new reviews written after the model was trained.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.models import features, metrics, rating, sentiment
from starsift.models.linear import term_weights
from starsift.models.split import train_test_split
from starsift.plans.selection import drop_incomplete
from starsift.queries import _sql as sql
from starsift.queries._tables import load_stop_words, load_texts


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sentiment vocabulary on the training set."""
    train, _ = _split_sentiment_examples(spark, data_dir)
    return features.fit_vocabulary(
        train, load_stop_words(spark, data_dir), sentiment.FEATURES
    )


FIT_VOCABULARY_SQL = sql.vocabulary(
    f"(SELECT * FROM {sql.CONTENT_TOKENS} WHERE {sql.IS_TRAINING})"
)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term counts for each test review using the training vocabulary."""
    train, test = _split_sentiment_examples(spark, data_dir)
    model = features.fit_features(
        train, load_stop_words(spark, data_dir), sentiment.FEATURES
    )
    return features.explode_term_vectors(model, test, ["review_id"])


TERM_COUNTS_SQL = f"""
SELECT review_id, term, CAST(count(*) AS INTEGER) AS term_count
FROM {sql.CONTENT_TOKENS} SEMI JOIN ({FIT_VOCABULARY_SQL}) USING (term)
WHERE NOT {sql.IS_TRAINING} GROUP BY review_id, term
"""


def featurize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the training vocabulary's coverage of each test review."""
    train, test = _split_sentiment_examples(spark, data_dir)
    stop_words = load_stop_words(spark, data_dir)
    model = features.fit_features(train, stop_words, sentiment.FEATURES)
    model_with_filter = features.with_filtered_tokens(model, stop_words)
    return features.vocabulary_coverage(model_with_filter, test, ["review_id"])


FEATURIZE_SQL = f"""
WITH tokens AS (
    SELECT *, term IN (SELECT term FROM ({FIT_VOCABULARY_SQL})) AS known FROM {sql.CONTENT_TOKENS})
SELECT review_id, {sql.COVERAGE_AGGREGATES}
FROM reviews LEFT JOIN tokens USING (review_id)
WHERE {sql.HAS_RATED_TEXT} AND NOT {sql.IS_TRAINING} GROUP BY review_id
"""


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set TF-IDF features for the compact rating model, using training set IDF."""
    train, test = train_test_split(drop_incomplete(load_texts(spark, data_dir)))
    model = features.fit_features(
        train, load_stop_words(spark, data_dir), rating.COMPACT_FEATURES
    )
    return features.explode_term_vectors(model, test, ["review_id"])


TF_IDF_SQL = f"""
WITH kept AS (
    SELECT review_id, {sql.IS_TRAINING} AS training FROM reviews WHERE {sql.IS_COMPLETE}
), terms AS (
    SELECT review_id, training, term FROM {sql.TERMS} JOIN kept USING (review_id)
), weights AS (
    SELECT term, ln((SELECT count(*) + 1 FROM kept WHERE training) / (review_count + 1)) AS idf
    FROM ({sql.vocabulary("(SELECT * FROM terms WHERE training)")}))
SELECT review_id, term, CAST(count(*) AS INTEGER) AS term_count, count(*) * idf AS tf_idf
FROM terms JOIN weights USING (term) WHERE NOT training GROUP BY review_id, term, idf
"""


def fit_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unregularized least squares on the compact vocabulary and return the term weights."""
    model, _ = _prepare_rating_experiment(spark, data_dir)
    return term_weights(spark, model)


def predict_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test set ratings with the unregularized compact model."""
    predictions = rating.predict_rating(*_prepare_rating_experiment(spark, data_dir))
    return predictions.select("review_id", "rating", "prediction")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the unregularized compact model."""
    predictions = predict_rating(spark, data_dir)
    return predictions.agg(
        F.count("*").alias("test_count"), metrics.rmse().alias("rmse")
    )


def fit_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sentiment model on the training set only and return the term weights."""
    return term_weights(spark, _train_sentiment_model(spark, data_dir))


def predict_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify test reviews with a sentiment model fitted on the training set only."""
    model = _train_sentiment_model(spark, data_dir)
    predictions = sentiment.score_test_reviews(model, load_texts(spark, data_dir))
    return predictions.select(
        "review_id", "label", "raw_score", "probability", "prediction"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact test AUC of a sentiment model fitted on the training set only."""
    return metrics.roc_auc(metrics.with_roc_columns(predict_sentiment(spark, data_dir)))


def _split_sentiment_examples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return train_test_split(sentiment.sentiment_examples(load_texts(spark, data_dir)))


def _train_sentiment_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    reviews = load_texts(spark, data_dir)
    stop_words = load_stop_words(spark, data_dir)
    return sentiment.fit_sentiment_model(reviews, stop_words, hide_test_texts=True)


def _prepare_rating_experiment(
    spark: SparkSession, data_dir: str
) -> tuple[PipelineModel, DataFrame]:
    examples = drop_incomplete(load_texts(spark, data_dir))
    model = rating.fit_rating_model(
        examples,
        load_stop_words(spark, data_dir),
        settings=rating.COMPACT_FEATURES,
        hide_test_texts=True,
    )
    return model, train_test_split(examples)[1]
