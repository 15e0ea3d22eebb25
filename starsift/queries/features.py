"""Queries for text model inputs: tokens, vocabulary, term vectors and the train/test split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import training
from starsift.models import features, rating, sentiment
from starsift.models.split import is_training
from starsift.plans.selection import drop_incomplete
from starsift.queries import _sql as sql
from starsift.queries._tables import (
    load_reviews,
    load_stop_words,
    load_texts,
    table_path,
)
from starsift.sources.scratch import scratch_path


def cleaned_review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize complete reviews for the rating model, removing punctuation and stop words."""
    examples = drop_incomplete(load_texts(spark, data_dir))
    return features.cleaned_tokens(examples, load_stop_words(spark, data_dir))


CLEANED_REVIEW_TOKENS_SQL = f"""
WITH cleaned AS (
    SELECT review_id, rating, {sql.CLEAN_TEXT} AS clean_text, {sql.tokens("clean_text")} AS tokens,
           (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
    FROM reviews WHERE {sql.IS_COMPLETE}
), filtered AS (
    SELECT *, [token FOR token IN tokens IF NOT list_contains(stop_list, token)] AS kept
    FROM cleaned)
SELECT review_id, rating, clean_text, CAST(len(tokens) AS INTEGER) AS token_count,
       CAST(len(kept) AS INTEGER) AS filtered_count,
       coalesce(array_to_string(kept, ' '), '') AS filtered_words
FROM filtered
"""


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sentiment vocabulary: the top terms that meet the minimum document frequency."""
    examples = sentiment.sentiment_examples(load_texts(spark, data_dir))
    return features.fit_vocabulary(
        examples, load_stop_words(spark, data_dir), sentiment.FEATURES
    )


REVIEW_VOCABULARY_SQL = sql.vocabulary(sql.CONTENT_TOKENS)


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment model's labeled term counts, one row per review and term."""
    examples = sentiment.sentiment_examples(load_texts(spark, data_dir))
    model = features.fit_features(
        examples, load_stop_words(spark, data_dir), sentiment.FEATURES
    )
    term_counts = features.explode_term_vectors(model, examples, ["review_id", "label"])
    return term_counts.select("review_id", "term", "term_count", "label")


REVIEW_TERM_COUNTS_SQL = f"""
SELECT review_id, term, CAST(count(*) AS INTEGER) AS term_count, label
FROM {sql.CONTENT_TOKENS} SEMI JOIN ({REVIEW_VOCABULARY_SQL}) USING (term) GROUP BY ALL
"""


def review_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating model's TF-IDF features, one row per complete review and term."""
    examples = drop_incomplete(load_texts(spark, data_dir))
    model = features.fit_features(
        examples, load_stop_words(spark, data_dir), rating.FULL_FEATURES
    )
    return features.explode_term_vectors(model, examples, ["review_id"])


REVIEW_TF_IDF_SQL = f"""
WITH cleaned AS (
    SELECT review_id, {sql.CLEAN_TEXT} AS clean_text FROM reviews WHERE {sql.IS_COMPLETE}
), counts AS (
    SELECT review_id, term, CAST(count(*) AS INTEGER) AS term_count
    FROM (SELECT review_id, unnest({sql.tokens("clean_text")}) AS term FROM cleaned)
    WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY review_id, term
), vocabulary AS (
    SELECT term, ln((SELECT count(*) + 1 FROM cleaned) / (count(*) + 1)) AS idf
    FROM counts GROUP BY term ORDER BY sum(term_count) DESC, term LIMIT 262144)
SELECT review_id, term, term_count, term_count * idf AS tf_idf
FROM counts JOIN vocabulary USING (term)
"""


def featurize_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure vocabulary coverage of each feed text, using features fitted on stored reviews."""
    model_path = scratch_path(spark, "features")
    training.fit_text_features(
        spark,
        table_path(data_dir, "reviews"),
        model_path,
        table_path(data_dir, "stop_words"),
    )
    output_path = scratch_path(spark, "coverage")
    return training.measure_feed_coverage(
        spark, table_path(data_dir, "review_feed"), model_path, output_path
    )


FEATURIZE_NEW_REVIEWS_SQL = f"""
WITH texts AS (SELECT * FROM {sql.DELIVERIES} WHERE text IS NOT NULL), tokens AS (
    SELECT delivery_id, term, term IN (SELECT term FROM ({REVIEW_VOCABULARY_SQL})) AS known
    FROM (SELECT delivery_id, unnest({sql.tokens("text")}) AS term FROM texts)
    WHERE term NOT IN (SELECT word FROM stop_words))
SELECT delivery_id, review_id, {sql.COVERAGE_AGGREGATES}
FROM texts LEFT JOIN tokens USING (delivery_id) GROUP BY delivery_id, review_id
"""


def index_verified_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the verified flag of complete reviews to string and index it by descending frequency."""
    indexed = features.index_verified_flag(
        drop_incomplete(load_reviews(spark, data_dir))
    )
    return indexed.select("review_id", "verified_purchase_str", "verified_index")


INDEX_VERIFIED_FLAG_SQL = f"""
SELECT review_id, verified_purchase_str,
       CAST(dense_rank() OVER (ORDER BY frequency DESC, verified_purchase_str) - 1 AS DOUBLE)
           AS verified_index
FROM (SELECT review_id, CAST(verified_purchase AS VARCHAR) AS verified_purchase_str,
             count(*) OVER (PARTITION BY verified_purchase) AS frequency
      FROM reviews WHERE {sql.IS_COMPLETE})
"""


def index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each review's product as a category index, ordered by descending frequency."""
    products = load_reviews(spark, data_dir).select("review_id", "parent_asin")
    return features.index_category(products, "parent_asin")


INDEX_CATEGORY_SQL = """
SELECT review_id, parent_asin, category_index
FROM reviews LEFT JOIN (
    SELECT parent_asin,
           CAST(row_number() OVER (ORDER BY count(*) DESC, parent_asin) - 1 AS DOUBLE)
               AS category_index
    FROM reviews WHERE parent_asin IS NOT NULL GROUP BY parent_asin) USING (parent_asin)
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review to the training or test set using a deterministic 80/20 split."""
    split_name = F.when(is_training(), "train").otherwise("test")
    return load_reviews(spark, data_dir).select("review_id", split_name.alias("split"))


TRAIN_TEST_SPLIT_SQL = f"""
SELECT review_id, CASE WHEN {sql.IS_TRAINING} THEN 'train' ELSE 'test' END AS split FROM reviews
"""
