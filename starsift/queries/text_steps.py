"""Individual text processing steps, for inspecting the output of each transformation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import ratings, text
from starsift.models import features
from starsift.plans import words
from starsift.plans.selection import drop_incomplete
from starsift.queries import _sql as sql
from starsift.queries._tables import load_reviews, load_stop_words, table_path
from starsift.queries.records import RETURNS_AND_FAILURES_PATTERN
from starsift.sources.saved_counts import read_word_counts

_TOKENIZED = f"""(
    SELECT review_id, {sql.tokens("text")} AS tokens FROM reviews WHERE text IS NOT NULL)"""


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each review's text into one row per word, with its position."""
    return _select_per_review(
        spark, data_dir, F.posexplode(text.split_words("text")), "position", "word"
    )


SPLIT_WORDS_SQL = f"""
SELECT review_id, {sql.position("words")}, unnest(words) AS word
FROM (SELECT review_id, {sql.split_words("text")} AS words FROM reviews)
"""


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review's text, matching the normalization used for word counts."""
    return _select_per_review(spark, data_dir, text.lowercase("text"), "text")


LOWERCASE_SQL = f"SELECT review_id, {sql.lower('text')} AS text FROM reviews"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each review."""
    return _select_per_review(spark, data_dir, text.word_count("text"), "word_count")


WORD_COUNT_SQL = f"SELECT review_id, {sql.WORD_COUNT} AS word_count FROM reviews"


def register_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the word_count function in Spark SQL and use it to sum word counts per product."""
    text.register_word_count(spark)
    return spark.sql(
        "SELECT parent_asin, sum(word_count(text)) AS word_count FROM {reviews} GROUP BY 1",
        reviews=load_reviews(spark, data_dir),
    )


REGISTER_WORD_COUNT_SQL = f"""
SELECT parent_asin, CAST(sum({sql.WORD_COUNT}) AS BIGINT) AS word_count FROM reviews GROUP BY 1
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words across all reviews, with exact counts."""
    return words.top_words(words.word_frequencies(load_reviews(spark, data_dir)))


TOP_WORDS_SQL = f"""
SELECT * FROM {sql.word_counts("text", "reviews")} ORDER BY count DESC, word LIMIT 100
"""


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation from each review's text."""
    return _select_per_review(
        spark, data_dir, text.strip_punctuation("text"), "clean_text"
    )


STRIP_PUNCTUATION_SQL = f"SELECT review_id, {sql.CLEAN_TEXT} AS clean_text FROM reviews"


def text_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reviews that mention refunds, returns or product failures, regardless of rating."""
    return _select_per_review(
        spark, data_dir, F.col("text").rlike(RETURNS_AND_FAILURES_PATTERN), "matches"
    )


TEXT_MATCHES_SQL = f"""
SELECT review_id, regexp_matches(text, '{RETURNS_AND_FAILURES_PATTERN}') AS matches FROM reviews
"""


def flag_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each review's verified flag to a string for categorical indexing."""
    verified_str_col = F.col("verified_purchase").cast("string")
    return _select_per_review(
        spark, data_dir, verified_str_col, "verified_purchase_str"
    )


FLAG_TO_STRING_SQL = """
SELECT review_id, CAST(verified_purchase AS VARCHAR) AS verified_purchase_str FROM reviews
"""


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's sentiment label: 1 if positive, 0 if negative and null if unrated."""
    return _select_per_review(spark, data_dir, ratings.sentiment_label(), "label")


SENTIMENT_LABEL_SQL = f"SELECT review_id, {sql.LABEL} AS label FROM reviews"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's sentiment model tokens and their positions, including empty tokens."""
    exploded_tokens = F.posexplode("tokens").alias("position", "token")
    return _load_tokenized_reviews(spark, data_dir).select("review_id", exploded_tokens)


TOKENIZE_SQL = f"""
SELECT review_id, {sql.position("tokens")}, unnest(tokens) AS token FROM {_TOKENIZED}
"""


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each review's tokens, preserving order and duplicates."""
    exploded_tokens = F.posexplode("filtered_tokens").alias("position", "token")
    return _load_tokenized_reviews(spark, data_dir).select("review_id", exploded_tokens)


REMOVE_STOP_WORDS_SQL = f"""
SELECT review_id,
       CAST(row_number() OVER (PARTITION BY review_id ORDER BY position) - 1 AS INTEGER)
           AS position,
       token
FROM ({TOKENIZE_SQL}) WHERE token NOT IN (SELECT word FROM stop_words)
"""


def join_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each review's tokens into a single string for export."""
    joined_tokens = text.join_tokens("tokens").alias("words")
    return _load_tokenized_reviews(spark, data_dir).select("review_id", joined_tokens)


JOIN_TOKENS_SQL = f"""
SELECT review_id, coalesce(array_to_string(tokens, ' '), '') AS words FROM {_TOKENIZED}
"""


def drop_malformed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved word counts, dropping malformed entries."""
    return read_word_counts(spark, table_path(data_dir, "saved_counts"))


DROP_MALFORMED_COUNTS_SQL = f"SELECT word, count FROM {sql.SAVED_COUNTS} WHERE valid"


def trim_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved word before and after trimming surrounding quotes and commas."""
    trimmed_word = text.trim_token("word").alias("trimmed")
    return drop_malformed_counts(spark, data_dir).select("word", trimmed_word)


TRIM_TOKEN_SQL = (
    f"SELECT word, {sql.trimmed('word')} AS trimmed FROM ({DROP_MALFORMED_COUNTS_SQL})"
)


def _select_per_review(
    spark: SparkSession, data_dir: str, expr: Column, *aliases: str
) -> DataFrame:
    return load_reviews(spark, data_dir).select("review_id", expr.alias(*aliases))


def _load_tokenized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = features.build_token_stages(
        features.whitespace_tokenizer, load_stop_words(spark, data_dir)
    )
    return stages.transform(drop_incomplete(load_reviews(spark, data_dir), ["text"]))
