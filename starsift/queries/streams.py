"""Queries that run each streaming job until all available input files are processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.jobs.training import train_sentiment_model
from starsift.queries import _sql as sql
from starsift.queries._tables import table_path
from starsift.sources.scratch import scratch_path
from starsift.streaming import products, records, sittings, summaries


def stream_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the yearly summary as review files arrive."""
    output_path = _run_stream_to_completion(
        spark, summaries.start_yearly_summary, table_path(data_dir, "reviews")
    )
    return summaries.read_yearly_summary(spark, output_path)


STREAM_YEARLY_SUMMARY_SQL = sql.yearly_summary("reviews")


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count words in review text as raw lines arrive."""
    output_path = _run_stream_to_completion(
        spark, summaries.start_word_counts, table_path(data_dir, "review_lines")
    )
    return summaries.read_word_counts(spark, output_path)


STREAM_WORD_COUNTS_SQL = f"""
WITH texts AS (SELECT text FROM {sql.PARSED_LINES} WHERE json_type(object, 'text') = 'VARCHAR')
SELECT * FROM {sql.word_counts("text", "texts")}
"""


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed delivery counts and average ratings by review date, excluding late arrivals."""
    output_path = _run_stream_to_completion(
        spark, summaries.start_daily_ratings, table_path(data_dir, "review_feed")
    )
    return summaries.read_daily_ratings(spark, output_path)


STREAM_DAILY_RATINGS_SQL = f"""
SELECT {sql.DAY} AS day, count(*) AS delivery_count,
       count(*) FILTER (verified_purchase) AS verified_count, avg(rating) AS avg_rating
FROM {sql.DELIVERIES} WHERE epoch_ms(published_at) - timestamp <= 168 * 3600000 GROUP BY day
"""


def stream_five_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming export of five-star feed deliveries with text and read it back."""
    output_path = _run_stream_to_completion(
        spark, records.start_five_star_export, table_path(data_dir, "review_feed")
    )
    return records.read_five_star_export(spark, output_path).select(
        "delivery_id",
        "review_id",
        "parent_asin",
        "user_id",
        "timestamp",
        "title",
        "text",
    )


STREAM_FIVE_STAR_EXPORT_SQL = f"""
SELECT delivery_id, review_id, parent_asin, user_id, timestamp, title, text
FROM {sql.DELIVERIES} WHERE rating = 5 AND text IS NOT NULL
"""


def stream_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version and version count of each review in the feed."""
    output_path = _run_stream_to_completion(
        spark, records.start_latest_reviews, table_path(data_dir, "review_feed")
    )
    columns = ["parent_asin", "rating", "text", "verified_purchase"]
    latest_df = records.read_latest_reviews(spark, output_path)
    return latest_df.select("review_id", "delivery_id", "version_count", *columns)


STREAM_LATEST_REVIEWS_SQL = f"""
SELECT review_id, delivery_id,
       (SELECT count(DISTINCT delivery_id) FROM review_feed WHERE review_id = newest.review_id)
           AS version_count,
       parent_asin, rating, text, verified_purchase
FROM {sql.LATEST_VERSIONS} AS newest
"""


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the all-time top 10 products by review count as new and updated reviews arrive."""
    input_paths = table_path(data_dir, "reviews"), table_path(data_dir, "review_feed")
    return products.read_top_products(
        spark,
        _run_stream_to_completion(spark, products.start_top_products, *input_paths),
    )


STREAM_TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, parent_asin) AS INTEGER) AS place,
       parent_asin, count(*) AS review_count, avg(rating) AS avg_rating
FROM {sql.CURRENT_REVIEWS} WHERE parent_asin IS NOT NULL GROUP BY parent_asin QUALIFY place <= 10
"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by feed delivery count in each seven-day sliding window."""
    output_path = _run_stream_to_completion(
        spark, products.start_trending_products, table_path(data_dir, "review_feed")
    )
    return products.read_trending_products(spark, output_path)


STREAM_TRENDING_PRODUCTS_SQL = f"""
SELECT period_start, {sql.place("period_start", "count(*) DESC, parent_asin")}, parent_asin,
       count(*) AS delivery_count, avg(rating) AS avg_rating
FROM (SELECT CAST(epoch_ms(epoch_ms(published_at)) AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6])
                 AS period_start,
             parent_asin, rating
      FROM {sql.DELIVERIES} WHERE parent_asin IS NOT NULL)
GROUP BY period_start, parent_asin QUALIFY place <= 10
"""


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize feed deliveries by user to identify reviewers who post in bursts."""
    output_path = _run_stream_to_completion(
        spark, sittings.start_sittings, table_path(data_dir, "review_feed")
    )
    return sittings.read_sittings(spark, output_path)


STREAM_REVIEWER_SESSIONS_SQL = """
WITH paused AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS pause
    FROM review_feed WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY timestamp)
                  AS sitting
    FROM paused)
SELECT user_id, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(DISTINCT review_id) AS review_count, count(DISTINCT parent_asin) AS product_count
FROM numbered GROUP BY user_id, sitting
"""


def stream_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on stored reviews and score the feed's review text as it arrives."""
    model_path = scratch_path(spark, "sentiment-model")
    train_sentiment_model(
        spark,
        table_path(data_dir, "reviews"),
        model_path,
        table_path(data_dir, "stop_words"),
    )
    feed_path = table_path(data_dir, "review_feed")
    output_path = _run_stream_to_completion(
        spark, records.start_sentiment_scores, feed_path, model_path
    )
    return records.read_sentiment_scores(spark, output_path)


def _run_stream_to_completion(
    spark: SparkSession, start_query: Callable[..., StreamingQuery], *input_paths: str
) -> str:
    """Run a streaming job over all available input files and return its output path."""
    output_path = scratch_path(spark, "stream")
    start_query(spark, *input_paths, output_path).awaitTermination()
    return output_path
