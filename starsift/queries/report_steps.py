"""Individual report job steps, for verifying metrics or building new reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import times
from starsift.operators import totals
from starsift.plans import products, selection, timeline, words
from starsift.queries import _sql as sql
from starsift.queries._tables import load_reviews, table_path
from starsift.sources.inputs import read_legacy_reviews

_DISPLAY_COLUMNS = ("review_id", "parent_asin", "rating", "text", "verified_purchase")
_SELECT_DISPLAY_COLUMNS = f"SELECT {', '.join(_DISPLAY_COLUMNS)} FROM"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the display columns from legacy reviews, renamed to match the current schema."""
    return read_legacy_reviews(spark, table_path(data_dir, "legacy_reviews")).select(
        *_DISPLAY_COLUMNS
    )


PROJECT_COLUMNS_SQL = f"{_SELECT_DISPLAY_COLUMNS} {sql.LEGACY_REVIEWS}"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five reviews in ingestion order (by review ID)."""
    reviews_df = load_reviews(spark, data_dir).select(*_DISPLAY_COLUMNS)
    return selection.preview_rows(reviews_df, order_by=["review_id"])


PREVIEW_ROWS_SQL = f"{_SELECT_DISPLAY_COLUMNS} reviews ORDER BY review_id LIMIT 5"


def filter_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews of verified purchases."""
    return selection.filter_verified(load_reviews(spark, data_dir)).select(
        *_DISPLAY_COLUMNS
    )


FILTER_VERIFIED_SQL = f"{_SELECT_DISPLAY_COLUMNS} reviews WHERE verified_purchase"


def filter_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-star reviews with non-null text."""
    return selection.filter_rating(load_reviews(spark, data_dir)).select(
        *_DISPLAY_COLUMNS
    )


FILTER_RATING_SQL = (
    f"{_SELECT_DISPLAY_COLUMNS} reviews WHERE rating = 5 AND text IS NOT NULL"
)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reviews missing the rating, text or verified flag required by the rating model."""
    return selection.drop_incomplete(load_reviews(spark, data_dir)).select(
        *_DISPLAY_COLUMNS
    )


DROP_INCOMPLETE_SQL = f"{_SELECT_DISPLAY_COLUMNS} reviews WHERE {sql.IS_COMPLETE}"


def filter_rated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with both a rating and text, as required by the sentiment model."""
    return selection.filter_rated_text(load_reviews(spark, data_dir)).select(
        *_DISPLAY_COLUMNS
    )


FILTER_RATED_TEXT_SQL = f"{_SELECT_DISPLAY_COLUMNS} reviews WHERE {sql.HAS_RATED_TEXT}"


def review_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's reporting year in UTC."""
    return load_reviews(spark, data_dir).select(
        "review_id", times.review_year().alias("year")
    )


REVIEW_YEAR_SQL = f"SELECT review_id, {sql.YEAR} AS year FROM reviews"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of reviews."""
    return load_reviews(spark, data_dir).agg(F.count("*").alias("row_count"))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM reviews"


def total_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total word count across all reviews."""
    return words.total_word_count(load_reviews(spark, data_dir))


TOTAL_WORD_COUNT_SQL = f"""
SELECT CAST(coalesce(sum({sql.WORD_COUNT}), 0) AS BIGINT) AS total_word_count FROM reviews
"""


def verified_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count verified reviews per year, omitting years with none."""
    return timeline.verified_by_year(load_reviews(spark, data_dir))


VERIFIED_BY_YEAR_SQL = f"""
SELECT {sql.YEAR} AS year, count(*) AS verified_count
FROM reviews WHERE verified_purchase GROUP BY year
"""


def rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating and rating count per year."""
    return timeline.rating_by_year(load_reviews(spark, data_dir))


RATING_BY_YEAR_SQL = f"""
SELECT {sql.YEAR} AS year, avg(rating) AS avg_rating, count(rating) AS rating_count
FROM reviews GROUP BY year
"""


def join_yearly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine verified review counts and rating metrics with a full outer join on year."""
    verified_df = verified_by_year(spark, data_dir)
    ratings_df = rating_by_year(spark, data_dir)
    return timeline.join_yearly_metrics(verified_df, ratings_df)


JOIN_YEARLY_METRICS_SQL = f"""
SELECT * FROM ({VERIFIED_BY_YEAR_SQL}) FULL JOIN ({RATING_BY_YEAR_SQL}) USING (year)
"""


def attach_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the total word count across all reviews to each row of yearly rating metrics."""
    return totals.attach_total(
        rating_by_year(spark, data_dir), total_word_count(spark, data_dir)
    )


ATTACH_TOTAL_SQL = f"""
SELECT *, ({TOTAL_WORD_COUNT_SQL}) AS total_word_count FROM ({RATING_BY_YEAR_SQL})
"""


def reviews_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per product."""
    return products.reviews_by_product(load_reviews(spark, data_dir))


REVIEWS_BY_PRODUCT_SQL = (
    "SELECT parent_asin, count(*) AS review_count FROM reviews GROUP BY 1"
)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most-reviewed products."""
    return products.top_products(load_reviews(spark, data_dir))


TOP_PRODUCTS_SQL = f"{REVIEWS_BY_PRODUCT_SQL} ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10"


def restrict_to_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter reviews to the 10 most-reviewed products."""
    return products.restrict_to_top_products(load_reviews(spark, data_dir)).select(
        *_DISPLAY_COLUMNS
    )


RESTRICT_TO_TOP_PRODUCTS_SQL = (
    f"{_SELECT_DISPLAY_COLUMNS} {sql.top_product_rows('reviews')}"
)


def product_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and average rating per product and year."""
    return products.product_year_stats(load_reviews(spark, data_dir))


PRODUCT_YEAR_STATS_SQL = sql.product_years("reviews")


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort yearly product metrics in report order: by product and year, nulls first."""
    return product_year_stats(spark, data_dir).orderBy("parent_asin", "year")


SORT_REPORT_SQL = (
    f"{PRODUCT_YEAR_STATS_SQL} ORDER BY parent_asin NULLS FIRST, year NULLS FIRST"
)
