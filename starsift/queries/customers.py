"""Queries for reviewer behavior and helpful votes."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import training
from starsift.plans import customers
from starsift.queries import _sql as sql
from starsift.queries._tables import load_reviews, table_path
from starsift.sources.inputs import read_feed
from starsift.sources.scratch import scratch_path


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review activity, mean rating, helpful votes and word count per customer."""
    return customers.reviewer_profiles(load_reviews(spark, data_dir))


REVIEWER_PROFILES_SQL = f"""
SELECT user_id, count(*) AS review_count, count(DISTINCT parent_asin) AS product_count,
       avg(rating) AS avg_rating, count(*) FILTER (verified_purchase) AS verified_count,
       CAST(sum(coalesce(helpful_vote, 0)) AS BIGINT) AS helpful_votes,
       CAST(sum({sql.WORD_COUNT}) AS BIGINT) AS word_count
FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
"""


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with at least two reviewers in common."""
    return customers.co_reviewed_products(load_reviews(spark, data_dir))


CO_REVIEWED_PRODUCTS_SQL = """
WITH links AS (
    SELECT user_id, parent_asin, count(*) OVER (PARTITION BY parent_asin) AS audience
    FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id, parent_asin)
SELECT a.parent_asin AS product_a, b.parent_asin AS product_b, count(*) AS shared_reviewers,
       count(*) / (a.audience + b.audience - count(*)) AS overlap
FROM links AS a JOIN links AS b ON a.user_id = b.user_id AND a.parent_asin < b.parent_asin
GROUP BY product_a, product_b, a.audience, b.audience HAVING shared_reviewers >= 2
"""


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer and evaluate them against held-out reviews."""
    output_path = scratch_path(spark, "recommendations")
    return training.recommend_products(
        spark, table_path(data_dir, "reviews"), output_path
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention and mean rating for customer cohorts by first review year."""
    return customers.customer_cohorts(load_reviews(spark, data_dir))


CUSTOMER_COHORTS_SQL = f"""
WITH dated AS (
    SELECT user_id, rating, {sql.YEAR} AS year, min(year) OVER (PARTITION BY user_id) AS first_year
    FROM reviews WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
), cohorts AS (SELECT first_year, count(DISTINCT user_id) AS size FROM dated GROUP BY 1)
SELECT first_year, year, count(DISTINCT user_id) AS customers, count(*) AS review_count,
       avg(rating) AS avg_rating, customers / size AS retention
FROM dated JOIN cohorts USING (first_year) GROUP BY first_year, year, size
"""


def rating_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored reviews updated by the feed, grouped by old and new rating."""
    feed = read_feed(spark, table_path(data_dir, "review_feed"))
    return customers.rating_edits(load_reviews(spark, data_dir), feed)


RATING_EDITS_SQL = f"""
SELECT reviews.rating AS old_rating, edits.rating AS new_rating, count(*) AS review_count
FROM reviews JOIN {sql.LATEST_VERSIONS} AS edits USING (review_id) GROUP BY 1, 2
"""


def helpfulness_by_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize helpful votes by review length, image presence, rating and verified flag."""
    return customers.helpfulness_by_trait(load_reviews(spark, data_dir))


HELPFULNESS_BY_TRAIT_SQL = f"""
WITH traits AS (
    SELECT helpful_vote, unnest(['length', 'images', 'stars', 'verified']) AS trait,
           unnest([
               CASE WHEN words < 20 THEN 'short' WHEN words < 100 THEN 'medium' ELSE 'long' END,
               CASE WHEN len(images) > 0 THEN 'some' ELSE 'none' END,
               CASE WHEN rating IN (1, 2, 3, 4, 5) THEN printf('%.0f', rating) END,
               CAST(verified_purchase AS VARCHAR)]) AS value
    FROM (SELECT *, {sql.WORD_COUNT} AS words FROM reviews WHERE helpful_vote IS NOT NULL))
SELECT trait, value, count(*) AS review_count,
       avg(CAST(helpful_vote > 0 AS INTEGER)) AS voted_share, avg(helpful_vote) AS avg_votes
FROM traits GROUP BY trait, value
"""
