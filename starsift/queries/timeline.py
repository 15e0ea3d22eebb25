"""Time series queries for review volume and ratings."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import reports
from starsift.plans import timeline
from starsift.queries import _sql as sql
from starsift.queries._tables import load_reviews, table_path
from starsift.sources.scratch import scratch_path


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verified count, average rating and rating count by year, plus overall word count."""
    output_path = scratch_path(spark, "yearly-summary")
    return reports.write_yearly_summary(
        spark, table_path(data_dir, "reviews"), output_path
    )


YEARLY_SUMMARY_SQL = sql.yearly_summary("reviews")


def refresh_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored yearly summary with new and updated reviews from the feed."""
    return reports.refresh_yearly_summary(
        spark,
        table_path(data_dir, "reviews"),
        table_path(data_dir, "review_feed"),
        scratch_path(spark, "stored-summary"),
    )


REFRESH_YEARLY_SUMMARY_SQL = sql.yearly_summary(sql.CURRENT_REVIEWS)


def verified_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly counts and average ratings of verified reviews with all other reviews."""
    return timeline.verified_ratings_by_year(load_reviews(spark, data_dir))


VERIFIED_RATINGS_BY_YEAR_SQL = f"""
SELECT {sql.YEAR} AS year,
       nullif(count(*) FILTER (verified_purchase), 0) AS verified_count,
       avg(rating) FILTER (verified_purchase) AS verified_avg_rating,
       nullif(count(*) FILTER (verified_purchase IS NOT TRUE), 0) AS other_count,
       avg(rating) FILTER (verified_purchase IS NOT TRUE) AS other_avg_rating,
       count(*) / (SELECT count(*) FROM reviews) AS year_share
FROM reviews GROUP BY year
"""


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts and average ratings per month and over a trailing 12-month window."""
    return timeline.monthly_rating_trend(load_reviews(spark, data_dir))


MONTHLY_RATING_TREND_SQL = f"""
SELECT DISTINCT month,
       count(*) OVER (PARTITION BY month) AS review_count,
       avg(rating) OVER (PARTITION BY month) AS avg_rating,
       count(*) OVER twelve_months AS trailing_count,
       avg(rating) OVER twelve_months AS trailing_avg_rating
FROM (SELECT {sql.MONTH} AS month, rating FROM reviews WHERE timestamp IS NOT NULL)
WINDOW twelve_months AS (ORDER BY month RANGE INTERVAL 11 MONTH PRECEDING)
"""


def rating_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating distributions by year and verified flag, with subtotals and a grand total."""
    return timeline.rating_breakdown(load_reviews(spark, data_dir))


RATING_BREAKDOWN_SQL = f"""
SELECT CASE grouping(year, verified_purchase)
           WHEN 0 THEN 'year_verified' WHEN 1 THEN 'year' WHEN 2 THEN 'verified' ELSE 'total'
       END AS level,
       year, verified_purchase, count(*) AS review_count,
       count(*) FILTER (rating = 1) AS stars_1, count(*) FILTER (rating = 2) AS stars_2,
       count(*) FILTER (rating = 3) AS stars_3, count(*) FILTER (rating = 4) AS stars_4,
       count(*) FILTER (rating = 5) AS stars_5,
       count(*) FILTER (rating IS NULL OR rating NOT IN (1, 2, 3, 4, 5)) AS other_count
FROM (SELECT {sql.YEAR} AS year, verified_purchase, rating FROM reviews)
GROUP BY CUBE (year, verified_purchase) HAVING count(*) > 0
"""
