"""Product ranking, trend and rating queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs import reports
from starsift.plans import products
from starsift.queries import _sql as sql
from starsift.queries._tables import load_reviews, table_path
from starsift.sources.scratch import scratch_path

_DATED_REVIEWS = (
    "(SELECT * FROM reviews WHERE parent_asin IS NOT NULL AND timestamp IS NOT NULL)"
)


def top_product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly review counts and average ratings for the 10 most-reviewed products overall."""
    output_path = scratch_path(spark, "product-trends")
    return reports.write_top_product_trends(
        spark, table_path(data_dir, "reviews"), output_path
    )


TOP_PRODUCT_TRENDS_SQL = sql.product_years(sql.top_product_rows("reviews"))


def top_product_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words across all reviews of the 10 most-reviewed products."""
    output_path = scratch_path(spark, "product-words")
    return reports.write_top_product_words(
        spark, table_path(data_dir, "reviews"), output_path
    )


TOP_PRODUCT_WORDS_SQL = f"""
SELECT * FROM {sql.word_counts("text", sql.top_product_rows("reviews"))}
ORDER BY count DESC, word LIMIT 100
"""


def top_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the yearly summary, top product trends and top product words from the raw dump."""
    output_paths = (
        scratch_path(spark, name) for name in reports.ProductReports._fields
    )
    summary_df, trends_df, words_df = reports.write_product_reports(
        spark, table_path(data_dir, "review_lines"), *output_paths
    )
    summary_df = summary_df.withColumnsRenamed({"rating_count": "count"})
    trends_df = trends_df.withColumnsRenamed(
        {"parent_asin": "item", "yearly_count": "count"}
    )
    words_df = words_df.withColumnsRenamed({"word": "item"})
    return (
        trends_df.select(F.lit("trends").alias("report"), "*")
        .unionByName(
            summary_df.withColumn("report", F.lit("summary")), allowMissingColumns=True
        )
        .unionByName(
            words_df.withColumn("report", F.lit("words")), allowMissingColumns=True
        )
    )


TOP_PRODUCTS_REPORT_SQL = f"""
WITH dump AS {sql.PARSED_LINES}, chosen AS {sql.top_product_rows("dump")}
SELECT 'trends' AS report, parent_asin AS item, year, yearly_count AS count, avg_rating
FROM ({sql.product_years("chosen")})
UNION ALL BY NAME
SELECT 'summary' AS report, * RENAME (rating_count AS count) FROM ({sql.yearly_summary("dump")})
UNION ALL BY NAME
(SELECT 'words' AS report, word AS item, count FROM {sql.word_counts("text", "chosen")}
 ORDER BY count DESC, word LIMIT 100)
"""


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by review count, with the cumulative share of reviews at each rank."""
    return products.product_ranking(load_reviews(spark, data_dir))


PRODUCT_RANKING_SQL = """
SELECT parent_asin, count(*) AS review_count, row_number() OVER by_size AS place,
       sum(count(*)) OVER by_size / (SELECT count(*) FROM reviews) AS cumulative_share
FROM reviews GROUP BY parent_asin
WINDOW by_size AS (ORDER BY count(*) DESC, parent_asin NULLS FIRST)
"""


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review and reviewer counts, ratings and first/last timestamps per product."""
    return products.product_scorecard(load_reviews(spark, data_dir))


PRODUCT_SCORECARD_SQL = f"""
SELECT parent_asin, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count,
       count(*) FILTER (verified_purchase) AS verified_count, count(rating) AS rating_count,
       avg(rating) AS avg_rating, avg({sql.LABEL}) AS positive_share,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM reviews WHERE parent_asin IS NOT NULL GROUP BY parent_asin
"""


def product_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly product metrics with prior-year values and the cumulative average rating."""
    return products.product_year_trends(load_reviews(spark, data_dir))


PRODUCT_YEAR_TRENDS_SQL = f"""
WITH years AS ({sql.product_years(_DATED_REVIEWS)})
SELECT this.*, coalesce(before.yearly_count, 0) AS previous_count,
       before.avg_rating AS previous_avg_rating,
       (SELECT avg(rating) FROM reviews
        WHERE parent_asin = this.parent_asin AND {sql.YEAR} <= this.year) AS rating_to_date
FROM years AS this
LEFT JOIN years AS before ON before.parent_asin = this.parent_asin AND before.year = this.year - 1
"""


def top_products_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most-reviewed products for each year."""
    return products.top_products_per_year(load_reviews(spark, data_dir))


TOP_PRODUCTS_PER_YEAR_SQL = f"""
SELECT year, {sql.place("year", "yearly_count DESC, parent_asin")},
       parent_asin, yearly_count, avg_rating
FROM ({sql.product_years(_DATED_REVIEWS)}) QUALIFY place <= 10
"""


def variant_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each variant's rating with its product's other variants to find underperformers."""
    return products.variant_ratings(load_reviews(spark, data_dir))


VARIANT_RATINGS_SQL = """
WITH variants AS (
    SELECT parent_asin, asin, count(*) AS rating_count, avg(rating) AS avg_rating
    FROM reviews WHERE rating IS NOT NULL GROUP BY parent_asin, asin)
SELECT variants.*, count(*) AS other_count, avg(other.rating) AS other_avg_rating
FROM variants JOIN reviews AS other
  ON other.parent_asin = variants.parent_asin AND other.asin <> variants.asin
WHERE other.rating IS NOT NULL GROUP BY ALL
"""


def rating_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product's point-in-time average rating just before each review was written."""
    return products.rating_before_review(load_reviews(spark, data_dir))


RATING_BEFORE_REVIEW_SQL = f"""
SELECT review_id, parent_asin, rating, count(rating) OVER earlier AS earlier_count,
       avg(rating) OVER earlier AS earlier_avg_rating
FROM {_DATED_REVIEWS}
WINDOW earlier AS (
    PARTITION BY parent_asin ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a product's daily review count relative to the preceding 30 days."""
    return products.review_bursts(load_reviews(spark, data_dir))


REVIEW_BURSTS_SQL = f"""
WITH days AS (
    SELECT parent_asin, {sql.DAY} AS day, count(*) AS review_count, avg(rating) AS avg_rating,
           count(*) FILTER (verified_purchase) AS verified_count
    FROM {_DATED_REVIEWS} GROUP BY parent_asin, day HAVING review_count >= 5)
SELECT * FROM (
    SELECT parent_asin, day, review_count,
           (SELECT count(*) FROM reviews WHERE parent_asin = days.parent_asin
            AND {sql.DAY} BETWEEN days.day - 30 AND days.day - 1) AS prior_count,
           avg_rating, verified_count
    FROM days)
WHERE 6 * review_count > prior_count
"""


def product_rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month of the strongest change point in each product's ratings."""
    return products.rating_shifts(load_reviews(spark, data_dir))


PRODUCT_RATING_SHIFTS_SQL = f"""
WITH cuts AS (
    SELECT DISTINCT parent_asin, month,
           count(*) OVER before AS before_count, avg(rating) OVER before AS before_avg_rating,
           count(*) OVER after AS after_count, avg(rating) OVER after AS after_avg_rating
    FROM (SELECT parent_asin, {sql.MONTH} AS month, rating FROM {_DATED_REVIEWS} WHERE rating IS NOT NULL)
    WINDOW by_month AS (PARTITION BY parent_asin ORDER BY month),
           before AS (by_month RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
           after AS (by_month RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT *, abs(after_avg_rating - before_avg_rating) / sqrt(1 / before_count + 1 / after_count)
              AS strength
FROM cuts WHERE before_count >= 10 AND after_count >= 10
QUALIFY row_number() OVER (PARTITION BY parent_asin ORDER BY round(strength, 9) DESC, month) = 1
"""


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most helpful positive review and most helpful negative review."""
    return products.most_helpful_reviews(load_reviews(spark, data_dir))


MOST_HELPFUL_REVIEWS_SQL = f"""
SELECT parent_asin, {sql.LABEL} AS label, review_id, helpful_vote, rating, text
FROM reviews WHERE parent_asin IS NOT NULL AND {sql.HAS_RATED_TEXT}
QUALIFY row_number() OVER (
    PARTITION BY parent_asin, label ORDER BY helpful_vote DESC NULLS LAST, review_id) = 1
"""


def adjusted_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product ratings adjusted for reviewer bias and small sample sizes."""
    return products.adjusted_product_ratings(load_reviews(spark, data_dir))
