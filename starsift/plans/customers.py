"""Customer behavior analyses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import sums
from starsift.functions.ratings import STARS, mean_rating, rating_totals
from starsift.functions.text import word_count
from starsift.functions.times import MINUTE_MS, review_year
from starsift.operators.overlaps import find_overlapping_sets
from starsift.operators.sessions import with_session_start
from starsift.operators.versions import VERSION_COLUMNS, get_latest_versions
from starsift.plans.selection import drop_incomplete

SESSION_GAP_MS = 30 * MINUTE_MS


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Aggregate activity, mean rating, verified reviews, helpful votes and words per customer."""
    return (
        drop_incomplete(reviews, ["user_id"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("review_count"),
            F.count_distinct("parent_asin").alias("product_count"),
            F.avg("rating").alias("avg_rating"),
            F.count_if("verified_purchase").alias("verified_count"),
            F.coalesce(F.sum("helpful_vote"), F.lit(0)).alias("helpful_votes"),
            F.sum(word_count("text")).alias("word_count"),
        )
    )


def customer_cohorts(reviews: DataFrame) -> DataFrame:
    """Compute yearly activity and retention for customer cohorts defined by first review year.

    This shows whether a rating trend is driven by new customers or by changes in existing ones.
    """
    active_years = (
        drop_incomplete(reviews, ["user_id", "timestamp"])
        .groupBy("user_id", review_year().alias("year"))
        .agg(F.count("*").alias("review_count"), *rating_totals())
        .withColumn("first_year", F.min("year").over(Window.partitionBy("user_id")))
    )
    cohort_size = F.max("customers").over(Window.partitionBy("first_year"))
    return (
        active_years.groupBy("first_year", "year")
        .agg(
            F.count("*").alias("customers"),
            *sums("review_count"),
            mean_rating(F.sum("rating_sum"), F.sum("rating_count")).alias("avg_rating"),
        )
        .withColumn("retention", F.col("customers") / cohort_size)
    )


def rating_edits(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """Count reviews by stored rating and latest feed rating, including unchanged ratings."""
    latest = get_latest_versions(
        feed.select(*VERSION_COLUMNS, F.col("rating").alias("new_rating"))
    )
    return (
        reviews.select("review_id", F.col("rating").alias("old_rating"))
        .join(latest, "review_id")
        .groupBy("old_rating", "new_rating")
        .agg(F.count("*").alias("review_count"))
    )


def helpfulness_by_trait(reviews: DataFrame) -> DataFrame:
    """Summarize helpful votes by review length, image presence, star rating and verified status.

    Votes are heavy-tailed, so the share of reviews with any vote is reported alongside the mean.
    """
    num_words = F.col("words")
    length = (
        F.when(num_words < 20, "short")
        .when(num_words < 100, "medium")
        .otherwise("long")
    )
    eligible = drop_incomplete(reviews, ["helpful_vote"]).withColumn(
        "words", word_count("text")
    )
    traits = eligible.select(
        "helpful_vote",
        length.alias("length"),
        F.when(F.array_size("images") > 0, "some").otherwise("none").alias("images"),
        F.when(F.col("rating").isin(*STARS), F.floor("rating").cast("string")).alias(
            "stars"
        ),
        F.col("verified_purchase").cast("string").alias("verified"),
    )
    return (
        traits.unpivot("helpful_vote", None, "trait", "value")
        .groupBy("trait", "value")
        .agg(
            F.count("*").alias("review_count"),
            F.avg((F.col("helpful_vote") > 0).cast("int")).alias("voted_share"),
            F.avg("helpful_vote").alias("avg_votes"),
        )
    )


def co_reviewed_products(reviews: DataFrame) -> DataFrame:
    """Find product pairs with at least two reviewers in common.

    `overlap` is the Jaccard similarity of the two products' reviewer sets.
    """
    return find_overlapping_sets(
        reviews, set_column="parent_asin", member_column="user_id"
    ).toDF("product_a", "product_b", "shared_reviewers", "overlap")


def sittings(activity: DataFrame) -> DataFrame:
    """Group each customer's reviews into sessions with gaps of at most 30 minutes.

    `activity` must hold distinct rows of `user_id`, `timestamp`, `review_id` and `parent_asin`.
    """
    events = with_session_start(activity, "user_id", "timestamp", SESSION_GAP_MS)
    return events.groupBy(
        "user_id", F.col("session_start").alias("first_timestamp")
    ).agg(
        F.max("timestamp").alias("last_timestamp"),
        F.count_distinct("review_id").alias("review_count"),
        F.count_distinct("parent_asin").alias("product_count"),
    )
