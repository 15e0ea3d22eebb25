"""Review volume and rating metrics over time.

Each report reduces the reviews to one row per period in a single aggregation. Subsequent windows
are unpartitioned because they only process the aggregated rows, regardless of input size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import alias_columns, sums
from starsift.functions.ratings import (
    STARS,
    mean_rating,
    rating_measures,
    rating_totals,
)
from starsift.functions.text import word_count
from starsift.functions.times import review_date, review_year
from starsift.plans.selection import drop_incomplete, filter_verified

SUMMARY_COLUMNS = ("timestamp", "verified_purchase", "rating", "text")


def yearly_summary(reviews: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Return yearly verified counts, mean ratings and rating counts, plus the overall word count.

    `verified_count` is null for a year without verified reviews. Reviews without a timestamp are
    grouped under a null year.
    """
    return summarize_yearly_totals(yearly_totals(reviews, time_zone))


def yearly_measures() -> dict[str, Column]:
    """Return the per-review expressions that are summed into yearly totals."""
    return {
        "review_count": F.lit(1).cast("long"),
        "verified_count": F.coalesce("verified_purchase", F.lit(False)).cast("long"),
        **rating_measures(),
        "word_count": word_count("text").cast("long"),
    }


def yearly_totals(reviews: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Sum `yearly_measures` by year. Supports batch and streaming DataFrames."""
    totals = {name: F.sum(measure) for name, measure in yearly_measures().items()}
    return reviews.groupBy(review_year(zone=time_zone).alias("year")).agg(
        *alias_columns(totals)
    )


def summarize_yearly_totals(totals: DataFrame) -> DataFrame:
    """Build the yearly summary from the sums of `yearly_measures`."""
    return (
        totals.withColumn(
            "total_word_count", F.sum("word_count").over(Window.partitionBy())
        )
        .filter(F.col("review_count") > 0)
        .select(
            "year",
            F.nullif("verified_count", F.lit(0)).alias("verified_count"),
            mean_rating().alias("avg_rating"),
            "rating_count",
            "total_word_count",
        )
        .orderBy("year")
    )


def verified_by_year(reviews: DataFrame) -> DataFrame:
    """Count verified reviews per year, omitting years with none."""
    return _aggregate_by_year(filter_verified(reviews), verified_count=F.count("*"))


def rating_by_year(reviews: DataFrame) -> DataFrame:
    """Compute the mean rating and rating count per year."""
    return _aggregate_by_year(
        reviews, avg_rating=F.avg("rating"), rating_count=F.count("rating")
    )


def join_yearly_metrics(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two DataFrames with a full outer join on `year`.

    The join is not null-safe, so null years do not match each other.
    """
    return left.join(right, "year", "full")


def verified_ratings_by_year(reviews: DataFrame) -> DataFrame:
    """Compute yearly counts and mean ratings for verified purchases and for all other reviews."""
    is_verified = F.coalesce("verified_purchase", F.lit(False))
    yearly_stats = _aggregate_by_year(
        reviews,
        verified_count=F.sum(F.when(is_verified, 1)),
        verified_avg_rating=F.avg(F.when(is_verified, F.col("rating"))),
        other_count=F.sum(F.when(~is_verified, 1)),
        other_avg_rating=F.avg(F.when(~is_verified, F.col("rating"))),
        review_count=F.count("*"),
    )
    share = F.col("review_count") / F.sum("review_count").over(Window.partitionBy())
    return yearly_stats.withColumn("year_share", share).drop("review_count")


def monthly_rating_trend(reviews: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Compute the review count and mean rating per month and over a rolling window ending in it."""
    monthly_totals = (
        drop_incomplete(reviews, ["timestamp"])
        .groupBy(F.trunc(review_date(), "month").alias("month"))
        .agg(F.count("*").alias("review_count"), *rating_totals())
    )
    month_index = F.year("month") * 12 + F.month("month")
    window = Window.orderBy(month_index).rangeBetween(1 - trailing_months, 0)
    return monthly_totals.select(
        "month",
        "review_count",
        mean_rating().alias("avg_rating"),
        F.sum("review_count").over(window).alias("trailing_count"),
        mean_rating(
            F.sum("rating_sum").over(window), F.sum("rating_count").over(window)
        ).alias("trailing_avg_rating"),
    )


def rating_breakdown(reviews: DataFrame) -> DataFrame:
    """Count reviews per star rating by year and verified flag, with subtotals and a grand total."""
    star_counts = {
        f"stars_{stars}": F.count_if(F.col("rating") == stars) for stars in STARS
    }
    # Pre-aggregate at the finest grain because the cube expands each input row into four.
    base_counts = reviews.groupBy(review_year().alias("year"), "verified_purchase").agg(
        F.count("*").alias("review_count"), *alias_columns(star_counts)
    )
    levels = F.lit(["year_verified", "year", "verified", "total"])
    return (
        base_counts.cube("year", "verified_purchase")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            *sums("review_count", *star_counts),
        )
        .select(
            "level",
            "year",
            "verified_purchase",
            "review_count",
            *star_counts,
            (F.col("review_count") - sum(map(F.col, star_counts))).alias("other_count"),
        )
    )


def _aggregate_by_year(reviews: DataFrame, **aggregates: Column) -> DataFrame:
    return reviews.groupBy(review_year().alias("year")).agg(*alias_columns(aggregates))
