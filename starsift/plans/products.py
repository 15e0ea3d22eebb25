"""Product rankings, trends and ratings.

Reviews can be heavily skewed toward one product. Windows partitioned by product therefore run only
on yearly, monthly or daily aggregates; finer-grained data goes through the skew-safe operators.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import comparable, alias_columns
from starsift.functions.ratings import (
    mean_rating,
    rating_measures,
    rating_totals,
    sentiment_label,
)
from starsift.functions.times import review_date, review_year
from starsift.operators.effects import fit_item_effects
from starsift.operators.ranking import first_per_group, rank_by_frequency, top_per_group
from starsift.operators.running_totals import with_preceding_totals
from starsift.operators.skew import with_group_totals
from starsift.operators.totals import attach_total
from starsift.plans.selection import drop_incomplete
from starsift.sources.scratch import materialize

TREND_COLUMNS = ("parent_asin", "timestamp", "rating")


def reviews_by_product(reviews: DataFrame) -> DataFrame:
    """Count reviews per product. Reviews with a null product form their own group."""
    return reviews.groupBy("parent_asin").agg(F.count("*").alias("review_count"))


def top_products(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most-reviewed products, breaking ties by product key with nulls first."""
    return (
        reviews_by_product(reviews)
        .orderBy(F.desc("review_count"), "parent_asin")
        .limit(k)
    )


def restrict_to_top_products(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Keep reviews of the top `k` products. A null key can rank among them but matches no rows."""
    top_product_ids = top_products(reviews, k).select("parent_asin")
    return reviews.join(F.broadcast(top_product_ids), "parent_asin", "left_semi")


def product_year_stats(reviews: DataFrame) -> DataFrame:
    """Compute review count (including unrated reviews) and mean rating per product and year."""
    return reviews.groupBy("parent_asin", review_year().alias("year")).agg(
        F.count("*").alias("yearly_count"), F.avg("rating").alias("avg_rating")
    )


def top_product_trends(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return yearly review counts and mean ratings for the `k` most-reviewed products overall."""
    return product_year_stats(restrict_to_top_products(reviews, k)).orderBy(
        "parent_asin", "year"
    )


def top_products_per_year(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most-reviewed products of each year."""
    stats = product_year_stats(drop_incomplete(reviews, ["parent_asin", "timestamp"]))
    return top_per_group(
        stats, ["year"], [F.desc("yearly_count"), "parent_asin"], k
    ).select("year", "place", "parent_asin", "yearly_count", "avg_rating")


def product_ranking(reviews: DataFrame) -> DataFrame:
    """Rank all products by review count and compute their cumulative share of reviews."""
    ranked = rank_by_frequency(
        reviews_by_product(reviews), "review_count", "parent_asin"
    )
    cumulative_count = F.col("count_ahead") + F.col("review_count")
    return attach_total(ranked, reviews.agg(F.count("*").alias("all_reviews"))).select(
        "parent_asin",
        "review_count",
        (F.col("keys_ahead") + 1).alias("place"),
        (cumulative_count / F.col("all_reviews")).alias("cumulative_share"),
    )


def product_scorecard(reviews: DataFrame) -> DataFrame:
    """Summarize volume, reviewers, verified reviews, ratings and active period per product."""
    return (
        drop_incomplete(reviews, ["parent_asin"])
        .groupBy("parent_asin")
        .agg(
            F.count("*").alias("review_count"),
            F.count_distinct("user_id").alias("reviewer_count"),
            F.count_if("verified_purchase").alias("verified_count"),
            F.count("rating").alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
            F.avg(sentiment_label()).alias("positive_share"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def product_year_trends(reviews: DataFrame) -> DataFrame:
    """Return yearly product stats with prior calendar year values and cumulative mean rating."""
    yearly_stats = (
        drop_incomplete(reviews, ["parent_asin", "timestamp"])
        .groupBy("parent_asin", review_year().alias("year"))
        .agg(F.count("*").alias("yearly_count"), *rating_totals())
        .withColumn("avg_rating", mean_rating())
    )
    window = Window.partitionBy("parent_asin").orderBy("year")
    prior_year_window = window.rangeBetween(-1, -1)
    return yearly_stats.select(
        "parent_asin",
        "year",
        "yearly_count",
        "avg_rating",
        F.coalesce(F.max("yearly_count").over(prior_year_window), F.lit(0)).alias(
            "previous_count"
        ),
        F.max("avg_rating").over(prior_year_window).alias("previous_avg_rating"),
        mean_rating(
            F.sum("rating_sum").over(window), F.sum("rating_count").over(window)
        ).alias("rating_to_date"),
    )


def variant_ratings(reviews: DataFrame) -> DataFrame:
    """Compare each variant's mean rating with the rest of its product, if it has other variants."""
    variants = (
        drop_incomplete(reviews, ["parent_asin", "asin", "rating"])
        .groupBy("parent_asin", "asin")
        .agg(*rating_totals())
    )
    variants_with_totals = with_group_totals(
        materialize(variants, "variants"),
        ["parent_asin"],
        "variants",
        product_count=F.sum("rating_count"),
        product_sum=F.sum("rating_sum"),
    )
    other_count = F.col("product_count") - F.col("rating_count")
    other_sum = F.col("product_sum") - F.col("rating_sum")
    return variants_with_totals.filter(F.col("variants") > 1).select(
        "parent_asin",
        "asin",
        "rating_count",
        mean_rating().alias("avg_rating"),
        other_count.alias("other_count"),
        mean_rating(other_sum, other_count).alias("other_avg_rating"),
    )


def rating_before_review(reviews: DataFrame) -> DataFrame:
    """Return the count and mean of the product's strictly earlier ratings for each dated review."""
    dated = drop_incomplete(reviews, ["parent_asin", "timestamp"]).select(
        "review_id",
        "parent_asin",
        "timestamp",
        "rating",
        *alias_columns(rating_measures())
    )
    history = with_preceding_totals(
        dated,
        keys=["parent_asin"],
        order=["timestamp"],
        totals={"earlier_count": "rating_count", "earlier_sum": "rating_sum"},
        row_id="review_id",
    )
    return history.select(
        "review_id",
        "parent_asin",
        "rating",
        "earlier_count",
        mean_rating("earlier_sum", "earlier_count").alias("earlier_avg_rating"),
    )


def review_bursts(
    reviews: DataFrame, min_reviews: int = 5, factor: int = 5, prior_days: int = 30
) -> DataFrame:
    """Find days when a product's review count exceeds `factor` times its trailing daily mean."""
    daily_stats = (
        drop_incomplete(reviews, ["parent_asin", "timestamp"])
        .groupBy("parent_asin", review_date().alias("day"))
        .agg(
            F.count("*").alias("review_count"),
            F.avg("rating").alias("avg_rating"),
            F.count_if("verified_purchase").alias("verified_count"),
        )
    )
    prior_window = (
        Window.partitionBy("parent_asin")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-prior_days, -1)
    )
    count = F.col("review_count")
    return (
        daily_stats.withColumn(
            "prior_count", F.coalesce(F.sum(count).over(prior_window), F.lit(0))
        )
        .filter(
            (count >= min_reviews)
            & (count * prior_days > F.col("prior_count") * factor)
        )
        .select(
            "parent_asin", "day", count, "prior_count", "avg_rating", "verified_count"
        )
    )


def rating_shifts(reviews: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Find the month that marks the strongest change point in each product's ratings.

    This can reveal a bad batch or a firmware fix. `strength` is the difference between the before
    and after means, weighted by their sample sizes; dividing it by the ratings' standard deviation
    gives the t statistic. Both sides need `min_ratings`, and ties go to the earlier month.
    """
    monthly_totals = (
        drop_incomplete(reviews, ["parent_asin", "timestamp", "rating"])
        .groupBy("parent_asin", F.trunc(review_date(), "month").alias("month"))
        .agg(*rating_totals())
    )
    month_window = Window.partitionBy("parent_asin").orderBy("month")
    prior_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.sum("rating_count")
    total = F.sum("rating_sum")
    n_before = count.over(prior_window)
    n_after = count.over(full_window) - count.over(prior_window)
    before_mean = mean_rating(total.over(prior_window), n_before)
    after_mean = mean_rating(
        total.over(full_window) - total.over(prior_window), n_after
    )
    change_points = monthly_totals.select(
        "parent_asin",
        "month",
        n_before.alias("before_count"),
        before_mean.alias("before_avg_rating"),
        n_after.alias("after_count"),
        after_mean.alias("after_avg_rating"),
        (F.abs(after_mean - before_mean) / F.sqrt(1 / n_before + 1 / n_after)).alias(
            "strength"
        ),
    ).filter(F.least("before_count", "after_count") >= min_ratings)
    return first_per_group(
        change_points, ["parent_asin"], [comparable("strength").desc(), "month"]
    )


def most_helpful_reviews(reviews: DataFrame) -> DataFrame:
    """Return each product's top-voted positive and critical review, breaking ties by lowest ID."""
    candidates = drop_incomplete(reviews, ["parent_asin", "rating", "text"]).select(
        "parent_asin",
        sentiment_label().alias("label"),
        "review_id",
        "helpful_vote",
        "rating",
        "text",
    )
    order = [F.desc_nulls_last("helpful_vote"), "review_id"]
    return first_per_group(candidates, ["parent_asin", "label"], order)


def adjusted_product_ratings(reviews: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Adjust product ratings for reviewer bias and small sample sizes.

    The regularization `penalty` acts like that many extra reviews at the global mean.
    """
    ratings = drop_incomplete(reviews, ["parent_asin", "user_id", "rating"]).select(
        F.col("parent_asin").alias("item"),
        F.col("user_id").alias("rater"),
        F.col("rating").alias("value"),
    )
    return fit_item_effects(ratings, penalty).toDF(
        "parent_asin", "rating_count", "avg_rating", "adjusted_rating"
    )
