"""Term frequency analyses. Terms are lowercased words, with punctuation and stop words removed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import comparable
from starsift.functions.ratings import (
    STARS,
    mean_rating,
    rating_totals,
    sentiment_label,
)
from starsift.functions.text import split_terms
from starsift.functions.times import review_year
from starsift.operators.ranking import top_per_group
from starsift.operators.skew import join_lookup, with_group_totals
from starsift.operators.stop_words import StopWords, filter_stop_words
from starsift.operators.totals import attach_total
from starsift.plans.selection import drop_incomplete, filter_rated_text
from starsift.sources.scratch import materialize


def top_terms_by_rating(
    reviews: DataFrame, stop_words: StopWords, n: int = 100
) -> DataFrame:
    """Return the `n` most frequent terms per star rating, with their relative frequencies."""
    rated = reviews.filter(F.col("rating").isin(*STARS)).withColumn(
        "stars", F.col("rating").cast("int")
    )
    counts, _ = _aggregate_terms(
        rated, ["stars"], stop_words, [F.count("*").alias("count")]
    )
    totals_by_rating = counts.groupBy("stars").agg(F.sum("count").alias("total"))
    return (
        top_per_group(counts, ["stars"], [F.desc("count"), "term"], n)
        .join(F.broadcast(totals_by_rating), "stars")
        .select(
            "stars",
            "place",
            "term",
            "count",
            (F.col("count") / F.col("total")).alias("share"),
        )
    )


def product_keywords(
    reviews: DataFrame, stop_words: StopWords, n: int = 10
) -> DataFrame:
    """Return each product's top `n` terms by TF-IDF, treating its reviews as one document."""
    product_reviews = drop_incomplete(reviews, ["parent_asin"])
    counts, products = _aggregate_terms(
        product_reviews, ["parent_asin"], stop_words, [F.count("*").alias("count")]
    )
    term_stats = attach_total(
        with_group_totals(counts, ["term"], "products_with_term"),
        products.agg(F.count("*").alias("products")),
    )
    idf = F.log((F.col("products") + 1) / (F.col("products_with_term") + 1))
    scored = term_stats.select(
        "parent_asin", "term", "count", (F.col("count") * idf).alias("score")
    )
    order = [comparable("score").desc(), "term"]
    return top_per_group(scored, ["parent_asin"], order, n).select(
        "parent_asin", "place", "term", "count", "score"
    )


def product_pros_and_cons(
    reviews: DataFrame, stop_words: StopWords, n: int = 3, min_reviews: int = 5
) -> DataFrame:
    """Return each product's top `n` positive (`pro`) and negative (`con`) terms by rating effect.

    `effect` is the mean rating of reviews containing the term minus the product mean. It is shrunk
    by adding `min_reviews` pseudo-reviews at that mean, so a few extreme ratings cannot dominate.
    """
    rated = drop_incomplete(reviews, ["parent_asin", "rating"])
    terms, products = _aggregate_terms(
        rated, ["parent_asin"], stop_words, rating_totals(), once_per_review=True
    )
    count = F.col("rating_count")
    frequent_terms = terms.filter(count >= min_reviews)
    product_means = (
        frequent_terms.groupBy("parent_asin")
        .agg(F.count("*").alias("terms"))
        .join(
            products.select("parent_asin", mean_rating().alias("mean")), "parent_asin"
        )
    )
    effect = (F.col("rating_sum") - count * F.col("mean")) / (count + min_reviews)
    effects = (
        join_lookup(frequent_terms, product_means, ["parent_asin"], "terms")
        .withColumns(
            {"effect": effect, "side": F.when(effect > 0, "pro").otherwise("con")}
        )
        .filter(comparable("effect") != 0)
    )
    order = [F.abs(comparable("effect")).desc(), "term"]
    return top_per_group(effects, ["parent_asin", "side"], order, n).select(
        "parent_asin", "side", "place", "term", count.alias("review_count"), "effect"
    )


def sentiment_term_lift(
    reviews: DataFrame, stop_words: StopWords, min_reviews: int = 5
) -> DataFrame:
    """Compute each term's lift: the ratio of its rates in positive and negative reviews.

    Both rates use Laplace smoothing, so a term seen in only one class has a finite lift.
    """
    aggregates = [
        F.count_if(sentiment_label() == 1).alias("positive_reviews"),
        F.count_if(sentiment_label() == 0).alias("negative_reviews"),
        F.avg("rating").alias("avg_rating"),
    ]
    counts, review_totals = _aggregate_terms(
        filter_rated_text(reviews), [], stop_words, aggregates, once_per_review=True
    )
    positive = F.col("positive_reviews")
    negative = F.col("negative_reviews")
    prior_odds = review_totals.select(
        ((positive + 2) / (negative + 2)).alias("prior_odds")
    )
    return (
        attach_total(counts.filter(positive + negative >= min_reviews), prior_odds)
        .withColumn("lift", (positive + 1) / (negative + 1) / F.col("prior_odds"))
        .drop("prior_odds")
    )


def rising_terms(
    reviews: DataFrame, stop_words: StopWords, n: int = 10, min_reviews: int = 5
) -> DataFrame:
    """Return each year's top `n` terms by year-over-year growth in review count."""
    dated = drop_incomplete(reviews, ["timestamp"]).withColumn("year", review_year())
    counts, yearly_totals = _aggregate_terms(
        dated,
        ["year"],
        stop_words,
        [F.count("*").alias("review_count")],
        once_per_review=True,
    )
    years_with_baseline = yearly_totals.select((F.col("year") + 1).alias("year"))
    prior_year_window = Window.partitionBy("term").orderBy("year").rangeBetween(-1, -1)
    previous_count = F.coalesce(F.max("review_count").over(prior_year_window), F.lit(0))
    candidates = (
        counts.withColumn("previous_count", previous_count)
        .filter(F.col("review_count") >= min_reviews)
        .withColumn("growth", F.col("review_count") / (F.col("previous_count") + 1))
    )
    return (
        top_per_group(candidates, ["year"], [F.desc("growth"), "term"], n)
        .join(years_with_baseline, "year")
        .select("year", "place", "term", "review_count", "previous_count", "growth")
    )


def _aggregate_terms(
    reviews: DataFrame,
    keys: Sequence[str],
    stop_words: StopWords,
    aggregates: Sequence[Column],
    once_per_review: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return two aggregations of reviews with non-null text: by `keys` and term, and by `keys`.

    Both are computed in one pass, by appending a null sentinel term that represents each review.
    """
    terms = split_terms("text")
    if once_per_review:
        terms = F.array_distinct(terms)
    term = F.col("term")
    counts = (
        drop_incomplete(reviews, ["text"])
        .withColumn(
            "term", F.explode(F.array_append(terms, F.lit(None).cast("string")))
        )
        .groupBy(*keys, term)
        .agg(*aggregates)
    )
    aggregated = materialize(filter_stop_words(counts, stop_words), "terms")
    return aggregated.filter(term.isNotNull()), aggregated.filter(term.isNull()).drop(
        "term"
    )
