"""Word counts over raw text, retaining punctuation and stop words.

Counts are partially aggregated map-side, so a frequent word shuffles only one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import sums
from starsift.functions.ratings import sentiment_label
from starsift.functions.text import (
    lowercase_words,
    word_bigrams,
    trim_token,
    word_count,
)
from starsift.operators.quantiles import describe_counts
from starsift.operators.ranking import top_per_group
from starsift.plans.products import restrict_to_top_products
from starsift.plans.selection import filter_rated_text


def total_word_count(reviews: DataFrame) -> DataFrame:
    """Return a single row with the total word count across all review texts."""
    return reviews.agg(
        F.coalesce(F.sum(word_count("text")), F.lit(0)).alias("total_word_count")
    )


def word_frequencies(df: DataFrame, column: str = "text") -> DataFrame:
    """Count the occurrences of each lowercased word in a column."""
    return (
        df.select(F.explode(lowercase_words(column)).alias("word"))
        .groupBy("word")
        .count()
    )


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """Return the top `n` rows by count, breaking ties by word."""
    return counts.orderBy(F.desc("count"), "word").limit(n)


def top_product_words(reviews: DataFrame, k: int = 10, n: int = 100) -> DataFrame:
    """Return the `n` most frequent words across all reviews of the `k` most-reviewed products."""
    return top_words(word_frequencies(restrict_to_top_products(reviews, k)), n)


def trim_counted_words(counts: DataFrame, merge: bool = False) -> DataFrame:
    """Trim quotes and commas from the words in a word count DataFrame.

    Words that are identical after trimming remain separate rows unless `merge` is set.
    """
    trimmed = counts.select(trim_token("word").alias("word"), "count")
    return trimmed.groupBy("word").agg(*sums("count")) if merge else trimmed


def top_phrases(reviews: DataFrame, n: int = 100) -> DataFrame:
    """Return the `n` most frequent bigrams per sentiment label (1 = positive, 0 = negative)."""
    counts = (
        filter_rated_text(reviews)
        .select(
            sentiment_label().alias("label"), lowercase_words("text").alias("words")
        )
        .select("label", F.inline(word_bigrams("words")))
        .groupBy("label", F.concat_ws(" ", "first", "second").alias("phrase"))
        .count()
    )
    return top_per_group(counts, ["label"], [F.desc("count"), "phrase"], n).select(
        "label", "place", "phrase", "count"
    )


def review_length_by_rating(reviews: DataFrame) -> DataFrame:
    """Compute the mean, exact median, 90th percentile and maximum review word count per rating."""
    lengths = reviews.select("rating", word_count("text").alias("words"))
    percentiles = {"median_words": 50, "p90_words": 90}
    return describe_counts(lengths, ["rating"], "words", percentiles).select(
        "rating",
        F.col("row_count").alias("review_count"),
        F.col("mean").alias("avg_words"),
        *percentiles,
        F.col("maximum").alias("max_words"),
    )
