"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from starsift.models import baselines
from starsift.plans import estimates
from starsift.queries import _sql as sql
from starsift.queries._tables import load_reviews, load_texts


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and product counts, per year and overall."""
    return estimates.approx_distinct_reviewers(load_reviews(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 100 most frequent words without counting the full vocabulary."""
    return estimates.approx_top_words(load_texts(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of review length per year."""
    return estimates.approx_length_quantiles(load_reviews(spark, data_dir))


APPROX_LENGTH_QUANTILES_SQL = f"""
SELECT year, count(*) AS review_count, {sql.percentile("words", 50)} AS p50_words,
       {sql.percentile("words", 90)} AS p90_words, {sql.percentile("words", 99)} AS p99_words
FROM (SELECT {sql.YEAR} AS year, {sql.WORD_COUNT} AS words FROM reviews) GROUP BY year
"""


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly growth in the distinct word count, to help size a model's vocabulary."""
    return estimates.approx_vocabulary_growth(load_texts(spark, data_dir))


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product baseline's ROC curve, downsampled for plotting and threshold selection."""
    return baselines.product_score_roc_curve(load_reviews(spark, data_dir))
