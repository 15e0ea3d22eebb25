"""Profiling and reporting jobs for dumps and review tables."""

import logging
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.times import review_year
from starsift.plans import products, timeline, words
from starsift.plans.quality import validate_reviews
from starsift.plans.selection import preview_rows
from starsift.sources import files
from starsift.sources.csv_files import write_csv
from starsift.sources.editable_totals import IncrementalTotals
from starsift.sources.inputs import read_feed, read_lines, read_reviews
from starsift.sources.json_lines import is_object
from starsift.sources.profile import DumpProfile, read_profile

log = logging.getLogger(__name__)


class ProductReports(NamedTuple):
    """The three reports returned by `write_product_reports`."""

    summary: DataFrame
    trends: DataFrame
    words: DataFrame


def profile_dump(spark: SparkSession, input_path: str, output_path: str) -> DumpProfile:
    """Write a text report of a dump's size and schema to a new directory, and log five records."""
    files.require_path_absent(spark, output_path)
    lines = read_lines(spark, input_path, numbered=False, spread=False)
    for sample in preview_rows(lines.filter(is_object(F.col("value")))).collect():
        log.info("Sample record: %s", sample.value)
    profile = read_profile(spark, input_path)
    spark.range(1, numPartitions=1).select(F.lit(profile.report())).write.text(
        output_path
    )
    return profile


def check_review_table(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Validate a Parquet review table and write the failed row count per quality check as CSV."""
    files.require_disjoint_paths(spark, output_path, input_path)
    checks = validate_reviews(spark.read.parquet(input_path))
    return write_csv(checks, output_path, overwrite=True)


def write_yearly_summary(
    spark: SparkSession, input_path: str, output_path: str, zone: str | None = None
) -> DataFrame:
    """Write verified reviews, mean rating and rating count per year, and total words, as CSV."""
    files.require_disjoint_paths(spark, output_path, input_path)
    reviews = read_reviews(spark, input_path, timeline.SUMMARY_COLUMNS)
    return write_csv(
        timeline.yearly_summary(reviews, zone), output_path, overwrite=True
    )


def write_top_product_trends(
    spark: SparkSession, input_path: str, output_path: str, k: int = 10
) -> DataFrame:
    """Write the yearly volume and rating of the most-reviewed products as CSV."""
    files.require_disjoint_paths(spark, output_path, input_path)
    reviews = read_reviews(spark, input_path, products.TREND_COLUMNS, reread=True)
    return write_csv(
        products.top_product_trends(reviews, k), output_path, overwrite=True
    )


def write_top_product_words(
    spark: SparkSession, input_path: str, output_path: str, k: int = 10, n: int = 100
) -> DataFrame:
    """Write the most frequent words in reviews of the most-reviewed products as CSV."""
    files.require_disjoint_paths(spark, output_path, input_path)
    reviews = read_reviews(spark, input_path, ["parent_asin", "text"], reread=True)
    return write_csv(
        words.top_product_words(reviews, k, n), output_path, overwrite=True
    )


def write_product_reports(
    spark: SparkSession,
    input_path: str,
    summary_path: str,
    trends_path: str,
    words_path: str,
    k: int = 10,
    n: int = 100,
) -> ProductReports:
    """Parse a dump once and write the yearly summary and the top products' trends and words."""
    for output_path, *other_outputs in permutations(
        [summary_path, trends_path, words_path]
    ):
        files.require_disjoint_paths(spark, output_path, input_path, *other_outputs)
    columns = ["parent_asin", *timeline.SUMMARY_COLUMNS]
    reviews = read_reviews(spark, input_path, columns, reread=True)
    return ProductReports(
        write_csv(timeline.yearly_summary(reviews), summary_path, overwrite=True),
        write_csv(products.top_product_trends(reviews, k), trends_path, overwrite=True),
        write_csv(words.top_product_words(reviews, k, n), words_path, overwrite=True),
    )


def refresh_yearly_summary(
    spark: SparkSession, reviews_path: str, feed_path: str, table_path: str
) -> DataFrame:
    """Incrementally update a stored yearly summary from a feed of new and edited reviews.

    Only the first run reads `reviews_path`. Applying a feed is idempotent.
    """
    totals = _yearly_totals_table(spark, table_path)
    if not totals.is_started():
        fields = ["review_id", *timeline.SUMMARY_COLUMNS]
        totals.start_from(read_reviews(spark, reviews_path, fields))
    totals.apply(read_feed(spark, feed_path))
    return read_refreshed_summary(spark, table_path)


def read_refreshed_summary(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the summary stored by `refresh_yearly_summary`."""
    return timeline.summarize_yearly_totals(
        _yearly_totals_table(spark, table_path).read()
    )


def _yearly_totals_table(spark: SparkSession, table_path: str) -> IncrementalTotals:
    columns = {"year": review_year(), **timeline.yearly_measures()}
    return IncrementalTotals(spark, table_path, "year", columns)
