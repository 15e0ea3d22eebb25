"""Round-trip queries that write each output format and read it back."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.records import flat_record
from starsift.jobs.reports import profile_dump
from starsift.plans.products import product_year_stats
from starsift.plans.timeline import yearly_summary
from starsift.plans.words import word_frequencies
from starsift.queries import _sql as sql
from starsift.queries._tables import load_reviews, table_path
from starsift.sources.csv_files import write_csv
from starsift.sources.inputs import read_lines
from starsift.sources.json_lines import write_json_lines
from starsift.sources.saved_counts import read_word_counts, write_word_counts
from starsift.sources.scratch import scratch_path


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip yearly statistics for all products through a directory of CSV files."""
    stats = product_year_stats(load_reviews(spark, data_dir))
    return write_csv(stats, scratch_path(spark, "csv"), overwrite=False)


SINK_CSV_SQL = sql.product_years("reviews")


def sink_csv_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the yearly summary through a single CSV file."""
    summary = yearly_summary(load_reviews(spark, data_dir))
    return write_csv(
        summary, scratch_path(spark, "csv"), overwrite=True, single_file=True
    )


SINK_CSV_SINGLE_SQL = sql.yearly_summary("reviews")


def sink_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all reviews through JSON Lines."""
    written_df = write_json_lines(
        load_reviews(spark, data_dir), scratch_path(spark, "json")
    )
    return written_df.select("review_id", *flat_record())


SINK_JSONL_SQL = f"SELECT review_id, {sql.FLAT_RECORD_COLUMNS} FROM reviews"


def sink_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip review word counts through text lines formatted as `('word', 3)`."""
    path = scratch_path(spark, "counts")
    write_word_counts(word_frequencies(load_reviews(spark, data_dir)), path)
    return read_word_counts(spark, path)


SINK_WORD_COUNTS_SQL = f"SELECT * FROM {sql.word_counts('text', 'reviews')}"


def sink_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw dump's profiling report and read back its lines."""
    path = scratch_path(spark, "profile")
    profile_dump(spark, table_path(data_dir, "review_lines"), path)
    return read_lines(spark, path)
