"""Word count jobs over unparsed lines. Counts are stored as text files of `('word', 3)` lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.plans.words import top_words, trim_counted_words, word_frequencies
from starsift.sources import files
from starsift.sources.csv_files import write_csv
from starsift.sources.inputs import read_lines
from starsift.sources.quarantine import write_with_quarantine
from starsift.sources.saved_counts import (
    parse_count_lines,
    read_word_counts,
    filter_valid_counts,
    write_word_counts,
)
from starsift.sources.versioned import VersionedTable, totals_table

log = logging.getLogger(__name__)


def count_raw_words(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count the words in a dump's unparsed lines and save the counts to a new directory."""
    files.require_path_absent(spark, output_path)
    write_word_counts(_raw_word_counts(spark, input_path), output_path)
    return read_word_counts(spark, output_path)


def rank_saved_words(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    n: int = 100,
    merge: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Write the top `n` words from saved counts as CSV and log the number of invalid lines.

    Quotes and commas are trimmed from the words. `merge` sums the counts of resulting duplicates.
    """
    files.require_disjoint_paths(spark, output_path, input_path)
    if not overwrite:
        files.require_path_absent(spark, output_path)
    parsed_df = parse_count_lines(read_lines(spark, input_path, numbered=False))
    invalid_count, sample_line = (
        parsed_df.filter(~F.col("valid")).agg(F.count("*"), F.max("value")).first()
    )
    if invalid_count:
        log.warning(
            "Skipping %d unusable lines, such as %.200r", invalid_count, sample_line
        )
    top_df = top_words(
        trim_counted_words(filter_valid_counts(parsed_df), merge), n
    ).toDF("Word", "Count")
    return write_csv(top_df, output_path, overwrite=overwrite)


def count_and_rank_words(
    spark: SparkSession,
    input_path: str,
    counts_path: str,
    output_path: str,
    n: int = 100,
) -> DataFrame:
    """Count a dump's raw words, save all counts, and rank them from the saved files.

    A rerun reuses completed counts if the input file names, sizes and modification times are
    unchanged, and recomputes them otherwise.
    """
    files.require_disjoint_paths(spark, counts_path, input_path)
    files.require_disjoint_paths(spark, output_path, input_path, counts_path)
    marker_path = files.join_path(
        counts_path, f"_COUNTED-{files.listing_digest(spark, input_path)}"
    )
    if files.exists(spark, marker_path):
        log.info("Reusing the finished counts in %s", counts_path)
    else:
        write_word_counts(
            _raw_word_counts(spark, input_path), counts_path, overwrite=True
        )
        files.create_marker(spark, marker_path)
    return rank_saved_words(spark, counts_path, output_path, n, overwrite=True)


def load_saved_counts(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Load saved count lines into a typed table and quarantine invalid lines.

    Rows go to the `outcome=accepted` and `outcome=quarantined` partitions under the output path.
    """
    files.require_disjoint_paths(spark, output_path, input_path)
    parsed_df = parse_count_lines(read_lines(spark, input_path))
    return write_with_quarantine(parsed_df, F.col("valid"), output_path)


def merge_word_counts(
    spark: SparkSession, saved_path: str, dump_path: str, table_path: str
) -> DataFrame:
    """Merge a dump's word counts into a stored table, aggregating by trimmed word.

    The first run seeds the table from the saved counts. Dumps are identified by a fingerprint of
    their lines, so the merge is idempotent even if a dump is renamed or split into different files.
    """
    table = _merged_table(spark, table_path)
    count, zero = F.col("count"), F.lit(0)
    if table.next_version() == 0:
        saved_counts = trim_counted_words(
            read_word_counts(spark, saved_path), merge=True
        )
        table.append(
            saved_counts.withColumns({"saved_count": count, "new_count": zero})
        )
    fingerprint = _fingerprint_lines(
        read_lines(spark, dump_path, numbered=False, spread=False)
    )
    if not table.has_label(fingerprint):
        new_counts = trim_counted_words(_raw_word_counts(spark, dump_path), merge=True)
        increments = new_counts.withColumns({"saved_count": zero, "new_count": count})
        table.append(increments, label=fingerprint)
    return read_merged_counts(spark, table_path)


def read_merged_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Return each word's initial saved count, its count across merged dumps, and their sum."""
    counts = _merged_table(spark, table_path).read()
    return counts.withColumn("count", F.col("saved_count") + F.col("new_count"))


def _merged_table(spark: SparkSession, table_path: str) -> VersionedTable:
    return totals_table(
        spark, table_path, "word string, saved_count long, new_count long", "word"
    )


def _raw_word_counts(spark: SparkSession, path: str) -> DataFrame:
    return word_frequencies(read_lines(spark, path, numbered=False), "value")


def _fingerprint_lines(lines: DataFrame) -> str:
    """Build a fingerprint from the line count and two sums of line hashes.

    The result is independent of line order but sensitive to duplicates.
    """
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), "value").cast("decimal(38)")) for seed in (1, 2)
    )
    return ":".join(map(str, lines.agg(F.count("*"), *hash_sums).first()))
