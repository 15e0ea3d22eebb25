"""Read and write word counts as text files of `('word', 3)` lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import with_pushdown_barrier
from starsift.functions.tuple_text import (
    format_count_line,
    saved_count,
    parse_saved_word,
)
from starsift.sources import files
from starsift.sources.inputs import read_lines


def write_word_counts(counts: DataFrame, path: str, *, overwrite: bool = False) -> None:
    """Write one line per `word` and `count`. Fails if `path` exists, unless `overwrite` is set."""
    lines = counts.select(format_count_line("word", "count"))
    mode = "overwrite" if overwrite else "errorifexists"
    lines.write.mode(mode).options(**files.MARK_SUCCESS).text(path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read `word` and `count` from all files at `path`, skipping invalid lines."""
    return filter_valid_counts(
        parse_count_lines(read_lines(spark, path, numbered=False))
    )


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Add a `valid` flag and the parsed `word` and `count`, which are null for invalid lines."""
    parsed = lines.withColumn("count", with_pushdown_barrier(saved_count("value")))
    is_valid = F.col("count").isNotNull()
    word = F.when(is_valid, parse_saved_word("value"))
    return parsed.select(
        *lines.columns, is_valid.alias("valid"), word.alias("word"), "count"
    )


def filter_valid_counts(parsed: DataFrame) -> DataFrame:
    """Select `word` and `count` from the valid rows returned by `parse_count_lines`."""
    return parsed.filter("valid").select("word", "count")
