"""Queries that count words in raw lines and process word counts saved as text files."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import word_counts
from starsift.queries import _sql as sql
from starsift.queries._tables import table_path
from starsift.sources.scratch import scratch_path

_RAW_COUNTS = sql.word_counts("value", "review_lines")


def raw_line_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the dump's unparsed lines, save the counts and read them back."""
    output_path = scratch_path(spark, "raw-counts")
    return word_counts.count_raw_words(
        spark, table_path(data_dir, "review_lines"), output_path
    )


RAW_LINE_WORD_COUNTS_SQL = f"SELECT * FROM {_RAW_COUNTS}"


def top_saved_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 saved words by count, with surrounding quotes and commas trimmed."""
    output_path = scratch_path(spark, "top-words")
    top_df = word_counts.rank_saved_words(
        spark, table_path(data_dir, "saved_counts"), output_path
    )
    return top_df.toDF("word", "count")


TOP_SAVED_WORDS_SQL = f"""
SELECT {sql.trimmed("word")} AS word, count FROM {sql.SAVED_COUNTS} WHERE valid
ORDER BY 2 DESC, 1 LIMIT 100
"""


def word_count_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the raw dump's word counts, then return the top 100 words from the saved files."""
    return word_counts.count_and_rank_words(
        spark,
        table_path(data_dir, "review_lines"),
        scratch_path(spark, "raw-counts"),
        scratch_path(spark, "top-words"),
    ).toDF("word", "count")


WORD_COUNT_HANDOFF_SQL = f"""
SELECT {sql.trimmed("word")} AS word, count FROM {_RAW_COUNTS} ORDER BY 2 DESC, 1 LIMIT 100
"""


def parse_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each saved line into a typed word and count, flagging malformed lines as invalid."""
    output_path = scratch_path(spark, "parsed-counts")
    df = word_counts.load_saved_counts(
        spark, table_path(data_dir, "saved_counts"), output_path
    )
    return df.select("line_id", "valid", "word", "count")


PARSE_SAVED_COUNTS_SQL = f"SELECT * FROM {sql.SAVED_COUNTS}"


def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the saved word counts and the raw dump's counts, grouped by trimmed word."""
    return word_counts.merge_word_counts(
        spark,
        table_path(data_dir, "saved_counts"),
        table_path(data_dir, "review_lines"),
        scratch_path(spark, "merged-counts"),
    )


MERGE_WORD_COUNTS_SQL = f"""
SELECT {sql.trimmed("word")} AS word, CAST(sum(saved) AS BIGINT) AS saved_count,
       CAST(sum(added) AS BIGINT) AS new_count, CAST(sum(saved + added) AS BIGINT) AS count
FROM (SELECT word, count AS saved, 0 AS added FROM {sql.SAVED_COUNTS} WHERE valid
      UNION ALL SELECT word, 0, count FROM {_RAW_COUNTS})
GROUP BY 1
"""
