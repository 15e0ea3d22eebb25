"""Streaming jobs that maintain aggregates by year, word and day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.functions.ratings import mean_rating, rating_totals
from starsift.functions.times import DAY_MS, review_date
from starsift.plans.timeline import (
    SUMMARY_COLUMNS,
    summarize_yearly_totals,
    yearly_totals,
)
from starsift.plans.words import word_frequencies
from starsift.schema import FEED_SCHEMA, REVIEWS_SCHEMA
from starsift.session import cached
from starsift.sources.files import join_path
from starsift.sources.inputs import select_fields
from starsift.sources.json_lines import null_unless_string, parse_objects
from starsift.sources.versioned import VersionedTable, totals_table
from starsift.streaming.runtime import (
    TriggerConfig,
    deduplicate_deliveries,
    make_idempotent_writer,
    start,
    stream_feed,
    stream_lines,
    stream_records,
)

_SUMMARY_SCHEMA = "year int, verified_count long, avg_rating double, rating_count long, total_word_count long"
_DAILY_TOTALS_SCHEMA = "day date, delivery_count long, verified_count long, rating_count long, rating_sum double"


def start_yearly_summary(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain the yearly summary as review files arrive."""
    summary_table = _summary_table(spark, output_path)
    reviews_df = stream_records(
        spark, input_path, select_fields(REVIEWS_SCHEMA, SUMMARY_COLUMNS), pace
    )

    def write_batch(totals_df: DataFrame, _batch_id: int) -> None:
        summary_table.replace(summarize_yearly_totals(totals_df))

    writer = (
        yearly_totals(reviews_df)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
    )
    return start(spark, writer, output_path, pace)


def read_yearly_summary(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest summary written by `start_yearly_summary`."""
    return _summary_table(spark, output_path).read()


def start_word_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain word counts of review text from raw JSON lines and quarantine malformed lines.

    Each micro-batch appends only its own counts, so the vocabulary is never held in state.
    """
    counts_table = _word_counts_table(spark, output_path)
    quarantine_table = _quarantine_table(spark, output_path)
    lines_df = parse_objects(
        stream_lines(spark, input_path, pace), select_fields(REVIEWS_SCHEMA, ["text"])
    )
    parsed_df = lines_df.select(
        F.when(F.col("record").isNull(), F.col("value")).alias("value"),
        null_unless_string(F.col("value"), "text", F.col("record.text")).alias("text"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            counts_table.append(word_frequencies(batch_df), batch_id)
            quarantine_table.append(
                batch_df.filter(F.col("value").isNotNull()).hint("rebalance"), batch_id
            )

    return start(
        spark, parsed_df.writeStream.foreachBatch(write_batch), output_path, pace
    )


def read_word_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the word counts written so far by `start_word_counts`."""
    return _word_counts_table(spark, output_path).read()


def read_broken_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the non-blank lines that `start_word_counts` could not parse as a JSON object."""
    return _quarantine_table(spark, output_path).read()


def start_daily_ratings(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    max_delay_days: int = 7,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain volume and mean rating by review date, and quarantine late or undated deliveries.

    Lateness is the delay between the review's `timestamp` and `published_at`. Unlike a watermark,
    it does not depend on the order in which files arrive.
    """
    daily_table = _daily_totals_table(spark, output_path)
    rejected_table = _rejected_deliveries_table(spark, output_path)
    deliveries_df = deduplicate_deliveries(
        stream_feed(spark, feed_path, pace)
    ).withColumn("reason", _rejection_reason(max_delay_days))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_by_day = batch_df.filter(F.col("reason").isNull()).groupBy(
                review_date().alias("day")
            )
            totals_df = valid_by_day.agg(
                F.count("*").alias("delivery_count"),
                F.count_if("verified_purchase").alias("verified_count"),
                *rating_totals(),
            )
            daily_table.append(totals_df, batch_id)
            rejected_table.append(
                batch_df.filter(F.col("reason").isNotNull()).hint("rebalance"), batch_id
            )

    writer = deliveries_df.writeStream.foreachBatch(
        make_idempotent_writer(write_batch, rejected_table)
    )
    return start(spark, writer, output_path, pace)


def read_daily_ratings(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the daily aggregates written so far by `start_daily_ratings`."""
    return (
        _daily_totals_table(spark, output_path)
        .read()
        .select(
            "day", "delivery_count", "verified_count", mean_rating().alias("avg_rating")
        )
    )


def read_set_aside_deliveries(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the deliveries that `start_daily_ratings` rejected as `undated` or `late`."""
    return _rejected_deliveries_table(spark, output_path).read()


def _rejection_reason(max_delay_days: int) -> Column:
    cutoff_ms = F.unix_millis("published_at") - max_delay_days * DAY_MS
    event_time_ms = F.col("timestamp")
    return F.when(event_time_ms.isNull(), "undated").when(
        event_time_ms < cutoff_ms, "late"
    )


def _summary_table(spark: SparkSession, output_path: str) -> VersionedTable:
    return VersionedTable(spark, join_path(output_path, "summary"), _SUMMARY_SCHEMA)


def _word_counts_table(spark: SparkSession, output_path: str) -> VersionedTable:
    return totals_table(
        spark, join_path(output_path, "counts"), "word string, count long", "word"
    )


def _quarantine_table(spark: SparkSession, output_path: str) -> VersionedTable:
    return VersionedTable(spark, join_path(output_path, "quarantine"), "value string")


def _daily_totals_table(spark: SparkSession, output_path: str) -> VersionedTable:
    return totals_table(
        spark, join_path(output_path, "days"), _DAILY_TOTALS_SCHEMA, "day"
    )


def _rejected_deliveries_table(spark: SparkSession, output_path: str) -> VersionedTable:
    schema = StructType([*FEED_SCHEMA]).add("reason", "string")
    return VersionedTable(spark, join_path(output_path, "set-aside"), schema)
