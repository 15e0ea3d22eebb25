"""Shared helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starsift.operators.versions import VERSION_COLUMNS
from starsift.schema import FEED_SCHEMA, RECORD_FIELDS
from starsift.session import settings, get_unset_defaults
from starsift.sources import files
from starsift.sources.inputs import filter_identified_deliveries, select_fields
from starsift.sources.json_lines import parse_records
from starsift.sources.versioned import KeyedTable, VersionedTable

BatchWriter = Callable[[DataFrame, int], None]

# State never expires, so it needs a disk-backed store and changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size of a streaming query.

    If `every` is set (such as "1 minute"), the query runs until stopped; otherwise it processes the
    available files and terminates. Each micro-batch reads at most `max_files` files.
    """

    every: str | None = None
    max_files: int = 1000


def stream_lines(spark: SparkSession, path: str, pace: TriggerConfig) -> DataFrame:
    """Stream the lines of incoming files as a `value` column.

    Files are read as text unless the folder is named `*.parquet` or already contains Parquet files.
    """
    source_format = "parquet" if files.is_parquet(spark, path) else "text"
    return _read_file_stream(
        spark, path, source_format, StructType().add("value", "string"), pace
    )


def stream_records(
    spark: SparkSession, path: str, schema: StructType, pace: TriggerConfig
) -> DataFrame:
    """Stream records from JSON Lines or Parquet files with an explicit schema."""
    if files.is_parquet(spark, path):
        return _read_file_stream(spark, path, "parquet", schema, pace)
    return parse_records(stream_lines(spark, path, pace), schema).select(*schema.names)


def stream_feed(
    spark: SparkSession,
    path: str,
    pace: TriggerConfig,
    fields: tuple[str, ...] = RECORD_FIELDS,
) -> DataFrame:
    """Stream deliveries with their ids, `published_at` and `fields`, without deduplicating."""
    schema = select_fields(FEED_SCHEMA, [*VERSION_COLUMNS, *fields])
    return filter_identified_deliveries(stream_records(spark, path, schema, pace))


def deduplicate_deliveries(feed_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, however late they arrive. State holds one id per delivery."""

    @F.pandas_udf("boolean")
    def is_first_in_arrow_batch(ids: pd.Series) -> pd.Series:
        return ~ids.duplicated()

    # Spark shuffles a stream's duplicates before dropping them. Deduplicate each Arrow batch first
    # so that a heavily redelivered message does not cause skew. Only the ids are sent to Python.
    prefiltered_df = feed_df.where(
        is_first_in_arrow_batch.asNondeterministic()("delivery_id")
    )
    return prefiltered_df.dropDuplicates(["delivery_id"])


def make_idempotent_writer(
    write_batch: BatchWriter, last_table: VersionedTable | KeyedTable
) -> BatchWriter:
    """Wrap `write_batch` to skip replayed batches already committed to the last table it writes."""

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= last_table.next_version():
            write_batch(batch_df, batch_id)
        else:
            # The batch must still be consumed for the state store to be updated.
            batch_df.write.format("noop").mode("append").save()

    return write_if_uncommitted


def start(
    spark: SparkSession, writer: DataStreamWriter, output_path: str, pace: TriggerConfig
) -> StreamingQuery:
    """Start a query with its checkpoint under the job's output path."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", files.join_path(output_path, "checkpoint")
    )
    # The query clones the session on start, so the settings are only needed during this call.
    with settings(spark, get_unset_defaults(spark, _STATE_SETTINGS)):
        return writer.trigger(**trigger).start()


def _read_file_stream(
    spark: SparkSession,
    path: str,
    source_format: str,
    schema: StructType,
    pace: TriggerConfig,
) -> DataFrame:
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return spark.readStream.load(
        path, source_format, schema, maxFilesPerTrigger=pace.max_files
    )
