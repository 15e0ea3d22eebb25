"""Streaming jobs that write one record per delivery or review."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.models.linear import is_saved, load_model, save_model
from starsift.models.sentiment import predict_sentiment
from starsift.operators.versions import get_latest_versions
from starsift.plans.selection import drop_incomplete, filter_rating
from starsift.schema import FEED_SCHEMA
from starsift.sources.files import join_path, child_names
from starsift.sources.versioned import VersionedTable
from starsift.streaming.runtime import (
    TriggerConfig,
    deduplicate_deliveries,
    make_idempotent_writer,
    start,
    stream_feed,
)

_SCORES_SCHEMA = "delivery_id long, review_id long, probability double, prediction int"


def start_five_star_export(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Export each five-star delivery that has text to a JSON Lines folder, exactly once."""
    five_star_df = deduplicate_deliveries(
        filter_rating(stream_feed(spark, feed_path, pace))
    )
    writer = five_star_df.writeStream.format("json").option(
        "path", join_path(output_path, "reviews")
    )
    return start(spark, writer, output_path, pace)


def read_five_star_export(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the deliveries exported so far by `start_five_star_export`."""
    return spark.read.json(
        join_path(output_path, "reviews"), FEED_SCHEMA, mode="FAILFAST"
    )


def start_latest_reviews(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain a table with the latest version and version count of each review."""
    table = _latest_reviews_table(spark, output_path)
    versions = deduplicate_deliveries(stream_feed(spark, feed_path, pace))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            _merge_latest_versions(batch_df.withColumn("version_count", F.lit(1))),
            batch_id,
        )

    writer = versions.writeStream.foreachBatch(
        make_idempotent_writer(write_batch, table)
    )
    return start(spark, writer, output_path, pace)


def read_latest_reviews(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the reviews written so far by `start_latest_reviews`."""
    return _latest_reviews_table(spark, output_path).read()


def start_sentiment_scores(
    spark: SparkSession,
    feed_path: str,
    model_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Score each delivery that has text with a saved sentiment model, exactly once.

    The job keeps a snapshot of the model so that its scores remain comparable even if the model
    at `model_path` is replaced before a restart.
    """
    model = _get_or_create_model_snapshot(
        spark, model_path, join_path(output_path, "model")
    )
    texts_df = drop_incomplete(stream_feed(spark, feed_path, pace, ("text",)), ["text"])
    # Deduplicate after scoring to shuffle four numeric columns instead of the text.
    scores_df = deduplicate_deliveries(
        predict_sentiment(model, texts_df).select(
            *StructType.fromDDL(_SCORES_SCHEMA).names
        )
    )
    writer = scores_df.writeStream.format("parquet").option(
        "path", join_path(output_path, "scores")
    )
    return start(spark, writer, output_path, pace)


def read_sentiment_scores(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the scores written so far by `start_sentiment_scores`."""
    return spark.read.schema(_SCORES_SCHEMA).parquet(join_path(output_path, "scores"))


def _merge_latest_versions(versions: DataFrame) -> DataFrame:
    return get_latest_versions(versions, summed=["version_count"])


def _latest_reviews_table(spark: SparkSession, output_path: str) -> VersionedTable:
    schema = StructType([*FEED_SCHEMA]).add("version_count", "long")
    return VersionedTable(
        spark, join_path(output_path, "reviews"), schema, merge=_merge_latest_versions
    )


def _get_or_create_model_snapshot(
    spark: SparkSession, model_path: str, snapshots_path: str
) -> PipelineModel:
    """Load the job's model snapshot, or create one if no complete snapshot exists."""
    for name in child_names(spark, snapshots_path):
        if is_saved(spark, join_path(snapshots_path, name)):
            return load_model(spark, join_path(snapshots_path, name))
    model = load_model(spark, model_path)
    save_model(spark, model, join_path(snapshots_path, uuid.uuid4().hex))
    return model
