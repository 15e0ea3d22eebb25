"""Streaming job that groups each customer's reviews into sessions to detect bulk posting.

Spark's session windows require a watermark, which would drop late reviews, and do not support
distinct counts. The job therefore stores the events itself and recomputes only the sessions that a
micro-batch affects. Both tables are partitioned by half-hour slot, and a session has one row per
slot that it spans, so a micro-batch reads only the partitions around its event times.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.times import period_number
from starsift.plans.customers import SESSION_GAP_MS, sittings
from starsift.plans.selection import drop_incomplete
from starsift.sources.scratch import scratch_tables
from starsift.sources.versioned import KeyedTable
from starsift.streaming.runtime import (
    TriggerConfig,
    make_idempotent_writer,
    start,
    stream_feed,
)

_EVENT_COLUMNS = ["user_id", "slot", "timestamp", "review_id", "parent_asin"]
_ACTIVITY_SCHEMA = (
    "user_id string, slot long, timestamp long, review_id long, parent_asin string"
)
_SESSIONS_SCHEMA = (
    "user_id string, slot long, first_timestamp long, last_timestamp long, "
    "review_count long, product_count long"
)


def start_sittings(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain a table of each customer's sessions. A late review can merge two sessions."""
    activity_table = KeyedTable(
        spark, output_path, _ACTIVITY_SCHEMA, _EVENT_COLUMNS, F.col("slot"), "activity"
    )
    sessions_table = _sessions_table(spark, output_path)
    feed_df = stream_feed(
        spark, feed_path, pace, ("user_id", "timestamp", "parent_asin")
    )
    events_df = drop_incomplete(feed_df, ["user_id", "timestamp"]).withColumn(
        "slot", _slot("timestamp")
    )
    nearby_slots = F.sequence(F.col("slot") - 1, F.col("slot") + 1)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        """Recompute the sessions in or adjacent to a slot with new events.

        A customer's sessions never share a slot, so a session's slots select exactly its events.
        """
        with scratch_tables(spark, "sittings") as scratch:
            new_events_df = scratch.write(batch_df.distinct())
            stale_sessions_df, affected_events_df = None, new_events_df
            if sessions_table.next_version() > 0:
                nearby_slots_df = new_events_df.select(
                    "user_id", F.explode(nearby_slots).alias("slot")
                )
                stale_sessions_df = scratch.write(
                    _explode_time_slots(
                        sessions_table.read(matching=nearby_slots_df)
                        .drop("slot")
                        .distinct()
                    )
                )
                slots_df = nearby_slots_df.unionByName(
                    stale_sessions_df.select(*nearby_slots_df.columns)
                )
                affected_events_df = scratch.write(
                    activity_table.read(matching=slots_df)
                    .unionByName(new_events_df)
                    .distinct()
                )
            new_sessions_df = scratch.write(
                _explode_time_slots(sittings(affected_events_df))
            )
            changes = activity_table.prepare_upsert(
                new_events_df
            ) | sessions_table.prepare_upsert(new_sessions_df, delete=stale_sessions_df)
            sessions_table.versions.publish(changes)

    writer = events_df.select(*_EVENT_COLUMNS).writeStream.foreachBatch(
        make_idempotent_writer(write_batch, sessions_table)
    )
    return start(spark, writer, output_path, pace)


def read_sittings(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the sessions written so far by `start_sittings`, including open sessions."""
    session_slots_df = _sessions_table(spark, output_path).read()
    return session_slots_df.filter(F.col("slot") == _slot("first_timestamp")).drop(
        "slot"
    )


def _explode_time_slots(sessions_df: DataFrame) -> DataFrame:
    slots = F.sequence(_slot("first_timestamp"), _slot("last_timestamp"))
    return sessions_df.withColumn("slot", F.explode(slots))


def _slot(timestamp_column: str) -> Column:
    return period_number(timestamp_column, SESSION_GAP_MS)


def _sessions_table(spark: SparkSession, output_path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        output_path,
        _SESSIONS_SCHEMA,
        ["user_id", "slot"],
        F.col("slot"),
        "sittings",
    )
