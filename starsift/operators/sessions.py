"""Sessionization that avoids sorting all of a key's events in a single task.

Events are assigned to time buckets as wide as the session gap. Events in the same bucket always
share a session, and a session spans consecutive buckets. Only each key's buckets need sorting,
and their number is bounded by the time range rather than the event count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.times import period_number
from starsift.operators.skew import join_lookup


def with_session_start(
    events: DataFrame, key: str, time_col: str, gap_ms: int
) -> DataFrame:
    """Add `session_start`, the time of the first event in each event's session.

    A session continues while consecutive events are at most `gap_ms` apart. Events must be
    distinct and have a non-null key and time. The input is scanned more than once.
    """
    bucketed = events.withColumn("_slot", period_number(time_col, gap_ms))
    buckets = bucketed.groupBy(key, "_slot").agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        F.count("*").alias("_events"),
    )
    bucket_window = Window.partitionBy(key).orderBy("_slot")
    idle_ms = F.try_subtract("first", F.lag("last").over(bucket_window))
    new_session_start = F.when(idle_ms.isNull() | (idle_ms > gap_ms), F.col("first"))
    session_starts = buckets.withColumn("opening", new_session_start).select(
        key,
        "_slot",
        "_events",
        F.max("opening").over(bucket_window).alias("session_start"),
    )
    return join_lookup(bucketed, session_starts, [key, "_slot"], "_events").drop(
        "_slot", "_events"
    )
