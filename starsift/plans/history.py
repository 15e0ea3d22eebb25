"""Review version history with validity intervals (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.operators.running_totals import with_preceding_totals
from starsift.schema import FEED_SCHEMA, RECORD_FIELDS, REVIEWS_SCHEMA

# A version is valid from `published_at` until `valid_to`; a null bound is open-ended.
# `changed_fields` lists the fields changed since the previous version, and is null for the first.
HISTORY_SCHEMA = StructType(
    [*FEED_SCHEMA, *StructType().add("version", "integer").add("valid_to", "timestamp")]
).add("changed_fields", "string")

VERSIONS_PER_BLOCK = 1024


def build_initial_history(reviews: DataFrame) -> DataFrame:
    """Build history rows for reviews that have never been edited."""
    null_cols = dict.fromkeys(
        set(HISTORY_SCHEMA.names) - set(REVIEWS_SCHEMA.names), F.lit(None)
    )
    return reviews.withColumns(null_cols | {"version": F.lit(1)}).select(
        *HISTORY_SCHEMA.names
    )


def build_version_history(versions: DataFrame) -> DataFrame:
    """Build history rows from distinct versions in the feed schema.

    A version without delivery metadata sorts first. Versions are numbered with a running total and
    compared with adjacent versions in blocks of bounded size, so even a review with very many
    versions is distributed across tasks.
    """
    counted = with_preceding_totals(
        versions.withColumn("one", F.lit(1)),
        keys=["review_id"],
        order=["published_at", "delivery_id"],
        totals={"earlier": "one"},
    )
    version = F.col("version")
    numbered = counted.withColumn("version", (F.col("earlier") + 1).cast("int"))
    # Replicate versions at a block boundary into the adjacent block, for lag and lead only.
    blocks = F.sequence(_block(version - 1), _block(version + 1))
    changed_fields = [
        F.when(~F.col(name).eqNullSafe(_adjacent_version_value(F.lag(name))), name)
        for name in sorted(RECORD_FIELDS)
    ]
    history_cols = {
        "valid_to": _adjacent_version_value(F.lead("published_at")),
        "changed_fields": F.when(version > 1, F.concat_ws(",", *changed_fields)),
    }
    return (
        numbered.withColumn("block", F.explode(blocks))
        .withColumns(history_cols)
        .filter(F.col("block") == _block(version))
        .select(*HISTORY_SCHEMA.names)
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a snapshot of reviews at `timestamp`, including versions published exactly then."""
    is_published = F.col("published_at").isNull() | (F.col("published_at") <= timestamp)
    not_superseded = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return history.filter(is_published & not_superseded).select(*REVIEWS_SCHEMA.names)


def _block(version: Column) -> Column:
    return F.floor(version / VERSIONS_PER_BLOCK)


def _adjacent_version_value(lag_or_lead: Column) -> Column:
    """Return a value from the review's adjacent version, or null if `review_id` is null."""
    version_window = Window.partitionBy("review_id", "block").orderBy("version")
    return F.when(F.col("review_id").isNotNull(), lag_or_lead.over(version_window))
