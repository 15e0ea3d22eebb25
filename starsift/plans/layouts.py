"""Merge reviews from the current and legacy layouts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.plans.quality import deduplicate_new_records
from starsift.schema import RECORD_FIELDS

CURRENT, LEGACY = "current", "legacy"


def with_source_layout(reviews: DataFrame, layout: str) -> DataFrame:
    """Tag records with their source `layout` and keep their original ID as `record_id`."""
    return reviews.select(
        F.lit(layout).alias("layout"),
        F.col("review_id").alias("record_id"),
        *RECORD_FIELDS
    )


def merge_layouts(reviews: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union all reviews with the deduplicated legacy records that are not already present.

    The result is a valid review table: the two layouts assign IDs independently, so added records
    get a new `review_id` greater than all existing ones.
    """
    max_current_id = reviews.agg(F.coalesce(F.max("review_id"), F.lit(0))).scalar()
    min_legacy_id = legacy.agg(F.min("review_id")).scalar()
    new_id = F.col("record_id").cast("decimal(20)") - min_legacy_id + max_current_id + 1
    current = with_source_layout(reviews, CURRENT).withColumn(
        "review_id", F.col("record_id")
    )
    legacy_only = with_source_layout(deduplicate_new_records(legacy, reviews), LEGACY)
    return current.unionByName(
        legacy_only.withColumn("review_id", new_id.try_cast("long"))
    )
