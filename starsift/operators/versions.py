"""Select the latest review versions from a feed with duplicate and out-of-order deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import sums

VERSION_COLUMNS = ("review_id", "published_at", "delivery_id")


def get_latest_versions(versions: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    """Return the latest published version of each review, breaking ties by latest delivery.

    Columns in `summed` are instead summed across all versions of the review.
    """
    value_cols = [
        name for name in versions.columns if name not in ("review_id", *summed)
    ]
    return (
        versions.groupBy("review_id")
        .agg(
            F.max_by(F.struct(*value_cols), _version_key()).alias("newest"),
            *sums(*summed),
        )
        .select("review_id", "newest.*", *summed)
    )


def filter_newer_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep incoming versions newer than the stored ones, adding the stored row as `previous`.

    Both inputs must have one row per review. An unversioned stored row is treated as older than
    any delivery, and `previous` is null for a review that is not stored yet.
    """
    previous = stored.select("review_id", F.struct(*stored.columns).alias("previous"))
    is_newer = F.col("previous.delivery_id").isNull() | (
        _version_key() > _version_key("previous.")
    )
    return incoming.join(previous, "review_id", "left").filter(is_newer)


def _version_key(prefix: str = "") -> Column:
    return F.struct(f"{prefix}published_at", f"{prefix}delivery_id")
