"""Data quality checks and deduplication for review tables."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import alias_columns
from starsift.functions.ratings import STARS
from starsift.functions.records import record_digest
from starsift.functions.text import is_blank
from starsift.schema import RECORD_FIELDS, check_record_schema

MIN_VALID_TIMESTAMP = datetime(1996, 1, 1, tzinfo=timezone.utc)


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """Run data quality checks and return one row per check with failed and total row counts.

    Raises `SchemaError` if a record field is missing or has the wrong type.
    """
    check_record_schema(reviews.schema)
    checks = _value_checks()
    # Duplicates fail the same checks, so grouping them preserves the results and counts duplicates.
    records = reviews.groupBy(record_digest(), *alias_columns(checks)).agg(
        F.count("*").alias("copies")
    )
    failures = {name: F.when(F.col(name), F.col("copies")) for name in checks}
    failures["repeated_record"] = F.col("copies") - 1
    totals = {
        name: F.coalesce(F.sum(row_count), F.lit(0))
        for name, row_count in (failures | {"total_rows": F.col("copies")}).items()
    }
    return (
        records.agg(*alias_columns(totals))
        .unpivot("total_rows", list(failures), "check_name", "failed_rows")
        .select("check_name", "failed_rows", "total_rows")
    )


def deduplicate_new_records(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return candidates whose content is not in `existing`, keeping the lowest ID of duplicates."""
    digest = record_digest().alias("digest")
    all_digests = candidates.select(digest, "review_id").unionByName(
        existing.select(digest), allowMissingColumns=True
    )
    # An anti-join would shuffle every duplicate in `existing`; aggregation combines them map-side.
    new_ids = (
        all_digests.groupBy("digest")
        .agg(
            F.min("review_id").alias("review_id"),
            F.every(F.col("review_id").isNotNull()).alias("only_candidates"),
        )
        .filter("only_candidates")
    )
    return candidates.join(new_ids, "review_id", "left_semi")


def _value_checks() -> dict[str, Column]:
    """Return the failure condition for each check. A null value fails only its own null check."""
    return {
        **{f"null_{name}": F.col(name).isNull() for name in RECORD_FIELDS},
        "blank_text": is_blank("text"),
        "bad_rating": ~F.col("rating").isin(*STARS),
        "negative_votes": F.col("helpful_vote") < 0,
        "early_timestamp": F.col("timestamp")
        < int(MIN_VALID_TIMESTAMP.timestamp()) * 1000,
    }
