"""Schema definitions for review data. All fields are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

IMAGE = StructType(
    [
        StructField("attachment_type", StringType()),
        StructField("large_image_url", StringType()),
        StructField("medium_image_url", StringType()),
        StructField("small_image_url", StringType()),
    ]
)

# A review record. `parent_asin` is the product, `asin` its variant, `timestamp` epoch milliseconds.
RECORD_SCHEMA = StructType(
    [
        StructField("asin", StringType()),
        StructField("helpful_vote", LongType()),
        StructField("images", ArrayType(IMAGE)),
        StructField("parent_asin", StringType()),
        StructField("rating", DoubleType()),
        StructField("text", StringType()),
        StructField("timestamp", LongType()),
        StructField("title", StringType()),
        StructField("user_id", StringType()),
        StructField("verified_purchase", BooleanType()),
    ]
)
RECORD_FIELDS = tuple(RECORD_SCHEMA.fieldNames())

REVIEWS_SCHEMA = StructType([StructField("review_id", LongType()), *RECORD_SCHEMA])

# Maps current column names to their legacy names, where they differ.
LEGACY_COLUMN_NAMES = {
    "review_id": "legacy_id",
    "rating": "overall",
    "text": "reviewText",
}
LEGACY_REVIEWS_SCHEMA = StructType(
    [
        StructField(LEGACY_COLUMN_NAMES.get(field.name, field.name), field.dataType)
        for field in REVIEWS_SCHEMA
    ]
)

# A change feed message, containing the full record of a new or updated review.
FEED_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("review_id", LongType()),
        StructField("published_at", TimestampType()),
        *RECORD_SCHEMA,
    ]
)

# A stored review. `delivery_id` and `published_at` are null for rows from the initial load.
STORED_REVIEWS_SCHEMA = StructType([*FEED_SCHEMA, StructField("action", StringType())])

LINES_SCHEMA = StructType(
    [StructField("line_id", LongType()), StructField("value", StringType())]
)


class SchemaError(ValueError):
    """Raised when a table does not match the schema a job requires."""


def check_record_schema(schema: StructType) -> None:
    """Raise a `SchemaError` listing every record field that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = []
    for field in RECORD_SCHEMA:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError("Not a review table: " + "; ".join(errors))
