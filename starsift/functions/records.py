"""Expressions over a whole review record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import alias_columns
from starsift.schema import RECORD_FIELDS


def record_digest() -> Column:
    """Return a SHA-256 digest of the ten record fields, for exact record comparison.

    Comparing digests shuffles 32 bytes per review instead of its text. JSON serialization
    distinguishes null from empty strings and arrays. Adding zero normalizes a -0.0 rating to 0.0.
    """
    fields = {name: F.col(name) for name in RECORD_FIELDS} | {
        "rating": F.col("rating") + 0.0
    }
    return F.unhex(F.sha2(F.to_json(F.struct(*alias_columns(fields))), 256))


def flat_record() -> list[Column]:
    """Return the record fields, replacing the `images` array with its length, `image_count`."""
    image_count = F.array_size("images").alias("image_count")
    return [image_count if name == "images" else F.col(name) for name in RECORD_FIELDS]
