"""Filter and reshape reviews without shuffling. The filters support predicate pushdown."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_verified(reviews: DataFrame) -> DataFrame:
    """Keep verified purchases. A null flag is treated as unverified."""
    return reviews.filter("verified_purchase")


def filter_rating(
    reviews: DataFrame, rating: float = 5, pattern: str = ".*"
) -> DataFrame:
    """Keep reviews with exactly this rating whose text contains a match for the regex `pattern`.

    The default pattern matches any non-null text, including the empty string.
    """
    return reviews.filter((F.col("rating") == rating) & F.col("text").rlike(pattern))


def filter_rated_text(reviews: DataFrame) -> DataFrame:
    """Keep reviews that have both text and a rating."""
    return drop_incomplete(reviews, ["rating", "text"])


def drop_incomplete(
    reviews: DataFrame, columns: Sequence[str] = ("rating", "text", "verified_purchase")
) -> DataFrame:
    """Drop reviews with a null or NaN in `columns`. Unlike `dropna`, this supports pushdown."""
    dtypes = dict(reviews.dtypes)
    for name in columns:
        reviews = reviews.filter(F.col(name).isNotNull())
        if dtypes.get(name) == "double":
            reviews = reviews.filter(~F.isnan(name))
    return reviews


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `n` rows by `order_by`, or `n` arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def flatten_images(reviews: DataFrame) -> DataFrame:
    """Explode review images into one row each, with a zero-based `position`."""
    images = reviews.select(
        "review_id", "parent_asin", F.posexplode("images").alias("position", "image")
    )
    return images.select("review_id", "position", "parent_asin", "image.*")
