"""Sentiment labels and aggregates for star ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, as_column

STARS = (1, 2, 3, 4, 5)


def sentiment_label(rating: ColumnOrName = "rating", threshold: float = 4) -> Column:
    """Return 1 if the rating is at or above the threshold, 0 if below, and null if missing."""
    return (as_column(rating) >= threshold).cast("int")


def rating_measures() -> dict[str, Column]:
    """Return each review's contribution to `rating_count` and `rating_sum`."""
    return {
        "rating_count": F.col("rating").isNotNull().cast("long"),
        "rating_sum": F.coalesce("rating", F.lit(0.0)),
    }


def rating_totals() -> list[Column]:
    """Return the `rating_count` and `rating_sum` aggregates, which are additive, unlike a mean."""
    return [F.sum(measure).alias(name) for name, measure in rating_measures().items()]


def mean_rating(
    total: ColumnOrName = "rating_sum", count: ColumnOrName = "rating_count"
) -> Column:
    """Compute the mean rating from a sum and a count, or null if there are no ratings."""
    return F.try_divide(total, count)
