"""Exact quantiles of a low-cardinality column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def describe_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return `row_count`, `mean`, `maximum` and the named percentiles of a count column per group.

    Percentiles use the nearest-rank method: the smallest value whose cumulative share of rows
    reaches the given percentage. They are computed from a histogram, which stays small because
    counts that sum to `n` have at most about `sqrt(2n)` distinct values.
    """
    histogram = df.groupBy(*keys, value_column).agg(F.count("*").alias("frequency"))
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "at_most": F.sum("frequency").over(window.orderBy(value_column)),
            "in_group": F.sum("frequency").over(window),
        }
    )
    reaches_percentile = {
        name: F.col("at_most") * 100 >= F.col("in_group") * percent
        for name, percent in percentiles.items()
    }
    return cumulative.groupBy(*keys).agg(
        F.sum("frequency").alias("row_count"),
        (F.sum(F.col(value_column) * F.col("frequency")) / F.sum("frequency")).alias(
            "mean"
        ),
        F.max(value_column).alias("maximum"),
        *(
            F.min(F.when(reaches_percentile[name], F.col(value_column))).alias(name)
            for name in percentiles
        ),
    )
