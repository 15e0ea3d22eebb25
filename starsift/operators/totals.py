"""Attach global aggregates to every row."""

from pyspark.sql import DataFrame


def attach_total(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row DataFrame `totals` to every row, as scalar subqueries."""
    return df.withColumns(
        {name: totals.select(name).scalar() for name in totals.columns}
    )
