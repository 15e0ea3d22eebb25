"""Skew-safe running totals over groups of any size, including an entire table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import sums
from starsift.session import get_shuffle_partitions
from starsift.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


def with_preceding_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    row_id: str | None = None,
) -> DataFrame:
    """Add running totals over the strictly preceding rows of each group.

    `totals` maps each output column to its source column; a sum over no rows is 0. Rows are sorted
    ascending with nulls first, and null keys form a group. If rows can tie in `order`, pass a
    unique column as `row_id`: tied rows are then excluded from each other's totals.

    Rows are range-partitioned into evenly sized slices, regardless of group boundaries. Each slice
    computes local running totals, then offsets its first group by the totals of earlier slices.
    """
    sort_cols = [*keys, *order, *([row_id] if row_id else [])]
    num_slices = get_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(num_slices, *sort_cols).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give every consumer the same slices.
    sliced = materialize(partitioned, "slices")
    # Hash partitioning on the slice ID would give some tasks several slices and others none.
    one_slice_per_task = sliced.repartitionById(num_slices, _SLICE_COLUMN)
    result = _add_preceding_sums(one_slice_per_task, sliced, keys, sort_cols, totals)
    if row_id:
        tie_totals = {f"_tied_{name}": source for name, source in totals.items()}
        result = _add_preceding_sums(
            result, sliced, [*keys, *order], sort_cols, tie_totals
        )
        result = result.withColumns(
            {name: F.col(name) - F.col(f"_tied_{name}") for name in totals}
        )
    return result.select(*df.columns, *totals)


def _add_preceding_sums(
    df: DataFrame,
    sliced: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add sums over preceding rows with the same `keys`, which must be a prefix of `sort_cols`."""
    offsets = _compute_slice_offsets(sliced, keys, list(totals.values()))
    join_condition = (F.col(_SLICE_COLUMN) == F.col("_into")) & (
        _group(keys) == F.col("_group")
    )
    preceding_window = (
        Window.partitionBy(_SLICE_COLUMN, *keys)
        .orderBy(*sort_cols[len(keys) :])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total_cols = [
        (
            F.coalesce(F.sum(source).over(preceding_window), F.lit(0))
            + F.coalesce(F.col("_carried")[source], F.lit(0))
        ).alias(name)
        for name, source in totals.items()
    ]
    # The offsets are safe to broadcast: there is only one row per slice.
    return df.join(F.broadcast(offsets), join_condition, "left").select(
        *df.columns, *total_cols
    )


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], columns: list[str]
) -> DataFrame:
    """Return, for each slice, the previous slice's last group and that group's cumulative sums."""
    grouped = sliced.withColumn("_group", _group(keys))
    if keys:
        last_groups = grouped.groupBy(_SLICE_COLUMN).agg(
            F.max("_group").alias("_group")
        )
        grouped = grouped.join(
            F.broadcast(last_groups), [_SLICE_COLUMN, "_group"], "left_semi"
        )
    last_group_totals = grouped.groupBy(_SLICE_COLUMN, "_group").agg(*sums(*columns))
    running_window = Window.partitionBy("_group").orderBy(_SLICE_COLUMN)
    return last_group_totals.select(
        F.lead(_SLICE_COLUMN).over(Window.orderBy(_SLICE_COLUMN)).alias("_into"),
        "_group",
        F.struct(*(F.sum(c).over(running_window).alias(c) for c in columns)).alias(
            "_carried"
        ),
    )


def _group(keys: Sequence[str]) -> Column:
    """Combine the keys into one null-safe key. Structs compare equal even with null fields."""
    return F.struct(*keys) if keys else F.lit(True)
