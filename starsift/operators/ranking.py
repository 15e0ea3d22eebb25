"""Ranking and top-n selection, globally and per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName
from starsift.operators.running_totals import with_preceding_totals
from starsift.session import get_shuffle_partitions

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# Maximum number of rows that the final task of a top-n query may merge.
MAX_MERGED_ROWS = 5_000_000


def top_n_by_count(counts: DataFrame, count_column: str, key: str, n: int) -> DataFrame:
    """Return the `n` rows with the highest `count_column`, breaking ties by the unique `key`.

    Spark's top-n sends `n` rows from every partition to one task, which can be the whole table for
    a large `n` and many partitions. In that case, ranks are computed in parallel instead.
    """
    if n * get_shuffle_partitions(counts.sparkSession) <= MAX_MERGED_ROWS:
        return counts.orderBy(F.desc(count_column), key).limit(n)
    ranked = rank_by_frequency(counts, count_column, key)
    return ranked.filter(F.col("keys_ahead") < n).select(*counts.columns)


def rank_by_frequency(counts: DataFrame, count_column: str, key: str) -> DataFrame:
    """Add `keys_ahead` (0-based frequency rank) and `count_ahead` (total count of preceding keys).

    Ties are broken by the unique `key`, nulls first. The data is never moved to a single partition.
    """
    return with_preceding_totals(
        counts.withColumns({"_descending": -F.col(count_column), "_one": F.lit(1)}),
        keys=[],
        order=["_descending", key],
        totals={"keys_ahead": "_one", "count_ahead": count_column},
    ).drop("_descending", "_one")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows of each group in the given order, with a 1-based rank in `place`.

    No task receives a whole group. For small `n`, Spark's window group limit keeps `n` rows per
    group before the shuffle. Above its threshold, groups are salted and each bucket is limited first.
    """
    spark = df.sparkSession
    if n > int(spark.conf.get(_GROUP_LIMIT_SETTING)):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(spark)))
        df = _limit_by_row_number(df, [*keys, salt], order, n)
    return _limit_by_row_number(df, keys, order, n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group in the given order."""
    return _limit_by_row_number(df, keys, order, 1, name="_place").drop("_place")


def _limit_by_row_number(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    name: str = "place",
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(F.col(name) <= n)
