"""Salted joins that distribute the rows of a hot key across tasks.

Adaptive query execution cannot split a skewed join whose other side was just aggregated on the
join key, as happens whenever group totals are joined back to rows. These operators salt such joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, as_column, alias_columns
from starsift.session import get_shuffle_partitions

ROWS_PER_SALT = 10_000


def salt_count(
    spark: SparkSession, size: ColumnOrName, rows_per_salt: int | None = None
) -> Column:
    """Return the number of salts for a key with `size` rows; 1 for all but large keys."""
    required_salts = F.ceil(as_column(size) / (rows_per_salt or ROWS_PER_SALT))
    return F.greatest(
        F.least(required_salts, F.lit(_max_salt_count(spark))), F.lit(1)
    ).cast("int")


def assign_salt(num_salts: ColumnOrName, *hash_cols: ColumnOrName) -> Column:
    """Return a deterministic salt for each row, so task retries produce the same assignment."""
    return F.pmod(F.xxhash64(*hash_cols), as_column(num_salts)).cast("int")


def explode_salts(num_salts: ColumnOrName) -> Column:
    """Return a generator column that replicates a row once per salt of its key."""
    return F.explode(F.sequence(F.lit(0), as_column(num_salts) - 1))


def with_hot_key_size(
    df: DataFrame,
    key_sizes: DataFrame,
    keys: Sequence[str],
    size_col: str,
    threshold: int,
) -> DataFrame:
    """Add `hot_size`: the key's size if it is among the largest and exceeds `threshold`, else 0.

    The broadcast table is bounded by the shuffle partition count, regardless of data volume.
    """
    hot_keys = (
        key_sizes.filter(F.col(size_col) > threshold)
        .orderBy(F.desc(size_col), *keys)
        .limit(_max_salt_count(df.sparkSession))
        .select(*keys, F.col(size_col).alias("hot_size"))
    )
    return df.join(F.broadcast(hot_keys), list(keys), "left").fillna(0, "hot_size")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Inner-join distinct rows to a lookup table of any size, salting hot keys.

    `lookup` must have one row per key, with `size_col` holding that key's row count in `df`.
    """
    spark = df.sparkSession
    salted = with_hot_key_size(df, lookup, keys, size_col, ROWS_PER_SALT).select(
        *df.columns,
        assign_salt(salt_count(spark, "hot_size"), *df.columns).alias("_salt"),
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode_salts(salt_count(spark, size_col))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"]).drop("_salt")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], size_col: str, **aggregates: Column
) -> DataFrame:
    """Add the group's row count as `size_col`, plus any additional aggregates, to each row.

    Works like a whole-group window aggregate without moving a group into a single task. Rows with
    a null key are dropped. `df` is scanned more than once, so it should be materialized or cached.
    """
    totals = df.groupBy(*keys).agg(
        F.count("*").alias(size_col), *alias_columns(aggregates)
    )
    return join_lookup(df, totals, keys, size_col)


def _max_salt_count(spark: SparkSession) -> int:
    """Return a salt limit high enough to balance tasks. It also caps the number of hot keys."""
    return 16 * get_shuffle_partitions(spark)
