"""Two-pass external shuffle and evenly sized sharding. Everything here runs in the JVM.

The first pass partitions records by a seeded hash into buckets that fit in a task's memory.
The second permutes each bucket with Fisher-Yates. Concatenating the buckets gives a uniformly
random permutation of all records, which depends on the seed and the data but not on the cluster.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.rows import row_bytes, row_hash
from starsift.operators.lookups import broadcast_if_small
from starsift.operators.running_totals import with_preceding_totals
from starsift.sources.scratch import materialize

BUCKET_BYTES = 32 * 2**20

# Per-record memory overhead in bytes, on top of the record's values.
_RECORD_OVERHEAD = 128
# Duplicate records share a hash key. Keys that exceed this fraction of a bucket are salted.
_HOT_KEY_FRACTION = 1 / 16


@dataclass(frozen=True)
class ShuffleResult:
    """Shuffled rows and the row count of each bucket.

    `records` has the columns `bucket`, `place` (0-based) and `record`, a struct of the input row.
    Each of its partitions is one bucket, in shuffled order. `sizes` has `bucket` and `records`.
    """

    records: DataFrame
    sizes: DataFrame
    record_count: int


def external_shuffle(
    df: DataFrame,
    *,
    seed: int = 42,
    bucket_bytes: int = BUCKET_BYTES,
    min_buckets: int = 1
) -> ShuffleResult:
    """Shuffle rows of any schema into a seeded random order, in buckets of about `bucket_bytes`.

    All rows are preserved, including nulls and duplicates. A row larger than `bucket_bytes` just
    produces an oversized bucket. The input is scanned twice: to compute sizes, and to shuffle.
    """
    key = row_hash(df, seed).alias("key")
    keyed_df = df.select(key, F.struct("*").alias("record"))
    record_size = row_bytes(df) + _RECORD_OVERHEAD
    record_sizes = materialize(
        df.select(key, record_size.alias("bytes")), "record-sizes"
    )
    record_count, total_bytes = record_sizes.agg(F.count("*"), F.sum("bytes")).first()
    num_buckets = max(min_buckets, math.ceil((total_bytes or 0) / bucket_bytes))
    hot_keys = _find_hot_keys(record_sizes, bucket_bytes * _HOT_KEY_FRACTION)

    by_bucket = _assign_buckets(
        record_sizes.select("key"), hot_keys, num_buckets
    ).groupBy("bucket")
    return ShuffleResult(
        records=_shuffle_within_buckets(
            _assign_buckets(keyed_df, hot_keys, num_buckets), num_buckets, seed
        ),
        sizes=by_bucket.agg(F.sum("copies").alias("records")),
        record_count=record_count,
    )


def assign_shards(
    df: DataFrame, num_shards: int, *, seed: int = 42, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle rows and split them into shards whose row counts differ by at most one.

    Returns `shard` (0-based), `slot` (consecutive 0-based position in the shard) and `record`, the
    input row as a struct to avoid column name collisions. Nulls and duplicates are preserved.
    With fewer rows than shards the last shards are empty; empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    shuffled = external_shuffle(
        df, seed=seed, bucket_bytes=bucket_bytes, min_buckets=num_shards
    )
    bucket_offsets = with_preceding_totals(
        shuffled.sizes, [], ["bucket"], {"first": "records"}
    )
    bucket_offsets = materialize(
        bucket_offsets.select("bucket", "first"), "bucket-starts"
    )
    shard, slot = _split_evenly(
        F.col("first") + F.col("place"), shuffled.record_count, num_shards
    )
    return shuffled.records.join(broadcast_if_small(bucket_offsets), "bucket").select(
        shard.cast("int").alias("shard"), slot.alias("slot"), "record"
    )


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    *,
    seed: int = 42,
    bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write the output of `assign_shards` to a new Parquet directory and read it back.

    Each shard is a `shard=N` partition. Reading its files in name order preserves the row order.
    """
    sharded_df = assign_shards(df, num_shards, seed=seed, bucket_bytes=bucket_bytes)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return (
        df.sparkSession.read.schema(sharded_df.schema)
        .parquet(path)
        .select(*sharded_df.columns)
    )


def _find_hot_keys(record_sizes: DataFrame, min_bytes: float) -> DataFrame | None:
    """Return duplicate keys whose total size exceeds `min_bytes`, or None if there are none."""
    stats = record_sizes.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("bytes").alias("bytes")
    )
    hot_keys = stats.filter((F.col("n") > 1) & (F.col("bytes") > min_bytes)).select(
        "key"
    )
    hot_keys = materialize(hot_keys, "crowds")
    return None if hot_keys.isEmpty() else broadcast_if_small(hot_keys)


def _assign_buckets(
    keyed_df: DataFrame, hot_keys: DataFrame | None, num_buckets: int
) -> DataFrame:
    """Add `bucket` and `copies` (the number of input rows represented), salting hot keys."""
    base_bucket = F.pmod("key", F.lit(num_buckets))
    unsalted_cols = {"bucket": base_bucket.cast("int"), "copies": F.lit(1)}
    if hot_keys is None:
        return keyed_df.withColumns(unsalted_cols)
    hot_counts = (
        keyed_df.join(hot_keys, "key", "left_semi").groupBy(*keyed_df.columns).count()
    )
    salt = F.explode(F.sequence(F.lit(0), F.least("count", F.lit(num_buckets)) - 1))
    salted_df = hot_counts.withColumn("turn", salt).select(
        *keyed_df.columns,
        ((base_bucket + F.col("turn")) % num_buckets).cast("int").alias("bucket"),
        _integer_divide(F.col("count") - F.col("turn") + num_buckets - 1, num_buckets)
        .cast("int")
        .alias("copies"),
    )
    return (
        keyed_df.join(hot_keys, "key", "left_anti")
        .withColumns(unsalted_cols)
        .unionByName(salted_df)
    )


def _shuffle_within_buckets(
    bucketed_df: DataFrame, num_buckets: int, seed: int
) -> DataFrame:
    """Apply a Fisher-Yates shuffle to each bucket, one task per bucket.

    Spark's `shuffle` implements Fisher-Yates, seeded with the seed plus the partition id, which
    here is the bucket. Records are sorted by key first so that task retries are deterministic.
    """
    copies = F.array_repeat(F.struct("key", "record"), F.col("copies"))
    grouped_df = (
        bucketed_df.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(F.flatten(F.collect_list(copies)).alias("records"))
    )
    by_key = F.array_sort(
        "records",
        lambda a, b: F.when(a.key < b.key, -1).when(a.key > b.key, 1).otherwise(0),
    )
    shuffled_df = grouped_df.select(
        "bucket", F.shuffle(by_key["record"], seed).alias("records")
    )
    return shuffled_df.select(
        "bucket", F.posexplode("records").alias("place", "record")
    )


def _split_evenly(
    position: Column, total: int, num_parts: int
) -> tuple[Column, Column]:
    """Map a global position to (part index, offset). Remainder rows go to the first parts."""
    base_size, remainder = divmod(total, num_parts)
    tail_position = position - remainder * (base_size + 1)
    part = F.when(tail_position < 0, _integer_divide(position, base_size + 1))
    offset = F.when(tail_position < 0, position % (base_size + 1))
    return (
        part.otherwise(remainder + _integer_divide(tail_position, max(base_size, 1))),
        offset.otherwise(tail_position % max(base_size, 1)),
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend.cast("long"), F.lit(divisor).cast("long"))
