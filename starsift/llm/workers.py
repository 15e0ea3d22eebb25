"""Helpers for running NumPy code in Spark tasks on bounded-size Arrow batches.

Spark strings can hold arbitrary bytes, so text is coerced to valid UTF-8 before Python decodes it.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType, StructType

from starsift.functions.columns import ColumnOrName, as_column
from starsift.session import get_unset_defaults

Batches = Iterator[pa.RecordBatch]

# Lower the 64 MB default, because each task holds several copies of a batch outside the JVM heap.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_SLICE_BYTES = 2**20
_SLICE_ROWS = 512
_COUNT_BLOCKS = 256


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each partition as an iterator of Arrow batches."""
    _configure_session(df.sparkSession)
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    sanitized_df = df.withColumns(
        {name: F.make_valid_utf8(name) for name in string_cols}
    )
    return sanitized_df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must bound the group size."""
    _configure_session(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(apply, schema)


def map_texts(
    text: ColumnOrName, func: Callable[[pa.Array], Sequence], return_type: pa.DataType
) -> Column:
    """Apply `func` to slices of a text column as an Arrow UDF. Nulls become empty strings."""
    _configure_session(SparkSession.active())

    @F.arrow_udf(from_arrow_type(return_type))
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(chunk), return_type) for chunk in iter_text_slices(texts)]
        )

    return apply(F.make_valid_utf8(as_column(text).cast("string")))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, up to about 1 MB each. Nulls become empty strings."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        end = min(
            np.searchsorted(end_offsets, end_offsets[start] + _SLICE_BYTES),
            start + _SLICE_ROWS,
        )
        yield texts[start:end].fill_null("")
        start = end


def aggregate_counts(
    df: DataFrame, size: int, count_batch: Callable[[np.ndarray, pa.RecordBatch], None]
) -> np.ndarray:
    """Aggregate all rows into `size` counters, which `count_batch` updates in place per batch.

    Each task computes partial counts, and a shuffle sums them by block, so the driver collects the
    result only once regardless of the number of tasks.
    """

    def make_aggregator(accumulate: Callable) -> Callable[[Batches], Batches]:
        def aggregate_partition(batches: Batches) -> Batches:
            totals = np.zeros(size, np.int64)
            for batch in batches:
                accumulate(totals, batch)
            yield _to_sparse_blocks(totals)

        return aggregate_partition

    schema = "block long, slots array<long>, counts array<long>"
    partial_counts = map_batches(df, make_aggregator(count_batch), schema)
    num_reducers = min(_COUNT_BLOCKS, df.sparkSession.sparkContext.defaultParallelism)
    by_block = partial_counts.repartitionById(num_reducers, F.col("block").cast("int"))
    totals = np.zeros(size, np.int64)
    for batch in (
        map_batches(by_block, make_aggregator(_accumulate_blocks), schema)
        .toArrow()
        .to_batches()
    ):
        _accumulate_blocks(totals, batch)
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length pair."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def _to_sparse_blocks(totals: np.ndarray) -> pa.RecordBatch:
    slots = np.flatnonzero(totals)
    slots = slots[np.argsort(slots % _COUNT_BLOCKS, kind="stable")]
    blocks, block_starts = np.unique(slots % _COUNT_BLOCKS, return_index=True)
    offsets = pa.array(np.append(block_starts, len(slots)), pa.int32())
    return pa.record_batch(
        {
            "block": blocks,
            "slots": pa.ListArray.from_arrays(offsets, slots),
            "counts": pa.ListArray.from_arrays(offsets, totals[slots]),
        }
    )


def _accumulate_blocks(totals: np.ndarray, blocks: pa.RecordBatch) -> None:
    np.add.at(
        totals,
        blocks["slots"].flatten().to_numpy(),
        blocks["counts"].flatten().to_numpy(),
    )


def _configure_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, and add this package to the local workers' PYTHONPATH."""
    for key, value in get_unset_defaults(spark, _ARROW_BATCH_CONF).items():
        spark.conf.set(key, value)
    # On a cluster, the package is distributed with `--py-files` instead.
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.partition("[")[0] == "local" and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))
