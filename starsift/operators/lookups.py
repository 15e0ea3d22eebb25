"""Size-aware broadcast hints for looking up a few keys in a very large table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 2**20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Scan `df` and add a broadcast hint if its row count and estimated size are within the limits.

    Without the hint, Spark may shuffle the large side before it knows the other is small. Above the
    limits Spark plans a regular join, and AQE splits any skewed partitions.
    """
    byte_lengths = (
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    )
    num_rows, size_bytes = df.agg(
        F.count("*"), F.sum(sum(byte_lengths, F.lit(8 * len(df.columns))))
    ).first()
    is_small = (
        num_rows <= MAX_BROADCAST_KEYS and (size_bytes or 0) <= MAX_BROADCAST_BYTES
    )
    return F.broadcast(df) if is_small else df
