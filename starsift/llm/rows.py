"""Row hashing, size estimation and sampling, all evaluated in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from starsift.operators.lookups import broadcast_if_small
from starsift.sources.scratch import materialize


def row_hash(df: DataFrame, seed: int = 42) -> Column:
    """Return a seeded 64-bit hash of all columns, of any type, distinguishing nulls from values."""
    hash_inputs = [
        expr for column in _columns_as_strings(df) for expr in (column, column.isNull())
    ]
    return F.xxhash64(F.lit(seed), *hash_inputs)


def row_bytes(df: DataFrame) -> Column:
    """Return the total size in bytes of a row's values when cast to strings."""
    sizes = [
        F.coalesce(F.octet_length(column), F.lit(0))
        for column in _columns_as_strings(df)
    ]
    return sum(sizes, F.lit(0).cast("long"))


def sample_per_label(examples: DataFrame, per_label: int, seed: int = 42) -> DataFrame:
    """Sample at most `per_label` distinct texts for each label, as `label`, `text` and `slot`.

    Each text hashes to one of `per_label` slots, and each slot keeps the text with the smallest
    hash, which avoids sending a whole label to one task. For labels with surplus distinct texts,
    those whose hash is too large to be a likely minimum are filtered out before the shuffle. Rows
    with a null label or text are ignored. The sample depends only on the distinct rows and seed.
    """
    labelled = examples.select("label", "text").dropna()
    counts = labelled.groupBy("label").agg(
        F.count_distinct(_sampling_hash(seed)).alias("count")
    )
    counts = materialize(counts, "label-counts")
    # This prefilter does not use the label, so it is pushed below any join that adds the labels.
    candidates = labelled.filter(
        _is_sample_candidate(
            counts.agg(F.min("count")).first()[0] or 0, per_label, seed
        )
    )
    return _sample_by_hash_slot(
        candidates.join(broadcast_if_small(counts), "label"), ["label"], per_label, seed
    )


def sample_texts(corpus: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Sample at most `size` distinct texts, using the same method as `sample_per_label`."""
    return _sample_by_hash_slot(
        corpus.select("text", F.lit(corpus.count()).alias("count")), [], size, seed
    )


def _sample_by_hash_slot(
    df: DataFrame, group_keys: list[str], size: int, seed: int
) -> DataFrame:
    slot = F.when(F.col("count") > size, _sampling_hash(seed) % size).otherwise(
        _sampling_hash(seed)
    )
    return (
        df.filter(_is_sample_candidate(F.col("count"), size, seed))
        .groupBy(*group_keys, slot.alias("slot"))
        .agg(F.min_by("text", _sampling_hash(seed)).alias("text"))
    )


def _is_sample_candidate(row_count: Column | int, size: int, seed: int) -> Column:
    """Return a predicate that keeps about `3 * size` out of `row_count` rows."""
    return F.col("text").isNotNull() & (
        _sampling_hash(seed) / 2**53 * row_count < 3 * size
    )


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11)


def _columns_as_strings(df: DataFrame) -> list[Column]:
    """Cast each column to a string that does not depend on the session time zone."""
    columns = []
    for field in df.schema:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        columns.append(
            F.unix_micros(column) if field.dataType == TimestampType() else column
        )
    return [column.cast("string") for column in columns]
