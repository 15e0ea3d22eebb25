"""Deterministic train/test splitting of reviews.

Each review is assigned by a hash of its id, so the split is reproducible across jobs and clusters.
A seeded random split cannot guarantee this because it depends on how the rows are partitioned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TRAIN_PERCENT = 80


def hash_bucket(num_buckets: int, key: str = "review_id", seed: int = SEED) -> Column:
    """Return a bucket in `[0, num_buckets)` from the first 32 bits of the MD5 of `seed:key`."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % num_buckets


def is_training(
    key: str = "review_id", train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Column:
    """Return a boolean column that is true for rows in the training set."""
    return hash_bucket(100, key, seed) < train_percent


def train_test_split(
    df: DataFrame,
    key: str | None = "review_id",
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into training and test sets by a hash of `key`, or randomly if `key` is None."""
    if key is None:
        train, test = df.randomSplit(
            [float(train_percent), 100.0 - train_percent], seed
        )
        return train, test
    is_train = is_training(key, train_percent, seed)
    return df.filter(is_train), df.filter(~is_train)
