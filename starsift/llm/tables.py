"""Readers and holdout splits for corpus tables, stored as `<name>.parquet` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.lookups import broadcast_if_small
from starsift.sources.files import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `embeddings` or `labels` table."""
    return spark.read.parquet(join_path(str(data_dir), f"{name}.parquet"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row is in `fold`, by the CRC-32 of its `doc_id` string. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_language_holdout() -> Column:
    """Match the one third of documents held out from language identification training."""
    return in_fold(1, 3)


def is_toxicity_holdout() -> Column:
    """Match the one fifth of documents whose toxicity labels are held out from training."""
    return in_fold(0, 5)


def read_toxicity_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `text` and `toxic` label of labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return texts.join(
        broadcast_if_small(labels.filter(~is_toxicity_holdout())), "doc_id"
    )
