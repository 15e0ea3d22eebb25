"""Loaders for the tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.stop_words import StopWords
from starsift.sources.files import join_path
from starsift.sources.inputs import read_reviews, read_stop_words


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path for a table."""
    return join_path(str(data_dir), f"{name}.parquet")


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `reviews` table."""
    return read_reviews(spark, table_path(data_dir, "reviews"))


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `reviews` table for queries that tokenize every review text."""
    return read_reviews(spark, table_path(data_dir, "reviews"), spread=True)


def load_stop_words(spark: SparkSession, data_dir: str) -> StopWords:
    """Load the `stop_words` table."""
    return read_stop_words(spark, table_path(data_dir, "stop_words"))
