"""Read and write plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession


def write_table(rows: DataFrame, path: str, *, overwrite: bool = False) -> DataFrame:
    """Write a Parquet table and read it back. Fails if `path` exists, unless `overwrite` is set."""
    rows.write.parquet(path, mode="overwrite" if overwrite else "errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def reopen(table: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a table returned by `write_table` in another session."""
    return spark.read.schema(table.schema).parquet(*table.inputFiles())
