"""Lossless CSV I/O that preserves quotes, newlines, surrounding spaces, empty strings and nulls.

Files follow RFC 4180. Nulls are written as empty fields and empty strings as `""`, so no string
has to be reserved as a null marker.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


def write_csv(
    rows: DataFrame, path: str, *, overwrite: bool, single_file: bool = False
) -> DataFrame:
    """Write a directory of CSV files with headers and return a DataFrame that reads it back.

    Fails if the directory exists, unless `overwrite` is set. By default, each task writes one
    file. With `single_file`, one task writes all rows in no particular order, while upstream
    stages still run in parallel.
    """
    if single_file:
        rows = rows.repartition(1)
    rows.write.csv(
        path,
        mode="overwrite" if overwrite else "errorifexists",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`. Values may span lines, so files are not splittable."""
    # Spark reads both an empty field and `""` as null unless `nullValue` is set to another string.
    null_sentinel = uuid.uuid4().hex
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        nullValue=null_sentinel,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
