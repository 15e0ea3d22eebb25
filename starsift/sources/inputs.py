"""Input readers shared by all jobs.

Records are read from a Parquet table or a JSON Lines *dump*. Lines are read from plain or
compressed text files, or from a Parquet table with `line_id` and `value` columns.
"""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.operators.stop_words import StopWords
from starsift.schema import (
    FEED_SCHEMA,
    LEGACY_REVIEWS_SCHEMA,
    LINES_SCHEMA,
    REVIEWS_SCHEMA,
    STORED_REVIEWS_SCHEMA,
)
from starsift.sources import files
from starsift.sources.json_lines import parse_records
from starsift.sources.line_numbers import add_line_numbers
from starsift.sources.scratch import materialize
from starsift.sources.versioned import KeyedTable, id_block

# Target range of on-disk bytes per task when repartitioning an input.
_MIN_TASK_BYTES = 2**19
_MAX_TASK_BYTES = 64 * 2**20

_STORED_REVIEWS = "stored-reviews"


def read_lines(
    spark: SparkSession, path: str, *, numbered: bool = True, spread: bool = True
) -> DataFrame:
    """Read one row per line, with the text in `value` and, if `numbered`, a unique `line_id`.

    For text files, IDs are consecutive line numbers across files in filename order. Numbering
    multiple splits requires an extra pass. Disable `spread` to skip repartitioning and preview a
    few lines without decompressing an entire gzip file.
    """
    if files.is_parquet(spark, path):
        lines = scan = spark.read.parquet(path).select(*LINES_SCHEMA.names)
    else:
        scan = spark.read.text(path)
        surrogate_id = F.monotonically_increasing_id()
        lines = (
            add_line_numbers(scan)
            if numbered
            else scan.withColumn("line_id", surrogate_id)
        )
    if spread and (num_partitions := _target_partition_count(scan, path)):
        lines = lines.repartition(num_partitions, "line_id")
    return lines if numbered else lines.select("value")


def is_record_table(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains typed records rather than unparsed lines."""
    return (
        files.is_parquet(spark, path)
        and spark.read.parquet(path).columns != LINES_SCHEMA.names
    )


def read_reviews(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    reread: bool = False,
    spread: bool = False,
) -> DataFrame:
    """Read reviews from a dump, a Parquet table or a table maintained by `upsert_reviews`.

    Each non-blank line of a dump yields one review. Malformed lines yield null fields, and a
    missing `review_id` defaults to the negated line ID. Pass `columns` to skip decoding the rest.

    Set `reread` in multi-pass jobs to materialize a dump so it is parsed only once. Set `spread`
    in jobs that tokenize every text to repartition a table with too few splits across all cores.
    """
    schema = select_fields(REVIEWS_SCHEMA, columns)
    if files.exists(spark, files.join_path(path, _STORED_REVIEWS)):
        return stored_reviews(spark, path).read().select(*schema.names)
    return _read_records(spark, path, schema, "review_id", reread, spread)


def read_legacy_reviews(
    spark: SparkSession, path: str, *, reread: bool = False
) -> DataFrame:
    """Read reviews in the legacy schema and rename the columns to their current names."""
    return _read_records(spark, path, LEGACY_REVIEWS_SCHEMA, "legacy_id", reread).toDF(
        *REVIEWS_SCHEMA.names
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the change feed of new and updated reviews, including duplicate deliveries."""
    return filter_identified_deliveries(_read_records(spark, path, FEED_SCHEMA))


def filter_identified_deliveries(feed: DataFrame) -> DataFrame:
    """Drop rows with a null review ID or version column, such as those from malformed lines."""
    return feed.dropna(subset=["delivery_id", "review_id", "published_at"])


def read_stop_words(spark: SparkSession, path: str | None = None) -> StopWords:
    """Read stop words from a table's `word` column or a text file (default: Spark's English list)."""
    if path is None:
        return StopWordsRemover.loadDefaultStopWords("english")
    source_format = "parquet" if files.is_parquet(spark, path) else "text"
    return spark.read.load(path, source_format, "word string").dropna()


def stored_reviews(spark: SparkSession, path: str) -> KeyedTable:
    """Return the review table at `path` that feeds are upserted into."""
    table_path = files.join_path(path, _STORED_REVIEWS)
    return KeyedTable(
        spark, table_path, STORED_REVIEWS_SCHEMA, ["review_id"], id_block()
    )


def select_fields(schema: StructType, names: Sequence[str] | None) -> StructType:
    """Project a schema onto the named fields, or return it unchanged if `names` is None."""
    return schema if names is None else StructType([schema[name] for name in names])


def _read_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    id_column: str | None = None,
    reread: bool = False,
    spread: bool = False,
) -> DataFrame:
    if files.is_parquet(spark, path):
        table = spark.read.parquet(path)
        if table.columns != LINES_SCHEMA.names:
            records = table.select(*schema.names).to(schema)
            num_partitions = spread and _target_partition_count(table, path)
            return records.repartition(num_partitions) if num_partitions else records
    records = parse_records(
        read_lines(spark, path, numbered=id_column in schema.names), schema
    )
    if id_column in schema.names:
        records = records.withColumn(
            id_column, F.coalesce(id_column, -F.col("line_id"))
        )
    records = records.select(*schema.names)
    return materialize(records, "records") if reread else records


def _target_partition_count(scan: DataFrame, path: str) -> int | None:
    """Return the target partition count for an input with far fewer splits than cores.

    This applies to a small table or a few gzip files of any size, where repartitioning leaves only
    decompression serial. Returns None for other inputs, which need no repartitioning.
    """
    spark = scan.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = scan.select().rdd.getNumPartitions()
    if num_splits >= num_cores:
        return None
    input_bytes = files.size_in_bytes(spark, path)
    num_partitions = max(
        min(num_cores, input_bytes // _MIN_TASK_BYTES), input_bytes // _MAX_TASK_BYTES
    )
    return num_partitions if num_partitions > 2 * num_splits else None
