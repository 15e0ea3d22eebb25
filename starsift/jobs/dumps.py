"""Jobs that transform a raw dump and preserve all fields, even those not in the schema."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.models.split import is_training
from starsift.operators.running_totals import with_preceding_totals
from starsift.plans.selection import filter_rating, preview_rows
from starsift.schema import REVIEWS_SCHEMA
from starsift.sources import files, json_lines
from starsift.sources.inputs import is_record_table, read_lines, select_fields
from starsift.sources.parquet import write_table
from starsift.sources.profile import read_inferred, read_profile
from starsift.sources.scratch import materialize

log = logging.getLogger(__name__)


def convert_dump(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Load a dump of unknown schema into a new Parquet table of `line_id` and a typed `record`.

    The schema is inferred from all lines, as in `profile`, and logged with five sample records.
    Lines that are not JSON objects are kept as `_corrupt_record`.
    """
    files.require_path_absent(spark, output_path)
    schema = read_profile(spark, input_path).schema
    log.info("Schema: %s", schema.simpleString())
    table = write_table(read_inferred(spark, input_path, schema), output_path)
    for (record,) in preview_rows(table.select(F.to_json("record"))).collect():
        log.info("Parsed record: %s", record)
    return table


def extract_dump(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rating: float = 5.0,
    fields: str | None = None,
) -> DataFrame:
    """Extract records that have text and the given rating into a dump that any job can read.

    Records keep all their fields, including any `review_id`, or only the comma-separated `fields`.
    Null fields are omitted. A rerun overwrites the output. Returns the written lines.
    """
    files.require_disjoint_paths(spark, output_path, input_path)
    keys = None if fields is None else fields.split(",")
    if is_record_table(spark, input_path):
        records = filter_rating(spark.read.parquet(input_path), rating)
        selected_columns = [
            name for name in records.columns if keys is None or name in keys
        ]
        line = F.to_json(F.struct(*selected_columns), {"ignoreNullFields": "true"})
    else:
        records = filter_rating(
            _parse_review_fields(read_lines(spark, input_path, numbered=False)), rating
        )
        line = json_lines.normalize_object(F.col("value"), keys)
    records.select(line).write.mode("overwrite").text(output_path)
    return read_lines(spark, output_path, numbered=False)


def split_dump(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Assign sequential ids to a dump that has none, and write a train/test split.

    A record's `review_id` is its position among all records, with files ordered by name, so it is
    independent of file splits, compression and the cluster. The output is a new JSON Lines
    directory partitioned into `split=train` and `split=test`, using the same split as the model
    jobs. Returns each record's id, `line_number`, `split`, rating and text.
    """
    files.require_path_absent(spark, output_path)
    flags = {
        "line": F.lit(1),
        "record": json_lines.is_object(F.col("value")).cast("int"),
    }
    lines = materialize(read_lines(spark, input_path).withColumns(flags), "lines")
    # Sort only the ids and flags, then join the text back in.
    counts = {"lines_before": "line", "records_before": "record"}
    positions = with_preceding_totals(
        lines.drop("value"), [], ["line_id"], counts
    ).filter("record = 1")
    positions = positions.select(
        "line_id",
        (F.col("records_before") + 1).alias("review_id"),
        (F.col("lines_before") + 1).alias("line_number"),
    )
    records = positions.join(lines, "line_id").select(
        json_lines.add_numeric_field(
            F.col("value"), "review_id", F.col("review_id")
        ).alias("value"),
        F.when(is_training(), "train").otherwise("test").alias("split"),
    )
    records.write.partitionBy("split").text(output_path)
    # An empty output has no partition directories, so partition discovery cannot infer `split`.
    written = spark.read.text(output_path).unionByName(
        records.limit(0), allowMissingColumns=True
    )
    return positions.join(_parse_review_fields(written), "review_id").select(
        "review_id", "line_number", "split", "rating", "text"
    )


def _parse_review_fields(lines: DataFrame) -> DataFrame:
    """Parse `review_id`, `rating` (if numeric) and `text` (if a string) into new columns."""
    schema = select_fields(REVIEWS_SCHEMA, ["review_id", "rating", "text"])
    parsed = json_lines.parse_records(lines, schema)
    return parsed.withColumn(
        "text", json_lines.null_unless_string(F.col("value"), "text", F.col("text"))
    )
