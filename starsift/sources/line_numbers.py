"""Line numbering for text files that is deterministic across clusters and avoids a full shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_line_numbers(scan: DataFrame) -> DataFrame:
    """Add a 1-based `line_id` to a `spark.read.text` scan, consecutive across files in name order.

    A first pass counts the lines in each split, and a running total of those counts gives each
    split's offset. This pass is skipped for a single split, such as one gzip file.
    """
    lines_with_metadata = scan.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    lines = _with_fixed_splits(lines_with_metadata.toDF("file", "at", "value"))
    position = F.monotonically_increasing_id()
    if lines.rdd.getNumPartitions() <= 1 and len(scan.inputFiles()) <= 1:
        return lines.select((position + 1).alias("line_id"), "value")

    lines = lines.withColumn("position", position)
    split_stats = lines.groupBy("file", "at").agg(
        F.max("position").alias("last"), F.count("*").alias("n")
    )
    decoded_path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    offset = F.sum("n").over(Window.orderBy(decoded_path, "at")) - F.col("last")
    # Safe to broadcast: one row per split is less than Spark already holds to plan the scan.
    split_offsets = F.broadcast(split_stats.select("file", "at", offset.alias("shift")))
    line_id = (F.col("position") + F.col("shift")).alias("line_id")
    return lines.join(split_offsets, ["file", "at"]).select(line_id, "value")


def _with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Plan the scan once, so each pass does not recompute splits from the available cores."""
    spark, java_scan = scan.sparkSession, scan._jdf
    planned_rdd = java_scan.queryExecution().toRdd()
    java_df = spark._jsparkSession.internalCreateDataFrame(
        planned_rdd, java_scan.schema(), False
    )
    return DataFrame(java_df, spark)
