"""Jobs that build and incrementally update review tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.lookups import broadcast_if_small
from starsift.operators.versions import (
    VERSION_COLUMNS,
    get_latest_versions,
    filter_newer_versions,
)
from starsift.plans.history import (
    HISTORY_SCHEMA,
    as_of,
    build_initial_history,
    build_version_history,
)
from starsift.plans.layouts import merge_layouts
from starsift.schema import FEED_SCHEMA, RECORD_SCHEMA
from starsift.session import cached
from starsift.sources import files
from starsift.sources.inputs import (
    read_feed,
    read_legacy_reviews,
    read_lines,
    read_reviews,
    stored_reviews,
)
from starsift.sources.json_lines import OK, parse_records
from starsift.sources.parquet import write_table
from starsift.sources.quarantine import write_with_quarantine
from starsift.sources.scratch import scratch_tables
from starsift.sources.versioned import KeyedTable, id_block


def ingest_review_lines(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Load a JSON Lines dump into a typed review table and quarantine malformed lines.

    The table is the `outcome=accepted` partition of the output, with line ids as `review_id`.
    Rejected lines go to `outcome=quarantined` with their raw text and status. A rerun overwrites
    both partitions, so no line is loaded twice.
    """
    files.require_disjoint_paths(spark, output_path, input_path)
    records = parse_records(read_lines(spark, input_path), RECORD_SCHEMA)
    is_valid = F.col("status") == OK
    fields = {name: F.when(is_valid, F.col(name)) for name in RECORD_SCHEMA.names}
    output_df = records.withColumns(
        fields | {"review_id": F.when(is_valid, F.col("line_id"))}
    )
    return write_with_quarantine(output_df, is_valid, output_path)


def merge_review_layouts(
    spark: SparkSession, reviews_path: str, legacy_path: str, output_path: str
) -> DataFrame:
    """Merge reviews with the new records from a legacy-layout dump and write a review table.

    The merge is idempotent: a rerun writes the same table, and merging the dump into the result
    adds no rows.
    """
    files.require_disjoint_paths(spark, output_path, reviews_path, legacy_path)
    merged = merge_layouts(
        read_reviews(spark, reviews_path, reread=True),
        read_legacy_reviews(spark, legacy_path, reread=True),
    )
    return write_table(merged, output_path, overwrite=True)


def upsert_reviews(
    spark: SparkSession, reviews_path: str, feed_path: str, table_path: str
) -> DataFrame:
    """Atomically upsert a feed of new and edited reviews into a stored review table.

    The first run initializes the table from the reviews; later runs write only changes. An older
    version never replaces a newer one, so feeds can be replayed and applied in any order. `action`
    marks a row as from the initial load (`kept`), replacing such a row (`updated`) or `inserted`.
    """
    table = stored_reviews(spark, table_path)
    if table.next_version() == 0:
        null_version = {"delivery_id": F.lit(None), "published_at": F.lit(None)}
        initial_load = read_reviews(spark, reviews_path, reread=True).withColumns(
            null_version
        )
        table.upsert(initial_load.withColumn("action", F.lit("kept")))
    in_initial_load = F.col("previous.action").isin("kept", "updated")
    action = F.when(in_initial_load, "updated").otherwise("inserted")
    with cached(get_latest_versions(read_feed(spark, feed_path))) as latest:
        existing = table.read(matching=latest.select("review_id")).select(
            *VERSION_COLUMNS, "action"
        )
        with cached(
            filter_newer_versions(latest, existing).withColumn("action", action)
        ) as changes:
            table.upsert(
                changes, added=changes.filter(F.col("previous").isNull()).count()
            )
    return table.read()


def record_review_history(
    spark: SparkSession, reviews_path: str, feed_path: str, table_path: str
) -> DataFrame:
    """Merge a feed into a history table that retains every version of every review.

    The first run initializes the table from the reviews; later runs recompute only the reviews in
    their feed. Feeds can be replayed and applied in any order. See `plans.history` for the schema.
    """
    table = _history_table(spark, table_path)
    if table.next_version() == 0:
        table.start_from(
            build_initial_history(read_reviews(spark, reviews_path, reread=True))
        )
    keys = ["review_id", "delivery_id"]
    with scratch_tables(spark, "history") as scratch:
        incoming = scratch.write(
            read_feed(spark, feed_path).dropDuplicates(["delivery_id"])
        )
        existing = table.read(matching=incoming.select("review_id")).select(
            *FEED_SCHEMA.names
        )
        existing = scratch.write(existing.dropDuplicates(keys))
        new = incoming.join(
            broadcast_if_small(existing.select(*keys)), keys, "left_anti"
        )
        table.upsert(
            scratch.write(build_version_history(existing.unionByName(new))),
            added=new.count(),
        )
    return table.read()


def read_review_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all review versions stored by `record_review_history`."""
    return _history_table(spark, table_path).read()


def write_reviews_as_of(
    spark: SparkSession, table_path: str, moment: str, output_path: str
) -> DataFrame:
    """Write a snapshot of the reviews in a history table as of an ISO 8601 timestamp.

    A `moment` without a time zone is treated as UTC. The output is a new table any job can read.
    """
    timestamp = datetime.fromisoformat(moment)
    history = read_review_history(spark, table_path)
    reviews = as_of(
        history,
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc),
    )
    return write_table(reviews, output_path)


def _history_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, HISTORY_SCHEMA, ["review_id", "version"], id_block())
