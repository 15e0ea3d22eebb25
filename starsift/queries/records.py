"""Queries that profile, ingest, validate, search and export review records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.nested import flatten_scalars
from starsift.functions.records import flat_record
from starsift.jobs import dumps, exports, loading, reports
from starsift.plans import quality, selection
from starsift.queries import _sql as sql
from starsift.queries._tables import load_reviews, table_path
from starsift.schema import RECORD_FIELDS, REVIEWS_SCHEMA
from starsift.session import create_small_dataframe
from starsift.sources.inputs import select_fields
from starsift.sources.json_lines import parse_records
from starsift.sources.parquet import reopen
from starsift.sources.scratch import materialize, scratch_path

RETURNS_AND_FAILURES_PATTERN = "[Rr]efund|[Rr]eturned|stopped working"

_COMBINED_REVIEWS = f"""(
    SELECT 'current' AS layout, review_id AS record_id, {sql.RECORD_COLUMNS} FROM reviews
    UNION ALL SELECT 'legacy', review_id, {sql.RECORD_COLUMNS} FROM {sql.LEGACY_REVIEWS})"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw dump's row count, columns and nested schema."""
    output_path = scratch_path(spark, "profile")
    profile = reports.profile_dump(
        spark, table_path(data_dir, "review_lines"), output_path
    )
    return create_small_dataframe(
        spark,
        "row_count long, column_count int, column_names string, schema string",
        row_count=[profile.row_count],
        column_count=[len(profile.schema)],
        column_names=[",".join(profile.schema.names)],
        schema=[profile.schema.simpleString()],
    )


def ingest_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw dump's non-blank lines as typed reviews, quarantining invalid lines."""
    output_path = scratch_path(spark, "ingested")
    df = loading.ingest_review_lines(
        spark, table_path(data_dir, "review_lines"), output_path
    )
    return df.select("line_id", "status", *flat_record())


INGEST_REVIEW_LINES_SQL = f"""
WITH dump AS {sql.PARSED_LINES}
SELECT line_id, status, {sql.FLAT_RECORD_COLUMNS} FROM dump WHERE status = 'ok'
UNION ALL BY NAME SELECT line_id, status FROM dump WHERE status <> 'ok'
"""


def convert_unknown_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw dump using an inferred schema and return one row per stored scalar value."""
    output_path = scratch_path(spark, "converted")
    df = dumps.convert_dump(spark, table_path(data_dir, "review_lines"), output_path)
    entries = flatten_scalars(F.col("record"), df.schema["record"].dataType)
    return reopen(materialize(df.select("line_id", F.inline(entries)), "values"), spark)


def extract_review_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and union five-star records with text from the reviews table and the raw dump."""

    def extract_records(
        source_label: str, table_name: str, fields: str | None
    ) -> DataFrame:
        output_path = scratch_path(spark, "extract")
        df = dumps.extract_dump(
            spark, table_path(data_dir, table_name), output_path, 5, fields
        )
        return parse_records(
            df, select_fields(REVIEWS_SCHEMA, ["review_id", "text"])
        ).select(
            F.lit(source_label).alias("dump"),
            "review_id",
            F.array_join(F.sort_array(F.json_object_keys("value")), ",").alias(
                "field_names"
            ),
            "text",
        )

    reviews_df = extract_records(
        "reviews", "reviews", "review_id,parent_asin,rating,text"
    )
    lines_df = extract_records("lines", "review_lines", None).drop("review_id")
    return reviews_df.unionByName(lines_df, allowMissingColumns=True)


EXTRACT_REVIEW_DUMP_SQL = f"""
SELECT 'reviews' AS dump, review_id,
       if(parent_asin IS NULL, '', 'parent_asin,') || 'rating,review_id,text' AS field_names, text
FROM reviews WHERE rating = 5 AND text IS NOT NULL
UNION ALL
SELECT 'lines', NULL, array_to_string(list_sort(list_distinct(
           [key FOR key IN json_keys(object) IF json_type(object, key) <> 'NULL'])), ','), text
FROM {sql.PARSED_LINES} WHERE rating = 5 AND json_type(object, 'text') = 'VARCHAR'
"""


def split_raw_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable IDs to the raw dump's records and return the saved train/test split."""
    output_path = scratch_path(spark, "split")
    return dumps.split_dump(spark, table_path(data_dir, "review_lines"), output_path)


SPLIT_RAW_DUMP_SQL = f"""
WITH positions AS (
    SELECT line_id, row_number() OVER (ORDER BY line_id) AS line_number FROM review_lines
), records AS (
    SELECT row_number() OVER (ORDER BY line_id) AS review_id, *
    FROM {sql.PARSED_LINES} JOIN positions USING (line_id) WHERE object IS NOT NULL)
SELECT review_id, line_number, if({sql.IS_TRAINING}, 'train', 'test') AS split, rating,
       if(json_type(object, 'text') = 'VARCHAR', text, NULL) AS text
FROM records
"""


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the reviews schema, then count nulls, invalid values and duplicate records."""
    return quality.validate_reviews(spark.read.parquet(table_path(data_dir, "reviews")))


_NULL_COUNTS = ", ".join(
    f"count(*) - count({name}) AS null_{name}" for name in RECORD_FIELDS
)
VALIDATE_REVIEWS_SQL = f"""
WITH counts AS (
    SELECT count(*) AS total_rows, {_NULL_COUNTS},
           count(text) FILTER ({sql.WORD_COUNT} = 0) AS blank_text,
           count(*) FILTER (rating NOT IN (1, 2, 3, 4, 5)) AS bad_rating,
           count(*) FILTER (helpful_vote < 0) AS negative_votes,
           count(*) FILTER ({sql.YEAR} < 1996) AS early_timestamp,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT {sql.RECORD_COLUMNS} FROM reviews))
               AS repeated_record
    FROM reviews)
SELECT check_name, failed_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failed_rows)
"""


def merge_review_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the reviews table with deduplicated legacy records that it does not already contain."""
    return loading.merge_review_layouts(
        spark,
        table_path(data_dir, "reviews"),
        table_path(data_dir, "legacy_reviews"),
        scratch_path(spark, "merged-reviews"),
    ).select(
        "layout", "record_id", "parent_asin", "user_id", "timestamp", "rating", "text"
    )


MERGE_REVIEW_LAYOUTS_SQL = f"""
SELECT layout, record_id, parent_asin, user_id, timestamp, rating, text FROM {_COMBINED_REVIEWS}
QUALIFY layout = 'current'
     OR row_number() OVER (PARTITION BY {sql.RECORD_COLUMNS} ORDER BY layout, record_id) = 1
"""


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and updated reviews from the feed and return the resulting table."""
    upserted_df = loading.upsert_reviews(
        spark,
        table_path(data_dir, "reviews"),
        table_path(data_dir, "review_feed"),
        scratch_path(spark, "review-table"),
    )
    columns = ["parent_asin", "rating", "text", "timestamp", "verified_purchase"]
    return upserted_df.select("review_id", "action", "delivery_id", *columns)


UPSERT_REVIEWS_SQL = f"""
SELECT review_id,
       CASE WHEN delivery_id IS NULL THEN 'kept'
            WHEN review_id IN (SELECT review_id FROM reviews) THEN 'updated'
            ELSE 'inserted' END AS action,
       delivery_id, parent_asin, rating, text, timestamp, verified_purchase
FROM {sql.CURRENT_REVIEWS}
"""


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 review history with each version's validity period and changed fields."""
    history_df = loading.record_review_history(
        spark,
        table_path(data_dir, "reviews"),
        table_path(data_dir, "review_feed"),
        scratch_path(spark, "review-history"),
    )
    validity_cols = F.col("published_at").alias("valid_from"), "valid_to"
    return history_df.select(
        "review_id",
        "version",
        "delivery_id",
        *validity_cols,
        "changed_fields",
        "parent_asin",
        "rating",
    )


_CHANGED_FIELD_EXPRS = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER in_order THEN '{name}' END"
    for name in RECORD_FIELDS
)
REVIEW_HISTORY_SQL = f"""
SELECT review_id, CAST(row_number() OVER in_order AS INTEGER) AS version, delivery_id,
       CAST(published_at AS TIMESTAMPTZ) AS valid_from,
       CAST(lead(published_at) OVER in_order AS TIMESTAMPTZ) AS valid_to,
       CASE WHEN row_number() OVER in_order > 1 THEN concat_ws(',', {_CHANGED_FIELD_EXPRS})
       END AS changed_fields, parent_asin, rating
FROM (SELECT * FROM {sql.DELIVERIES} UNION ALL BY NAME SELECT * FROM reviews)
WINDOW in_order AS (PARTITION BY review_id ORDER BY published_at NULLS FIRST, delivery_id)
"""


def five_star_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current and legacy five-star reviews with text to JSON Lines and read them back."""
    return exports.export_rated_reviews(
        spark,
        scratch_path(spark, "five-stars"),
        reviews_path=table_path(data_dir, "reviews"),
        legacy_path=table_path(data_dir, "legacy_reviews"),
    ).select("layout", "record_id", *flat_record())


FIVE_STAR_REVIEWS_SQL = f"""
SELECT layout, record_id, {sql.FLAT_RECORD_COLUMNS}
FROM {_COMBINED_REVIEWS} WHERE rating = 5 AND text IS NOT NULL
"""


def export_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all reviews to CSV, excluding the images column, and read them back."""
    output_path = scratch_path(spark, "reviews-csv")
    return exports.export_reviews_csv(
        spark, table_path(data_dir, "reviews"), output_path
    )


EXPORT_REVIEWS_CSV_SQL = "SELECT * EXCLUDE (images) FROM reviews"


def flatten_review_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each review's images array into one row per image."""
    return selection.flatten_images(load_reviews(spark, data_dir))


FLATTEN_REVIEW_IMAGES_SQL = f"""
SELECT review_id, position, parent_asin, image.*
FROM (SELECT review_id, parent_asin, {sql.position("images")}, unnest(images) AS image FROM reviews)
"""


def search_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-star reviews that mention refunds, returns or product failures."""
    df = selection.filter_rating(
        load_reviews(spark, data_dir), 1, RETURNS_AND_FAILURES_PATTERN
    )
    return df.select("review_id", "parent_asin", "timestamp", "text")


SEARCH_REVIEWS_SQL = f"""
SELECT review_id, parent_asin, timestamp, text FROM reviews
WHERE rating = 1 AND regexp_matches(text, '{RETURNS_AND_FAILURES_PATTERN}')
"""
