"""Jobs that export reviews for downstream tools."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.layouts import CURRENT, LEGACY, with_source_layout
from starsift.plans.selection import filter_rating
from starsift.schema import REVIEWS_SCHEMA
from starsift.sources import files
from starsift.sources.csv_files import write_csv
from starsift.sources.inputs import read_legacy_reviews, read_reviews
from starsift.sources.json_lines import write_json_lines


def export_rated_reviews(
    spark: SparkSession,
    output_path: str,
    reviews_path: str | None = None,
    legacy_path: str | None = None,
    rating: float = 5.0,
    pattern: str = ".*",
    keep_ids: bool = False,
) -> DataFrame:
    """Export five-star reviews with text as JSON Lines, from current and/or legacy layouts.

    Set `rating` to select a different rating, or `pattern` to require a match in the text. Records
    are identified by `layout` and `record_id`. With `keep_ids` they keep their `review_id` instead,
    so other jobs can read the export the same way as the original.
    """
    files.require_disjoint_paths(spark, output_path, reviews_path, legacy_path)
    if not reviews_path and not legacy_path:
        raise ValueError("Give a reviews_path, a legacy_path or both")
    if keep_ids and reviews_path and legacy_path:
        raise ValueError(
            "The two layouts number their records independently; keep the ids of one"
        )
    sources = (reviews_path, read_reviews, CURRENT), (
        legacy_path,
        read_legacy_reviews,
        LEGACY,
    )
    inputs = [
        read(spark, path) if keep_ids else with_source_layout(read(spark, path), layout)
        for path, read, layout in sources
        if path
    ]
    selected = filter_rating(reduce(DataFrame.unionByName, inputs), rating, pattern)
    return write_json_lines(selected, output_path)


def export_reviews_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    overwrite: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Export all reviews, excluding images, as CSV that round-trips losslessly.

    `single_file` writes from a single task, so use it only for data that fits on one machine.
    """
    files.require_disjoint_paths(spark, output_path, input_path)
    reviews = read_reviews(
        spark, input_path, [name for name in REVIEWS_SCHEMA.names if name != "images"]
    )
    return write_csv(reviews, output_path, overwrite=overwrite, single_file=single_file)
