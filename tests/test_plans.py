"""Check the physical plan properties that determine whether queries scale to large inputs."""

import re

import pytest

from starsift.plans import history, products, timeline, words
from starsift.queries import all_queries
from starsift.sources.inputs import read_feed, read_reviews
from starsift.sources.versioned import KeyedTable, id_block
from tests.helpers import write_lines

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that captures a physical plan with automatic broadcast joins disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def reviews(spark, tiny_dir):
    return read_reviews(spark, f"{tiny_dir}/reviews.parquet")


def scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_yearly_summary_scans_four_columns_once(plan_of, reviews):
    plan = plan_of(timeline.yearly_summary(reviews))
    assert scanned_columns(plan) == [set(timeline.SUMMARY_COLUMNS)]
    assert "Join" not in plan


def test_only_top_product_keys_are_broadcast(plan_of, reviews):
    plan = plan_of(words.top_product_words(reviews))
    assert re.search(
        r"BroadcastExchange.*\n(.*Filter.*\n)?.*TakeOrdered\w+\(limit=10,", plan
    )
    assert scanned_columns(plan) == [{"parent_asin", "text"}, {"parent_asin"}]


def test_filters_are_pushed_down_to_scan(spark, tiny_dir, plan_of):
    assert "EqualTo(rating,1.0)" in plan_of(QUERIES["search_reviews"](spark, tiny_dir))


def test_filter_does_not_duplicate_json_parsing(spark, tmp_path, plan_of):
    dump_df = read_reviews(spark, write_lines(tmp_path / "dump.gz", [{}]))
    filtered_df = dump_df.filter("rating = 5 AND text IS NOT NULL")
    assert plan_of(filtered_df).count("from_json") == plan_of(dump_df).count(
        "from_json"
    )


@pytest.mark.parametrize(
    "name",
    [
        "review_word_counts",
        "cleaned_review_tokens",
        "review_term_counts",
        "review_tf_idf",
        "train_test_split",
        "flatten_review_images",
    ],
)
def test_per_review_queries_avoid_shuffles_and_python_udfs(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, tiny_dir))
    assert not re.search(r"\bExchange|Python", plan)


@pytest.mark.parametrize(
    "name",
    [
        "most_helpful_reviews",
        "top_products_per_year",
        "top_phrases",
        "product_keywords",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, tiny_dir))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_review_windows_are_not_partitioned_by_product_alone(plan_of, reviews):
    plan = plan_of(products.rating_before_review(reviews))
    review_windows = re.findall(r"Window \[.*review_id.*", plan)
    assert review_windows and all(
        "windowspecdefinition(_slice" in line for line in review_windows
    )


def test_version_history_scans_once_and_partitions_by_block(spark, tiny_dir, plan_of):
    versions = read_feed(spark, f"{tiny_dir}/review_feed.parquet").distinct()
    plan = plan_of(history.build_version_history(versions))
    assert sum("published_at" in columns for columns in scanned_columns(plan)) == 1
    assert re.search(r"Exchange hashpartitioning\(review_id#\w+, block#", plan)
    assert "SortMergeJoin" not in plan


def test_totals_are_attached_without_a_join(spark, tiny_dir, plan_of):
    assert not re.search(
        "Join|Cartesian", plan_of(QUERIES["attach_total"](spark, tiny_dir))
    )


def test_key_lookup_does_not_shuffle_stored_rows(spark, tmp_path, plan_of):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"], id_block("id"))
    for size in (100, 50, 20):
        table.upsert(spark.range(size))
    assert not re.search(r"\bExchange", plan_of(table.read(matching=spark.range(3))))


def test_upserted_table_is_read_without_shuffle_or_join(spark, tiny_dir, plan_of):
    assert not re.search(
        "Exchange|Join", plan_of(QUERIES["upsert_reviews"](spark, tiny_dir))
    )
