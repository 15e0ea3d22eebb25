"""Tests for the file-based batch jobs, covering their output and behavior on reruns."""

import csv
import json
import logging
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starsift.jobs import exports, loading, reports, training, word_counts
from starsift.jobs.dumps import convert_dump, split_dump
from starsift.plans.quality import validate_reviews
from starsift.queries import products, records, saved_counts, timeline
from starsift.schema import FEED_SCHEMA, RECORD_FIELDS, SchemaError
from starsift.sources.inputs import read_reviews, stored_reviews
from starsift.sources.quarantine import accepted_path, quarantine_path
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    make_delivery,
    make_df,
    part_files,
    recording_scans,
    make_review,
    run_sql,
    stopping_at_commit,
    read_table_rows,
    write_lines,
    write_table,
    read_output_lines,
)


@pytest.fixture(scope="module")
def dumps(awkward_dir, tmp_path_factory):
    """Write the edge-case tables in the file formats that the jobs read in production."""
    dump_dir = tmp_path_factory.mktemp("dumps")

    def read_lines(table):
        return [row["value"] for row in read_table_rows(awkward_dir, table)]

    for part in range(3):
        write_lines(
            dump_dir / "saved" / f"part-0000{part}", read_lines("saved_counts")[part::3]
        )
    return SimpleNamespace(
        reviews=write_lines(
            dump_dir / "reviews.jsonl.gz", read_table_rows(awkward_dir, "reviews")
        ),
        legacy=write_lines(
            dump_dir / "legacy.jsonl.gz", read_table_rows(awkward_dir, "legacy_reviews")
        ),
        feed=write_lines(
            dump_dir / "feed.jsonl", read_table_rows(awkward_dir, "review_feed")
        ),
        raw=write_lines(dump_dir / "raw.jsonl.gz", read_lines("review_lines")),
        saved=str(dump_dir / "saved"),
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def log(caplog):
    caplog.set_level(logging.INFO, "starsift")
    return caplog


def read_csv_records(output_dir):
    (part_file,) = part_files(output_dir)
    with part_file.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


@pytest.mark.parametrize(
    ("job", "statement", "order"),
    [
        (reports.write_yearly_summary, timeline.YEARLY_SUMMARY_SQL, lambda row: row[0]),
        (
            reports.write_top_product_trends,
            products.TOP_PRODUCT_TRENDS_SQL,
            lambda row: row[:2],
        ),
        (
            reports.write_top_product_words,
            products.TOP_PRODUCT_WORDS_SQL,
            lambda row: -int(row[1]),
        ),
    ],
    ids=["summary", "trends", "words"],
)
def test_reports_overwrite_output_with_sorted_csv(
    spark, dumps, awkward_dir, output, job, statement, order
):
    write_lines(output / "part-stale.csv", ["left by an earlier run"])
    result_df = job(spark, dumps.reviews, str(output))
    assert_matches_sql(result_df, statement, awkward_dir)
    header, *rows = read_csv_records(output)
    assert header == result_df.columns
    assert rows == sorted(rows, key=order)


def test_writes_all_product_reports_despite_malformed_lines(
    spark, dumps, awkward_dir, tmp_path
):
    names = reports.ProductReports._fields
    for name in names:
        write_lines(tmp_path / name / "part-stale.csv", ["left by a stopped run"])
    reports.write_product_reports(
        spark, dumps.raw, *(str(tmp_path / name) for name in names)
    )
    _, expected = run_sql(products.TOP_PRODUCTS_REPORT_SQL, awkward_dir)
    for name in names:
        assert len(read_csv_records(tmp_path / name)) == 1 + sum(
            row[0] == name for row in expected
        )


def test_profile_dump_writes_report_with_title(spark, tmp_path, output, log):
    dump = write_lines(
        tmp_path / "dump.gz", ["broken", "", *[{"b": [{"c": 1}], "a": 1.5}] * 6]
    )
    reports.profile_dump(spark, dump, str(output))
    assert read_output_lines(output) == [
        "JSON Lines dump profile",
        "-----------------------",
        "Rows: 7",
        "Columns: 3",
        "Column names: _corrupt_record,a,b",
        "Schema: struct<_corrupt_record:string,a:double,b:array<struct<c:bigint>>>",
    ]
    assert log.text.count('Sample record: {"b"') == 5


def test_sample_dump_profile_matches_spark_inferred_schema(spark, sample_dir, tmp_path):
    lines = [row["value"] for row in read_table_rows(sample_dir, "review_lines")]
    inferred_df = spark.read.json(write_lines(tmp_path / "dump.jsonl", lines))
    names = inferred_df.columns
    expected = (
        inferred_df.count(),
        len(names),
        ",".join(names),
        inferred_df.schema.simpleString(),
    )
    assert_same_rows(records.dataset_profile(spark, sample_dir), [expected])


@pytest.mark.parametrize(
    "job",
    [
        reports.profile_dump,
        word_counts.count_raw_words,
        word_counts.rank_saved_words,
        training.evaluate_rating_model,
        training.train_rating_model,
        training.train_sentiment_model,
        training.fit_text_features,
        training.recommend_products,
        convert_dump,
        split_dump,
    ],
)
def test_non_overwriting_jobs_fail_if_output_exists(spark, dumps, output, job):
    write_lines(output / "part-0", ["precious"])
    with pytest.raises(FileExistsError):
        job(spark, dumps.raw, str(output))
    assert read_output_lines(output) == ["precious"]


@pytest.mark.parametrize(
    "job",
    [
        reports.write_yearly_summary,
        reports.write_top_product_trends,
        reports.write_top_product_words,
        reports.check_review_table,
        loading.ingest_review_lines,
        word_counts.load_saved_counts,
        training.evaluate_sentiment_model,
        lambda spark, dump, output: loading.merge_review_layouts(
            spark, dump, dump, output
        ),
        lambda spark, dump, output: exports.export_rated_reviews(spark, output, dump),
        lambda spark, dump, output: word_counts.count_and_rank_words(
            spark, dump, output, "top"
        ),
    ],
)
def test_jobs_refuse_to_overwrite_input(spark, output, job):
    dump = write_lines(output / "part-0", ["precious"])
    with pytest.raises(ValueError, match="would replace"):
        job(spark, dump, output.as_uri())
    assert read_output_lines(output) == ["precious"]


def test_five_star_export_has_full_records_from_both_layouts(
    spark, dumps, awkward_dir, output
):
    exports.export_rated_reviews(spark, str(output), legacy_path=dumps.legacy, rating=1)
    exports.export_rated_reviews(spark, str(output), dumps.reviews, dumps.legacy)
    exported = [json.loads(line) for line in read_output_lines(output)]
    assert not any(None in record.values() for record in exported)
    for record in exported:
        record["image_count"] = len(record["images"]) if "images" in record else None
    columns, expected = run_sql(records.FIVE_STAR_REVIEWS_SQL, awkward_dir)
    assert_same_rows(
        [[record.get(name) for name, _ in columns] for record in exported], expected
    )


def test_csv_export_overwrites_only_when_requested(spark, dumps, awkward_dir, output):
    exports.export_reviews_csv(spark, dumps.reviews, str(output))
    with pytest.raises(AnalysisException, match="already exists"):
        exports.export_reviews_csv(spark, dumps.reviews, str(output))
    rerun_df = exports.export_reviews_csv(
        spark, dumps.reviews, str(output), True, single_file=True
    )
    assert len(part_files(output)) == 1
    assert_matches_sql(rerun_df, records.EXPORT_REVIEWS_CSV_SQL, awkward_dir)


def test_ingestion_is_idempotent(spark, tmp_path, output):
    # Synthetic input: a duplicated valid record, then blank, truncated and mistyped lines.
    valid = {"rating": 5, "images": [{"attachment_type": "IMAGE"}]}
    dump = write_lines(
        tmp_path / "dump.gz", [valid, valid, " ", '{"rating": 4', '{"rating": "4"}']
    )
    for _ in range(2):
        loading.ingest_review_lines(spark, dump, str(output))
    accepted_df = read_reviews(spark, accepted_path(str(output)))
    loaded_df = accepted_df.select("review_id", "rating", "images.attachment_type")
    assert_same_rows(loaded_df, [(1, 5.0, ["IMAGE"]), (2, 5.0, ["IMAGE"])])
    quarantined_df = spark.read.parquet(quarantine_path(str(output))).select(
        "line_id", "status", "value"
    )
    assert_same_rows(
        quarantined_df,
        [(4, "malformed", '{"rating": 4'), (5, "mistyped", '{"rating": "4"}')],
    )


def test_validation_reports_all_schema_errors(spark):
    invalid_df = make_df(spark, []).drop("title").withColumn("rating", F.lit("5"))
    with pytest.raises(
        SchemaError, match="rating is string, expected double; title is missing"
    ):
        validate_reviews(invalid_df)


def test_legacy_dump_merge_is_idempotent(spark, dumps, awkward_dir, tmp_path):
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    merged_df = loading.merge_review_layouts(
        spark, dumps.reviews, dumps.legacy, first_path
    )
    _, expected = run_sql(records.MERGE_REVIEW_LAYOUTS_SQL, awkward_dir)
    assert_same_rows(
        merged_df.select("layout", "record_id"), [row[:2] for row in expected]
    )
    assert merged_df.select("review_id").dropna().distinct().count() == len(expected)
    rerun_df = loading.merge_review_layouts(
        spark, first_path, dumps.legacy, second_path
    )
    columns = ["review_id", *RECORD_FIELDS]
    assert_same_rows(rerun_df.select(*columns), merged_df.select(*columns).collect())


def test_upsert_ignores_stale_updates(spark, tmp_path, output):
    reviews = [make_review(1, text="old", rating=1.0), make_review(2)]
    reviews_path = write_table(tmp_path / "reviews.parquet", reviews)
    feeds = {
        "newer": [
            make_delivery(5, 1, hours=9, text="newest"),
            make_delivery(6, 3, hours=1, text="first"),
        ],
        "older": [
            make_delivery(7, 1, hours=8, text="stale"),
            make_delivery(8, 3, hours=1, text="second"),
        ],
    }
    for name in ("newer", "older", "newer"):
        feed_path = write_table(tmp_path / f"{name}.parquet", feeds[name], FEED_SCHEMA)
        upserted_df = loading.upsert_reviews(
            spark, reviews_path, feed_path, str(output)
        )
    assert_same_rows(
        upserted_df.select("review_id", "action", "delivery_id", "rating"),
        [(1, "updated", 5, None), (2, "kept", None, None), (3, "inserted", 8, None)],
    )
    reloaded_df = read_reviews(spark, str(output), ["review_id", "text"])
    assert_same_rows(reloaded_df, [(1, "newest"), (2, None), (3, "second")])


def test_interrupted_upsert_preserves_previous_version(
    spark, dumps, awkward_dir, output
):
    with stopping_at_commit(2), pytest.raises(SimulatedCrash):
        loading.upsert_reviews(spark, dumps.reviews, dumps.feed, str(output))
    assert_same_rows(
        read_reviews(spark, str(output)), read_reviews(spark, dumps.reviews).collect()
    )
    upserted_df = loading.upsert_reviews(spark, dumps.reviews, dumps.feed, str(output))
    columns, expected = run_sql(records.UPSERT_REVIEWS_SQL, awkward_dir)
    assert_same_rows(upserted_df.select(*dict(columns)), expected)


def test_upsert_does_not_rescan_written_data(spark, dumps, output):
    with recording_scans() as scans:
        loading.upsert_reviews(spark, dumps.reviews, dumps.feed, str(output))
    initial_load, merged = sorted(set(scans))
    assert scans == [initial_load, initial_load, merged]


def test_upsert_row_count_includes_null_and_duplicate_ids(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("starsift.sources.versioned.ROWS_PER_PART", 3)
    reviews_path = write_table(
        tmp_path / "reviews.parquet",
        [make_review(None), make_review(1), make_review(2)] * 2,
    )
    deliveries = [
        make_delivery(5, 1),
        make_delivery(6, None),
        make_delivery(None, 2),
        make_delivery(7, 20_000),
    ] * 2
    duplicate_rows = [(None, "kept", None), (1, "updated", 5), (2, "kept", None)] * 2
    for i, rows in enumerate([deliveries, [], deliveries]):
        feed_path = write_table(tmp_path / f"{i}.parquet", rows, FEED_SCHEMA)
        upserted_df = loading.upsert_reviews(
            spark, reviews_path, feed_path, str(output)
        )
        assert_same_rows(
            upserted_df.select("review_id", "action", "delivery_id"),
            [*duplicate_rows, (20_000, "inserted", 7)],
        )
        table_metadata = stored_reviews(spark, str(output)).versions.current()[
            "tables"
        ]["keyed"]
        assert (table_metadata["rows"], table_metadata["parts"]) == (7, 4)


def test_history_supports_as_of_queries_with_out_of_order_feeds(
    spark, tmp_path, output
):
    reviews_path = write_table(
        tmp_path / "reviews.parquet", [make_review(1, text="first", rating=1.0)]
    )
    feeds = {
        "late": [make_delivery(5, 1, hours=9, text="third")],
        "early": [
            make_delivery(7, 1, hours=2, text="second"),
            make_delivery(8, 2, hours=3, text="new"),
        ],
    }
    for name in ("late", "early", "late"):
        feed_path = write_table(tmp_path / f"{name}.parquet", feeds[name], FEED_SCHEMA)
        history_df = loading.record_review_history(
            spark, reviews_path, feed_path, str(output)
        )
    assert_same_rows(
        history_df.select("review_id", "version", "changed_fields"),
        [(1, 1, None), (1, 2, "rating,text"), (1, 3, "text"), (2, 1, None)],
    )
    for hour, texts in {
        "01": ["first"],
        "02": ["second"],
        "09": ["third", "new"],
    }.items():
        as_of = f"2024-01-01T{hour}:00"
        snapshot_path = str(tmp_path / hour)
        loading.write_reviews_as_of(spark, str(output), as_of, snapshot_path)
        assert_same_rows(read_reviews(spark, snapshot_path, ["text"]), zip(texts))


def test_initial_history_is_written_once(spark, dumps, output):
    loading.record_review_history(spark, dumps.reviews, dumps.feed, str(output))
    assert len(list((output / "data").iterdir())) == 1


@pytest.mark.usefixtures("as_if_large")
def test_history_links_adjacent_versions_across_blocks(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("starsift.plans.history.VERSIONS_PER_BLOCK", 2)
    history_df = records.review_history(spark, awkward_dir)
    assert_matches_sql(history_df, records.REVIEW_HISTORY_SQL, awkward_dir)


@pytest.mark.parametrize("written", [False, True])
def test_history_with_null_and_duplicate_ids_recovers_from_crash(
    spark, tmp_path, output, written
):
    reviews = [make_review(None), make_review(1, text="old"), make_review(2)] * 2
    deliveries = [
        make_delivery(5, 1),
        make_delivery(6, None),
        make_delivery(None, 2),
        make_delivery(7, 3),
    ] * 2
    reviews_path = write_table(tmp_path / "reviews.parquet", reviews)
    feed_path = write_table(tmp_path / "feed.parquet", deliveries, FEED_SCHEMA)
    with stopping_at_commit(1, written), pytest.raises(SimulatedCrash):
        loading.record_review_history(spark, reviews_path, feed_path, str(output))
    history_df = loading.record_review_history(
        spark, reviews_path, feed_path, str(output)
    )
    unchanged_rows = [(None, 1, None, None), (2, 1, None, None)] * 2
    assert_same_rows(
        history_df.select("review_id", "version", "delivery_id", "changed_fields"),
        [*unchanged_rows, (1, 1, None, None), (1, 2, 5, "text"), (3, 1, 7, None)],
    )


@pytest.mark.parametrize("commit", [(1, False), (2, False), (2, True)])
def test_refresh_recovers_from_crash_and_is_idempotent(
    spark, dumps, awkward_dir, tmp_path, commit
):
    table_path = str(tmp_path / "table")
    partial_feed_path = write_lines(
        tmp_path / "part.jsonl", read_table_rows(awkward_dir, "review_feed")[::2]
    )
    with stopping_at_commit(*commit), pytest.raises(SimulatedCrash):
        reports.refresh_yearly_summary(
            spark, dumps.reviews, partial_feed_path, table_path
        )
    for feed_path in (dumps.feed, partial_feed_path):
        summary_df = reports.refresh_yearly_summary(
            spark, dumps.reviews, feed_path, table_path
        )
        assert_matches_sql(summary_df, timeline.REFRESH_YEARLY_SUMMARY_SQL, awkward_dir)


def test_raw_counts_are_saved_as_tuples(spark, tmp_path, output):
    dump = write_lines(tmp_path / "dump.gz", ['{"text": "It\'s a\\nb it\'s A\\nb"}'])
    word_counts.count_raw_words(spark, dump, str(output))
    words = ['{"text":', "\"it's", "a\\nb", "it's", 'a\\nb"}']
    assert sorted(read_output_lines(output)) == sorted(
        repr((word, 1)) for word in words
    )


def test_ranking_reads_all_parts_and_logs_invalid_lines(
    spark, dumps, awkward_dir, output, log
):
    top_words_df = word_counts.rank_saved_words(spark, dumps.saved, str(output))
    assert_same_rows(
        top_words_df, run_sql(saved_counts.TOP_SAVED_WORDS_SQL, awkward_dir)[1]
    )
    assert read_csv_records(output)[:2] == [["Word", "Count"], ["big", "5000000000"]]
    assert "Skipping 12 unusable lines" in log.text


def test_ranking_can_merge_word_variants(spark, dumps, output):
    top_words_df = word_counts.rank_saved_words(
        spark, dumps.saved, str(output), n=2, merge=True
    )
    assert_same_rows(top_words_df, [("big", 5_000_000_000), ("great", 16)])


def test_count_and_rank_reuses_only_completed_counts_for_same_dump(
    spark, tmp_path, output, log
):
    counts_dir = tmp_path / "counts"
    dump = tmp_path / "dump"

    def run_job():
        return word_counts.count_and_rank_words(
            spark, str(dump), str(counts_dir), str(output)
        )

    write_lines(counts_dir / "part-00000", ["('half-written', 99)"])
    write_lines(dump, ["a a b"])
    for _ in range(2):
        assert_same_rows(run_job(), [("a", 2), ("b", 1)])
    write_lines(dump, ["z z z"])
    assert_same_rows(run_job(), [("z", 3)])
    assert log.text.count("Reusing the finished counts") == 1


def test_invalid_count_lines_are_quarantined_with_raw_text(spark, tmp_path, output):
    counts_path = write_lines(tmp_path / "saved.gz", ["('a', 1)", "", "('b', 'many')"])
    word_counts.load_saved_counts(spark, counts_path, str(output))
    accepted_df = spark.read.parquet(accepted_path(str(output))).select("word", "count")
    assert_same_rows(accepted_df, [("a", 1)])
    quarantined_df = spark.read.parquet(quarantine_path(str(output))).select(
        "line_id", "value"
    )
    assert_same_rows(quarantined_df, [(2, ""), (3, "('b', 'many')")])


def test_each_dump_is_merged_into_counts_exactly_once(spark, tmp_path, output):
    counts_path = write_lines(
        tmp_path / "saved", ["('a,', 5)", "('\"a', 1)", "('b', 1)"]
    )
    monday_dump, monday_copy = (
        write_lines(tmp_path / name, ["A c"]) for name in ("monday", "copy")
    )
    tuesday_dump = write_lines(tmp_path / "tuesday", ["c c"])
    with stopping_at_commit(2), pytest.raises(SimulatedCrash):
        word_counts.merge_word_counts(spark, counts_path, monday_dump, str(output))
    for dump in (monday_dump, tuesday_dump, monday_dump, monday_copy):
        merged_df = word_counts.merge_word_counts(spark, counts_path, dump, str(output))
    assert_same_rows(merged_df, [("a", 6, 1, 7), ("b", 1, 0, 1), ("c", 0, 3, 3)])


def test_different_dumps_with_equal_counts_are_both_merged(spark, tmp_path, output):
    counts_path = write_lines(tmp_path / "saved", [])
    for lines in (["good not bad"], ["BAD, not good"], ["x", "x"], ["x"] * 4):
        dump = write_lines(tmp_path / "dump", lines)
        merged_df = word_counts.merge_word_counts(spark, counts_path, dump, str(output))
    assert_same_rows(
        merged_df.select("word", "count"),
        [("good", 2), ("not", 2), ("bad", 2), ("x", 6)],
    )


def test_rating_job_logs_rmse_and_exports_predictions(spark, dumps, output, log):
    predictions_df, rmse = training.evaluate_rating_model(
        spark, dumps.reviews, str(output)
    )
    header, *rows = read_csv_records(output)
    assert header == ["rating", "prediction"]
    assert_same_rows(predictions_df.select(*header), [map(float, row) for row in rows])
    assert f"Test RMSE: {rmse}" in log.text
    assert "('true', 0.0)" in log.text


def test_saved_rating_model_scores_new_dump(spark, dumps, tmp_path, output):
    model_path = str(tmp_path / "model")
    weights = dict(
        training.train_rating_model(spark, dumps.reviews, model_path).collect()
    )
    dump = write_lines(
        tmp_path / "new.gz", [{"review_id": 1, "text": "unheard of"}, {"rating": 5}]
    )
    scores_df = training.score_reviews(spark, dump, model_path, str(output))
    assert_same_rows(scores_df, [(1, None, None, weights[None])])


def test_sentiment_job_handles_dump_without_ids(spark, dumps, output, log):
    write_lines(output / "part-stale.csv", ["left by an earlier run"])
    predictions_df, auc = training.evaluate_sentiment_model(
        spark, dumps.raw, str(output)
    )
    header, *rows = read_csv_records(output)
    assert header == predictions_df.columns
    assert 10 < len(rows) == predictions_df.count() < 50
    assert f"Test AUC: {auc}" in log.text


@pytest.mark.parametrize("single_file", [True, False])
def test_sentiment_job_writes_single_file_only_when_requested(
    spark, awkward_dir, tmp_path, single_file
):
    for part in range(3):
        write_table(
            tmp_path / "in" / f"{part}.parquet",
            read_table_rows(awkward_dir, "reviews")[part::3],
        )
    reviews_path = str(tmp_path / "in")
    output = tmp_path / "out"
    training.evaluate_sentiment_model(
        spark, reviews_path, str(output), single_file=single_file
    )
    assert (len(part_files(output)) == 1) == single_file
