"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import random
import time
from collections import Counter
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from starsift.jobs.training import train_sentiment_model
from starsift.models.linear import load_model
from starsift.models.sentiment import predict_sentiment
from starsift.queries import streams
from starsift.sources.inputs import read_feed
from starsift.sources.versioned import VersionLog
from starsift.streaming import products, records, sittings, summaries
from starsift.streaming.runtime import TriggerConfig
from tests.helpers import (
    assert_same_rows,
    make_delivery,
    epoch_ms,
    recording_scans,
    make_review,
    run_sql,
    stopping_at_commit,
    read_table_rows,
    write_lines,
    write_table,
)

MINUTE_MS = 60_000

# Job name -> (input table, start function, read function, SQL for the expected result).
JOBS = {
    "summary": (
        "reviews",
        summaries.start_yearly_summary,
        summaries.read_yearly_summary,
        streams.STREAM_YEARLY_SUMMARY_SQL,
    ),
    "words": (
        "review_lines",
        summaries.start_word_counts,
        summaries.read_word_counts,
        streams.STREAM_WORD_COUNTS_SQL,
    ),
    "days": (
        "review_feed",
        summaries.start_daily_ratings,
        summaries.read_daily_ratings,
        streams.STREAM_DAILY_RATINGS_SQL,
    ),
    "five stars": (
        "review_feed",
        records.start_five_star_export,
        records.read_five_star_export,
        streams.STREAM_FIVE_STAR_EXPORT_SQL,
    ),
    "latest": (
        "review_feed",
        records.start_latest_reviews,
        records.read_latest_reviews,
        streams.STREAM_LATEST_REVIEWS_SQL,
    ),
    "top products": (
        "review_feed",
        products.start_top_products,
        products.read_top_products,
        streams.STREAM_TOP_PRODUCTS_SQL,
    ),
    "trending": (
        "review_feed",
        products.start_trending_products,
        products.read_trending_products,
        streams.STREAM_TRENDING_PRODUCTS_SQL,
    ),
    "sittings": (
        "review_feed",
        sittings.start_sittings,
        sittings.read_sittings,
        streams.STREAM_REVIEWER_SESSIONS_SQL,
    ),
}


class StreamHarness:
    """Manages the input directory and output path of a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.numbers = count()
        self.path = str(base_dir / "inbox")
        self.output = str(base_dir / "output")

    def receive(self, rows):
        lines = [
            row.get("value", row) if isinstance(row, dict) else row for row in rows
        ]
        write_lines(self.folder / "inbox" / f"{next(self.numbers)}.jsonl.gz", lines)

    def run(self, start_stream, before=(), after=()):
        args = *before, self.path, *after, self.output
        start_stream(
            self.spark, *args, pace=TriggerConfig(max_files=1)
        ).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize("job", JOBS)
def test_stream_matches_batch_result_across_restarts(
    spark, awkward_dir, inbox, monkeypatch, job
):
    monkeypatch.setattr("starsift.sources.versioned.FOLD_EVERY", 2)
    table_name, start_stream, read_output, expected_sql = JOBS[job]
    snapshot_args = [f"{awkward_dir}/reviews.parquet"] if job == "top products" else []
    rows = read_table_rows(awkward_dir, table_name)
    random.Random(job).shuffle(rows)

    inbox.receive(rows[0::4])
    inbox.run(start_stream, snapshot_args)
    for offset, written in [(1, False), (2, True)]:
        inbox.receive(rows[offset::4])
        # The export commits through Spark's built-in file sink, which has no hook to inject a crash.
        if job != "five stars":
            with stopping_at_commit(1, written), pytest.raises(StreamingQueryException):
                inbox.run(start_stream, snapshot_args)
    inbox.receive(rows[3::4])
    inbox.receive([])
    inbox.run(start_stream, snapshot_args)

    columns, expected = run_sql(expected_sql, awkward_dir)
    assert_same_rows(read_output(spark, inbox.output).select(*dict(columns)), expected)


def test_malformed_lines_are_quarantined_exactly_once(spark, inbox):
    # Synthetic input: a truncated line, a blank line and non-string text values.
    inbox.receive(
        [
            '{"text": "cut',
            " ",
            {"text": 5},
            {"text": ["a"]},
            {"text": "A\na", "rating": "x"},
        ]
    )
    with stopping_at_commit(2, written=True), pytest.raises(StreamingQueryException):
        inbox.run(summaries.start_word_counts)
    inbox.run(summaries.start_word_counts)
    assert_same_rows(summaries.read_word_counts(spark, inbox.output), [("a", 2)])
    assert_same_rows(
        summaries.read_broken_lines(spark, inbox.output), [('{"text": "cut',)]
    )


def test_deliveries_over_a_week_late_are_quarantined(spark, inbox):
    event_time_ms = epoch_ms("2024-01-01")
    deliveries = [
        make_delivery(1, 1, hours=168, timestamp=event_time_ms, rating=4.0),
        make_delivery(2, 2, hours=168, timestamp=event_time_ms - 1),
        make_delivery(3, 3),
    ]
    inbox.receive(deliveries)
    with stopping_at_commit(2, written=True), pytest.raises(StreamingQueryException):
        inbox.run(summaries.start_daily_ratings)
    inbox.receive(deliveries)
    inbox.run(summaries.start_daily_ratings)
    assert_same_rows(
        summaries.read_daily_ratings(spark, inbox.output).drop("day"), [(1, 0, 4.0)]
    )
    quarantined_df = summaries.read_set_aside_deliveries(spark, inbox.output)
    assert_same_rows(
        quarantined_df.select("delivery_id", "reason"), [(2, "late"), (3, "undated")]
    )


def test_late_review_merges_two_sessions(spark, inbox):
    def make_event(event_id, minute):
        return make_delivery(
            event_id,
            event_id,
            user_id="u",
            timestamp=minute * MINUTE_MS,
            parent_asin="p",
        )

    separate_session = ("u", 91 * MINUTE_MS, 91 * MINUTE_MS, 1, 1)
    inbox.receive([make_event(1, 0), make_event(2, 60), make_event(3, 91)])
    inbox.run(sittings.start_sittings)
    assert sittings.read_sittings(spark, inbox.output).count() == 3
    inbox.receive([make_event(4, 30), make_event(1, 0)])
    inbox.run(sittings.start_sittings)
    merged_session = ("u", 0, 60 * MINUTE_MS, 3, 1)
    assert_same_rows(
        sittings.read_sittings(spark, inbox.output), [merged_session, separate_session]
    )


def test_review_update_can_remove_product_from_top_products(spark, inbox, tmp_path):
    reviews = [
        make_review(1, parent_asin="old", rating=1.0),
        make_review(2, parent_asin="new", rating=2.0),
    ]
    snapshot_path = write_table(tmp_path / "reviews.parquet", reviews)
    inbox.receive([make_delivery(1, 1, parent_asin="new", rating=5.0)])
    inbox.run(products.start_top_products, before=[snapshot_path])
    assert_same_rows(
        products.read_top_products(spark, inbox.output), [(1, "new", 2, 3.5)]
    )


def test_unchanged_product_moves_up_when_top_product_loses_reviews(
    spark, inbox, tmp_path
):
    snapshot_path = write_table(
        tmp_path / "reviews.parquet",
        [make_review(i, parent_asin=asin) for i, asin in enumerate("aaabbc")],
    )
    for delivery_id, (review_id, parent_asin, expected_top) in enumerate(
        [
            (9, "a", ("a", 4)),
            (0, "z", ("a", 3)),
            (1, None, ("a", 2)),
            (2, None, ("b", 2)),
        ]
    ):
        inbox.receive([make_delivery(delivery_id, review_id, parent_asin=parent_asin)])
        inbox.run(partial(products.start_top_products, k=1), before=[snapshot_path])
        assert_same_rows(
            products.read_top_products(spark, inbox.output), [(1, *expected_top, None)]
        )


def test_micro_batch_scans_state_only_for_lookup_and_rewrite(spark, inbox, tmp_path):
    snapshot_path = write_table(
        tmp_path / "reviews.parquet", [make_review(1, parent_asin="a")]
    )
    inbox.receive([make_delivery(1, 2, parent_asin="a")])
    with recording_scans() as scans:
        inbox.run(partial(products.start_top_products, k=1), before=[snapshot_path])
    # One scan of the previous ranking, and two each of the review contributions and product totals.
    assert sorted(Counter(scans).values()) == [1, 2, 2]


def test_top_products_with_null_and_duplicate_keys(spark, inbox, tmp_path):
    reviews = [
        make_review(None, parent_asin="a"),
        make_review(1, parent_asin="b", rating=1.0),
        make_review(2),
    ]
    snapshot_path = write_table(tmp_path / "reviews.parquet", reviews * 2)
    updates = [make_delivery(1, 1), make_delivery(2, 2, parent_asin="", rating=4.0)]
    inbox.receive(
        [
            *updates,
            make_delivery(3, 3, parent_asin="a"),
            make_delivery(4, None, parent_asin="c"),
        ]
        * 2
    )
    inbox.receive([])
    inbox.run(products.start_top_products, before=[snapshot_path])
    top_products_df = products.read_top_products(spark, inbox.output)
    assert_same_rows(top_products_df, [(1, "a", 3, None), (2, "", 2, 4.0)])
    tables = VersionLog(spark, inbox.output).current()["tables"]
    assert (tables["shares"]["rows"], tables["totals"]["rows"]) == (7, 4)


def test_scoring_uses_original_model_after_restart(spark, awkward_dir, inbox, tmp_path):
    model_path = str(tmp_path / "model")
    train_sentiment_model(spark, f"{awkward_dir}/reviews.parquet", model_path)
    rows = read_table_rows(awkward_dir, "review_feed")
    inbox.receive(rows[::2])
    inbox.run(records.start_sentiment_scores, after=[model_path])
    inbox.receive(rows)
    inbox.run(records.start_sentiment_scores, after=[str(tmp_path / "another model")])

    feed_df = read_feed(spark, f"{awkward_dir}/review_feed.parquet").filter(
        "text IS NOT NULL"
    )
    scores_df = records.read_sentiment_scores(spark, inbox.output)
    expected_df = predict_sentiment(load_model(spark, model_path), feed_df).select(
        *scores_df.columns
    )
    assert_same_rows(scores_df, expected_df.distinct().collect())


def test_stream_with_trigger_interval_stays_active(spark, inbox):
    inbox.receive([make_review(1, rating=2.0)])
    trigger = TriggerConfig(every="100 milliseconds")
    query = summaries.start_yearly_summary(spark, inbox.path, inbox.output, trigger)
    try:
        query.processAllAvailable()
        time.sleep(0.3)
        assert query.isActive
        assert (
            summaries.read_yearly_summary(spark, inbox.output).first().avg_rating == 2.0
        )
    finally:
        query.stop()
