"""Streaming jobs that maintain top-k product rankings."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.ratings import mean_rating, rating_measures
from starsift.functions.times import review_date
from starsift.operators.lookups import broadcast_if_small
from starsift.operators.ranking import first_per_group, top_per_group
from starsift.plans.selection import drop_incomplete
from starsift.session import cached
from starsift.sources.editable_totals import IncrementalTotals
from starsift.sources.files import join_path
from starsift.sources.inputs import read_reviews
from starsift.sources.versioned import KeyedTable, VersionedTable
from starsift.streaming.runtime import (
    TriggerConfig,
    deduplicate_deliveries,
    make_idempotent_writer,
    start,
    stream_feed,
)

_FIELDS = ("parent_asin", "rating")
_TOP_PRODUCTS_SCHEMA = "place int, parent_asin string, review_count long, rating_count long, rating_sum double"
_PERIOD_RANKINGS_SCHEMA = "period_start date, place int, parent_asin string, delivery_count long, avg_rating double"


def start_top_products(
    spark: SparkSession,
    reviews_path: str,
    feed_path: str,
    output_path: str,
    k: int = 10,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain the all-time top `k` products from the stored reviews and a change feed.

    An edit retracts the review's previous rating and product from the totals.
    """
    columns = {
        "parent_asin": F.col("parent_asin"),
        "review_count": F.lit(1).cast("long"),
    }
    totals = IncrementalTotals(
        spark, output_path, "parent_asin", columns | rating_measures()
    )
    ranking_table = _top_products_table(spark, output_path)

    def prepare_ranking(changed: DataFrame) -> dict:
        with _update_top_products(
            ranking_table.read(), changed, totals, k
        ) as ranking_df:
            return ranking_table.prepare_replacement(ranking_df)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        totals.apply(batch_df, prepare_ranking)

    if not totals.is_started():
        totals.start_from(
            read_reviews(spark, reviews_path, ["review_id", *_FIELDS]), prepare_ranking
        )
    feed_df = stream_feed(spark, feed_path, pace, _FIELDS)
    return start(
        spark, feed_df.writeStream.foreachBatch(write_batch), output_path, pace
    )


def read_top_products(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest ranking written by `start_top_products`."""
    ranking_df = _top_products_table(spark, output_path).read()
    return ranking_df.select(
        "place", "parent_asin", "review_count", mean_rating().alias("avg_rating")
    )


def start_trending_products(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    k: int = 10,
    period_days: int = 7,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain the top `k` products by delivery count for each sliding window.

    A window starts at every UTC midnight. Counts never decrease, so a window's new ranking depends
    only on its stored ranking and the products updated by the micro-batch.
    """
    rankings_table = _period_rankings_table(spark, output_path)
    feed_df = drop_incomplete(
        stream_feed(spark, feed_path, pace, _FIELDS), ["parent_asin"]
    )
    window_stats_df = (
        deduplicate_deliveries(feed_df)
        .groupBy(
            F.window("published_at", f"{period_days} days", "1 day"), "parent_asin"
        )
        .agg(F.count("*").alias("delivery_count"), F.avg("rating").alias("avg_rating"))
        .withColumn("period_start", review_date(F.unix_millis("window.start")))
        .drop("window")
    )
    order_by = [F.desc("delivery_count"), "parent_asin"]

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        with cached(
            top_per_group(changed, ["period_start"], order_by, k)
        ) as batch_top_df:
            existing_top_df = rankings_table.read(
                matching=batch_top_df.select("period_start")
            )
            candidates_df = first_per_group(
                batch_top_df.unionByName(existing_top_df),
                ["period_start", "parent_asin"],
                order_by,
            )
            with cached(
                top_per_group(candidates_df, ["period_start"], order_by, k)
            ) as rankings_df:
                rankings_table.upsert(rankings_df, batch_id)

    writer = window_stats_df.writeStream.outputMode("update").foreachBatch(
        make_idempotent_writer(write_batch, rankings_table)
    )
    return start(spark, writer, output_path, pace)


def read_trending_products(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the rankings written so far by `start_trending_products`."""
    return _period_rankings_table(spark, output_path).read()


@contextmanager
def _update_top_products(
    holders: DataFrame, changed: DataFrame, totals: IncrementalTotals, k: int
) -> Iterator[DataFrame]:
    """Yield the new top `k` from the previous ranking (`holders`) and the `changed` totals.

    All other products rank below the previous cutoff (the k-th entry), so a full scan of the totals
    is needed only if edits lower the cutoff or either ranking has fewer than `k` entries.
    """
    changed_keys_df = broadcast_if_small(changed.select("parent_asin"))

    def rank_products(existing_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(changed_keys_df, "parent_asin", "left_anti")
        products_df = drop_incomplete(
            changed.unionByName(unchanged_df), ["parent_asin"]
        )
        order_by = [F.desc("review_count"), "parent_asin"]
        return top_per_group(
            products_df.filter(F.col("review_count") > 0), [], order_by, k
        )

    def get_cutoff(ranking_df: DataFrame) -> tuple | None:
        kth_row = ranking_df.filter(F.col("place") == k).first()
        return kth_row and (-kth_row.review_count, kth_row.parent_asin)

    old_cutoff = get_cutoff(holders)
    with cached(rank_products(holders.drop("place"))) as candidates_df:
        can_skip_full_scan = (
            old_cutoff
            and (new_cutoff := get_cutoff(candidates_df))
            and new_cutoff <= old_cutoff
        )
        yield candidates_df if can_skip_full_scan else rank_products(totals.read())


def _top_products_table(spark: SparkSession, output_path: str) -> VersionedTable:
    return VersionedTable(spark, output_path, _TOP_PRODUCTS_SCHEMA)


def _period_rankings_table(spark: SparkSession, output_path: str) -> KeyedTable:
    key_columns = ["period_start", "place"]
    epoch_day = F.unix_date("period_start")
    return KeyedTable(
        spark,
        join_path(output_path, "lists"),
        _PERIOD_RANKINGS_SCHEMA,
        key_columns,
        epoch_day,
    )
