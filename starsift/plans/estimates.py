"""Approximate aggregations using mergeable sketches whose size does not grow with the data."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import sums
from starsift.functions.text import lowercase_words, word_count
from starsift.functions.times import review_year
from starsift.operators.quantiles import describe_counts
from starsift.plans.selection import drop_incomplete
from starsift.plans.words import top_words

# 2^14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
DISTINCT_PRECISION = 14
# With this many counters, a word is undercounted by less than 1 / 20,000 of all occurrences.
TRACKED_WORDS = 20_000
# Merge sketches in two stages so that no single task receives the sketches of every scan task.
TASKS_PER_MERGE = 256


def approx_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Estimate distinct customer and product counts, per year and overall."""
    distinct_cols = {"reviewers": "user_id", "products": "parent_asin"}
    partial_sketches = reviews.groupBy(review_year().alias("year"), _merge_group()).agg(
        F.count("*").alias("review_count"),
        *(
            _distinct_sketch(column).alias(name)
            for name, column in distinct_cols.items()
        ),
    )
    return (
        partial_sketches.rollup("year")
        .agg(
            F.when(F.grouping("year") == 1, "total").otherwise("year").alias("level"),
            *sums("review_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ),
        )
        .select("level", "year", "review_count", *distinct_cols)
    )


def approx_vocabulary_growth(reviews: DataFrame) -> DataFrame:
    """Return each year's word count with estimated yearly and cumulative distinct word counts."""
    yearly_sketches = (
        drop_incomplete(reviews, ["timestamp"])
        .select(review_year().alias("year"), "text")
        .select("year", F.explode_outer(lowercase_words("text")).alias("word"))
        .groupBy("year", _merge_group())
        .agg(
            F.count("word").alias("word_count"),
            _distinct_sketch("word").alias("sketch"),
        )
        .groupBy("year")
        .agg(*sums("word_count"), F.hll_union_agg("sketch").alias("sketch"))
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("year"))
    return yearly_sketches.select(
        "year",
        "word_count",
        F.hll_sketch_estimate("sketch").alias("distinct_words"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_to_date"),
    )


def approx_length_quantiles(reviews: DataFrame) -> DataFrame:
    """Compute the yearly median, 90th and 99th percentile of words per review.

    Uses a histogram of review lengths, which is as compact as a quantile sketch but exact.
    """
    percentiles = {"p50_words": 50, "p90_words": 90, "p99_words": 99}
    lengths = reviews.select(
        review_year().alias("year"), word_count("text").alias("words")
    )
    return describe_counts(lengths, ["year"], "words", percentiles).select(
        "year", F.col("row_count").alias("review_count"), *percentiles
    )


def approx_top_words(reviews: DataFrame, n: int = 100) -> DataFrame:
    """Estimate the top `n` words, with each count's error within 0.01% of all word occurrences.

    Each task keeps a Misra-Gries summary with a fixed number of counters, and only those are
    shuffled, regardless of vocabulary size. `estimate` never exceeds the true count.
    """
    capacity = max(n, TRACKED_WORDS)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # `count` tracks a word's occurrences since it entered the summary. `credit` is that count
        # minus the decrements applied on evictions, and determines whether the word is retained.
        columns, summary = ["word", "count", "credit"], []
        for batch in batches:
            words, counts = pc.value_counts(batch[0].flatten()).flatten()
            merged = pa.concat_tables(
                [*summary, pa.table([words, counts, counts], columns)]
            )
            totals = merged.group_by("word", use_threads=False).aggregate(
                [("count", "sum"), ("credit", "sum")]
            )
            totals = totals.sort_by([("credit_sum", "descending")])
            decrement = totals["credit_sum"][capacity] if len(totals) > capacity else 0
            credit = pc.subtract(totals["credit_sum"], decrement)
            summary = [
                pa.table([totals["word"], totals["count_sum"], credit], columns)[
                    :capacity
                ]
            ]
        for table in summary:
            yield from table.drop_columns("credit").to_batches()

    words = reviews.select(lowercase_words("text").alias("words"))
    summaries = words.mapInArrow(summarize_partition, "word string, count long")
    return top_words(summaries.groupBy("word").agg(*sums("count")), n).toDF(
        "word", "estimate"
    )


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column, hashing first so empty values are not skipped."""
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, DISTINCT_PRECISION)


def _merge_group() -> Column:
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE).alias("merge_group")
