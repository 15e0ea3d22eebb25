"""Tests for the external shuffle and shard assignment."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from starsift.llm.sharding import assign_shards, external_shuffle, write_shards
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import documents


def test_shards_are_balanced_contiguous_and_sorted(spark, tmp_path):
    sharded_df = write_shards(
        spark.range(1003), str(tmp_path / "out"), 5, bucket_bytes=10_000
    )
    assert sorted(collect_rows(sharded_df.select("record.id"))) == list(
        zip(range(1003))
    )
    for shard, size in enumerate([201, 201, 201, 200, 200]):
        parts = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        slots = [
            slot for part in parts for slot in pq.read_table(part)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def get_order(df, seed):
        return [
            row.record.id for row in sorted(assign_shards(df, 3, seed=seed).collect())
        ]

    baseline = get_order(spark.range(2000), seed=1)
    assert baseline == get_order(spark.range(2000).repartition(5), seed=1)
    for other in (
        get_order(spark.range(2000), seed=2),
        range(2000),
        np.roll(baseline, 1),
    ):
        assert abs(np.corrcoef(baseline, other)[0, 1]) < 0.08


def test_duplicate_rows_do_not_skew_buckets(spark):
    rows = [(n, "text") for n in range(2000)] + [(None, "copy")] * 1001
    shuffle = external_shuffle(documents(spark, rows), bucket_bytes=40_000)
    shuffled_rows = shuffle.records.collect()
    sizes = Counter(row.bucket for row in shuffled_rows)
    assert Counter(row.record[:2] for row in shuffled_rows) == Counter(rows)
    assert sizes == dict(shuffle.sizes.collect())
    assert len(sizes) > 8 and max(sizes.values()) < 1.3 * len(rows) / len(sizes)


def test_preserves_edge_case_rows(odd, tmp_path):
    sharded_df = write_shards(odd, str(tmp_path / "out"), 20)
    assert_same_rows(sharded_df.select("record.*"), odd.collect())
    assert_same_rows(
        sharded_df.select("shard", "slot"), [(n, 0) for n in range(odd.count())]
    )


def test_empty_input_returns_no_shards(empty, tmp_path):
    assert write_shards(empty, str(tmp_path / "out"), 3).collect() == []
