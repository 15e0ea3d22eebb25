"""Versioned table commits are atomic and idempotent, and their cost scales with the change size."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starsift.sources import files, versioned
from starsift.sources.versioned import (
    KeyedTable,
    VersionedTable,
    VersionLog,
    totals_table,
)
from tests.helpers import SimulatedCrash, assert_same_rows, make_df, stopping_at_commit

SCHEMA = "key string, amount long"


@pytest.fixture
def folding_often(monkeypatch):
    monkeypatch.setattr(versioned, "FOLD_EVERY", 2)


@pytest.fixture
def by_tens(spark, tmp_path, monkeypatch):
    """Return a keyed table of IDs 0 to 79, with ten rows per partition."""
    monkeypatch.setattr(versioned, "ROWS_PER_PART", 11)
    table = KeyedTable(
        spark, str(tmp_path), "id long", ["id"], F.floor(F.col("id") / 10)
    )
    table.upsert(spark.range(80))
    return table


def input_folders(df):
    return {Path(file.removeprefix("file://")).parent for file in df.inputFiles()}


def test_new_table_is_empty(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), SCHEMA)
    assert (table.next_version(), table.read().collect()) == (0, [])


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version in (0, 0, 1, 1):
        table.append(make_df(spark, [("a", version)], SCHEMA), version)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.append(make_df(spark, [("a", 1)], SCHEMA))
    with stopping_at_commit(1), pytest.raises(SimulatedCrash):
        table.append(make_df(spark, [("unpublished", 1)], SCHEMA), label="dump")
    failing_df = (
        spark.range(2).toDF("amount").withColumn("key", F.raise_error("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        table.append(failing_df)
    assert_same_rows(table.read(), [("a", 1)])
    assert not table.has_label("dump")

    table.append(make_df(spark, [("b", 2)], SCHEMA), version=1, label="dump")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert table.has_label("dump")


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, [("old", 1)], SCHEMA))
    snapshot_df = table.read()
    table.replace(make_df(spark, [("new", 2)], SCHEMA))
    assert_same_rows(snapshot_df, [("old", 1)])
    assert_same_rows(table.read(), [("new", 2)])


def test_current_version_is_resolved_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    version_log = VersionLog(spark, str(tmp_path))
    for _ in range(30):
        version_log.publish({})
    monkeypatch.delattr(files, "child_names")
    assert version_log.next_number() == 30


@pytest.mark.parametrize("hint", ["0", ""], ids=["stale", "half-written"])
def test_current_version_is_resolved_despite_invalid_hint(spark, tmp_path, hint):
    version_log = VersionLog(spark, str(tmp_path))
    for _ in range(3):
        version_log.publish({})
    files.write_text_file(spark, str(tmp_path / "versions" / "latest"), hint)
    assert version_log.next_number() == 3


@pytest.mark.usefixtures("folding_often")
def test_compaction_preserves_totals_and_reduces_files_read(spark, tmp_path):
    table = totals_table(spark, str(tmp_path), SCHEMA, "key")
    for i in range(10):
        table.append(make_df(spark, [(None, 1), (f"k{i % 2}", i)], SCHEMA))
    assert_same_rows(table.read(), [(None, 10), ("k0", 20), ("k1", 25)])
    active_dirs = input_folders(table.read())
    superseded_dirs = {
        Path(path) for path in table.versions.superseded() if "/data/" in path
    }
    assert (len(active_dirs), len(superseded_dirs), active_dirs & superseded_dirs) == (
        3,
        7,
        set(),
    )


def test_keyed_table_matches_dict_semantics(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "ROWS_PER_PART", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], F.ascii("key"))
    expected, rng, keys = {}, random.Random(3), [*"abcdefg", None]
    for amount in range(7):
        upserts = dict.fromkeys(rng.sample(keys, 3), amount)
        deleted_keys = rng.sample(keys, 2)
        deleted_keys_df = make_df(spark, zip(deleted_keys), "key string")
        table.upsert(make_df(spark, upserts.items(), SCHEMA), delete=deleted_keys_df)
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert_same_rows(table.read(), expected.items())
    lookup_keys_df = make_df(spark, zip(keys[4:]), "key string")
    expected_matches = [item for item in expected.items() if item[0] in keys[4:]]
    assert_same_rows(table.read(lookup_keys_df), expected_matches)


def test_initial_rows_are_written_only_on_first_upsert(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "ROWS_PER_PART", 11)
    table = KeyedTable(
        spark, str(tmp_path), "id long", ["id"], F.floor(F.col("id") / 10)
    )
    table.start_from(spark.range(40))
    assert_same_rows(table.read(matching=spark.range(39, 42)), [(39,)])
    table.upsert(spark.range(39, 42), delete=spark.range(5))
    table.upsert(spark.range(1))
    assert_same_rows(table.read(), zip([0, *range(5, 42)]))
    assert len(input_folders(table.read())) == 4


def test_lookups_and_upserts_touch_only_matching_partitions(spark, by_tens):
    original_dirs = input_folders(by_tens.read())
    keys_df = spark.range(28, 32)
    assert (len(original_dirs), len(input_folders(by_tens.read(matching=keys_df)))) == (
        8,
        2,
    )
    by_tens.upsert(keys_df)
    assert len(input_folders(by_tens.read()) & original_dirs) == 6


@pytest.mark.parametrize("added", [None, -3])
def test_table_metadata_tracks_row_count(spark, by_tens, added):
    by_tens.upsert(spark.range(78, 82), delete=spark.range(5), added=added)
    assert (
        by_tens.versions.current()["tables"]["keyed"]["rows"]
        == by_tens.read().count()
        == 77
    )


def test_partition_count_grows_with_table_size(spark, by_tens):
    by_tens.upsert(spark.range(80, 160))
    assert len(input_folders(by_tens.read())) == 16
    assert_same_rows(by_tens.read(matching=spark.range(75, 85)), zip(range(75, 85)))


def test_table_is_readable_without_superseded_files(spark, by_tens, tmp_path_factory):
    by_tens.upsert(spark.range(5), delete=spark.range(70, 80))
    superseded_paths = set(by_tens.versions.superseded())
    copy_path = tmp_path_factory.mktemp("copy") / "table"
    shutil.copytree(
        by_tens.versions.path,
        copy_path,
        ignore=lambda folder, names: [
            name for name in names if f"{folder}/{name}" in superseded_paths
        ],
    )
    assert len(superseded_paths) == 3
    assert_same_rows(
        KeyedTable(spark, str(copy_path), "id long", ["id"], F.lit(0)).read(),
        zip(range(70)),
    )
