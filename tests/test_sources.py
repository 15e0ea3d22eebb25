"""Test the input readers, the CSV dialect and scratch storage."""

import csv
import random
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from starsift.operators import stop_words
from starsift.queries import features, words
from starsift.session import settings, clone_session, get_unset_defaults
from starsift.sources import files, inputs, scratch
from starsift.sources.csv_files import write_csv
from tests.helpers import (
    TRICKY_TEXT,
    assert_same_rows,
    make_df,
    part_files,
    make_review,
    write_lines,
)


@given(st.lists(st.none() | TRICKY_TEXT, min_size=40))
@example([None, "", "null", "\\N", " a ", "\r", "a\r\nb"])
@example(['"', '""', "\\", '\\"', "#", "\0", "\ufeff"])
@example(["first", "x" * 3_000_000 + '\n"'])
def test_csv_round_trip_is_lossless(spark, tmp_path, values):
    rows = [(value, i, value) for i, value in enumerate(values)]
    df = make_df(spark, rows, "first string, number int, last string")
    assert_same_rows(write_csv(df, str(tmp_path), overwrite=True), rows)


def test_csv_is_readable_by_standard_parser(spark, tmp_path):
    rows = [("1", ' say "hi",\r\nthen \\ go '), ("2", "\r")]
    df = make_df(spark, rows, "id string, text string")
    write_csv(df, str(tmp_path), overwrite=True, single_file=True)
    (part_file,) = part_files(tmp_path)
    with part_file.open(newline="") as file:
        header, *records = csv.reader(file)
    assert header == ["id", "text"]
    assert_same_rows(records, rows)


def test_reads_lines_from_all_plain_and_gzipped_files(spark, tmp_path):
    write_lines(tmp_path / "a.txt", ["one", "", "two"])
    write_lines(tmp_path / "b.gz", ["two", "three\x85four"])
    lines = inputs.read_lines(spark, str(tmp_path)).collect()
    assert sorted(row.value for row in lines) == [
        "",
        "one",
        "three\x85four",
        "two",
        "two",
    ]
    assert len({row.line_id for row in lines}) == 5


def test_large_gzip_file_is_repartitioned_and_preserves_line_numbers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(inputs, "_MAX_TASK_BYTES", 1000)
    lines = [str(random.Random(seed).random()) for seed in range(1000)]
    lines_df = inputs.read_lines(spark, write_lines(tmp_path / "dump.gz", lines))
    assert lines_df.rdd.getNumPartitions() > 4
    assert_same_rows(lines_df, enumerate(lines, 1))


def test_missing_ids_default_to_negative_line_numbers(spark, tmp_path):
    lines = [{"text": "a"}, "", {"review_id": 1, "text": "b"}, "{"]
    dump_path = write_lines(tmp_path / "dump.gz", lines)
    reviews = inputs.read_reviews(spark, dump_path, ["review_id", "text"])
    assert_same_rows(reviews, [(-1, "a"), (1, "b"), (-4, None)])


def test_rejects_table_with_incompatible_schema(spark, tiny_dir):
    with pytest.raises(AnalysisException, match="review_id"):
        inputs.read_reviews(spark, f"{tiny_dir}/legacy_reviews.parquet")


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_line_ids_are_independent_of_input_splits(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    lines = [f"line {i}" * (i % 3) for i in range(300)]
    for name, part in {
        "a b": lines[:10],
        "a#.gz": lines[10:50],
        "a+": lines[50:],
        "z": [],
    }.items():
        write_lines(tmp_path / "folder" / name, part)
    for path in (write_lines(tmp_path / "file", lines), str(tmp_path / "folder")):
        assert_same_rows(inputs.read_lines(spark, path), enumerate(lines, 1))


def test_reads_stop_words_from_spark_defaults_table_or_file(spark, tiny_dir, tmp_path):
    def load_stop_words(*path):
        return stop_words.collect_stop_words(inputs.read_stop_words(spark, *path))

    assert load_stop_words() == load_stop_words(f"{tiny_dir}/stop_words.parquet")
    assert load_stop_words(write_lines(tmp_path / "stop.txt", "bab")) == ["a", "b"]


def test_stop_word_limit_applies_only_to_model_stages(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(stop_words, "MAX_LISTED_STOP_WORDS", 10)
    assert words.top_terms_by_rating(spark, tiny_dir).filter("term = 'the'").isEmpty()
    assert features.review_term_counts(spark, tiny_dir).filter("term = 'the'").isEmpty()
    with pytest.raises(ValueError, match="at most 10 words"):
        features.cleaned_review_tokens(spark, tiny_dir)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    stub_session = SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: str(tmp_path)}, sparkContext=None
    )
    first = scratch.scratch_path(stub_session, "test")
    second = scratch.scratch_path(stub_session, "test")
    assert first != second
    assert first.startswith(str(tmp_path))


def test_local_scratch_storage_does_not_change_checkpoint_dir(spark):
    original_dir = spark.sparkContext.getCheckpointDir()
    scratch.materialize(spark.range(1), "test")
    assert spark.sparkContext.getCheckpointDir() == original_dir


def test_scratch_tables_retain_only_latest_state(spark):
    with scratch.scratch_tables(spark, "test") as states:
        first = states.advance(spark.range(3))
        second = states.advance(first.selectExpr("id + 1 AS id"))
        assert not files.exists(spark, first.inputFiles()[0])
        assert_same_rows(second, [(1,), (2,), (3,)])
    assert not files.exists(spark, second.inputFiles()[0])


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_path(stub_session, "test")


def test_default_settings_are_temporary_and_preserve_user_config(spark, configure):
    configured_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.pivotMaxValues"
    configure({configured_key: "7"})
    with settings(
        spark, get_unset_defaults(spark, {configured_key: "1", unset_key: "2"})
    ):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("7", "2")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "7",
        None,
    )


def test_cloned_session_inherits_settings_and_isolates_overrides(spark, configure):
    inherited_key = "spark.sql.files.maxRecordsPerFile"
    override_key = "spark.sql.caseSensitive"
    configure({inherited_key: "7"})
    clone = clone_session(spark, {override_key: "true"})
    assert (clone.conf.get(inherited_key), clone.conf.get(override_key)) == (
        "7",
        "true",
    )
    assert spark.conf.get(override_key) == "false"
    assert SparkSession.builder.getOrCreate() is spark
    assert SparkSession.getActiveSession().conf.get(override_key) == "false"


def test_partitioned_table_is_detected_as_parquet(spark, tmp_path):
    reviews = make_df(
        spark, [make_review(1, text="a", asin="A"), make_review(2, text="b", asin="B")]
    )
    reviews.write.parquet(str(tmp_path / "table"), partitionBy="asin")
    assert_same_rows(
        inputs.read_reviews(spark, str(tmp_path / "table")), reviews.collect()
    )
