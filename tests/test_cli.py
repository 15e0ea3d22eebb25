"""Test the CLI using the shared test Spark session."""

import pytest

from starsift.cli import COMMANDS, main
from starsift.sources.versioned import VersionedTable
from tests.helpers import assert_same_rows, epoch_ms, write_lines, read_output_lines

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "_path" in capsys.readouterr().out


def test_passes_options_to_job(tmp_path):
    record = {
        "timestamp": epoch_ms("2019-12-31T23:00"),
        "rating": 4,
        "text": "two words",
    }
    dump_path = write_lines(tmp_path / "dump.jsonl.gz", [record])
    main(["yearly-summary", dump_path, str(tmp_path / "out"), "--zone", "Asia/Tokyo"])
    assert read_output_lines(tmp_path / "out") == [
        "year,verified_count,avg_rating,rating_count,total_word_count",
        "2020,,4.0,1,2",
    ]


def test_parses_numeric_options_and_boolean_flags(tmp_path):
    counts_path = write_lines(tmp_path / "saved", ["('a', 2)", "('a,', 2)", "('b', 3)"])
    main(["rank-words", counts_path, str(tmp_path / "out"), "--n", "1", "--merge"])
    assert read_output_lines(tmp_path / "out") == ["Word,Count", "a,4"]


def test_stream_command_exits_after_processing_available_data(spark, tmp_path):
    for name in ("first", "second"):
        write_lines(tmp_path / "inbox" / name, [{"text": "word"}])
    main(
        [
            "stream-words",
            str(tmp_path / "inbox"),
            str(tmp_path / "out"),
            "--max-files",
            "1",
        ]
    )
    main(["snapshot", "stream-words", str(tmp_path / "out"), str(tmp_path / "copy")])
    assert_same_rows(spark.read.parquet(str(tmp_path / "copy")), [("word", 2)])


def test_user_error_exits_with_readable_message(tmp_path):
    with pytest.raises(SystemExit, match="starsift snapshot: Nothing is stored at"):
        main(["snapshot", "upsert", str(tmp_path / "missing"), str(tmp_path / "copy")])


def test_validate_accepts_parquet_table(tiny_dir, tmp_path):
    main(["validate", f"{tiny_dir}/reviews.parquet", str(tmp_path / "out")])
    assert len(read_output_lines(tmp_path / "out")) == 16


def test_query_writes_output_and_rejects_unknown_name(tiny_dir, tmp_path):
    main(["query", "top_products", tiny_dir, str(tmp_path / "out"), "--csv"])
    assert len(read_output_lines(tmp_path / "out")) == 11
    with pytest.raises(SystemExit, match="Choose from: .*yearly_summary"):
        main(["query", "misspelt", tiny_dir, str(tmp_path / "other")])


def test_lists_superseded_commits(spark, tmp_path, capsys):
    table = VersionedTable(spark, str(tmp_path), "id long")
    table.replace(spark.range(1))
    (first_commit_dir,) = (tmp_path / "data").iterdir()
    table.replace(spark.range(2))
    main(["superseded", str(tmp_path)])
    assert (
        capsys.readouterr().out
        == f"{first_commit_dir}\n{tmp_path}/versions/0000000000\n"
    )
