"""Test raw dump conversion, extraction and splitting on synthetic valid and malformed lines."""

import json
import logging

from starsift.jobs import dumps, exports
from starsift.queries import records
from starsift.schema import LINES_SCHEMA
from starsift.sources.inputs import read_reviews
from tests import exact_models as exact
from tests.helpers import (
    assert_same_rows,
    read_table_rows,
    write_lines,
    write_table,
    read_output_lines,
)


def converted(spark, data_dir, lines):
    write_table(data_dir / "review_lines.parquet", enumerate(lines), LINES_SCHEMA)
    return {
        (row.line_id, row.path): (row.type, row[f"{row.type}_value"])
        for row in records.convert_unknown_dump(spark, str(data_dir)).collect()
    }


def test_convert_preserves_keys_and_infers_one_type_per_key(spark, tmp_path):
    lines = [
        '{"n": 1, "N": true, "x": 2, "mixed": [1, "a"], "a/b~": {"": [[7]]}, "none": {}}',
        '{"n": "first", "n": 2, "x": 0.5, "mixed": [{"k": null}, null], "value": "\\u00e9"}',
        " ",
        '{"n": 3} tail',
    ]
    assert converted(spark, tmp_path, lines) == {
        (0, "/n"): ("bigint", 1),
        (0, "/N"): ("boolean", True),
        (0, "/x"): ("double", 2.0),
        (0, "/mixed/0"): ("string", "1"),
        (0, "/mixed/1"): ("string", "a"),
        (0, "/a~1b~0//0/0"): ("bigint", 7),
        (1, "/n"): ("bigint", 2),
        (1, "/x"): ("double", 0.5),
        (1, "/mixed/0"): ("string", '{"k":null}'),
        (1, "/value"): ("string", "é"),
        (3, "/_corrupt_record"): ("string", '{"n": 3} tail'),
    }


def test_convert_returns_no_rows_for_dump_without_values(spark, tmp_path):
    assert converted(spark, tmp_path / "empty", []) == {}
    assert converted(spark, tmp_path / "keyless", ["{}"]) == {}


def test_convert_preserves_all_values_in_sample_dump(spark, tiny_dir):
    def flatten(value, path):
        if isinstance(value, dict | list):
            items = value.items() if isinstance(value, dict) else enumerate(value)
            return [
                leaf for key, item in items for leaf in flatten(item, f"{path}/{key}")
            ]
        return [] if value is None else [(path, value)]

    expected = {}
    for row in read_table_rows(tiny_dir, "review_lines"):
        try:
            record = dict(json.loads(row["value"]).items())
        except (ValueError, AttributeError):
            record = (
                {"_corrupt_record": row["value"]} if row["value"].strip(" \t") else {}
            )
        expected |= {
            (row["line_id"], path): value for path, value in flatten(record, "")
        }
    result = records.convert_unknown_dump(spark, tiny_dir).collect()
    assert len(result) == len(expected)
    for row in result:
        actual_value = row[f"{row.type}_value"]
        expected_value = expected[row.line_id, row.path]
        assert (
            actual_value == expected_value or json.loads(actual_value) == expected_value
        )


def test_convert_logs_schema_and_five_records(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "starsift")
    dump_path = write_lines(tmp_path / "dump.gz", [{"a": [1]}] * 6)
    dumps.convert_dump(spark, dump_path, str(tmp_path / "table"))
    assert "Schema: struct<a:array<bigint>>" in caplog.text
    assert caplog.text.count('Parsed record: {"a":[1]}') == 5


def test_extract_preserves_keys_and_ids(spark, tmp_path):
    expected_line = '{"review_id":9,"text":"5 \\"é\\"","style":{"s":[2,"x"]},"timestamp":1.0,"rating":5.0}'
    lines = [
        expected_line.replace("{", '{"rating": 1, "title": null, ', 1),
        {"rating": 5, "text": 5},
        {"rating": "5", "text": "a"},
        {"rating": 4, "text": "a"},
    ]
    dump_path = write_lines(tmp_path / "dump.gz", lines)
    output_dir = tmp_path / "extract"
    dumps.extract_dump(spark, dump_path, str(output_dir))
    assert read_output_lines(output_dir) == [expected_line]
    dumps.extract_dump(
        spark, dump_path, str(output_dir), fields="review_id,text,absent"
    )
    assert_same_rows(
        read_reviews(spark, str(output_dir), ["review_id", "rating"]), [(9, None)]
    )


def test_export_rated_reviews_with_keep_ids(spark, tmp_path):
    dump_path = write_lines(
        tmp_path / "dump.gz", [{}, {"review_id": 7, "rating": 5, "text": "a"}]
    )
    exports.export_rated_reviews(
        spark, str(tmp_path / "export"), dump_path, keep_ids=True
    )
    assert_same_rows(
        read_reviews(spark, str(tmp_path / "export"), ["review_id"]), [(7,)]
    )


def test_train_test_split_is_independent_of_file_boundaries(spark, tmp_path):
    lines = ["", "{ }", "{broken"] + [
        {"text": f"t{n}", "extra": [n]} for n in range(2, 40)
    ]
    write_lines(tmp_path / "whole" / "all.jsonl", lines)
    for name, chunk in {
        "a.gz": lines[:2],
        "b": lines[2:30],
        "c.gz": lines[30:],
    }.items():
        write_lines(tmp_path / "cut" / name, chunk)
    split_by_id = {n: "train" if exact.bucket(n) < 80 else "test" for n in range(1, 40)}
    expected = [(1, 2, split_by_id[1], None, None)]
    expected += [(n, n + 2, split_by_id[n], None, f"t{n}") for n in range(2, 40)]
    for dump_name in ("whole", "cut"):
        output_dir = tmp_path / f"{dump_name}-sets"
        assert_same_rows(
            dumps.split_dump(spark, str(tmp_path / dump_name), str(output_dir)),
            expected,
        )

    test_df = read_reviews(spark, str(output_dir / "split=test"), ["review_id", "text"])
    assert_same_rows(
        test_df, [(row[0], row[4]) for row in expected if row[2] == "test"]
    )
    train_records = [
        json.loads(line) for line in read_output_lines(output_dir / "split=train")
    ]
    assert all(
        record.get("extra", [1]) == [record["review_id"]] for record in train_records
    )
