"""Tests for parsing and profiling dumps. All lines are synthetic, many deliberately malformed."""

import json
import random

import pytest

from starsift.jobs import exports, loading, reports
from starsift.schema import LINES_SCHEMA, RECORD_SCHEMA
from starsift.sources.json_lines import parse_records
from starsift.sources.profile import read_profile
from starsift.streaming import summaries
from tests.helpers import assert_same_rows, make_df, write_lines

ENVELOPE_INJECTION_LINES = [
    '{"rating":5,"text":"a"}' + suffix
    for suffix in (
        '],"x":[1',
        '],"end_of_line":true} junk',
        ",{}]} junk",
        '],"items":[{}',
        ",null",
    )
]


def parse(spark, lines):
    return parse_records(
        make_df(spark, enumerate(lines), LINES_SCHEMA), RECORD_SCHEMA
    ).collect()


def is_json_object(line: str) -> bool:
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def test_malformed_status_matches_python_json_on_fuzzed_lines(spark):
    valid_line = json.dumps(
        {
            "rating": 4.5,
            "text": 'a "b" \\ é',
            "images": [{"attachment_type": "IMAGE"}, {}],
            "other": [1, {"x": None}],
            "verified_purchase": True,
        }
    )
    rng = random.Random(1)
    lines = [valid_line[:end] for end in range(1, len(valid_line))]
    lines += [valid_line[start:] for start in range(len(valid_line))]
    for _ in range(5000):
        line = valid_line
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line) + 1)
            inserted = rng.choice([*"{}[],:\"'\\ 0e.\t", ""])
            line = line[:pos] + inserted + line[pos + rng.randint(0, 2) :]
        lines.append(line)
    parsed = parse(spark, lines)
    assert len(parsed) == len(lines)
    assert [
        r.value for r in parsed if (r.status != "malformed") != is_json_object(r.value)
    ] == []


def test_nonstandard_json_is_malformed(spark):
    lines = [
        "{'text': 'a'}",
        '{"rating": NaN}',
        '{"rating": 05}',
        '{"rating": 5,}',
        "{} // note",
    ]
    assert {row.status for row in parse(spark, lines)} == {"malformed"}


def test_envelope_injection_is_malformed(spark):
    assert {row.status for row in parse(spark, ENVELOPE_INJECTION_LINES)} == {
        "malformed"
    }


def test_all_jobs_accept_the_same_records(spark, tmp_path):
    def make_path(name):
        return str(tmp_path / name)

    duplicate_key = '"images":[{"attachment_type":"a","attachment_type":"b"}]'
    write_lines(
        tmp_path / "in" / "dump.gz",
        [*ENVELOPE_INJECTION_LINES, f'{{"rating":5,"text":"dup",{duplicate_key}}}'],
    )
    dump = make_path("in")
    loaded_df = loading.ingest_review_lines(spark, dump, make_path("load")).filter(
        "status = 'ok'"
    )
    exported_df = exports.export_rated_reviews(spark, make_path("export"), dump)
    for df in (loaded_df, exported_df):
        assert_same_rows(df.select("text", "images.attachment_type"), [("dup", ["b"])])
    assert read_profile(spark, dump).schema.names == [
        "_corrupt_record",
        "images",
        "rating",
        "text",
    ]
    summary_df = reports.write_product_reports(
        spark, dump, *map(make_path, "abc")
    ).summary
    assert_same_rows(summary_df.select("rating_count", "total_word_count"), [(1, 1)])
    summaries.start_word_counts(spark, dump, make_path("words")).awaitTermination()
    assert_same_rows(
        summaries.read_word_counts(spark, make_path("words")), [("dup", 1)]
    )
    assert_same_rows(
        summaries.read_broken_lines(spark, make_path("words")),
        zip(ENVELOPE_INJECTION_LINES),
    )


def test_mistyped_field_is_null_and_other_fields_are_preserved(spark):
    mistyped_fields = [
        *[
            '"rating": "5"',
            '"rating": "NaN"',
            '"rating": true',
            '"rating": ""',
            '"rating": [5]',
        ],
        *[
            '"timestamp": 1.0',
            '"timestamp": 1e3',
            '"helpful_vote": 9223372036854775808',
        ],
        *[
            '"verified_purchase": "true"',
            '"images": [1]',
            '"images": [{}, "a"]',
            '"images": [[]]',
        ],
    ]
    for row in parse(
        spark, [f'{{{field}, "text": "kept"}}' for field in mistyped_fields]
    ):
        values = [row[name] for name in RECORD_SCHEMA.names if row[name] is not None]
        assert (row.status, values) == ("mistyped", ["kept"]), row.value


def test_duplicate_keys_use_last_value(spark):
    lines = [
        '{"rating": "x", "rating": 4}',
        '{"rating": 4, "rating": "x"}',
        '{"text": "a", "text": null}',
        '{"rating": 4, "rating": "4"}',
        '{"rating": {"a": 1, "a": 2}, "text": "b"}',
    ]
    results = [(row.status, row.rating, row.text) for row in parse(spark, lines)]
    assert results == [
        ("ok", 4.0, None),
        ("mistyped", None, None),
        ("ok", None, None),
        ("mistyped", None, None),
        ("mistyped", None, "b"),
    ]


def test_preserves_numeric_precision(spark):
    ratings = [
        "0.1",
        "4.35",
        "1e-7",
        "12345678901234567890123",
        "2.2250738585072014e-308",
    ]
    lines = [
        f'{{"rating": {rating}, "timestamp": -9223372036854775808}}'
        for rating in ratings
    ]
    results = [(row.rating, row.timestamp) for row in parse(spark, lines)]
    assert results == [(float(rating), -(2**63)) for rating in ratings]


def test_string_fields_serialize_non_string_values_as_json(spark):
    line = '{"te\\u0078t": {"a": [1, true]}, "asin": 7, "images": [{"attachment_type": 5}]}'
    (row,) = parse(spark, [line])
    assert (row.status, row.text, row.asin) == ("ok", '{"a":[1,true]}', "7")
    assert row.images[0].attachment_type == "5"


@pytest.mark.parametrize(
    ("lines", "row_count", "schema"),
    [
        ([], 0, "struct<>"),
        (
            ['{"k1234567890123456789012,": 1}'],
            1,
            "struct<k1234567890123456789012,:bigint>",
        ),
        (["", " \t", "{}"], 1, "struct<>"),
        (["[{}]", "x", "x"], 3, "struct<_corrupt_record:string>"),
        (
            ['{"b": 1}', '{"a": 1} x', '{"B": 1}'],
            3,
            "struct<B:bigint,_corrupt_record:string,b:bigint>",
        ),
        (
            ['{"a": 1, "b": 1, "c": 5.0}', '{"a": 1.5, "b": 1e2}'],
            2,
            "struct<a:double,b:double,c:double>",
        ),
        (
            ['{"a": 1, "b": null, "c": ""}', '{"a": true, "c": 1}'],
            2,
            "struct<a:string,b:string,c:string>",
        ),
        (
            ['{"a": [], "b": []}', '{"a": [null, 1]}'],
            2,
            "struct<a:array<bigint>,b:array<string>>",
        ),
        (
            ['{"a": [{"y": 1}]}', '{"a": [{"x": {}}]}'],
            2,
            "struct<a:array<struct<x:struct<>,y:bigint>>>",
        ),
        (
            ['{"a": {"b": 1}, "c": [1, "x"]}', '{"a": [1]}'],
            2,
            "struct<a:string,c:array<string>>",
        ),
        (
            ['{"a": 99999999999999999999999, "b": "x", "b": true}'],
            1,
            "struct<a:bigint,b:boolean>",
        ),
        (
            ['{"OBJECT<`a, b": 1, "": 1, "select": 1}'],
            1,
            "struct<:bigint,OBJECT<`a, b:bigint,select:bigint>",
        ),
    ],
)
def test_profile_row_count_and_schema_cover_all_lines(
    spark, tmp_path, lines, row_count, schema
):
    for part in range(3):
        write_lines(tmp_path / f"{part}.jsonl.gz", lines[part::3])
    profile = read_profile(spark, str(tmp_path))
    assert (profile.row_count, profile.schema.simpleString()) == (row_count, schema)
