"""Tests for column functions, using Python's string and date handling as the reference."""

import sys
import unicodedata

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsift.functions import text, times
from starsift.functions.ratings import sentiment_label
from starsift.functions.records import record_digest
from starsift.functions.tuple_text import format_count_line
from starsift.plans.selection import filter_rated_text
from starsift.sources.saved_counts import parse_count_lines
from tests.helpers import TRICKY_TEXT, epoch_ms, make_df, make_review, collect_rows


def evaluate(spark, values, expression, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def parse_lines(spark, lines):
    parsed_df = parse_count_lines(
        make_df(spark, [(line,) for line in lines], "value string")
    )
    return collect_rows(parsed_df.select("valid", "word", "count"))


def test_split_words_matches_python_whitespace(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    texts = [
        "a".join(characters[i : i + 5000]) for i in range(0, len(characters), 5000)
    ]
    assert evaluate(spark, texts, text.split_words("value")) == [
        t.split() for t in texts
    ]


@given(st.lists(TRICKY_TEXT, min_size=30))
def test_word_functions_match_python_split(spark, texts):
    text.register_word_count(spark)
    result_col = F.struct(
        text.split_words("value"),
        text.word_count("value"),
        F.expr("word_count(value)"),
        text.is_blank("value"),
    )
    expected = [
        (t.split(), len(t.split()), len(t.split()), not t.split()) for t in texts
    ]
    assert evaluate(spark, texts, result_col) == expected


def test_null_text_has_no_words(spark):
    assert evaluate(spark, [None], text.word_count("value")) == [0]
    assert evaluate(spark, [None], text.is_blank("value")) == [None]


def test_lowercase_words_follows_unicode_rules(spark):
    texts = ["İYİ ΟΔΟΣ ΟΔΟΣ. ΣΟΦΟΣ.A Σ GRÖßE ǅ"]
    assert evaluate(spark, texts, text.lowercase_words("value")) == [
        texts[0].lower().split()
    ]


def test_punctuation_is_stripped_without_inserting_spaces(spark):
    texts = ["Café don't 5/5_\x0b😀\xa0!"]
    assert evaluate(spark, texts, text.strip_punctuation("value")) == [
        "Caf dont 55_\x0b"
    ]
    unicode_stripped = text.strip_punctuation("value", unicode=True)
    assert evaluate(spark, texts, unicode_stripped) == ["Café dont 55_\x0b\xa0"]
    assert evaluate(spark, texts, text.split_terms("value")) == [["caf", "dont", "55_"]]


def test_trim_token_preserves_inner_quotes(spark):
    words = ['"don\'t",', "', \"", "\ta"]
    assert evaluate(spark, words, text.trim_token("value")) == ["don't", "", "\ta"]


def test_review_year_uses_utc_unless_timezone_is_given(spark):
    millis = [epoch_ms("2020-01-01") - 1, epoch_ms("2020-01-01"), -1, None]
    assert evaluate(spark, millis, times.review_year("value"), "long") == [
        2019,
        2020,
        1969,
        None,
    ]
    istanbul_year = times.review_year("value", "Europe/Istanbul")
    assert evaluate(spark, millis, istanbul_year, "long") == [2020, 2020, 1970, None]


def test_review_year_is_null_for_out_of_range_timestamps(spark):
    extremes = [2**63 - 1, -(2**63)]
    assert evaluate(spark, extremes, times.review_year("value"), "long") == [None, None]


def test_ratings_below_four_are_labeled_negative(spark):
    ratings = [3.0, 3.9, 4.0, 5.0, None]
    assert evaluate(spark, ratings, sentiment_label("value"), "double") == [
        0,
        0,
        1,
        1,
        None,
    ]


def test_filter_rated_text_drops_nan_and_null_ratings(spark):
    ratings = [0.0, float("nan"), None]
    reviews_df = make_df(
        spark,
        [make_review(i, rating=rating, text="") for i, rating in enumerate(ratings)],
    )
    assert collect_rows(filter_rated_text(reviews_df).select("review_id")) == [(0,)]


def test_record_digest_distinguishes_near_duplicates(spark):
    variants = [
        *[
            {},
            {"text": ""},
            {"title": ""},
            {"text": "null"},
            {"rating": 0.0},
            {"helpful_vote": 0},
        ],
        *[{"images": []}, {"images": [None]}, {"images": [{}]}, {"images": [{}, None]}],
        *[
            {"images": [None, {}]},
            {"text": "a", "title": "b"},
            {"text": 'a","title":"b'},
        ],
    ]
    duplicate_variant = {"rating": -0.0}
    reviews = [
        make_review(i, **fields)
        for i, fields in enumerate([*variants, duplicate_variant])
    ]
    assert make_df(spark, reviews).select(record_digest()).distinct().count() == len(
        variants
    )


def test_format_count_line_matches_python_tuple_repr(spark):
    unicode_3_2_chars = [
        chr(code)
        for code in [*range(0x2100), 0xE000, 0xFEFF, 0xE0067]
        if unicodedata.ucd_3_2_0.category(chr(code)) != "Cn"
    ]
    words = [
        "",
        "it's",
        '"so"',
        'it\'s-"so"',
        "back\\",
        "\\'",
        "😀",
        *unicode_3_2_chars,
    ]
    lines = evaluate(spark, words, format_count_line("value", F.lit(3)))
    assert lines == [repr((word, 3)) for word in words]


@given(st.lists(st.tuples(TRICKY_TEXT, st.integers(-(2**63), 2**63 - 1)), min_size=30))
def test_count_lines_round_trip(spark, pairs):
    formatted_df = make_df(spark, pairs, "word string, n long").select(
        format_count_line("word", "n")
    )
    lines = [row[0] for row in formatted_df.collect()] + [repr(pair) for pair in pairs]
    assert parse_lines(spark, lines) == [(True, *pair) for pair in pairs] * 2


def test_parses_very_long_word(spark):
    word = "ab\\'\"\n" * 50_000
    assert parse_lines(spark, [repr((word, 1))]) == [(True, word, 1)]


@pytest.mark.parametrize(
    "lines",
    [
        pytest.param(
            [r"('\ud800', 1)", r"('\U0000dfff', 1)", r"('\U00110000', 1)"], id="scalars"
        ),
        pytest.param(
            [r"('\x1', 1)", r"('\a', 1)", r"('\101', 1)", r"('a\', 1)"], id="escapes"
        ),
        pytest.param(
            [" ('a', 1)", "('a', 1) ", "('a',  1)", "('a', 1)\x85"], id="spacing"
        ),
        pytest.param(
            ["('a', +1)", "('a', 1.0)", "('a', '1)", "('a', ٣)", "('a', -)"],
            id="counts",
        ),
        # Synthetic input: code in a saved file must be rejected, not executed.
        pytest.param(["(__import__('os').getcwd(), 1)", "('a' 'b', 1)"], id="code"),
    ],
)
def test_rejects_malformed_count_lines(spark, lines):
    assert parse_lines(spark, lines) == [(False, None, None)] * len(lines)
