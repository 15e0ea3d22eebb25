"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import math
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.automata import infer_automaton, encode_symbols
from starsift.llm.secret_scan import LEARNED_SPAN_KIND, fit_secret_scanner
from tests.helpers import make_df
from tests.llm.corpora import documents, generate_text

FORMATS = {
    "cloud": ("CLDK", string.ascii_uppercase + string.digits, 16),
    "forge": ("frg_", string.ascii_letters + string.digits, 24),
    "digest": ("", "0123456789abcdef", 24),
}


def credential(format_name, seed):
    prefix, alphabet, length = FORMATS[format_name]
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def reference_spans(text):
    keyword = "password|passwd|secret|token|api_?key"
    assignment_re = re.compile(
        rf"""({keyword})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    )
    spans = [
        ("assign", *m.span()) for m in assignment_re.finditer(text) if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(spark):
    rng = random.Random(0)
    rows = [
        (n, f"{generate_text(n, 200, 'bake mino rusa teli')} {rng.getrandbits(53)}")
        for n in range(200)
    ]
    known_credentials = [
        (name, credential(name, n)) for name in FORMATS for n in range(80)
    ]
    known_credentials += [(None, "x" * 20), ("cloud", None), ("unusable", "?" * 20)]
    return fit_secret_scanner(
        documents(spark, rows),
        make_df(spark, known_credentials, "format string, credential string"),
    )


def test_automaton_learns_prefix_as_chain_and_random_body_as_loop():
    automaton = infer_automaton(
        encode_symbols(credential("cloud", n)) for n in range(200)
    )
    assert 5 <= len(automaton.successors) <= 8
    assert np.exp(automaton.log_probabilities).sum(1) == pytest.approx(1)
    unseen = credential("cloud", 999)
    assert automaton.log_likelihood(encode_symbols(unseen)) == pytest.approx(
        -16 * math.log(36), abs=7
    )
    assert automaton.log_likelihood(encode_symbols("4" + unseen[1:])) == -math.inf


@pytest.mark.parametrize("name", FORMATS)
def test_detects_unseen_credentials_without_keyword(scanner, name):
    secrets = [credential(name, n) for n in range(1000, 1100)]
    results = scanner.scan(
        pa.array([f"é😀 use {secret}. Thanks" for secret in secrets])
    )
    expected = [(LEARNED_SPAN_KIND, 7, 7 + len(secrets[0]), name)]
    assert (
        np.mean([[span[:4] for span in spans] == expected for spans in results]) >= 0.97
    )


@pytest.mark.parametrize("name", FORMATS)
def test_detects_credential_in_url_path(scanner, name):
    prefix = "see https://example.com/v1/my-keys/"
    secret = credential(name, 1000)
    (spans,) = scanner.scan(pa.array([f"{prefix}{secret}/all_items.json"]))
    assert [span[:4] for span in spans] == [
        (LEARNED_SPAN_KIND, len(prefix), len(prefix + secret), name)
    ]


def test_standalone_secrets_are_still_detected_inside_longer_token(scanner):
    rng = random.Random(0)
    for n in range(60):
        pool = [credential(name, n)[: rng.randint(10, 30)] for name in FORMATS] + [
            "ba",
            "12",
        ]
        parts = rng.choices(pool, k=6)
        (spans,) = scanner.scan(pa.array(["/".join(parts)]))
        offset = 0
        for part, part_spans in zip(parts, scanner.scan(pa.array(parts))):
            for part_span in part_spans:
                start, end = offset + part_span.start, offset + part_span.end
                assert any(span.start <= start and end <= span.end for span in spans)
            offset += len(part) + 1


@pytest.mark.parametrize("length", [8, 11, 1000])
def test_learns_short_and_long_credentials(spark, length):
    def make_key(seed):
        return "QX_" + "".join(random.Random(seed).choices("GHJKLMNPRS", k=length - 3))

    rows = [(n, f"{generate_text(n)} token={make_key(n)}") for n in range(200)]
    (spans,) = fit_secret_scanner(documents(spark, rows)).scan(
        pa.array([f"try {make_key(999)} now"])
    )
    assert [span[:3] for span in spans] == [(LEARNED_SPAN_KIND, 4, 4 + length)]


def test_no_false_positives_on_clean_text(scanner):
    clean_texts = [
        generate_text(n, 200, "bake mino rusa teli") for n in range(500, 600)
    ]
    clean_texts += [
        "INTERNATIONALIZATION 4000123456789012 www.example.com/a_long-path 192.168.100.200"
    ]
    assert not any(scanner.scan(pa.array(clean_texts)))


@settings(max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [
                "toKen",
                "API_key",
                "apikey=",
                "paſswd",
                "toKen",
                "secret: ",
                "=",
                ":",
                " ",
                '"',
            ]
            + ["AKIA", "ABCDEF", "0123456789abcdef", "g", "é", "😀", "\n", ".-_/+", "٣"]
        ),
        max_size=25,
    )
)
def test_patterns_return_leftmost_matches(scanner, fragments):
    text = "".join(fragments)
    (spans,) = scanner.scan(pa.array([text]))
    assert [
        span[:3] for span in spans if span.kind != LEARNED_SPAN_KIND
    ] == reference_spans(text)


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark, scanner):
    corpus = documents(spark, [(1, f"é Token = '{'ab12' * 8}' password=short")])
    spans, redacted = corpus.select(
        scanner.spans("text"), scanner.redacted("text")
    ).first()
    pattern_spans = [span[:3] for span in spans if span.kind != LEARNED_SPAN_KIND]
    assert pattern_spans == [("assign", 2, 43), ("hex", 11, 43)]
    assert redacted == "é Token = '[REDACTED]' password=short"


def test_learns_formats_from_pattern_matches(spark):
    rows = [
        (n, f"{generate_text(n)} token={credential('forge', n)}") for n in range(40)
    ]
    rows += [
        (40, f"try {credential('forge', 40)} instead"),
        (41, f"secret: '{'ab12' * 10}'"),
    ]
    corpus = documents(spark, [*rows, (42, None), (43, "clean")])
    redacted = corpus.select(fit_secret_scanner(corpus).redacted("text")).collect()
    assert [row[0] for row in redacted[39:]] == [
        f"{generate_text(39)} token=[REDACTED]",
        "try [REDACTED] instead",
        "secret: '[REDACTED]'",
        None,
        "clean",
    ]


def test_detects_secret_at_end_of_long_text(spark, scanner):
    corpus = documents(spark, [(1, "é " * 2_000_000 + "passwd=hunter2hunter2")])
    (span,) = corpus.select(scanner.spans("text")).first()[0]
    assert span[:3] == ("assign", 4_000_000, 4_000_021)


def test_handles_edge_case_rows_and_empty_input(odd, empty):
    assert [
        row[0] for row in odd.select(fit_secret_scanner(odd).spans("text")).collect()
    ] == [[]] * odd.count()
    assert empty.select(fit_secret_scanner(empty).spans("text")).collect() == []
