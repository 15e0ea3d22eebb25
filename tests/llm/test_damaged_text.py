"""Tests for invalid UTF-8 handling. The texts are synthetic and deliberately malformed."""

import pytest
from pyspark.sql import functions as F

from starsift.llm.language_id import fit_language_model
from starsift.llm.queries import plan_standard_mix, pack_standard_sequences
from starsift.llm.secret_scan import fit_secret_scanner
from starsift.llm.sharding import assign_shards
from starsift.llm.simhash import simhash
from starsift.llm.token_store import read_token_store, write_token_store
from starsift.llm.tokenizing import resolve_tokenizer_path
from starsift.llm.toxicity import fit_toxicity_model
from starsift.sources.scratch import scratch_path
from tests.helpers import assert_same_rows, make_df

BINARY_DOCUMENTS_SCHEMA = "doc_id long, text binary, lang string, source string"
UTF8_EDGE_CASES = [
    b"caf\xe9 au lait",
    b"\xff\xfe password=made-up-123 \xe2\x82",
    b"whole \xc3\xa9",
]


def make_corpus(spark, texts):
    df = make_df(
        spark,
        [(n, text, "en", "a") for n, text in enumerate(texts)],
        BINARY_DOCUMENTS_SCHEMA,
    )
    return df.withColumn("text", F.col("text").cast("string"))


def languages(corpus):
    return corpus.select("doc_id", fit_language_model(corpus).identify("text")["lang"])


def fingerprints(corpus):
    return corpus.select("doc_id", simhash("text"))


def secrets(corpus):
    return corpus.select("doc_id", F.inline(fit_secret_scanner(corpus).spans("text")))


def toxicity(corpus):
    model = fit_toxicity_model(corpus, corpus.withColumn("toxic", F.col("doc_id") % 2))
    return corpus.select("doc_id", model.restored("text"), model.score("text"))


def stored_ids(corpus):
    path = scratch_path(corpus.sparkSession, "tokens")
    write_token_store(
        corpus, path, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return read_token_store(corpus.sparkSession, path).select("doc_id", F.hex("ids"))


def packed_ids(corpus):
    return pack_standard_sequences(corpus).select("doc_id", "ids_crc32")


def word_counts(corpus):
    return plan_standard_mix(corpus).allocation().select("doc_id", "size")


@pytest.mark.parametrize(
    "operator",
    [languages, fingerprints, secrets, toxicity, stored_ids, packed_ids, word_counts],
)
def test_invalid_utf8_decodes_to_replacement_character(spark, operator):
    sanitized_texts = [
        text.decode(errors="replace").encode() for text in UTF8_EDGE_CASES
    ]
    actual = operator(make_corpus(spark, UTF8_EDGE_CASES)).collect()
    assert actual
    assert_same_rows(actual, operator(make_corpus(spark, sanitized_texts)).collect())


def test_sharding_preserves_raw_bytes(spark):
    sharded_df = assign_shards(make_corpus(spark, UTF8_EDGE_CASES), 2)
    expected = [(n, text.hex().upper()) for n, text in enumerate(UTF8_EDGE_CASES)]
    assert_same_rows(sharded_df.select("record.doc_id", F.hex("record.text")), expected)
