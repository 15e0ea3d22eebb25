"""Tests for the corpus queries, run on the sample tables."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starsift.llm import queries
from starsift.llm.sharding import assign_shards
from starsift.llm.tables import read_table
from starsift.llm.tokenizing import pack_ids, resolve_tokenizer_path
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.test_secret_scan import reference_spans
from tests.llm.test_simhash import reference_dedup_result


def read_document_texts(data_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(data_dir, "documents")
        )
    )


def reference_token_ids(data_dir, tokenizer_name, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for doc_id, text in read_document_texts(data_dir).items()
    }


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_shuffled_shards(spark, tiny_dir):
    result = queries.shuffled_shards(spark, tiny_dir)
    encoded = {
        doc_id: text.encode() for doc_id, text in read_document_texts(tiny_dir).items()
    }
    expected = [
        (n, len(text) + 16, zlib.crc32(text), "rows", None)
        for n, text in encoded.items()
    ]
    assert_same_rows(result.drop("shard", "slot"), expected)
    assert_same_rows(
        result.select("shard", "slot"), [(n % 40, n // 40) for n in range(len(encoded))]
    )


def test_nearest_neighbours(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    ids = np.array([r["vec_id"] for r in rows])
    vectors = np.array([r["embedding"] for r in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (ids[query], ids[neighbour])
        for query in np.flatnonzero(ids % 50 == 0)
        for neighbour in np.argsort(-unit_vectors @ unit_vectors[query])[1:6]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_top_inner_products_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.register("embeddings", pq.read_table(f"{sample_dir}/embeddings.parquet"))
        expected = conn.sql(queries.TOP_INNER_PRODUCTS_SQL).fetchall()
    assert_same_rows(queries.top_inner_products(spark, sample_dir), expected)


def test_document_languages(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    result = queries.document_languages(spark, sample_dir).collect()
    assert {row[:2] for row in result} == {
        (n, assign_fold(n, 3) == 1) for n in languages
    }
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in result if row.held_out
    ]
    assert np.mean(is_correct) > 0.98


def test_near_duplicates(spark, tiny_dir):
    groups = reference_dedup_result(list(read_document_texts(tiny_dir).items()))
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group)
        for doc_id, fingerprint, group in groups
    ]
    assert_same_rows(queries.near_duplicates(spark, tiny_dir), expected)


def test_secret_spans(spark, sample_dir):
    texts = read_document_texts(sample_dir)
    result = queries.secret_spans(spark, sample_dir).collect()
    assert len(result) == len(texts) and any(row.n_grammar for row in result)
    for row in result:
        spans = reference_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(s[0] for s in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == span_strings
        assert spans or not row.spans


def test_stored_token_ids(spark, tiny_dir):
    ids = reference_token_ids(tiny_dir, "byte_bpe_50k.json", end_id=0)
    offsets = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (n, offset, len(ids[n]), zlib.crc32(pack_ids(ids[n])))
        for n, offset in zip(ids, offsets)
    ]
    assert_same_rows(queries.stored_token_ids(spark, tiny_dir), expected)


def test_toxicity_scores(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    result = queries.toxicity_scores(spark, sample_dir).collect()
    assert {row[:2] for row in result} == {
        (n, assign_fold(n, 5) == 0) for n in read_document_texts(sample_dir)
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in result if row.held_out
    )
    assert (
        confusion[1, 1] >= 2 * (confusion[1, 0] + confusion[0, 1]) and confusion[1, 1]
    )


def test_packed_sequences(spark, tiny_dir):
    expected = [
        (doc_id, start // 4096, start, len(piece), zlib.crc32(pack_ids(piece)))
        for doc_id, ids in reference_token_ids(
            tiny_dir, "word_bpe_49k.json", end_id=1
        ).items()
        for start in range(0, len(ids), 4096)
        if (piece := ids[start : start + 4096])
    ]
    result = queries.packed_sequences(spark, tiny_dir).collect()
    assert_same_rows([row[:5] for row in result], expected)
    min_sequences = sum(row.length for row in result) / 4096
    assert len({row.sequence_id for row in result}) <= 1.05 * min_sequences + 1


def test_source_mix(spark, tiny_dir):
    result = queries.source_mix(spark, tiny_dir).toPandas()
    source_totals = result.groupby("source").agg({"taken": "sum", "target": "first"})
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), abs=0.5
    )
    assert source_totals.target.sum() == pytest.approx(1.5 * result["size"].sum())


def test_sharding_and_mixing_do_not_start_python_workers(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-python")
    corpus = read_table(spark, tiny_dir, "documents")
    assert assign_shards(queries.plan_standard_mix(corpus).documents(), 2).collect()
