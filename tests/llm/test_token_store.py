"""Test that the token store round-trips tokenizer output exactly."""

import hashlib

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starsift.llm.token_store import read_token_store, write_token_store
from starsift.llm.tokenizing import pack_ids, resolve_tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

TOKENIZER_NAME = "byte_bpe_50k.json"
SHORT_ROWS = [(n * 7 % 3001, generate_text(n, 20)) for n in range(3001)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store"
    corpus_df = documents(spark, SHORT_ROWS)
    write_token_store(
        corpus_df,
        str(path),
        resolve_tokenizer_path(TOKENIZER_NAME),
        end_id=0,
        dictionary_bytes=8192,
    )
    return path


def assert_stored_tokens_match(stored_rows, input_rows, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_NAME))
    expected = [
        (
            doc_id,
            pack_ids(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
            ),
        )
        for doc_id, text, *_ in input_rows
    ]
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in stored_rows], expected)


def assert_in_id_order(stored_rows):
    stored_rows, offset = sorted(stored_rows, key=lambda row: row.start), 0
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    for row in stored_rows:
        assert (row.start, 4 * row.n_tokens) == (offset, len(row.ids))
        offset += row.n_tokens


def test_round_trip(spark, store):
    stored_rows = read_token_store(spark, str(store)).collect()
    assert_stored_tokens_match(stored_rows, SHORT_ROWS, end_id=0)
    assert_in_id_order(stored_rows)
    assert len(list(store.glob("part-*.bin"))) > 1


def test_read_filters_by_doc_id(spark, store):
    stored_rows = read_token_store(
        spark, str(store), F.col("doc_id").isin(0, 14)
    ).collect()
    assert_stored_tokens_match(stored_rows, SHORT_ROWS[0:3:2], end_id=0)


def test_frames_decompress_independently_and_dictionary_reduces_size(spark, store):
    dictionary = (store / "dictionary.zstd").read_bytes()
    part_bytes = (store / "part-00000.bin").read_bytes()
    assert part_bytes[9:41] == hashlib.sha256(dictionary).digest()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    index_rows = spark.read.parquet(str(store / "index")).filter("part = 0").collect()
    arrays = [
        decompressor.decompress(part_bytes[row.offset :][: row.bytes])
        for row in index_rows
    ]
    assert [len(array) for array in arrays] == [2 * row.n_tokens for row in index_rows]
    no_dict_compressor = zstandard.ZstdCompressor(write_checksum=True)
    assert len(part_bytes) < 0.8 * sum(
        len(no_dict_compressor.compress(array)) for array in arrays
    )


def test_round_trip_edge_cases_with_32_bit_token_ids(spark, odd, tmp_path):
    write_token_store(
        odd,
        str(tmp_path / "store"),
        resolve_tokenizer_path(TOKENIZER_NAME),
        end_id=70_000,
    )
    stored_rows = read_token_store(spark, str(tmp_path / "store")).collect()
    assert_stored_tokens_match(stored_rows, EDGE_CASE_ROWS, end_id=70_000)
    assert_in_id_order(stored_rows)


def test_mismatched_dictionary_raises(spark, tmp_path):
    path = tmp_path / "store"
    write_token_store(
        documents(spark, [(1, None)]),
        str(path),
        resolve_tokenizer_path(TOKENIZER_NAME),
        end_id=0,
    )
    assert_stored_tokens_match(
        read_token_store(spark, str(path)).collect(), [(1, None)], end_id=0
    )
    (path / "dictionary.zstd").write_bytes(b"made up for the test")
    with pytest.raises(PythonException, match="CorruptStore"):
        read_token_store(spark, str(path)).collect()


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, empty, tmp_path):
    write_token_store(
        empty, str(tmp_path / "store"), resolve_tokenizer_path(TOKENIZER_NAME), end_id=0
    )
    assert read_token_store(spark, str(tmp_path / "store")).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(
            empty,
            str(tmp_path / "store"),
            resolve_tokenizer_path(TOKENIZER_NAME),
            end_id=0,
        )
