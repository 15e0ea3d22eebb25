"""Tests for best-fit packing, using a linear-search reference and an exact round trip."""

import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from starsift.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from starsift.llm.tokenizing import pack_ids, resolve_tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def pack(corpus, **options):
    return pack_documents(
        corpus, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1, **options
    )


def reference_best_fit(lengths, capacity, max_open):
    free_space, next_bin_id = {}, 0
    for length in lengths:
        candidates = [
            bin_id for bin_id in reversed(free_space) if free_space[bin_id] >= length
        ]
        if candidates:
            bin_id = min(candidates, key=free_space.get)
        else:
            if len(free_space) == max_open and length < capacity:
                del free_space[min(reversed(free_space), key=free_space.get)]
            bin_id, next_bin_id = next_bin_id, next_bin_id + 1
        remaining = free_space.pop(bin_id, capacity)
        yield bin_id, capacity - remaining
        if remaining > length:
            free_space[bin_id] = remaining - length


@pytest.mark.parametrize("max_open", [1, 3, 50])
def test_bitset_packer_matches_linear_search(max_open):
    lengths = random.Random(max_open).choices(range(1, 101), k=3000)
    packer = BestFitPacker(100, max_open)
    assert [packer.place(length) for length in lengths] == list(
        reference_best_fit(lengths, 100, max_open)
    )


def test_closes_fullest_bin_first():
    packer = BestFitPacker(10, max_open=2)
    assert [packer.place(length) for length in (6, 8, 7, 2)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
    ]


def test_edge_case_rows_round_trip_through_sequences(odd):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        starts = range(0, len(ids), 512)
        expected += [
            (doc_id, n, pack_ids(ids[start : start + 512]))
            for n, start in enumerate(starts)
        ]
    actual = []
    for sequence in assemble_sequences(
        pack(odd, capacity=512, bucket_bytes=100_000)
    ).collect():
        assert len(sequence.ids) == 4 * sequence.length <= 4 * 512
        for part in sequence.pieces:
            ids = sequence.ids[4 * part.offset :][: 4 * part.length]
            actual.append((part.doc_id, part.piece, bytes(ids)))
    assert_same_rows(actual, expected)


def test_packing_is_dense_contiguous_and_deterministic(spark):
    rows = [(n, generate_text(n, n * 37 % 150)) for n in range(1200)]
    options = {"capacity": 256, "bucket_bytes": 250_000}
    pieces = pack(documents(spark, rows), **options).collect()
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.start) == (
            seq_lengths[piece.sequence_id],
            256 * piece.piece,
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert sum(seq_lengths.values()) > 0.95 * 256 * len(seq_lengths)
    assert_same_rows(
        pack(documents(spark, rows[::-1]).repartition(3), **options), pieces
    )


def test_document_at_exact_capacity_is_not_split(spark):
    pieces_df = pack(documents(spark, [(1, "a a a"), (2, "a a a a")]), capacity=4)
    assert_same_rows(
        pieces_df.select("doc_id", "piece", "length"), [(1, 0, 4), (2, 0, 4), (2, 1, 1)]
    )


def test_empty_input_returns_no_pieces(empty):
    assert pack(empty, capacity=8).collect() == []
