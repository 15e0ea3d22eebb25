"""Test that the cached encoder returns the same token IDs as the underlying tokenizer."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from starsift.llm import tokenizing
from starsift.llm.tokenizing import Encoder, pack_ids, resolve_tokenizer_path
from tests.helpers import read_table_rows

TOKENIZER_NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *[" ", " ", " ", "  ", "\n", "\t", "\xa0", "\x85", "\x1f", "　", "᠎", "́"],
    *[
        "'s",
        "'",
        "a",
        "The",
        "İ",
        "ẞ",
        "ǅ",
        "Σ",
        "ʹ",
        "ª",
        "1",
        ".",
        "_",
        "!$",
        "<|endoftext|>",
    ],
]


@cache
def pair(name):
    path = resolve_tokenizer_path(name)
    return Encoder(Tokenizer.from_file(path)), Tokenizer.from_file(path)


def assert_same_ids(encoder, tokenizer, *texts):
    expected = [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert encoder.encode(pa.array(texts)) == expected


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=20))
def test_matches_tokenizer_on_arbitrary_text(name, fragments):
    assert_same_ids(*pair(name), "".join(fragments), "", "".join(fragments[::-1]))


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_matches_tokenizer_on_plain_letters_in_all_word_positions(name):
    letters = tokenizing._PLAIN_LETTERS
    assert pair(name)[0].by_word
    assert_same_ids(*pair(name), " ".join(f"{x} {x}{x}a a{x}. A{x}b," for x in letters))


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_matches_tokenizer_when_cache_overflows(name, tiny_dir, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 500)
    for row in read_table_rows(tiny_dir, "documents"):
        assert_same_ids(*pair(name), row["text"])


def test_encodes_full_text_when_tokenizer_merges_across_words():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_NAMES[1]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    encoder = Encoder(tokenizer)
    assert not encoder.by_word
    assert_same_ids(encoder, tokenizer, "two words")
