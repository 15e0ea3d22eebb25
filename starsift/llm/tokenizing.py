"""Encode text to token ids using a `tokenizers` file and a bounded per-worker word cache."""

import os
import string
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4

_CACHED_WORDS = 500_000
_LONGEST_CACHED_WORD = 40

# Punctuation that ends a word. Excludes characters used in special tokens.
_CLOSING_SIGNS = "!#$%&*,.:;?"
# The Latin, Greek and Cyrillic letters. No two of them combine under Unicode normalisation.
_PLAIN_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
# Word-by-word encoding is enabled only if it matches full-text encoding on this probe text.
_PROBE = "It's  a CamelCase, naïve ΟΔΟΣ.\n\n Don't:\t12345 (x)! a?b;\nc\n  c  \n d... 語 e_f  "

# Byte classes. Bytes in class `_VISIBLE` or higher are never part of a whitespace character.
_UNKNOWN, _SPACE, _NEWLINE, _VISIBLE, _CLOSING, _LETTER = range(6)
_KINDS = np.full(256, _UNKNOWN, np.uint8)
_KINDS[0x21:0x7F] = _KINDS[0xC3:0xE1] = _KINDS[0xE4:] = _VISIBLE
_KINDS[list(_CLOSING_SIGNS.encode())] = _CLOSING
_KINDS[list(string.ascii_letters.encode())] = _LETTER
_KINDS[list(b" \n")] = _SPACE, _NEWLINE


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Load a tokenizer file and broadcast its `Encoder`.

    Workers reuse the encoder and its cache across tasks, and release it when they run other work.
    """
    return spark.sparkContext.broadcast(Encoder(Tokenizer.from_file(path)))


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Produces the ids of `tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Typical BPE tokenizers never merge across word boundaries, so text can be encoded word by word,
    and most words are cache hits. Other tokenizers fall back to full-text encoding.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words = _WordIdCache(tokenizer)
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = " a ".join([_PROBE, *added_tokens, ""])
        self.by_word = self._encode_words(pa.array([probe])) == [
            _encode_whole(tokenizer, probe)
        ]

    def __reduce__(self) -> tuple:
        return Encoder, (self._tokenizer,)

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text in full and return its token ids in `pack_ids` format."""
        if self.by_word:
            return self._encode_words(texts)
        return [_encode_whole(self._tokenizer, text) for text in texts.to_pylist()]

    def _encode_words(self, texts: pa.Array) -> list[bytes]:
        words = _split_texts(texts)
        distinct = words.values.dictionary_encode()
        word_ids = map(
            self._words.__getitem__, distinct.dictionary.to_numpy(zero_copy_only=False)
        )
        ids = pa.array(list(word_ids), pa.binary()).take(distinct.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()


class _WordIdCache(dict):
    """Caches packed token ids by word. A word may include a leading space."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        # Find the pre-tokenized form of a leading space and of each letter that continues a word.
        prefix = "".join(_pre_tokenize(tokenizer, " a"))
        letter_map = {
            letter: pieces[0].removeprefix(prefix)
            for letter in _PLAIN_LETTERS
            if len(pieces := _pre_tokenize(tokenizer, f" a{letter}")) == 1
            and pieces[0].startswith(prefix)
        }
        self._is_plain = frozenset(letter_map).issuperset
        self._spelling = str.maketrans(
            letter_map | {" ": prefix.removesuffix("a") or None}
        )

    def __missing__(self, word: str) -> bytes:
        if self._is_plain(word.removeprefix(" ")):
            ids = pack_ids(
                [token.id for token in self._merge(word.translate(self._spelling))]
            )
        else:
            ids = _encode_whole(self._tokenizer, word)
        if len(self) >= _CACHED_WORDS:
            # Evict the newest half, since frequent words tend to be cached early.
            for _ in range(_CACHED_WORDS // 2):
                self.popitem()
        if len(word) <= _LONGEST_CACHED_WORD:
            self[word] = ids
        return ids


def _split_texts(texts: pa.Array) -> pa.ListArray:
    """Split before a word's leading space, before trailing punctuation, and after a single newline.

    Other whitespace is not split, because its tokenization depends on what follows it.
    """
    encoded = texts.cast(pa.binary()).to_pylist()
    content = b"".join(encoded)
    bounds = np.cumsum([0, *map(len, encoded)])
    classes = np.frombuffer((b"\0\0" + content + b"\0\0").translate(_KINDS), np.uint8)
    prev2 = classes[:-3]
    prev1 = classes[1:-2]
    curr = classes[2:-1]
    next1 = classes[3:]
    is_split = (curr == _SPACE) & (next1 >= _VISIBLE) | (prev1 == _LETTER) & (
        curr == _CLOSING
    )
    is_split |= (prev2 >= _VISIBLE) & (prev1 == _NEWLINE) & (curr >= _VISIBLE)
    is_split[bounds] = True
    offsets = np.flatnonzero(is_split).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, bounds).astype(np.int32), words
    )


def _encode_whole(tokenizer: Tokenizer, text: str) -> bytes:
    return pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize text into the strings passed to the tokenizer's model."""
    if tokenizer.normalizer:
        text = tokenizer.normalizer.normalize_str(text)
    if not tokenizer.pre_tokenizer:
        return [text]
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
