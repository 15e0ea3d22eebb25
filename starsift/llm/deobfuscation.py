"""Deobfuscation of words such as `1d10t`, `i d i o t` or `idiooot` with a noisy channel model.

Each character has a few candidate decodings: itself, a letter it resembles, a word break or a
deletion. Each candidate has a channel cost. Viterbi decoding finds the path through this lattice
that minimizes the channel cost plus the surprisal under a character-level language model.

After four unambiguous letters, all paths converge on the same context. The segments between such
positions are therefore independent and are decoded in vectorized batches.
"""

import math
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, lru_cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm.workers import aggregate_counts, iter_text_slices

# Leetspeak substitutions: the letters that digits and symbols commonly stand for.
LEET = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Channel costs, in nats.
_LIKELY, _POSSIBLE, _UNLIKELY = 1.0, 3.0, 6.0

_ORDER = 5
_SLOT_BITS = 21
_HASH_MULTIPLIER = 0x9E3779B1
# The pseudo-count given to the lower-order estimate, and the base probability with no context.
_BACKOFF_WEIGHT = 20.0
_BLIND_GUESS = 1 / 64
_CACHE_ENTRIES = 2**16
# Quantize surprisals to this step, so sums are exact and ties break the same way in every batch.
_GRAIN = 2.0**-20
# The batch size in characters, and how many a scalar loop decodes in one vectorized step's time.
_GROUP_CHARACTERS = 2**17
_ARRAY_STEP_COST = 32

# A word break is a space, or a hyphen if it was a single symbol with no space, as in `i.d.i.o.t`.
_SPACE, _JOINER = ord(" "), ord("-")
_BREAK_HASH = _SPACE * _HASH_MULTIPLIER % 2**32
# A newline marks a text boundary.
_EDGE = ord("\n")
# In the candidate table, a single wildcard represents all letters.
_ANY_LETTER = "*"
_MARKS = [_ANY_LETTER, "\n", " ", "-", *LEET]
_SIGN, _BLANK, _INVISIBLE, _IMITATION, _LETTER = range(5)


def count_ngrams(corpus: DataFrame) -> np.ndarray:
    """Count the hashed character 1- to 5-grams of all words in `text`, including word breaks."""
    return aggregate_counts(corpus.select("text"), 2**_SLOT_BITS, add_ngrams).astype(
        np.float32
    )


def add_ngrams(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add the n-grams of a single-column batch to `counts` in place."""
    for texts in iter_text_slices(batch[0]):
        codes, kinds = _to_normalized_code_points(" ".join(texts.to_pylist()))
        codes = _keep_letters(codes, kinds)
        hashes = np.zeros(len(codes) + 1, np.uint32)
        within_word = np.ones(len(codes), np.int64)
        for offset in range(_ORDER):
            hashes = (hashes[:-1] + codes[offset:]) * np.uint32(_HASH_MULTIPLIER)
            within_word = within_word[: len(hashes)]
            if offset > 1:
                within_word &= codes[offset - 1 : -1] != _SPACE
            np.add.at(counts, hashes >> (32 - _SLOT_BITS), within_word)


def normalize_words(text: str) -> str:
    """Normalize text to the output format of `TextDeobfuscator.restore`, without deobfuscating."""
    return _decode_code_points(_keep_letters(*_to_normalized_code_points(text))).strip()


class TextDeobfuscator:
    """A Viterbi decoder that uses the language model built by `count_ngrams`."""

    def __init__(self, counts: np.ndarray):
        # Copy for faster lookups: NumPy-allocated memory gets huge pages, unlike a pickle buffer.
        self._counts = counts.copy()
        # The cache holds no reference to self, which avoids a cycle so both are freed together.
        self._step = lru_cache(_CACHE_ENTRIES)(partial(_step, self._counts))

    def __reduce__(self) -> tuple:
        return TextDeobfuscator, (self._counts,)

    def restore(self, text: str) -> str:
        """Return the most likely decoding of a text as lowercase, single-spaced words."""
        return self.restore_all([text])[0]

    def restore_all(self, texts: list[str]) -> list[str]:
        """Deobfuscate a batch of texts. This is much faster than calling `restore` on each."""
        observed = (
            _collapse_separators(*_to_normalized_code_points(text)) for text in texts
        )
        return self._decode_all(
            [_decode_code_points(codes).strip() for codes in observed]
        )

    def decode(self, segment: str) -> str:
        """Return the lowest-cost decoding of a segment."""
        return self._decode_all([segment])[0]

    def surprise(self, words: str) -> float:
        """Return the surprisal of the words and a trailing word break, in nats."""
        context, total = " ", 0.0
        for letter in words + " ":
            context, surprisal = self._step(context, letter)
            total += surprisal
        return total

    def _decode_all(self, observed: list[str]) -> list[str]:
        lattice = _Lattice(observed)
        starts, lengths = lattice.stretches()
        decoded = lattice.codes.copy()
        offsets = np.append(0, np.cumsum(lengths))
        # The few longest segments decode faster individually than in nearly empty batches.
        batch_start = np.argmin(offsets + _ARRAY_STEP_COST * np.append(lengths, 0))
        for start, length in zip(starts[:batch_start], lengths):
            decoded[start : start + length] = _viterbi(
                self._step, lattice, start, start + length
            )
        while batch_start < len(starts):
            batch_end = np.searchsorted(
                offsets, offsets[batch_start] + _GROUP_CHARACTERS
            )
            batch_end = max(batch_end, batch_start + _ARRAY_STEP_COST)
            _viterbi_batch(
                self._counts,
                lattice,
                starts[batch_start:batch_end],
                lengths[batch_start:batch_end],
                decoded,
            )
            batch_start = batch_end
        decoded[lattice.codes == _EDGE] = _EDGE
        return [
            " ".join(text.split())
            for text in _decode_code_points(decoded[decoded > 0]).split("\n\n")[1:-1]
        ]


def build_lattice(segment: str) -> Iterator[list[tuple[str, float]]]:
    """Return the candidates and channel costs for each character of a segment and for its end."""
    return map(_Lattice([segment]).readings, range(2, len(segment) + 3))


class _Lattice:
    """A decoding lattice over a batch of texts delimited by double newlines.

    `codes` holds the code points and `rows` holds their indices in the candidate table.

    A word with no letters, such as `1984` or `@$$`, is obfuscated either entirely or not at all.
    Its later characters are `tied`: each decodes to a break if and only if the previous one does.

    Paths start and branch only at `forks`. All other positions hold unambiguous letters.
    """

    def __init__(self, observed: list[str]):
        joined = "\n\n".join(["", *observed, ""])
        self.codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        codes = np.where(self.codes == _EDGE, _SPACE, self.codes)
        prev2_codes, prev_codes, next_codes = (
            np.roll(codes, shift) for shift in (2, 1, -1)
        )
        kinds = _build_char_kind_table().take(codes)
        is_letter = kinds == _LETTER
        is_leet = kinds == _IMITATION

        is_spaced_out = ~(
            is_letter | is_leet | np.roll(is_letter, 2) | np.roll(is_letter, -2)
        )
        is_trailing_bang = (codes == ord("!")) & (
            (next_codes == _SPACE) | (next_codes == codes)
        )
        is_elongated = is_letter & ((codes == prev2_codes) | (codes == next_codes))
        is_next_to_space = (prev_codes == _SPACE) | (next_codes == _SPACE)
        mark_indices = np.zeros(max(map(ord, _MARKS)) + 2, np.uint8)
        mark_indices[[ord(mark) for mark in _MARKS]] = range(len(_MARKS))
        self.rows = mark_indices.take(self.codes, mode="clip").astype(np.uint16)
        for flag in (
            codes == prev_codes,
            is_spaced_out | is_trailing_bang | is_elongated,
            is_next_to_space,
        ):
            self.rows = 2 * self.rows + flag

        word_breaks = np.flatnonzero(codes == _SPACE)
        word_has_letter = np.logical_or.reduceat(is_letter, word_breaks).repeat(
            np.diff(word_breaks, append=len(codes))
        )
        self.tied = is_leet & np.roll(is_leet, 1) & ~word_has_letter & ~is_trailing_bang
        self._certain = is_letter & (codes != prev_codes)
        is_branch = ~self._certain | np.roll(self.codes == _EDGE, 1)
        self.forks = np.flatnonzero(is_branch)
        self.forks_so_far = np.cumsum(is_branch, dtype=np.int32)

    def readings(self, position: int) -> list[tuple[str, float]]:
        """Return the candidates and their channel costs for the character at `position`."""
        observed_char = chr(self.codes.item(position))
        candidates = _build_candidate_table()[self.rows.item(position)]
        return [
            (observed_char if letter == _ANY_LETTER else letter, cost)
            for letter, cost in candidates
        ]

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of segments between convergence points, longest first."""
        converged = np.logical_and.reduce(
            [np.roll(self._certain, shift) for shift in range(_ORDER - 1)]
        )
        converged |= self.codes == _EDGE
        starts, last_positions = (
            1 + np.flatnonzero(converged[1:] != converged[:-1]).reshape(-1, 2).T
        )
        order = np.argsort(starts - last_positions, kind="stable")
        return starts[order], (last_positions + 1 - starts)[order]

    def contexts(self, starts: np.ndarray) -> np.ndarray:
        """Return the context before each segment as a column of code points with leading zeros."""
        contexts = self.codes.take(starts + np.arange(1 - _ORDER, 0)[:, None])
        at_boundary = contexts[-1] == _EDGE
        contexts[:-1, at_boundary], contexts[-1, at_boundary] = 0, _SPACE
        return contexts


def _get_candidates(
    mark: str, is_repeated: bool, has_cue: bool, is_next_to_space: bool
) -> list[tuple[str, float]]:
    """Return a character's candidate decodings and their channel costs.

    `has_cue` flags a break between isolated characters, a trailing `!` or an elongated letter.
    """
    if mark == "\n":
        return [(" ", 0.0)]
    if mark in " -":
        return [(" ", 0.0), ("", _LIKELY if has_cue else _POSSIBLE)]
    if mark in LEET:
        letter_candidates = [
            (letter, _UNLIKELY if has_cue else _LIKELY) for letter in LEET[mark]
        ]
        break_candidate = (
            " ",
            0.0 if has_cue else _POSSIBLE if is_next_to_space else _UNLIKELY,
        )
        return [*letter_candidates, break_candidate, *[("", _LIKELY)] * is_repeated]
    return [(mark, 0.0), *[("", _LIKELY if has_cue else _UNLIKELY)] * is_repeated]


@cache
def _build_candidate_table() -> list[list[tuple[str, float]]]:
    return [_get_candidates(*case) for case in product(_MARKS, *[(False, True)] * 3)]


@cache
def _build_candidate_arrays() -> tuple[np.ndarray, ...]:
    """Flatten the candidate table into arrays of row sizes, row offsets, code points and costs."""
    row_sizes = np.array([len(row) for row in _build_candidate_table()])
    letters, costs = zip(
        *(candidate for row in _build_candidate_table() for candidate in row)
    )
    return (
        row_sizes,
        np.cumsum(row_sizes) - row_sizes,
        np.array(letters).view(np.uint32),
        np.array(costs),
    )


def _viterbi(
    step: Callable[[str, str], tuple[str, float]],
    lattice: _Lattice,
    start: int,
    end: int,
) -> list[int]:
    """Decode a segment, keeping the lowest-cost path to each model context at every position.

    Return the decoded code point for each character, or 0 for a deletion.
    """
    paths = {
        _decode_code_points(lattice.contexts(np.array([start]))).lstrip("\0"): (
            0.0,
            None,
        )
    }
    for position in range(start, end):
        next_paths = {}
        candidates = lattice.readings(position)
        is_tied = lattice.tied.item(position)
        for context, (cost, backpointer) in paths.items():
            for letter, channel_cost in candidates:
                if is_tied and (letter == " ") != (context == " "):
                    continue
                next_context, surprisal = step(context, letter)
                total_cost = cost + channel_cost + surprisal
                if (
                    next_context not in next_paths
                    or total_cost < next_paths[next_context][0]
                ):
                    # Reinsert to keep paths in candidate order, which is used to break ties.
                    next_paths.pop(next_context, None)
                    next_paths[next_context] = total_cost, (backpointer, letter)
        paths = next_paths
    letters, [(_, backpointer)] = [], paths.values()
    while backpointer:
        backpointer, letter = backpointer
        letters.append(ord(letter or "\0"))
    return letters[::-1]


def _viterbi_batch(
    counts: np.ndarray,
    lattice: _Lattice,
    starts: np.ndarray,
    lengths: np.ndarray,
    decoded: np.ndarray,
) -> None:
    """Run a vectorized `_viterbi` over a batch of segments, writing the results to `decoded`.

    Paths are expanded and pruned once per branch point rather than per character. Each path's
    context is a column of `contexts`, in the format returned by `_hash_suffixes`.
    """
    first_branches = lattice.forks_so_far.take(starts - 1).astype(np.intp)
    step_counts = lattice.forks_so_far.take(starts + lengths - 1) - first_branches
    order = np.argsort(-step_counts, kind="stable")
    starts, ends, first_branches, step_counts = (
        a.take(order) for a in (starts, starts + lengths, first_branches, step_counts)
    )
    row_sizes, row_offsets, candidate_letters, candidate_costs = (
        _build_candidate_arrays()
    )
    contexts = _hash_suffixes(lattice.contexts(starts))
    costs = np.zeros(len(starts))
    segment_ids = best_paths = np.arange(len(starts))
    backpointers = []
    for offset, num_active in enumerate(
        np.searchsorted(-step_counts, -np.arange(step_counts[0]))
    ):
        positions, next_positions = (
            lattice.forks[offset + n :].take(first_branches[:num_active])
            for n in (0, 1)
        )
        segment_ids = segment_ids[: np.searchsorted(segment_ids, num_active)]
        rows = lattice.rows.take(positions).astype(np.intp).take(segment_ids)
        candidate_counts = row_sizes.take(rows)
        parents = np.arange(len(rows)).repeat(candidate_counts)
        candidate_indices = (
            row_offsets.take(rows) + candidate_counts - candidate_counts.cumsum()
        ).take(parents)
        candidate_indices += np.arange(len(parents))
        segment_ids = segment_ids.take(parents)
        letters = candidate_letters.take(candidate_indices)
        wildcard_deltas = (lattice.codes.take(positions) - ord(_ANY_LETTER)).take(
            segment_ids
        )
        letters += wildcard_deltas * (letters == ord(_ANY_LETTER))
        contexts = contexts.take(best_paths.take(parents), 1)
        tied_paths = np.flatnonzero(lattice.tied.take(positions).take(segment_ids))
        invalid_paths = tied_paths[
            (letters[tied_paths] == _SPACE) != (contexts[0][tied_paths] == _BREAK_HASH)
        ]
        contexts, surprisals = _step_batch(counts, contexts, letters)
        costs = (
            costs.take(parents) + candidate_costs.take(candidate_indices) + surprisals
        )
        costs[invalid_paths] = np.inf
        run_lengths = (
            np.minimum(next_positions, ends[:num_active]) - positions - 1
        ).astype(np.int8)
        if run_lengths.any():
            run_spans = positions.take(segment_ids) + 1, run_lengths.take(segment_ids)
            contexts, surprisals = _score_letter_runs(
                counts, contexts, lattice.codes, *run_spans
            )
            costs += surprisals
        best_paths = _cheapest(segment_ids, contexts, costs)
        segment_ids = segment_ids.take(best_paths)
        costs = costs.take(best_paths)
        backpointers.append(
            (positions, parents.take(best_paths), letters.take(best_paths))
        )
    paths = np.arange(0)
    for positions, parents, letters in reversed(backpointers):
        # Segments that end at this step are ordered last and have one path each.
        paths = np.append(paths, np.arange(len(paths) - len(positions), 0))
        decoded[positions], paths = letters[paths], parents[paths]


def _score_letter_runs(
    counts: np.ndarray,
    contexts: np.ndarray,
    codes: np.ndarray,
    positions: np.ndarray,
    run_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Advance each path over its run of letters in `codes` and return the contexts and costs."""
    order = np.argsort(-run_lengths, kind="stable")
    contexts = contexts.take(order, 1)
    positions = positions.take(order)
    costs = np.zeros(len(order))
    context_counts = _lookup_context_counts(
        counts, contexts[:, : np.count_nonzero(run_lengths)]
    )
    for offset in range(run_lengths.max()):
        num_active = np.count_nonzero(run_lengths > offset)
        letters = codes[offset:].take(positions[:num_active])
        active_contexts = contexts[:, :num_active]
        active_contexts[:], context_counts, surprisals = _extend_contexts(
            counts, active_contexts, context_counts[:, :num_active], letters
        )
        costs[:num_active] += surprisals
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return contexts.take(inverse_order, 1), costs.take(inverse_order)


def _cheapest(
    owners: np.ndarray, contexts: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the sorted indices of the lowest-cost path for each segment and context.

    `owners` holds each path's segment ID. On a tie, the first path is kept.
    """
    keys = owners << 32 | contexts[-1]
    order = np.argsort(keys, kind="stable")
    keys, keep_mask = keys.take(order), costs < np.inf
    duplicates = np.flatnonzero(keys[1:] == keys[:-1])
    distance = 1
    while len(duplicates):
        left = order.take(duplicates)
        right = order.take(duplicates + distance)
        same_context = (
            contexts[:-1].take(left, 1) == contexts[:-1].take(right, 1)
        ).all(0)
        keep_mask[
            np.where(costs.take(right) < costs.take(left), left, right)[same_context]
        ] = False
        duplicates = duplicates[:-1].compress(duplicates[1:] - duplicates[:-1] == 1)
        distance = distance + 1
    return np.flatnonzero(keep_mask)


def _step(counts: np.ndarray, context: str, letter: str) -> tuple[str, float]:
    """Return the next context and the letter's surprisal. A word break resets the context."""
    if not letter or letter == context:
        return context, 0.0
    probability = _BLIND_GUESS
    for start in reversed(range(len(context))):
        context_count = counts.item(_slot(context[start:]))
        ngram_count = min(counts.item(_slot(context[start:] + letter)), context_count)
        probability = (ngram_count + _BACKOFF_WEIGHT * probability) / (
            context_count + _BACKOFF_WEIGHT
        )
    surprisal = round(-math.log(probability) / _GRAIN) * _GRAIN
    return letter if letter == " " else (context + letter)[1 - _ORDER :], surprisal


def _step_batch(
    counts: np.ndarray, contexts: np.ndarray, letters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized `_step` over a batch of hashed contexts and candidates."""
    next_contexts, _, surprisals = _extend_contexts(
        counts, contexts, _lookup_context_counts(counts, contexts), letters
    )
    breaks = np.flatnonzero(letters == _SPACE)
    deletions = np.flatnonzero(letters == 0)
    for next_hashes, hashes in zip(next_contexts, contexts):
        next_hashes[breaks], next_hashes[deletions] = _BREAK_HASH, hashes.take(
            deletions
        )
    surprisals[deletions] = surprisals[
        breaks[contexts[0].take(breaks) == _BREAK_HASH]
    ] = 0
    return next_contexts, surprisals


def _extend_contexts(
    counts: np.ndarray,
    contexts: np.ndarray,
    context_counts: np.ndarray,
    letters: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Append a letter to each hashed context and return the new contexts, counts and surprisals."""
    ngram_hashes = np.empty((_ORDER, len(letters)), np.uint32)
    ngram_hashes[0] = letters
    np.add(contexts, letters, out=ngram_hashes[1:])
    ngram_hashes *= np.uint32(_HASH_MULTIPLIER)
    probability = np.full(len(letters), _BLIND_GUESS)
    ngram_counts = _lookup_context_counts(counts, ngram_hashes)
    for row, suffix_counts in enumerate(context_counts):
        if row:
            suffix_counts = suffix_counts * (contexts[row] != contexts[row - 1])
        probability *= _BACKOFF_WEIGHT
        probability += np.minimum(ngram_counts[row + 1], suffix_counts)
        probability /= suffix_counts + np.float64(_BACKOFF_WEIGHT)
    surprisals = np.log(probability, out=probability)
    surprisals *= -1 / _GRAIN
    return (
        ngram_hashes[:-1],
        ngram_counts[:-1],
        np.rint(surprisals, out=surprisals) * _GRAIN,
    )


def _lookup_context_counts(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    context_counts = np.empty(hashes.shape, counts.dtype)
    for row, row_hashes in zip(context_counts, hashes):
        counts.take(row_hashes >> (32 - _SLOT_BITS), out=row, mode="wrap")
    return context_counts


def _hash_suffixes(contexts: np.ndarray) -> np.ndarray:
    """Hash each context's suffixes of one to four code points, which together identify it.

    Shorter contexts are padded by repeating the hash of their longest suffix.
    """
    powers = np.cumprod(np.full(len(contexts), _HASH_MULTIPLIER), dtype=np.uint32)
    return np.cumsum(contexts[::-1] * powers[:, None], 0, np.uint32)


def _slot(ngram: str) -> int:
    hash_value = 0
    for character in ngram:
        hash_value = (hash_value + ord(character)) * _HASH_MULTIPLIER % 2**32
    return hash_value >> (32 - _SLOT_BITS)


def _to_normalized_code_points(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Space-pad, NFKC-normalize and lowercase text; return its visible code points and kinds."""
    normalized = unicodedata.normalize("NFKC", f" {text} ").lower()
    codes = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    kinds = _build_char_kind_table().take(codes)
    is_visible = kinds != _INVISIBLE
    return (
        (codes, kinds) if is_visible.all() else (codes[is_visible], kinds[is_visible])
    )


def _collapse_separators(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Collapse each run of non-leet symbols and whitespace into a single space or hyphen."""
    is_word_char = kinds >= _IMITATION
    codes = np.where(is_word_char, codes, _SPACE)
    codes[1:-1][(kinds[1:-1] == _SIGN) & is_word_char[:-2] & is_word_char[2:]] = _JOINER
    keep_mask = np.append(True, is_word_char[1:] | is_word_char[:-1])
    return codes[keep_mask]


def _keep_letters(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    is_letter = kinds == _LETTER
    return np.where(is_letter, codes, _SPACE)[
        np.append(True, is_letter[1:] | is_letter[:-1])
    ]


def _decode_code_points(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


@cache
def _build_char_kind_table() -> np.ndarray:
    """Build a lookup table from code point to character kind. Combining marks count as letters."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    kinds = np.where(np.strings.isspace(characters), _BLANK, _SIGN).astype(np.uint8)
    kinds[np.strings.isalpha(characters)] = _LETTER
    categories = np.array([unicodedata.category(chr(code)) for code in range(2**16)])
    kinds[np.flatnonzero(np.strings.startswith(categories, "M"))] = _LETTER
    kinds[np.flatnonzero(categories == "Cf")] = _INVISIBLE
    kinds[[ord(character) for character in LEET]] = _IMITATION
    return kinds
