"""Detect credentials in text using three fixed regex patterns and formats learned from examples.

The patterns require a distinctive keyword, prefix or length. The learned formats also detect
standalone credentials: each token is scored by the likelihood ratio of its best format against a
baseline of ordinary corpus tokens, numbers and random noise. Substrings between a token's
separators, such as a key in a URL path, are scored the same way.
"""

import json
import math
import re
from dataclasses import asdict, dataclass
from functools import partial
from operator import le
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName
from starsift.llm.automata import ALPHABET, END_SYMBOL, Automaton, infer_automaton
from starsift.llm.rows import sample_per_label
from starsift.llm.workers import (
    map_groups,
    map_texts,
    concat_ranges,
    aggregate_counts,
    iter_text_slices,
)
from starsift.sources.scratch import materialize

# Maps each kind to a regex whose capture group is the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
LEARNED_SPAN_KIND = "grammar"

# Caps the number of automata, since they are broadcast. The sample determines the size of each.
MAX_FORMATS = 256

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "format": pa.string(),
            "score": pa.float64(),
        }
    )
)
_BYTE_TO_SYMBOL = bytes(
    ALPHABET.index(chr(byte)) if chr(byte) in ALPHABET else END_SYMBOL
    for byte in range(256)
)
_DOT = ALPHABET.index(".")
# Symbols at or above this index are separators or `END_SYMBOL`.
_FIRST_SEPARATOR = ALPHABET.index("+")
_NOISE_LOG_PROB = -math.log(END_SYMBOL + 1)
# Finite substitutes for log(0) in bounds: `_NEVER` when subtracted, `_HARDLY` when added.
_NEVER, _HARDLY = -1e12, -50.0
# Log-probability of each symbol, including `END_SYMBOL`, in a number, date or network address.
_NUMBER_LOG_PROBS = np.where(
    [symbol.isalpha() for symbol in f"{ALPHABET} "], -np.inf, -np.log(16)
)


class Span(NamedTuple):
    """A secret's code point range, `end` exclusive. Learned spans also have a format and score."""

    kind: str
    start: int
    end: int
    format: str | None = None
    score: float | None = None


class _CandidateTokens:
    """Runs of at least `min_length` alphabet characters in a text, with only interior dots.

    `symbols` concatenates the tokens, each followed by `END_SYMBOL`; `firsts` holds their offsets.
    """

    def __init__(self, text: str, min_length: int):
        # Encode one byte per code point to preserve offsets into the original text.
        ascii_bytes = f" {text} ".encode("ascii", "replace")
        symbols = np.frombuffer(ascii_bytes.translate(_BYTE_TO_SYMBOL), np.uint8)
        in_token = (symbols != END_SYMBOL) & (symbols != _DOT)
        in_token[1:-1] |= (symbols[1:-1] == _DOT) & in_token[:-2] & in_token[2:]
        starts, ends = np.flatnonzero(in_token[1:] != in_token[:-1]).reshape(-1, 2).T
        long_enough = ends - starts >= min_length
        self.starts = starts[long_enough]
        self.lengths = (ends - starts)[long_enough]
        self.firsts = np.cumsum(self.lengths + 1) - self.lengths - 1
        self.symbols = symbols[concat_ranges(self.starts + 1, self.lengths + 1)]
        self.symbols[self.firsts + self.lengths] = END_SYMBOL

    def __getitem__(self, number: int) -> bytes:
        return self.symbols[self.firsts[number] :][: self.lengths[number]].tobytes()

    def bigrams(self) -> np.ndarray:
        """Encode each symbol and its predecessor as one id. `END_SYMBOL` precedes every token."""
        return (
            np.roll(self.symbols, 1).astype(np.intp) * (END_SYMBOL + 1) + self.symbols
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which are aligned with `symbols`, for each token."""
        return np.add.reduceat(values, self.firsts)


@dataclass(frozen=True)
class SecretScanner:
    """A scanner with learned formats and a `background` of corpus bigram log-probabilities."""

    formats: dict[str, Automaton]
    background: np.ndarray
    min_length: int
    min_score: float

    def spans(self, text: ColumnOrName) -> Column:
        """Return all secrets in a text as an array of `Span`, empty for null or empty text.

        Each pattern yields its leftmost non-overlapping full matches, so an assignment span starts
        at its keyword. Learned formats add spans of kind `grammar`. Spans of different kinds may
        overlap. They are sorted by start, then by kind in `SECRET_PATTERNS` order, with learned
        spans last.
        """
        broadcast_scanner = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text, lambda texts: broadcast_scanner.value.scan(texts), _SPANS_TYPE
        )

    def redacted(self, text: ColumnOrName, mark: str = "[REDACTED]") -> Column:
        """Replace each run of secrets with `mark`, preserving keywords and nulls."""
        broadcast_scanner = SparkSession.active().sparkContext.broadcast(self)

        def redact(texts: pa.Array) -> list[str | None]:
            text_spans = zip(
                texts, broadcast_scanner.value.scan(texts, with_keywords=False)
            )
            return [
                _redact(text.as_py(), spans, mark) if spans else None
                for text, spans in text_spans
            ]

        return F.coalesce(map_texts(text, redact, pa.string()), text)

    def scan(self, texts: pa.Array, with_keywords: bool = True) -> list[list[Span]]:
        """Return each text's spans. Without keywords, an assignment span covers only the value."""
        spans_by_text = _find_pattern_spans(texts, with_keywords)
        strings = texts.to_pylist()
        offsets = np.cumsum([0, *(len(text) + 1 for text in strings)])
        for span in self._learned_spans("\n".join(strings)):
            text_index = np.searchsorted(offsets, span.start, "right") - 1
            start = int(span.start - offsets[text_index])
            end = int(span.end - offsets[text_index])
            spans_by_text[text_index].append(span._replace(start=start, end=end))
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]

    def _learned_spans(self, text: str) -> list[Span]:
        tokens = _CandidateTokens(text, self.min_length)
        background_logp = tokens.sums(self.background[tokens.bigrams()])
        noise_logp = _NOISE_LOG_PROB * (tokens.lengths + 1)
        number_logp = tokens.sums(_NUMBER_LOG_PROBS[tokens.symbols])
        baseline_logp = np.logaddexp.reduce(
            [background_logp, noise_logp, number_logp]
        ) - np.log(3)
        best_spans: dict[int, Span] = {}
        for name, automaton in self.formats.items():
            # The best state for each symbol bounds any path's score, pruning almost every token.
            upper_bound = tokens.sums(
                np.max(automaton.log_probabilities, 0)[tokens.symbols]
            )
            for i in np.flatnonzero(upper_bound - baseline_logp >= self.min_score):
                score = automaton.log_likelihood(tokens[i]) - float(baseline_logp[i])
                if score >= self.min_score and (
                    i not in best_spans or score > best_spans[i].score
                ):
                    start = tokens.starts[i]
                    best_spans[i] = Span(
                        LEARNED_SPAN_KIND, start, start + tokens.lengths[i], name, score
                    )
        return [
            *best_spans.values(),
            *self._inner_spans(tokens, settled=list(best_spans)),
        ]

    def _inner_spans(self, tokens: _CandidateTokens, settled: list[int]) -> list[Span]:
        """Find secrets inside tokens that did not match in full, merging overlapping spans."""
        needs_scan = tokens.sums(tokens.symbols >= _FIRST_SEPARATOR) > 1
        needs_scan[settled] = False
        spans = []
        for name, automaton in self.formats.items():
            # A substring's gain over noise is at most the sum of all positive per-symbol gains.
            gains = np.maximum(
                np.max(automaton.log_probabilities, 0) - _NOISE_LOG_PROB, 0
            )
            upper_bound = tokens.sums(gains[tokens.symbols]) + np.log(3)
            for i in np.flatnonzero(needs_scan & (upper_bound >= self.min_score)):
                offset = tokens.starts[i]
                for start, end, score in self._secret_pieces(automaton, tokens[i]):
                    spans.append(
                        Span(
                            LEARNED_SPAN_KIND, offset + start, offset + end, name, score
                        )
                    )
        return _merge_overlapping_spans(spans)

    def _secret_pieces(
        self, automaton: Automaton, token: bytes
    ) -> list[tuple[int, int, float]]:
        """Return the start, end and score of the best secret ending at each separator, if any.

        A new walk through the automaton starts after every separator. Each walk tracks its state
        and the log-odds of the background, noise and number models against the format.
        """
        matches, walks, prev_symbol, limits = (
            [],
            [],
            END_SYMBOL,
            self._odds_limits(automaton, token),
        )
        for position, symbol in enumerate([*token, END_SYMBOL]):
            if symbol >= _FIRST_SEPARATOR:
                viable_walks = [
                    walk
                    for walk in walks
                    if all(map(le, walk[2], limits[position].tolist()))
                ]
                walks = _prune_dominated_walks(viable_walks, position - self.min_length)
                candidates = [
                    walk for walk in walks if position - walk[0] >= self.min_length
                ]
                scores = [
                    (math.log(3) - float(np.logaddexp.reduce(log_odds)), start)
                    for start, _, log_odds in self._advanced(
                        automaton, candidates, prev_symbol, END_SYMBOL
                    )
                ]
                score, start = max(scores, default=(-math.inf, 0))
                if score >= self.min_score:
                    matches.append((start, position, score))
            walks = walks and self._advanced(automaton, walks, prev_symbol, symbol)
            if prev_symbol >= _FIRST_SEPARATOR:
                walks += self._advanced(
                    automaton, [(position, 0, (0.0, 0.0, 0.0))], END_SYMBOL, symbol
                )
            prev_symbol = symbol
        return matches

    def _odds_limits(self, automaton: Automaton, token: bytes) -> np.ndarray:
        """Return, for each position, the log-odds above which no walk can reach `min_score`."""
        symbols = np.array([*token, END_SYMBOL])
        bigram_offsets = np.roll(symbols, 1) * (END_SYMBOL + 1)
        max_logp = np.max(automaton.log_probabilities, 0)

        def compute_gains(next_symbols: np.ndarray) -> np.ndarray:
            baseline_logp = (
                self.background[bigram_offsets + next_symbols],
                _NOISE_LOG_PROB,
                _NUMBER_LOG_PROBS[next_symbols],
            )
            baseline_logp = np.maximum(np.broadcast_arrays(*baseline_logp), _NEVER)
            return (np.maximum(max_logp[next_symbols], _HARDLY) - baseline_logp).T[::-1]

        suffix_gains = np.cumsum(compute_gains(symbols), 0)
        best_end_gains = np.maximum.accumulate(
            compute_gains(np.full_like(symbols, END_SYMBOL)) - suffix_gains
        )
        return (suffix_gains + best_end_gains)[::-1] + math.log(3) - self.min_score

    def _advanced(
        self, automaton: Automaton, walks: list, prev_symbol: int, symbol: int
    ) -> list:
        """Advance each walk by `symbol`, dropping walks that cannot emit it."""
        background_logp = self.background.item(prev_symbol * (END_SYMBOL + 1) + symbol)
        number_logp = _NUMBER_LOG_PROBS.item(symbol)
        next_walks = []
        for start, state, (background, noise, number) in walks:
            logp = automaton.log_probabilities[state][symbol]
            if logp > -math.inf:
                log_odds = (
                    background + background_logp - logp,
                    noise + _NOISE_LOG_PROB - logp,
                    number + number_logp - logp,
                )
                next_walks.append(
                    (start, automaton.successors[state][symbol], log_odds)
                )
        return next_walks


def extract_credentials(corpus: DataFrame) -> DataFrame:
    """Extract regex matches from a corpus as `format` and `credential` training examples."""

    def extract_matches(texts: pa.Array) -> list[list[tuple]]:
        matches = []
        for text, spans in zip(texts, _find_pattern_spans(texts)):
            full_text = text.as_py() if spans else ""
            matches.append(
                [(span.kind, full_text[span.start : span.end]) for span in spans]
            )
        return matches

    credential_type = pa.struct({"format": pa.string(), "credential": pa.string()})
    credentials = map_texts("text", extract_matches, pa.list_(credential_type))
    return corpus.select(F.inline_outer(credentials)).dropna()


def fit_secret_scanner(
    corpus: DataFrame,
    credentials: DataFrame | None = None,
    *,
    examples_per_format: int = 500,
    min_length: int = 8,
    min_score: float = 15.0,
    seed: int = 42,
) -> SecretScanner:
    """Fit an automaton to each `format`'s `credential` values, and a corpus background model.

    Credentials default to the regex matches in the corpus. Each automaton is trained on at most
    `examples_per_format` distinct credentials, however long they are; the background model counts
    every token that no pattern matches. A token of at least `min_length` characters is a secret if
    its log-likelihood ratio reaches `min_score`. Null texts, formats and credentials are ignored.
    With no credentials, the scanner uses only the regex patterns.
    """
    credentials = extract_credentials(corpus) if credentials is None else credentials
    labelled = credentials.select(
        F.col("format").alias("label"), F.col("credential").alias("text")
    )
    labelled = labelled.filter(F.length("text") >= min_length).distinct()
    sample = sample_per_label(
        materialize(labelled, "credentials"), examples_per_format, seed
    )
    infer_fn = partial(_infer_format, min_length=min_length)
    automata = map_groups(sample, ["label"], infer_fn, "label string, automaton string")
    rows = automata.orderBy("label").take(MAX_FORMATS + 1)
    if len(rows) > MAX_FORMATS:
        raise ValueError(f"At most {MAX_FORMATS} formats can be learned")

    def count_bigrams(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for texts in iter_text_slices(batch[0]):
            redacted_texts = map(
                partial(_redact, mark=" "),
                texts.to_pylist(),
                _find_pattern_spans(texts),
            )
            tokens = _CandidateTokens("\n".join(redacted_texts), min_length)
            totals += np.bincount(tokens.bigrams(), minlength=len(totals))

    counts = aggregate_counts(
        corpus.select("text"), (END_SYMBOL + 1) ** 2, count_bigrams
    )
    # Discount each count by one, as a bigram's only occurrence may be in the token being scored.
    counts = np.maximum(counts.reshape(END_SYMBOL + 1, END_SYMBOL + 1) - 1, 0) + 0.5
    return SecretScanner(
        formats={row.label: Automaton(**json.loads(row.automaton)) for row in rows},
        background=np.log(counts / counts.sum(1, keepdims=True)).ravel(),
        min_length=min_length,
        min_score=min_score,
    )


def _infer_format(examples: pa.Table, min_length: int) -> pa.Table:
    tokens = list(
        _CandidateTokens(" ".join(sorted(examples["text"].to_pylist())), min_length)
    )
    automata = [json.dumps(asdict(infer_automaton(tokens)))] if tokens else []
    label = examples["label"][: len(automata)]
    return pa.table({"label": label, "automaton": pa.array(automata, pa.string())})


def _prune_dominated_walks(walks: list, latest_start: int) -> list:
    """Drop walks that a long enough walk in the same state outscores on every continuation."""
    retained_walks, best_by_state = [], {}
    for start, state, log_odds in sorted(walks, key=lambda walk: walk[2]):
        if state not in best_by_state or not all(
            map(le, best_by_state[state], log_odds)
        ):
            retained_walks.append((start, state, log_odds))
            if start <= latest_start:
                best_by_state[state] = log_odds
    return retained_walks


def _merge_overlapping_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping spans, keeping the format and score of the highest-scoring one."""
    merged = []
    for span in sorted(spans):
        if merged and span.start < merged[-1].end:
            last = merged.pop()
            best = max(last, span, key=lambda span: span.score)
            span = best._replace(start=last.start, end=max(last.end, span.end))
        merged.append(span)
    return merged


def _find_pattern_spans(
    texts: pa.Array, with_keywords: bool = False
) -> list[list[Span]]:
    spans_by_text = [[] for _ in range(len(texts))]
    group = 0 if with_keywords else 1
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        # Prefilter with Arrow's regex engine, which is much faster but does not return positions.
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[i].as_py(), re.ASCII)
            spans_by_text[i] += [
                Span(kind, *m.span(group)) for m in matches if len(m[1]) >= min_length
            ]
    return spans_by_text


def _redact(text: str, spans: list[Span], mark: str) -> str:
    pieces, position = [], 0
    for span in spans:
        if span.start >= position:
            pieces += [text[position : span.start], mark]
        position = max(position, span.end)
    return "".join([*pieces, text[position:]])
