"""Toxicity scoring that is robust to obfuscated spelling.

All text, including training data, first goes through `deobfuscation`. Scores are based on *cues*:
words, prefixes and suffixes that are significantly more frequent in toxic documents. Their
strengths come from a noisy-OR model, in which one cue is enough and clean text never outweighs it.
A small logistic regression then weighs a text's cues, with and without repeated occurrences,
against those expected by chance in clean text of the same length.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, sums
from starsift.llm.deobfuscation import TextDeobfuscator, count_ngrams, normalize_words
from starsift.llm.rows import sample_per_label
from starsift.llm.workers import map_texts
from starsift.sources.scratch import materialize

# Cue selection thresholds: minimum lift in toxic text and minimum log-likelihood ratio.
_MIN_LIFT = 4.0
_MIN_G_STATISTIC = 6.0
_PREFIX_LENGTHS = range(3, 9)
_SUFFIX_LENGTHS = range(4, 9)

_INT_LIST_TYPE = pa.list_(pa.int32())
_MATCHES_TYPE = pa.struct(
    {"words": pa.int64(), "cues": _INT_LIST_TYPE, "counts": _INT_LIST_TYPE}
)

_EM_STEPS = 200
_NEWTON_STEPS = 30
_L2_PENALTY = 1.0


class CueMatcher:
    """Counts cues in deobfuscated text. A space in a cue marks a word boundary."""

    def __init__(self, cues: list[str]):
        self.cues = cues
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for cue_id, cue in enumerate(cues):
            self._automaton.add_word(cue, cue_id)
        self._automaton.make_automaton()

    def __reduce__(self) -> tuple:
        return CueMatcher, (self.cues,)

    def match(self, texts: list[str]) -> pa.StructArray:
        """Return each text's word count (`words`), matched cue ids (`cues`) and their `counts`."""
        rows = []
        for text in texts:
            hits = self._automaton.iter(f" {text} ") if self.cues else ()
            counts = Counter(cue_id for _, cue_id in hits)
            rows.append(
                (text.count(" ") + bool(text), list(counts), list(counts.values()))
            )
        return pa.array(rows, _MATCHES_TYPE)


@dataclass(frozen=True)
class CueScorer:
    """Scores text with a logistic regression over cue `strengths`.

    `chance_rate` is the average cue strength per word of clean text.
    """

    matcher: CueMatcher
    strengths: np.ndarray
    chance_rate: float
    coefficients: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return each deobfuscated text's toxicity probability, below 0.5 if no cue matches."""
        features = _build_features(
            self.matcher.match(texts), self.strengths, self.chance_rate
        )
        return np.minimum(_sigmoid(features @ self.coefficients), 0.49 + features[:, 1])


@dataclass(frozen=True)
class ToxicityModel:
    """Combines a broadcast `TextDeobfuscator` with a scorer for its output."""

    restorer: Broadcast
    scorer: CueScorer

    def restored(self, text: ColumnOrName) -> Column:
        """Return the deobfuscated words, or an empty string if the text is null or has no words."""
        return _deobfuscate_column(text, self.restorer)

    def score(self, text: ColumnOrName) -> Column:
        """Return the toxicity probability (0 to 1) of the full text. Null is scored as empty text.

        Deobfuscation can merge an unobfuscated insult with an adjacent word, so the original words
        are also scored and the higher score is used.
        """
        restorer = self.restorer
        scorer = SparkSession.active().sparkContext.broadcast(self.scorer)

        def score_batch(texts: pa.Array) -> np.ndarray:
            original_scores = scorer.value.scores(
                [normalize_words(text) for text in texts.to_pylist()]
            )
            return np.maximum(
                scorer.value.scores(_deobfuscate_batch(restorer, texts)),
                original_scores,
            )

        return map_texts(text, score_batch, pa.float64())

    def drop_toxic(self, corpus: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep rows whose `text` scores below `threshold`, preserving columns and duplicates."""
        return corpus.filter(self.score("text") < threshold)


def fit_toxicity_model(
    corpus: DataFrame,
    examples: DataFrame,
    *,
    examples_per_label: int = 10_000,
    seed: int = 42,
) -> ToxicityModel:
    """Fit the deobfuscator on all `text` in `corpus`, and the classifier on `examples`.

    `examples` has `text` and `toxic` (0 or 1); rows with null text or any other label are ignored.
    The classifier trains on at most `examples_per_label` distinct texts per label and keeps every
    cue selected from them; only those texts' cue counts are collected to the driver. Unless both
    labels are present, nothing is classified as toxic.
    """
    spark = corpus.sparkSession
    restorer = spark.sparkContext.broadcast(TextDeobfuscator(count_ngrams(corpus)))
    labelled_df = examples.select(F.col("toxic").cast("int").alias("label"), "text")
    labelled_df = labelled_df.filter(F.col("label").isin(0, 1))
    sample = sample_per_label(labelled_df, examples_per_label, seed)
    sample = materialize(
        sample.withColumn("text", _deobfuscate_column("text", restorer)), "restored"
    )

    matcher = CueMatcher(_select_cues(sample))
    matches_col = map_texts(
        "text", lambda texts: matcher.match(texts.to_pylist()), _MATCHES_TYPE
    )
    rows = sample.select("label", "slot", matches_col.alias("matches")).toArrow()
    rows = rows.sort_by([("label", "ascending"), ("slot", "ascending")])
    labels = rows["label"].to_numpy()
    matches = rows["matches"].combine_chunks()
    weights = _sampling_weights(
        labels, dict(labelled_df.groupBy("label").count().collect())
    )
    strengths = fit_noisy_or(matches.field("cues"), labels, weights, len(matcher.cues))
    _, clean_strength, clean_words = (
        sum(a[labels == 0]) for a in _aggregate_cue_strengths(matches, strengths)
    )
    chance_rate = clean_strength / max(clean_words, 1)
    coefficients = _fit_logistic(
        _build_features(matches, strengths, chance_rate), labels, weights
    )
    return ToxicityModel(
        restorer, CueScorer(matcher, strengths, chance_rate, coefficients)
    )


def fit_noisy_or(
    cues: pa.ListArray, labels: np.ndarray, weights: np.ndarray, num_cues: int
) -> np.ndarray:
    """Estimate the probability that each cue alone makes a document toxic.

    Expectation-maximisation splits responsibility for each toxic document among its cues and a leak
    term, so a cue that only co-occurs with stronger ones decays towards zero. Each cue is smoothed
    with a pseudocount of one clean occurrence.
    """
    doc_idx = pc.list_parent_indices(cues).to_numpy()
    cue_idx = cues.flatten().to_numpy()
    occurrences = np.bincount(cue_idx, weights[doc_idx], num_cues) + 1
    doc_idx, cue_idx = doc_idx[labels[doc_idx] == 1], cue_idx[labels[doc_idx] == 1]
    rates, leak = np.full(num_cues, 0.1), 0.1
    for _ in range(_EM_STEPS):
        responsibility = (
            labels
            * weights
            / -np.expm1(-leak - np.bincount(doc_idx, rates[cue_idx], len(labels)))
        )
        rates *= np.bincount(cue_idx, responsibility[doc_idx], num_cues) / occurrences
        leak = (leak * responsibility.sum() + 0.5) / (weights.sum() + 1)
    return -np.expm1(-rates)


def _deobfuscate_column(text: ColumnOrName, restorer: Broadcast) -> Column:
    return map_texts(text, partial(_deobfuscate_batch, restorer), pa.string())


def _deobfuscate_batch(restorer: Broadcast, texts: pa.Array) -> list[str]:
    return restorer.value.restore_all(texts.to_pylist())


def _select_cues(sample: DataFrame) -> list[str]:
    """Select all cues that meet the lift and G-test thresholds. Words count once per document."""
    words = sample.select(
        "label", F.explode(F.array_distinct(F.split("text", " "))).alias("word")
    )
    words = words.filter(F.col("word") != "").groupBy("word")
    words = words.agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    words = materialize(words, "labelled-words")
    total_toxic, total_clean = words.agg(*sums("toxic", "clean")).first()
    if not total_toxic or not total_clean:
        return []

    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    patterns = F.array(
        padded,
        *(F.left(padded, F.lit(length + 1)) for length in _PREFIX_LENGTHS),
        *(F.right(padded, F.lit(length + 1)) for length in _SUFFIX_LENGTHS),
    )
    candidates = words.withColumn("cue", F.explode(F.array_distinct(patterns))).groupBy(
        "cue"
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    expected_rate = (toxic + clean) / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        count * F.log(F.greatest(count, F.lit(1)) / (expected_rate * total))
        for count, total in ((toxic, total_toxic), (clean, total_clean))
    )
    selected_cues = (
        candidates.agg(*sums("toxic", "clean"))
        .filter(
            (toxic / total_toxic >= _MIN_LIFT * clean / total_clean)
            & (log_likelihood_ratio >= _MIN_G_STATISTIC)
        )
        .orderBy(log_likelihood_ratio.desc(), "cue")
    )
    return [row.cue for row in selected_cues.collect()]


def _sampling_weights(labels: np.ndarray, label_counts: dict[int, int]) -> np.ndarray:
    """Compute sample weights with mean 1 that restore the pre-sampling class distribution."""
    population = np.array([label_counts.get(label, 0) for label in (0, 1)])
    weights = population[labels] / np.bincount(labels, minlength=2)[labels]
    return weights * len(labels) / max(weights.sum(), 1)


def _aggregate_cue_strengths(
    matches: pa.StructArray, strengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-text strength sums over distinct cues and all occurrences, and word counts."""
    doc_idx = pc.list_parent_indices(matches.field("cues")).to_numpy()
    strength = strengths[matches.field("cues").flatten().to_numpy()]
    counts = matches.field("counts").flatten().to_numpy()
    distinct_strength = np.bincount(doc_idx, strength, len(matches))
    total_strength = np.bincount(doc_idx, strength * counts, len(matches))
    return distinct_strength, total_strength, matches.field("words").to_numpy()


def _build_features(
    matches: pa.StructArray, strengths: np.ndarray, chance_rate: float
) -> np.ndarray:
    distinct_strength, total_strength, word_counts = _aggregate_cue_strengths(
        matches, strengths
    )
    log_features = np.log1p(
        [distinct_strength, total_strength, word_counts * chance_rate]
    )
    return np.column_stack([np.ones(len(word_counts)), *log_features])


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    coefficients = np.zeros(features.shape[1])
    ridge = _L2_PENALTY * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (predicted - labels)) + ridge @ coefficients
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
