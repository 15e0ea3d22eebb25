"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed byte
n-grams. An SVM for two related languages is trained on only those two, so its weights focus on the
features that distinguish them. Each SVM is trained in a separate task.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName
from starsift.llm.rows import sample_per_label
from starsift.llm.workers import map_groups, map_texts
from starsift.operators.ranking import top_per_group
from starsift.sources.scratch import materialize

UNDETERMINED = "und"

# Groups of related languages, by their ISO 639-1 codes.
RELATED_LANGUAGES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}
LANGUAGE_TO_FAMILY = {
    code: family
    for family, codes in RELATED_LANGUAGES.items()
    for code in codes.split()
}

# The model is broadcast, so its size is checked before training.
MAX_LANGUAGES = 1000
MAX_MODEL_BYTES = 256 * 2**20

_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "family": pa.string(), "score": pa.float64()}
)
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Translation table that maps every non-letter ASCII character to a space.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Sigmoid slope from margin to confidence: 0.5 on the decision boundary, 0.95 at a margin of 1.
_CONFIDENCE_SLOPE = 3.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A classifier with a row of `weights` per class pair. A positive margin favours the first."""

    classes: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[str, float]:
        """Return the class with most votes and its confidence, breaking ties by total margin."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = np.zeros((len(self.classes),) * 2)
        margins[~np.tri(len(margins), dtype=bool)] = self.weights @ features
        margins -= margins.T
        best_idx = np.lexsort((-margins.sum(1), -(margins > 0).sum(1)))[0]
        margins[best_idx, best_idx] = np.inf
        min_margin = margins[best_idx].min()
        return (
            self.classes[best_idx],
            (1 + np.tanh(_CONFIDENCE_SLOPE * min_margin / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical model with one family classifier and a language classifier per family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]
    hash_bits: int

    def identify(self, text: ColumnOrName) -> Column:
        """Classify the full text, returning a struct of `lang`, `family` and a `score` in [0, 1].

        The score is a confidence based on each stage's smallest pairwise margin, not a calibrated
        probability. Null texts and texts without letters get `und`, a null family and a score of 0,
        as does every text if the model has no languages. Exact ties resolve to the first class.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text, lambda texts: broadcast_model.value._identify(texts), _PREDICTION_TYPE
        )

    def _identify(self, texts: pa.Array) -> list[tuple]:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_pylist()
        return [
            (
                self._decide(text)
                if is_valid and self.languages
                else (UNDETERMINED, None, 0.0)
            )
            for text, is_valid in zip(texts.to_pylist(), has_letter)
        ]

    def _decide(self, text: str) -> tuple[str, str, float]:
        features = ngram_features(text, self.hash_bits)
        family, family_score = self.families.decide(features)
        language, language_score = self.languages[family].decide(features)
        return language, family, family_score * language_score


def fit_language_model(
    examples: DataFrame,
    *,
    families: Mapping[str, str] = LANGUAGE_TO_FAMILY,
    examples_per_class: int = 1500,
    hash_bits: int = 12,
    cost: float = 10.0,
    seed: int = 42,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using at most `examples_per_class` rows per language.

    A language missing from `families` forms its own family. Rows with a null language, a null text
    or a text without letters are ignored, and texts are deduplicated. `cost` is the SVM penalty for
    margin violations.
    """
    labelled = examples.select(F.col("lang").alias("label"), "text")
    sample = sample_per_label(labelled, examples_per_class, seed).filter(
        F.col("text").rlike(r"\pL")
    )
    features = map_texts(
        "text", partial(_extract_packed_features, hash_bits=hash_bits), pa.binary()
    )
    sort_key = F.xxhash64("text", "label").alias("order")
    sample = materialize(
        sample.select("label", sort_key, features.alias("features")), "examples"
    )

    family_members: dict[str, list[str]] = {}
    for row in (
        sample.select("label").distinct().orderBy("label").take(MAX_LANGUAGES + 1)
    ):
        family_members.setdefault(families.get(row.label, row.label), []).append(
            row.label
        )
    # Each pair lists the languages in one SVM's positive and negative classes.
    class_pairs = list(combinations(family_members.values(), 2))
    class_pairs += [
        ([a], [b])
        for langs in family_members.values()
        for a, b in combinations(langs, 2)
    ]
    too_many_languages = sum(map(len, family_members.values())) > MAX_LANGUAGES
    if too_many_languages or len(class_pairs) * 4 * 2**hash_bits > MAX_MODEL_BYTES:
        raise ValueError(
            "Too many languages or families for a model of this many features"
        )

    weights = iter(_train_pairwise_svms(sample, class_pairs, examples_per_class, cost))

    def build_classifier(classes: list[str]) -> OneVsOneClassifier:
        return OneVsOneClassifier(
            classes, np.array([next(weights) for _ in combinations(classes, 2)])
        )

    family_classifier = build_classifier(list(family_members))
    language_classifiers = {
        family: build_classifier(langs) for family, langs in family_members.items()
    }
    return LanguageModel(family_classifier, language_classifiers, hash_bits)


def ngram_features(text: str, hash_bits: int) -> np.ndarray:
    """Return square roots of hashed byte bigram and trigram frequencies, plus a bias term of 1."""
    normalized = f" {text.lower()} ".encode().translate(_LETTERS_ONLY)
    codes = np.frombuffer(normalized, np.uint8)
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))].astype(
        np.uint32
    )
    counts = np.zeros(2**hash_bits)
    hashes = codes * _HASH_MULTIPLIER
    for length in range(2, _MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] + codes[length - 1 :]) * _HASH_MULTIPLIER
        counts += np.bincount(hashes >> (32 - hash_bits), minlength=len(counts))
    return np.append(np.sqrt(counts / max(counts.sum(), 1)), 1).astype(np.float32)


def train_svm(
    features: np.ndarray,
    labels: np.ndarray,
    cost: float,
    tolerance=1e-2,
    max_epochs=200,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent and return its weights.

    `labels` are +1 or -1, and class weights are balanced. See Hsieh et al., ICML 2008.
    """
    class_sizes = np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    ridge = class_sizes / (cost * len(labels))
    hessian_diag = np.einsum("ij,ij->i", features, features) + ridge
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(labels)):
            gradient = labels[i] * (features[i] @ weights) - 1 + ridge[i] * duals[i]
            if step := max(-gradient / hessian_diag[i], -duals[i]):
                duals[i] += step
                weights += np.float32(step * labels[i]) * features[i]
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights


def _train_pairwise_svms(
    sample: DataFrame, class_pairs: list, examples_per_class: int, cost: float
) -> list[np.ndarray]:
    """Return SVM weights for each class pair, using at most `examples_per_class` rows per class."""
    if not class_pairs:
        return []
    assignments = [
        {"duel": pair_id, "sign": sign, "label": language}
        for pair_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair)
        for language in languages
    ]
    assignments = sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
    assignments = assignments.withColumn("duel", F.col("duel").cast("int"))
    training_rows = sample.join(F.broadcast(assignments), "label")
    training_rows = top_per_group(
        training_rows, ["duel", "sign"], ["order"], examples_per_class
    )

    def train(group: pa.Table) -> pa.Table:
        group = group.sort_by("order")
        features = [
            np.frombuffer(row.as_buffer(), np.float32) for row in group["features"]
        ]
        weights = train_svm(np.stack(features), group["sign"].to_numpy(), cost)
        return pa.table({"duel": group["duel"][:1], "weights": [weights.tobytes()]})

    partitioned = training_rows.repartitionById(len(class_pairs), "duel")
    models = map_groups(
        partitioned, ["duel"], train, "duel int, weights binary"
    ).collect()
    return [np.frombuffer(model.weights, np.float32) for model in sorted(models)]


def _extract_packed_features(texts: pa.Array, hash_bits: int) -> list[bytes]:
    return [ngram_features(text, hash_bits).tobytes() for text in texts.to_pylist()]
