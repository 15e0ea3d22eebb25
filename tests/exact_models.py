"""Reference text models, solved exactly with dense linear algebra to validate the Spark models."""

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np


def split_tokens(text: str) -> list[str]:
    trimmed = text.lower().rstrip(" \t\n\v\f\r")
    return re.split(r"[ \t-\r]", trimmed) if trimmed or not text else []


def strip_punctuation(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_ \t-\r]", "", text)


def split_terms(text: str) -> list[str]:
    return strip_punctuation(text).lower().split()


def bucket(review_id: int, buckets: int = 100) -> int:
    return int(hashlib.md5(f"42:{review_id}".encode()).hexdigest()[:8], 16) % buckets


class Vectorizer:
    """Count vectorizer over the 5000 most frequent tokens that appear in at least five texts."""

    def __init__(self, texts: Iterable[str], split: Callable, stop_words: set[str]):
        self.split = split
        documents = [
            [token for token in split(text) if token not in stop_words]
            for text in texts
        ]
        term_freq = Counter(token for tokens in documents for token in tokens)
        doc_freq = Counter(token for tokens in documents for token in set(tokens))
        candidates = [term for term in term_freq if doc_freq[term] >= 5]
        self.terms = sorted(candidates, key=lambda term: (-term_freq[term], term))[
            :5000
        ]
        self.idf = np.log(
            [(len(documents) + 1) / (doc_freq[term] + 1) for term in self.terms]
        )

    def counts(self, texts: Iterable[str]) -> np.ndarray:
        counters = (Counter(self.split(text)) for text in texts)
        return np.array(
            [[freq.get(term, 0) for term in self.terms] for freq in counters], float
        )


class Objective:
    """Mean loss plus an L2 term: `penalty / 2` times the squared weights of standardised features.

    Weight vectors apply to the raw features and end with the intercept.
    """

    def __init__(
        self, features: np.ndarray, targets: np.ndarray, penalty: float, logistic: bool
    ):
        self.design = with_intercept(features)
        self.targets = targets
        self.logistic = logistic
        variances = features.var(axis=0, ddof=1)
        self.stiffness = np.append(penalty * variances, 0)
        self.free = np.append(variances > 0, True)

    def value(self, weights: np.ndarray) -> float:
        margins = self.design @ weights
        if self.logistic:
            losses = np.logaddexp(0, margins) - self.targets * margins
        else:
            losses = (margins - self.targets) ** 2 / 2
        return losses.mean() + self.stiffness @ weights**2 / 2

    def minimiser(self) -> np.ndarray:
        """Return the optimal weights using Newton's method (a single step for least squares)."""
        design = self.design[:, self.free]
        l2_penalty = self.stiffness[self.free]
        weights = np.zeros(len(l2_penalty))
        for _ in range(30):
            fitted = sigmoid(design @ weights) if self.logistic else design @ weights
            gradient = (
                design.T @ (fitted - self.targets) / len(design) + l2_penalty * weights
            )
            if np.abs(gradient).max() < 1e-9:
                break
            curvature = fitted * (1 - fitted) if self.logistic else np.ones(len(design))
            hessian = (design.T * curvature) @ design / len(design) + np.diag(
                l2_penalty + 1e-10
            )
            weights -= np.linalg.solve(hessian, gradient)
        result = np.zeros(len(self.free))
        result[self.free] = weights
        return result


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def auc(scores, labels) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair, or None if there are no pairs."""
    scores = np.asarray(scores)
    labels = np.asarray(labels, bool)
    differences = np.subtract.outer(scores[labels], scores[~labels])
    return (np.sign(differences).mean() + 1) / 2 if differences.size else None
