"""Probabilistic automata for credential formats, inferred from examples with ALERGIA.

The examples are stored in a prefix tree whose states hold next-symbol counts. States are then
merged when a Hoeffding test cannot distinguish their suffix distributions. A fixed prefix stays a
chain of states, and a random body collapses into a loop. See Carrasco and Oncina, "Learning
Stochastic Regular Grammars by Means of a State Merging Method", ICGI 1994.

The tree branches on character class but counts individual characters, so that a few dozen
examples suffice.
"""

import math
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

CHAR_CLASSES = (string.digits, string.ascii_uppercase, string.ascii_lowercase, *"+/_-.")
ALPHABET = "".join(CHAR_CLASSES)
# A symbol is a character's index in the alphabet. This extra symbol marks the end of a string.
END_SYMBOL = len(ALPHABET)

_SYMBOL_TO_CLASS = [
    class_id for class_id, chars in enumerate((*CHAR_CLASSES, "$")) for _ in chars
]


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with tables indexed by state and symbol. The start state is 0."""

    log_probabilities: list[list[float]]
    successors: list[list[int]]

    def log_likelihood(self, symbols: Iterable[int]) -> float:
        """Return the natural log of the probability of generating exactly this sequence."""
        state, total = 0, 0.0
        for symbol in symbols:
            total += self.log_probabilities[state][symbol]
            state = self.successors[state][symbol]
        return total + self.log_probabilities[state][END_SYMBOL]


class _State:
    """A prefix tree node. Children are built lazily to limit memory use on long examples."""

    def __init__(self, examples: list[Sequence[int]], depth: int = 0):
        self._examples, self._depth = examples, depth
        next_symbols = [
            example[depth] if depth < len(example) else END_SYMBOL
            for example in examples
        ]
        self.counts = np.bincount(next_symbols, minlength=END_SYMBOL + 1)

    @cached_property
    def children(self) -> dict[int, "_State"]:
        groups = {}
        for example in self._examples:
            if self._depth < len(example):
                groups.setdefault(_SYMBOL_TO_CLASS[example[self._depth]], []).append(
                    example
                )
        return {
            label: _State(group, self._depth + 1) for label, group in groups.items()
        }


def encode_symbols(credential: str) -> list[int]:
    """Encode a string as indices into `ALPHABET`."""
    return [ALPHABET.index(character) for character in credential]


def infer_automaton(
    examples: Iterable[Sequence[int]], significance: float = 0.2
) -> Automaton:
    """Infer an automaton from one or more sequences. A lower `significance` merges more states."""
    states = [_State(list(examples))]
    while frontier := [
        (state, label, child)
        for state in states
        for label, child in state.children.items()
        if child not in states
    ]:
        parent, label, state = max(frontier, key=lambda edge: edge[2].counts.sum())
        matches = [
            target
            for target in states
            if _are_states_compatible(target, state, significance)
        ]
        if matches:
            parent.children[label] = max(
                matches, key=lambda target: _score_merge(target, state)
            )
            _merge_subtree(parent.children[label], state)
        else:
            states.append(state)
    with np.errstate(divide="ignore"):
        return Automaton(
            [
                np.log(_estimate_transition_probabilities(state)).tolist()
                for state in states
            ],
            [
                [states.index(state.children.get(c, state)) for c in _SYMBOL_TO_CLASS]
                for state in states
            ],
        )


def _are_states_compatible(target: _State, source: _State, significance: float) -> bool:
    """Return whether two states and their corresponding descendants pass the Hoeffding test.

    The significance is halved at each level because deeper levels have more states to compare.
    """
    stack = [(target, source, math.log(2 / significance))]
    while stack:
        target_state, source_state, log_term = stack.pop()
        sample_sizes = target_state.counts.sum(), source_state.counts.sum()
        hoeffding_bound = math.sqrt(log_term / 2) * sum(
            size**-0.5 for size in sample_sizes
        )
        if (
            np.abs(
                target_state.counts / sample_sizes[0]
                - source_state.counts / sample_sizes[1]
            ).max()
            > hoeffding_bound
        ):
            return False
        if hoeffding_bound < 1:
            stack += [
                (target_state.children[label], child, log_term + math.log(2))
                for label, child in source_state.children.items()
                if label in target_state.children
            ]
    return True


def _score_merge(target: _State, source: _State) -> float:
    """Return the log-likelihood of the source's next-symbol counts under the target state.

    Used to rank merge targets, since low-count states are compatible with many of them.
    """
    return source.counts @ np.log(_estimate_transition_probabilities(target) + 1e-6)


def _merge_subtree(target: _State, source: _State) -> None:
    """Merge the source subtree's counts into the corresponding states reachable from the target."""
    stack = [(target, source)]
    while stack:
        target_state, source_state = stack.pop()
        target_state.counts += source_state.counts
        for label, child in source_state.children.items():
            if target_state.children.setdefault(label, child) is not child:
                stack.append((target_state.children[label], child))
        source_state.children.clear()


def _estimate_transition_probabilities(state: _State) -> np.ndarray:
    """Estimate next-symbol probabilities with Witten-Bell smoothing within each observed class."""
    class_counts, distinct_counts, class_sizes = (
        np.bincount(_SYMBOL_TO_CLASS, weights)[_SYMBOL_TO_CLASS]
        for weights in (state.counts, state.counts > 0, None)
    )
    within_class_probs = (state.counts + distinct_counts / class_sizes) / np.maximum(
        class_counts + distinct_counts, 1
    )
    return within_class_probs * class_counts / state.counts.sum()
