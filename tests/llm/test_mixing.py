"""Tests for source mixing, checked against a simple budget redistribution loop."""

import math
import random
from collections import Counter

import pytest

from starsift.llm.mixing import weights_by_source, plan_mix, round_robin_weights
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def words(text):
    return len((text or "").encode().split())


def count_words_by_source(rows):
    word_counts = Counter()
    for _, text, _, source, *_ in rows:
        word_counts[source] += words(text)
    return word_counts


def reference_mix_targets(sizes, volume=1.5, max_epochs=2):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    active_weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)
    }
    targets = {}
    while True:
        scale = (volume * sizes.total() - sum(targets.values())) / sum(
            active_weights.values()
        )
        capped = [
            source
            for source, w in active_weights.items()
            if w * scale > max_epochs * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * scale for source, weight in active_weights.items()
            }
        for source in capped:
            targets[source] = max_epochs * sizes[source]
            del active_weights[source]


def plan_default_mix(corpus):
    return plan_mix(corpus, round_robin_weights([3, 1, 2]), volume=1.5, max_epochs=2)


@pytest.mark.usefixtures("as_if_large")
def test_allocation_matches_each_source_budget(spark):
    rng = random.Random(1)
    sources = ["a", "hot", "hot", "hot", "hot", "m", "m", "z", None]
    rows = [
        (n, generate_text(n, rng.randint(0, 40)), "en", rng.choice(sources))
        for n in range(400)
    ]
    sizes = count_words_by_source(rows)
    targets = reference_mix_targets(sizes)
    budgets = {source: math.floor(target + 0.5) for source, target in targets.items()}

    mix = plan_default_mix(documents(spark, rows))
    allocation = mix.allocation().collect()
    allocated_words = Counter()
    for row in allocation:
        assert (row.size, row.source_size) == (
            words(rows[row.doc_id][1]),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        allocated_words[row.source] += row.taken
    assert allocated_words == budgets
    truncated_counts = Counter(
        row.source for row in allocation if row.taken % (row.size or 1)
    )
    assert max(truncated_counts.values()) == 1

    output_words = Counter()
    for row in mix.documents().collect():
        assert rows[row.doc_id][1].startswith(row.text)
        output_words[row.doc_id] += words(row.text)
    assert output_words == {row.doc_id: row.taken for row in allocation if row.taken}
    assert_same_rows(
        plan_default_mix(documents(spark, rows[::-1]).repartition(3)).allocation(),
        allocation,
    )


def test_explicit_weights_exclude_unlisted_sources(spark):
    corpus = documents(
        spark, [(n, generate_text(n, 10), None, "abc"[n % 3]) for n in range(30)]
    )
    mix = plan_mix(
        corpus, weights_by_source({"a": 3, "b": 1}), volume=5, max_epochs=3.5
    )
    assert count_words_by_source(mix.documents().collect()) == {"a": 350, "b": 350}


def test_truncates_long_text_at_word_boundary(spark):
    mix = plan_mix(
        documents(spark, [(1, " a\n" * 200_000)]),
        weights_by_source({None: 1}),
        volume=0.5,
    )
    assert [row.text for row in mix.documents().collect()] == [
        (" a\n" * 100_000).rstrip()
    ]


def test_duplicate_rows_split_remaining_budget_equally(spark):
    mix = plan_mix(
        documents(spark, [(1, "a b c d")] * 3),
        weights_by_source({}, others=1),
        volume=0.6,
    )
    assert [row.text for row in mix.documents().collect()] == ["a b"] * 3


def test_handles_edge_case_rows(odd):
    mix = plan_default_mix(odd)
    targets = reference_mix_targets(count_words_by_source(EDGE_CASE_ROWS))
    expected = [
        (doc_id, words(text), targets[source] * 1.0)
        for doc_id, text, _, source in EDGE_CASE_ROWS
    ]
    assert_same_rows(mix.allocation().select("doc_id", "size", "target"), expected)
    mixed_df = mix.documents()
    assert mixed_df.dtypes == odd.dtypes
    assert count_words_by_source(mixed_df.collect()) == pytest.approx(
        +Counter(targets), abs=3
    )


def test_empty_input_returns_empty_mix(empty):
    mix = plan_default_mix(empty)
    assert mix.allocation().collect() == mix.documents().collect() == []
