"""Tests for language identification, including accuracy on held-out texts."""

import numpy as np
import pytest

from starsift.llm.language_id import fit_language_model, train_svm
from starsift.llm.rows import sample_per_label
from tests.helpers import make_df
from tests.llm.corpora import documents, generate_text

# Synthetic languages. Languages in the same family differ by only two syllables.
SYLLABLES = {
    "da": "sk en og er ik de hv ej",
    "nb": "sk en og er ik de kj øy",
    "sv": "sk en og er ik de ck ää",
    "es": "la de os que ra ci ñu ll",
    "pt": "la de os que ra ci ão nh",
    "xx": "да не по ст ов ка",
}


def texts(seeds, languages=SYLLABLES):
    return [
        (n, generate_text(n, 30, SYLLABLES[lang]), lang)
        for n in seeds
        for lang in languages
    ]


def identify_languages(model, corpus):
    return corpus.select(
        "text", "lang", model.identify("text").alias("found")
    ).collect()


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, texts(range(60))), examples_per_class=40)


def test_distinguishes_related_languages(spark, model):
    predictions = identify_languages(model, documents(spark, texts(range(100, 150))))
    assert np.mean([row.found.lang == row.lang for row in predictions]) > 0.98
    assert all(0.2 < row.found.score <= 1 for row in predictions)
    assert {(row.lang, row.found.family) for row in predictions} >= {
        ("nb", "germanic"),
        ("xx", "xx"),
    }


def test_trains_one_vs_one_svms_across_and_within_families(model):
    svm_counts = {
        family: len(classifier.weights)
        for family, classifier in model.languages.items()
    }
    assert (len(model.families.weights), svm_counts) == (
        3,
        {"germanic": 3, "romance": 1, "xx": 0},
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 3000, SYLLABLES['da'])} {generate_text(2, 30_000, SYLLABLES['pt']).upper()}"
    assert (
        identify_languages(model, documents(spark, [(1, text)]))[0].found.lang == "pt"
    )


def test_svm_solver_converges_to_optimum():
    rng = np.random.default_rng(0)
    labels = np.repeat([1, -1], 50)
    features = (rng.standard_normal((100, 5)) + 0.5 * labels[:, None]).astype(
        np.float32
    )
    weights = train_svm(features, labels, cost=0.1, tolerance=1e-5)
    slack = np.maximum(1 - labels * (features @ weights), 0)
    assert weights == pytest.approx(2 * 0.1 * (slack * labels) @ features, abs=1e-3)


def test_sample_is_capped_and_deduplicated(spark):
    rows = (
        [("big", str(n)) for n in range(3000)]
        + [("big", "copy")] * 1500
        + [("small", "a")] * 2
    )
    sample_df = sample_per_label(
        make_df(spark, rows + [(None, "a")], "label string, text string"), 100
    )
    counts = dict(sample_df.groupBy("label").count().collect())
    assert (
        counts.keys() == {"big", "small"}
        and 70 < counts["big"] <= 100
        and counts["small"] == 1
    )


def test_duplicates_and_null_texts_do_not_reduce_sample_size(spark):
    def sample_texts(rows):
        examples_df = make_df(spark, rows, "label string, text string")
        return {row.text for row in sample_per_label(examples_df, 100).collect()}

    rows = [("rare", str(n)) for n in range(200)]
    actual = sample_texts(rows + [("rare", "0"), ("rare", None)] * 10_000)
    assert actual == sample_texts(rows) and len(actual) > 70


def test_handles_edge_case_rows(odd):
    for row in identify_languages(fit_language_model(odd), odd):
        if (row.text or "").strip():
            assert row.found.lang in ("de", "en", "fr") and 0 <= row.found.score <= 1
        else:
            assert tuple(row.found) == ("und", None, 0.0)


def test_single_language_and_untrained_models(spark, empty):
    corpus = documents(spark, [(1, "some text", "en"), (2, "12 ?!", "fr")])
    english_model = fit_language_model(corpus)
    assert [row.found.lang for row in identify_languages(english_model, corpus)] == [
        "en",
        "und",
    ]
    untrained_model = fit_language_model(empty)
    assert [row.found.lang for row in identify_languages(untrained_model, corpus)] == [
        "und",
        "und",
    ]
    assert identify_languages(untrained_model, empty) == []
