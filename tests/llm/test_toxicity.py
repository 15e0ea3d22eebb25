"""Test deobfuscation and toxicity scoring. The insults and obfuscations are synthetic test data."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from starsift.llm import deobfuscation
from starsift.llm.deobfuscation import build_lattice
from starsift.llm.toxicity import fit_toxicity_model
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import documents, generate_text

INSULTS = ["idiot", "loser", "worthless", "moron"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "L0S3R!!!": "loser",
    "w0rth1e$$": "worthless",
    "i d i o t": "idiot",
    "m.o.r.o.n": "moron",
    "l - 0 - s - e - r": "loser",
    "mooooronnn": "moron",
    "worthlessssss": "worthless",
    "iiddiioott": "idiot",
    "mmoorroonn": "moron",
    "id iot": "idiot",
    "mo ron": "moron",
    "wor th le ss": "worthless",
    "ｉｄｉ​ｏｔ": "idiot",
}


def make_labelled_examples(seeds):
    def make_text(seed):
        insults = random.Random(seed).sample(INSULTS, 2) if seed % 4 == 0 else []
        return " ".join(
            [generate_text(seed, seed % 50), *insults, generate_text(-seed, 10)]
        )

    return [(make_text(seed), int(seed % 4 == 0)) for seed in seeds]


@pytest.fixture(scope="module")
def model(spark):
    train_df = make_df(
        spark,
        [*make_labelled_examples(range(400)), (None, 1), ("idiot", None)],
        "text string, toxic int",
    )
    return fit_toxicity_model(train_df, train_df, examples_per_label=200)


def scores(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(model.score("text"))
        .collect()
    ]


@pytest.mark.parametrize("disguise", OBFUSCATED_INSULTS)
def test_restores_obfuscated_words(model, disguise):
    restored = model.restorer.value.restore(f"Bake, {disguise} mino.")
    assert restored == f"bake {OBFUSCATED_INSULTS[disguise]} mino"


def test_restores_words_written_entirely_in_leetspeak(spark):
    rows = [
        (text.replace("loser", "ass"), label)
        for text, label in make_labelled_examples(range(400))
    ]
    train_df = make_df(spark, rows, "text string, toxic int")
    model = fit_toxicity_model(train_df, train_df)
    texts = ["bake @$$ mino", "bake 455! mino"]
    assert [model.restorer.value.restore(text) for text in texts] == [
        "bake ass mino"
    ] * 2
    assert min(scores(spark, model, texts)) >= 0.5


def test_word_merging_does_not_mask_unobfuscated_insult(spark):
    rows = make_labelled_examples(range(400)) + [
        (f"{generate_text(n, 5)} samoronba", 0) for n in range(400)
    ]
    train_df = make_df(spark, rows, "text string, toxic int")
    model = fit_toxicity_model(train_df, train_df)
    assert model.restorer.value.restore("sa moron ba") == "samoronba"
    toxic_score, clean_score = scores(spark, model, ["sa moron ba", "samoronba"])
    assert clean_score < 0.5 <= toxic_score


def test_batch_restore_matches_single_restore(model):
    rng = random.Random(1)
    restorer = model.restorer.value
    fragments = [
        *OBFUSCATED_INSULTS,
        *"ba ke mi 1 1984 @$$ ! - é aa".split(),
        *" " * 12,
    ]
    texts = ["".join(rng.choices(fragments, k=n % 9)) for n in range(600)] + [
        "1 o " * 2000
    ]
    assert restorer.restore_all(texts) == [restorer.restore(text) for text in texts]


def test_compares_paths_per_word_not_per_character(model, monkeypatch):
    comparison_counts = []
    original_cheapest = deobfuscation._cheapest

    def cheapest_spy(group_ids, *args):
        comparison_counts.append(len(set(group_ids)))
        return original_cheapest(group_ids, *args)

    monkeypatch.setattr(deobfuscation, "_cheapest", cheapest_spy)
    texts = ["bake mino rusa teli"] * 500
    assert (
        model.restorer.value.restore_all(texts)
        == [model.restorer.value.restore(texts[0])] * 500
    )
    assert 0 < sum(comparison_counts) <= 5 * len(texts)


def test_preserves_unobfuscated_words(spark, model):
    corpus_df = documents(
        spark, [(1, f"{generate_text(1).title()}, 1984!"), (2, None), (3, "?! 12")]
    )
    assert_same_rows(
        corpus_df.select(model.restored("text")), [(generate_text(1),), ("",), ("",)]
    )


@pytest.mark.parametrize(
    "stretch", ["1d10t", "l 0 s e r", "m-o-r-0-n", "sa$$$", "te11i!", "noooo"]
)
def test_viterbi_finds_min_cost_path(model, stretch):
    restorer = model.restorer.value

    def score_path(path):
        words = " ".join("".join(letter for letter, _ in path).split())
        return sum(cost for _, cost in path) + restorer.surprise(words), words

    assert (
        restorer.decode(stretch)
        == min(map(score_path, product(*build_lattice(stretch))))[1]
    )


@pytest.mark.parametrize(
    "text", ["bake mo ron mino id iot", "ba ke lloser sa te", "worth less a"]
)
def test_restore_finds_min_cost_path_for_full_text(model, text):
    restorer = model.restorer.value

    def score_path(path):
        words = " ".join("".join(letter for letter, _ in path).split())
        return sum(cost for _, cost in path) + restorer.surprise(words), words

    assert (
        restorer.restore(text) == min(map(score_path, product(*build_lattice(text))))[1]
    )


def test_classifies_unseen_documents(spark, model):
    texts, labels = zip(*make_labelled_examples(range(1000, 1200)))
    assert [int(score >= 0.5) for score in scores(spark, model, texts)] == list(labels)


def test_features_cover_large_toxic_vocabulary(spark):
    rng = random.Random(3)
    insults = ["".join(rng.sample("cdfghjpqwxyz", 9)) for _ in range(700)]
    rows = [
        (f"{word} {generate_text(n, 1)} {n * '.'}", 1)
        for word in insults
        for n in range(6)
    ]
    rows += [(generate_text(n, 100), 0) for n in range(400)]
    train_df = make_df(spark, rows, "text string, toxic int")
    features = fit_toxicity_model(train_df, train_df).scorer.matcher.cues
    assert len(features) > 5000 and {f" {word} " for word in insults} <= set(features)


def test_obfuscation_does_not_change_score(spark, model):
    plain_score, obfuscated_score = scores(
        spark, model, ["bake idiot sa moron", "bake 1d10t sa m o r o n"]
    )
    assert obfuscated_score == pytest.approx(plain_score) and plain_score > 0.9


def test_detects_insults_at_end_of_long_text(spark, model):
    clean_score, toxic_score = scores(
        spark,
        model,
        [generate_text(1, 50_000), f"{generate_text(1, 50_000)} {' '.join(INSULTS)}"],
    )
    assert clean_score < 0.5 <= toxic_score


def test_drop_toxic_preserves_clean_edge_case_rows(model, odd):
    toxic_df = odd.limit(1).withColumn("text", F.lit("idiot loser"))
    assert_same_rows(model.drop_toxic(odd.unionByName(toxic_df)), odd.collect())


@pytest.mark.parametrize("label", [0, 1, None])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, odd, label):
    untrained_model = fit_toxicity_model(odd, odd.withColumn("toxic", F.lit(label)))
    assert all(
        0 <= score < 0.5
        for score in scores(spark, untrained_model, [None, "", "idiot"])
    )


def test_empty_input_returns_no_rows(empty):
    untrained_model = fit_toxicity_model(empty, empty.withColumn("toxic", F.lit(1)))
    assert untrained_model.drop_toxic(empty).collect() == []
