"""Test the LDA topic model against MLlib on synthetic reviews with single-letter tokens."""

import random
import string

import numpy as np
import pytest
from pyspark.ml.clustering import LDA

from starsift.models.allocation import fit_lda
from starsift.models.features import build_count_vectorizer
from starsift.session import cached
from tests.helpers import assert_same_rows, make_df

TERMS = list(string.ascii_lowercase)


def vectorize_texts(spark, texts):
    tokens_df = make_df(spark, list(enumerate(texts)), "id long, tokens array<string>")
    return build_count_vectorizer(spark, TERMS).transform(tokens_df).drop("tokens")


@pytest.mark.parametrize(("reviews", "topics"), [(400, 4), (1, 3), (20, 2)])
def test_blockwise_lda_matches_mllib(spark, monkeypatch, configure, reviews, topics):
    monkeypatch.setattr("starsift.models.allocation._GROUP_COUNTS", 600)
    monkeypatch.setattr("starsift.models.allocation._BLOCK_COUNTS", 256)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "30"})
    rng = random.Random(1)
    texts = [rng.choices(TERMS[n % 3 * 7 :][:12], k=1 + n % 30) for n in range(reviews)]
    with cached(vectorize_texts(spark, texts).repartition(3, "id")) as vectors_df:
        mllib_lda = LDA(
            k=topics, maxIter=5, subsamplingRate=1.0, learningOffset=1.0, seed=42
        )
        mllib_model = mllib_lda.setFeaturesCol("term_counts").fit(vectors_df)
        model = fit_lda(vectors_df, len(TERMS), topics, passes=5, seed=42)
        mllib_rows = mllib_model.transform(vectors_df).collect()
    assert model.weights == pytest.approx(mllib_model.topicsMatrix().toArray().T)
    assert model.prior == pytest.approx(
        mllib_model.estimatedDocConcentration().toArray()
    )
    expected_topics = [
        (row.id, int(np.argmax(row.topicDistribution))) for row in mllib_rows
    ]
    result_df = model.main_topics(vectorize_texts(spark, [*texts, []]), "topic")
    assert_same_rows(result_df, [*expected_topics, (reviews, None)])


def test_fit_lda_rejects_single_topic(spark):
    with pytest.raises(ValueError, match="two topics"):
        fit_lda(
            vectorize_texts(spark, [["a"]]), len(TERMS), topics=1, passes=5, seed=42
        )
