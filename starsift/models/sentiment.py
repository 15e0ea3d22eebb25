"""Binary sentiment classification of reviews using logistic regression on term counts."""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.ratings import sentiment_label
from starsift.functions.text import join_tokens
from starsift.functions.times import review_year
from starsift.models.features import (
    FeatureSettings,
    fit_features,
    get_vocabulary,
    whitespace_tokenizer,
)
from starsift.models.linear import AGGREGATION_DEPTH, fit_on_features, fit_linear_model
from starsift.models.metrics import with_roc_columns, roc_auc
from starsift.models.split import hash_bucket, train_test_split
from starsift.operators.stop_words import StopWords
from starsift.plans.selection import filter_rated_text
from starsift.session import cached, create_small_dataframe

FEATURES = FeatureSettings(whitespace_tokenizer, size=5000, min_df=5)
L2_PENALTY = 0.1
MAX_ITERATIONS = 20
THRESHOLD = 0.5


def sentiment_examples(reviews: DataFrame) -> DataFrame:
    """Filter to reviews with text and a rating, and add the sentiment `label`."""
    return filter_rated_text(reviews).withColumn("label", sentiment_label())


def fit_sentiment_model(
    reviews: DataFrame,
    stop_words: StopWords,
    penalty: float = L2_PENALTY,
    settings: FeatureSettings = FEATURES,
    hide_test_texts: bool = False,
) -> PipelineModel:
    """Fit the feature pipeline and an L2-regularised classifier on the training reviews.

    Test labels are never used. Test texts contribute to the vocabulary unless `hide_test_texts`
    is set.
    """
    examples = sentiment_examples(reviews)
    train, _ = train_test_split(examples)
    features = fit_features(
        train if hide_test_texts else examples, stop_words, settings
    )
    return fit_on_features(features, _build_classifier(settings, penalty), train)


def predict_sentiment(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `words` (the joined tokens), `raw_score`, `probability` and `prediction`.

    The raw score is the log odds of the positive class. `rows` must have a non-null `text` column
    and may be a streaming DataFrame.
    """
    return (
        model.transform(rows)
        .select(
            *rows.columns,
            join_tokens("tokens").alias("words"),
            _raw_score(),
            _probability()
        )
        .withColumn("prediction", (F.col("probability") > THRESHOLD).cast("int"))
    )


def score_test_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Return predictions for the labelled reviews in the held-out test set."""
    _, test = train_test_split(sentiment_examples(reviews))
    return predict_sentiment(model, test)


def explain_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `raw_score`, the `top_term` by absolute contribution, and that term's `contribution`.

    A term's contribution is its count times its coefficient. Ties go to the more frequent term.
    `top_term` and `contribution` are null if the text contains no vocabulary terms.
    """
    terms = get_vocabulary(model)
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(model.stages[-1].coefficients.toArray()),
        inputCol=model.stages[-1].getFeaturesCol(),
        outputCol="contributions",
    )
    vector = F.unwrap_udt("contributions")

    def magnitude_sort_key(index: Column, value: Column) -> Column:
        return F.struct(
            -F.abs(value), index.alias("term_index"), value.alias("contribution")
        )

    top_contribution = F.array_min(
        F.zip_with(vector["indices"], vector["values"], magnitude_sort_key)
    )
    # Safe to broadcast: the vocabulary is capped at the size configured for fitting.
    term_lookup = create_small_dataframe(
        rows.sparkSession,
        "index int, top_term string",
        index=range(len(terms)),
        top_term=terms,
    )
    return (
        scaler.transform(model.transform(rows))
        .select(*rows.columns, _raw_score(), top_contribution.alias("top"))
        .join(
            F.broadcast(term_lookup),
            F.col("top.term_index") == term_lookup["index"],
            "left",
        )
        .select(*rows.columns, "raw_score", "top_term", "top.contribution")
    )


def yearly_report(scored: DataFrame) -> DataFrame:
    """Return class counts, true positives, true negatives and AUC for each year."""
    predicted_positive = F.col("score") > THRESHOLD
    return roc_auc(
        with_roc_columns(scored).withColumn("year", review_year()),
        ["year"],
        F.sum(F.when(predicted_positive, F.col("positives")).otherwise(0)).alias(
            "true_positives"
        ),
        F.sum(F.when(~predicted_positive, F.col("negatives")).otherwise(0)).alias(
            "true_negatives"
        ),
    )


def top_misclassifications(scored: DataFrame, n: int = 100) -> DataFrame:
    """Return the `n` reviews with the highest predicted probability for the wrong class."""
    disagreement = F.abs(F.col("label") - F.col("probability")).alias("disagreement")
    return (
        scored.select("review_id", "rating", "label", disagreement)
        .orderBy(F.desc("disagreement"), "review_id")
        .limit(n)
    )


def cross_validate_penalties(
    reviews: DataFrame,
    stop_words: StopWords,
    penalties: Sequence[float] = (0.01, 0.1, 1.0),
    folds: int = 3,
    concurrent_fits: int = 3,
) -> DataFrame:
    """Return each penalty's cross-validated `mean_auc` and flag the best as `chosen`.

    Ties go to the larger penalty. The texts are vectorised once for all fits. Each running fit
    caches its own training rows.
    """
    examples = sentiment_examples(reviews)
    features = fit_features(examples, stop_words, FEATURES)
    vectors = features.transform(examples).select(
        hash_bucket(folds).alias("fold"), "label", FEATURES.column
    )

    @inheritable_thread_target(reviews.sparkSession)
    def score_fold(penalty: float, fold: int) -> DataFrame:
        model = fit_linear_model(
            _build_classifier(FEATURES, penalty), vectors.filter(F.col("fold") != fold)
        )
        held_out = model.transform(vectors.filter(F.col("fold") == fold))
        return held_out.select(
            F.lit(penalty).alias("penalty"), "fold", "label", _probability()
        )

    with cached(vectors), ThreadPool(concurrent_fits) as pool:
        scored = pool.starmap(score_fold, product(map(float, penalties), range(folds)))
        fold_aucs = roc_auc(
            with_roc_columns(reduce(DataFrame.union, scored)), ["penalty", "fold"]
        )
    rank_window = Window.orderBy(F.desc("mean_auc"), F.desc("penalty"))
    return (
        fold_aucs.groupBy("penalty")
        .agg(F.avg("auc").alias("mean_auc"))
        .withColumn("chosen", F.row_number().over(rank_window) == 1)
    )


def _build_classifier(settings: FeatureSettings, penalty: float) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=settings.column,
        family="binomial",
        regParam=penalty,
        maxIter=MAX_ITERATIONS,
        aggregationDepth=AGGREGATION_DEPTH,
    )


def _raw_score() -> Column:
    return vector_to_array(F.col("rawPrediction"))[1].alias("raw_score")


def _probability() -> Column:
    return vector_to_array(F.col("probability"))[1].alias("probability")
