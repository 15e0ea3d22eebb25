"""Linear regression model that predicts star ratings from review text."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ratings import STARS
from starsift.models.features import (
    FeatureSettings,
    fit_features,
    letter_tokenizer,
    stripping_tokenizer,
    term_tokenizer,
)
from starsift.models.linear import AGGREGATION_DEPTH, fit_on_features
from starsift.models.split import is_training, train_test_split
from starsift.operators.stop_words import StopWords
from starsift.plans.selection import drop_incomplete, filter_rated_text

# Nearly every token is a feature. Without regularization, this overfits all but very large inputs.
FULL_FEATURES = FeatureSettings(stripping_tokenizer, size=2**18, min_df=1, idf=True)
# A vocabulary small enough to inspect the weights manually.
COMPACT_FEATURES = FeatureSettings(term_tokenizer, size=5000, min_df=5, idf=True)
COMPACT_L2_PENALTY = 0.1
# Words in any script that are frequent enough to estimate their weights reliably.
IMPUTATION_FEATURES = FeatureSettings(letter_tokenizer, size=20_000, min_df=20)
MAX_ITERATIONS = 100


def fit_rating_model(
    examples: DataFrame,
    stop_words: StopWords,
    l2_penalty: float = 0.0,
    settings: FeatureSettings = FULL_FEATURES,
    hide_test_texts: bool = False,
    example_count: int | None = None,
) -> PipelineModel:
    """Fit the feature pipeline, then a least-squares model on the training split of rated reviews.

    The model minimizes half the mean squared error plus `l2_penalty / 2` times the squared weights
    of the standardized features. Test ratings are never used, but test texts contribute to the
    vocabulary and IDF weights unless `hide_test_texts` is set. Provide `example_count` to avoid an
    extra scan.
    """
    train_df, _ = train_test_split(examples)
    corpus_df, corpus_size = (
        (train_df, None) if hide_test_texts else (examples, example_count)
    )
    pipeline = fit_features(corpus_df, stop_words, settings, corpus_size)
    if l2_penalty:
        # Compensate for Spark dividing the penalty by the standard deviation of the label.
        l2_penalty *= train_df.agg(F.stddev("rating")).first()[0] or 0.0
    regression = LinearRegression(
        featuresCol=settings.column,
        labelCol="rating",
        regParam=l2_penalty,
        maxIter=MAX_ITERATIONS,
        # For up to 4096 features, the default solver would use a dense matrix on a single machine.
        solver="l-bfgs",
        aggregationDepth=AGGREGATION_DEPTH,
    )
    return fit_on_features(pipeline, regression, train_df)


def predict_rating(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `prediction`, which is not clipped to the rating range. Requires a `text` column."""
    return model.transform(rows).select(*rows.columns, "prediction")


def estimate_missing_ratings(reviews: DataFrame, stop_words: StopWords) -> DataFrame:
    """Estimate star ratings from the text of `unrated` reviews and held-out `test` reviews."""
    model = fit_rating_model(
        filter_rated_text(reviews),
        stop_words,
        COMPACT_L2_PENALTY,
        IMPUTATION_FEATURES,
        hide_test_texts=True,
    )
    is_unrated = F.col("rating").isNull()
    scoring_df = drop_incomplete(reviews, ["text"]).filter(is_unrated | ~is_training())
    return predict_rating(model, scoring_df).select(
        "review_id",
        F.when(is_unrated, "unrated").otherwise("test").alias("role"),
        "rating",
        F.least(F.greatest("prediction", F.lit(min(STARS))), F.lit(max(STARS))).alias(
            "estimate"
        ),
    )
