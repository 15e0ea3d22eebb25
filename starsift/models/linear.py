"""Training and persistence helpers shared by the linear rating and sentiment models."""

import math

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from starsift.models.features import get_vocabulary
from starsift.session import create_small_dataframe
from starsift.sources import files
from starsift.sources.scratch import materialize

# Tree aggregation depth. It limits the number of gradients that any node receives to the cube
# root of the partition count.
AGGREGATION_DEPTH = 3

# Every task returns a dense gradient. With fewer vectors per task than this, transferring and
# merging the gradient takes longer than computing it.
_VECTORS_PER_TASK = 50_000


class NoTrainingDataError(ValueError):
    """Raised when the training set is empty."""


def fit_on_features(
    pipeline: PipelineModel, estimator: Estimator, train_df: DataFrame
) -> PipelineModel:
    """Fit the estimator on the feature pipeline's output and return the combined pipeline."""
    # The solver scans its input up to three times and serializes its lineage with every task.
    # Materializing the vectors avoids both re-tokenizing and shipping the vocabulary.
    columns = estimator.getLabelCol(), estimator.getFeaturesCol()
    vectors = materialize(
        pipeline.transform(train_df).select(*columns), "training-vectors"
    )
    return PipelineModel([*pipeline.stages, fit_linear_model(estimator, vectors)])


def fit_linear_model(estimator: Estimator, vectors: DataFrame) -> Model:
    """Fit a linear model and discard its training summary.

    The summary references the session and is serialized with the model into every scoring task. In
    Spark 4.1, this fails in any session that has used an `Observation`.
    """
    model = estimator.fit(partition_for_training(vectors))
    model._java_obj.setSummary(vectors.sparkSession._jvm.scala.Option.empty())
    return model


def partition_for_training(vectors: DataFrame, min_tasks: int = 1) -> DataFrame:
    """Coalesce materialized or cached vectors to amortize the task overhead of each iteration."""
    row_count = vectors.count()
    if row_count == 0:
        raise NoTrainingDataError(
            "No review with the needed fields is in the training set"
        )
    return vectors.coalesce(max(min_tasks, math.ceil(row_count / _VECTORS_PER_TASK)))


def term_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the model's `weight` for each `term`, plus the intercept in a row with a null term."""
    terms = get_vocabulary(model)
    linear_model = model.stages[-1]
    weights = [
        *linear_model.coefficients.toArray()[: len(terms)],
        linear_model.intercept,
    ]
    return create_small_dataframe(
        spark, "term string, weight double", term=[*terms, None], weight=weights
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a feature pipeline or model so any Spark job can load it. The path must not exist."""
    model.save(path)
    files.create_marker(spark, files.join_path(path, files.SUCCESS_MARKER))


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether `save_model` has finished writing to the path."""
    return files.exists(spark, files.join_path(path, files.SUCCESS_MARKER))


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a pipeline written by `save_model`."""
    if not is_saved(spark, path):
        raise FileNotFoundError(f"No completely saved model at {path}")
    return PipelineModel.load(path)
