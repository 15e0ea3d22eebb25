"""Model evaluation metrics, implemented as DataFrame aggregations that support grouping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import sums
from starsift.operators.running_totals import with_preceding_totals
from starsift.operators.totals import attach_total
from starsift.sources.scratch import materialize


def rmse(label_col: str = "rating", prediction_col: str = "prediction") -> Column:
    """Return an aggregate expression for the root mean squared error."""
    error = F.col(prediction_col) - F.col(label_col)
    return F.sqrt(F.avg(error * error))


def calibration_curve(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the mean predicted `probability` and observed positive rate per probability bin."""
    bin_start = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)) / bins
    return predictions.groupBy(bin_start.alias("band_start")).agg(
        F.count("*").alias("review_count"),
        F.avg("probability").alias("avg_probability"),
        F.avg("label").alias("positive_share"),
    )


def with_roc_columns(
    predictions: DataFrame, score_col: str = "probability", label_col: str = "label"
) -> DataFrame:
    """Add the columns required by the ROC metrics: `score`, `positives` and `negatives`."""
    return predictions.withColumns(
        {
            "score": F.col(score_col),
            "positives": F.col(label_col),
            "negatives": 1 - F.col(label_col),
        }
    )


def roc_auc(
    counts_df: DataFrame, keys: Sequence[str] = (), *aggregates: Column
) -> DataFrame:
    """Compute total `positives` and `negatives`, exact `auc` and any extra aggregates per group.

    Each input row holds the counts of `positives` and `negatives` for a `score`. AUC is the
    fraction of correctly ranked positive-negative pairs, with ties counted as half. It is null if
    there are no such pairs.
    """
    score_counts = counts_df.groupBy(*keys, "score").agg(
        *sums("positives", "negatives")
    )
    ranked_df = with_preceding_totals(
        score_counts, keys, ["score"], {"negatives_below": "negatives"}
    )
    concordant_pairs = F.col("positives") * (
        F.col("negatives_below") + F.col("negatives") / 2
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return ranked_df.groupBy(*keys).agg(
        *sums("positives", "negatives"),
        *aggregates,
        F.try_divide(F.sum(concordant_pairs), total_pairs).alias("auc"),
    )


def downsampled_roc_curve(counts_df: DataFrame, bins: int = 1000) -> DataFrame:
    """Return at most `2 * bins` exact ROC curve points, or no rows if either class is missing.

    The curve is split into equal-length segments, keeping the first and last point of each. This
    changes the AUC by at most `1 / (2 * bins)`.
    """
    score_counts = materialize(
        counts_df.groupBy("score").agg(*sums("positives", "negatives")), "score-levels"
    )
    ranked_df = with_preceding_totals(
        score_counts.withColumn("descending", -F.col("score")),
        keys=[],
        order=["descending"],
        totals={"positives_above": "positives", "negatives_above": "negatives"},
    )
    class_totals = score_counts.agg(
        F.sum("positives").alias("all_positives"),
        F.sum("negatives").alias("all_negatives"),
    )
    tpr, fpr = (
        F.try_divide(F.col(f"{count_col}_above") + F.col(count_col), f"all_{count_col}")
        for count_col in ("positives", "negatives")
    )
    point = F.struct(
        F.col("score").alias("threshold"),
        tpr.alias("true_positive_rate"),
        fpr.alias("false_positive_rate"),
    )
    return (
        attach_total(ranked_df, class_totals)
        .select(F.ceil((tpr + fpr) / 2 * bins).alias("stretch"), point.alias("point"))
        .filter(F.col("stretch").isNotNull())
        .groupBy("stretch")
        .agg(F.array_distinct(F.array(F.max("point"), F.min("point"))).alias("ends"))
        .select(F.inline("ends"))
    )
