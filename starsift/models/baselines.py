"""Baseline predictors that ignore the review text, used to benchmark the text models.

A baseline's prediction is constant per product or per customer, so training and test statistics
are computed in a single aggregation, with no join back to the reviews.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import alias_columns
from starsift.functions.ratings import sentiment_label
from starsift.models.metrics import roc_auc, downsampled_roc_curve
from starsift.models.split import is_training
from starsift.plans.selection import drop_incomplete, filter_rated_text
from starsift.session import create_small_dataframe

# Maps each baseline name to its grouping column.
BASELINE_GROUP_KEYS = {"product": "parent_asin", "reviewer": "user_id"}


def rating_baseline_rmse(reviews: DataFrame) -> DataFrame:
    """Compute the test RMSE of the overall, per-product and per-customer mean rating baselines.

    Null or unseen keys fall back to the overall mean.
    """
    group_keys = {"overall": None, **BASELINE_GROUP_KEYS}
    train_rating = F.when(F.col("training"), F.col("rating"))
    test_rating = F.when(~F.col("training"), F.col("rating"))
    group_stats = _aggregate_groups(
        drop_incomplete(reviews),
        group_keys,
        train_count=F.count(train_rating),
        train_sum=F.sum(train_rating),
        count=F.count(test_rating),
        total=F.sum(test_rating),
        squares=F.sum(test_rating * test_rating),
    )
    moments = [F.col(name) for name in ("count", "total", "squares")]
    group_mean = F.when(
        F.col("key").isNotNull(), F.try_divide("train_sum", "train_count")
    )
    group_sse = F.sum(F.coalesce(_sum_squared_errors(group_mean, *moments), F.lit(0)))
    # All fallback groups share one prediction, so their moments can be pooled.
    pooled_moments = [
        F.sum(F.when(group_mean.isNull(), moment).otherwise(0)) for moment in moments
    ]
    overall_mean = F.try_divide(F.sum("train_sum"), F.sum("train_count"))
    total_sse = group_sse + _sum_squared_errors(overall_mean, *pooled_moments)
    rmse_df = group_stats.groupBy("baseline").agg(
        F.sum("count").alias("test_count"),
        F.sqrt(F.try_divide(total_sse, F.sum("count"))).alias("rmse"),
    )
    return _fill_missing_baselines(rmse_df, group_keys).fillna(0, "test_count")


def sentiment_baseline_auc(reviews: DataFrame) -> DataFrame:
    """Compute the exact test AUC of the per-product and per-customer positive rate baselines."""
    auc_df = roc_auc(_score_groups(reviews, BASELINE_GROUP_KEYS), ["baseline"])
    return (
        _fill_missing_baselines(auc_df, BASELINE_GROUP_KEYS)
        .fillna(0, ["positives", "negatives"])
        .withColumnsRenamed(
            {"positives": "positive_count", "negatives": "negative_count"}
        )
    )


def product_score_roc_curve(reviews: DataFrame, bins: int = 1000) -> DataFrame:
    """Compute the downsampled test ROC curve of the per-product positive rate baseline."""
    return downsampled_roc_curve(
        _score_groups(reviews, {"product": "parent_asin"}), bins
    )


def _sum_squared_errors(
    prediction: Column, count: Column, total: Column, sum_squares: Column
) -> Column:
    """Compute the SSE of a constant prediction from the ratings' count, sum and sum of squares.

    The absolute value guards against a negative result from rounding error on a perfect fit.
    """
    return F.abs(sum_squares - 2 * prediction * total + count * prediction * prediction)


def _score_groups(
    reviews: DataFrame, group_keys: Mapping[str, str | None]
) -> DataFrame:
    """Return each group's test class counts and its smoothed training positive rate as `score`."""
    is_train = F.col("training")
    is_positive = sentiment_label() == 1
    group_stats = _aggregate_groups(
        filter_rated_text(reviews),
        group_keys,
        train_count=F.count_if(is_train),
        train_positives=F.count_if(is_train & is_positive),
        positives=F.count_if(~is_train & is_positive),
        negatives=F.count_if(~is_train & ~is_positive),
    )
    smoothed_rate = (F.col("train_positives") + 1) / (F.col("train_count") + 2)
    return group_stats.filter(F.col("positives") + F.col("negatives") > 0).withColumn(
        "score", F.when(F.col("key").isNull(), 0.5).otherwise(smoothed_rate)
    )


def _aggregate_groups(
    examples: DataFrame, group_keys: Mapping[str, str | None], **aggregates: Column
) -> DataFrame:
    """Aggregate `rating` and `training` by `baseline` and `key`, for all baselines in one scan."""
    key_structs = [
        F.struct(
            F.lit(name).alias("baseline"),
            (F.col(column) if column else F.lit(None).cast("string")).alias("key"),
        )
        for name, column in group_keys.items()
    ]
    return (
        examples.withColumn("training", is_training())
        .select("training", "rating", F.inline(F.array(*key_structs)))
        .groupBy("baseline", "key")
        .agg(*alias_columns(aggregates))
    )


def _fill_missing_baselines(
    results: DataFrame, group_keys: Mapping[str, str | None]
) -> DataFrame:
    """Ensure every baseline has a row, even if it had no input reviews."""
    baselines_df = create_small_dataframe(
        results.sparkSession, "baseline string", baseline=list(group_keys)
    )
    return baselines_df.join(results, "baseline", "left")
