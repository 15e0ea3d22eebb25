"""Item effects in the L2-regularised two-way model `value = mean + item effect + rater effect`.

Let `W` be the observation counts per item and rater, and `I` and `R` the diagonal matrices of
each item's and rater's count plus the penalty. Eliminating the rater effects gives

    (I - W R^-1 W') effects = item residuals - W R^-1 rater residuals.

The conjugate gradient method solves this in about a dozen iterations. Alternating updates would
need thousands when one item and one rater share many observations. All vectors are DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import (
    explode_salts,
    join_lookup,
    assign_salt,
    salt_count,
    with_group_totals,
)
from starsift.session import cached, get_shuffle_partitions, clone_session
from starsift.sources.parquet import reopen
from starsift.sources.scratch import ScratchTables, materialize

_MIN_CELLS_PER_TASK = 25_000


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not converge within its iteration limit."""


def fit_item_effects(
    observations: DataFrame,
    penalty: float,
    tolerance: float = 1e-9,
    max_iterations: int = 500,
) -> DataFrame:
    """Return the observation `count`, raw `mean` and rater-`adjusted` mean for each `item`.

    `observations` must have non-null `item`, `rater` and `value` columns. The effects minimise the
    sum of squared errors plus `penalty` times the sum of squared effects. `adjusted` is the overall
    mean plus the item's effect, and is within `tolerance` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive, or the effects are not unique")
    cells = materialize(
        observations.groupBy("item", "rater").agg(
            F.count("*").alias("count"), F.sum("value").alias("total")
        ),
        "cells",
    )
    overall_mean = cells.agg(F.sum("total") / F.sum("count")).first()[0] or 0.0
    residual = F.col("total") - overall_mean * F.col("count")
    cells = materialize(
        with_group_totals(
            cells.withColumn("residual", residual),
            ["rater"],
            "rater_cells",
            rater_weight=F.sum("count") + float(penalty),
            rater_residual=F.sum("residual"),
        ),
        "rater-cells",
    )
    items = materialize(_build_item_equations(cells, penalty), "items")
    solver_session = clone_session(cells.sparkSession, _fixed_plan_settings(cells))
    edges = reopen(
        materialize(_build_salted_edges(cells, items), "links"), solver_session
    )
    with cached(_partition_and_sort_edges(edges, "item")) as by_item, cached(
        _partition_and_sort_edges(edges, "rater")
    ) as by_rater:
        solution = _solve_conjugate_gradient(
            reopen(items, solver_session), by_item, by_rater, tolerance, max_iterations
        )
    effects = reopen(solution, observations.sparkSession)
    adjusted = F.col("effect") + overall_mean
    return effects.select("item", "count", "mean", adjusted.alias("adjusted"))


def _build_item_equations(cells: DataFrame, penalty: float) -> DataFrame:
    """Build one row of the linear system per item, with all effects initialised to zero."""
    count = F.col("count")
    share = F.col("count") / F.col("rater_weight")
    is_single_item_rater = F.col("rater_cells") == 1
    return cells.groupBy("item").agg(
        F.sum(count).alias("count"),
        (F.sum("total") / F.sum(count)).alias("mean"),
        F.count_if(~is_single_item_rater).alias("item_cells"),
        salt_count(cells.sparkSession, F.count_if(~is_single_item_rater)).alias(
            "item_salts"
        ),
        F.sum(F.col("residual") - share * F.col("rater_residual")).alias("residual"),
        (penalty + F.sum(count * (1 - share))).alias("diagonal"),
        # Single-item raters affect only the diagonal, so they are excluded from the iterations.
        (
            penalty
            + F.sum(count * (1 - F.when(is_single_item_rater, share).otherwise(0)))
        ).alias("weight"),
        # The row's diagonal dominance margin. The maximum of |residual| / margin
        # bounds the error of every effect.
        (penalty * (1 + F.sum(share))).alias("margin"),
    )


def _build_salted_edges(cells: DataFrame, items: DataFrame) -> DataFrame:
    """Return the item-rater edges of multi-item raters, salted for joins on either key."""
    edges = cells.filter(F.col("rater_cells") > 1).select(
        "item", "rater", "count", "rater_cells", "rater_weight"
    )
    rater_salts = salt_count(cells.sparkSession, "rater_cells")
    item_sizes = items.select("item", "item_cells", "item_salts")
    return join_lookup(edges, item_sizes, ["item"], "item_cells").select(
        "item",
        "rater",
        "count",
        (F.col("count") / F.col("rater_weight")).alias("share"),
        assign_salt("item_salts", "rater").alias("item_salt"),
        assign_salt(rater_salts, "item").alias("rater_salt"),
        rater_salts.alias("rater_salts"),
    )


def _fixed_plan_settings(cells: DataFrame) -> dict[str, str]:
    """Return settings that disable AQE and fix the number of shuffle partitions.

    Every iteration has the same plan and data size, so there is nothing to adapt to.
    """
    num_partitions = min(
        get_shuffle_partitions(cells.sparkSession),
        2 + cells.count() // _MIN_CELLS_PER_TASK,
    )
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


def _partition_and_sort_edges(edges: DataFrame, join_key: str) -> DataFrame:
    """Partition and sort edges by the salted join key so that iterations shuffle only vectors."""
    keys = [join_key, f"{join_key}_salt"]
    return edges.repartition(
        get_shuffle_partitions(edges.sparkSession), *keys
    ).sortWithinPartitions(*keys)


def _multiply_matrix_vector(
    state: DataFrame, by_item: DataFrame, by_rater: DataFrame
) -> DataFrame:
    """Add `step_image`, the product of the system matrix and the `step` vector."""
    steps = state.select("item", explode_salts("item_salts").alias("item_salt"), "step")
    raters = (
        by_item.join(steps.hint("merge"), ["item", "item_salt"])
        .groupBy("rater", "rater_salts")
        .agg(F.sum(F.col("share") * F.col("step")).alias("response"))
        .select("rater", explode_salts("rater_salts").alias("rater_salt"), "response")
    )
    rater_contributions = (
        by_rater.join(raters.hint("merge"), ["rater", "rater_salt"])
        .groupBy("item")
        .agg(F.sum(F.col("count") * F.col("response")).alias("through_raters"))
    )
    step_image = F.col("weight") * F.col("step") - F.coalesce(
        "through_raters", F.lit(0.0)
    )
    joined = state.join(rater_contributions.hint("merge"), "item", "left")
    return joined.withColumn("step_image", step_image).drop("through_raters")


def _solve_conjugate_gradient(
    items: DataFrame,
    by_item: DataFrame,
    by_rater: DataFrame,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve the system with the Jacobi-preconditioned conjugate gradient method.

    Uses Chronopoulos and Gear's single-reduction variant. Each iteration materializes the vectors
    as one table, which truncates the lineage and replaces the previous table. A `<name>_image`
    column is the product of the system matrix and the `<name>` vector.
    """
    residual, step = F.col("residual"), F.col("step")
    state = items.withColumns(
        dict.fromkeys(["effect", "direction", "direction_image"], F.lit(0.0))
    )
    previous_gamma = alpha = float("inf")
    checkpoints = ScratchTables(items.sparkSession, "effects")
    for _ in range(max_iterations):
        state = state.withColumn("step", residual / F.col("diagonal"))
        state = checkpoints.advance(_multiply_matrix_vector(state, by_item, by_rater))
        gamma, delta, error_bound = state.agg(
            F.sum(residual * step),
            F.sum(F.col("step_image") * step),
            F.max(F.abs(residual) / F.col("margin")),
        ).first()
        if error_bound is None or error_bound <= tolerance:
            return state
        beta = gamma / previous_gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        previous_gamma = gamma
        direction = step + beta * F.col("direction")
        direction_image = F.col("step_image") + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_image,
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * direction_image,
            }
        )
    raise ConvergenceError(
        f"The effects did not settle within {max_iterations} iterations"
    )
