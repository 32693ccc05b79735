"""Ridge regression of a value on two categorical factors of arbitrary cardinality."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, try_divide, zeroifnull

from latemile.sources.scratch import ScratchTable

CONVERGENCE_TOLERANCE = 1e-6
MAX_STEPS_WITHOUT_PROGRESS = 50


def fit_additive_effects(
    df: DataFrame, value_column: str, many: str, few: str, penalty: float
) -> DataFrame:
    """Fit value = mean + effect of `many` + effect of `few`, with an L2 `penalty` on the effects.

    Returns one row per `factor` (the column name) and `member`, with its `observations` and its `adjusted`
    value (the mean plus its effect). Input columns must not contain nulls.

    Given the effects of `few`, each effect of `many` has a closed form. Substituting it leaves one equation
    per member (level) of `few`, solved with the conjugate gradient method. Unlike an MLlib coefficient vector,
    the effects stay in distributed tables. Only three sums per iteration are collected to the driver.
    """
    cell_totals = df.groupBy(col(many).alias("member"), col(few).alias("level")).agg(
        count("*").alias("n"), F.sum(value_column).alias("sum")
    )
    cell_table = ScratchTable(
        cell_totals.withColumn(
            "penalised", F.sum("n").over(Window.partitionBy("member")) + penalty
        ),
        zeroifnull(try_divide(F.sum("sum"), F.sum("n"))).alias("mean"),
    )
    mean, n = cell_table.measured["mean"], col("n")
    cells = cell_table.frame.withColumn("sum", col("sum") - n * mean)
    levels = _solve_conjugate_gradient(cells, penalty)
    residual_sum = F.sum(col("sum") - n * col("effect"))
    members = (
        cells.join(levels.for_join(), "level")
        .groupBy(lit(many).alias("factor"), "member")
        .agg(
            F.sum(n).alias("observations"),
            (mean + residual_sum / F.max("penalised")).alias("adjusted"),
        )
    )
    return members.union(
        levels.frame.select(lit(few), "level", "observations", mean + col("effect"))
    )


def _solve_conjugate_gradient(cells: DataFrame, penalty: float) -> ScratchTable:
    """Compute each level's `observations` and `effect` with single-pass Chronopoulos-Gear conjugate gradient."""
    equations = (
        cells.withColumn("residual", _residual_after_member_effect(col("sum")))
        .groupBy("level")
        .agg(
            F.sum("n").alias("observations"),
            (F.sum(col("n") - F.pow("n", 2) / col("penalised")) + penalty).alias(
                "diagonal"
            ),
            F.sum("residual").alias("residual"),
        )
    )
    state = ScratchTable(
        equations.withColumns(dict.fromkeys(["effect", "direction", "image"], lit(0.0)))
    )
    updates = {}
    min_residual = math.inf
    stalled_steps = 0
    alpha, previous_rho = 1.0, math.inf
    while stalled_steps < MAX_STEPS_WITHOUT_PROGRESS:
        with state as previous_state:
            state = _update_solver_state(cells, previous_state, updates, penalty)
        rho, curvature, residual = (
            state.measured[name] or 0.0 for name in ("size", "curvature", "residual")
        )
        # Every eigenvalue of the system is at least `penalty`, so the error is bounded by residual / penalty.
        if residual <= CONVERGENCE_TOLERANCE * penalty:
            return state
        if not math.isfinite(residual):
            break
        min_residual, stalled_steps = min(min_residual, residual), (
            0 if residual < min_residual else stalled_steps + 1
        )
        beta = rho / previous_rho
        alpha = rho / (curvature - beta * rho / alpha)
        previous_rho = rho
        direction = col("guess") + beta * col("direction")
        direction_matvec = col("response") + beta * col("image")
        updates = {
            "direction": direction,
            "image": direction_matvec,
            "effect": col("effect") + alpha * direction,
            "residual": col("residual") - alpha * direction_matvec,
        }
    raise RuntimeError(
        f"The effects do not converge: the residual has stalled at {residual}."
    )


def _update_solver_state(
    cells: DataFrame, state: ScratchTable, updates: dict[str, Column], penalty: float
) -> ScratchTable:
    """Apply `updates`, then add the preconditioned residual (`guess`) and its matrix-vector product (`response`)."""
    guess = col("guess")

    def apply_updates(levels: DataFrame) -> DataFrame:
        return (
            levels.withColumns(updates)
            .withColumn("guess", col("residual") / col("diagonal"))
            .drop("response")
        )

    joined = cells.join(apply_updates(state.for_join()), "level").withColumn(
        "response", _residual_after_member_effect(col("n") * guess)
    )
    levels = joined.groupBy(apply_updates(state.frame).columns).agg(
        (F.sum("response") + penalty * guess).alias("response")
    )
    return ScratchTable(
        levels,
        F.sum(guess * col("residual")).alias("size"),
        F.sum(guess * col("response")).alias("curvature"),
        sqrt(F.sum(F.pow("residual", 2))).alias("residual"),
    )


def _residual_after_member_effect(cell_total: Column) -> Column:
    """Return the residual of a cell's total after subtracting its member's fitted effect."""
    return cell_total - col("n") * F.sum(cell_total).over(
        Window.partitionBy("member")
    ) / col("penalised")
