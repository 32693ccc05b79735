"""Geometric median of 2D points per group, for groups of any size."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    atan2,
    avg,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from latemile.operators.combine import union_all
from latemile.sources.scratch import ScratchTable, as_lookup

INITIAL_SECTORS = 32
MIN_RADIUS = 1e-9
MAX_SOLVER_STEPS = 20_000


def geometric_medians(
    points: DataFrame, initial_centres: DataFrame, key: str, tolerance: float
) -> DataFrame:
    """Return each key's `point_count`, geometric median (`x`, `y`) and mean distance to its points (`mean_offset`).

    The mean distance is guaranteed to be within a relative `tolerance` of the optimum. `points` and
    `initial_centres` both have the columns `key`, `x` and `y`.

    Each pass aggregates the points into the cells of a log-polar grid around the key's current estimate. This is
    a regular aggregation whose output size depends on the grid, not the point count. Replacing a cell's points
    with their centroid cannot increase their mean distance to any location, so the median of the cells gives
    both a better estimate and a lower bound. A key converges once its exact mean distance is close enough to
    that bound. The remaining keys continue at twice the grid resolution, which halves the worst-case gap.
    Raises RuntimeError, rather than return an unverified result, if a pass on the finest grid does not reduce the gap.
    """
    converged = col("mean_offset") <= col("best.lower_bound") * (1 + tolerance)
    solve = _cell_solver(tolerance / 10)
    centres = as_lookup(initial_centres.select(key, "x", "y"))
    # At this resolution the optimality gap is within tolerance for any set of points.
    max_sectors = math.ceil(4 * math.pi / tolerance)
    results, previous_gap = [], math.inf
    gap = F.sum(when(~converged, col("mean_offset") - col("best.lower_bound")))
    while True:
        num_sectors = min(INITIAL_SECTORS << len(results), max_sectors)
        cells = _aggregate_polar_cells(points, centres, key, num_sectors)
        solved = cells.withColumn(
            "best", solve("cells.dx", "cells.dy", "cells.points")
        ).drop("cells")
        state = ScratchTable(
            solved, count_if(~converged).alias("unsettled"), gap.alias("gap")
        )
        results.append(
            state.frame.where(converged).select(
                key, "point_count", "x", "y", "mean_offset"
            )
        )
        if not state.measured["unsettled"]:
            return union_all(results)
        if num_sectors == max_sectors:
            if not state.measured["gap"] < previous_gap * (1 - tolerance):
                raise RuntimeError(
                    f"{state.measured['unsettled']} medians have stalled short of the tolerance."
                )
            previous_gap = state.measured["gap"]
        updated_coords = [
            (col(axis) + col(f"best.d{axis}")).alias(axis) for axis in "xy"
        ]
        centres = state.for_join().where(~converged).select(key, *updated_coords)


def _aggregate_polar_cells(
    points: DataFrame, centres: DataFrame, key: str, num_sectors: int
) -> DataFrame:
    """Return each key's centre, the exact mean distance to it, and the non-empty grid cells relative to it."""
    sector_angle = 2 * math.pi / num_sectors
    offsets = (
        points.select(key, col("x").alias("point_x"), col("y").alias("point_y"))
        .join(centres, key)
        .withColumns({f"d{axis}": col(f"point_{axis}") - col(axis) for axis in "xy"})
        .withColumn("offset", sqrt(F.pow("dx", 2) + F.pow("dy", 2)))
    )
    sector = floor(atan2("dy", "dx") / sector_angle).alias("sector")
    ring = floor(log(greatest("offset", lit(MIN_RADIUS))) / sector_angle).alias("ring")
    cells = offsets.groupBy(key, "x", "y", sector, ring).agg(
        count("*").alias("points"),
        F.sum("offset").alias("offset"),
        avg("dx").alias("dx"),
        avg("dy").alias("dy"),
    )
    return cells.groupBy(key, "x", "y").agg(
        F.sum("points").alias("point_count"),
        (F.sum("offset") / F.sum("points")).alias("mean_offset"),
        collect_list(struct("dx", "dy", "points")).alias("cells"),
    )


def _cell_solver(tolerance: float) -> Callable[..., Column]:
    """Build a vectorised UDF that runs Weiszfeld's algorithm on each key's weighted cells to within `tolerance`.

    The UDF is a closure so that it is serialized with the task and executors do not need this package installed.
    """

    @arrow_udf("dx double, dy double, lower_bound double")
    def solve(dx: pa.Array, dy: pa.Array, point_counts: pa.Array) -> pa.Array:
        sizes = dx.value_lengths().to_numpy()
        centroids = dx.flatten().to_numpy() + 1j * dy.flatten().to_numpy()

        def sum_by_key(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, np.cumsum(sizes) - sizes)

        weights = point_counts.flatten().to_numpy().astype(float)
        weights /= sum_by_key(weights).repeat(sizes)
        estimate = np.zeros(len(sizes), complex)
        lower_bound = np.zeros(len(sizes))
        active = np.arange(len(sizes))
        for _ in range(MAX_SOLVER_STEPS):
            displacement = centroids - estimate[active].repeat(sizes)
            distance = np.abs(displacement)
            cost = sum_by_key(weights * distance)
            # Smooth the distance so the estimate can converge to a centroid or move away from one.
            inv_dist_weights = weights / np.hypot(
                distance, (cost * tolerance + 1e-300).repeat(sizes)
            )
            neg_gradient = sum_by_key(inv_dist_weights * displacement)
            # Weak duality: the per-cell gradients, shifted to sum to zero, give a lower bound on the optimal cost.
            correction = (neg_gradient.conj() * sum_by_key(weights * displacement)).real
            lower_bound[active] = (
                sum_by_key(inv_dist_weights * distance**2) - correction
            ) / (1 + np.abs(neg_gradient))
            unconverged = cost > lower_bound[active] * (1 + tolerance)
            if not unconverged.any():
                break
            estimate[active[unconverged]] += (
                neg_gradient / sum_by_key(inv_dist_weights)
            )[unconverged]
            mask = unconverged.repeat(sizes)
            centroids, weights, sizes, active = (
                centroids[mask],
                weights[mask],
                sizes[unconverged],
                active[unconverged],
            )
        return pa.StructArray.from_arrays(
            [estimate.real, estimate.imag, lower_bound], ["dx", "dy", "lower_bound"]
        )

    return solve
