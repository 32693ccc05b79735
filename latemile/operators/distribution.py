"""Distribution statistics for numeric columns: exact and approximate percentiles, histograms and correlations."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    covar_pop,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    sort_array,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from latemile.operators.combine import literal_frame
from latemile.operators.ordering import with_running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SKETCH_ACCURACY = 4_000


def describe(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    percentiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact `value_count`, `mean`, sample `stddev`, `min`, interpolated percentiles and `max` per group.

    Nulls are ignored. Spark's built-in exact percentile collects a group's distinct values in one buffer. Here
    they stay distributed: a running count finds the ranges containing the target ranks, and only those are sorted.
    """
    value, frequency = col("value"), col("rows")
    counts = (
        df.where(isnotnull(column))
        .groupBy(*by, col(column).cast("double").alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    offsets = [
        (col("rows_total") - 1) * fraction - col("rows_before")
        for fraction in percentiles.values()
    ]
    contains_target_rank = reduce(
        or_, (offset.between(-1, frequency) for offset in offsets), lit(False)
    )
    weighted = counts.withColumn("mass", frequency * value)
    cumulative = with_running_totals(
        weighted, ["value"], ["rows", "mass"], by, exact_where=contains_target_rank
    )
    count = F.sum(frequency)
    mean = col("mass_total") / col("rows_total")

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(when(col("rows_before") <= rank, value))

    def interpolate_percentile(fraction: float) -> Column:
        rank = (col("rows_total") - 1) * fraction
        lower = get_value_at_rank(rank)
        upper = get_value_at_rank(ceil(rank))
        return lower + (upper - lower) * (F.max(rank) % 1)

    return cumulative.groupBy(*by).agg(
        zeroifnull(count).alias("value_count"),
        F.max(mean).alias("mean"),
        sqrt(try_divide(F.sum(frequency * F.pow(value - mean, 2)), count - 1)).alias(
            "stddev"
        ),
        F.min(value).alias("min"),
        *(
            interpolate_percentile(fraction).alias(name)
            for name, fraction in percentiles.items()
        ),
        F.max(value).alias("max"),
    )


def median(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact `median` and `value_count` of the non-null values per group."""
    return describe(df, column, by, {"median": 0.5}).select(
        *by, "value_count", "median"
    )


def quantile_bin_edges(
    df: DataFrame, column: str, num_bins: int, by: Sequence[str]
) -> DataFrame:
    """Return the sorted `edges` per group: the minimum value of each non-empty quantile bin.

    A value's bin is `num_bins` times the exact fraction of non-null values strictly below it, rounded down.
    """
    counts = (
        df.where(isnotnull(column)).groupBy(*by, column).agg(F.count("*").alias("rows"))
    )
    cumulative = with_running_totals(counts, [column], ["rows"], by)
    edges = cumulative.groupBy(
        *by, expr(f"{num_bins:d} * rows_before div rows_total")
    ).agg(F.min(column).alias("edge"))
    return edges.groupBy(*by).agg(sort_array(collect_list("edge")).alias("edges"))


def approx_percentiles(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    percentiles: Mapping[str, float] = QUARTILES,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute exact `value_count`, `min` and `max`, and percentiles with relative rank error at most 1 / `accuracy`.

    Runs in a single pass and shuffles only fixed-size sketches.
    """
    stats = df.groupBy(*by).agg(
        F.count(column).alias("value_count"),
        F.min(column).alias("min"),
        percentile_approx(column, list(percentiles.values()), accuracy).alias("found"),
        F.max(column).alias("max"),
    )
    percentile_columns = [
        get("found", index).alias(name) for index, name in enumerate(percentiles)
    ]
    return stats.select(*by, "value_count", "min", *percentile_columns, "max")


def histogram(df: DataFrame, column: str, max_bins: int) -> DataFrame:
    """Return `bin_start`, `bin_end` and `count` for the non-empty bins of an integer column.

    Bins have equal width and start at multiples of that width, so zero is always an edge. The width is
    computed from one count per distinct value, which suits columns with a limited range, such as days.
    """
    if max_bins < 2:
        raise ValueError("A histogram with an edge at zero needs at least two bins.")
    counts = df.where(isnotnull(column)).groupBy(column).count()
    global_window = Window.partitionBy()
    value_range = F.max(column).over(global_window) - F.min(column).over(global_window)
    bin_width = greatest(ceil(value_range / (max_bins - 1)).cast("int"), lit(1))
    bin_start = col(column) - pmod(column, "width")
    return (
        counts.withColumn("width", bin_width)
        .groupBy(
            bin_start.alias("bin_start"), (bin_start + col("width")).alias("bin_end")
        )
        .agg(F.sum("count").alias("count"))
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson `correlation` and `pair_count` of each column pair, over rows where both are non-null.

    The correlation is null if either column is constant there. Single pass; each task shuffles one row per pair.
    """
    column_pairs = list(combinations(columns, 2))
    pair_structs = ", ".join(
        f"struct(`{first}` AS a, `{second}` AS b)" for first, second in column_pairs
    )
    values = df.select([col(name).cast("double") for name in columns])
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # `corr` fails on a constant column when ANSI mode is on.
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    pair_stats = (
        values.selectExpr(f"posexplode(array({pair_structs})) AS (pair, both)")
        .select("pair", "both.a", "both.b")
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("pair_count"),
            when(has_variance, pearson).alias("correlation"),
        )
    )
    pairs = literal_frame(
        df.sparkSession,
        [(index, *pair) for index, pair in enumerate(column_pairs)],
        "pair int, column_a string, column_b string",
    )
    return pairs.join(pair_stats, "pair", "left").fillna({"pair_count": 0}).drop("pair")
