"""Global running totals and ranks that avoid moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from latemile.sources.scratch import as_lookup, materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
    exact_where: Column | None = None,
) -> DataFrame:
    """Add `<col>_before` (sum of preceding rows in the group) and `<col>_total` (group total) for `sum_cols`.

    `order_by` must be unique within a group. A window over the group would run in a single task, so the rows
    are range-partitioned into evenly sized slices. The slices are materialized because range boundaries are
    sampled and would change on recomputation.

    `exact_where` is a predicate on each slice's aggregated row. Rows in slices that fail it skip the second
    shuffle and sort, and all get the sum of the preceding slices.
    """
    sliced = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    return running_totals_by_slice(
        sliced, "_range", order_by, sum_cols, by, exact_where
    ).drop("_range")


def running_totals_by_slice(
    df: DataFrame,
    slice_col: str,
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    by: Sequence[str],
    exact_where: Column | None = None,
) -> DataFrame:
    """Like `with_running_totals`, for rows already assigned to consecutive slices. `df` is scanned twice.

    Running totals are computed within each slice, then offset by the sum of the preceding slices.
    """
    sliced = df.withColumn("_slice", struct(*by, col(slice_col).alias("_index")))
    group_window = Window.partitionBy(*(f"_slice.{name}" for name in by)).orderBy(
        "_slice._index"
    )
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced.groupBy("_slice")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            "_slice",
            *sum_cols,
            *(
                zeroifnull(F.sum(name).over(preceding_slices)).alias(f"{name}_before")
                for name in sum_cols
            ),
            *(F.sum(name).over(all_slices).alias(f"{name}_total") for name in sum_cols),
        )
    )
    preceding_rows = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        f"{name}_before": col(f"{name}_before")
        + zeroifnull(F.sum(name).over(preceding_rows))
        for name in sum_cols
    }
    if exact_where is None:
        return (
            sliced.join(offsets.drop(*sum_cols), "_slice")
            .withColumns(prefix_sums)
            .drop("_slice")
        )
    joined = sliced.join(
        as_lookup(offsets.withColumn("_exact", exact_where).drop(*sum_cols)), "_slice"
    )
    return (
        joined.where("_exact")
        .withColumns(prefix_sums)
        .union(joined.where("NOT _exact"))
        .drop("_slice", "_exact")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. `order_by` must be unique. `df` is scanned twice, first for sampling."""
    running_counts = with_running_totals(
        df.withColumn("_rows", lit(1)), order_by, ["_rows"]
    )
    return running_counts.select(
        *df.columns, (col("_rows_before") + 1).alias(output_col)
    )


def with_descending_rank(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add a descending rank on a non-null column: 1 plus the number of rows with a greater value.

    Only distinct values are ranked, so ties do not skew the ranking step. `df` is scanned twice.
    """
    value_counts = df.groupBy(column).agg(count("*").alias("_rows"))
    running_counts = with_running_totals(value_counts, [desc(column)], ["_rows"])
    ranks = as_lookup(
        running_counts.select(column, (col("_rows_before") + 1).alias(output_col))
    )
    return df.join(ranks, column).select(*df.columns, output_col)


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top `n` rows, numbered from 1. Each task keeps only its local top `n`, avoiding a full sort."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(output_col), "*")
