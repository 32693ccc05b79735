"""Generic data profiling: table shape, null counts, and frequent and distinct values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    when,
)

SKETCH_MERGE_TASKS = 256


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with `row_count` and `column_count`."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return `column_name`, `row_count` and `null_count` for every column, in a single pass."""
    null_counts = [count_if(isnull(name)).alias(name) for name in df.columns]
    return (
        df.agg(count("*").alias("_rows"), *null_counts)
        .unpivot("_rows", df.columns, "column_name", "null_count")
        .select("column_name", col("_rows").alias("row_count"), "null_count")
    )


def value_counts(df: DataFrame, column: str, keep_nulls: bool = False) -> DataFrame:
    """Return each distinct value with its `count`, most frequent first."""
    filtered = df if keep_nulls else df.where(isnotnull(column))
    return (
        filtered.groupBy(column).count().orderBy(desc("count"), asc_nulls_last(column))
    )


def class_shares(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the `count` and `share` of each class within its group, for a low-cardinality column."""
    counts = df.where(isnotnull(column)).groupBy(*by, column).count()
    return counts.withColumn(
        "share", col("count") / F.sum("count").over(Window.partitionBy(*by))
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value` rows, so one aggregation can profile many columns."""
    cast_df = df.select(*keep, *(col(name).cast(value_type) for name in columns))
    return cast_df.unpivot(list(keep), list(columns), "column_name", "value")


def distinct_profile(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact `row_count`, `null_count` and `distinct_count` of `value` per group."""
    return (
        df.groupBy(*by, "value")
        .count()
        .groupBy(*by)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("value"), col("count")).otherwise(0)).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )


def frequent_values(df: DataFrame, by: Sequence[str], min_share: float) -> DataFrame:
    """Return each `value` making up at least `min_share` of its group's `value_count`, with its `approx_count`.

    Values below half the threshold are never returned, and the count error is under a quarter of the
    threshold. Only fixed-size frequent-item sketches are shuffled, regardless of cardinality. They are
    merged in two stages, so no single task has to read a sketch from every partition.
    """
    top_k = round(2 / min_share)
    capacity = round(16 / min_share)
    sketches = (
        df.where(isnotnull("value"))
        .withColumn("_merger", spark_partition_id() % SKETCH_MERGE_TASKS)
        .groupBy(*by, "_merger")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {capacity})").alias("sketch"),
        )
    )
    estimates = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {top_k})"
    )
    return (
        sketches.groupBy(*by)
        .agg(F.sum("rows").alias("value_count"), estimates.alias("estimates"))
        .select(*by, inline("estimates").alias("value", "approx_count"), "value_count")
        .where(col("approx_count") >= col("value_count") * (0.75 * min_share))
    )
