"""Deterministic sampling that is independent of row order and partitioning."""

import math
from collections.abc import Mapping
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    posexplode,
    row_number,
    shiftright,
    when,
    xxhash64,
)

BUCKET_BITS = 16
MAX_ROWS_PER_TASK = 500_000


class SplitResult(NamedTuple):
    """The rows with their assigned split, and the row counts per split and class."""

    frame: DataFrame
    sizes: dict[Any, dict[Any, int]]


def rows_for_fraction(row_count: Column, fraction: Column) -> Column:
    """Return `fraction` of `row_count`, rounded to the nearest integer."""
    return floor(row_count * fraction + 0.5)


def assign_stratified_splits(
    df: DataFrame,
    label: str,
    key: str,
    fractions: Mapping[Any, float],
    seed: int,
    output_col: str,
) -> SplitResult:
    """Assign each split its fraction of every class, rounded to the nearest row. `df` is scanned three times.

    `randomSplit` and `sampleBy` only approximate their fractions and depend on partitioning. Here each class
    is ordered by a seeded hash of the unique `key` and split at exact positions. Row counts per hash bucket
    identify the bucket containing each split boundary, and only those buckets are sorted. Rows are then
    assigned by comparing them with the boundaries, so the full table is never shuffled.
    """
    key_hash = xxhash64(lit(seed), key)
    hashed = df.select(
        label,
        key,
        key_hash.alias("draw"),
        shiftright(key_hash, 64 - BUCKET_BITS).alias("bucket"),
    )
    class_window = Window.partitionBy(label)
    bucket_offset = F.sum("count").over(class_window.orderBy("bucket")) - col("count")
    boundary_buckets = (
        hashed.groupBy(label, "bucket")
        .count()
        .withColumns(
            {"before": bucket_offset, "size": F.sum("count").over(class_window)}
        )
        .select(
            "*",
            posexplode(lit(list(accumulate(fractions.values())))).alias(
                "part", "reach"
            ),
        )
        .withColumn("position", rows_for_fraction(col("size"), col("reach")))
        .where((col("position") - col("before")).between(1, col("count")))
    )
    rank_in_class = col("before") + row_number().over(
        Window.partitionBy(label, "part").orderBy("draw", key)
    )
    # Safe to broadcast and collect: there is at most one boundary per class and split.
    upper_bounds = (
        hashed.join(broadcast(boundary_buckets), [label, "bucket"])
        .withColumn("place", rank_in_class)
        .where(col("place") == col("position"))
        .collect()
    )

    splits = list(fractions)
    sizes = {split: {} for split in splits}
    assigned_counts = {}
    split_exprs = []
    for bound in sorted(upper_bounds, key=lambda row: row["part"]):
        split, stratum = splits[bound["part"]], bound[label]
        if bound["position"] > assigned_counts.get(stratum, 0):
            sizes[split][stratum] = bound["position"] - assigned_counts.get(stratum, 0)
            assigned_counts[stratum] = bound["position"]
            within_bound = (key_hash < bound["draw"]) | (
                (key_hash == bound["draw"]) & (col(key) <= bound[key])
            )
            split_exprs.append(when((col(label) == stratum) & within_bound, split))
    return SplitResult(
        df.withColumn(output_col, coalesce(*split_exprs, lit(splits[-1]))), sizes
    )


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition by the unique `key` and sort within partitions, giving a reproducible layout.

    MLlib seeds its random number generators per partition, so a seeded fit is only reproducible on the same
    layout. The partition count depends only on `row_count`, never on the cluster. It grows with the square
    root at first, to give a small cluster enough parallelism, and then linearly.
    """
    num_partitions = max(
        math.ceil(math.sqrt(row_count) / 20),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
        1,
    )
    return df.repartition(num_partitions, key).sortWithinPartitions(key)
