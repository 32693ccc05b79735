"""Write Parquet and collect write metrics in a single pass."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count


def write_parquet(
    df: DataFrame,
    path: str,
    *metrics: Column,
    columns: Sequence[str] = ("*",),
    partition_by: Sequence[str] = (),
) -> dict[str, Any]:
    """Write `columns` to a new directory. Return the row count (`rows`) and any named aggregates in `metrics`.

    Metrics are observed in the write tasks, where Spark counts a retried task only once.
    """
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"), *metrics)
    observed_df.select(*columns).write.partitionBy(*partition_by).parquet(path)
    return observation.get
