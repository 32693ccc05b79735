"""Skew-aware join of rows to their per-group aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from latemile.sources.scratch import ScratchTable

MAX_HOT_GROUPS = 50_000


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, key: str, size_column: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join `df` to `groups`, which has one narrow row per `key` with its row count in `size_column`.

    If `groups` is too large to broadcast, only hot keys (over 1 / MAX_HOT_GROUPS of all rows) are broadcast, as
    there are at most MAX_HOT_GROUPS of them. Only the remaining rows are shuffled. `df` may be scanned twice.
    """
    table = ScratchTable(groups, F.sum(size_column).alias("members"))
    if table.is_small():
        return df.join(broadcast(table.frame), key, how)
    hot_groups = broadcast(
        table.frame.where(
            col(size_column) > (table.measured["members"] or 0) / MAX_HOT_GROUPS
        )
    )
    return df.join(hot_groups, key).unionByName(
        df.join(hot_groups, key, "left_anti").join(table.frame, key, how)
    )
