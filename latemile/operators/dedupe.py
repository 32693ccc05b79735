"""Deterministic deduplication: keep one complete row per key, based on values rather than input order.

Both operators use aggregates instead of windows. Partial aggregation reduces each key to one row per task before
the shuffle, so a heavily skewed key costs no more than any other. They also work on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct


def nulls_last_sort_key(columns: Sequence[str], within: str | None = None) -> Column:
    """Build a struct that sorts by `columns` ascending, nulls last. Read them from the struct `within` if given."""
    fields = []
    for name in columns:
        value = col(f"{within}.{name}" if within else name)
        fields += [isnull(value).alias(f"_no_{name}"), value]
    return struct(*fields)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, nulls last. The remaining columns break ties, in order.

    `aggregates` are additional columns computed over all rows of each key.
    """
    columns = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in key
    ]
    return _deduplicate_by_key(df, key, F.min(nulls_last_sort_key(columns)), aggregates)


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_column: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the highest `version_column` value for each key."""
    columns = [
        name for name in dict.fromkeys([version_column, *df.columns]) if name not in key
    ]
    return _deduplicate_by_key(df, key, F.max(struct(*columns)), aggregates)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    row_selector: Column,
    aggregates: dict[str, Column],
) -> DataFrame:
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    deduplicated = df.groupBy(*key).agg(row_selector.alias("_row"), *agg_exprs)
    return deduplicated.select(
        *(name if name in key else f"_row.{name}" for name in df.columns), *aggregates
    )
