"""Compute the changes needed to merge incoming data into a stored table.

Each function returns only the rows to write, with a `merge_action`. Rerunning it against the merged table
returns no rows, which makes merges idempotent. Only the stored rows that match an incoming key
are needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from latemile.marts.reviews import REVIEW_SORT_COLUMNS, dedupe_review_ids
from latemile.operators.combine import with_stored_row
from latemile.operators.dedupe import latest_per_key, nulls_last_sort_key
from latemile.schema import ORDERS, REVIEWS, Table

INSERTED = "inserted"
UPDATED = "updated"
REPLACED = "replaced"
UNCHANGED = "unchanged"


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest state of each order in a change log, with its `last_update_id`."""
    states = updates.select(*ORDERS.columns, col("update_id").alias("last_update_id"))
    return latest_per_key(states, ORDERS.key, "last_update_id")


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the orders with a change log applied, without writing to storage."""
    latest_updates = get_latest_updates(updates).drop("last_update_id")
    return orders.join(latest_updates, "order_id", "left_anti").unionByName(
        latest_updates
    )


def get_newer_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each order's latest update, with its `stored` row, if newer than any stored `last_update_id` for it."""
    if "last_update_id" not in stored.columns:
        stored = stored.withColumn("last_update_id", lit(None).cast("bigint"))
    stored_update_id = col("stored.last_update_id")
    joined = with_stored_row(get_latest_updates(updates), stored, ORDERS.key)
    return joined.where(
        stored_update_id.isNull() | (col("last_update_id") > stored_update_id)
    )


def order_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return new and updated orders. No-op updates are included so that older updates arriving later are ignored."""
    return get_newer_updates(stored, updates).select(
        *ORDERS.columns, "last_update_id", _merge_action(ORDERS.columns)
    )


def upsert_changes(table: Table, stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows that are new or differ from the stored rows. Expects one incoming row per key."""
    joined = with_stored_row(incoming, stored, table.key)
    return joined.select(*table.columns, _merge_action(table.columns)).where(
        col("merge_action") != UNCHANGED
    )


def review_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return reviews that are new or sort before their stored row, with that row's order as `displaced_order_id`."""
    joined = with_stored_row(dedupe_review_ids(incoming), stored, REVIEWS.key)
    is_new = isnull("stored")
    return joined.where(
        is_new
        | (
            nulls_last_sort_key(REVIEW_SORT_COLUMNS)
            < nulls_last_sort_key(REVIEW_SORT_COLUMNS, within="stored")
        )
    ).select(
        *REVIEWS.columns,
        when(is_new, INSERTED).otherwise(REPLACED).alias("merge_action"),
        col("stored.order_id").alias("displaced_order_id"),
    )


def _merge_action(columns: Sequence[str]) -> Column:
    is_unchanged = struct(*columns).eqNullSafe(
        struct(*(f"stored.{name}" for name in columns))
    )
    return (
        when(isnull("stored"), INSERTED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
        .alias("merge_action")
    )
