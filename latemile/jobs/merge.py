"""Incrementally merge new data into working copies of the orders, items and reviews tables.

The first merge copies the table from `source` to `target`. Later merges write only changed rows,
and each row's `merge_action` records the last action applied to it. If `target` is the folder that
`source` reads, all other jobs see the merged table.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from latemile.ingest.merges import (
    UNCHANGED,
    order_changes,
    review_changes,
    upsert_changes,
)
from latemile.ingest.verdicts import (
    QUARANTINE,
    classify_with_key_checks,
    split_outputs,
    record_key,
    route_records,
    classify_records,
)
from latemile.marts.reviews import dedupe_review_ids
from latemile.schema import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, REVIEWS, SELLERS, Table
from latemile.sources.scratch import materialize, scratch_scope
from latemile.sources.stored_tables import StoredTable
from latemile.sources.warehouse import TableStore, Warehouse

logger = logging.getLogger(__name__)

# Item validation depends on the records of these tables.
ITEM_DEPENDENCY_TABLES = (CUSTOMERS, SELLERS, PRODUCTS, ORDERS, ITEMS)


def merge_orders(
    updates: DataFrame, source: TableStore, target: Warehouse
) -> StoredTable:
    """Update each order to its latest state in a change log, even if batches arrive out of order."""
    orders = source.read(ORDERS.name).withColumn(
        "last_update_id", lit(None).cast("bigint")
    )
    return _merge_into_working_copy(ORDERS, orders, updates, order_changes, target)


@scratch_scope()
def merge_items(
    records: DataFrame, source: TableStore, target: Warehouse
) -> StoredTable:
    """Upsert a batch's valid item records and quarantine the rest."""
    relevant = records.where(
        col("table_name").isin([table.name for table in ITEM_DEPENDENCY_TABLES])
    )
    incoming = _quarantine_and_get_valid_rows(
        ITEMS,
        classify_with_key_checks(relevant, source, ITEM_DEPENDENCY_TABLES),
        target,
    )
    return _merge_into_working_copy(
        ITEMS, source.read(ITEMS.name), incoming, partial(upsert_changes, ITEMS), target
    )


@scratch_scope()
def merge_reviews(
    records: DataFrame, source: TableStore, target: Warehouse
) -> StoredTable:
    """Merge a batch's review records, keeping the earliest row per id. A review may arrive before its order."""
    incoming = _quarantine_and_get_valid_rows(
        REVIEWS, classify_records(records), target
    )
    return _merge_into_working_copy(
        REVIEWS,
        dedupe_review_ids(source.read(REVIEWS.name)),
        incoming,
        review_changes,
        target,
    )


def _quarantine_and_get_valid_rows(
    table: Table, classified: DataFrame, target: Warehouse
) -> DataFrame:
    """Return a table's valid, typed rows and merge its other records into `<table>_quarantine` without duplicates."""
    routed = materialize(
        route_records(classified.where(col("table_name") == table.name))
    )
    outputs = split_outputs(routed, [table])
    rejected = outputs[QUARANTINE].withColumn("record_key", record_key())
    quarantined_count = target.table(f"{table.name}_{QUARANTINE}").merge(
        rejected, ["record_key"]
    )
    logger.info("Quarantined %d records meant for %s", quarantined_count, table.name)
    return outputs[table.name]


def _merge_into_working_copy(
    table: Table,
    initial: DataFrame,
    incoming: DataFrame,
    find_changes: Callable[[DataFrame, DataFrame], DataFrame],
    target: Warehouse,
) -> StoredTable:
    """Merge `incoming` into a table's working copy, creating it from `initial` if it does not exist."""
    target_table = target.table(table.name, indexed=True)
    if not target_table.exists():
        target_table.replace(
            initial.withColumn("merge_action", lit(UNCHANGED)), key=table.key
        )
    changes = find_changes(
        target_table.read(among=incoming.select(*table.key).distinct()), incoming
    )
    merged_count = target_table.merge(
        changes.select(*initial.columns, "merge_action"), table.key
    )
    logger.info("Merged %d rows into %s", merged_count, table.name)
    return target_table
