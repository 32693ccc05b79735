"""Merge a batch into all nine tables atomically, so that child rows are never visible before their parents."""

import logging
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from latemile.ingest.merges import INSERTED, review_changes, upsert_changes
from latemile.ingest.repairs import repair_product_categories
from latemile.ingest.verdicts import (
    QUARANTINE,
    QUARANTINE_COLUMNS,
    classify_with_key_checks,
    split_outputs,
    record_key,
    route_records,
)
from latemile.marts.reviews import dedupe_review_ids
from latemile.operators.combine import literal_frame
from latemile.schema import (
    CATEGORY_TRANSLATION,
    GEOLOCATION,
    PRODUCTS,
    REVIEWS,
    SOURCE_TABLES,
    Table,
)
from latemile.session import run_concurrently
from latemile.sources.commits import MultiTableTransaction
from latemile.sources.scratch import ScratchTable, materialize, scratch_scope
from latemile.sources.warehouse import TableStore, Warehouse

logger = logging.getLogger(__name__)

QUARANTINE_TABLE = "delivery_quarantine"
# Geolocation rows have no primary key, so their source records are tracked to keep merges idempotent.
MERGED_POINTS_TABLE = "delivery_merged_points"
REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rejected bigint, inserted bigint, updated bigint, unchanged bigint, "
    "rows_after bigint, null_values bigint"
)


@scratch_scope()
def merge_delivery(
    records: DataFrame, source: TableStore, target: Warehouse
) -> DataFrame:
    """Validate a batch against the working copies in `target`, merge it into them, and return a per-table report.

    Missing working copies are initialized from `source`, with product categories repaired and reviews deduplicated.
    Only changed rows are written. A single commit marker publishes them together with the rejected records, which
    accumulate across batches in `delivery_quarantine`. The merge is idempotent.
    """
    _init_working_copies(source, target)
    classified_records = classify_with_key_checks(records, target).withColumn(
        "record_key", record_key()
    )
    staged = ScratchTable(
        route_records(classified_records), partition_by=["output"]
    ).frame
    transaction = MultiTableTransaction(target.spark, target.folder)

    def register_new_records(
        table_name: str, output: str, columns: tuple[str, ...] = ()
    ) -> DataFrame:
        """Insert the records routed to `output` that are not yet in the given tracking table, and return them."""
        df = staged.where(col("output") == output)
        tracking_table = target.table(table_name, indexed=True)
        if tracking_table.exists():
            df = materialize(
                df.join(
                    tracking_table.read(among=df.select("record_key")),
                    "record_key",
                    "left_anti",
                )
            )
        tracking_table.merge(
            df.select(*columns, "record_key"), ["record_key"], joint=transaction
        )
        return df

    def merge_table(table: Table) -> dict[str, int]:
        target_table = target.table(table.name, indexed=True)
        if table is GEOLOCATION:
            new_points = split_outputs(
                register_new_records(MERGED_POINTS_TABLE, table.name), [table]
            )[table.name]
            changes = new_points.withColumn("merge_action", lit(INSERTED))
        else:
            incoming = split_outputs(staged, [table])[table.name]
            existing = target_table.read(among=incoming.select(*table.key))
            changes = (
                review_changes(existing, incoming)
                if table is REVIEWS
                else upsert_changes(table, existing, incoming)
            )
        staged_changes = ScratchTable(
            changes, count_if(col("merge_action") == INSERTED).alias("inserted")
        )
        if staged_changes.measured["rows"]:
            target_table.merge(
                staged_changes.frame.select(table.columns), table.key, joint=transaction
            )
        return staged_changes.measured

    register_new_records(QUARANTINE_TABLE, QUARANTINE, QUARANTINE_COLUMNS)
    merge_metrics = dict(
        zip(SOURCE_TABLES, run_concurrently(target.spark, merge_table, SOURCE_TABLES))
    )
    transaction.publish()
    logger.info("Merged the delivery into %s", target.folder)
    return _build_report(staged, merge_metrics, target)


def _init_working_copies(source: TableStore, target: Warehouse) -> None:
    transaction = MultiTableTransaction(target.spark, target.folder)

    def copy_table(table: Table) -> None:
        df = source.read(table.name)
        if table is PRODUCTS:
            df = repair_product_categories(df, source.read(CATEGORY_TRANSLATION.name))
        elif table is REVIEWS:
            df = dedupe_review_ids(df)
        target.table(table.name, indexed=True).replace(
            df.select(table.columns), key=table.key, joint=transaction
        )

    if missing_tables := [
        table for table in SOURCE_TABLES if not target.table(table.name).exists()
    ]:
        run_concurrently(target.spark, copy_table, missing_tables)
        transaction.publish()


def _build_report(
    staged: DataFrame, merge_metrics: dict[Table, dict[str, int]], target: Warehouse
) -> DataFrame:
    known_table_records = staged.where(
        col("table_name").isin([table.name for table in SOURCE_TABLES])
    )
    routed_counts = Counter(
        {
            (name, output): n
            for name, output, n in known_table_records.groupBy("table_name", "output")
            .count()
            .collect()
        }
    )

    def build_row(table: Table) -> tuple:
        row_count, non_null_count = (
            target.read(table.name)
            .agg(count("*"), sum(map(count, table.columns)))
            .first()
        )
        changed = merge_metrics[table]["rows"]
        inserted = merge_metrics[table]["inserted"]
        action_counts = (
            routed_counts[table.name, QUARANTINE],
            inserted,
            changed - inserted,
            routed_counts[table.name, table.name] - changed,
        )
        return (
            table.name,
            row_count - inserted,
            *action_counts,
            row_count,
            row_count * len(table.columns) - non_null_count,
        )

    return literal_frame(
        target.spark,
        run_concurrently(target.spark, build_row, SOURCE_TABLES),
        REPORT_SCHEMA,
    )
