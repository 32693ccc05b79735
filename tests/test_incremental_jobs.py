"""Tests that merges and incremental refreshes produce the same tables when batched, rerun or interrupted."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from latemile.jobs import merge
from latemile.jobs.dashboard import KPI_TABLE, refresh_dashboard
from latemile.jobs.delivery import QUARANTINE_TABLE, merge_delivery
from latemile.jobs.landing import sort_delivery
from latemile.marts.marketplace import Marketplace
from latemile.plans.mart import orders_transformed
from latemile.plans.sql import statement
from latemile.schema import GEOLOCATION, REVIEWS, SOURCE_TABLES
from latemile.sources.warehouse import Warehouse
from tests import small_shop
from tests.support import (
    assert_same_rows,
    rows_by_key,
    sorted_rows,
    run_sql,
    stop_before_publishing,
    write_tables,
)


@pytest.fixture
def shop(spark, odd_data):
    return Marketplace.at(spark, odd_data)


def test_delivery_is_split_into_typed_tables_and_quarantine(shop, target):
    row_counts = [
        sort_delivery(shop.landing_records, shop.store, target) for _ in range(2)
    ]
    assert row_counts[0] == row_counts[1]
    assert sum(row_counts[0].values()) == 2 * len(
        small_shop.LANDING_RECORDS
    ), "each record once, and its verdict"
    assert sorted_rows(target.read("landed_products")) == [
        ("p6", "jogos", 1, 2, 3, 4, 5, 6, 7),
        ("p7", None, 1, None, 3, 4, 5, 6, 7),
    ]
    new_item = (
        "n1",
        1,
        "p7",
        "s1",
        datetime(2018, 5, 2),
        Decimal("1.01"),
        Decimal("-0.01"),
    )
    assert new_item in sorted_rows(target.read("landed_order_items"))
    quarantine = sorted_rows(target.read("landed_quarantine"))
    assert len(quarantine) == row_counts[0]["landed_quarantine"]
    assert {row[:4] for row in quarantine} < set(small_shop.LANDING_RECORDS)
    assert not {row[4] for row in quarantine} & {"accepted", "repaired"}


def test_late_arriving_stale_updates_are_ignored(odd_data, shop, target):
    merge.merge_orders(
        shop.order_updates.where("update_id IN (3, 4, 5)"), shop.store, target
    )
    before = sorted_rows(target.read("shop_orders"))
    with stop_before_publishing("shop_orders"):
        merge.merge_orders(shop.order_updates, shop.store, target)
    merge.merge_orders(shop.order_updates.where("update_id < 3"), shop.store, target)
    assert sorted_rows(target.read("shop_orders")) == before
    merged = merge.merge_orders(shop.order_updates, shop.store, target)
    assert_same_rows(merged.read(), run_sql(odd_data, statement("merge_order_updates")))


def test_in_place_order_merge_is_visible_to_downstream_jobs(spark, tmp_path):
    folder = write_tables(tmp_path, small_shop.TABLES)
    warehouse = Warehouse(spark, folder)
    merge.merge_orders(warehouse.read("order_updates"), warehouse, warehouse)
    expected = run_sql(folder, statement("incremental_mart_refresh")).drop_columns(
        "refreshed"
    )
    assert_same_rows(orders_transformed(spark, folder), expected)


def test_item_upsert_is_idempotent(odd_data, shop, target):
    for _ in range(2):
        items = merge.merge_items(shop.landing_records, shop.store, target)
    assert_same_rows(items.read(), run_sql(odd_data, statement("upsert_landing_items")))
    verdicts = sorted_rows(target.read("order_items_quarantine").select("verdict"))
    assert verdicts == [("bad_value",), ("duplicate",), ("orphan",), ("orphan",)]


def test_reviews_can_be_merged_in_batches(odd_data, shop, target):
    for batch_filter in ("record_id % 2 = 0", "record_id % 2 = 1", "true"):
        merge.merge_reviews(
            shop.landing_records.where(batch_filter), shop.store, target
        )
    expected = run_sql(odd_data, statement("merge_landing_reviews")).drop_columns(
        "merge_action"
    )
    assert_same_rows(target.read("order_reviews"), expected)
    assert sorted_rows(target.read("order_reviews_quarantine").select("verdict")) == [
        ("missing_value",)
    ]


def test_quarantine_accumulates_rejects_without_duplicates(
    spark, sample_data, target, tmp_path
):
    shop = Marketplace.at(spark, sample_data)
    single_batch_target = Warehouse(spark, str(tmp_path / "at once"))
    merge.merge_reviews(shop.landing_records, shop.store, single_batch_target)
    for batch_filter in ("record_id % 2 = 0", "record_id % 2 = 1", "record_id % 3 = 0"):
        merge.merge_reviews(
            shop.landing_records.where(batch_filter), shop.store, target
        )
    assert_same_rows(
        target.read("order_reviews_quarantine"),
        single_batch_target.read("order_reviews_quarantine"),
    )
    assert single_batch_target.read("order_reviews_quarantine").count() > 1


def test_quarantine_appends_rejects_when_file_names_and_ids_are_reused(shop, target):
    merge.merge_items(shop.landing_records, shop.store, target)
    first_rejects = set(sorted_rows(target.read("order_items_quarantine")))
    # Deliberately corrupt these records so that they are rejected.
    corrupt_df = shop.landing_records.where("table_name = 'order_items'").withColumn(
        "csv_text", lit("too,few")
    )
    merge.merge_items(corrupt_df, shop.store, target)
    all_rejects = set(sorted_rows(target.read("order_items_quarantine")))
    assert (
        first_rejects < all_rejects
        and len(all_rejects - first_rejects) == corrupt_df.count()
    )


@pytest.mark.parametrize("data", ["odd_data", "tiny_data"])
def test_merge_delivery_matches_reference_implementation(
    request, spark, target, tmp_path, data
):
    folder = request.getfixturevalue(data)
    staging = Warehouse(spark, str(tmp_path / "landed"))
    shop = Marketplace.at(spark, folder)
    report = rows_by_key(
        merge_delivery(shop.landing_records, shop.store, target), "table_name"
    )
    sort_delivery(shop.landing_records, shop.store, staging)
    assert_same_rows(
        target.read(QUARANTINE_TABLE).drop("record_key"),
        staging.read("landed_quarantine"),
    )
    rejected = Counter(
        row.table_name for row in staging.read("landed_quarantine").collect()
    )
    repair_queries = {
        "products": "repair_product_categories",
        "order_reviews": "dedupe_review_ids",
    }
    for table in SOURCE_TABLES:
        stored = sorted_rows(
            run_sql(
                folder, statement(repair_queries.get(table.name, table.name))
            ).select(table.columns)
        )
        incoming = sorted_rows(staging.read(f"landed_{table.name}"))
        merged = list(
            {row[: len(table.key)]: row for row in stored + incoming}.values()
        )
        if table is GEOLOCATION:
            merged = stored + incoming
        elif table is REVIEWS:
            latest_first = sorted(
                stored + incoming, key=earliest_review_first, reverse=True
            )
            merged = list({row[0]: row for row in latest_first}.values())
        assert Counter(sorted_rows(target.read(table.name))) == Counter(merged)
        inserted = len(merged) - len(stored)
        updated = len(set(stored) - set(merged))
        counts = (
            len(stored),
            rejected[table.name],
            inserted,
            updated,
            len(incoming) - inserted - updated,
            len(merged),
        )
        assert tuple(report[table.name].values()) == (
            table.name,
            *counts,
            sum(row.count(None) for row in merged),
        )


def earliest_review_first(row):
    return [(row[index] is None, row[index]) for index in (5, 6, 1, 2, 3, 4)]


def test_merge_delivery_is_atomic_and_idempotent(shop, target):
    def snapshot_tables():
        return {
            name: sorted_rows(target.read(name))
            for name in (QUARANTINE_TABLE, *(table.name for table in SOURCE_TABLES))
        }

    merge_delivery(shop.landing_records.limit(0), shop.store, target)
    before = snapshot_tables()
    with stop_before_publishing("order_items"):
        merge_delivery(shop.landing_records, shop.store, target)
    assert snapshot_tables() == before
    merge_delivery(shop.landing_records, shop.store, target)
    after = snapshot_tables()
    assert all(
        after[name] != before[name]
        for name in ("shop_orders", "geolocation", QUARANTINE_TABLE)
    )
    rerun_report = merge_delivery(shop.landing_records, shop.store, target)
    assert (
        snapshot_tables() == after
        and rerun_report.where("inserted + updated > 0").isEmpty()
    )
