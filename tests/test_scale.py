"""Scalability tests: queries must handle key skew, work without broadcast joins and scan only the data they need."""

import re

import pyarrow.parquet as pq
import pytest

from latemile.plans import discover_queries
from latemile.plans.sql import statement
from latemile.schema import DECLARED_TABLES
from latemile.sources import scratch
from tests.support import executed_plan, run_sql, session_settings

QUERIES = discover_queries()
HOT_ORDER = "(SELECT min(order_id) FROM shop_orders WHERE order_status = 'delivered')"
HOT_ZIP = "(SELECT mode(geolocation_zip_code_prefix) FROM geolocation)"
HOT_VALUES = {
    "customers": {"customer_unique_id": "'busy'", "customer_zip_code_prefix": HOT_ZIP},
    "shop_orders": {"customer_id": "(SELECT min(customer_id) FROM customers)"},
    "order_items": {
        "order_id": HOT_ORDER,
        "product_id": "(SELECT min(product_id) FROM products)",
        "seller_id": "(SELECT min(seller_id) FROM sellers)",
    },
    "order_reviews": {"review_id": "'shared'", "order_id": HOT_ORDER},
    "geolocation": {"geolocation_zip_code_prefix": HOT_ZIP},
}


@pytest.fixture(scope="module")
def hot_data(sample_data, tmp_path_factory):
    """Write each sample table as several files, skewing each key so that one value covers a third of the rows."""
    folder = tmp_path_factory.mktemp("hot")
    for name in DECLARED_TABLES:
        replacements = [
            f"if(hash(source, '{column}') % 3 = 0, {value}, {column}) AS {column}"
            for column, value in HOT_VALUES.get(name, {}).items()
        ]
        if name == "order_items":
            replacements.append("(row_number() OVER ())::INTEGER AS order_item_id")
        replace_clause = f"REPLACE ({', '.join(replacements)})" if replacements else ""
        table = run_sql(sample_data, f"SELECT * {replace_clause} FROM {name} AS source")
        max_rows = table.num_rows // 4 + 1
        pq.write_to_dataset(
            table,
            folder / f"{name}.parquet",
            max_rows_per_file=max_rows,
            row_group_size=max_rows,
        )
    return str(folder)


@pytest.fixture
def as_if_large(spark, monkeypatch, many_partitions):
    """Simulate large tables by disabling broadcast joins and lowering the skew threshold to a few kilobytes."""
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.3",
    }
    with session_settings(spark, settings):
        yield


def test_status_filter_is_pushed_down_to_scan(spark, tiny_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "EqualTo(order_status,delivered)" in executed_plan(
            QUERIES["order_features"](spark, tiny_data)
        )


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("score_by_lateness", "review_comment_message"),
        ("zip_centroids", "geolocation_city"),
        ("order_features", "customer_city"),
        ("baseline_report", "geolocation"),
        ("delay_histogram", "review"),
    ],
)
def test_query_prunes_unused_columns_and_tables(spark, tiny_data, name, unneeded):
    assert unneeded not in executed_plan(QUERIES[name](spark, tiny_data))


@pytest.mark.parametrize(
    "name", ["csv_load_reviews", "check_types", "check_not_null", "check_primary_key"]
)
def test_each_record_is_parsed_once(spark, tiny_data, name):
    assert (
        executed_plan(QUERIES[name](spark, tiny_data)).count("regexp_extract_all") == 1
    )
