"""Tests that streaming results match batch results regardless of batching, arrival order and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from latemile.plans.sql import statement
from latemile.schema import (
    GEOLOCATION,
    ITEMS,
    LANDING_RECORDS,
    ORDER_UPDATES,
    ORDERS,
    REVIEWS,
)
from latemile.sources.warehouse import Warehouse
from latemile.streaming import aggregates, mart
from latemile.streaming.runner import read_stream
from tests import small_shop
from tests.support import arrow_table, sorted_rows, stop_before_publishing


class LandingFolder:
    """A landing folder of Parquet files used as a streaming source."""

    def __init__(self, spark, folder):
        self.warehouse = Warehouse(spark, str(folder))
        self.files = 0

    def folder(self, table):
        path = Path(self.warehouse.path(f"{table.name}.parquet"))
        path.mkdir(parents=True, exist_ok=True)
        return path

    def deliver(self, table, rows):
        self.files += 1
        pq.write_table(
            arrow_table(table, rows), self.folder(table) / f"{self.files}.parquet"
        )

    def stream(self, table):
        self.folder(table)
        return read_stream(self.warehouse, table, files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "inbox")


def run_with_failures(start_query, inbox, target, tables, last_output_table):
    """Stream the ``small_shop`` rows in random order as three micro-batches, injecting failures.

    The first batch is replayed after all its writes are committed. The second is interrupted before its last commit.
    """

    def write_batch(batch_index):
        for table in tables:
            rows = small_shop.TABLES[table.name]
            inbox.deliver(
                table, random.Random(5).sample(rows, len(rows))[batch_index::3]
            )

    def run_query():
        start_query(*map(inbox.stream, tables)).awaitTermination()

    write_batch(0)
    run_query()
    for commit_file in Path(target.folder).glob("_checkpoints/*/commits/*0*"):
        commit_file.unlink()
    run_query()
    write_batch(1)
    with stop_before_publishing(last_output_table):
        run_query()
    write_batch(2)
    run_query()


def test_stream_rejects_existing_table_with_missing_checkpoint(spark, inbox, target):
    target.table(aggregates.ZIP_CENTROIDS_TABLE).merge(
        spark.range(1), ["id"], version=7
    )
    with pytest.raises(RuntimeError, match="outlived its checkpoint"):
        aggregates.maintain_zip_centroids(inbox.stream(GEOLOCATION), target)


def test_order_falls_back_to_next_review_when_earlier_duplicate_arrives(inbox, target):
    query = mart.maintain_mart(
        inbox.stream(ORDERS), inbox.stream(REVIEWS), target, every="0 seconds"
    )

    def ingest(table, *rows):
        inbox.deliver(table, rows)
        query.processAllAvailable()
        return dict(
            sorted_rows(
                target.read(mart.LIVE_MART_TABLE).select("order_id", "review_id")
            )
        )

    try:
        assert (
            ingest(
                REVIEWS,
                ("r1", "a", 5, None, None, "2018-01-05"),
                ("r2", "a", 1, None, None, "2018-01-06"),
            )
            == {}
        )
        assert ingest(ORDERS, ("a", "c1"), ("b", "c2")) == {"a": "r1", "b": None}
        assert ingest(REVIEWS, ("r1", "b", 3, None, None, "2018-01-04")) == {
            "a": "r2",
            "b": "r1",
        }
        assert ingest(REVIEWS, ("r2", "unknown", 3, None, None, "2018-01-04")) == {
            "a": None,
            "b": "r1",
        }
    finally:
        query.stop()
