"""Tests for stored tables, scratch tables and the three table storage backends."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import broadcast, spark_partition_id
from latemile.marts.features import order_features
from latemile.operators.combine import literal_frame
from latemile.plans.sql import statement
from latemile.sources import scratch, stored_tables
from latemile.sources.catalog import Catalog
from latemile.sources.commits import CommitLog
from latemile.sources.files import Location, ManagedFolder
from latemile.sources.scratch import ScratchTable, checkpoint_folder
from latemile.sources.stored_tables import PartitionedTable
from latemile.sources.warehouse import Warehouse
from tests.support import (
    executed_plan,
    sorted_rows,
    session_settings,
    stop_before_publishing,
)


@pytest.fixture
def pairs(spark):
    return lambda **values: literal_frame(
        spark, values.items(), "row_id string, value int"
    ).coalesce(1)


def test_merge_upserts_rows_and_old_versions_stay_readable(target, pairs):
    table = target.table("pairs")
    assert table.replace(pairs(a=1, b=1)) == 2
    table.merge(pairs(b=2, c=2), ["row_id"])
    table.merge(pairs(c=None), ["row_id"])
    assert sorted_rows(target.read("pairs")) == [("a", 1), ("b", 2), ("c", None)]
    assert sorted_rows(table.read(before=2)) == [("a", 1), ("b", 2), ("c", 2)]
    table.replace(pairs(z=9))
    assert sorted_rows(table.read()) == [("z", 9)]


def test_lookup_returns_only_current_rows_and_filters_before_shuffle(
    target, pairs, spark
):
    table = target.table("pairs")
    table.replace(pairs(a=1, b=1, c=2))
    table.merge(pairs(b=2, c=1), ["row_id"])
    table.merge(pairs(c=3, d=1), ["row_id"])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched_df = table.read(
            among=broadcast(pairs(wanted=1).select("value"))
        ).select("row_id")
        assert sorted_rows(matched_df) == [("a",), ("d",)]
        assert "LeftSemi" in executed_plan(matched_df).rpartition("LeftAnti")[2]


def test_append_is_idempotent_per_version(target, pairs):
    table = target.table("pairs")
    for version in (1, 1, 2):
        table.append(pairs(a=version), version)
    assert sorted_rows(table.read()) == [("a", 1), ("a", 2)]


def test_interrupted_write_preserves_previous_version(target, pairs):
    with pytest.raises(FileNotFoundError):
        target.table("pairs").read()
    target.replace("pairs", pairs(a=1))
    with stop_before_publishing("pairs"):
        target.replace("pairs", pairs(a=2))
    assert sorted_rows(target.read("pairs")) == [("a", 1)]
    target.replace("pairs", pairs(a=3))
    assert sorted_rows(target.read("pairs")) == [("a", 3)]


def test_pending_changes_over_limit_are_compacted_into_snapshot(
    target, pairs, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MAX_PENDING_CHANGES", 2)
    table = target.table("pairs")
    for version, row_id in enumerate("aba"):
        table.merge(pairs(**{row_id: version}), ["row_id"], version)
    assert all("_snapshot_" in path for path in table.read().inputFiles())
    assert table.superseded() == [], "the last batch may still be repeated"
    table.merge(pairs(c=3), ["row_id"], 3)
    assert sorted_rows(table.read()) == [("a", 2), ("b", 1), ("c", 3)]
    assert (
        len(table.superseded()) == 2 * 3
    ), "a marker and a folder for each of the first three merges"
    assert not [
        path
        for path in table.read().inputFiles()
        for old_path in table.superseded()
        if old_path in path
    ]


@pytest.mark.parametrize("key", [[], ["row_id"]], ids=["appends", "merges"])
def test_small_writes_are_compacted_in_tiers(target, pairs, monkeypatch, key):
    monkeypatch.setattr(stored_tables, "CHANGES_PER_FOLD", 2)
    table = target.table("pairs")
    history = [("abc"[version % 3], version) for version in range(1, 8)]
    for row_id, version in history:
        table.merge(pairs(**{row_id: version}), key, version)
    for before in (4, 5, 7, 8):
        written_rows = history[: before - 1]
        assert sorted_rows(table.read(before)) == sorted(
            dict(written_rows).items() if key else written_rows
        )
    assert (
        len({Path(path).parent for path in table.read().inputFiles()}) == 3
    ), "versions 1 to 4, 5 to 6, and 7"
    assert sorted_rows(table.changes(4)) == [("b", 4)]
    assert not [
        path
        for path in table.read().inputFiles()
        for old_path in table.superseded()
        if old_path in path
    ]


def test_batch_write_does_not_list_all_previous_commit_markers(
    spark, target, pairs, monkeypatch
):
    log = CommitLog(spark, target.path("pairs"))
    listed = set()
    list_names = Location.names
    for version, span in [
        *((version, 1) for version in range(1, 2001)),
        (1000, 1000),
        (2000, 1000),
    ]:
        marker = Path(log.prepare("changes", version, span).marker)
        marker.parent.mkdir(parents=True, exist_ok=True)
        marker.touch()
    monkeypatch.setattr(
        Location,
        "names",
        lambda folder: listed.update(names := list_names(folder)) or names,
    )
    assert [target.table("pairs").append(pairs(a=1), 2001) for _ in range(2)] == [1, 0]
    assert len(listed) < 50


def test_indexed_lookup_reads_only_matching_buckets(spark, target, pairs, monkeypatch):
    monkeypatch.setattr(stored_tables, "ROWS_PER_BUCKET", 10)
    table = target.table("pairs", indexed=True)
    table.replace(pairs(**{f"k{i}": 0 for i in range(300)}), key=["row_id"])
    table.merge(pairs(**{f"k{i}": 1 for i in range(0, 400, 8)}), ["row_id"])
    matched_df = table.read(among=pairs(k1=0, k8=0, k392=0, unknown=0).select("row_id"))
    assert sorted_rows(matched_df) == [("k1", 0), ("k392", 1), ("k8", 1)]
    assert (
        len(matched_df.inputFiles()) <= 8 and len(table.read().inputFiles()) == 32 + 8
    )
    assert (
        table.read().count() == 312
        and table.read(among=pairs().select("row_id")).isEmpty()
    )


def test_partition_can_be_overwritten_with_empty_dataframe(spark, target, pairs):
    table = PartitionedTable(spark, target.path("pairs"), pairs().schema, "row_id")
    table.replace(pairs(a=1, b=1, c=1))
    table.replace_partition("a", pairs(a=2, b=2))
    table.replace_partition("c", pairs())
    assert sorted_rows(table.read().select("row_id", "value")) == [("a", 2), ("b", 1)]


def test_scratch_tables_use_checkpoint_folder_and_delete_only_their_own_files(
    spark, pairs, tmp_path
):
    with ScratchTable(pairs(a=1)) as table:
        assert table.folder.path.startswith(checkpoint_folder(spark))
        assert (table.measured["rows"], sorted_rows(table.frame)) == (1, [("a", 1)])
    assert not table.folder.exists()
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_operator_cleans_up_intermediate_scratch_tables_and_keeps_result(pairs):
    scratch_tables = []

    @scratch.keeps_only_its_result
    def double_values(df):
        scratch_tables.append(ScratchTable(df))
        return scratch_tables[0].frame.selectExpr("value * 2 AS value")

    assert (
        sorted_rows(double_values(pairs(a=1))) == [(2,)]
        and not scratch_tables[0].folder.exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_folder(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(mock_spark)


def test_local_session_sets_checkpoint_folder_only_when_unset():
    mock_spark = Mock(
        **{
            "conf.get.return_value": "/shared",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "local[2]"
    assert checkpoint_folder(mock_spark) == "/shared"
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()
    mock_spark.conf.get.return_value = None
    checkpoint_folder(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once()


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_lookup_table_is_broadcast_only_within_size_limits(pairs, monkeypatch, limit):
    table = ScratchTable(pairs(a=1, b=2))
    assert table.for_join() is not table.frame
    monkeypatch.setattr(scratch, limit, 1)
    assert table.for_join() is table.frame


def test_bucketed_catalog_tables_join_on_order_id_without_shuffle(spark, odd_data):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS bucketed")
    catalog = Catalog(spark, "bucketed", order_buckets=4)
    for name in ("shop_orders", "order_items"):
        catalog.replace(name, Warehouse(spark, odd_data).read(name))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = catalog.read("shop_orders").join(
            catalog.read("order_items"), "order_id"
        )
        assert len(sorted_rows(joined_df)) == 17
        assert "Exchange" not in executed_plan(joined_df)


def assert_balanced(df, num_partitions):
    sizes = [size for _, size in sorted_rows(df.groupBy(spark_partition_id()).count())]
    assert (
        len(sizes) == num_partitions and max(sizes) < 1.5 * sum(sizes) / num_partitions
    )


def test_replacing_table_does_not_delete_files(target, pairs):
    target.replace("pairs", pairs(a=1))
    original_files = set(Path(target.folder).rglob("*"))
    target.replace("pairs", pairs(a=2))
    assert original_files < set(Path(target.folder).rglob("*"))
