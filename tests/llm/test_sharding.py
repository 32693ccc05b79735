"""Tests for the Feistel shuffle permutation and the resulting shard assignments."""

import zlib
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from latemile.llm import queries
from latemile.llm.sharding import FeistelShuffle, assign_shards, write_shards
from tests.llm.support import documents, edge_case_documents, stored_rows, uses_python
from tests.support import assert_same_rows, rows_by_key, sorted_rows


@pytest.mark.parametrize("rows", [1, 2, 5, 100, 101, 4097])
def test_shuffle_is_invertible_permutation(spark, rows):
    shuffle = FeistelShuffle(rows, seed=3)
    shuffled_df = spark.range(rows).withColumn("position", shuffle.position(col("id")))
    row_numbers, positions, recovered = np.array(
        shuffled_df.withColumn("back", shuffle.row_number(col("position"))).collect()
    ).T
    assert sorted(positions) == row_numbers.tolist() == recovered.tolist()
    assert rows < 1000 or abs(np.corrcoef(row_numbers, positions)[0, 1]) < 0.05


def test_shuffle_supports_trillion_row_table(spark):
    shuffle = FeistelShuffle(10**12 + 1)
    shuffled_df = spark.range(10**12 - 50, 10**12 + 1).withColumn(
        "position", shuffle.position(col("id"))
    )
    round_trips = shuffle.row_number(col("position")) == col("id")
    assert shuffled_df.where(round_trips & (col("position") <= 10**12)).count() == 51


def test_query_distributes_rows_evenly_across_forty_shards(spark, sample_data):
    df = queries.shard_assignments(spark, sample_data)
    assert not uses_python(df)
    assignments = rows_by_key(df, "doc_id")
    assert sorted(
        row["slot"] * 40 + row["shard"] for row in assignments.values()
    ) == list(range(len(assignments)))
    get_metadata = itemgetter("size", "text_crc32", "law", "grown_shard")
    assert {doc_id: get_metadata(row) for doc_id, row in assignments.items()} == {
        row["doc_id"]: (
            len(row["text"].encode()) + 16,
            zlib.crc32(row["text"].encode()),
            "rows",
            None,
        )
        for row in stored_rows(sample_data)
    }


def test_assignments_are_deterministic_per_seed_and_written_in_slot_order(
    spark, many_partitions, tmp_path
):
    df = documents(spark, [(i // 3, str(i)) for i in range(200)])
    sharded_df = assign_shards(df, 7)
    assert sorted_rows(sharded_df) == sorted_rows(assign_shards(df.repartition(5), 7))
    assert sorted_rows(sharded_df) != sorted_rows(assign_shards(df, 7, seed=1))
    write_shards(sharded_df, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=3/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(29))


def test_handles_edge_case_rows(spark):
    df = edge_case_documents(spark)
    sharded_df = assign_shards(df.withColumn("shard", lit("stale")), 3)
    assert_same_rows(sharded_df.drop("shard", "slot"), df)
    assert sorted_rows(sharded_df.selectExpr("slot * 3 + shard")) == list(zip(range(8)))
    assert assign_shards(documents(spark, []), 3).isEmpty()
