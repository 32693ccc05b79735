"""Tests that compare the distributed operators with brute-force reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, struct, when
from pytest import approx

from latemile.functions.measures import deterministic_sum
from latemile.operators.additive_effects import fit_additive_effects
from latemile.operators.combine import literal_frame
from latemile.operators.components import connected_components
from latemile.operators.dedupe import first_per_key
from latemile.operators.distribution import correlations, describe, histogram
from latemile.operators.geometric_median import geometric_medians
from latemile.operators.hot_groups import join_skewed_groups
from latemile.operators.ordering import (
    with_descending_rank,
    with_row_number,
    with_running_totals,
)
from latemile.operators.profile import frequent_values
from latemile.operators.sampling import assign_stratified_splits
from tests.support import rows_by_key, executed_plan, sorted_rows, session_settings

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rng():
    return random.Random(7)


def test_first_per_key_keeps_one_whole_row_regardless_of_partitioning(spark, rng):
    rows = [
        (rng.choice("aaabc"), rng.choice([None, 1, 2]), rng.choice([None, "x", "y"]))
        for _ in range(40)
    ]
    rows += [("d", None, "x"), ("d", 5, None)]

    def nulls_last_key(row):
        return [(value is None, value or 0) for value in row[1:]]

    expected = [
        min((row for row in rows if row[0] == key), key=nulls_last_key)
        for key in "abcd"
    ]
    df = literal_frame(spark, rows, "key string, number int, text string")
    for partitioned_df in (df.coalesce(1), df.repartition(7)):
        deduped_df = first_per_key(partitioned_df, ["key"], ["number"])
        assert (
            sorted_rows(deduped_df)
            == sorted_rows(first_per_key(deduped_df, ["key"], ["number"]))
            == expected
        )


def test_deterministic_sum_is_independent_of_row_order(spark, rng):
    amounts = [rng.uniform(-100, 4000) for _ in range(500)]
    orderings = (amounts, sorted(amounts), amounts[::-1])
    sums = {
        literal_frame(spark, zip(values), "x double")
        .agg(deterministic_sum(col("x")))
        .first()[0]
        for values in orderings
    }
    assert list(sums) == [approx(math.fsum(amounts), rel=1e-15)]


def test_running_totals_span_partitions_and_reset_per_group(spark, rng):
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), position, rng.randrange(9))
        for position in range(300)
    ]
    df = literal_frame(
        spark, rng.sample(rows, len(rows)), "team string, place int, n bigint"
    )
    totals = rows_by_key(with_running_totals(df, ["place"], ["n"], ["team"]), "place")
    for team, position, _ in rows:
        assert totals[position]["n_before"] == sum(
            n for other_team, _, n in rows[:position] if other_team == team
        )
        assert totals[position]["n_total"] == sum(
            n for other_team, _, n in rows if other_team == team
        )


def test_row_numbers_and_ranks_when_most_rows_tie(spark, rng):
    rows = [(key, rng.choice([0, 0, 0, rng.randrange(20)])) for key in range(200)]
    df = literal_frame(spark, rows, "key int, score int")
    numbered_rows = rows_by_key(
        with_row_number(df, [desc("score"), "key"], "place"), "place"
    )
    expected_keys = [key for key, _ in sorted(rows, key=lambda row: -row[1])]
    assert [
        numbered_rows[row_number]["key"] for row_number in range(1, 201)
    ] == expected_keys
    for _, score, rank in sorted_rows(with_descending_rank(df, "score", "rank")):
        assert rank == 1 + sum(other_score > score for _, other_score in rows)


def test_describe_interpolates_like_numpy(spark, rng):
    groups = {
        "worked": [1.0, 2.0, 3.0, 10.0],
        "ties": [float(rng.choice([5, 5, rng.randrange(50)])) for _ in range(301)],
        "far_from_zero": [1e9 + rng.random() for _ in range(100)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("single", 4.0)]
    stats = rows_by_key(
        describe(literal_frame(spark, rows, "name string, x double"), "x", ["name"]),
        "name",
    )
    for name, values in groups.items():
        percentiles = np.percentile(values, [0, 25, 50, 75, 100])
        expected = [len(values), np.mean(values), np.std(values, ddof=1), *percentiles]
        assert list(stats[name].values())[1:] == approx(expected)
    assert [stats["worked"][name] for name in ("p25", "p50", "p75")] == [
        1.75,
        2.5,
        4.75,
    ]
    assert (stats["single"]["stddev"], stats["single"]["p75"]) == (None, 4)


def test_histogram_aligns_bin_edges_to_zero(spark):
    delays_df = literal_frame(spark, zip([-100, -1, 0, 2, 100, None]), "days int")
    assert sorted(sorted_rows(histogram(delays_df, "days", 50))) == [
        (-100, -95, 1),
        (-5, 0, 1),
        (0, 5, 2),
        (100, 105, 1),
    ]
    assert sorted_rows(histogram(delays_df.where("days = 2"), "days", 50)) == [
        (2, 3, 1)
    ]
    with pytest.raises(ValueError, match="two bins"):
        histogram(delays_df, "days", 1)


def test_correlation_with_constant_column_is_null(spark):
    rows = [(1.0, 0.1, 2.0), (2.0, 0.1, None), (4.0, 0.1, -1.0)] * 7
    corr_df = correlations(
        literal_frame(spark, rows, "a double, flat double, b double"),
        ["a", "flat", "b"],
    )
    assert sorted_rows(corr_df) == [
        ("a", "b", 14, approx(-1)),
        ("a", "flat", 21, None),
        ("flat", "b", 14, None),
    ]


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    value = (
        when(bucket < 333, "hot")
        .when(bucket < 343, "just")
        .when(bucket < 347, "rare")
        .otherwise(F.hex("id"))
    )
    df = spark.range(200_000, numPartitions=9).select(
        lit("all").alias("name"), value.alias("value")
    )
    actual = rows_by_key(frequent_values(df, ["name"], 0.01), "value")
    assert {key: row["approx_count"] for key, row in actual.items()} == approx(
        {"hot": 66_600, "just": 2_000}, abs=500
    )


def test_stratified_splits_are_exact_and_independent_of_partitioning(spark):
    rows = [(f"o{i}", int(i < 10)) for i in range(100)] + [("alone", 2)]
    df = literal_frame(spark, rows, "key string, label int")

    def assign_splits(input_df, seed):
        return assign_stratified_splits(
            input_df, "label", "key", {"test": 0.2, "train": 0.8}, seed, "part"
        )

    splits = assign_splits(df, 42)
    assert splits.sizes == {"test": {0: 18, 1: 2}, "train": {0: 72, 1: 8, 2: 1}}
    assignments = sorted_rows(splits.frame)
    for split, sizes in splits.sizes.items():
        assert (
            Counter(label for _, label, name in assignments if name == split) == sizes
        )
    assert sorted_rows(assign_splits(df.repartition(5), 42).frame) == assignments
    assert sorted_rows(assign_splits(df, 43).frame) != assignments


@pytest.mark.parametrize("edges_per_batch", [1, 10_000])
def test_connected_components_of_chain_star_and_cycle(spark, rng, edges_per_batch):
    chain = [f"chain{i:03d}" for i in rng.sample(range(150), 150)]
    spokes = [f"spoke{i:03d}" for i in range(100)]
    edges = [*zip(chain, chain[1:]), *(("the hub", spoke) for spoke in spokes)]
    edges += [("x", "y"), ("y", "z"), ("z", "x"), ("y", "x"), ("loop", "loop")]
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in (chain, [*spokes, "the hub"], "xyz")
        for node in nodes
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        components_df = connected_components(
            literal_frame(spark, edges, "a string, b string"), edges_per_batch
        )
        assert sorted_rows(components_df) == sorted(expected)


def test_geometric_medians_handle_edge_cases(spark, rng):
    def sample_cluster(centre, stddev, size):
        return [
            centre + complex(rng.gauss(0, stddev), rng.gauss(0, stddev))
            for _ in range(size)
        ]

    point_sets = {
        "one place": [3.25 - 7j] * 5,
        "two points": [0j, 4 + 4j],
        "a majority on one point": [1 + 1j] * 6 + sample_cluster(40, 5, 5),
        "a near majority on one point": [1 + 1j] * 50 + sample_cluster(40, 0.001, 51),
        "a line": [complex(x**3, 0) for x in range(10)],
        "far outliers": sample_cluster(0, 0.01, 400) + sample_cluster(100j, 30, 3),
        "two equal clouds": sample_cluster(0, 0.4, 300) + sample_cluster(10, 0.4, 300),
        "a flat triangle": [0j, 10 + 0j, 5 + 2.8j],
    }
    rows = [
        (name, point.real, point.imag)
        for name, points in point_sets.items()
        for point in points
    ]
    df = literal_frame(spark, rows, "shape string, x double, y double")
    initial_estimates_df = df.groupBy("shape").agg(
        avg("x").alias("x"), avg("y").alias("y")
    )
    medians = rows_by_key(
        geometric_medians(df, initial_estimates_df, "shape", tolerance=0.002), "shape"
    )
    for name, points in point_sets.items():
        actual = medians[name]
        offset = np.abs(np.array(points) - complex(actual["x"], actual["y"])).mean()
        assert (actual["point_count"], actual["mean_offset"]) == (
            len(points),
            approx(offset),
        )
        assert offset <= _min_mean_distance(np.array(points)) * 1.002, name
    assert medians["one place"]["mean_offset"] == 0


def _min_mean_distance(points):
    """Estimate the minimum mean distance by trying each point, then refining a grid search around the best one."""
    candidates = points
    search_radius = np.abs(points - points[0]).max()
    steps = np.linspace(-1, 1, 11)
    for _ in range(40):
        costs = np.abs(points - candidates[:, None]).mean(axis=1)
        candidates = (
            candidates[costs.argmin()]
            + search_radius * (steps + 1j * steps[:, None]).ravel()
        )
        search_radius *= 0.6
    return costs.min()


@pytest.mark.parametrize(
    "loyalty", [0.0, 0.99], ids=["sellers ship everywhere", "sellers keep to one state"]
)
def test_additive_effects_match_dense_ridge_regression(spark, rng, loyalty):
    rows = []
    for _ in range(3000):
        seller = rng.choice([0, rng.randrange(25), rng.randrange(25)])
        state = seller % 4 if rng.random() < loyalty else rng.randrange(4)
        rows.append(
            (
                f"seller{seller}",
                f"state{state}",
                rng.gauss(math.sin(seller) * 5 + state * 3, 2),
            )
        )
    levels = sorted({name for row in rows for name in row[:2]})
    design = np.array([[name in row for name in levels] for row in rows], dtype=float)
    days = np.array([row[2] for row in rows])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(levels)), design.T @ (days - days.mean())
    )

    df = literal_frame(spark, rows, "seller string, state string, days double")
    fitted = rows_by_key(
        fit_additive_effects(df, "days", "seller", "state", penalty=10.0), "member"
    )
    assert [fitted[name]["adjusted"] for name in levels] == approx(
        days.mean() + effects, abs=1e-5
    )
    assert [fitted[name]["observations"] for name in levels] == design.sum(
        axis=0
    ).tolist()


def test_additive_effects_match_backfitting_at_high_cardinality(spark):
    np_rng = np.random.default_rng(0)
    sellers = np_rng.integers(3000, size=60_000)
    states = np.arange(60_000) % 20_000
    days = 20 + np.sin(sellers) * 5 + np.cos(states) * 3 + np_rng.normal(size=60_000)
    seller_effects = np.zeros(3000)
    state_effects = np.zeros(20_000)
    for _ in range(100):
        seller_effects = np.bincount(
            sellers, days - days.mean() - state_effects[states]
        ) / (np.bincount(sellers) + 10)
        state_effects = np.bincount(
            states, days - days.mean() - seller_effects[sellers]
        ) / (np.bincount(states) + 10)
    df = spark.createDataFrame(
        pa.table({"seller": sellers, "state": states, "days": days})
    )
    fitted = (
        fit_additive_effects(df, "days", "seller", "state", penalty=10.0)
        .orderBy("factor", "member")
        .toArrow()
    )
    assert np.allclose(
        fitted["adjusted"],
        days.mean() + np.r_[seller_effects, state_effects],
        atol=1e-5,
    )


def test_solvers_raise_when_convergence_stalls(spark, monkeypatch):
    invalid_df = literal_frame(
        spark,
        [("a", "b", 1.0), ("a", "c", math.inf)],
        "seller string, state string, days double",
    )
    with pytest.raises(RuntimeError, match="stalled"):
        fit_additive_effects(invalid_df, "days", "seller", "state", penalty=10.0)
    zero_step = struct(*(lit(0.0).alias(name) for name in ("dx", "dy", "lower_bound")))
    monkeypatch.setattr(
        "latemile.operators.geometric_median._cell_solver",
        lambda _: lambda *_: zero_step,
    )
    points_df = literal_frame(
        spark, [("k", 0.0, 0.0), ("k", 1.0, 5.0)], "key string, x double, y double"
    )
    with pytest.raises(RuntimeError, match="stalled"):
        geometric_medians(points_df, points_df.limit(1), "key", tolerance=0.4)


def test_deterministic_sum_handles_millions_of_rows(spark):
    total = (
        spark.range(3_000_000, numPartitions=1)
        .agg(deterministic_sum(col("id") % 2 + 0.999))
        .first()[0]
    )
    assert total == approx(3_000_000 * 1.499, rel=1e-12)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_only_skewed_groups_are_broadcast_when_group_count_exceeds_limit(
    spark, monkeypatch, how
):
    monkeypatch.setattr("latemile.sources.scratch.MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr("latemile.operators.hot_groups.MAX_HOT_GROUPS", 10)
    df = spark.range(900).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 400)
    )
    counts_df = df.groupBy("key").count().where("count > 1")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = join_skewed_groups(df, counts_df, "key", "count", how)
        assert sorted_rows(joined_df) == sorted_rows(df.join(counts_df, "key", how))
        assert "LeftAnti" in executed_plan(joined_df).partition("SortMergeJoin")[2]
