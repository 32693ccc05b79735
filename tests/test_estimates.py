"""Tests that approximate queries stay within their error bounds, compared with exact results."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pytest import approx

from latemile.marts.features import FEATURES
from latemile.plans import geography, lateness, profiling
from latemile.plans.sql import statement, with_dependency_ctes
from tests.support import assert_same_rows, rows_by_key, run_sql, write_tables


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def delivered(folder):
    query = "SELECT * FROM order_lateness JOIN customers USING (customer_id) WHERE order_status = 'delivered'"
    return run_sql(folder, with_dependency_ctes(query)).to_pandas()


def assert_near_rank(estimate, quantile, values):
    assert np.isclose(values, estimate, rtol=0, atol=1e-9).any()
    assert (values < estimate - 1e-9).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - 0.001) * len(values) - 1


def test_feature_quartiles(spark, folder):
    features = run_sql(folder, statement("order_features")).to_pandas()
    actual = rows_by_key(profiling.approx_feature_quartiles(spark, folder), "feature")
    assert set(actual) == set(FEATURES)
    for name, row in actual.items():
        values = features[name].dropna().astype(float).to_numpy()
        assert row["value_count"] == len(values)
        if len(values):
            assert (row["min_value"], row["max_value"]) == approx(
                (values.min(), values.max())
            )
            for pct in (25, 50, 75):
                assert_near_rank(row[f"p{pct}"], pct / 100, values)


def test_delay_percentiles(spark, folder, delivered):
    delays = (
        delivered.order_delivered_customer_date
        - delivered.order_estimated_delivery_date
    ) / timedelta(days=1)
    delays_by_state = dict(
        list(delays.dropna().groupby(delivered.customer_state.fillna("(unknown)")))
    )
    actual = rows_by_key(
        lateness.approx_delay_percentiles(spark, folder), "customer_state"
    )
    assert set(actual) == set(delays_by_state)
    for state, values in delays_by_state.items():
        assert (actual[state]["order_count"], actual[state]["max_days"]) == (
            len(values),
            approx(values.max()),
        )
        for pct in (50, 90, 99):
            assert_near_rank(
                actual[state][f"p{pct}_days"], pct / 100, values.to_numpy()
            )


def test_late_buyers(spark, folder, delivered):
    months = delivered.order_purchase_timestamp.dt.strftime("%Y-%m").fillna("unknown")
    orders_by_period = dict(list(delivered.groupby(months))) | {"all": delivered}
    actual = rows_by_key(lateness.approx_late_buyers(spark, folder), "purchase_period")
    assert set(actual) == set(orders_by_period)
    for period, orders in orders_by_period.items():
        buyer_ids = orders.customer_unique_id
        assert actual[period]["order_count"] == len(orders)
        assert actual[period]["buyers"] == approx(buyer_ids.nunique(), rel=0.05)
        assert actual[period]["late_buyers"] == approx(
            buyer_ids[orders.is_late].nunique(), rel=0.05
        )


def test_frequent_keys(spark, folder):
    table_by_column = {
        "geolocation_zip_code_prefix": "geolocation",
        "customer_zip_code_prefix": "customers",
        "seller_id": "order_items",
        "product_id": "order_items",
    }
    actual = rows_by_key(
        profiling.approx_frequent_keys(spark, folder), "column_name", "key_value"
    )
    for column, table in table_by_column.items():
        counts = (
            run_sql(folder, f"SELECT {column} FROM {table}")
            .to_pandas()[column]
            .value_counts()
        )
        for value, count in counts.items():
            row = actual.pop((column, value), None)
            assert count >= 0.005 * counts.sum() if row else count < 0.01 * counts.sum()
            if row:
                assert row["value_count"] == counts.sum()
                assert row["approx_count"] == approx(count, abs=0.005 * counts.sum())
    assert not actual


def test_zip_geometric_medians(spark, folder):
    query = "SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation"
    rows_by_zip = dict(list(run_sql(folder, query).to_pandas().dropna().groupby("zip")))
    actual = rows_by_key(geography.zip_geometric_medians(spark, folder), "zip_prefix")
    assert set(actual) == set(rows_by_zip)
    for prefix, rows in rows_by_zip.items():
        points = rows.lat.to_numpy(float) + 1j * rows.lng.to_numpy(float)
        median = points.mean()
        for _ in range(200):
            median = np.average(points, weights=1 / (np.abs(points - median) + 1e-12))
        offset = np.abs(
            points - complex(actual[prefix]["lat"], actual[prefix]["lng"])
        ).mean()
        assert (actual[prefix]["point_count"], actual[prefix]["mean_offset_deg"]) == (
            len(points),
            approx(offset),
        )
        assert offset <= (
            1.01 * np.abs(points - median).mean() if len(set(points)) > 1 else 0
        )


def test_delivery_zones(spark, folder):
    demand_query = """
        SELECT zip_prefix, lat, lng, count(*) AS order_count, count(*) FILTER (is_late) AS late_orders
        FROM order_lateness
        JOIN customers USING (customer_id)
        JOIN checked_zip_centroids ON zip_prefix = customer_zip_code_prefix
        WHERE order_status = 'delivered' AND centre_valid
        GROUP BY ALL
    """
    actual = geography.delivery_zones(spark, folder).toArrow()
    assert_same_rows(
        actual.select(range(5)), run_sql(folder, with_dependency_ctes(demand_query))
    )
    zips = actual.to_pandas()
    points = (zips.lat + 1j * zips.lng).to_numpy()
    centroids = (zips.zone_lat + 1j * zips.zone_lng).to_numpy()
    weights = zips.order_count.to_numpy()
    for zone, indices in zips.groupby("zone_id").indices.items():
        assert zone in range(20) and len(set(centroids[indices])) == 1
        assert (
            abs(
                np.average(points[indices], weights=weights[indices])
                - centroids[indices[0]]
            )
            <= 0.1
        )
        assert (
            np.abs(points - centroids) <= np.abs(points - centroids[indices[0]]) + 1e-9
        ).all()
    if len(zips):
        total_sum_of_squares = (
            weights @ np.abs(points - np.average(points, weights=weights)) ** 2
        )
        assert weights @ np.abs(points - centroids) ** 2 <= 0.15 * total_sum_of_squares


def test_delivery_time_effects(spark, folder, delivered):
    order_sellers = run_sql(
        folder, "SELECT DISTINCT order_id, seller_id FROM order_items"
    ).to_pandas()
    obs = delivered.merge(order_sellers).rename(
        columns={"seller_id": "seller", "customer_state": "state"}
    )
    obs["days"] = (
        obs.order_delivered_customer_date - obs.order_purchase_timestamp
    ) / timedelta(days=1)
    obs = obs.dropna(subset=["seller", "state", "days"])
    actual = rows_by_key(
        lateness.delivery_time_effects(spark, folder), "factor", "member"
    )
    assert set(actual) == {
        (factor, level) for factor in ("seller", "state") for level in obs[factor]
    }
    if actual:
        design = np.array(
            [obs[factor] == level for factor, level in actual], dtype=float
        )
        effects = np.linalg.solve(
            design @ design.T + 10 * np.eye(len(actual)),
            design @ (obs.days - obs.days.mean()),
        )
        assert [row["adjusted_days"] for row in actual.values()] == approx(
            obs.days.mean() + effects, rel=1e-5
        )


@pytest.mark.usefixtures("many_partitions")
def test_repeat_purchases_with_tied_and_out_of_order_timestamps(spark, tmp_path):
    rng = random.Random(3)

    def random_timestamp():
        return (
            None
            if rng.random() < 0.05
            else datetime(2018, 1, 1) + timedelta(hours=5 * rng.randrange(25))
        )

    customer_ids = [f"person{i}" for i in range(150)]
    orders = [
        (
            f"o{i}",
            customer_id,
            "delivered",
            random_timestamp(),
            None,
            None,
            random_timestamp(),
            random_timestamp(),
        )
        for i, customer_id in enumerate(
            [customer_ids[0]] * 300 + rng.choices(customer_ids, k=600)
        )
    ]
    folder = write_tables(
        tmp_path, {"customers": zip(customer_ids, customer_ids), "shop_orders": orders}
    )
    expected = run_sql(folder, statement("repeat_purchase_by_lateness"))
    assert_same_rows(lateness.repeat_purchase_by_lateness(spark, folder), expected)
