"""Tests against hand-calculated results, to catch logic errors shared by a query and its SQL equivalent."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit
from pytest import approx
from latemile.functions.geo import haversine_km, within_bounds
from latemile.marts.deliveries import with_lateness
from latemile.operators.combine import literal_frame
from latemile.plans import geography, ingest, lateness, mart, model
from latemile.schema import ORDERS, REVIEWS
from tests import small_shop
from tests.support import (
    arrow_table,
    rows_by_key,
    sorted_rows,
    session_settings,
    write_tables,
)


def test_lateness_compares_timestamps_and_delay_counts_whole_days(spark, odd_data):
    rows = rows_by_key(mart.orders_transformed(spark, odd_data), "order_id")
    assert {
        order_id: (row["is_late"], row["delivery_delay_days"])
        for order_id, row in rows.items()
    } == {
        "o1": (False, -2),
        "o2": (False, -1),
        "o3": (False, 0),
        "o4": (True, 0),
        "o5": (True, 5),
        "o6": (False, None),
        "o7": (None, 2),
        "o8": (None, None),
        "o9": (None, 11),
        "oa": (True, 0),
        "ob": (False, None),
        "oc": (False, -3),
        "od": (None, None),
    }
    assert rows["o1"]["review_comment_message"] == small_shop.COMMENT
    assert (
        rows["o2"]["review_id"] is None
    ), "its review id belongs first to another order"
    assert rows["oa"]["review_id"] is None, "even if that order is unknown"
    assert (
        rows["o3"]["review_comment_title"] == "\uff5e"
    ), "text ranks by code point, not by UTF-16 unit"
    assert (rows["o5"]["review_id"], rows["o5"]["review_score"]) == ("r5", None)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "America/New_York"])
def test_delay_days_use_wall_clock_time_in_any_time_zone(spark, zone):
    rows = [
        (
            "spring",
            "c",
            "delivered",
            None,
            None,
            None,
            "2018-03-12 00:30",
            "2018-03-10",
        ),
        (
            "autumn",
            "c",
            "delivered",
            None,
            None,
            None,
            "2018-11-05 00:30",
            "2018-11-03",
        ),
        (
            "summer",
            "c",
            "delivered",
            None,
            None,
            None,
            "2018-02-18 23:30",
            "2018-02-17",
        ),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        orders_df = with_lateness(
            spark.createDataFrame(arrow_table(ORDERS, rows), ORDERS.schema)
        )
        delays = dict(sorted_rows(orders_df.select("order_id", "delivery_delay_days")))
    assert delays == {"spring": 2, "autumn": 2, "summer": 1}


def test_great_circle_distances(spark):
    points_df = literal_frame(
        spark,
        [(0.0, 0.0), (0.0, 1.0), (0.0, 180.0), (None, 0.0)],
        "lat double, lng double",
    )
    distances_df = points_df.withColumn("zero", lit(0.0)).select(
        haversine_km("zero", "zero", "lat", "lng")
    )
    assert [row[0] for row in distances_df.collect()] == [
        0,
        approx(111.194927),
        approx(20015.086796),
        None,
    ]


def test_service_area_bounds_are_inclusive(spark):
    coordinates = [
        (-34.0, -74.0),
        (6.0, -32.0),
        (6.000001, -50.0),
        (None, -50.0),
        (float("nan"), -50.0),
    ]
    df = literal_frame(spark, coordinates, "lat double, lng double")
    assert [row[0] for row in df.select(within_bounds("lat", "lng")).collect()] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_single_outlier_invalidates_raw_centroid_but_not_clean_centroid(
    spark, odd_data
):
    centroids = rows_by_key(
        geography.clean_zip_centroids(spark, odd_data), "zip_prefix"
    )
    assert list(centroids["03003"].values()) == [
        "03003",
        3,
        2,
        -10.0,
        -50.0,
        False,
        True,
    ]
    assert centroids["04004"]["plain_centre_valid"], "its mean lies exactly on the edge"


def test_order_features_aggregate_items_per_order(spark, odd_data):
    features = rows_by_key(model.order_features(spark, odd_data), "order_id")
    assert set(features) == {"o1", "o2", "o4", "o5", "o6", "ob", "oc"}
    o1_row = features["o1"]
    assert o1_row["seller_state"] == "BB", "the first state that is known"
    assert (o1_row["price"], o1_row["freight_value"], o1_row["product_weight_g"]) == (
        60,
        4,
        0,
    )
    assert o1_row["distance_km"] == approx(
        353.83 / 2, abs=0.01
    ), "one unknown, one across zips, one within a zip"
    assert [
        o1_row[name]
        for name in ("estimated_delivery_days", "purchase_dayofweek", "purchase_month")
    ] == [8, 0, 1]
    assert (features["o4"]["price"], features["o4"]["product_weight_g"]) == (
        Decimal("200000000.98"),
        4_000_000_500,
    )
    assert (features["o2"]["same_state"], features["o2"]["distance_km"]) == (0, None)
    assert features["o5"]["distance_km"] is None, "its buyer's centre is implausible"
    assert features["oc"]["estimated_delivery_days"] == -1


def test_item_without_product_is_in_geo_features_but_not_order_lines(spark, odd_data):
    assert "o3" in rows_by_key(geography.geo_features(spark, odd_data), "order_id")
    assert model.order_lines(spark, odd_data).where("order_id = 'o3'").isEmpty()


def test_validation_verdicts_follow_precedence_and_rejections_cascade(spark, odd_data):
    verdicts_by_table = {}
    for _, row in sorted(
        rows_by_key(ingest.landing_quarantine(spark, odd_data), "record_id").items()
    ):
        verdicts_by_table.setdefault(row["table_name"], []).append(row["verdict"])
    assert verdicts_by_table == {
        "customers": ["accepted", "duplicate", "missing_value", "bad_value"],
        "Customers": ["unknown_table"],
        "sellers": ["malformed"] * 4,
        "category_translation": ["accepted"],
        "products": ["accepted", "repaired", "duplicate", "bad_value"],
        "shop_orders": ["accepted", "orphan", "bad_value", "orphan", "accepted"],
        "order_items": [
            "accepted",
            "duplicate",
            "orphan",
            "bad_value",
            "orphan",
            "accepted",
            "accepted",
        ],
        "order_payments": ["malformed", "bad_value"],
        "order_reviews": [
            "duplicate",
            "accepted",
            "accepted",
            "accepted",
            "orphan",
            "missing_value",
        ],
        "geolocation": ["accepted", "accepted", "bad_value"],
    }


def test_order_is_not_counted_as_its_own_repeat_purchase(spark, tmp_path):
    def make_order(order_id, purchased_at, delivered_at=None, due_at=None):
        return (
            order_id,
            "c",
            "delivered" if delivered_at else "created",
            purchased_at,
            None,
            None,
            delivered_at,
            due_at,
        )

    orders = [
        make_order("out_of_sequence", "2018-01-05", "2018-01-03", "2018-01-01"),
        make_order("at_that_moment", "2018-01-03"),
        make_order("punctual", "2018-01-01", "2018-01-04 12:00"),
        make_order("next", "2018-01-09"),
    ]
    folder = write_tables(
        tmp_path, {"customers": [("c", "ann")], "shop_orders": orders}
    )
    repeat_purchases_df = lateness.repeat_purchase_by_lateness(spark, folder)
    assert sorted_rows(repeat_purchases_df) == [
        (False, 1, 1, 100, 0.5),
        (True, 1, 1, 100, 6),
    ]
