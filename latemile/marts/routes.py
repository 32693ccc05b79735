"""Compute shipping distances from seller to customer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from latemile.functions.delivery import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    is_delivered,
    late_label,
)
from latemile.functions.geo import (
    SERVICE_AREA,
    BoundingBox,
    haversine_km,
    within_bounds,
)
from latemile.functions.measures import deterministic_sum
from latemile.marts.marketplace import Marketplace
from latemile.marts.zips import join_zip_coordinates

ORDER_COLUMNS = (PURCHASED_AT, ESTIMATED_DELIVERY_AT, DELIVERED_AT, "order_status")
ZIP_COLUMNS = ("customer_zip_code_prefix", "seller_zip_code_prefix")
COORDINATES = ("customer_lat", "customer_lng", "seller_lat", "seller_lng")
# Item ids are unique within an order, so the size of this range bounds the number of items an order can have in it.
EXPECTED_ITEM_ID_RANGE = (0, 1_000)


def delivered_items(marketplace: Marketplace) -> DataFrame:
    """Inner join items with their delivered order, customer and seller, keeping the columns of all four tables."""
    orders = marketplace.orders.where(is_delivered()).join(
        marketplace.customers, "customer_id"
    )
    return marketplace.items.join(marketplace.sellers, "seller_id").join(
        orders, "order_id"
    )


def order_routes(marketplace: Marketplace) -> DataFrame:
    """Return each delivered item with its order timestamps and the customer and seller zip prefixes."""
    return delivered_items(marketplace).select(
        "order_id", "order_item_id", *ORDER_COLUMNS, *ZIP_COLUMNS
    )


def with_coordinates(routes: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the centroid coordinates of the customer and seller zip prefixes."""
    return join_zip_coordinates(
        join_zip_coordinates(routes, centroids, "customer"), centroids, "seller"
    ).select(*routes.columns, *COORDINATES)


def with_distance(
    geocoded_routes: DataFrame, bounds: BoundingBox = SERVICE_AREA
) -> DataFrame:
    """Add `raw_distance_km` and `distance_km` (null unless both endpoints are within `bounds`). No rows are dropped."""
    validated = geocoded_routes.withColumns(
        {
            "customer_valid": within_bounds("customer_lat", "customer_lng", bounds),
            "seller_valid": within_bounds("seller_lat", "seller_lng", bounds),
            "raw_distance_km": haversine_km(*COORDINATES),
        }
    )
    endpoints_valid = col("customer_valid") & col("seller_valid")
    return validated.withColumn(
        "distance_km", when(endpoints_valid, col("raw_distance_km"))
    )


def item_routes(marketplace: Marketplace, centroids: DataFrame) -> DataFrame:
    """Return each delivered item with its endpoint coordinates and its raw and validated distances."""
    return with_distance(with_coordinates(order_routes(marketplace), centroids))


def order_legs(
    marketplace: Marketplace,
    centroids: DataFrame,
    orders: DataFrame | None = None,
    items: DataFrame | None = None,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return order items as seller-to-customer shipping legs with distances. Defaults to delivered orders.

    Each leg has an `items` count, its `first_item` and the sums of the `summed` item columns. A leg is usually
    one item. Items with ids outside `EXPECTED_ITEM_ID_RANGE` are pre-aggregated per seller zip, which bounds the
    number of legs per order. The join and the order-level aggregation can then share one shuffle, without
    skew from very large orders and without the cost of pre-aggregating typical ones.
    """
    orders = marketplace.orders.where(is_delivered()) if orders is None else orders
    seller_items = (marketplace.items if items is None else items).join(
        marketplace.sellers, "seller_id"
    )
    group_cols = ["order_id", "seller_state", "seller_zip_code_prefix"]
    in_range = col("order_item_id").between(*EXPECTED_ITEM_ID_RANGE)
    single_item_legs = seller_items.where(in_range).select(
        *group_cols, lit(1), "order_item_id", *summed
    )
    aggregated_legs = (
        seller_items.where(~in_range)
        .groupBy(group_cols)
        .agg(count("*"), F.min("order_item_id"), *map(F.sum, summed))
    )
    legs = single_item_legs.union(aggregated_legs).toDF(
        *group_cols, "items", "first_item", *summed
    )
    legs_with_customers = legs.join(
        orders.join(marketplace.customers, "customer_id"), "order_id"
    )
    return with_distance(with_coordinates(legs_with_customers, centroids))


def mean_item_distance() -> Column:
    """Return an aggregate expression for the mean of non-null leg distances, weighted by item count.

    Downstream steps group and sort by this value, so it must be exactly reproducible across task retries.
    """
    total_distance = deterministic_sum(col("distance_km") * col("items"))
    return total_distance / F.sum(when(isnotnull("distance_km"), col("items")))


def order_distances(marketplace: Marketplace, centroids: DataFrame) -> DataFrame:
    """Return the mean validated `distance_km` and `is_late` (0 or 1) for each delivered order that has a route."""
    return (
        order_legs(marketplace, centroids)
        .groupBy("order_id")
        .agg(
            mean_item_distance().alias("distance_km"),
            F.max(late_label()).alias("is_late"),
        )
    )


def with_order_distance(orders: DataFrame, distances: DataFrame) -> DataFrame:
    """Add `distance_km` from `order_distances` to any table of orders; null for unmatched orders."""
    return orders.join(distances.select("order_id", "distance_km"), "order_id", "left")
