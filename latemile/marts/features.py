"""Order features available before shipment, and the late delivery label."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col, isnotnull, min_by, when

from latemile.functions.delivery import late_label, same_state, timing_features
from latemile.functions.measures import total
from latemile.marts.marketplace import Marketplace
from latemile.marts.routes import (
    ORDER_COLUMNS,
    ZIP_COLUMNS,
    delivered_items,
    mean_item_distance,
    order_legs,
)
from latemile.marts.zips import empty_zip_lookup, build_zip_lookup

FEATURES_TABLE = "order_features"

# Model inputs, in feature vector order.
FEATURES = (
    "price",
    "freight_value",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "estimated_delivery_days",
    "purchase_dayofweek",
    "purchase_month",
    "same_state",
    "distance_km",
)

# Item columns summed per order, mapped to the data type of each sum.
ITEM_SUMS = {
    "price": "decimal(20,2)",
    "freight_value": "decimal(20,2)",
    "product_weight_g": "bigint",
    "product_length_cm": "bigint",
    "product_height_cm": "bigint",
    "product_width_cm": "bigint",
}


def order_lines(marketplace: Marketplace) -> DataFrame:
    """Return the line items used for features: delivered items with a matching customer, product and seller."""
    line_items = delivered_items(marketplace).join(marketplace.products, "product_id")
    return line_items.select(
        "order_id",
        "order_item_id",
        *ORDER_COLUMNS,
        "customer_state",
        *ITEM_SUMS,
        "seller_state",
        *ZIP_COLUMNS,
    )


def order_features(
    marketplace: Marketplace,
    orders: DataFrame | None = None,
    centres: DataFrame | None = None,
) -> DataFrame:
    """Return one row per order that has line items, with its size, cost, timing, distance and late label.

    `orders` defaults to delivered orders and `centres` to the zip centroids. The seller state is the
    first non-null value in item order.
    """
    centres = build_zip_lookup(marketplace.points) if centres is None else centres
    # Prefilter only for an explicit subset, where most items can skip the joins. Nearly all orders are delivered.
    items = (
        marketplace.items
        if orders is None
        else marketplace.items.join(orders, "order_id", "left_semi")
    )
    line_items = items.join(marketplace.products, "product_id")
    state_sort_key = when(isnotnull("seller_state"), col("first_item"))
    return (
        order_legs(marketplace, centres, orders, line_items, summed=list(ITEM_SUMS))
        .groupBy("order_id")
        .agg(
            *(
                any_value(name).alias(name)
                for name in (*ORDER_COLUMNS, "customer_state")
            ),
            min_by("seller_state", state_sort_key).alias("seller_state"),
            *(
                total(name).cast(sum_type).alias(name)
                for name, sum_type in ITEM_SUMS.items()
            ),
            mean_item_distance().alias("distance_km"),
        )
        .withColumns(
            {"is_late": late_label(), **timing_features(), "same_state": same_state()}
        )
    )


def order_features_without_distance(marketplace: Marketplace) -> DataFrame:
    """Return `order_features` without distance, which avoids scanning geolocation, the largest table."""
    return order_features(
        marketplace, centres=empty_zip_lookup(marketplace.spark)
    ).drop("distance_km")
