"""The delivery mart: every order with its late flag, delivery delay and first review."""

from pyspark.sql import DataFrame

from latemile.functions.delivery import delay_days, late_flag
from latemile.marts.marketplace import Marketplace
from latemile.marts.reviews import dedupe_review_ids, first_reviews, drop_comments
from latemile.operators.combine import union_all

MART_TABLE = "orders_transformed"


def with_lateness(orders: DataFrame) -> DataFrame:
    """Add `is_late` (null for undelivered orders) and `delivery_delay_days`."""
    return orders.withColumns(
        {"is_late": late_flag(), "delivery_delay_days": delay_days()}
    )


def build_mart_rows(orders: DataFrame, selected_reviews: DataFrame) -> DataFrame:
    """Add the lateness columns and left join the selected reviews, keeping orders that have no review."""
    return with_lateness(orders).join(selected_reviews, "order_id", "left")


def build_delivery_mart(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build the mart from the raw source tables, with one row per order regardless of status."""
    return build_mart_rows(orders, first_reviews(reviews))


def orders_with_all_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build a variant of the mart with one row for each of an order's reviews.

    Spark cannot split a skewed key on the nullable side of an outer join, so this unions an inner join with the
    unmatched orders.
    """
    flagged_orders = with_lateness(orders)
    reviewed_order_ids = (
        dedupe_review_ids(drop_comments(reviews)).select("order_id").distinct()
    )
    with_reviews = flagged_orders.join(dedupe_review_ids(reviews), "order_id")
    return union_all(
        [with_reviews, flagged_orders.join(reviewed_order_ids, "order_id", "left_anti")]
    )


def scored_orders(marketplace: Marketplace) -> DataFrame:
    """Build the mart without review text, for reports that need only the score."""
    return build_delivery_mart(marketplace.orders, drop_comments(marketplace.reviews))
