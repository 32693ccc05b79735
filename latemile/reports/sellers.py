"""Seller delivery performance and attribution of delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    posexplode,
    try_divide,
    unix_date,
    when,
)

from latemile.functions.delivery import (
    DELIVERED_AT,
    SHIPPED_AT,
    PURCHASED_AT,
    arrived_late,
    is_delivered,
)
from latemile.functions.measures import percent
from latemile.functions.timing import days_between
from latemile.marts.marketplace import Marketplace
from latemile.operators.additive_effects import fit_additive_effects
from latemile.operators.ordering import with_descending_rank, with_running_totals
from latemile.reports.lateness import late_rate
from latemile.sources.scratch import as_lookup, materialize

TRAILING_DAYS = 30
EFFECT_PENALTY = 10.0


def seller_orders(items: DataFrame) -> DataFrame:
    """Return one row per order and seller, with the earliest `handover_deadline` of its items."""
    seller_items = items.where(isnotnull("seller_id"))
    return seller_items.groupBy("order_id", "seller_id").agg(
        F.min("shipping_limit_date").alias("handover_deadline")
    )


def scorecard(marketplace: Marketplace, mart: DataFrame) -> DataFrame:
    """Compute each seller's late deliveries, missed handover deadlines and mean review score, ranked by late orders."""
    outcomes = mart.where(isnotnull("is_late")).select(
        "order_id", "is_late", SHIPPED_AT, "review_score"
    )
    missed_handover = col(SHIPPED_AT) > col("handover_deadline")
    seller_metrics = (
        seller_orders(marketplace.items)
        .join(as_lookup(outcomes), "order_id")
        .groupBy("seller_id")
        .agg(
            *late_rate(),
            count_if(missed_handover).alias("missed_handovers"),
            count_if(missed_handover & col("is_late")).alias("late_after_miss"),
            avg("review_score").alias("avg_review_score"),
        )
        .withColumnRenamed("order_count", "delivered_orders")
    )
    count_cols = [
        "delivered_orders",
        "late_orders",
        "missed_handovers",
        "late_after_miss",
    ]
    all_sellers = (
        marketplace.sellers.select("seller_id")
        .join(seller_metrics, "seller_id", "left")
        .fillna(0, count_cols)
    )
    return with_descending_rank(materialize(all_sellers), "late_orders", "late_rank")


def rolling_late_rate(
    orders: DataFrame, items: DataFrame, window_days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute each seller's daily deliveries and late rate over the `window_days` calendar days ending on that day.

    The window runs over daily aggregates, so even the largest seller's partition has at most one row per day.
    """
    deliveries = orders.where(is_delivered() & isnotnull(DELIVERED_AT)).select(
        "order_id",
        col(DELIVERED_AT).cast("date").alias("delivery_day"),
        arrived_late().alias("is_late"),
    )
    window = (
        Window.partitionBy("seller_id")
        .orderBy(unix_date("delivery_day"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        seller_orders(items)
        .join(deliveries, "order_id")
        .groupBy("seller_id", "delivery_day")
        .agg(count("*").alias("day_orders"), count_if("is_late").alias("day_late"))
        .withColumns(
            {
                f"window_{name}": F.sum(f"day_{name}").over(window)
                for name in ("orders", "late")
            }
        )
        .withColumn("window_late_pct", percent("window_late", "window_orders"))
    )


def seller_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute point-in-time seller metrics for each order, from other orders delivered strictly before its purchase.

    Later events are excluded, so a model can use the result without data leakage. Purchases and deliveries form one
    event sequence per seller, and each purchase takes the running totals at that point. This avoids a self-join on
    orders, and a large seller's events are distributed across many tasks.
    """
    delivered_at = when(is_delivered(), col(DELIVERED_AT))
    is_late = arrived_late().cast("int")
    order_times = orders.select(
        "order_id",
        PURCHASED_AT,
        delivered_at.alias(DELIVERED_AT),
        is_late.alias("late"),
    )
    # Flag orders recorded as delivered before their purchase, which would otherwise count in their own history.
    own_delivery = when(col(DELIVERED_AT) < col(PURCHASED_AT), 1).otherwise(0)
    events = (
        materialize(
            seller_orders(items).drop("handover_deadline").join(order_times, "order_id")
        )
        .select(
            "*",
            posexplode(array(PURCHASED_AT, DELIVERED_AT)).alias("deliveries", "time"),
        )
        .where("deliveries = 0 OR time IS NOT NULL")
        .select(
            "seller_id",
            "order_id",
            "time",
            "deliveries",
            "late",
            own_delivery.alias("own"),
        )
        .withColumn("late_deliveries", col("deliveries") * col("late"))
    )
    sum_cols = ["deliveries", "late_deliveries"]
    histories = (
        with_running_totals(
            events, ["time", "deliveries", "order_id"], sum_cols, ["seller_id"]
        )
        .where("deliveries = 0")
        .groupBy("order_id")
        .agg(
            count("*").alias("seller_count"),
            F.sum(col("deliveries_before") - col("own")).alias("prior_deliveries"),
            F.sum(col("late_deliveries_before") - col("own") * col("late")).alias(
                "prior_late"
            ),
        )
    )
    all_orders = orders.select("order_id").join(histories, "order_id", "left").fillna(0)
    return all_orders.withColumn(
        "seller_late_rate", try_divide("prior_late", "prior_deliveries")
    )


def delivery_time_effects(
    marketplace: Marketplace, penalty: float = EFFECT_PENALTY
) -> DataFrame:
    """Estimate days from purchase to delivery per seller and per customer state, each controlling for the other.

    `penalty` shrinks levels with few orders toward the global mean, like adding that many average orders.
    """
    delivery_days = days_between(col(PURCHASED_AT), col(DELIVERED_AT)).alias("days")
    deliveries = (
        marketplace.orders.where(is_delivered())
        .join(marketplace.customers, "customer_id")
        .select("order_id", col("customer_state").alias("state"), delivery_days)
        .where(isnotnull("state") & isnotnull("days"))
    )
    observations = (
        seller_orders(marketplace.items)
        .withColumnRenamed("seller_id", "seller")
        .join(deliveries, "order_id")
    )
    effects = fit_additive_effects(
        observations, "days", many="seller", few="state", penalty=penalty
    )
    return effects.withColumnRenamed("adjusted", "adjusted_days")
