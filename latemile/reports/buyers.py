"""Buyer reports: distinct buyers affected by late deliveries, and repeat purchase rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    stack,
    when,
)

from latemile.functions.delivery import (
    DELIVERED_AT,
    PURCHASED_AT,
    arrived_late,
    is_delivered,
    purchase_period,
)
from latemile.functions.measures import percent, total
from latemile.functions.timing import days_between
from latemile.operators.combine import literal_frame, union_all

BUYER_KEY = "customer_unique_id"
ALL_PERIODS = "all"
# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def late_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate distinct buyers, and those with a late order, per purchase month and across `all` months.

    The overall counts come from merging the monthly HyperLogLog sketches, which avoids a second pass.
    """
    id_cols = {
        "buyers": col(BUYER_KEY),
        "late_buyers": when(arrived_late(), col(BUYER_KEY)),
    }
    # Prefix every id, because the sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(concat(lit("#"), ids), SKETCH_BITS).alias(name)
        for name, ids in id_cols.items()
    ]
    monthly_sketches = (
        orders.where(is_delivered())
        .join(customers, "customer_id")
        .groupBy(purchase_period().alias("purchase_period"))
        .agg(count("*").alias("order_count"), *sketches)
        .withColumn(
            "purchase_period", explode(array("purchase_period", lit(ALL_PERIODS)))
        )
    )
    default_total_row = literal_frame(
        orders.sparkSession, [(ALL_PERIODS,)], "purchase_period string"
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name, True)).alias(name) for name in id_cols
    ]
    by_period = union_all([monthly_sketches, default_total_row]).groupBy(
        "purchase_period"
    )
    return by_period.agg(total("order_count").alias("order_count"), *estimates)


def repeat_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the repeat purchase rate and mean days to the next purchase, for late and on-time deliveries.

    Each delivery is matched to the same buyer's next purchase. A self-join would be quadratic in a buyer's
    orders, and a window per buyer would be skewed by high-volume buyers, so matching runs within each day
    first. Each day is then reduced to a few rows (its first purchases and its delivery totals), and the
    remaining unmatched deliveries are matched across days.
    """
    day_keys = [BUYER_KEY, "day"]
    intraday_events = _find_next_purchase(
        _build_buyer_timeline(orders, customers), day_keys
    )
    day_window = _newest_first_window(day_keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    purchases_before = F.sum("purchases").over(day_window) - F.sum("purchases").over(
        _newest_first_window(day_keys)
    )
    # Keep the first two purchases per day, since the first may be the unmatched delivery's own order.
    daily_events = (
        intraday_events.withColumn("purchases_before", purchases_before)
        .where(isnull("bought_at") | (col("purchases_before") < 2))
        .groupBy(
            *day_keys,
            "bought_at",
            "is_late",
            "own_purchase",
            isnull("days_to_next").alias("waiting"),
        )
        .agg(
            F.max("at").alias("at"),
            *(
                F.sum(name).alias(name)
                for name in ("purchases", "deliveries", "days_into_day", "days_to_next")
            ),
        )
    )
    matched_deliveries = when(isnotnull("days_to_next"), col("deliveries"))
    totals = (
        _find_next_purchase(daily_events, [BUYER_KEY])
        .where(isnotnull("is_late"))
        .groupBy("is_late")
        .agg(
            F.sum("deliveries").alias("order_count"),
            total(matched_deliveries).alias("followed_orders"),
            (F.sum("days_to_next") / F.sum(matched_deliveries)).alias(
                "avg_days_to_next"
            ),
        )
    )
    repeat_pct = percent("followed_orders", "order_count").alias("repeat_pct")
    return totals.select(
        "is_late", "order_count", "followed_orders", repeat_pct, "avg_days_to_next"
    )


def _build_buyer_timeline(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count purchase events (`bought_at` is set) and delivery events (`is_late` is set) per buyer and timestamp.

    `own_purchase` marks a delivery timestamped before its own purchase, which must not count as a repeat.
    `days_into_day` sums the deliveries' times of day, so the total time to the next purchase survives aggregation.
    """
    purchased = col(PURCHASED_AT)
    delivered = col(DELIVERED_AT)
    events = stack(
        lit(2),
        *(purchased, purchased, lit(None), lit(None)),
        *(
            when(is_delivered(), delivered),
            lit(None),
            arrived_late(),
            when(purchased > delivered, purchased),
        ),
    )
    return (
        orders.join(customers, "customer_id")
        .select(BUYER_KEY, events.alias("at", "bought_at", "is_late", "own_purchase"))
        .where(isnotnull("at"))
        .groupBy(BUYER_KEY, "at", "bought_at", "is_late", "own_purchase")
        .agg(
            count("bought_at").alias("purchases"), count("is_late").alias("deliveries")
        )
        .withColumn("day", col("at").cast("date").cast("timestamp_ntz"))
        .withColumn(
            "days_into_day", col("deliveries") * days_between(col("day"), col("at"))
        )
        .withColumn("days_to_next", lit(None).cast("double"))
    )


def _find_next_purchase(events: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Fill in `days_to_next`, summed over a row's deliveries, where its window partition has a later purchase.

    A newest-first window gives each row its `nearest` and `second` nearest later purchases.
    """
    later_events = _newest_first_window(partition_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    second_candidate = when(col("purchases") > 1, col("at")).when(
        col("purchases") == 1, col("nearest")
    )
    next_purchase = when(
        col("nearest") == col("own_purchase"), col("second")
    ).otherwise(col("nearest"))
    total_days_to_next = col("deliveries") * days_between(
        col("day"), next_purchase
    ) - col("days_into_day")
    return (
        events.withColumn("nearest", F.min("bought_at").over(later_events))
        .withColumn("second", F.min(second_candidate).over(later_events))
        .withColumn("days_to_next", coalesce("days_to_next", total_days_to_next))
        .withColumn("own_purchase", when(isnull("days_to_next"), col("own_purchase")))
    )


def _newest_first_window(partition_cols: Sequence[str]) -> WindowSpec:
    """Return a newest-first window. A purchase tied with a delivery sorts as older, so it is not a repeat."""
    return Window.partitionBy(*partition_cols).orderBy(desc("at"), "purchases")
