"""Late delivery reports by timing, geography, product category and fulfilment stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from latemile.functions.delivery import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    arrived_late,
    is_delivered,
    timing_features,
)
from latemile.functions.display import ALL, or_unknown
from latemile.functions.measures import review_score_gap, total
from latemile.functions.timing import days_between, hours_between, seconds_between
from latemile.marts.marketplace import Marketplace
from latemile.operators.distribution import describe, approx_percentiles
from latemile.operators.ordering import with_row_number
from latemile.sources.scratch import materialize

DISTANCE_BAND_KM = 250
UNKNOWN_BAND = -1

STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED_AT),
}


def late_rate() -> list[Column]:
    """Return the `order_count`, `late_orders` and `late_pct` aggregates over a boolean or 0/1 `is_late` column."""
    order_count = count("*")
    late_count = count_if(col("is_late").cast("boolean"))
    return [
        order_count.alias("order_count"),
        late_count.alias("late_orders"),
        (late_count * 100.0 / order_count).alias("late_pct"),
    ]


def lateness_by_timing(orders: DataFrame) -> DataFrame:
    """Compute the late rate of delivered orders for each value of each timing feature."""
    features = timing_features()
    return (
        orders.where(is_delivered())
        .withColumns({"is_late": arrived_late(), **features})
        .unpivot("is_late", list(features), "feature", "feature_value")
        .where(isnotnull("feature_value"))
        .groupBy("feature", "feature_value")
        .agg(*late_rate())
    )


def lateness_by_distance(
    features: DataFrame, band_km: int = DISTANCE_BAND_KM
) -> DataFrame:
    """Compute the late rate by shipping distance band and `same_state`. Null distances fall into band -1."""
    band = coalesce(
        floor(col("distance_km") / band_km) * band_km, lit(UNKNOWN_BAND)
    ).cast("int")
    return features.groupBy(band.alias("band_start_km"), "same_state").agg(
        *late_rate(),
        avg("distance_km").alias("avg_distance_km"),
        avg("estimated_delivery_days").alias("avg_estimated_days"),
    )


def lane_lateness(features: DataFrame) -> DataFrame:
    """Compute late rate and mean distance per lane (seller to customer state), with origin/destination subtotals."""
    state_cols = ("seller_state", "customer_state")
    grain = get(
        lit(["lane", "origin", "destination", "total"]), grouping_id().cast("int")
    )
    lanes = (
        features.withColumns({name: or_unknown(name) for name in state_cols})
        .cube(*state_cols)
        .agg(
            grain.alias("grain"),
            *late_rate(),
            avg("distance_km").alias("avg_distance_km"),
        )
        .fillna(ALL, state_cols)
    )
    return lanes.select("grain", *lanes.drop("grain").columns)


def category_lateness(marketplace: Marketplace, mart: DataFrame) -> DataFrame:
    """Compute late rate, late item value and review score gap per English category. Orders count once per category."""
    products = marketplace.products.join(
        marketplace.translations, "product_category_name", "left"
    )
    order_categories = (
        marketplace.items.join(products, "product_id", "left")
        .groupBy(
            "order_id", or_unknown("product_category_name_english").alias("category")
        )
        .agg(count("*").alias("items"), F.sum("price").alias("value"))
    )
    return (
        order_categories.join(mart.where(isnotnull("is_late")), "order_id")
        .groupBy("category")
        .agg(
            F.sum("items").alias("item_count"),
            *late_rate(),
            total(when(col("is_late"), col("value")))
            .cast("decimal(20,2)")
            .alias("late_value"),
            review_score_gap().alias("score_gap"),
        )
    )


def stage_durations(orders: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of approval, handling and transit hours for late and on-time orders.

    Null and negative durations are counted separately and excluded from the statistics.
    """
    durations = {
        stage: hours_between(col(start), col(end))
        for stage, (start, end) in STAGES.items()
    }
    duration_kind = (
        when(isnull("hours"), "missing")
        .when(col("hours") < 0, "negative")
        .otherwise("measured")
    )
    stages = (
        orders.where(is_delivered())
        .withColumns({"is_late": arrived_late(), **durations})
        .unpivot("is_late", list(STAGES), "stage", "hours")
        .withColumns({"kind": duration_kind, "hours": greatest("hours", lit(0.0))})
    )

    def get_statistic(kind: str, statistic: str) -> Column:
        return F.max(when(col("kind") == kind, col(statistic)))

    kinds = ("missing", "negative", "measured")
    statistics = ("mean", "median", "p90")
    return (
        describe(
            stages, "hours", ["is_late", "stage", "kind"], {"median": 0.5, "p90": 0.9}
        )
        .groupBy("is_late", "stage")
        .agg(
            *(
                zeroifnull(get_statistic(kind, "value_count")).alias(f"{kind}_count")
                for kind in kinds
            ),
            *(
                get_statistic("measured", statistic).alias(f"{statistic}_hours")
                for statistic in statistics
            ),
        )
    )


def delay_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute approximate delay percentiles and the maximum delay per customer state, in fractional days."""
    percentiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    delays = (
        orders.where(is_delivered())
        .select(
            "customer_id",
            days_between(col(ESTIMATED_DELIVERY_AT), col(DELIVERED_AT)).alias("delay"),
        )
        .where(isnotnull("delay"))
        .join(customers, "customer_id")
        .withColumn("customer_state", or_unknown("customer_state"))
    )
    delay_stats = approx_percentiles(delays, "delay", ["customer_state"], percentiles)
    return delay_stats.drop("min").withColumnsRenamed(
        {"value_count": "order_count", "max": "max_days"}
    )


def rank_late_orders(mart: DataFrame) -> DataFrame:
    """Rank all late orders by delay, longest first."""
    late_seconds = floor(
        seconds_between(col(ESTIMATED_DELIVERY_AT), col(DELIVERED_AT))
    ).alias("late_seconds")
    late_orders = mart.where("is_late").select(
        "order_id", late_seconds, "delivery_delay_days", "review_score"
    )
    ranked = with_row_number(
        materialize(late_orders), [desc("late_seconds"), "order_id"], "late_rank"
    )
    return ranked.select(
        "order_id", "late_rank", "late_seconds", "delivery_delay_days", "review_score"
    )
