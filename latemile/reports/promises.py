"""Delivery estimates required to meet a target on-time rate."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, when

from latemile.functions.delivery import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from latemile.functions.display import or_unknown
from latemile.functions.measures import total
from latemile.functions.timing import whole_days_between

TARGET_ON_TIME_PCT = 95
LANE = ("seller_state", "customer_state")


def promise_padding(
    features: DataFrame, target_pct: float = TARGET_ON_TIME_PCT
) -> DataFrame:
    """Compute, per lane, the minimum whole days within which `target_pct` percent of orders were delivered.

    `required_days` is measured from the purchase. `padding_days` is measured from the current delivery estimate and
    may be negative. Both are exact percentiles computed from a histogram of orders by day count, so window partition
    size is bounded by the number of distinct day counts, even for the busiest lane.
    """
    target = Fraction(str(target_pct)) / 100
    if not 0 < target <= 1:
        raise ValueError("The target must be above 0 and at most 100 percent.")
    days_needed = array(
        *(
            -whole_days_between(col(DELIVERED_AT), col(name))
            for name in (PURCHASED_AT, ESTIMATED_DELIVERY_AT)
        )
    )
    histogram = (
        features.dropna(subset=[PURCHASED_AT, ESTIMATED_DELIVERY_AT, DELIVERED_AT])
        .withColumns({name: or_unknown(name) for name in LANE})
        .select(
            *LANE,
            "estimated_delivery_days",
            posexplode(days_needed).alias("from_promise", "days")
        )
        .groupBy(*LANE, "from_promise", "days")
        .agg(
            count("*").alias("orders"),
            F.sum("estimated_delivery_days").alias("promised_days"),
        )
    )
    window = Window.partitionBy(*LANE, "from_promise")
    cumulative_counts = histogram.withColumns(
        {
            "arrived": F.sum("orders").over(window.orderBy("days")),
            "order_count": F.sum("orders").over(window),
        }
    )
    order_count = col("order_count")
    from_promise = col("from_promise") == 1
    meets_target = col("arrived") * target.denominator >= order_count * target.numerator

    def min_at_target(column: str, condition: Column) -> Column:
        return F.min(when(condition & meets_target, col(column)))

    return cumulative_counts.groupBy(*LANE, order_count).agg(
        (
            100.0
            * total(when(from_promise & (col("days") <= 0), col("orders")))
            / order_count
        ).alias("on_time_pct"),
        (F.sum(when(from_promise, col("promised_days"))) / order_count).alias(
            "avg_promised_days"
        ),
        min_at_target("days", ~from_promise).alias("required_days"),
        min_at_target("days", from_promise).alias("padding_days"),
        (100.0 * min_at_target("arrived", from_promise) / order_count).alias(
            "padded_on_time_pct"
        ),
    )
