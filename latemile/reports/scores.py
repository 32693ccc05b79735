"""The impact of late delivery on review scores, in more detail than the dashboard provides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from latemile.functions.delivery import PURCHASED_AT, arrived_late, is_delivered
from latemile.functions.measures import mean_review_score, review_score_gap, total
from latemile.functions.timing import month_start
from latemile.marts.reviews import dedupe_review_ids, drop_comments
from latemile.reports.dashboard import score_counts

STARS = range(1, 6)
Z_95_PERCENT = 1.96


def score_by_delay(mart: DataFrame) -> DataFrame:
    """Compute the delivered order count, mean review score and score distribution by days of delay."""
    star_counts = [
        count_if(col("review_score") == stars).alias(f"score_{stars}")
        for stars in STARS
    ]
    delivered_orders = mart.dropna(subset=["is_late", "delivery_delay_days"])
    return delivered_orders.groupBy("delivery_delay_days").agg(
        *score_counts(), *star_counts
    )


def score_by_lateness_all_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the mean score of late and on-time orders using all reviews, not just the first per order."""
    per_order = (
        dedupe_review_ids(drop_comments(reviews))
        .groupBy("order_id")
        .agg(
            count("*").alias("reviews"),
            count("review_score").alias("scored"),
            F.sum("review_score").alias("stars"),
        )
    )
    return (
        orders.where(is_delivered())
        .join(per_order, "order_id", "left")
        .groupBy(arrived_late().alias("is_late"))
        .agg(
            count("*").alias("order_count"),
            total("reviews").alias("review_count"),
            total("scored").alias("scored_reviews"),
            try_divide(F.sum("stars"), F.sum("scored")).alias("avg_review_score"),
        )
    )


def score_gap_interval(mart: DataFrame, z: float = Z_95_PERCENT) -> DataFrame:
    """Compute the review score gap with a confidence interval of +/- `z` standard errors (unequal variances)."""
    on_time = _score_for_lateness(late=False)
    late = _score_for_lateness(late=True)
    variance = try_divide(var_samp(on_time), count(on_time)) + try_divide(
        var_samp(late), count(late)
    )
    margin = col("standard_error") * z
    return mart.agg(
        count(on_time).alias("on_time_scores"),
        count(late).alias("late_scores"),
        review_score_gap().alias("score_gap"),
        sqrt(variance).alias("standard_error"),
    ).withColumns(
        {"gap_low": col("score_gap") - margin, "gap_high": col("score_gap") + margin}
    )


def adjusted_score_gap(mart: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the review score gap stratified by state and month, and the unadjusted gap over the same orders.

    Region and season are confounders: some have both slower deliveries and lower scores. Averaging the per-stratum
    gaps, weighted by late order count, controls for this. Only strata with both late and on-time orders are included.
    """
    strata = (
        mart.dropna(subset=["is_late", "review_score", PURCHASED_AT])
        .join(customers.where(isnotnull("customer_state")), "customer_id")
        .groupBy("customer_state", month_start(col(PURCHASED_AT)))
        .agg(
            count(_score_for_lateness(late=True)).alias("late"),
            count(_score_for_lateness(late=False)).alias("on_time"),
            mean_review_score(late=True).alias("late_mean"),
            mean_review_score(late=False).alias("on_time_mean"),
            review_score_gap().alias("gap"),
        )
        .where((col("late") > 0) & (col("on_time") > 0))
    )

    def weighted_mean(value_col: str, weight_col: str) -> Column:
        return F.sum(col(value_col) * col(weight_col)) / F.sum(weight_col)

    return strata.agg(
        count("*").alias("stratum_count"),
        total("late").alias("late_orders"),
        total("on_time").alias("on_time_orders"),
        (
            weighted_mean("on_time_mean", "on_time")
            - weighted_mean("late_mean", "late")
        ).alias("raw_gap"),
        weighted_mean("gap", "late").alias("adjusted_gap"),
    )


def _score_for_lateness(late: bool) -> Column:
    return when(col("is_late") == late, col("review_score"))
