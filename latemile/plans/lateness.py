"""Queries on late deliveries by timing, stage, category, seller and buyer."""

from pyspark.sql import DataFrame, SparkSession

from latemile.marts.deliveries import scored_orders
from latemile.marts.features import order_features_without_distance
from latemile.marts.marketplace import Marketplace
from latemile.reports import buyers, lateness, promises, sellers


def late_orders_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late orders ranked by descending delay, with their review scores."""
    return lateness.rank_late_orders(scored_orders(Marketplace.at(spark, data_dir)))


def lateness_by_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late rate by promised lead time, by purchase weekday and by purchase month."""
    return lateness.lateness_by_timing(Marketplace.at(spark, data_dir).orders)


def delivery_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approval, handling and transit durations, showing where late orders are delayed."""
    return lateness.stage_durations(Marketplace.at(spark, data_dir).orders)


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate delivery delay percentiles per customer state."""
    marketplace = Marketplace.at(spark, data_dir)
    return lateness.delay_percentiles(marketplace.orders, marketplace.customers)


def promise_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days to promise, or to add to current estimates, for a 95% on-time rate per shipping lane."""
    return promises.promise_padding(
        order_features_without_distance(Marketplace.at(spark, data_dir))
    )


def category_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late rate, review score gap and value delivered late per product category."""
    marketplace = Marketplace.at(spark, data_dir)
    return lateness.category_lateness(marketplace, scored_orders(marketplace))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late deliveries, missed shipping deadlines and review scores per seller."""
    marketplace = Marketplace.at(spark, data_dir)
    return sellers.scorecard(marketplace, scored_orders(marketplace))


def seller_rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's late rate over a trailing 30-day window."""
    marketplace = Marketplace.at(spark, data_dir)
    return sellers.rolling_late_rate(marketplace.orders, marketplace.items)


def delivery_time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seller and destination state effects on delivery time, each controlling for the other."""
    return sellers.delivery_time_effects(Marketplace.at(spark, data_dir))


def approx_late_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers with a delivered order, and with a late order, per month and overall."""
    marketplace = Marketplace.at(spark, data_dir)
    return buyers.late_buyers(marketplace.orders, marketplace.customers)


def repeat_purchase_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat purchase rates after late and on-time deliveries."""
    marketplace = Marketplace.at(spark, data_dir)
    return buyers.repeat_purchases(marketplace.orders, marketplace.customers)
