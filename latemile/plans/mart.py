"""Queries on the delivery mart: builds, dashboard metrics and the impact of lateness on review scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from latemile.jobs.dashboard import KPI_TABLE, refresh_dashboard
from latemile.jobs.mart import backfill_month, refresh_mart, update_mart
from latemile.marts import deliveries
from latemile.marts.deliveries import MART_TABLE, scored_orders, with_lateness
from latemile.marts.marketplace import Marketplace
from latemile.marts.reviews import first_reviews
from latemile.reports import dashboard, scores
from latemile.sources.warehouse import Warehouse


def orders_transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the delivery mart: each order with its late flag, delay and first review."""
    target = Warehouse.scratch(spark)
    refresh_mart(Warehouse(spark, data_dir), target)
    return target.read(MART_TABLE)


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored mart after applying the change log, with affected rows flagged as `refreshed`."""
    marketplace = Marketplace.at(spark, data_dir)
    target = Warehouse.scratch(spark)
    update_mart(marketplace.order_updates, marketplace.store, target)
    return (
        target.read(MART_TABLE)
        .withColumn("refreshed", isnotnull("last_update_id"))
        .drop("last_update_id")
    )


def mart_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the latest month of the stored mart with corrections, and return metrics per month."""
    marketplace = Marketplace.at(spark, data_dir)
    return backfill_month(
        marketplace.order_updates, marketplace.store, Warehouse.scratch(spark)
    )


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the mart, along with its size."""
    marketplace = Marketplace.at(spark, data_dir)
    return dashboard.mart_preview(marketplace.orders, marketplace.reviews)


def first_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first review for each order."""
    return first_reviews(Marketplace.at(spark, data_dir).reviews)


def orders_with_all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with their lateness, one row per order and review."""
    marketplace = Marketplace.at(spark, data_dir)
    return deliveries.orders_with_all_reviews(marketplace.orders, marketplace.reviews)


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: order count, late rate and review score gap."""
    target = Warehouse.scratch(spark)
    refresh_dashboard(Warehouse(spark, data_dir), target)
    return target.read(KPI_TABLE)


def monthly_delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs per purchase month, with the change in late rate."""
    return dashboard.monthly_figures(scored_orders(Marketplace.at(spark, data_dir)))


def lateness_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and shares of late, on-time and undelivered orders."""
    return dashboard.lateness_counts(
        with_lateness(Marketplace.at(spark, data_dir).orders)
    )


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of orders by days early or late, with at most 50 bins."""
    return dashboard.delay_histogram(
        with_lateness(Marketplace.at(spark, data_dir).orders)
    )


def score_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean review scores of late and on-time orders. This is the project's primary analysis."""
    return dashboard.score_by_lateness(scored_orders(Marketplace.at(spark, data_dir)))


def score_by_lateness_all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean review scores of late and on-time orders using all reviews, not just each order's first."""
    marketplace = Marketplace.at(spark, data_dir)
    return scores.score_by_lateness_all_reviews(marketplace.orders, marketplace.reviews)


def score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review scores by days of delay."""
    return scores.score_by_delay(scored_orders(Marketplace.at(spark, data_dir)))


def score_gap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review score gap with its 95% confidence interval."""
    return scores.score_gap_interval(scored_orders(Marketplace.at(spark, data_dir)))


def adjusted_score_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review score gap, controlling for state and month."""
    marketplace = Marketplace.at(spark, data_dir)
    return scores.adjusted_score_gap(scored_orders(marketplace), marketplace.customers)
