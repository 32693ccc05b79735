"""Queries on zip locations, shipping distances and lateness by geography."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from latemile.functions.delivery import DELIVERED_AT
from latemile.functions.geo import within_bounds
from latemile.marts import routes, zips
from latemile.marts.deliveries import scored_orders
from latemile.marts.features import order_features
from latemile.marts.marketplace import Marketplace
from latemile.operators.profile import null_profile
from latemile.reports import geography, lateness


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean coordinates of each zip prefix."""
    return zips.zip_centroids(Marketplace.at(spark, data_dir).points)


def clean_zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zip centroids from in-bounds points only, and identify zips that outliers had made unusable."""
    return zips.clean_zip_centroids(Marketplace.at(spark, data_dir).points)


def zip_geometric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometric median of each zip prefix, which is robust to outliers."""
    return zips.zip_geometric_medians(Marketplace.at(spark, data_dir).points)


def plausible_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geolocation points within the service area."""
    return Marketplace.at(spark, data_dir).points.where(
        within_bounds(zips.POINT_LAT, zips.POINT_LNG)
    )


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyer locations into 20 zones, with total and late order counts per zip prefix."""
    marketplace = Marketplace.at(spark, data_dir)
    return geography.delivery_zones(
        marketplace, zips.zip_centroids(marketplace.points).drop("point_count")
    )


def order_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered item with its buyer and seller zip prefixes."""
    return routes.order_routes(Marketplace.at(spark, data_dir))


def delivered_without_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items of delivered orders with a null delivery timestamp, which silently count as on time."""
    return (
        order_routes(spark, data_dir)
        .where(isnull(DELIVERED_AT))
        .drop(DELIVERED_AT, "order_status")
    )


def item_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered item with buyer and seller coordinates, and its raw and validated distances."""
    marketplace = Marketplace.at(spark, data_dir)
    return routes.item_routes(marketplace, zips.build_zip_lookup(marketplace.points))


def route_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column after the coordinate lookups."""
    geocoded = item_routes(spark, data_dir)
    return null_profile(
        geocoded.select(
            "order_id", *routes.ORDER_COLUMNS, *routes.ZIP_COLUMNS, *routes.COORDINATES
        )
    )


def distance_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics of item distances before and after masking invalid coordinates."""
    return geography.describe_distances(item_routes(spark, data_dir))


def longest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest item routes before masking invalid coordinates."""
    return geography.longest_routes(item_routes(spark, data_dir))


def route_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much distance feature coverage is lost to missing or invalid coordinates."""
    marketplace = Marketplace.at(spark, data_dir)
    return geography.route_diagnostics(
        marketplace, zips.build_zip_lookup(marketplace.points)
    )


def geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated shipping distance and late label of each delivered order."""
    marketplace = Marketplace.at(spark, data_dir)
    return routes.order_distances(
        marketplace, zips.build_zip_lookup(marketplace.points)
    )


def mart_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay, review score and shipping distance of each order."""
    mart = scored_orders(Marketplace.at(spark, data_dir))
    outcomes = mart.select(
        "order_id", "order_status", "is_late", "delivery_delay_days", "review_score"
    )
    return routes.with_order_distance(outcomes, geo_features(spark, data_dir))


def lateness_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late rate by shipping distance bucket, for intrastate and interstate orders."""
    return lateness.lateness_by_distance(
        order_features(Marketplace.at(spark, data_dir))
    )


def state_lane_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late rate and distance by seller state and customer state, with subtotals."""
    return lateness.lane_lateness(order_features(Marketplace.at(spark, data_dir)))
