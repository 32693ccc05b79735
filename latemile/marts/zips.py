"""Estimate the coordinates of each zip prefix from its geolocation points."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from latemile.functions.geo import (
    SERVICE_AREA,
    BoundingBox,
    mean_degrees,
    within_bounds,
)
from latemile.operators.combine import literal_frame
from latemile.operators.geometric_median import geometric_medians
from latemile.sources.scratch import as_lookup

POINT_ZIP = "geolocation_zip_code_prefix"
POINT_LAT = "geolocation_lat"
POINT_LNG = "geolocation_lng"


def zip_centroids(points: DataFrame, **aggregations: Column) -> DataFrame:
    """Return `point_count` and mean `lat` and `lng` per `zip_prefix`. Duplicates and outliers are included."""
    return (
        points.where(isnotnull(POINT_ZIP))
        .groupBy(col(POINT_ZIP).alias("zip_prefix"))
        .agg(
            count("*").alias("point_count"),
            mean_degrees(col(POINT_LAT)).alias("lat"),
            mean_degrees(col(POINT_LNG)).alias("lng"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
    )


def build_zip_lookup(points: DataFrame) -> DataFrame:
    """Compute the centroids once, as a lookup table for joins with customers and sellers."""
    return as_lookup(zip_centroids(points).drop("point_count"))


def empty_zip_lookup(spark: SparkSession) -> DataFrame:
    """Return an empty lookup table for jobs that need no distances. The optimizer eliminates joins against it."""
    return literal_frame(spark, [], "zip_prefix string, lat double, lng double").limit(
        0
    )


def join_zip_coordinates(df: DataFrame, centroids: DataFrame, role: str) -> DataFrame:
    """Add `<role>_lat` and `<role>_lng` for the `customer` or `seller` zip prefix; null if it is unknown."""
    join_key = f"{role}_zip_code_prefix"
    lookup = centroids.select("zip_prefix", "lat", "lng").toDF(
        join_key, f"{role}_lat", f"{role}_lng"
    )
    return df.join(lookup, join_key, "left")


def clean_zip_centroids(
    points: DataFrame, bounds: BoundingBox = SERVICE_AREA
) -> DataFrame:
    """Compute centroids from points within `bounds` only, and flag where this corrects an invalid raw centroid."""
    is_valid = within_bounds(POINT_LAT, POINT_LNG, bounds)
    centroids = zip_centroids(
        points.withColumn("valid", is_valid),
        valid_points=count_if("valid"),
        valid_lat=mean_degrees(when(col("valid"), col(POINT_LAT))),
        valid_lng=mean_degrees(when(col("valid"), col(POINT_LNG))),
    )
    raw_centroid_valid = within_bounds("lat", "lng", bounds)
    return centroids.select(
        "zip_prefix",
        "point_count",
        "valid_points",
        col("valid_lat").alias("lat"),
        col("valid_lng").alias("lng"),
        raw_centroid_valid.alias("plain_centre_valid"),
        (~raw_centroid_valid & (col("valid_points") > 0)).alias("recovered"),
    )


def zip_geometric_medians(points: DataFrame, tolerance: float = 0.009) -> DataFrame:
    """Return each prefix's geometric median (robust to outliers) and its mean distance to the points in degrees."""
    non_null_points = points.dropna(subset=[POINT_ZIP, POINT_LAT, POINT_LNG])
    coordinates = non_null_points.select(
        POINT_ZIP, col(POINT_LAT).cast("double"), col(POINT_LNG).cast("double")
    )
    initial_estimates = zip_centroids(non_null_points).drop("point_count")
    columns = ("zip_prefix", "x", "y")
    medians = geometric_medians(
        coordinates.toDF(*columns),
        initial_estimates.toDF(*columns),
        "zip_prefix",
        tolerance,
    )
    return medians.withColumnsRenamed(
        {"x": "lat", "y": "lng", "mean_offset": "mean_offset_deg"}
    )
