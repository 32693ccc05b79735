"""Data quality reports for the distance feature, and geographic clustering of customers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from latemile.functions.delivery import arrived_late, is_delivered
from latemile.functions.geo import within_bounds
from latemile.functions.measures import total
from latemile.marts.marketplace import Marketplace
from latemile.marts.routes import COORDINATES, ZIP_COLUMNS, order_legs
from latemile.operators.combine import literal_frame
from latemile.operators.distribution import QUARTILES, describe
from latemile.operators.ordering import top_rows
from latemile.operators.sampling import repartition_deterministically
from latemile.sources.scratch import ScratchTable

LONGEST_ROUTES = 5
DELIVERY_ZONES = 20
ZONE_SEED = 42


def describe_distances(routes: DataFrame) -> DataFrame:
    """Compute exact statistics of item distances before (`raw`) and after (`masked`) masking invalid values."""
    distances = routes.select(
        col("raw_distance_km").alias("raw"), col("distance_km").alias("masked")
    )
    stats = describe(
        distances.unpivot([], distances.columns, "stage", "km"), "km", ["stage"]
    )
    stats_km = stats.withColumnsRenamed(
        {name: f"{name}_km" for name in ("mean", "stddev", "min", "max", *QUARTILES)}
    )
    all_stages = literal_frame(
        routes.sparkSession, zip(distances.columns), "stage string"
    )
    return all_stages.join(stats_km, "stage", "left").fillna({"value_count": 0})


def longest_routes(routes: DataFrame, limit: int = LONGEST_ROUTES) -> DataFrame:
    """Return the longest routes before masking to expose bad coordinates. Ranks by distance rounded to the metre."""
    routes_with_distance = routes.where(isnotnull("raw_distance_km")).select(
        "order_id", "order_item_id", *ZIP_COLUMNS, *COORDINATES, "raw_distance_km"
    )
    sort_keys = [F.round("raw_distance_km", 3).desc(), "order_id", "order_item_id"]
    return top_rows(routes_with_distance, sort_keys, limit, "route_rank")


def route_diagnostics(marketplace: Marketplace, zip_centroids: DataFrame) -> DataFrame:
    """Return a single row counting routes and orders that have no distance due to missing or invalid coordinates."""
    route_conditions = {
        "route_count": lit(True),
        "bad_customer_coords": ~col("customer_valid"),
        "bad_seller_coords": ~col("seller_valid"),
        "masked_routes": isnotnull("raw_distance_km") & isnull("distance_km"),
    }
    per_order = (
        order_legs(marketplace, zip_centroids)
        .groupBy("order_id")
        .agg(
            *(
                F.sum(when(condition, col("items"))).alias(name)
                for name, condition in route_conditions.items()
            ),
            count("distance_km").alias("measured_legs"),
        )
    )
    return per_order.agg(
        *(total(name).alias(name) for name in route_conditions),
        count("*").alias("order_count"),
        count_if(col("measured_legs") == 0).alias("orders_without_distance"),
    ).select(
        marketplace.points.agg(count("*")).scalar().alias("point_count"),
        zip_centroids.agg(count("*")).scalar().alias("zip_count"),
        "*",
    )


def delivery_zones(
    marketplace: Marketplace,
    zip_centroids: DataFrame,
    num_zones: int = DELIVERY_ZONES,
    seed: int = ZONE_SEED,
) -> DataFrame:
    """Return the order count, late order count and delivery zone of each in-bounds zip prefix with deliveries.

    Zones are k-means clusters. Clustering zip prefixes weighted by order count gives the same
    centroids as clustering individual orders, while keeping the input size bounded.
    """
    orders_by_zip = (
        marketplace.orders.where(is_delivered())
        .join(marketplace.customers, "customer_id")
        .groupBy(col("customer_zip_code_prefix").alias("zip_prefix"))
        .agg(
            count("*").alias("order_count"),
            count_if(arrived_late()).alias("late_orders"),
        )
    )
    zip_stats = ScratchTable(
        zip_centroids.where(within_bounds("lat", "lng")).join(
            orders_by_zip, "zip_prefix"
        )
    )
    if not zip_stats.measured["rows"]:
        return zip_stats.frame.withColumns(
            {"zone_id": lit(0), "zone_lat": col("lat"), "zone_lng": col("lng")}
        )

    points = zip_stats.frame.withColumn(
        "features", array_to_vector(array("lat", "lng"))
    )
    kmeans = KMeans(
        k=num_zones,
        seed=seed,
        weightCol="order_count",
        predictionCol="zone_id",
        tol=1e-6,
        maxIter=500,
    )
    model = kmeans.fit(
        repartition_deterministically(points, "zip_prefix", zip_stats.measured["rows"])
    )
    zone_centroids = literal_frame(
        marketplace.spark,
        [
            (zone_id, *centroid.tolist())
            for zone_id, centroid in enumerate(model.clusterCenters())
        ],
        "zone_id int, zone_lat double, zone_lng double",
    )
    clustered = model.transform(points).join(zone_centroids, "zone_id")
    return clustered.select(*zip_stats.frame.columns, *zone_centroids.columns)
