"""Single-stream aggregate tables. Each uses the same expressions as its batch equivalent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from latemile.functions.delivery import DELIVERED_AT, is_delivered
from latemile.functions.geo import within_bounds
from latemile.marts.deliveries import with_lateness
from latemile.marts.reviews import dedupe_review_ids
from latemile.marts.zips import zip_centroids
from latemile.operators.dedupe import latest_per_key
from latemile.reports.lateness import late_rate
from latemile.sources.warehouse import Warehouse
from latemile.streaming.runner import upsert_streaming_aggregate

ORDER_STATE_TABLE = "live_orders"
UNIQUE_REVIEWS_TABLE = "live_reviews"
DAILY_LATE_RATE_TABLE = "live_daily_late_rate"
ZIP_CENTROIDS_TABLE = "live_zip_centroids"


def maintain_order_state(
    updates: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each order's latest update and late flag, handling duplicate and out-of-order updates."""
    latest_df = with_lateness(
        latest_per_key(updates.drop("received_at"), ["order_id"], "update_id")
    )
    return upsert_streaming_aggregate(
        latest_df, ["order_id"], target, ORDER_STATE_TABLE, every
    )


def maintain_unique_reviews(
    reviews: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate by review ID, keeping the earliest row regardless of arrival order, and count the rows per ID."""
    deduped_df = dedupe_review_ids(reviews, rows_seen=count("*"))
    return upsert_streaming_aggregate(
        deduped_df, ["review_id"], target, UNIQUE_REVIEWS_TABLE, every
    )


def maintain_daily_late_rate(
    orders: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the delivery count, late rate and maximum delay for each delivery date."""
    daily_df = (
        with_lateness(orders.where(is_delivered() & isnotnull(DELIVERED_AT)))
        .groupBy(col(DELIVERED_AT).cast("date").alias("delivery_day"))
        .agg(*late_rate(), F.max("delivery_delay_days").alias("max_delay_days"))
        .withColumnRenamed("order_count", "delivered_orders")
    )
    return upsert_streaming_aggregate(
        daily_df, ["delivery_day"], target, DAILY_LATE_RATE_TABLE, every
    )


def maintain_zip_centroids(
    points: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the unweighted centroid of each zip prefix and flag whether it is within bounds."""
    centroids_df = zip_centroids(points).withColumn(
        "centre_valid", within_bounds("lat", "lng")
    )
    return upsert_streaming_aggregate(
        centroids_df, ["zip_prefix"], target, ZIP_CENTROIDS_TABLE, every
    )
