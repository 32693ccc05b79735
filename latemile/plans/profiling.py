"""Queries that profile the source tables and the order features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from latemile.marts.features import (
    FEATURES,
    order_features,
    order_features_without_distance,
)
from latemile.marts.marketplace import Marketplace
from latemile.model.dataset import filter_usable_orders
from latemile.operators import profile
from latemile.operators.combine import union_all
from latemile.operators.distribution import median
from latemile.reports import features
from latemile.reports.tables import dominant_keys, profile_tables
from latemile.schema import SOURCE_TABLES
from latemile.sources.scratch import materialize
from latemile.sources.warehouse import Warehouse

ORDERS_BY_STATE_SQL = """
    SELECT customer_state, order_status, count(*) AS order_count
    FROM {shop_orders} JOIN {customers} USING (customer_id)
    GROUP BY customer_state, order_status
"""


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each source table, as a smoke test that all are readable."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        profile.shape(warehouse.read(table.name)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in SOURCE_TABLES
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, null and distinct counts of every source column."""
    return profile_tables(Warehouse(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zips, sellers and products that account for at least 1% of rows."""
    return dominant_keys(Marketplace.at(spark, data_dir))


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per status, most frequent first, to reveal null and misspelt statuses."""
    counts = profile.value_counts(
        Marketplace.at(spark, data_dir).orders, "order_status", keep_nulls=True
    )
    return counts.withColumnRenamed("count", "order_count")


def orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer state and status, using Spark SQL."""
    return Marketplace.at(spark, data_dir).sql(ORDERS_BY_STATE_SQL)


def label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of late and on-time orders. The larger is the majority-class baseline accuracy."""
    shares = profile.class_shares(
        order_features_without_distance(Marketplace.at(spark, data_dir)), "is_late"
    )
    return shares.withColumnRenamed("count", "order_count")


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per feature before imputation."""
    return profile.null_profile(
        order_features(Marketplace.at(spark, data_dir)).select(*FEATURES)
    )


def median_order_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median shipping distance across orders, which is used to impute missing distances."""
    return median(order_features(Marketplace.at(spark, data_dir)), "distance_km")


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and approximate quartiles of each feature."""
    return features.feature_quartiles(order_features(Marketplace.at(spark, data_dir)))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise feature correlations, and each feature's correlation with the late label."""
    return features.feature_correlations(
        order_features(Marketplace.at(spark, data_dir))
    )


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each individual feature separates late from on-time orders."""
    return features.feature_separation(order_features(Marketplace.at(spark, data_dir)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift per purchase month, relative to all earlier orders."""
    return features.feature_drift(
        materialize(
            filter_usable_orders(order_features(Marketplace.at(spark, data_dir)))
        )
    )


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of two heuristic baselines that a model must outperform."""
    return features.baseline_report(
        order_features_without_distance(Marketplace.at(spark, data_dir))
    )
