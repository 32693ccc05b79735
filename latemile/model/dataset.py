"""Prepare training data from order features: filtering, distance imputation, train/test split and class weights."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, isnotnull, isnull, lit, when

from latemile.marts.features import FEATURES
from latemile.operators.distribution import median
from latemile.operators.sampling import (
    SplitResult,
    rows_for_fraction,
    assign_stratified_splits,
)

LABEL = "is_late"
TRAIN = "train"
TEST = "test"

# Hold out 20% of the orders. The split and the random forest use the same seed.
TEST_SHARE = 0.2
SEED = 42


def filter_usable_orders(features: DataFrame) -> DataFrame:
    """Keep orders with non-null purchase and estimated delivery timestamps, as these cannot be imputed."""
    return features.where(isnotnull("estimated_delivery_days"))


def median_distance(features: DataFrame) -> float:
    """Return the fill value for missing distances: the exact median of the non-null ones, or 0 if there are none."""
    return median(features, "distance_km").first()["median"] or 0.0


def impute_distance(features: DataFrame, fill_value: float) -> DataFrame:
    """Replace null distances with `fill_value` and flag the imputed rows in `distance_filled`."""
    return features.withColumn("distance_filled", isnull("distance_km")).fillna(
        {"distance_km": fill_value}
    )


def feature_matrix(features: DataFrame) -> DataFrame:
    """Return each usable order's feature array, with no missing values, and its label. `features` is scanned twice."""
    feature_array = array(*(col(name).cast("double") for name in FEATURES)).alias(
        "features"
    )
    imputed = impute_distance(filter_usable_orders(features), median_distance(features))
    return imputed.select("order_id", feature_array, "distance_filled", LABEL)


def split_orders(
    features: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> SplitResult:
    """Assign each usable order to a stratified `split`. The test set gets exactly its fraction of each class."""
    fractions = {TEST: test_fraction, TRAIN: 1 - test_fraction}
    return assign_stratified_splits(
        filter_usable_orders(features), LABEL, "order_id", fractions, seed, "split"
    )


def class_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Return balanced class weights: every class has equal total weight, and row weights sum to the row count."""
    return {
        label: sum(class_counts.values()) / (len(class_counts) * count)
        for label, count in class_counts.items()
    }


def class_balance(features: DataFrame, test_fraction: float = TEST_SHARE) -> DataFrame:
    """Return the count and share of each class in each split, and its training weight.

    All values are derived from the class counts, so the split itself does not need to be computed.
    """
    test_count = rows_for_fraction(col("count"), lit(test_fraction))
    class_counts = (
        filter_usable_orders(features)
        .groupBy(LABEL)
        .count()
        .withColumns({TEST: test_count, TRAIN: col("count") - test_count})
        .unpivot(LABEL, [TRAIN, TEST], "split", "order_count")
        .where(col("order_count") > 0)
    )
    order_count = col("order_count")
    split_window = Window.partitionBy("split")
    return class_counts.select(
        "split",
        LABEL,
        order_count,
        (order_count / F.sum(order_count).over(split_window)).alias("class_share"),
        when(
            col("split") == TRAIN, avg(order_count).over(split_window) / order_count
        ).alias("class_weight"),
    )
