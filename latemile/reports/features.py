"""Exploratory analysis of the order features before model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    col,
    count_if,
    lit,
    ln,
    posexplode,
    when,
    zeroifnull,
)

from latemile.functions.delivery import PURCHASED_AT
from latemile.functions.timing import month_start
from latemile.marts.features import FEATURES
from latemile.operators.classification import (
    class_scores,
    confusion_matrix,
    ranking_scores,
)
from latemile.operators.combine import literal_frame
from latemile.operators.distribution import (
    correlations,
    quantile_bin_edges,
    approx_percentiles,
)
from latemile.operators.profile import unpivot_columns

DRIFT_BINS = 10
# Added to each bin count to keep the population stability index finite when a bin is empty in one group.
DRIFT_SMOOTHING = 0.5


def feature_quartiles(features: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quartiles of every feature in a single pass."""
    quartiles = approx_percentiles(
        unpivot_columns(features, FEATURES, "double"), "value", ["column_name"]
    )
    return _fill_missing_features(quartiles, ["value_count"]).withColumnsRenamed(
        {"min": "min_value", "max": "max_value"}
    )


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the features and the `is_late` label."""
    pairs = correlations(features, [*FEATURES, "is_late"])
    return pairs.withColumnsRenamed({"column_a": "feature_a", "column_b": "feature_b"})


def feature_separation(features: DataFrame) -> DataFrame:
    """Compute the univariate ROC AUC of each feature. An AUC below 0.5 means that low values predict lateness.

    Distances are rounded to the nearest metre so that floating-point noise does not break ties.
    """
    rounded = features.withColumn("distance_km", F.round("distance_km", 3))
    unpivoted = unpivot_columns(rounded, FEATURES, "double", keep=["is_late"])
    scores = ranking_scores(unpivoted, "is_late", "value", ["column_name"]).select(
        "column_name",
        col("positives").alias("late_orders"),
        col("negatives").alias("on_time_orders"),
        "roc_area",
    )
    return _fill_missing_features(scores, ["late_orders", "on_time_orders"])


def feature_drift(features: DataFrame, num_bins: int = DRIFT_BINS) -> DataFrame:
    """Compute the population stability index (PSI) per feature and purchase month, against all earlier orders.

    A PSI above about 0.25 suggests retraining a model fitted on the earlier orders. Uses quantile bins over all orders,
    plus one bin for nulls. `purchase_month` is excluded because it always drifts. `features` is scanned twice.
    """
    with_month = features.withColumns(
        {
            "distance_km": F.round("distance_km", 3),
            "month_start": month_start(col(PURCHASED_AT)),
        }
    )
    cols = [name for name in FEATURES if name != "purchase_month"]
    unpivoted = unpivot_columns(
        with_month, cols, "double", keep=["month_start"]
    ).withColumnRenamed("column_name", "feature")
    # Small enough to broadcast: one row per feature.
    bin_edges = broadcast(quantile_bin_edges(unpivoted, "value", num_bins, ["feature"]))
    bin_index = zeroifnull(
        array_size(F.filter("edges", lambda edge: edge <= col("value")))
    )
    bin_counts = (
        unpivoted.join(bin_edges, "feature", "left")
        .withColumn("bin", bin_index)
        .groupBy("feature", "month_start")
        .agg(
            array(*(count_if(col("bin") == i) for i in range(num_bins + 1))).alias(
                "counts"
            )
        )
        .select("feature", "month_start", posexplode("counts").alias("bin", "current"))
    )
    cumulative_window = Window.partitionBy("feature", "bin").orderBy("month_start")
    month_window = Window.partitionBy("feature", "month_start")
    with_baseline = bin_counts.withColumn(
        "earlier", F.sum("current").over(cumulative_window) - col("current")
    )

    def smoothed_proportion(column: str) -> Column:
        return (col(column) + DRIFT_SMOOTHING) / F.sum(
            col(column) + DRIFT_SMOOTHING
        ).over(month_window)

    actual = smoothed_proportion("current")
    expected = smoothed_proportion("earlier")
    psi_terms = with_baseline.where("current + earlier > 0").withColumn(
        "term", (actual - expected) * ln(actual / expected)
    )
    return psi_terms.groupBy("feature", "month_start").agg(
        F.sum("current").alias("month_orders"),
        F.sum("earlier").alias("earlier_orders"),
        when(F.sum("earlier") > 0, F.sum("term")).alias("stability_index"),
    )


def baseline_report(features: DataFrame) -> DataFrame:
    """Evaluate two baseline classifiers: always on time, and late whenever seller and customer states differ."""
    baselines = {"always_on_time": lit(0), "other_state": 1 - col("same_state")}
    return class_scores(
        confusion_matrix(features.withColumns(baselines), "is_late", list(baselines))
    )


def _fill_missing_features(results: DataFrame, count_cols: list[str]) -> DataFrame:
    """Return one row per `feature`, with zero counts for features that have no values."""
    all_features = literal_frame(results.sparkSession, zip(FEATURES), "feature string")
    return all_features.join(
        results.withColumnRenamed("column_name", "feature"), "feature", "left"
    ).fillna(0, count_cols)
