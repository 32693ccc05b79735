"""Experiments that fit multiple models: feature ablation, depth tuning and backtesting."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from itertools import product
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_if,
    desc,
    desc_nulls_last,
    explode_outer,
    lit,
    map_from_arrays,
    row_number,
)

from latemile.functions.delivery import DELIVERED_AT, PURCHASED_AT
from latemile.functions.timing import month_start
from latemile.model.dataset import (
    LABEL,
    TEST,
    TRAIN,
    median_distance,
    filter_usable_orders,
)
from latemile.model.forest import (
    ForestSettings,
    TrainingData,
    fit_forest,
    with_late_probability,
)
from latemile.model.tree_arrays import late_probabilities
from latemile.operators.classification import ranking_scores
from latemile.operators.combine import literal_frame, union_all
from latemile.operators.sampling import assign_stratified_splits
from latemile.session import run_concurrently
from latemile.sources.scratch import materialize

# The feature excluded from each variant.
ABLATIONS = {
    "same_state_only": "distance_km",
    "distance_only": "same_state",
    "both": None,
}
CANDIDATE_DEPTHS = (5, 10, 15)
FOLDS = 3
BACKTEST_MONTHS = 3
# Limit concurrency, since each running fit caches its own resampled copy of the training rows.
CONCURRENT_FITS = 3
MAX_CONCURRENT_ORDERS = 5_000_000


def distance_ablation(
    data: TrainingData, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return test metrics for forests trained with the same-state flag, the actual distance, or both."""
    spark = data.orders.sparkSession
    variants = {
        name: tuple(col for col in settings.features if col != dropped)
        for name, dropped in ABLATIONS.items()
    }
    metrics = _evaluate_trials(
        spark,
        list(variants.values()),
        lambda features: (data.fit(replace(settings, features=features)), data.test),
    )
    counts = (data.count(TRAIN), data.count(TEST), data.sizes[TEST].get(1, 0))
    trials = literal_frame(
        spark,
        [
            (trial, name, len(variants[name]), *counts)
            for trial, name in enumerate(variants)
        ],
        "trial int, variant string, feature_count int, train_orders bigint, test_orders bigint, test_late bigint",
    )
    ratio_columns = ["late_precision", "late_recall", "accuracy"]
    return (
        trials.join(metrics, "trial", "left").drop("trial").fillna(0.0, ratio_columns)
    )


def cross_validate_depths(
    data: TrainingData,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    num_folds: int = FOLDS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute the cross-validated ROC AUC of each depth on the training set and mark the best as `chosen`.

    Unlike MLlib's CrossValidator, this stratifies the folds, computes class weights per fit, and skips
    single-class folds. Ties go to the shallower forest. Depths whose forests fit in memory share a single
    fit per fold, trained at the largest of those depths.
    """
    spark = data.orders.sparkSession
    folds = assign_stratified_splits(
        data.train,
        LABEL,
        "order_id",
        dict.fromkeys(range(num_folds), 1 / num_folds),
        settings.seed,
        "fold",
    )
    depths = sorted(set(depths))
    train_class_counts = [
        sum(
            (
                Counter(folds.sizes[other])
                for other in range(num_folds)
                if other != fold
            ),
            Counter(),
        )
        for fold in range(num_folds)
    ]
    max_train_rows = max(counts.total() for counts in train_class_counts)
    shared_depths = [
        depth
        for depth in depths
        if replace(settings, max_depth=depth).fits_in_memory(max_train_rows)
    ]

    def predict_fold(trial: tuple[list[int], int]) -> DataFrame:
        depth_group, fold = trial
        is_held_out = F.col("fold") == fold
        fit_settings = replace(settings, max_depth=depth_group[-1])
        model = fit_forest(
            folds.frame.where(~is_held_out),
            train_class_counts[fold],
            data.fill,
            fit_settings,
        )
        if len(depth_group) > 1:
            *feature_stages, forest = model.stages
            df = PipelineModel(feature_stages).transform(folds.frame.where(is_held_out))
            probabilities = late_probabilities(spark, forest, depth_group)
        else:
            df = with_late_probability(model, folds.frame.where(is_held_out))
            probabilities = array("late_probability")
        by_depth = explode_outer(map_from_arrays(lit(depth_group), probabilities))
        return materialize(
            df.select("fold", LABEL, by_depth.alias("max_depth", "late_probability"))
        )

    groups = [
        group
        for group in (
            shared_depths,
            *([depth] for depth in depths[len(shared_depths) :]),
        )
        if group
    ]
    concurrency = max(
        min(CONCURRENT_FITS, MAX_CONCURRENT_ORDERS // max(max_train_rows, 1)), 1
    )
    scored = union_all(
        run_concurrently(
            spark, predict_fold, product(groups, range(num_folds)), at_most=concurrency
        )
    )
    candidates = literal_frame(
        spark,
        [(depth, data.count(TRAIN)) for depth in depths],
        "max_depth int, train_orders bigint",
    )
    rank_window = Window.orderBy(desc_nulls_last("mean_roc_area"), "max_depth")
    return (
        candidates.join(
            ranking_scores(scored, LABEL, "late_probability", ["max_depth", "fold"]),
            "max_depth",
            "left",
        )
        .groupBy("max_depth", "train_orders")
        .agg(
            avg("roc_area").alias("mean_roc_area"),
            F.min("roc_area").alias("min_roc_area"),
            F.max("roc_area").alias("max_roc_area"),
        )
        .withColumn("chosen", row_number().over(rank_window) == 1)
    )


def backtest(
    features: DataFrame,
    num_months: int = BACKTEST_MONTHS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run a walk-forward backtest and return metrics for each of the latest purchase months.

    A random split leaks future data. Here both the model and the imputed value for missing distances use only
    orders delivered before the month began. Metrics are null if the train or test set is missing a class.
    """
    spark = features.sparkSession
    orders = filter_usable_orders(features).withColumn(
        "month", month_start(F.col(PURCHASED_AT))
    )
    months = [
        row["month"]
        for row in orders.select("month")
        .distinct()
        .orderBy(desc("month"))
        .take(num_months)
    ]

    def is_delivered_before(cutoff: date) -> Column:
        return (F.col("month") < cutoff) & (F.col(DELIVERED_AT).cast("date") < cutoff)

    def count_orders(month: date) -> Row:
        is_train = is_delivered_before(month)
        is_test = F.col("month") == month
        is_late = F.col(LABEL) == 1
        return orders.agg(
            *map(count_if, (is_train, is_train & is_late, is_test, is_test & is_late))
        ).first()

    counts_by_month = dict(zip(months, run_concurrently(spark, count_orders, months)))

    def fit_month(month: date) -> tuple[PipelineModel, DataFrame] | None:
        train_orders, train_late, test_orders, test_late = counts_by_month[month]
        if not (0 < train_late < train_orders and 0 < test_late < test_orders):
            return None
        train = orders.where(is_delivered_before(month))
        model = fit_forest(
            train,
            {0: train_orders - train_late, 1: train_late},
            median_distance(train),
            settings,
        )
        return model, orders.where(F.col("month") == month)

    trials = literal_frame(
        spark,
        [(trial, month, *counts_by_month[month]) for trial, month in enumerate(months)],
        "trial int, month_start date, train_orders bigint, train_late bigint, test_orders bigint, test_late bigint",
    )
    return trials.join(
        _evaluate_trials(spark, months, fit_month), "trial", "left"
    ).drop("trial", "accuracy")


def _evaluate_trials(
    spark: SparkSession,
    trials: Sequence,
    fit: Callable[[Any], tuple[PipelineModel, DataFrame] | None],
) -> DataFrame:
    """Return metrics per `trial` index. `fit` returns a trial's model and test set, or None to skip it."""

    def predict_trial(index: int) -> DataFrame | None:
        fit_result = fit(trials[index])
        if fit_result is None:
            return None
        # Materialize each trial's predictions so its forest is not serialized into the other trials' tasks.
        scored = with_late_probability(*fit_result)
        return materialize(
            scored.select(lit(index).alias("trial"), LABEL, "late_probability")
        )

    trial_predictions = run_concurrently(
        spark, predict_trial, range(len(trials)), at_most=CONCURRENT_FITS
    )
    empty_df = literal_frame(
        spark, [], f"trial int, {LABEL} int, late_probability double"
    )
    scored = union_all([empty_df, *(df for df in trial_predictions if df is not None)])
    return ranking_scores(scored, LABEL, "late_probability", ["trial"]).select(
        "trial",
        "roc_area",
        F.col("precision").alias("late_precision"),
        F.col("recall").alias("late_recall"),
        "accuracy",
    )
