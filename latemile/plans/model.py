"""Queries that prepare training data, and fit, evaluate and apply the late delivery model.

Training is deterministic, so queries that fit the model independently all get the same model.
"""

from pyspark.sql import DataFrame, SparkSession

from latemile.jobs import model as jobs
from latemile.marts import features
from latemile.marts.marketplace import Marketplace
from latemile.marts.zips import build_zip_lookup
from latemile.model import dataset, evaluation, experiments, forest, logistic
from latemile.reports import sellers
from latemile.sources.scratch import materialize
from latemile.sources.warehouse import Warehouse


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of delivered orders with their customer, product and seller attributes."""
    return features.order_lines(Marketplace.at(spark, data_dir))


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: each delivered order's size, cost, timing, distance and late label."""
    return features.order_features(Marketplace.at(spark, data_dir))


def seller_history_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time late rate of each order's sellers, using only deliveries known at purchase."""
    marketplace = Marketplace.at(spark, data_dir)
    return sellers.seller_history(marketplace.orders, marketplace.items)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input: 11 numeric features per order, with missing distances imputed with the median."""
    return dataset.feature_matrix(_materialize_features(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 80/20 train/test split of the orders, stratified by the late label."""
    labelled = features.order_features_without_distance(Marketplace.at(spark, data_dir))
    materialized = materialize(
        labelled.select("order_id", dataset.LABEL, "estimated_delivery_days")
    )
    return dataset.split_orders(materialized).frame.select(
        "order_id", dataset.LABEL, "split"
    )


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance of the train and test sets, and the weights that correct for class imbalance."""
    return dataset.class_balance(
        features.order_features_without_distance(Marketplace.at(spark, data_dir))
    )


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate the model, and return its predictions for all usable orders."""
    target = Warehouse.scratch(spark)
    jobs.train_model(Warehouse(spark, data_dir), target, target.path("model"))
    return target.read(jobs.PREDICTIONS_TABLE)


def late_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's precision, recall and F1 per class on the test set."""
    return evaluation.model_report(_predict_test_set(spark, data_dir))


def late_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's confusion matrix on the test set."""
    return evaluation.model_confusion(_predict_test_set(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trade-off between recall and false positives at each alert threshold."""
    return evaluation.alert_thresholds(_predict_test_set(spark, data_dir))


def late_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed late rates on the test set, in ten bins."""
    return evaluation.calibration_curve(_predict_test_set(spark, data_dir))


def fully_grown_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the train and test metrics of a saved forest of fully grown trees, to measure overfitting."""
    target = Warehouse.scratch(spark)
    jobs.train_model(
        Warehouse(spark, data_dir), target, target.path("model"), forest.FULLY_GROWN
    )
    return evaluation.metrics_by_split(
        target.read(jobs.PREDICTIONS_TABLE),
        forest.load_model(spark, target.path("model")),
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by importance."""
    return forest.feature_importances(spark, _load_training_data(spark, data_dir).fit())


def score_unshipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the late delivery risk of each unshipped order with a saved model."""
    marketplace = Marketplace.at(spark, data_dir)
    target = Warehouse.scratch(spark)
    zip_lookup = build_zip_lookup(marketplace.points)
    jobs.fit_and_save(
        forest.TrainingData.from_tables(marketplace, zip_lookup), target.path("model")
    )
    jobs.score_unshipped(marketplace.store, target, target.path("model"), zip_lookup)
    return target.read(jobs.UNSHIPPED_RISK_TABLE)


def distance_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shipping distance with the same-state flag as a predictor of lateness."""
    return experiments.distance_ablation(_load_training_data(spark, data_dir))


def forest_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation metrics for three tree depths, and the selected depth."""
    target = Warehouse.scratch(spark)
    jobs.tune_model(Warehouse(spark, data_dir), target, target.path("model"))
    return target.read(jobs.DEPTH_SEARCH_TABLE)


def late_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model on each of the last three months, training only on earlier outcomes."""
    return experiments.backtest(_materialize_features(spark, data_dir))


def late_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odds ratio of each feature in a logistic regression model of lateness."""
    return logistic.odds_ratios(_materialize_features(spark, data_dir))


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(order_features(spark, data_dir))


def _load_training_data(spark: SparkSession, data_dir: str) -> forest.TrainingData:
    return forest.TrainingData.from_tables(Marketplace.at(spark, data_dir))


def _predict_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _load_training_data(spark, data_dir)
    return forest.predictions(data.fit(), data.test)
