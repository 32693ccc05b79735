"""Model evaluation reports. Most take the predictions for the test set as input."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, try_divide, when

from latemile.functions.measures import ratio_or_zero
from latemile.model.dataset import LABEL, TEST, TRAIN
from latemile.model.forest import tree_sizes
from latemile.operators.classification import (
    classification_report,
    confusion_matrix,
    probability_bands,
    ranking_scores,
    threshold_sweep,
)
from latemile.operators.combine import literal_frame

CLASS_NAMES = ("on_time", "late")
THRESHOLD_STEP_PCT = 5
CALIBRATION_BIN_PCT = 10


def model_report(test_predictions: DataFrame) -> DataFrame:
    """Return precision, recall and F1 for on-time and late orders, plus accuracy and two averages."""
    return classification_report(
        confusion_matrix(test_predictions, LABEL, ["predicted_late"]), CLASS_NAMES
    )


def model_confusion(test_predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix as order counts per actual and predicted class."""
    return confusion_matrix(test_predictions, LABEL, ["predicted_late"]).select(
        col("actual").alias("actual_late"),
        col("predicted").alias("predicted_late"),
        col("count").alias("order_count"),
        F.sum("count").over(Window.partitionBy("actual")).alias("actual_total"),
    )


def alert_thresholds(
    test_predictions: DataFrame, step_pct: int = THRESHOLD_STEP_PCT
) -> DataFrame:
    """Return the flagged order count, precision and recall at each probability threshold."""
    return threshold_sweep(
        test_predictions, LABEL, "late_probability", step_pct
    ).select(
        "threshold_pct",
        col("rows").alias("test_orders"),
        col("positives").alias("test_late"),
        col("flagged").alias("flagged_orders"),
        col("caught").alias("caught_late"),
        ratio_or_zero("caught", "flagged").alias("late_precision"),
        ratio_or_zero("caught", "positives").alias("late_recall"),
    )


def calibration_curve(
    test_predictions: DataFrame, bin_pct: int = CALIBRATION_BIN_PCT
) -> DataFrame:
    """Compare the mean predicted probability with the observed late rate in each probability bin.

    Training with balanced classes inflates the probabilities; `calibration_gap` measures by how much.
    """
    bins = probability_bands(
        test_predictions, LABEL, "late_probability", range(0, 100, bin_pct)
    )
    global_window = Window.partitionBy()
    observed_rate = try_divide("positives", "rows")
    return bins.select(
        col("start_pct").alias("band_start_pct"),
        F.sum("rows").over(global_window).alias("test_orders"),
        F.sum("positives").over(global_window).alias("test_late"),
        col("rows").alias("order_count"),
        col("positives").alias("late_orders"),
        "mean_probability",
        observed_rate.alias("observed_late_rate"),
        (col("mean_probability") - observed_rate).alias("calibration_gap"),
    )


def metrics_by_split(predictions: DataFrame, model: PipelineModel) -> DataFrame:
    """Return train and test metrics along with tree sizes, to help diagnose overfitting.

    Tree sizes are null unless the training set contains both classes, as no tree can be grown otherwise.
    """
    splits = literal_frame(
        predictions.sparkSession, [(TRAIN,), (TEST,)], "split string"
    )
    metrics = splits.join(
        ranking_scores(predictions, LABEL, "late_probability", ["split"]),
        "split",
        "left",
    )
    has_both_classes = bool_or((col("split") == TRAIN) & isnotnull("roc_area")).over(
        Window.partitionBy()
    )
    mean_leaves, max_depth = tree_sizes(model)
    return metrics.fillna(
        0, ["positives", "negatives", "precision", "recall", "accuracy"]
    ).select(
        "split",
        (col("positives") + col("negatives")).alias("order_count"),
        col("positives").alias("late_orders"),
        "roc_area",
        col("precision").alias("late_precision"),
        col("recall").alias("late_recall"),
        "accuracy",
        when(has_both_classes, mean_leaves).alias("mean_leaves"),
        when(has_both_classes, max_depth).alias("max_depth"),
    )
