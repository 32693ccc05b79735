"""Logistic regression as an interpretable complement to the forest: each feature's effect on the odds of lateness."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    stddev_pop,
    struct,
)

from latemile.marts.features import FEATURES
from latemile.model.dataset import (
    LABEL,
    class_weights,
    median_distance,
    impute_distance,
    filter_usable_orders,
)
from latemile.operators.combine import literal_frame

# L2 regularisation strength: adds 0.5 * RIDGE_PENALTY * the sum of squared coefficients to the loss.
RIDGE_PENALTY = 0.01
ODDS_SCHEMA = "term string, odds_ratio double"


def odds_ratios(features: DataFrame, ridge_penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Return each feature's odds ratio per standard deviation, plus the exponentiated `intercept`.

    Uses balanced class weights and returns no rows if a class is missing. Features are scaled by the population
    standard deviation, whereas MLlib's StandardScaler uses the sample one. `features` is scanned several times.
    """
    orders = impute_distance(filter_usable_orders(features), median_distance(features))
    orders = orders.select(LABEL, *(col(name).cast("double") for name in FEATURES))
    order_count, late_count, *moments = orders.agg(
        count("*"),
        count_if(col(LABEL) == 1),
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        ),
    ).first()
    if not 0 < late_count < order_count:
        return literal_frame(features.sparkSession, [], ODDS_SCHEMA)

    weights = class_weights({0: order_count - late_count, 1: late_count})
    train = orders.select(
        LABEL,
        get(lit([weights[0], weights[1]]), LABEL).alias("weight"),
        array_to_vector(array(*map(_standardise, FEATURES, moments))).alias("features"),
    )
    model = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        regParam=ridge_penalty,
        standardization=False,
        tol=1e-9,
        maxIter=500,
    ).fit(train)
    ratios = np.exp([*model.coefficients.toArray(), model.intercept]).tolist()
    return literal_frame(
        features.sparkSession, zip([*FEATURES, "intercept"], ratios), ODDS_SCHEMA
    )


def _standardise(name: str, moments: Row) -> Column:
    mean, stddev, has_variance = moments
    return (col(name) - mean) / stddev if has_variance else lit(0.0)
