"""Tests for the late delivery model: backtest metrics and the logistic regression fit."""

from dataclasses import replace

import numpy as np
import pytest
from pytest import approx
from latemile.marts.features import FEATURES, order_features
from latemile.plans import model as queries
from latemile.plans.sql import statement
from latemile.schema import ORDERS
from latemile.sources.warehouse import Warehouse
from tests.support import sorted_rows, run_sql


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    return Warehouse(spark, str(tmp_path_factory.mktemp("trained")))


def roc_auc(predictions):
    late, on_time = (
        predictions.late_probability[predictions.is_late == label].to_numpy()
        for label in (1, 0)
    )
    return (np.sign(late[:, None] - on_time).mean() + 1) / 2


def test_backtest_metrics_are_null_for_months_without_both_classes(spark, odd_data):
    monthly_rows = sorted_rows(queries.late_model_backtest(spark, odd_data))
    assert [row[1:] for row in monthly_rows] == [
        (0, 0, 5, 2, None, None, None),
        (4, 2, 1, 0, None, None, None),
    ]


@pytest.mark.parametrize("tables", ["sample_data", "odd_data"])
def test_logistic_fit_matches_newtons_method(request, spark, tables):
    folder = request.getfixturevalue(tables)
    matrix = run_sql(folder, statement("feature_matrix"))
    values = np.array(matrix["features"].to_pylist())
    labels = matrix["is_late"].to_numpy()
    design = np.column_stack(
        [
            (values - values.mean(axis=0)) / (values.std(axis=0) + 1e-300),
            np.ones(len(labels)),
        ]
    )
    weights = 1 / (2 * np.bincount(labels)[labels])
    ridge = np.diag([0.01] * len(FEATURES) + [0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        hessian = (design.T * weights * probs * (1 - probs)) @ design + ridge
        coefficients -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + ridge @ coefficients
        )
    odds_ratios = dict(sorted_rows(queries.late_logistic_fit(spark, folder)))
    assert odds_ratios == approx(
        dict(zip([*FEATURES, "intercept"], np.exp(coefficients))), rel=2e-4
    )
