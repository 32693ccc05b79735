"""Tests for the rule ensemble on synthetic features and the quality classifier on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, struct, when

from latemile.llm import queries
from latemile.llm.quality_classifier import (
    filter_quality,
    fit_quality_model,
    score_quality,
)
from latemile.llm.rule_ensemble import (
    Condition,
    EnsembleSettings,
    RuleEnsemble,
    evaluate_rule,
    fit_lasso_logistic,
)
from latemile.llm.training_sample import binary_labels, sample_labelled_documents
from latemile.operators.combine import literal_frame
from tests.llm.support import documents, edge_case_documents, stored_rows, uses_python
from tests.support import rows_by_key, executed_plan, sorted_rows


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design_matrix = np.column_stack([np.ones(2000), rng.random((2000, 30)) < 0.4])
    labels = rng.random(2000) < 1 / (
        1 + np.exp(1 - 3 * design_matrix[:, 1] + 2 * design_matrix[:, 2])
    )
    weights = fit_lasso_logistic(design_matrix, labels, penalty=0.02)
    gradient = (
        design_matrix.T @ (1 / (1 + np.exp(-design_matrix @ weights)) - labels) / 2000
    )
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        gradient[:3] == pytest.approx([0, -0.02, 0.02], abs=1e-4)
        and np.abs(gradient[3:]).max() < 0.02
    )


def test_ensemble_learns_conjunction_with_few_rules_and_spark_scores_match(spark):
    features = dict(zip("abcdef", np.random.default_rng(0).random((6, 4000))))
    labels = ((features["a"] > 0.5) & (features["b"] <= 0.3)).astype(int)
    train_features = {name: values[:3000] for name, values in features.items()}
    model = RuleEnsemble.fit(
        train_features, labels[:3000], EnsembleSettings(penalty=0.005)
    )
    assert len(model.weights) <= 8 and " and " in str(model)
    log_odds = model.intercept + sum(
        weight * evaluate_rule(rule, features) for rule, weight in model.weights.items()
    )
    assert ((log_odds > 0) == labels)[3000:].mean() > 0.99
    scores_df = spark.createDataFrame(pa.table(features)).select(
        model.probability(struct(*features))
    )
    assert scores_df.toArrow()[0].to_numpy() == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_query_is_accurate_on_held_out_documents(spark, sample_data):
    df = queries.quality_scores(spark, sample_data)
    assert not uses_python(df) and "Exchange" not in executed_plan(df)
    scores = rows_by_key(df, "doc_id")
    assert scores.keys() == {row["doc_id"] for row in stored_rows(sample_data)}
    for doc_id, row in scores.items():
        assert (row["held_out"], row["predicted"]) == (
            zlib.crc32(b"%d" % doc_id) % 5 == 0,
            row["score"] >= 0.3,
        )
    test_labels = [
        label
        for label in stored_rows(sample_data, "labels")
        if scores[label["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                scores[label["doc_id"]]["predicted"] == label["quality"]
                for label in test_labels
            ]
        )
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tiny_data, tmp_path):
    queries.read_table(spark, tiny_data, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = when(expr("crc32(string(doc_id)) % 5 = 0"), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = queries.read_table(spark, tiny_data, "labels")
    labels_df.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.train_quality_model(
        spark, str(tmp_path)
    ) == queries.train_quality_model(spark, tiny_data)


def test_sample_respects_size_limits_and_skips_invalid_labels(spark):
    df = documents(spark, [(doc_id, "x" * 10) for doc_id in (*range(300), 0)])
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(3, 500)),
        (0, 0),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    labels_df = binary_labels(
        literal_frame(spark, label_rows, "doc_id bigint, good int"), "good"
    )
    full_sample = rows_by_key(
        sample_labelled_documents(df, labels_df, 1000, seed=0), "doc_id"
    )
    assert len(full_sample) == 298 and full_sample[0]["label"] == 1
    assert sample_labelled_documents(df, labels_df, 20, seed=0).count() == 20
    assert (
        sample_labelled_documents(df, labels_df, 200, seed=0, max_bytes=1505).count()
        == 150
    )
    assert sample_labelled_documents(
        df, labels_df, 200, seed=0, max_bytes=1000
    ).isEmpty(), "each text is too large a share"


def test_handles_edge_case_rows(spark):
    df = edge_case_documents(spark)
    model = RuleEnsemble(-5, {(Condition("word_count", True, 2),): 10})
    scored_df = score_quality(df, model)
    assert scored_df.columns == df.columns
    expected_ids = [(4,), (4,), (6,), (None,)]
    assert (
        sorted_rows(scored_df.where("score > 0.5").select("doc_id")) == expected_ids
        and scored_df.where("score < 0.5").count() == 4
    )
    filtered_df = filter_quality(df, model, 0.5)
    assert (
        filtered_df.dtypes == df.dtypes
        and sorted_rows(filtered_df.select("doc_id")) == expected_ids
    )


@pytest.mark.parametrize("marks, expected", [([], 0.5), ([(1, 1), (4, 1)], 0.75)])
def test_score_is_constant_for_empty_or_single_class_labels(spark, marks, expected):
    df = edge_case_documents(spark).where("doc_id < 5")
    model = fit_quality_model(
        df, literal_frame(spark, marks, "doc_id bigint, label int")
    )
    assert sorted_rows(score_quality(df, model).select("score").distinct()) == [
        (pytest.approx(expected),)
    ]
    assert score_quality(documents(spark, []), model).isEmpty()
