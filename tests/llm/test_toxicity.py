"""Tests for the CNN toxicity classifier and threshold calibration. The "toxic" phrases are harmless and synthetic."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from latemile.llm import queries
from latemile.llm.batches import Ragged
from latemile.llm.text_cnn import NetworkSettings, TextCnn, compute_gradients, train
from latemile.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_toxicity,
)
from latemile.operators.combine import literal_frame
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    stored_rows,
)
from tests.support import rows_by_key, sorted_rows

LABELS = "doc_id bigint, label int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    settings = NetworkSettings(dimensions=3, widths=(3,), filters_per_width=4)
    params = [rng.normal(0, 0.5, shape) for shape in ((7, 3), (3, 3, 4), 4, 4, 1)]
    params[0][-1] = 0
    embedding_indices = rng.integers(6, size=(5, 2))
    texts = [[0, 1, 2, 3, 1], [4], [], [2, 0, 4]]
    labels = np.array([1, 0, 1, 0])

    def compute_loss():
        embeddings, kernel, filter_bias, output_weights, output_bias = params
        total = 0
        for text, label in zip(texts, labels):
            vectors = np.vstack(
                [embeddings[embedding_indices[text]].sum(axis=1), np.zeros((2, 3))]
            )
            conv_outputs = [
                np.einsum("sd,sdf->f", vectors[i : i + 3], kernel) + filter_bias
                for i in range(len(text))
            ]
            log_odds = (
                np.max([np.zeros(4), *conv_outputs], axis=0) @ output_weights
                + output_bias[0]
            )
            total += np.logaddexp(0, -log_odds if label else log_odds)
        return total / len(texts)

    batch = Ragged.from_arrow(pa.array(texts))
    (sparse_indices, sparse_grads), dense_grads = compute_gradients(
        TextCnn(settings, np.arange(6), *params), embedding_indices, batch, labels
    )
    embedding_grads = np.zeros((7, 3))
    np.add.at(embedding_grads, sparse_indices, sparse_grads)
    for param, grad in zip(params, [embedding_grads[:-1], *dense_grads]):
        for index in np.ndindex(grad.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-5
            )


def test_wide_filters_learn_word_order_and_detect_phrases_in_long_texts():
    rng = random.Random(0)
    filler = random_text(0, 30).split()

    def make_text(phrase, prefix_words=6):
        return " ".join(
            [
                *rng.choices(filler, k=prefix_words),
                phrase,
                *rng.choices(filler, k=rng.randint(0, 6)),
            ]
        )

    phrases = ["pickle sour", "sour pickle"]
    model = train(
        pa.array([make_text(phrase) for phrase in phrases * 200]), np.arange(400) % 2
    )
    test_texts = [make_text(phrase) for phrase in phrases * 50] + [
        make_text(phrase.upper() + "!", 100_000) for phrase in phrases
    ]
    assert ((model.predict(pa.array(test_texts)) >= 0.7) == np.arange(102) % 2).all()
    assert model.predict(pa.array([f"{filler[0]} sour", f"pickle {filler[1]}"]))[
        0
    ] == pytest.approx(model.predict(pa.array([f"{filler[0]} sour"]))[0], abs=1e-5)


def test_query_is_accurate_on_held_out_documents(spark, sample_data):
    scores = rows_by_key(queries.toxicity_scores(spark, sample_data), "doc_id")
    assert scores.keys() == {row["doc_id"] for row in stored_rows(sample_data)}
    for doc_id, row in scores.items():
        assert (row["held_out"], row["predicted"]) == (
            zlib.crc32(b"%d" % doc_id) % 3 == 1,
            row["score"] >= 0.7,
        )
    test_labels = [
        label
        for label in stored_rows(sample_data, "labels")
        if scores[label["doc_id"]]["held_out"]
    ]
    toxic, predicted = np.array(
        [
            (label["toxic"], scores[label["doc_id"]]["predicted"])
            for label in test_labels
        ]
    ).T
    assert predicted[toxic == 1].mean() > 0.8 and predicted[toxic == 0].mean() < 0.03


def test_calibration_selects_optimal_threshold_nearest_default_per_language(spark):
    groups = [
        ("low", 0.1, 0.35),
        ("high", 0.855, 1.0),
        ("apart", 0.0, 0.99),
        (None, 0.1, 0.2),
    ]
    rows = [
        (lang, score, label)
        for lang, *class_scores in groups
        for label, score in enumerate(class_scores)
    ] * 5
    rows += [("rare", 0.1, 0), ("rare", 0.2, 1)]
    score_rows = [(doc_id, lang, score) for doc_id, (lang, score, _) in enumerate(rows)]
    scores_df = literal_frame(
        spark, score_rows, "doc_id long, lang string, score double"
    )
    thresholds_df = calibrate_thresholds(
        scores_df, literal_frame(spark, enumerate(row[2] for row in rows), LABELS), 0.7
    )
    assert sorted_rows(thresholds_df) == [("apart", 0.7), ("high", 0.86), ("low", 0.35)]
    flagged_df = (
        flag_toxic(scores_df, thresholds_df, 0.7)
        .where("flagged")
        .select("lang", "score")
        .distinct()
    )
    assert sorted_rows(flagged_df) == [("apart", 0.99), ("high", 1.0), ("low", 0.35)]


@pytest.mark.parametrize(
    "marks", [[], [(1, 1)], [(1, 0), (2, 1)], [(1, 0), (4, 1), (6, 1), (7, 0)]]
)
def test_handles_edge_case_rows(spark, marks):
    df = edge_case_documents(spark)
    fast_settings = replace(NetworkSettings(), steps=5)
    model = fit_toxicity_model(df, literal_frame(spark, marks, LABELS), fast_settings)
    scores = [score for _, _, score in sorted_rows(score_toxicity(df, model))]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(0 < score < 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] and scores[3] == pytest.approx(scores[4])
    assert marks or set(scores) == {0.5}
    assert score_toxicity(documents(spark, []), model).isEmpty()
