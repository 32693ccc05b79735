"""Score documents for toxicity with a convolutional classifier and flag them using per-language thresholds."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
)

from latemile.llm.batches import map_chunks
from latemile.llm.text_cnn import NetworkSettings, TextCnn, train
from latemile.llm.training_sample import sample_labelled_documents
from latemile.sources.scratch import as_lookup

MAX_TRAINING_DOCUMENTS = 16_000
MAX_TRAINING_BYTES = 32 * 2**20
THRESHOLD_STEPS = 100


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> TextCnn:
    """Train on the full text of documents in `labels` (see `binary_labels`), up to `max_documents` and `max_bytes`.

    These limits bound the data collected to the driver, and therefore the model size. Texts over the per-document
    byte limit are excluded from training but still scored normally. Without labelled documents every score is 0.5.
    """
    sample = (
        sample_labelled_documents(
            documents, labels, max_documents, settings.seed, max_bytes
        )
        .toArrow()
        .sort_by("doc_id")
    )
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), settings)


def score_toxicity(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Return doc_id, lang and `score` for every row, without a shuffle. The score depends only on the text.

    Null text is scored as empty text, which activates no convolution filter. Text is never truncated. Duplicate rows
    and null ids or languages pass through, other columns are ignored, and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        return {"score": broadcast_model.value.predict(chunk["text"])}

    return map_chunks(
        documents.select("doc_id", "lang", "text"), score_chunk, "score double"
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, default: float, min_examples: int = 5
) -> DataFrame:
    """Return the `threshold` with the best F1 for each `lang` that has at least `min_examples` rows of each label.

    Thresholds are multiples of 1 / THRESHOLD_STEPS, so scores are first aggregated into that many bins per language.
    Ties go to the threshold closest to `default`, then to the lower one.
    """
    score_bin = least(
        floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1)
    ).cast("int")
    labelled = (
        scores.where(col("lang").isNotNull())
        .select("doc_id", "lang", "score")
        .join(labels, "doc_id")
    )
    counts = labelled.groupBy("lang", score_bin.alias("step")).agg(
        count("*").alias("rows"), F.sum("label").alias("toxic")
    )
    lang_window = Window.partitionBy("lang")
    cumulative_window = lang_window.orderBy(desc("step"))
    totals = counts.select(
        "lang",
        # All thresholds down to the next non-empty bin flag the same rows.
        sequence(lead("step", 1, -1).over(cumulative_window) + 1, "step").alias(
            "steps"
        ),
        F.sum("rows").over(cumulative_window).alias("flagged"),
        F.sum("toxic").over(cumulative_window).alias("caught"),
        F.sum("toxic").over(lang_window).alias("all_toxic"),
        F.sum(col("rows") - col("toxic")).over(lang_window).alias("all_clean"),
    )
    candidates = totals.where(
        least("all_toxic", "all_clean") >= min_examples
    ).withColumn("step", explode("steps"))
    threshold = col("step") / THRESHOLD_STEPS
    f1 = 2 * col("caught") / (col("flagged") + col("all_toxic"))
    best_threshold = min_by(
        threshold, struct(-f1, F.abs(threshold - default), threshold)
    )
    return candidates.groupBy("lang").agg(best_threshold.alias("threshold"))


def flag_toxic(scores: DataFrame, thresholds: DataFrame, default: float) -> DataFrame:
    """Add the per-language `threshold`, falling back to `default`, and set `flagged` where score >= threshold."""
    with_thresholds = (
        scores.drop("threshold")
        .join(as_lookup(thresholds), "lang", "left")
        .fillna(default, "threshold")
    )
    return with_thresholds.withColumn("flagged", col("score") >= col("threshold"))
