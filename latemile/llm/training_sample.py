"""Fold assignment and size-limited sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, xxhash64

from latemile.llm.documents import text_or_empty
from latemile.sources.scratch import as_lookup, materialize

# Cap each text's share of the byte budget, so that a few long texts cannot dominate the sample or slow down training.
MAX_DOCUMENT_SAMPLE_FRACTION = 1 / 128


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of doc_id as a string, modulo `num_folds`, equals `fold`. False for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return doc_id and `label` for documents labelled 0 or 1 in `label_col`. Conflicting labels resolve to 1."""
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col(label_col).cast("int").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("int")).alias("label")
    )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int,
    seed: int,
    max_bytes: int | None = None,
) -> DataFrame:
    """Return doc_id, text and label for a seeded sample of `binary_labels`, limited by document count and text bytes.

    Sampling uses a hash of the id, so it is deterministic regardless of partitioning or executor loss.
    """
    sample_key = xxhash64(lit(seed), "doc_id")
    matched_labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = as_lookup(
        matched_labels.orderBy(sample_key, "doc_id").limit(max_documents)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    sample = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    if max_bytes is None:
        return sample
    with_sizes = sample.withColumn("bytes", octet_length("text"))
    sample = materialize(
        with_sizes.where(col("bytes") <= max_bytes * MAX_DOCUMENT_SAMPLE_FRACTION)
    )
    cumulative_bytes = F.sum("bytes").over(Window.orderBy(sample_key, "doc_id"))
    within_budget = sample.select("doc_id", cumulative_bytes.alias("so_far")).where(
        col("so_far") <= max_bytes
    )
    return sample.join(as_lookup(within_budget), "doc_id").select(
        "doc_id", "label", "text"
    )
