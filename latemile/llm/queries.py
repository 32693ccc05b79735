"""Queries that run the operators with production settings. Each takes a SparkSession and a directory of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, when

from latemile.llm.documents import text_or_empty, word_count
from latemile.llm.exact_dedup import deduplicate
from latemile.llm.jaccard_join import jaccard_join
from latemile.llm.license_scan import scan_licenses
from latemile.llm.mixing import MixtureLevel, MixtureConfig, sample_mixture
from latemile.llm.packing import pack_pieces
from latemile.llm.quality_classifier import fit_quality_model, score_quality
from latemile.llm.quality_rules import apply_quality_rules
from latemile.llm.rule_ensemble import RuleEnsemble
from latemile.llm.sharding import assign_shards
from latemile.llm.tokenizing import tokenize_documents
from latemile.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity_model,
    flag_toxic,
    score_toxicity,
)
from latemile.llm.training_sample import binary_labels, in_fold
from latemile.sources.scratch import materialize

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
# (number of folds, index of the fold held out from training)
QUALITY_HOLDOUT = (5, 0)
TOXICITY_HOLDOUT = (3, 1)

SHARDS = 40
ROW_OVERHEAD_BYTES = 16

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0

# Curated sources by domain. All other sources default to web.
DOMAIN_SOURCES = {
    "books": ("src8", "src9", "src10", "src11"),
    "news": ("src12", "src13", "src14", "src15", "src16"),
    "science": ("src17", "src18", "src19"),
}
TARGET_WEIGHTS = (
    MixtureLevel("domain", {"web": 45, "books": 20, "news": 15, "science": 20}),
    MixtureLevel("lang", {"en": 50, "de": 18, "fr": 17, "es": 15}, default=5),
    MixtureLevel("source"),
)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest id and size of each document's duplicate group, comparing whitespace-normalized text."""
    return deduplicate(read_table(spark, data_dir, "documents"))


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from language references fitted on the corpus, and `kept` flag."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a Jaccard threshold of 0.8 on word 5-grams."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every license text match in each document, with its coverage and span."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply the fixed (`predicted`) and per-language (`flagged`) thresholds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_HOLDOUT)
    labels = binary_labels(
        read_table(spark, data_dir, "labels").where(~held_out), "toxic"
    )
    scores_df = materialize(
        score_toxicity(documents, fit_toxicity_model(documents, labels))
    )
    flagged_df = flag_toxic(
        scores_df,
        calibrate_thresholds(scores_df, labels, TOXICITY_THRESHOLD),
        TOXICITY_THRESHOLD,
    )
    return flagged_df.select(
        *_prediction_columns(held_out, TOXICITY_THRESHOLD),
        "lang",
        "threshold",
        "flagged",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from rules trained without the held-out fold."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scores_df = score_quality(documents, train_quality_model(spark, data_dir))
    return scores_df.select(
        *_prediction_columns(in_fold(*QUALITY_HOLDOUT), QUALITY_THRESHOLD)
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count, not by bytes."""
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(materialize(metadata_df), SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture of 1.5 times the corpus word count from at most two epochs, one row per document occurrence."""
    token_counts_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        domain().alias("domain"),
        "lang",
        "source",
        word_count(text_or_empty()).alias("tokens"),
    )
    return sample_mixture(
        materialize(token_counts_df),
        MixtureConfig(TARGET_WEIGHTS, share=1.5, max_epochs=2),
        col("tokens"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with the checksum of its token ids and its position in a packed training sequence."""
    return pack_pieces(
        checksummed_pieces(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    labels = read_table(spark, data_dir, "labels").where(~in_fold(*QUALITY_HOLDOUT))
    return fit_quality_model(
        read_table(spark, data_dir, "documents"), binary_labels(labels, "quality")
    )


def domain() -> Column:
    domain_cases = (
        when(col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    )
    return coalesce(*domain_cases, lit("web"))


def checksummed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `tokenize_documents` and add an `ids_crc32` checksum. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_documents(
        documents, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _prediction_columns(held_out: Column, threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        col("doc_id"),
        held_out.alias("held_out"),
        col("score"),
        predicted.alias("predicted"),
    ]
