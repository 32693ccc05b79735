"""Scoring the quality of documents with a few learnt rules over text statistics.

The rules are fitted on a bounded sample and can be printed and read. Scoring is a projection of built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    get,
    size,
    struct,
    try_divide,
    zeroifnull,
)

from latemile.llm.documents import with_columns_once
from latemile.llm.rule_ensemble import EnsembleSettings, RuleEnsemble
from latemile.llm.text_statistics import CHARACTER_CLASSES, with_text_counts
from latemile.llm.training_sample import sample_labelled_documents

MAX_TRAINING_DOCUMENTS = 20_000


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: EnsembleSettings = EnsembleSettings(),
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> RuleEnsemble:
    """Fit on at most `max_documents` of those in `labels` (see `binary_labels`). Only their statistics are collected.

    Without labelled documents every score is 0.5, and with one label only it is that label's smoothed share.
    """
    sample = _with_statistics(
        sample_labelled_documents(documents, labels, max_documents, settings.seed)
    )
    table = sample.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    features = {
        name: table[name].to_numpy()
        for name in sample.schema["statistics"].dataType.names
    }
    return RuleEnsemble.fit(features, table["label"].to_numpy(), settings)


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Every row with its `score`, the probability that it is good, which depends on its text alone.

    A null text is scored as an empty one, whose statistics are all 0. Texts of any length are read whole. A statistic
    that ties with a rule's bound is not above it. Repeated rows and null ids pass through like any others. A column
    named score is replaced and all others are kept. No rows give no rows.
    """
    extended = col("row").withField("score", col("score"))
    return (
        _score_documents(documents, model).select(extended.alias("row")).select("row.*")
    )


def filter_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float
) -> DataFrame:
    """The rows that `score_quality` gives at least the threshold, unchanged."""
    return (
        _score_documents(documents, model)
        .where(col("score") >= threshold)
        .select("row.*")
    )


def _score_documents(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    described = _with_statistics(documents.select(struct("*").alias("row"), "text"))
    return described.select("row", model.probability(col("statistics")).alias("score"))


def _with_statistics(frame: DataFrame) -> DataFrame:
    def share(part: Column, whole: str) -> Column:
        return zeroifnull(try_divide(part, whole))

    echoes = F.filter("words", lambda word, at: word == get("words", at + 1))
    statistics = {
        "word_count": col("n_words").cast("double"),
        "word_length": share(col("word_chars"), "n_words"),
        "words_per_line": share(col("n_words"), "n_lines"),
        "distinct_word_share": share(size(array_distinct("words")), "n_words"),
        "echoed_word_share": share(size(echoes), "n_words"),
        "repeated_line_share": share(col("n_dup_lines"), "n_lines"),
        **{
            f"{name}_share": share(col("classes")[at], "n_chars")
            for at, name in enumerate(CHARACTER_CLASSES)
        },
    }
    packed = struct(*(value.alias(name) for name, value in statistics.items()))
    return with_columns_once(with_text_counts(frame), statistics=packed).select(
        *frame.drop("text").columns, "statistics"
    )
