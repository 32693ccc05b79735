"""Quality rules that compare a text's character class and common word distributions with per-language references.

Each text is compared with its declared language and, in case that is mislabelled, with the major languages whose common
words it uses. Only built-in Spark functions are used, and texts in the major languages are never shuffled.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    map_from_entries,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType

from latemile.llm.documents import with_columns_once, text_or_empty, split_on_whitespace
from latemile.llm.text_statistics import (
    CHARACTER_CLASSES,
    with_repeated_words,
    with_text_counts,
)
from latemile.sources.scratch import as_lookup, materialize

# Per-language relative frequencies of character classes and common words. The last word share covers all other words.
REFERENCE_SCHEMA = "lang string, class_shares array<double>, common_words array<string>, word_shares array<double>, major boolean"
# Floor on the expected number of distinct common words, so that one accidental match cannot produce high coverage.
MIN_EXPECTED_WORDS = 4


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for length, repetition and Jensen-Shannon distance (which ranges from 0 to 1).

    Small samples deviate from their reference through sampling noise alone. Distance checks are skipped below
    `min_sample` items; otherwise the threshold is relaxed by `chance_allowance` times the expected sampling divergence.
    The word distance threshold is not relaxed for a text that contains none of the language's common words.

    A text can be closer to a language it shares no words with than to its own. An undeclared language is therefore
    eligible only if the text covers `min_common_share` of the distinct common words expected at its length. Each word
    counts at most once, and fractionally if it is less frequent than in the reference.
    """

    min_words: int = 50
    max_repeated_pct: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.25
    min_sample: int = 50
    chance_allowance: float = 2.0
    min_common_share: float = 1 / 3


@dataclass(frozen=True)
class ReferenceSettings:
    """Settings for fitting references. A language with at least `min_words` words keeps its top `common_words` words.

    The largest `major_languages` are marked as major and inlined in the query plan as literals. The others are joined.
    """

    common_words: int = 20
    min_words: int = 1000
    major_languages: int = 250


def fit_references(
    documents: DataFrame, settings: ReferenceSettings = ReferenceSettings()
) -> DataFrame:
    """Compute reference character and word distributions for each `lang`, for example from a trusted corpus.

    Returns one REFERENCE_SCHEMA row per language, with no cap on their number. The result can be stored for later runs.
    Ties between words or languages are broken alphabetically. Documents with a null `lang` are ignored.
    """
    return _build_references(
        with_text_counts(documents.select("lang", "text")),
        _find_common_words(documents, settings),
        settings,
    )


def apply_quality_rules(
    documents: DataFrame,
    references: DataFrame | ReferenceSettings = ReferenceSettings(),
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the counts, distances and pass/fail flags for each row of `documents` (doc_id, text, lang).

    `base_failed` flags texts that are too short or too repetitive. The others are `kept` unless class_distance or
    word_distance exceeds its threshold. Each distance is the minimum over the declared language and the major languages
    with enough common word coverage, so a wrong `lang` is tolerated for a text in a major language. A null `lang` falls
    back to the major language with the highest coverage, and the text is rejected if no common word matches at all.
    If the declared language has no reference, distances use the same fallback but only the base rules are enforced.

    If `references` is a ReferenceSettings, references are fitted on `documents` as in `fit_references`, reusing the
    counts already computed for the rules.

    Null text is treated as empty: its counts are 0, its distances are null, and it fails. Texts are never truncated.
    Ties between languages are broken alphabetically. Duplicate rows and null ids are processed like any other row,
    extra columns are ignored, and empty input produces empty output.
    """
    if isinstance(references, ReferenceSettings):
        common_words_df = _find_common_words(documents, references)
        counts_df = materialize(_compute_document_counts(documents, common_words_df))
        return _evaluate_rules(
            counts_df,
            _build_references(counts_df, common_words_df, references),
            thresholds,
        )
    return _evaluate_rules(
        with_columns_once(_compute_document_counts(documents, references)),
        references,
        thresholds,
    )


def _find_common_words(documents: DataFrame, settings: ReferenceSettings) -> DataFrame:
    """Return each language's common_words (most frequent first), their word_counts and total (size), and major flag."""
    words_df = documents.where(col("lang").isNotNull()).select(
        "lang", explode(split_on_whitespace(text_or_empty())).alias("word")
    )
    # Each task keeps only its local top-k words before the shuffle, so no task receives a language's full vocabulary.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    ranked_df = words_df.groupBy("lang", "word").count().withColumn("rank", rank)
    top_words = sort_array(collect_list(struct("rank", "word", "count")))
    languages = materialize(
        ranked_df.where(col("rank") <= settings.common_words)
        .groupBy("lang")
        .agg(
            top_words["word"].alias("common_words"),
            top_words["count"].alias("word_counts"),
            F.sum("count").alias("size"),
        )
    )
    major_rows = (
        languages.orderBy(desc("size"), "lang")
        .limit(settings.major_languages)
        .collect()
    )
    return languages.withColumn(
        "major", col("lang").isin([row.lang for row in major_rows])
    )


def _build_references(
    counts_df: DataFrame, common_words_df: DataFrame, settings: ReferenceSettings
) -> DataFrame:
    class_totals = array(
        *(F.sum(col("classes")[i]) for i in range(len(CHARACTER_CLASSES)))
    )
    sums = (F.sum(name).alias(name) for name in ("n_words", "n_chars"))
    totals_df = (
        counts_df.groupBy("lang")
        .agg(class_totals.alias("classes"), *sums)
        .where(col("n_words") >= settings.min_words)
    )
    word_counts = array_append("word_counts", col("n_words") - col("size"))
    references = common_words_df.join(totals_df, "lang").select(
        "lang",
        _normalize_counts(col("classes"), col("n_chars")).alias("class_shares"),
        "common_words",
        _normalize_counts(word_counts, col("n_words")).alias("word_shares"),
        "major",
    )
    return materialize(references)


def _join_language_entries(
    df: DataFrame, languages: DataFrame
) -> tuple[DataFrame, list[Row]]:
    """Return `df` with each row's language entry in `own` (null for major languages), and the collected major entries.

    Only minor-language rows are joined, which avoids skew from the largest languages.
    """
    major_rows = languages.where("major").collect()
    minor_df = languages.where("NOT major").select("lang", struct("*").alias("own"))
    if minor_df.isEmpty():
        return (
            df.withColumn("own", lit(None).cast(minor_df.schema["own"].dataType)),
            major_rows,
        )
    is_minor = isnotnull("lang") & ~col("lang").isin([row.lang for row in major_rows])
    joined_df = df.where(is_minor).join(as_lookup(minor_df), "lang", "left")
    return (
        df.where(~is_minor).unionByName(joined_df, allowMissingColumns=True),
        major_rows,
    )


def _compute_document_counts(documents: DataFrame, languages: DataFrame) -> DataFrame:
    """Compute each row's text counts and `tally`, a map of common word counts from run-length encoding sorted matches."""
    df, major_rows = _join_language_entries(
        documents.select("doc_id", "lang", "text"), languages
    )
    vocabulary = sorted({word for row in major_rows for word in row.common_words})

    def is_common(word: Column) -> Column:
        return word.isin(vocabulary) | array_contains("own.common_words", word)

    hits, ends = col("hits"), col("ends")
    run_ends = array_compact(
        transform(hits, lambda word, i: when(~word.eqNullSafe(get(hits, i + 1)), i))
    )
    runs = transform(
        ends,
        lambda end, i: struct(hits[end], end - coalesce(get(ends, i - 1), lit(-1))),
    )
    return (
        with_repeated_words(with_text_counts(df))
        .withColumn("hits", sort_array(F.filter("words", is_common)))
        .withColumn("ends", run_ends)
        .withColumn("tally", map_from_entries(runs))
        .drop("own", "words", "hits", "ends")
    )


def _evaluate_rules(
    counts_df: DataFrame, references: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    def build_word_histogram(reference: Column) -> Column:
        counts = transform(
            reference["common_words"],
            lambda word: zeroifnull(try_element_at("tally", word)),
        )
        return array_append(
            counts.cast("array<long>"), col("n_words") - _array_sum(counts).cast("long")
        )

    def compute_coverage(reference: Column) -> Column:
        def expected_count(index: Column) -> Column:
            return col("n_words") * reference["word_shares"][index]

        def word_coverage(word: Column, index: Column) -> Column:
            return least(
                zeroifnull(
                    try_divide(try_element_at("tally", word), expected_count(index))
                ),
                lit(1.0),
            )

        common_words = reference["common_words"]
        expected_distinct = _array_sum(
            transform(common_words, lambda _, i: 1 - exp(-expected_count(i)))
        )
        return _array_sum(transform(common_words, word_coverage)) / greatest(
            expected_distinct, lit(MIN_EXPECTED_WORDS)
        )

    def keep_if_eligible(reference: Column, coverage: Column) -> Column:
        is_eligible = (reference["lang"] == col("lang")) | (coverage >= col("needed"))
        return when(is_eligible, reference.withField("held", coverage))

    def compute_word_distance(reference: Column) -> Column:
        distance = _jensen_shannon_distance(
            build_word_histogram(reference), col("n_words"), reference["word_shares"]
        )
        extra_fields = (reference[name].alias(name) for name in ("lang", "held"))
        return struct(
            distance.alias("distance"),
            *extra_fields,
            size(reference["word_shares"]).alias("bins")
        )

    def compute_class_distance(reference: Column) -> Column:
        return _jensen_shannon_distance(
            col("classes"), col("n_chars"), reference["class_shares"]
        )

    df, major_rows = _join_language_entries(counts_df, references)
    major_references = from_json(
        lit(json.dumps([row.asDict() for row in major_rows])),
        ArrayType(references.schema),
    )
    candidates = array_compact(array_append(major_references, col("own")))
    has_reference = array_contains(candidates["lang"], col("lang"))
    min_coverage = lit(thresholds.min_common_share)
    coverage_df = with_columns_once(
        df.withColumn("held", transform(candidates, compute_coverage)),
        needed=when(has_reference, min_coverage).otherwise(
            least(min_coverage, array_max("held"))
        ),
        comparable=isnull("lang") | has_reference,
    )
    distances_df = with_columns_once(
        coverage_df.withColumn(
            "eligible", array_compact(zip_with(candidates, "held", keep_if_eligible))
        ),
        class_distance=array_min(transform("eligible", compute_class_distance)),
        nearest=array_min(transform("eligible", compute_word_distance)),
    )
    class_limit = _adjust_limit_for_sample_size(
        thresholds.max_class_distance, "n_chars", size("classes"), thresholds
    )
    word_limit = (
        when(
            col("nearest.held") > 0,
            _adjust_limit_for_sample_size(
                thresholds.max_word_distance, "n_words", col("nearest.bins"), thresholds
            ),
        ).when(isnotnull("lang"), thresholds.max_word_distance)
        # With no declared language and no common words, even a small distance is not evidence of a match.
        .otherwise(0.0)
    )
    is_class_outlier = _exceeds_distance_limit(
        "class_distance", "n_chars", class_limit, thresholds
    )
    is_word_outlier = _exceeds_distance_limit(
        "nearest.distance", "n_words", word_limit, thresholds
    )
    too_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeated_pct * col(
        "n_words"
    )
    base_failed = (col("n_words") < thresholds.min_words) | too_repetitive
    return distances_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (
            ~base_failed & ~(col("comparable") & (is_class_outlier | is_word_outlier))
        ).alias("kept"),
        "class_distance",
        col("nearest.distance").alias("word_distance"),
        when(col("nearest.distance").isNotNull(), col("nearest.lang")).alias(
            "nearest_lang"
        ),
    )


def _jensen_shannon_distance(
    counts: Column, total: Column, reference_shares: Column
) -> Column:
    """Return the base-2 Jensen-Shannon distance of `counts` / `total` from `reference_shares`. Null if `total` is 0."""

    def bin_overlap(observed: Column, expected: Column) -> Column:
        term = observed * log1p(expected / observed) + expected * log1p(
            observed / expected
        )
        return when((observed > 0) & (expected > 0), term).otherwise(0.0)

    # The divergence is 1 for disjoint histograms, minus one term for each bin that is non-zero in both.
    overlap = _array_sum(
        zip_with(_normalize_counts(counts, total), reference_shares, bin_overlap)
    )
    return when(total > 0, sqrt(F.abs(1 - overlap / (2 * math.log(2)))))


def _adjust_limit_for_sample_size(
    limit: float, sample_size_col: str, num_bins: Column, thresholds: QualityThresholds
) -> Column:
    sampling_divergence = try_divide(
        (num_bins - 1) / (8 * math.log(2)), sample_size_col
    )
    return sqrt(limit**2 + thresholds.chance_allowance * sampling_divergence)


def _exceeds_distance_limit(
    distance_col: str,
    sample_size_col: str,
    limit: Column,
    thresholds: QualityThresholds,
) -> Column:
    return (col(sample_size_col) >= thresholds.min_sample) & coalesce(
        col(distance_col) > limit, lit(False)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column, total: Column) -> Column:
    return transform(counts, lambda count: count / total)
