"""Tests for quality rules against reference SQL and distances computed in Python. Low-quality texts are synthetic."""

import math
import random
from collections import namedtuple

import pytest

from latemile.llm import queries, sql
from latemile.llm.quality_rules import (
    REFERENCE_SCHEMA,
    QualityThresholds,
    ReferenceSettings,
    apply_quality_rules,
    fit_references,
)
from latemile.operators.combine import literal_frame
from tests.llm.support import (
    documents,
    documents_sql,
    edge_case_documents,
    random_text,
    stored_rows,
    uses_python,
)
from tests.support import assert_same_rows, rows_by_key, executed_plan, sorted_rows

LanguageReference = namedtuple(
    "LanguageReference",
    "lang class_shares common_words word_shares major",
    defaults=[True],
)
ENGLISH = LanguageReference(
    "en", [0.78, 0.17, 0.02, 0.0, 0.03, 0.0], ["the", "of"], [0.2, 0.1, 0.7]
)
GERMAN = LanguageReference(
    "de", [0.8, 0.13, 0.05, 0.0, 0.02, 0.0], ["der", "die"], [0.2, 0.1, 0.7]
)


def language_references(spark, *references):
    return literal_frame(spark, references, REFERENCE_SCHEMA)


def jensen_shannon_distance(counts, reference_shares):
    observed_shares = [count / sum(counts) for count in counts]
    pairs = [
        *zip(observed_shares, reference_shares),
        *zip(reference_shares, observed_shares),
    ]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


def text_with_common_words(common_words, num_words=400):
    return " ".join(
        dict(zip((0, 5, 7), common_words)).get(i % 10, word)
        for i, word in enumerate(random_text(1, num_words).split())
    )


def test_query_matches_sql_counts_and_filters_by_quality(spark, sample_data):
    df = queries.quality_rule_results(spark, sample_data)
    assert not uses_python(df) and "Exchange" not in executed_plan(df)
    actual = df.toArrow()
    expected = documents_sql(
        queries.read_table(spark, sample_data, "documents"), sql.BASE_QUALITY_COUNTS
    )
    assert_same_rows(actual.select(expected.column_names), expected)
    results = rows_by_key(actual, "doc_id")
    labelled_results = [
        (row["quality"], results[row["doc_id"]])
        for row in stored_rows(sample_data, "labels")
    ]
    assert all(
        result["kept"] or result["base_failed"]
        for quality, result in labelled_results
        if quality
    )
    low_quality = [
        result
        for quality, result in labelled_results
        if not quality and not result["base_failed"]
    ]
    assert (
        low_quality
        and [result["doc_id"] for result in low_quality if result["kept"]] == []
    )


def test_counts_match_sql_for_unicode_and_whitespace_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "a b",
        "📦",
        "#&",
        "\n",
        "\n",
        " ",
        " ",
        " ",
        "\r\n",
        "\xa0",
        "\x0b",
        " ",
    ]
    df = documents(
        spark, [(i, "".join(rng.choices(fragments, k=i))) for i in range(300)]
    )
    expected = documents_sql(df, sql.BASE_QUALITY_COUNTS)
    assert_same_rows(
        apply_quality_rules(df, language_references(spark)).select(
            expected.column_names
        ),
        expected,
    )


def test_references_aggregate_all_documents_per_language(spark):
    rows = [
        (1, "b b a A1.", "x"),
        (2, "a c #", "x"),
        (3, "few", "y"),
        (4, "no language here", None),
        (5, None, "x"),
    ]
    assert fit_references(
        documents(spark, rows), ReferenceSettings(common_words=2, min_words=2)
    ).collect() == [
        LanguageReference(
            "x",
            [count / 14 for count in (5, 5, 1, 1, 1, 1)],
            ["a", "b"],
            [2 / 7, 2 / 7, 3 / 7],
        )
    ]


def test_distances_use_nearest_language_reference(spark):
    df = documents(spark, [(1, "der die der Hund, 42 %", "en")])
    (row,) = apply_quality_rules(
        df, language_references(spark, ENGLISH, GERMAN)
    ).collect()
    class_counts = [12, 5, 1, 2, 1, 1]
    assert row.class_distance == pytest.approx(
        min(
            jensen_shannon_distance(class_counts, ref.class_shares)
            for ref in (ENGLISH, GERMAN)
        )
    )
    assert (row.word_distance, row.nearest_lang) == (
        pytest.approx(jensen_shannon_distance([2, 1, 3], GERMAN.word_shares)),
        "de",
    )


def test_filter_decisions_and_exemptions(spark):
    valid_text = text_with_common_words(["the", "the", "of"])
    cases = {
        "good": (valid_text, "en", True),
        "wrongly labelled": (valid_text, "de", True),
        "shouting": (valid_text.upper(), "en", False),
        "symbols": (valid_text.replace("a", "###"), None, False),
        "no common words": (random_text(1, 400), "en", False),
        "a language without a reference": (random_text(1, 400), "fi", True),
        "too short to tell": (random_text(1, 20), "en", True),
    }
    df = documents(
        spark,
        [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases.values())],
    )
    results = rows_by_key(
        apply_quality_rules(
            df,
            language_references(spark, ENGLISH, GERMAN),
            QualityThresholds(min_words=10),
        ),
        "doc_id",
    )
    assert {name: results[doc_id]["kept"] for doc_id, name in enumerate(cases)} == {
        name: case[-1] for name, case in cases.items()
    }


def test_adding_low_resource_language_does_not_change_other_results(spark):
    valid_text = text_with_common_words(["the", "the", "of"])
    keyword_spam = random_text(3, 60).replace(" ", " the ")
    cases = {
        valid_text: True,
        valid_text.replace("a", "#" * 9): False,
        keyword_spam: False,
        random_text(1, 400): False,
    }
    rows = [
        (text, lang, is_kept)
        for text, is_kept in cases.items()
        for lang in ("en", None)
    ]
    rows += [
        (valid_text, "de", True),
        (f"{random_text(1, 400)} ka ka ka ka", "en", False),
    ]
    df = documents(
        spark, [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(rows)]
    )
    # This language's common words are so infrequent that any text without them is close to its distribution.
    low_resource = LanguageReference(
        "xx",
        [0.65, 0.15, 0.0, 0.0, 0.0, 0.2],
        ["ka", "ke", "ki", "ko"],
        [0.01] * 4 + [0.96],
    )
    for references in ([ENGLISH, GERMAN], [ENGLISH, GERMAN, low_resource]):
        results = rows_by_key(
            apply_quality_rules(df, language_references(spark, *references)), "doc_id"
        )
        assert [results[doc_id]["kept"] for doc_id in range(len(rows))] == [
            is_kept for *_, is_kept in rows
        ]


def test_short_text_cannot_pass_via_language_with_no_word_overlap(spark):
    sparse_references = [
        ref._replace(word_shares=[0.1, 0.04, 0.86]) for ref in (ENGLISH, GERMAN)
    ]
    valid_text = f"{random_text(1, 52)} the the of"
    keyword_spam = random_text(3, 28).replace(" ", " the ")
    rows = [
        (text, lang)
        for lang in ("en", None)
        for text in (valid_text, keyword_spam, random_text(1, 55))
    ]
    df = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    results = rows_by_key(
        apply_quality_rules(df, language_references(spark, *sparse_references)),
        "doc_id",
    )
    assert not any(row["base_failed"] for row in results.values())
    assert [results[doc_id]["kept"] for doc_id in range(6)] == [True, False, False] * 2
    assert results[1]["nearest_lang"] == results[4]["nearest_lang"] == "en"


def test_common_word_requirement_scales_down_for_short_mislabelled_text(spark):
    english = ENGLISH._replace(
        common_words=["the", "of", "and", *random_text(2, 17).split()]
    )
    english = english._replace(word_shares=[0.06, 0.03, 0.025, *[0.005] * 17, 0.8])
    df = documents(spark, [(1, f"the of {random_text(1, 50)} the and the", "de")])
    (row,) = apply_quality_rules(
        df, language_references(spark, english, GERMAN)
    ).collect()
    assert (row.kept, row.nearest_lang) == (True, "en")


def test_hundreds_of_languages_each_use_their_own_reference(spark, no_broadcasts):
    langs = [f"l{i}" for i in range(300)]
    valid_rows = [
        (text_with_common_words([f"the{lang}", f"the{lang}", f"of{lang}"]), lang)
        for lang in langs
    ]
    trusted_df = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(valid_rows)]
    )
    references_df = fit_references(
        trusted_df, ReferenceSettings(common_words=2, min_words=100)
    )
    assert sorted_rows(references_df.groupBy("major").count()) == [
        (False, 50),
        (True, 250),
    ]
    low_quality_df = documents(
        spark, [(-1 - i, random_text(2, 400), lang) for i, lang in enumerate(langs)]
    )
    edge_case_df = documents(
        spark, [(-301, None, max(langs)), (-302, None, None), (-303, "", "unknown")]
    )
    results = rows_by_key(
        apply_quality_rules(
            trusted_df.union(low_quality_df).union(edge_case_df), references_df
        ),
        "doc_id",
    )
    assert len(results) == 603 and all(
        row["kept"] == (doc_id >= 0) for doc_id, row in results.items()
    )
    assert [results[doc_id]["nearest_lang"] for doc_id in range(300)] == langs


def test_handles_edge_case_rows(spark):
    df = edge_case_documents(spark)
    result_df = apply_quality_rules(df)
    assert_same_rows(result_df, apply_quality_rules(df, fit_references(df)))
    assert sorted_rows(
        result_df.selectExpr("doc_id", "n_words", "kept", "word_distance IS NULL")
    ) == [
        *((doc_id, 0, False, True) for doc_id in (1, 2, 3)),
        *[(4, 60, True, False)] * 2,
        (6, 400_000, True, False),
        (7, 2, False, False),
        (None, 60, True, False),
    ]
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_rejects_long_text_of_one_repeated_word(spark):
    (row,) = apply_quality_rules(
        documents(spark, [(1, "the " * 300_000)]), language_references(spark, ENGLISH)
    ).collect()
    assert (row.n_repeat_words, row.base_failed, row.kept) == (300_000, True, False)
