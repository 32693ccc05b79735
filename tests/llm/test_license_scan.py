"""Tests for licence detection. The documents and the edited licence texts in them are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from latemile.llm import queries
from latemile.llm.license_scan import (
    ScanSettings,
    TemplateIndex,
    align,
    scan_licenses,
    winnow,
)
from latemile.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    stored_rows,
)
from tests.support import executed_plan, sorted_rows

INDEX = TemplateIndex(TEMPLATES, ScanSettings())
TEMPLATE_TEXTS = {template[:2]: template.text for template in TEMPLATES}
NUMBERS = st.lists(st.integers(0, 3), min_size=1, max_size=14).map(np.array)


def scan(text):
    return sorted(INDEX.scan(pa.array([text]))[0], key=lambda match: match[3])


@given(NUMBERS, st.integers(1, 5))
def test_winnowing_selects_minimum_hash_per_window(hashes, window):
    starts = range(max(len(hashes) - window + 1, 1))
    min_indices = {
        min(range(len(hashes))[start : start + window], key=lambda i: (hashes[i], -i))
        for start in starts
    }
    assert winnow(hashes, window).tolist() == sorted(min_indices)


@given(NUMBERS, NUMBERS, st.integers(-15, 5), st.integers(0, 30))
def test_alignment_score_matches_banded_smith_waterman(template, text, low, width):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for row, column in np.ndindex(len(template), len(text)):
        if low <= column - row <= low + width:
            diagonal = scores[row, column] + (
                2 if template[row] == text[column] else -1
            )
            scores[row + 1, column + 1] = max(
                0, diagonal, scores[row, column + 1] - 1, scores[row + 1, column] - 1
            )
    assert align(template, text, low, low + width).score == scores.max()


@pytest.mark.parametrize(
    "template", TEMPLATES, ids=lambda template: f"{template.license} {template.name}"
)
def test_reformatted_notice_matches_only_its_own_template(template):
    prefix = f"📦 {random_text(1, 30)} "
    notice = "\n * ".join(template.text.upper().split())
    ((*actual, start, end, matched_text),) = scan(
        f"{prefix}{notice} {random_text(2, 30)}"
    )
    assert actual == [template.license, template.name, 1.0]
    assert (start, end - start, matched_text) == (
        len(prefix),
        len(matched_text),
        notice.rstrip("./"),
    )


def test_edits_reduce_coverage_and_fragments_are_ignored():
    words = TEMPLATE_TEXTS["ISC", "grant"].split()
    ((name, _, coverage, *_),) = scan(
        " ".join([*words[:8], "our", "fine", "program", *words[9:20], *words[22:]])
    )
    assert (name, coverage) == ("ISC", pytest.approx(1 - 3 / 34))
    assert (
        scan(" ".join(words[:15]))
        == scan("Released under the bridge. All cats reserved.")
        == []
    )


def test_detects_all_adjacent_notices():
    matches = scan(
        "All rights reserved. " * 200 + "Released under the MIT License. " * 2
    )
    assert [match[0] for match in matches] == ["LicenseRef-Proprietary"] * 200 + [
        "MIT"
    ] * 2


def test_query_matches_substring_search(spark, sample_data):
    df = queries.license_matches(spark, sample_data)
    assert "Exchange" not in executed_plan(df)
    rows = stored_rows(sample_data)
    expected = {
        (row["doc_id"], template.license, row["text"].index(template.text))
        for row in rows
        for template in TEMPLATES
        if template.text in row["text"]
    }
    actual = df.collect()
    assert (
        {(row.doc_id, row.license, row.start) for row in actual if row.coverage == 1}
        == expected
        != set()
    )
    assert len({row.doc_id for row in actual}) == len(rows)


def test_handles_edge_case_rows(spark):
    suffix = " ".join(EDGE_CASE_ROWS[6][1].split()[-12:])
    matches_df = scan_licenses(
        edge_case_documents(spark),
        [LicenseTemplate("first", "", suffix), LicenseTemplate("tied", "", suffix)],
    )
    assert sorted_rows(matches_df.select("doc_id", "license")) == [
        *((doc_id, None) for doc_id in (1, 2, 3, 4, 4)),
        (6, "first"),
        (7, None),
        (None, None),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert (
        scan_licenses(documents(spark, [(1, "All rights reserved.")]), [])
        .first()
        .license
        is None
    )
