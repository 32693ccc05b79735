"""Detect license text in documents, tolerating minor edits and differences in line wrapping or case.

Winnowed fingerprints of the templates (Schleimer, Wilkerson and Aiken, 2003) form an inverted index. It narrows the
search to a few candidate documents and regions, where a banded local alignment computes the coverage and span.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer

from latemile.llm.batches import (
    TERM_CHARACTERS,
    Ragged,
    hash_strings,
    map_chunks,
    ngram_hashes,
    split_terms,
)
from latemile.llm.license_templates import TEMPLATES, LicenseTemplate

MAX_TEMPLATE_CHARACTERS = 32 * 2**20
_TERM = regex.compile(f"[{TERM_CHARACTERS}]+")
_MATCH_SCORE, _EDIT_COST = 2, 1
_MATCH_FIELDS = "license string, template string, coverage double, start bigint, end bigint, matched_text string"


@dataclass(frozen=True)
class ScanSettings:
    """Settings for `scan_licenses`.

    Any `gram_terms` + `window` - 1 consecutive terms shared with a template are guaranteed to hit the index.
    A region is aligned if it contains at least `min_hit_share` of a template's fingerprints. The alignment may deviate
    from them by up to `band` terms, and is reported if it matches at least `min_coverage` of the template's terms.
    """

    gram_terms: int = 2
    window: int = 3
    min_hit_share: float = 0.3
    band: int = 8
    min_coverage: float = 0.75


class Alignment(NamedTuple):
    """A local alignment, where `matched` counts the template terms found in the text's term range [start, end)."""

    score: int
    matched: int
    start: int
    end: int


class TemplateIndex:
    """An inverted index from fingerprints to the templates and positions where they occur."""

    def __init__(self, templates: Sequence[LicenseTemplate], settings: ScanSettings):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                "The templates are too large to send to every executor. Scan for them in parts."
            )
        self._templates = list(templates)
        self._settings = settings
        self._terms = [_terms(template.text)[0] for template in templates]
        self._postings: dict[int, list[tuple[int, int]]] = {}
        self._needed_hits = []
        for i, terms in enumerate(self._terms):
            if len(terms) < settings.gram_terms:
                raise ValueError(
                    f"The template {templates[i][:2]} has fewer than {settings.gram_terms} terms."
                )
            ngrams = self._grams(terms)
            positions = winnow(ngrams, settings.window)
            self._needed_hits.append(settings.min_hit_share * len(positions))
            for pos in positions.tolist():
                self._postings.setdefault(int(ngrams[pos]), []).append((i, pos))
        self._fingerprints = pa.array(self._postings, pa.uint64())

    def scan(self, texts: pa.StringArray) -> list[list[tuple]]:
        """Return each text's matches. All n-grams are looked up in one vectorized pass; few texts need alignment."""
        ngrams = ngram_hashes(split_terms(texts).hashes(), self._settings.gram_terms)
        hits = Ragged(np.arange(len(ngrams.values)), ngrams.offsets).where(
            self._is_fingerprint(ngrams.values)
        )
        matches = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(hits.lengths):
            if any(self._candidates(ngrams.values, hits[row])):
                matches[row] = self._matches(texts[row].as_py())
        return matches

    def _matches(self, text: str) -> list[tuple]:
        """Return non-overlapping matches, preferring higher score, then higher coverage, then the earlier template."""
        terms, spans = _terms(text)
        ngrams, alignments = self._grams(terms), []
        for template_id, low, high in self._candidates(
            ngrams, np.flatnonzero(self._is_fingerprint(ngrams))
        ):
            template = self._terms[template_id]
            # Cap the band for short templates: one as wide as the template would include an adjacent occurrence.
            band = min(self._settings.band, (len(template) - 1) // 2)
            alignment = align(template, terms, low - band, high + band)
            if (
                coverage := alignment.matched / len(template)
            ) >= self._settings.min_coverage:
                alignments.append((-alignment.score, -coverage, template_id, alignment))
        matches, covered = [], np.zeros(len(terms), bool)
        for _, coverage, template_id, (_, _, term_start, term_end) in sorted(
            alignments
        ):
            if not covered[term_start:term_end].any():
                covered[term_start:term_end] = True
                start = spans[term_start][0]
                end = spans[term_end - 1][1]
                matches.append(
                    (
                        *self._templates[template_id][:2],
                        -coverage,
                        start,
                        end,
                        text[start:end],
                    )
                )
        return matches

    def _candidates(
        self, ngrams: np.ndarray, hits: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (template id, min offset, max offset) for each cluster with enough fingerprint hits.

        A hit's offset is its position in the text minus its position in the template.
        """
        hits_by_template = defaultdict(list)
        for text_pos, ngram in zip(hits.tolist(), ngrams[hits].tolist()):
            for template_id, template_pos in self._postings[ngram]:
                hits_by_template[template_id].append(
                    (text_pos - template_pos, template_pos)
                )
        for template_id, template_hits in hits_by_template.items():
            if len(template_hits) >= self._needed_hits[template_id]:
                for cluster in _cluster_hits(
                    sorted(template_hits), len(self._terms[template_id]) // 2
                ):
                    if (
                        len({template_pos for _, template_pos in cluster})
                        >= self._needed_hits[template_id]
                    ):
                        yield template_id, cluster[0][0], cluster[-1][0]

    def _grams(self, terms: np.ndarray) -> np.ndarray:
        return ngram_hashes(
            Ragged(terms, np.array([0, len(terms)])), self._settings.gram_terms
        ).values

    def _is_fingerprint(self, ngrams: np.ndarray) -> np.ndarray:
        return pc.is_in(ngrams, self._fingerprints).to_numpy(zero_copy_only=False)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row per match: doc_id, license, template, coverage, start, end and matched_text. Requires no shuffle.

    Terms are case-insensitive alphanumeric tokens. `coverage` is the fraction of the template's terms matched in
    order. Spans are zero-based code point offsets with an exclusive end. Matches never overlap: the better alignment
    is kept, with ties broken by template order.

    A document with no match, such as a null or empty text, yields one row with null match fields. Texts are never
    truncated. Duplicate rows and null ids are processed like any other row, and other columns are ignored. Empty input
    produces empty output.
    """
    index = documents.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, settings)
    )

    def scan_chunk(chunk: pa.RecordBatch) -> dict:
        return {"matches": index.value.scan(chunk["text"])}

    scanned = map_chunks(
        documents.select("doc_id", "text"),
        scan_chunk,
        f"matches array<struct<{_MATCH_FIELDS}>>",
    )
    return scanned.select("doc_id", inline_outer("matches"))


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, taking the rightmost on ties."""
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(template: np.ndarray, text: np.ndarray, low: int, high: int) -> Alignment:
    """Return the best banded Smith-Waterman alignment, pairing template term i with text terms i + low to i + high.

    Each cell tracks its path's match count and start position, so only two rows of the band are held in memory.
    """
    best = empty = Alignment(0, 0, 0, 0)
    prev_row: dict[int, Alignment] = {}
    for i, template_term in enumerate(template.tolist()):
        band_start, curr_row = max(i + low, 0), {}
        for j, text_term in enumerate(
            text[band_start : max(i + high + 1, 0)].tolist(), band_start
        ):
            diagonal = prev_row.get(j - 1, empty)
            if text_term == template_term:
                start = diagonal.start if diagonal.score else j
                curr_row[j] = Alignment(
                    diagonal.score + _MATCH_SCORE, diagonal.matched + 1, start, j + 1
                )
                best = max(best, curr_row[j])
            elif (
                best_prev := max(
                    diagonal, prev_row.get(j, empty), curr_row.get(j - 1, empty)
                )
            ).score > _EDIT_COST:
                curr_row[j] = Alignment(best_prev.score - _EDIT_COST, *best_prev[1:])
        prev_row = curr_row
    return best


def _terms(text: str) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the hashes and character spans of a text's terms."""
    spans = [match.span() for match in _TERM.finditer(text)]
    return (
        hash_strings(
            pc.utf8_lower(
                pa.array([text[start:end] for start, end in spans], pa.string())
            )
        ),
        spans,
    )


def _cluster_hits(
    hits: list[tuple[int, int]], width: int
) -> Iterator[list[tuple[int, int]]]:
    """Yield each maximal run of hits whose offsets differ by at most `width`. `hits` must be sorted by offset."""
    end = 0
    for start, (offset, _) in enumerate(hits):
        if end < (next_end := bisect_right(hits, (offset + width, math.inf))):
            yield hits[start : (end := next_end)]
