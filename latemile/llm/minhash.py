"""Word n-gram sets, MinHash LSH bands and exact intersection sizes for the texts in a single task."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from latemile.llm.batches import Ragged, ngram_hashes, splitmix64, split_words

# N-grams above this document frequency are counted by matrix multiplication. The rest are counted pair by pair.
_RARE_NGRAM_THRESHOLD = 16
_COLUMNS_PER_BATCH = 4096


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets are candidates if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band that still achieve `recall` at `similarity`, to minimize false positives."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "The similarity must lie in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(similarity) >= recall:
                min_bands = (
                    math.log1p(-recall) / math.log1p(-(similarity**rows))
                    if similarity < 1
                    else 1
                )
                return cls(math.ceil(min_bands), rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}."
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, sets: Ragged, seed: int) -> Ragged:
        """Compute one hash per band for each set. All sets must be non-empty."""
        multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=(self.bands, self.rows), dtype=np.uint32
            )
            | 1
        )
        # The values are already hashes, so multiplying by an odd number is a sufficient permutation.
        values = sets.values.astype(np.uint32)
        permuted = np.empty_like(values)
        hashes = np.empty((len(sets), self.bands), np.uint64)
        for band in range(self.bands):
            band_hash = np.full(len(sets), band, np.uint64)
            for multiplier in multipliers[band]:
                min_hashes = np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), sets.offsets[:-1]
                )
                band_hash = splitmix64(band_hash) + min_hashes
            hashes[:, band] = band_hash
        return Ragged.from_lengths(
            hashes.view(np.int64).ravel(), np.full(len(sets), self.bands)
        )


def ngram_sets(texts: pa.StringArray, ngram_size: int) -> Ragged:
    """Return each text's distinct word n-grams as sorted 64-bit hashes."""
    ngrams = ngram_hashes(split_words(texts).hashes(), ngram_size)
    ngrams = Ragged(ngrams.values.view(np.int64), ngrams.offsets)
    for row in range(len(ngrams)):
        ngrams[row].sort()
    is_first = np.diff(ngrams.values, prepend=0) != 0
    is_first[ngrams.offsets[:-1]] = True
    return ngrams.where(is_first)


def pairwise_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, with zeros on the diagonal."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    set_ids = sets.owners[order]
    _, doc_freqs = np.unique(values, return_counts=True)
    is_rare = np.repeat(doc_freqs <= _RARE_NGRAM_THRESHOLD, doc_freqs)
    intersections = np.zeros((len(sets), len(sets)), np.int64)

    indices = np.flatnonzero(is_rare)
    for offset in range(1, min(_RARE_NGRAM_THRESHOLD, doc_freqs.max())):
        indices = indices[indices + offset < len(values)]
        indices = indices[values[indices] == values[indices + offset]]
        np.add.at(
            intersections.ravel(),
            set_ids[indices] * len(sets) + set_ids[indices + offset],
            1,
        )
    intersections += intersections.T

    postings = Ragged.from_lengths(
        set_ids[~is_rare], doc_freqs[doc_freqs > _RARE_NGRAM_THRESHOLD]
    )
    column_indices = postings.owners
    for start in range(0, len(postings), _COLUMNS_PER_BATCH):
        end = min(start + _COLUMNS_PER_BATCH, len(postings))
        batch = slice(postings.offsets[start], postings.offsets[end])
        incidence = np.zeros((len(sets), end - start), np.float32)
        incidence[postings.values[batch], column_indices[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, 0)
    return intersections
