"""A static membership filter for 64-bit keys, at about 9 bits per key (Graf and Lemire, Binary Fuse Filters, 2022)."""

import itertools
import math
from dataclasses import dataclass

import numpy as np

from latemile.llm.batches import splitmix64


@dataclass(frozen=True)
class FuseFilter:
    """A binary fuse filter with no false negatives and a false positive rate of 1/256.

    Each key maps to one cell in each of three consecutive segments, and these cells XOR to its fingerprint.
    """

    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        keys = np.unique(keys)
        # Sizing formulas from the paper for a 3-wise filter.
        log_size = math.log(max(len(keys), 2))
        segment_length = 2 ** min(int(log_size / math.log(3.33) + 2.25), 18)
        capacity = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        segment_count = max(3, math.ceil(capacity / segment_length))
        # Construction rarely fails; each retry uses a new seed and one more segment.
        for seed in itertools.count():
            fuse_filter = cls(
                seed,
                segment_length,
                np.zeros((segment_count + seed) * segment_length, np.uint8),
            )
            if fuse_filter._fill(keys):
                return fuse_filter

    def contains(self, keys: np.ndarray) -> np.ndarray:
        indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[indices]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = self.segment_length
        primary_hash = splitmix64(keys.view(np.uint64) + np.uint64(self.seed))
        secondary_hash = splitmix64(primary_hash)
        first = (primary_hash >> 32) * np.uint64(len(self.cells) - 2 * length) >> 32
        second = (first + length) ^ (secondary_hash & (length - 1))
        third = (first + 2 * length) ^ ((secondary_hash >> 18) & (length - 1))
        return np.stack([first, second, third]).astype(np.int64), (
            secondary_hash >> 56
        ).astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells layer by layer, then assign those cells in reverse. Return True on success."""
        indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(indices.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(key_index_sums, indices.ravel(), np.tile(np.arange(len(keys)), 3))
        layers = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            layers.append((peeled, singletons[first_indices]))
            affected_cells = indices[:, peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, 3))
            singletons = affected_cells[key_counts[affected_cells] == 1]
        for peeled, assigned_cells in reversed(layers):
            self.cells[assigned_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.cells[indices[:, peeled]]
            )
        return not key_counts.any()
