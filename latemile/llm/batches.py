"""Vectorized text processing within a task, using Arrow and NumPy to avoid creating a Python object per word."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latemile.shipping import ship_library

CHUNK_BYTES = 2 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    content: str = "text",
) -> DataFrame:
    """Apply `func` to each chunk of rows, replacing the `content` column with the `schema` columns it returns.

    A chunk holds about CHUNK_BYTES of content, plus at most one larger value, which bounds task memory.
    Unless the session already configures an Arrow batch size, this sets it to a few chunks: both the JVM and the
    worker hold copies of a batch, and the default size is many times larger.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)
    added_schema = StructType.fromDDL(schema)
    added_arrow_schema = to_arrow_schema(added_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[content]).fill_null(0).to_numpy()
            starts = np.flatnonzero(
                np.diff(np.cumsum(sizes) // CHUNK_BYTES, prepend=-1)
            )
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                chunk = batch.slice(start, end - start)
                new_columns = func(chunk)
                result = chunk.drop_columns(content)
                for field in added_arrow_schema:
                    result = result.append_column(
                        field, pa.array(new_columns[field.name], field.type)
                    )
                yield result
        # The idle worker process stays alive, so release executor memory for later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(
        process_batches, StructType([*df.drop(content).schema, *added_schema])
    )


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows stored contiguously: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        return cls.from_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, keeping every row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the `lookup` row it indexes, flattening the results within each row."""
        gathered = Ragged.from_arrow(lookup.to_arrow().take(self.values))
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


class TokenizedTexts(NamedTuple):
    """Texts encoded as vocabulary indices (`places`), so that each distinct token is processed only once."""

    vocabulary: pa.StringArray
    places: Ragged

    def hashes(self) -> Ragged:
        return Ragged(
            hash_strings(self.vocabulary)[self.places.values], self.places.offsets
        )


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Tokenize texts on whitespace. A null text yields no tokens."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts.fill_null("")))


def split_terms(texts: pa.StringArray) -> TokenizedTexts:
    """Tokenize texts into lowercase alphanumeric terms. A null text yields no tokens."""
    vocabulary, word_ids = split_words(texts)
    terms = _dictionary_encode(
        pc.split_pattern_regex(pc.utf8_lower(vocabulary), f"[^{TERM_CHARACTERS}]+")
    )
    return TokenizedTexts(terms.vocabulary, word_ids.expand(terms.places))


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(word_hashes: Ragged, n: int) -> Ragged:
    """Hash each row's n-grams in order. A row shorter than `n`, even an empty one, is padded to a single n-gram."""
    padding = np.maximum(n - word_hashes.lengths, 0)
    values = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], padding), 0
    )
    hashes = values[: len(values) - n + 1]
    for shift in range(1, n):
        hashes = splitmix64(hashes) + values[shift : shift + len(hashes)]
    counts = word_hashes.lengths + padding - (n - 1)
    starts = np.arange(counts.sum()) + np.repeat(
        np.arange(len(word_hashes)) * (n - 1), counts
    )
    return Ragged.from_lengths(splitmix64(hashes[starts]), counts)


def _dictionary_encode(token_lists: pa.ListArray) -> TokenizedTexts:
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    token_ids = Ragged.from_lengths(
        encoded.indices.to_numpy(), token_lists.value_lengths().to_numpy()
    )
    return TokenizedTexts(
        encoded.dictionary, token_ids.where(pc.binary_length(tokens).to_numpy() > 0)
    )
