"""Tokenize documents and split the token ids into segments that fit a training sequence."""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode
from tokenizers import Tokenizer

from latemile.llm.batches import Ragged, map_chunks, split_words

ID_TYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 24 * 2**20
_WORDS_PER_CALL = 256
_ID_LIST_TYPE = pa.list_(pa.uint32())


class TextEncoder:
    """Encode batches of text with a tokenizer from the `tokenizers` library.

    With `by_word`, each distinct word is encoded once and cached until the cache reaches MAX_CACHE_BYTES. This is
    several times faster, and produces the same ids provided the tokenizer splits on whitespace and discards it.
    """

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.StringArray) -> Ragged:
        if self._by_word:
            vocabulary, word_indices = split_words(texts)
            return word_indices.expand(self._encode_vocabulary(vocabulary))
        encodings = self._tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        return Ragged.from_arrow(
            pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
        )

    def _encode_vocabulary(self, vocabulary: pa.StringArray) -> Ragged:
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        row_indices = np.full(len(vocabulary), -1)
        cache_hits = np.flatnonzero(vocab_indices >= 0)
        row_indices[vocab_indices[cache_hits]] = np.arange(len(cache_hits))
        new_words = vocabulary.filter(row_indices < 0)
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(new_words.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        ]
        row_indices[row_indices < 0] = np.arange(len(cache_hits), len(vocabulary))
        encoded = pa.concat_arrays([self._ids.take(cache_hits), *new_ids]).take(
            row_indices
        )
        if self._words.nbytes + self._ids.nbytes < MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, *new_ids])
        return Ragged.from_arrow(encoded)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return Ragged(np.array(encoding.ids, ID_TYPE), offsets).to_arrow()


def tokenize_documents(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append `end_id` and split the ids into segments of `max_tokens`. The last may be shorter.

    Returns doc_id, piece (zero-based segment index), start (token offset), length, and `ids` packed as little-endian
    uint32 values. The tokenizer file is read on the driver. See `TextEncoder` for `by_word`.

    Null or empty text encodes to `end_id` alone. Text is never truncated. Duplicate rows are each encoded, null ids
    pass through, other columns are ignored, and empty input produces empty output.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> dict:
        encoded = _get_cached_encoder(definition.value, by_word).encode(chunk["text"])
        ids = Ragged.from_lengths(
            np.insert(encoded.values, encoded.offsets[1:], end_id), encoded.lengths + 1
        )
        return {
            "pieces": [
                [
                    ids[row][start : start + max_tokens].tobytes()
                    for start in range(0, length, max_tokens)
                ]
                for row, length in enumerate(ids.lengths)
            ]
        }

    tokenized = map_chunks(
        documents.select("doc_id", "text"), tokenize_chunk, "pieces array<binary>"
    )
    return tokenized.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_tokens).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str, by_word: bool) -> TextEncoder:
    """Return one encoder per Python worker, so that all of the worker's tasks share its word cache."""
    return TextEncoder(definition, by_word)
