"""Tests for sequence packing, comparing bins with an exhaustive search and token IDs with full-text tokenization."""

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnull
from tokenizers import Tokenizer

from latemile.llm import queries
from latemile.llm.packing import assemble_sequences, pack_pieces, plan_bins
from latemile.llm.tokenizing import TextEncoder, tokenize_documents
from latemile.operators.combine import literal_frame
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    stored_rows,
)
from tests.support import sorted_rows

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
ENCODERS = [TextEncoder(TOKENIZER.to_str(), by_word) for by_word in (False, True)]
FRAGMENTS = [
    *" \t\n\x0b\r\x1c\x85\xa0 ́ΣİeÉ1.📦",
    "'s",
    "'",
    "s",
    "word",
    "<|endoftext|>",
]


def token_id_bytes(text):
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


def sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@given(st.lists(st.integers(1, 20), max_size=11))
@settings(deadline=None)
def test_each_bin_is_maximally_filled_from_remaining_pieces(lengths):
    for combination, bin_count in plan_bins(Counter(lengths), 20):
        for _ in range(bin_count):
            subset_sums = (
                sum(subset)
                for size in range(len(lengths) + 1)
                for subset in combinations(lengths, size)
            )
            assert sum(combination.elements()) == max(
                total for total in subset_sums if total <= 20
            )
            for length in combination.elements():
                lengths.remove(length)
    assert not lengths


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = np.random.default_rng(0)
    histogram = {
        length: int(rng.integers(10**7, 10**8) * math.exp(-length / 600))
        for length in range(1, 2049)
    }
    plan = list(plan_bins(histogram, 2048))
    assert len(plan) < 4 * 2048
    assert (
        sum(bin_count for _, bin_count in plan)
        < 1.0001 * sum(length * count for length, count in histogram.items()) / 2048
    )


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None)
def test_per_word_encoding_matches_full_text_encoding(texts):
    for encoder in ENCODERS:
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert [encoded[i].tobytes() for i in range(len(texts))] == [
            token_id_bytes(text)[:-4] for text in texts
        ]


def test_query_packs_all_pieces_with_near_minimal_sequence_count(spark, sample_data):
    pieces = queries.packed_pieces(spark, sample_data).collect()
    expected = []
    for row in stored_rows(sample_data):
        ids = token_id_bytes(row["text"])
        for piece_index, start in enumerate(range(0, len(ids), 4 * 2048)):
            chunk = ids[start : start + 4 * 2048]
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start // 4,
                    len(chunk) // 4,
                    zlib.crc32(chunk),
                )
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and len(lengths) <= 1.005 * math.ceil(
        sum(lengths) / 2048
    )


def test_packing_handles_skew_ties_and_invalid_lengths(spark, many_partitions):
    rows = [(i // 2, 0, 3 if i % 4 else i % 10 + 1, "stale") for i in range(500)]
    rows += [(-1, 0, length, "stale") for length in (None, 0, 11)]
    df = literal_frame(
        spark, rows, "doc_id bigint, piece int, length bigint, offset string"
    )
    packed_df = pack_pieces(df, 10)
    assert sorted_rows(packed_df) == sorted_rows(pack_pieces(df.repartition(3), 10))
    assert sorted_rows(packed_df.where(isnull("sequence_id")).select("length")) == [
        (0,),
        (11,),
        (None,),
    ]
    lengths = sequence_lengths(packed_df.where("doc_id >= 0").collect())
    assert max(lengths) == 10 and sum(lengths) == sum(row[2] for row in rows[:500])


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    pieces_df = tokenize_documents(
        edge_case_documents(spark), TOKENIZER_FILE, 2048, end_id=0, by_word=True
    )
    pieces_by_doc = defaultdict(list)
    for sequence in assemble_sequences(pack_pieces(pieces_df, 2048)).collect():
        assert len(sequence.ids) == 4 * sequence.length <= 4 * 2048
        for offset, length, doc_id, piece_index in sequence.pieces:
            pieces_by_doc[doc_id].append(
                (piece_index, sequence.ids[4 * offset : 4 * (offset + length)])
            )
    expected = {
        doc_id: token_id_bytes(text) * (2 if doc_id == 4 else 1)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    }
    assert {
        doc_id: b"".join(ids for _, ids in sorted(pieces))
        for doc_id, pieces in pieces_by_doc.items()
    } == expected
    assert pack_pieces(
        tokenize_documents(documents(spark, []), TOKENIZER_FILE, 2048, end_id=0), 2048
    ).isEmpty()


@pytest.mark.parametrize("words, lengths", [(3, [4]), (4, [4, 1])])
def test_splits_only_documents_exceeding_sequence_length(spark, words, lengths):
    pieces_df = tokenize_documents(
        documents(spark, [(1, "a " * words)]), TOKENIZER_FILE, 4, end_id=0
    )
    assert [row.length for row in pieces_df.collect()] == lengths
