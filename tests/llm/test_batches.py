"""Test the vectorized array helpers against pure Python reference implementations."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from latemile.llm.batches import ngram_hashes, split_terms, split_words

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x1c\xa0abÉ.-1📦", max_size=30),
    min_size=1,
    max_size=8,
)


def decode_words(tokenized):
    return [
        tokenized.vocabulary.take(tokenized.places[i]).to_pylist()
        for i in range(len(tokenized.places))
    ]


@given(TEXTS)
def test_tokenizers_match_regex_reference(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    assert decode_words(split_words(sliced)) == [
        re.findall(r"[^ \t-\r]+", text or "") for text in texts
    ]
    assert decode_words(split_terms(sliced)) == [
        re.findall(r"\w+", (text or "").lower()) for text in texts
    ]


@given(TEXTS, st.integers(1, 4))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    tokenized = split_words(pa.array(texts, pa.string()))
    ngrams = [
        [tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))]
        for words in decode_words(tokenized)
    ]
    hashes = ngram_hashes(tokenized.hashes(), n)
    assert hashes.lengths.tolist() == list(map(len, ngrams))
    pairs = set(zip(sum(ngrams, []), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))
