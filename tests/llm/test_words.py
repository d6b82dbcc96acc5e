"""Tests for vectorised tokenisation and hashing against regexes and string equality."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from floorgauge.llm.arrays import slice_by_size
from floorgauge.llm.words import Words, unicode_words

TEXTS_STRATEGY = st.lists(st.text("abAZ9 \n.\0é\U0001f527", max_size=90), max_size=6)


@given(TEXTS_STRATEGY)
def test_tokens_match_reference_regex(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    tokens = words.spelled(np.arange(len(words.owners))).to_pylist()
    assert list(zip(words.owners, tokens)) == [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    ]


@given(st.lists(st.text("ab ", max_size=30), max_size=6), st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_are_equal(texts, size):
    tokenised_texts = [text.split() for text in texts]
    shingles = [
        tuple(words[i : i + size])
        for words in tokenised_texts
        for i in range(len(words))
    ]
    hashes = Words(pa.array(texts, pa.string())).shingles(size).tolist()
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


def test_hash_depends_on_every_byte_of_long_word():
    variants = [
        f"{'a' * i}b{'a' * (size - i)}" for size in range(80) for i in range(size + 1)
    ]
    assert len(set(Words(pa.array(variants)).hashes())) == len(variants)


def test_unicode_text_is_lowercased_and_split_on_punctuation():
    words = unicode_words(pa.array(["ÉTÉ—Привет мир。42"]), digits=False)
    assert [w.as_py().decode() for w in words.spelled(np.arange(3))] == [
        "été",
        "привет",
        "мир",
    ]


@given(st.lists(st.integers(0, 30), max_size=30))
def test_slices_cover_input_and_split_at_size_limit(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in slice_by_size(np.array(sizes, int), 20)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch[:-1]) < 20 for batch in batches)
