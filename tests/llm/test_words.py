"""Test vectorized word splitting and hashing against a row-by-row reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starkeep.llm.texts import iter_chunks
from starkeep.llm.words import ALPHANUMERIC, split_words, window_hashes

TEXTS = st.lists(st.text("aA \n\x00,é 🙂", max_size=40), min_size=1, max_size=6)


def assert_one_to_one(keys, hashes):
    pairs = {
        pair
        for row in zip(keys, hashes, strict=True)
        for pair in zip(*row, strict=True)
    }
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 6))
def test_window_hashes_match_iff_words_match(texts, length):
    tokenized = [text.encode().split() for text in texts]
    windows = [
        list(zip(*(words[shift:] for shift in range(length)))) for words in tokenized
    ]
    sliced = pa.array(["skipped", *texts]).slice(1)
    assert_one_to_one(windows, window_hashes(split_words(sliced).hashes, length))


@settings(deadline=None)
@given(TEXTS)
def test_alphanumeric_split_lowercases_only_ascii(texts):
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    assert_one_to_one(
        expected, split_words(pa.array(texts), ALPHANUMERIC, lower=True).hashes
    )


def test_chunks_respect_size_limit_without_splitting_long_text():
    batch = pa.record_batch({"text": ["a", "b", "c" * 5000, "", "", "", ""]})
    assert [len(chunk) for chunk in iter_chunks([batch, batch[:0]], limit=1600)] == [
        2,
        1,
        3,
        1,
    ]
