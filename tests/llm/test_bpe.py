"""Test speculative BPE encoding and decoding against the tokenizers library."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starkeep.llm import bpe, vocabulary
from starkeep.llm.arrays import Ragged
from starkeep.llm.queries import bpe_round_trip
from starkeep.llm.vocabulary import library_encoder, read_tokenizer_definition
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, random_text, sample_rows

FRAGMENTS = [
    " ",
    "\n",
    "\n\n",
    " ",
    "　",
    "\x1f",
    "'s",
    "'",
    "<|endoftext|>",
    "aaa",
    "00",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=15).map(
    "".join
)


@pytest.fixture(scope="module")
def definition(tokenizer_path):
    return read_tokenizer_definition(tokenizer_path)


@pytest.fixture(scope="module")
def merges(definition):
    return bpe.Merges(definition)


@pytest.fixture(scope="module", params=[bpe.speculative_encoder, library_encoder])
def encoder(request, definition):
    return request.param(definition)


def assert_encodes_like(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encoding_matches_tokenizers_library(tokenizer, encoder, texts):
    assert_encodes_like(tokenizer, encoder, texts)


def test_cache_eviction_does_not_change_encoding(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(vocabulary, "_REMEMBERED_PIECES", 50)
    for seed in range(3):
        assert_encodes_like(
            tokenizer, encoder, [random_text(seed, 400, vocabulary=200)]
        )


def test_token_pair_is_compatible_iff_merge_reproduces_it(merges):
    pairs = np.random.default_rng(0).integers(
        0, [[3000, 3000]] * 8000 + [[50_256] * 2] * 4000
    )
    pairs = np.vstack([pairs, np.repeat(np.arange(3000), 2).reshape(-1, 2)])
    token_bytes = merges.vocabulary.tokens.to_pylist()
    expected = [
        [
            token
            for token in merges.merge(token_bytes[left] + token_bytes[right])
            if token >= 0
        ]
        == [left, right]
        for left, right in pairs
    ]
    assert merges.compatible(*pairs.T).tolist() == expected
    assert 100 < expected.count(False)


def test_falls_back_to_merge_only_for_mispredicted_words(
    merges, tokenizer, monkeypatch
):
    merge_calls, merge = [], merges.merge
    monkeypatch.setattr(
        merges, "merge", lambda word: merge_calls.append(word) or merge(word)
    )
    words = [
        " the",
        " tokenizer",
        " unbelievably",
        " thereous",
        " anorblesh",
        " ingesst",
    ]
    word_bytes = Ragged.from_strings(pa.array(words))
    expected = [tokenizer.encode(word).ids for word in words]
    assert [ids.tolist() for ids in merges.encode_words(word_bytes)] == expected
    proposed = [
        row[row >= 0].tolist() for row in word_bytes.holding(merges.propose(word_bytes))
    ]
    misses = [
        word.encode()
        for word, *pair in zip(words, proposed, expected)
        if pair[0] != pair[1]
    ]
    assert merge_calls == misses and 0 < len(misses) < len(words)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_encode_decode_round_trip(spark, tokenizer, tokenizer_path, rows):
    encoded_df = bpe.encode(documents(spark, rows), tokenizer_path)
    expected_rows = [(doc_id, text or "") for doc_id, text in rows]
    assert bag(encoded_df, "doc_id", "token_ids") == Counter(
        (doc_id, tuple(tokenizer.encode(text).ids)) for doc_id, text in expected_rows
    )
    assert bag(bpe.decode(encoded_df, tokenizer_path)) == Counter(expected_rows)


def test_decode_matches_library_on_invalid_utf8_and_unknown_ids(
    spark, tokenizer, tokenizer_path
):
    id_lists = [
        *np.random.default_rng(1).integers(90, 260, (200, 6)).tolist(),
        [50_256, 60_000, 64],
    ]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, 64])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded_df = bpe.decode(encoded_df, tokenizer_path)
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.text for row in sorted(decoded_df.collect())] == ["a", "", *expected]


def test_rejects_unsupported_tokenizer(tokenizer_path):
    with pytest.raises(ValueError):
        read_tokenizer_definition(
            os.path.join(os.path.dirname(tokenizer_path), "word_bpe_49k.json")
        )


def test_query_matches_library_on_sample_data(spark, small, tokenizer):
    def build_expected_row(doc_id, text):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    actual = sorted(bpe_round_trip(spark, small).collect())
    assert actual == [build_expected_row(*row) for row in sample_rows(small)]
