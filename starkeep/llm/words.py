"""Vectorized tokenization and 64-bit hashing of words and word n-grams for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starkeep.llm.arrays import Ragged, mix64

# Lookup tables for `bytes.translate` that map word bytes to 1 and delimiter bytes to 0.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


class Words(NamedTuple):
    """Tokenized texts: each word's byte offsets in `data`, and the word hashes grouped by text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged


def split_words(
    texts: pa.Array, byte_table: bytes = NOT_SPACE, *, lower: bool = False
) -> Words:
    """Split each text into maximal runs of word bytes. `lower` first lowercases ASCII A-Z only."""
    encoded = Ragged.from_strings(texts)
    data = encoded.values.tobytes().lower() if lower else encoded.values.tobytes()
    in_word = np.frombuffer(data.translate(byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[encoded.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = Ragged(
        _hash_spans(data, starts, ends), np.searchsorted(starts, encoded.offsets)
    )
    return Words(data, starts, ends, hashes)


def window_hashes(words: Ragged, length: int, seed: int = 0) -> Ragged:
    """Hash every n-gram of `length` words in each text, ordered by start position."""
    hashes, window_size = words.values, 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = mix64(hashes[:-step] + np.uint64(seed)) + hashes[step:]
        window_size += step
    starts = Ragged.counting(
        np.maximum(words.lengths() - length + 1, 0), words.offsets[:-1]
    )
    return starts.holding(hashes[starts.values])


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span as the sum of the position-dependent hashes of its 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    blocks = Ragged.counting((ends - starts + 7) >> 3)
    span_ids = blocks.owners()
    offsets = blocks.values << 3
    block_starts = starts[span_ids] + offsets
    sizes = np.minimum(ends[span_ids] - block_starts, 8)
    content = uint64_view[block_starts] << (64 - 8 * sizes).view(np.uint64)
    return blocks.holding(
        mix64(content ^ mix64((offsets + sizes).view(np.uint64)))
    ).sums()
