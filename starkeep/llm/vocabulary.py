"""Byte-level BPE vocabularies and a caching encoder that tokenizes each distinct word only once."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starkeep.llm.arrays import Ragged, lengths_to_offsets

ENCODING_CHUNK_BYTES = 4 << 20
_REMEMBERED_PIECES = 1 << 19
_PIECES_PER_BATCH = 1 << 14

# Byte-level vocabularies map these bytes to their own code points. All other bytes map to
# consecutive code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + i): byte for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


class Vocabulary:
    """Maps each token id in a tokenizer definition to its bytes."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        entries = config["model"]["vocab"].items()
        id_to_token = {
            token_id: token for token, token_id in entries if token not in self.special
        }
        id_to_bytes = {
            token_id: token_to_bytes(token) for token_id, token in id_to_token.items()
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in self.special.items()
        }
        self.size = max(id_to_bytes) + 1
        self.tokens = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size)], pa.binary()
        )
        self.lengths = Ragged.from_strings(self.tokens).lengths()

    def decode(self, ids: Ragged) -> pa.StringArray:
        """Decode each row to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        is_unknown = (ids.values < 0) | (ids.values >= self.size)
        tokens = self.tokens.take(pa.array(ids.values, mask=is_unknown)).fill_null(b"")
        token_bytes = Ragged.from_strings(tokens)
        texts = Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    def by_piece(self, ids: np.ndarray, pieces: pa.Array) -> Ragged:
        """Split the concatenated token ids of `pieces` into one row per piece."""
        byte_offsets = Ragged.from_strings(pieces).offsets
        return Ragged(
            ids, np.searchsorted(lengths_to_offsets(self.lengths[ids]), byte_offsets)
        )


class PieceEncoder:
    """Splits texts into pieces at guaranteed token boundaries and encodes only uncached pieces.

    A piece is roughly a word with its leading space. The most frequently used pieces are kept in a
    bounded cache, whose contents never affect the result.
    """

    def __init__(
        self, vocabulary: Vocabulary, encode_pieces: Callable[[list[str]], np.ndarray]
    ):
        self.vocabulary = vocabulary
        self._encode_pieces = encode_pieces
        special_lead_bytes = [text.encode()[0] for text in vocabulary.special]
        self._opens_word = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *special_lead_bytes]
        )
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each full text as 32-bit token ids."""
        # Arrow would otherwise retain the memory of large hash tables from earlier chunks.
        pa.default_memory_pool().release_unused()
        text_bytes = Ragged.from_strings(texts)
        splits = self._cuts(text_bytes)
        num_cached = len(self._pieces)
        pieces = pa.concat_arrays(
            [self._pieces, Ragged(text_bytes.values, splits).to_binaries()]
        )
        dict_array = pieces.dictionary_encode()
        unique_pieces = dict_array.dictionary
        piece_idx = dict_array.indices.to_numpy()[num_cached:]
        new_ids = (
            self._encode_new(unique_pieces.slice(start, _PIECES_PER_BATCH))
            for start in range(num_cached, len(unique_pieces), _PIECES_PER_BATCH)
        )
        ids_by_piece = pa.concat_arrays([self._ids, *new_ids])
        self._remember(
            unique_pieces,
            ids_by_piece,
            np.bincount(piece_idx, minlength=len(unique_pieces)),
        )
        ids = Ragged.from_lists(ids_by_piece.take(piece_idx))
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(splits, text_bytes.offsets)]
        )

    def _cuts(self, texts: Ragged) -> np.ndarray:
        """Return the byte offsets at which to split the texts into pieces.

        The pre-tokenizer regex always splits before the last whitespace character preceding a word
        in the same text, so no token can cross these offsets.
        """
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        space_idx = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary[space_idx] = self._opens_word[data[space_idx + 1]]
        is_boundary[texts.offsets - 1] = False
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_new(self, pieces: pa.Array) -> pa.ListArray:
        strings = pieces.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        return self.vocabulary.by_piece(self._encode_pieces(strings), pieces).to_lists()

    def _remember(self, pieces: pa.Array, ids: pa.Array, counts: np.ndarray) -> None:
        counts[: len(self._uses)] += self._uses
        # Long pieces rarely repeat, and excluding them bounds the cache size in bytes.
        keep_idx = np.flatnonzero(Ragged.from_strings(pieces).lengths() <= 32)
        if len(keep_idx) > _REMEMBERED_PIECES:
            evict_idx = np.argpartition(-counts[keep_idx], _REMEMBERED_PIECES)[
                _REMEMBERED_PIECES:
            ]
            keep_idx = np.delete(keep_idx, evict_idx)
        self._pieces, self._ids, self._uses = (
            pieces.take(keep_idx),
            ids.take(keep_idx),
            counts[keep_idx],
        )


def token_to_bytes(token: str) -> bytes:
    """Convert a token string from a byte-level vocabulary to its raw bytes."""
    return bytes(map(_CHAR_TO_BYTE.__getitem__, token))


def read_tokenizer_definition(path: str) -> str:
    """Read and validate a `tokenizer.json` file, returning its contents.

    Jobs ship the contents to executors, so executors do not need a local copy. The file must
    describe plain byte-level BPE, which preserves every byte of the input.
    """
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(f"{path} does not describe plain byte-level BPE.")
    return definition


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> PieceEncoder:
    """Return this worker's cached `tokenizers`-backed encoder, with no truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_pieces(pieces: list[str]) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast(
            [pieces], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    return PieceEncoder(Vocabulary(definition), encode_pieces)
