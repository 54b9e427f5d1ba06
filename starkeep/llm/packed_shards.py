"""Shard file format for token ids, bit-packed at the minimum width for the vocabulary.

    blocks      up to 65,536 ids each, `bits` wide, least significant bit first, byte-aligned
    block table (token offset, byte offset) for each block, plus a final entry for the end
    documents   (doc_id, 1 if the id is not null, number of tokens) for each document
    trailer     (magic, bits, number of blocks, number of documents)

Table entries are little-endian 64-bit integers. A range read accesses only the blocks it overlaps.
"""

from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from starkeep.llm.arrays import Ragged, lengths_to_offsets

_MAGIC = int.from_bytes(b"TOKPACK1", "little")
_BLOCK_IDS = 1 << 16


def bits_for(vocabulary_size: int) -> int:
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack token ids at a width of `bits`, which must be at most 32."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << bits:
        raise ValueError(f"An id does not fit into {bits} bits.")
    all_bits = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(all_bits[:, :bits].ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the token ids at positions [start, stop) of a packed block."""
    byte_windows = np.ndarray(len(packed) + 1, "<u8", packed + bytes(8), strides=(1,))
    bit_offsets = np.arange(start, stop) * bits
    shifted = byte_windows[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
    return (shifted & (1 << bits) - 1).astype("<u4")


def write_shard(
    file: BinaryIO, bits: int, batches: Iterable[tuple[pa.Array, Ragged]]
) -> int:
    """Stream (doc ids, token ids) batches to a shard and return the number of tokens written."""
    blocks = [(0, 0)]
    documents = [np.zeros((0, 3), np.int64)]
    for doc_ids, ids in batches:
        documents.append(
            np.column_stack([doc_ids.fill_null(0), doc_ids.is_valid(), ids.lengths()])
        )
        for start in range(0, len(ids.values), _BLOCK_IDS):
            block = ids.values[start : start + _BLOCK_IDS]
            token_offset, byte_offset = blocks[-1]
            blocks.append(
                (token_offset + len(block), byte_offset + file.write(pack(block, bits)))
            )
    documents = np.concatenate(documents)
    for table in blocks, documents, [_MAGIC, bits, len(blocks) - 1, len(documents)]:
        file.write(np.array(table, "<i8").tobytes())
    return blocks[-1][0]


class Shard:
    """Random-access reader for an open shard file. Usable in data loaders without Spark."""

    def __init__(self, file: BinaryIO):
        self._file = file
        magic, self.bits, num_blocks, num_docs = self._last_entries(4).tolist()
        if magic != _MAGIC:
            raise ValueError("This is not a complete shard of packed token ids.")
        tables = self._last_entries(2 * (num_blocks + 1) + 3 * num_docs + 4)[:-4]
        self._ids_before, self._bytes_before = (
            tables[: 2 * (num_blocks + 1)].reshape(-1, 2).T
        )
        doc_ids, has_id, lengths = tables[2 * (num_blocks + 1) :].reshape(-1, 3).T
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)
        self.doc_offsets = lengths_to_offsets(lengths)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions [start, stop) of the shard."""
        if not 0 <= start <= stop <= self._ids_before[-1]:
            raise IndexError(
                f"The shard holds {self._ids_before[-1]} ids, not {start} to {stop}."
            )
        parts = [np.zeros(0, "<u4")]
        first_block = np.searchsorted(self._ids_before, start, "right") - 1
        for block in range(first_block, np.searchsorted(self._ids_before, stop)):
            offset, end = self._ids_before[block : block + 2].tolist()
            start_byte, end_byte = self._bytes_before[block : block + 2].tolist()
            self._file.seek(start_byte)
            packed = self._file.read(end_byte - start_byte)
            parts.append(
                unpack(
                    packed, self.bits, max(start - offset, 0), min(stop, end) - offset
                )
            )
        return np.concatenate(parts)

    def documents(self, start: int, stop: int) -> Ragged:
        """Read the token ids of the documents at positions [start, stop) of the shard."""
        offsets = self.doc_offsets[start : stop + 1]
        return Ragged(self.read(offsets[0], offsets[-1]), offsets - offsets[0])

    def _last_entries(self, count: int) -> np.ndarray:
        self._file.seek(-8 * count, 2)
        return np.frombuffer(self._file.read(8 * count), "<i8")
