"""Byte-pair encoding (BPE) using speculative tokenization with verification, plus decoding.

Greedy longest match proposes candidate tokens for each word. A token sequence is the correct
encoding if and only if every adjacent pair is *compatible*, meaning that encoding the pair on its
own yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
The check is vectorized over all pairs in a chunk, and only words with an incompatible pair fall
back to the standard merge loop.

Token ids match the tokenizers library with no added special tokens, truncation or padding. Only
pre-tokenization is delegated to that library, because it depends on the library's Unicode version.
"""

import heapq
import json
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from starkeep.llm.arrays import Ragged, lengths_to_offsets
from starkeep.llm.texts import Columns, select_id_and_text, map_chunks, prepare_workers
from starkeep.llm.vocabulary import (
    ENCODING_CHUNK_BYTES,
    PieceEncoder,
    Vocabulary,
    token_to_bytes,
    read_tokenizer_definition,
)

# Longer words are split into segments of this size and matched in parallel. This is safe because a
# bad split just fails verification.
_PROPOSED_BYTES = 64


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document and return `doc_id`, `n_tokens` and `token_ids`.

    Text that matches a special token is encoded as that token.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        ids = speculative_encoder(definition).encode(chunk["text"])
        return {"n_tokens": ids.lengths(), "token_ids": ids.to_lists()}

    schema = "doc_id long, n_tokens long, token_ids array<int>"
    return map_chunks(
        select_id_and_text(docs), encode_chunk, schema, ENCODING_CHUNK_BYTES
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids`, including special tokens, and return `doc_id` and `text`.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    prepare_workers(encoded_df.sparkSession)
    vocabulary = Vocabulary(read_tokenizer_definition(tokenizer_path))

    @F.arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return vocabulary.decode(Ragged.from_lists(token_ids))

    return encoded_df.select(
        "doc_id", decode_udf(F.array_compact("token_ids")).alias("text")
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode each document in a single pass.

    Returns `doc_id`, `n_tokens`, `id_bytes` (the token ids as little-endian 32-bit integers) and
    the `decoded` text.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def round_trip_chunk(chunk: pa.RecordBatch) -> Columns:
        encoder = speculative_encoder(definition)
        ids = encoder.encode(chunk["text"])
        return {
            "n_tokens": ids.lengths(),
            "id_bytes": ids.holding(ids.values.astype("<u4")).to_binaries(),
            "decoded": encoder.vocabulary.decode(ids),
        }

    schema = "doc_id long, n_tokens long, id_bytes binary, decoded string"
    return map_chunks(
        select_id_and_text(docs), round_trip_chunk, schema, ENCODING_CHUNK_BYTES
    )


@lru_cache(maxsize=1)
def speculative_encoder(definition: str) -> PieceEncoder:
    """Return the encoder for a tokenizer definition, cached per worker process."""
    merges = Merges(definition)
    return PieceEncoder(merges.vocabulary, merges.encode_pieces)


class Merges:
    """A tokenizer's BPE merge rules, indexed for vectorized encoding of many words."""

    def __init__(self, definition: str):
        self.vocabulary = Vocabulary(definition)
        model = json.loads(definition)["model"]
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        left_ids, right_ids, merged_ids = np.array(rules, np.int64).reshape(-1, 3).T
        if len(np.unique(merged_ids)) < len(merged_ids):
            raise ValueError(
                "Verification needs every token to be made by one merge only."
            )

        self._pairs = pd.Index(left_ids << 32 | right_ids)
        self._rank_of_pair = {
            pair: rank for rank, pair in enumerate(self._pairs.tolist())
        }
        self._lefts = left_ids
        self._rights = right_ids
        self._made = merged_ids.tolist()
        self._rank = np.full(self.vocabulary.size, -1)
        self._rank[merged_ids] = np.arange(len(merged_ids))
        byte_to_id = {
            token_to_bytes(token): token_id
            for token, token_id in vocab.items()
            if len(token) == 1
        }
        self._byte_tokens = [byte_to_id[bytes([byte])] for byte in range(256)]
        self._edges, self._token_at = self._trie(self._reachable_tokens())

        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        special_tokens = sorted(self.vocabulary.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

    def encode_pieces(self, pieces: list[str]) -> np.ndarray:
        """Encode the pieces and return their concatenated token ids."""
        pre_tokens, special_positions, special_ids = [], [], []
        for piece in pieces:
            for i, part in enumerate(self._special.split(piece)):
                if i % 2:
                    special_positions.append(len(pre_tokens))
                    special_ids.append(self.vocabulary.special[part])
                else:
                    pre_tokens += [word for word, _ in self._split(part)]
        data = np.frombuffer(token_to_bytes("".join(pre_tokens)), np.uint8)
        ids = self.encode_words(
            Ragged(data, lengths_to_offsets([len(word) for word in pre_tokens]))
        )
        return np.insert(
            ids.values, ids.offsets[special_positions], special_ids
        ).astype(np.int32)

    def encode_words(self, words: Ragged) -> Ragged:
        """Encode words greedily, falling back to exact BPE for those that fail verification."""
        token_at_pos = self.propose(words)
        starts = np.flatnonzero(token_at_pos >= 0)
        tokens = token_at_pos[starts]
        word_idx = words.owners()[starts]
        pairs = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        for failed_idx in np.unique(
            word_idx[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]
        ):
            start, end = words.offsets[failed_idx : failed_idx + 2].tolist()
            token_at_pos[start:end] = self.merge(words.values[start:end].tobytes())
        starts = np.flatnonzero(token_at_pos >= 0)
        return Ragged(token_at_pos[starts], np.searchsorted(starts, words.offsets))

    def propose(self, words: Ragged) -> np.ndarray:
        """Run greedy longest match and return the token id starting at each byte, or -1 if none."""
        token_at_pos = np.full(len(words.values), -1)
        cursor = np.flatnonzero(words.positions() % _PROPOSED_BYTES == 0)
        end = np.append(cursor[1:], len(words.values))
        while len(cursor):
            start = cursor
            pos = cursor
            stop = end
            node = np.full(len(cursor), -1)
            while len(start):
                node = self._edges.get_indexer(node << 8 | words.values[pos])
                is_token = (node >= 0) & (self._token_at[node] >= 0)
                token_at_pos[start[is_token]] = self._token_at[node[is_token]]
                active = (node >= 0) & (pos + 1 < stop)
                start = start[active]
                pos = pos[active] + 1
                stop = stop[active]
                node = node[active]
            cursor = cursor + self.vocabulary.lengths[token_at_pos[cursor]]
            cursor, end = cursor[cursor < end], end[cursor < end]
        return token_at_pos

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge.

        If `rank_limit` is given, only merges ranked below it count. The merges that produced the
        two tokens are undone in reverse order. At each step, the tokens on either side of the
        boundary must not have a merge that precedes the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = (
            np.full(len(left), len(self._made)) if rank_limit is None else rank_limit
        )
        while len(pair_idx):
            boundary_rank = self._pairs.get_indexer(left << 32 | right)
            crosses_boundary = (boundary_rank >= 0) & (boundary_rank < rank_limit)
            is_compatible[pair_idx[crosses_boundary]] = False
            last_rank = np.maximum(self._rank[left], self._rank[right])
            active = ~crosses_boundary & (last_rank >= 0)
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            last_rank = last_rank[active]
            # Equal-rank merges apply left to right, so a boundary merge precedes the right token's.
            undo_right = self._rank[right] == last_rank
            rank_limit = last_rank + undo_right
            left = np.where(undo_right, left, self._rights[last_rank])
            right = np.where(undo_right, self._lefts[last_rank], right)
        return is_compatible

    def merge(self, word: bytes) -> list[int]:
        """Run exact BPE and return the token id starting at each byte, or -1 if none."""
        get_rank = self._rank_of_pair.get
        # The trailing -1 sentinel never merges. It also serves as the first token's predecessor.
        tokens = [*map(self._byte_tokens.__getitem__, word), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        ranks = (
            get_rank(left << 32 | right) for left, right in zip(tokens, tokens[1:])
        )
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(tokens[pos] << 32 | tokens[right_pos]) != rank:
                continue
            tokens[pos], tokens[right_pos] = self._made[rank], -1
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in (prev_pos[pos], pos), (pos, next_pos[pos]):
                if (rank := get_rank(tokens[left] << 32 | tokens[right])) is not None:
                    heapq.heappush(heap, (rank, left))
        return tokens[:-1]

    def _reachable_tokens(self) -> set[int]:
        """Return the tokens whose bytes encode back to that token. Only these may be proposed."""
        valid_mask = self.compatible(
            self._lefts, self._rights, np.arange(len(self._made))
        )
        reachable = set(self._byte_tokens)
        rules = zip(self._lefts.tolist(), self._rights.tolist(), self._made, valid_mask)
        for left, right, merged, is_valid in rules:
            if is_valid and left in reachable and right in reachable:
                reachable.add(merged)
        return reachable

    def _trie(self, tokens: set[int]) -> tuple[pd.Index, np.ndarray]:
        """Build a byte trie and return its edges and the token id at each node, or -1 if none.

        `edges[i]` is the incoming edge of node i, packed as `parent << 8 | byte`.
        """
        token_bytes = self.vocabulary.tokens.to_pylist()
        edges, node_to_token = {}, {}
        for token in tokens:
            node = -1
            for byte in token_bytes[token]:
                node = edges.setdefault(node << 8 | byte, len(edges))
            node_to_token[node] = token
        return pd.Index(list(edges)), np.array(
            [node_to_token.get(node, -1) for node in edges.values()]
        )
