"""Byte-level prediction by partial matching (PPM), pretrained on a corpus.

A symbol is predicted from the longest context seen in training. If it never followed that context,
the model codes an *escape* and backs off to the next shorter one, down to a uniform distribution.
For a context seen n times with d distinct successors, a symbol seen c times has probability
c / (n + d) and the escape has d / (n + d) (method C of Moffat, "Implementing the PPM data
compression scheme", 1990). After an escape, the symbols that the longer context would have
predicted are *excluded* from the shorter one, so the symbol probabilities sum to exactly 1.

The model is an unpruned trie stored as a table. A node's key is a 1 followed by the bytes of its
path, so dropping the last byte gives the parent key. The byte 0xFF, which never occurs in UTF-8,
pads the context at the start of a text and serves as the end-of-text symbol. A-Z are lowercased.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkeep.llm.arrays import Ragged
from starkeep.llm.scoring import count_keys, distinct
from starkeep.llm.texts import Columns
from starkeep.sources.scratch import materialize, scratch_tables

_BOUNDARY = 0xFF
_SYMBOLS = 256
_MAX_ORDER = 6


@dataclass(frozen=True)
class PpmModel:
    """PPM model that computes each text's log10 probability (`score`) and `bits_per_byte`.

    Both include the end-of-text symbol, the only symbol in a null or empty text. `table` can be
    persisted and reused. Its `log_hit` is the log10 probability of a node's last byte given its
    parent, and `log_escape` is the log10 probability of escaping the node, adjusted for exclusion.
    """

    table: DataFrame
    order: int
    schema = "score double, bits_per_byte double"

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> "PpmModel":
        """Train on all rows with contexts up to `order` bytes. Empty input gives a uniform model."""
        if not 0 <= order <= _MAX_ORDER:
            raise ValueError(f"The order is between 0 and {_MAX_ORDER}, not {order}.")
        with scratch_tables(docs.sparkSession) as store:
            ngram_counts = count_keys(
                docs, lambda texts: _encode_ngrams(texts, order).values
            )
            nodes = store(_build_nodes(ngram_counts, order))
            hits = nodes.select("key", F.log10(F.expr("count / mass")).alias("log_hit"))
            return cls(
                materialize(hits.join(_compute_log_escapes(nodes), "key", "full")),
                order,
            )

    def needs(self) -> Callable[[Iterable[pa.Array]], np.ndarray]:
        return partial(_required_node_keys, order=self.order)

    def scorer(self) -> Callable[[pa.Table], Callable[[pa.Array], Columns]]:
        return partial(_make_scorer, order=self.order)


def _build_nodes(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Build the trie nodes with their `key`, `depth`, `count` and parent's `mass` (n + d)."""
    depths = ngram_counts.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.lit(order + 1)))
    )
    suffixes = depths.withColumn("key", F.expr(_suffix_sql("depth")))
    nodes = suffixes.groupBy("key", "depth").agg(F.sum("count").alias("count"))
    parent_window = Window.partitionBy(F.shiftright("key", 8))
    return nodes.withColumn("mass", F.sum(F.col("count") + 1).over(parent_window))


def _compute_log_escapes(nodes: DataFrame) -> DataFrame:
    """Compute `log_escape` for every context `key`.

    Any symbol that followed a context also followed its backoff context. Exclusion therefore
    removes the same counts after every escape, so the adjustment can be precomputed.
    """
    backoff = nodes.selectExpr(
        "key AS shorter", "count AS excluded", "mass AS shorter_mass"
    )
    uniform_defaults = {"excluded": 1, "shorter_mass": _SYMBOLS}
    escape_sql = (
        "count(*) / max(mass) * max(shorter_mass) / (max(shorter_mass) - sum(excluded))"
    )
    return (
        nodes.withColumn("shorter", F.expr(_suffix_sql("(depth - 1)")))
        .join(backoff, "shorter", "left")
        .fillna(uniform_defaults)
        .groupBy(F.shiftright("key", 8).alias("key"))
        .agg(F.log10(F.expr(escape_sql)).alias("log_escape"))
    )


def _suffix_sql(depth: str) -> str:
    return f"shiftleft(1L, 8 * {depth}) + key % shiftleft(1L, 8 * {depth})"


def _suffix_keys(ngrams: np.ndarray, depth: int) -> np.ndarray:
    """Return the trie node key for the last `depth` bytes of each n-gram."""
    return 1 << 8 * depth | ngrams & (1 << 8 * depth) - 1


def _encode_ngrams(texts: pa.Array, order: int) -> Ragged:
    """Encode each symbol of each text and its `order` preceding bytes as one integer."""
    encoded = Ragged.from_strings(texts)
    lowercased = encoded.holding(
        np.frombuffer(encoded.values.tobytes().lower(), np.uint8)
    )
    padded = lowercased.padded(_BOUNDARY, before=order, after=1)
    data = padded.values.tobytes() + bytes(8)
    byte_windows = np.ndarray(len(padded.values), ">u8", data, strides=(1,))
    ngrams = (byte_windows >> 8 * (7 - order)).view(np.int64)
    starts = Ragged.counting(encoded.lengths() + 1, padded.offsets[:-1])
    return starts.holding(ngrams[starts.values])


def _required_node_keys(parts: Iterable[pa.Array], order: int) -> np.ndarray:
    ngrams = distinct(_encode_ngrams(texts, order).values for texts in parts)
    node_keys = distinct(_suffix_keys(ngrams, depth) for depth in range(1, order + 2))
    return distinct([node_keys, node_keys >> 8])


def _make_scorer(rows: pa.Table, order: int) -> Callable[[pa.Array], Columns]:
    trie = pd.Index(rows["key"].to_numpy())
    # Missing nodes map to index -1, so append a sentinel with no hit and a zero-cost escape.
    log_hit = np.append(rows["log_hit"].fill_null(np.nan).to_numpy(), np.nan)
    log_escape = np.append(rows["log_escape"].fill_null(0).to_numpy(), 0)

    def compute_log_probs(ngrams: np.ndarray) -> np.ndarray:
        total = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth in range(order + 1, 0, -1):
            node_keys = _suffix_keys(ngrams[pending], depth)
            log_probs = log_hit[trie.get_indexer(node_keys)]
            is_escape = np.isnan(log_probs)
            log_probs[is_escape] = log_escape[
                trie.get_indexer(node_keys[is_escape] >> 8)
            ]
            total[pending] += log_probs
            pending = pending[is_escape]
        total[pending] -= np.log10(_SYMBOLS)
        return total

    def score(texts: pa.Array) -> Columns:
        ngrams = _encode_ngrams(texts, order)
        encoded = pa.array(ngrams.values).dictionary_encode()
        log_probs = compute_log_probs(encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ]
        scores = ngrams.holding(log_probs).sums()
        return {
            "score": scores,
            "bits_per_byte": -scores * np.log2(10) / ngrams.lengths(),
        }

    return score
