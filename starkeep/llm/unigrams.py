"""A smoothed word-level unigram model, used as a baseline for evaluating other models."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.llm.arrays import Ragged
from starkeep.llm.scoring import count_keys, distinct
from starkeep.llm.texts import Columns
from starkeep.llm.words import split_words
from starkeep.sources.scratch import materialize

_END = 0
_PSEUDOCOUNT = 0.5


@dataclass(frozen=True)
class UnigramModel:
    """Unigram language model with additive smoothing.

    A token with count c has probability (c + 0.5) / (N + 0.5 (V + 1)), where N is `tokens`, the
    number of training tokens, and V is `distinct_tokens`, the vocabulary size. Texts are tokenized
    by splitting on ASCII whitespace, lowercasing A-Z and appending one end token. Words are
    identified by a 64-bit hash. `base_score` is the text's log10 probability, and `n_known` is its
    number of in-vocabulary tokens (c > 0).
    """

    table: DataFrame
    tokens: int
    distinct_tokens: int
    schema = "n_tokens long, n_known long, base_score double"

    @classmethod
    def train(cls, docs: DataFrame) -> "UnigramModel":
        """Fit the model by counting tokens across all rows, including duplicate rows."""
        counts_df = materialize(count_keys(docs, lambda texts: _tokenize(texts).values))
        num_tokens, vocab_size = counts_df.agg(F.sum("count"), F.count("*")).first()
        return cls(counts_df, num_tokens or 0, vocab_size)

    def needs(self) -> Callable[[Iterable[pa.Array]], np.ndarray]:
        return lambda chunks: distinct(_tokenize(texts).values for texts in chunks)

    def scorer(self) -> Callable[[pa.Table], Callable[[pa.Array], Columns]]:
        return partial(
            _make_scorer, mass=self.tokens + _PSEUDOCOUNT * (self.distinct_tokens + 1)
        )


def _tokenize(texts: pa.Array) -> Ragged:
    words = split_words(texts, lower=True).hashes
    return words.holding(words.values.view(np.int64)).padded(_END, after=1)


def _make_scorer(rows: pa.Table, mass: float) -> Callable[[pa.Array], Columns]:
    vocab = pd.Index(rows["key"].to_numpy())
    # Out-of-vocabulary tokens get index -1, which selects the appended zero-count entry.
    log_probs = np.log10((np.append(rows["count"].to_numpy(), 0) + _PSEUDOCOUNT) / mass)

    def score(texts: pa.Array) -> Columns:
        tokens = _tokenize(texts)
        vocab_idx = vocab.get_indexer(tokens.values)
        return {
            "n_tokens": tokens.lengths(),
            "n_known": tokens.holding(vocab_idx >= 0).sums(),
            "base_score": tokens.holding(log_probs[vocab_idx]).sums(),
        }

    return score
