"""Language identification with hyperdimensional profiles.

Each letter maps to a random 2,048-dimensional vector of +1 and -1 values. A trigram is encoded by
binding its letter vectors: each is rotated by its position, and the three are multiplied
element-wise. A text's profile is the bundle (sum) of its trigram vectors, and a language's
prototype is the bundle of its training profiles. The predicted language is the one whose prototype
has the highest cosine similarity to the text's profile (Joshi, Halseth and Kanerva, "Language
geometry using random indexing", 2016).

Letters are lowercased, and each run of non-letters is collapsed into one separator. A trigram is
weighted by the square root of its count in the text, rounded up. This stops repeated lines from
dominating the profile and keeps all sums exact integers regardless of partitioning.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.llm.arrays import Ragged, mix64, lengths_to_offsets
from starkeep.llm.texts import iter_chunks, prepare_workers, text_or_empty

UNDETERMINED = "und"
_DIMENSIONS = 2048
_CHUNK_BYTES = 1 << 18
_TRIGRAMS_PER_BATCH = 128
_LETTER_BITS = 21


class Prototypes(NamedTuple):
    """Language labels in ascending order, with one row of `vectors` per language."""

    languages: list[str]
    vectors: np.ndarray


def learn_prototypes(train_df: DataFrame, most_languages: int = 2000) -> Prototypes:
    """Train one prototype per `lang` by summing the profiles of its `text` values.

    Rows with a null or `und` label, or with no letters, are ignored. Each prototype adds 16 KB to
    every task, so more than `most_languages` labels raises a ValueError.
    """
    prepare_workers(train_df.sparkSession)
    rows = train_df.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    partial_sums = rows.where(F.col("lang") != UNDETERMINED).mapInArrow(
        _bundle_by_language, "lang string, vector array<long>"
    )
    components = partial_sums.select(
        "lang", F.posexplode("vector").alias("place", "value")
    )
    sums = components.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    vector = F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
        "vector"
    )
    table = (
        sums.groupBy("lang")
        .agg(vector)
        .orderBy("lang")
        .limit(most_languages + 1)
        .toArrow()
    )
    if len(table) > most_languages:
        raise ValueError(f"The labels name more than {most_languages} languages.")
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, _DIMENSIONS)
    )
    return Prototypes(table["lang"].to_pylist(), vectors.astype(np.float64))


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Predict each document's language and return `doc_id`, `lang_pred` and `score`.

    `score` is the cosine similarity to the nearest prototype, clipped at 0. Ties go to the language
    that sorts first. The result is `und` with score 0 if the text is null or has no letters, or if
    there are no prototypes.
    """
    prepare_workers(docs.sparkSession)
    return docs.select("doc_id", _predict_language(prototypes).alias("found")).select(
        "doc_id", "found.*"
    )


def keep_identified(
    docs: DataFrame, prototypes: Prototypes, score_threshold: float = 0.1
) -> DataFrame:
    """Keep documents whose language score exceeds `score_threshold`.

    The cosine similarity of unrelated vectors has mean 0 and standard deviation 0.022, so the
    default rejects chance matches. With no prototypes, only documents without letters are dropped.
    """
    prepare_workers(docs.sparkSession)
    if not prototypes.languages:
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    return docs.where(_predict_language(prototypes)["score"] > score_threshold)


def _predict_language(prototypes: Prototypes) -> Column:
    if not prototypes.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    labels = pa.array([*prototypes.languages, UNDETERMINED])
    unit_vectors = _l2_normalize(prototypes.vectors)

    def predict_chunk(chunk: pa.RecordBatch) -> pa.StructArray:
        trigrams, weights = _trigram_weights(chunk["text"])
        similarities = _l2_normalize(_bundle(trigrams, weights)) @ unit_vectors.T
        label_idx = np.where(
            weights.any(axis=1), similarities.argmax(axis=1), len(unit_vectors)
        )
        scores = pa.array(similarities.max(axis=1).clip(0, 1).round(12))
        return pa.StructArray.from_arrays(
            [labels.take(label_idx), scores], ["lang_pred", "score"]
        )

    @F.arrow_udf("lang_pred string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
        return pa.concat_arrays([predict_chunk(chunk) for chunk in chunks])

    return predict_udf(text_or_empty())


def _bundle_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        trigrams, weights = _trigram_weights(chunk["text"])
        labels = chunk["lang"].dictionary_encode()
        one_hot = (
            labels.indices.to_numpy() == np.arange(len(labels.dictionary))[:, None]
        )
        vectors = _bundle(trigrams, one_hot.astype(np.float32) @ weights).astype(
            np.int64
        )
        for language, vector in zip(labels.dictionary.to_pylist(), vectors):
            totals[language] += vector
    for language, vector in totals.items():
        if vector.any():
            yield pa.record_batch({"lang": [language], "vector": [vector]})


def _trigram_weights(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams and their weight matrix, with one row per text."""
    letters = _extract_letters(texts)
    starts = Ragged.counting(np.maximum(letters.lengths() - 2, 0), letters.offsets[:-1])
    codepoints = letters.values.astype(np.uint64)
    packed = (
        codepoints[:-2]
        | codepoints[1:-1] << _LETTER_BITS
        | codepoints[2:] << 2 * _LETTER_BITS
    )
    codes, trigrams = pd.factorize(packed[starts.values], size_hint=1 << 13)
    flat_idx = starts.owners() * len(trigrams) + codes
    counts = np.bincount(flat_idx, minlength=len(texts) * len(trigrams)).astype(
        np.float32
    )
    return trigrams, np.ceil(np.sqrt(counts)).reshape(len(texts), len(trigrams))


def _extract_letters(texts: pa.Array) -> Ragged:
    """Return each text's lowercase letter code points, with a 0 before, between and after words."""
    padded = [f" {text} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    letters = _letter_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    keep_mask = letters > 0
    keep_mask[1:] |= letters[:-1] > 0
    keep_mask[offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    return Ragged(letters[positions], np.searchsorted(positions, offsets))


@cache
def _letter_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters), "u4"
    )


def _bundle(trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted sum of the trigram vectors for each row of `weights`."""
    negative_sums = np.zeros((len(weights), _DIMENSIONS))
    for start in range(0, len(trigrams), _TRIGRAMS_PER_BATCH):
        batch = slice(start, start + _TRIGRAMS_PER_BATCH)
        sign_bits = np.unpackbits(_bind(trigrams[batch]).view(np.uint8), axis=1)
        negative_sums += weights[:, batch] @ sign_bits.astype(np.float32)
    return weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * negative_sums


def _bind(trigrams: np.ndarray) -> np.ndarray:
    """Return bit-packed trigram vectors. A set bit represents -1, so multiplication is XOR."""
    block_idx = np.arange(_DIMENSIONS // 64, dtype=np.uint64)
    vectors = np.zeros((len(trigrams), len(block_idx)), np.uint64)
    for pos in range(3):
        letter = (trigrams >> pos * _LETTER_BITS) % (1 << _LETTER_BITS)
        rotated_idx = (block_idx + pos) % len(block_idx)
        vectors ^= mix64(mix64(letter)[:, None] + rotated_idx)
    return vectors


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
