"""Cluster predefined and free-text churn reasons into themes.

Reasons are encoded as hashed, L2-normalised TF-IDF vectors over all their tokens. K-means runs with
several times more clusters than expected themes, and clusters with similar vocabulary are then
merged. Compared with one cluster per theme, this is far less sensitive to random initialisation and
avoids grouping rare, unrelated reasons. Each theme is named after its highest-weighted words.
"""

from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Normalizer,
    StopWordsRemover,
    VectorSlicer,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.functions.measures import has_churned
from starkeep.functions.text import is_blank
from starkeep.model import CUSTOMER_ID
from starkeep.models.clusters import fit_clusters
from starkeep.operators.groups import top_n_per_group
from starkeep.operators.records import latest_records
from starkeep.sources.scratch import checkpoint

NO_REASON = "no reason given"
OTHER = "other"

_NUM_HASH_FEATURES = 1 << 14
_CLUSTERS_PER_THEME = 3
_MAX_ITERATIONS = 300
_MERGE_SIMILARITY = 0.25
_WORDS_IN_NAME = 3
# Match runs of letters. Each Han ideograph is its own token, since they are written without spaces.
_WORD = r"\p{IsHan}|[\p{L}\p{M}&&[^\p{IsHan}]]{2,}"


class _Theme(NamedTuple):
    """A group of merged clusters: cluster IDs, reason count and summed feature vectors."""

    clusters: list[int]
    size: int
    weights: np.ndarray

    def direction(self) -> np.ndarray:
        return self.weights / (np.linalg.norm(self.weights) or 1)


def assign_themes(staged_df: DataFrame, themes: int) -> DataFrame:
    """Assign the nearest `theme` to each churned customer's churn reason.

    `themes` is the expected count; all themes found are kept, up to three times that many.
    `theme_id` starts at 0 in descending order of frequency. It is null only for reasons with no
    tokens, which are labelled 'no reason given' if blank and 'other' otherwise.
    """
    churned_df = latest_records(staged_df, ["churn_value", "churn_reason"]).where(
        has_churned()
    )
    reasons_df = checkpoint(
        churned_df.select(CUSTOMER_ID, "churn_reason", _tokenize("churn_reason"))
    )
    themed_df = checkpoint(_with_theme_id(reasons_df, themes))
    theme_name = (
        F.when(F.isnotnull("theme_id"), F.get(_theme_names(themed_df), "theme_id"))
        .when(is_blank("churn_reason"), NO_REASON)
        .otherwise(OTHER)
    )
    return themed_df.select(
        CUSTOMER_ID, "churn_reason", "theme_id", theme_name.alias("theme")
    )


def _tokenize(text_col: str) -> Column:
    """Split the full text into sorted, distinct lowercase tokens, excluding stop words."""
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text_col, F.lit(""))), F.lit(_WORD), 0
    )
    return F.sort_array(F.array_except(words, stop_words)).alias("words")


def _with_theme_id(reasons_df: DataFrame, themes: int) -> DataFrame:
    has_words = F.size("words") > 0
    min_words, max_words = (
        reasons_df.where(has_words).agg(F.min("words"), F.max("words")).first()
    )
    if min_words == max_words:
        return reasons_df.withColumn("theme_id", F.when(has_words, 0))

    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=_NUM_HASH_FEATURES),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="slots"),
    ]
    encoder = Pipeline(stages=stages).fit(reasons_df.where(has_words))
    # Drop unused hash buckets: they add dimensions to every centre without affecting distances.
    used_indices = np.flatnonzero(encoder.stages[1].docFreq).tolist()
    slicer = VectorSlicer(inputCol="slots", outputCol="features", indices=used_indices)
    encoded_df = slicer.transform(encoder.transform(reasons_df))
    clustering = fit_clusters(
        encoded_df.where(has_words),
        len(used_indices),
        themes * _CLUSTERS_PER_THEME,
        _MAX_ITERATIONS,
    )
    clusters = enumerate(zip(clustering.sizes, clustering.centres))
    non_empty = [
        _Theme([i], size, size * centre) for i, (size, centre) in clusters if size
    ]
    merged = sorted(
        _merge_similar(non_empty), key=lambda theme: (-theme.size, theme.clusters)
    )
    cases = " ".join(
        f"WHEN prediction IN ({', '.join(map(str, theme.clusters))}) THEN {i}"
        for i, theme in enumerate(merged)
    )
    theme_id = F.when(has_words, F.expr(f"CASE {cases} END")).alias("theme_id")
    return clustering.assign(encoded_df).select(*reasons_df.columns, theme_id)


def _merge_similar(themes: list[_Theme]) -> list[_Theme]:
    """Repeatedly merge the closest themes until cosine similarity falls below the threshold."""
    while True:
        unit_vectors = np.array([theme.direction() for theme in themes])
        similarity = np.triu(unit_vectors @ unit_vectors.T, k=1)
        if similarity.max() < _MERGE_SIMILARITY:
            return themes
        i, j = np.unravel_index(similarity.argmax(), similarity.shape)
        left, right = themes[i], themes.pop(j)
        themes[i] = _Theme(*(a + b for a, b in zip(left, right)))


def _theme_names(themed_df: DataFrame) -> Column:
    """Return an array of theme names indexed by `theme_id`.

    A word's weight is its count in the theme times the theme's share of its total count.
    """
    words_df = themed_df.select("theme_id", F.explode("words").alias("word"))
    counts_df = words_df.groupBy("theme_id", "word").agg(F.count("*").alias("uses"))
    share = F.col("uses") / F.sum("uses").over(Window.partitionBy("word"))
    weighted_df = counts_df.withColumn("weight", F.col("uses") * share)
    top_df = top_n_per_group(
        weighted_df, ["theme_id"], [F.desc("weight"), "word"], _WORDS_IN_NAME, "rank"
    )
    top_words = sorted(top_df.select("theme_id", "rank", "word").collect())
    theme_ids = range(top_words[-1].theme_id + 1 if top_words else 1)
    return F.lit(
        [
            " / ".join(row.word for row in top_words if row.theme_id == i)
            for i in theme_ids
        ]
    )
