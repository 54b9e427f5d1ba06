"""Test that large-vocabulary clustering matches Spark ML and collects little data to the driver."""

from itertools import product

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors

from starkeep.model import STAGING
from starkeep.models import clusters
from starkeep.models.themes import NO_REASON, assign_themes
from starkeep.sources.scratch import checkpoint
from tests.support.compare import collect_sorted_values
from tests.support.tables import make_df, make_record
from tests.support.usage import measured


@pytest.mark.parametrize("iterations", [3, 100])
def test_incremental_centroid_updates_match_spark_ml(spark, monkeypatch, iterations):
    monkeypatch.setattr(clusters, "_MOST_DENSE_WEIGHTS", 1)
    rng = np.random.default_rng(0)
    weights = [dict(zip(rng.choice(40, 6).tolist(), rng.random(6))) for _ in range(300)]
    vectors = [
        (Vectors.sparse(40, entries),) for entries in [*weights, *weights[:50] * 3, {}]
    ]
    features_df = checkpoint(spark.createDataFrame(vectors, ["features"]).coalesce(2))
    expected = KMeans(k=6, seed=0, maxIter=iterations, solver="row").fit(features_df)
    actual = clusters.fit_clusters(
        features_df, slots=40, clusters=6, iterations=iterations
    )

    assert expected.summary.numIter >= 3
    assert actual.centres == pytest.approx(
        np.array(expected.clusterCenters()), abs=1e-12
    )
    assert actual.sizes == expected.summary.clusterSizes
    predictions_df = expected.transform(
        actual.assign(features_df).withColumnRenamed("prediction", "found")
    )
    assert predictions_df.where("found = prediction").count() == len(vectors)


def test_large_vocabulary_themes_avoid_collecting_all_centroids_each_iteration(spark):
    # Synthetic churn reasons mix words from a small common set with words from a large vocabulary.
    rng = np.random.default_rng(0)
    vocabulary = np.array(
        ["x" + "".join(letters) for letters in product("bcdfghjk", repeat=5)]
    )
    word_indices = np.hstack(
        [rng.integers(30, size=(8000, 14)), rng.integers(8**5, size=(8000, 1))]
    )
    reasons = [*map(" ".join, vocabulary[word_indices]), None]
    records = [
        make_record(f"{i}-X", "2024-01-01", churn_reason=reason, churn_value=1)
        for i, reason in enumerate(reasons)
    ]
    with measured(spark) as metrics:
        themes_df = assign_themes(make_df(spark, STAGING, records), themes=20)

    assert themes_df.count() == len(reasons)
    assert collect_sorted_values(themes_df.where("theme_id IS NULL"), "theme") == [
        NO_REASON
    ]
    assert metrics.to_driver < 45e6
