"""K-means for high-dimensional sparse vectors, such as bag-of-words features.

Spark ML collects dense centres to the driver in every iteration, even once few rows still change
cluster. For high-dimensional centres, it therefore runs only the initial iterations. The remaining
iterations compute the same means, but collect only the deltas from reassigned rows.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.session import add_package_to_worker_path
from starkeep.sources.scratch import temporarily_materialized

# Budget for the dense centre weights collected across all Spark ML iterations (32 MB).
_MOST_DENSE_WEIGHTS = 4_000_000


class Clusters(NamedTuple):
    """Cluster centres and sizes, and a function that adds the nearest cluster as `prediction`."""

    centres: np.ndarray
    sizes: list[int]
    assign: Callable[[DataFrame], DataFrame]


def fit_clusters(
    rows: DataFrame, slots: int, clusters: int, iterations: int
) -> Clusters:
    """Fit k-means on sparse `features` of dimension `slots`, in at most `iterations` iterations."""
    dense_iters = min(max(_MOST_DENSE_WEIGHTS // (clusters * slots), 1), iterations)
    # The block solver fails when there are fewer distinct rows than clusters.
    model = KMeans(k=clusters, seed=0, maxIter=dense_iters, solver="row").fit(rows)
    centres = np.array(model.clusterCenters())
    if dense_iters == iterations or model.summary.numIter < dense_iters:
        return Clusters(centres, model.summary.clusterSizes, model.transform)

    add_package_to_worker_path(rows.sparkSession)
    vector_counts = rows.groupBy(_vector()).agg(F.count("*").alias("copies"))
    with temporarily_materialized(vector_counts) as points:
        return _run_kmeans_iterations(
            points, centres, iterations - dense_iters, model.getTol()
        )


def _vector() -> Column:
    return F.unwrap_udt("features").dropFields("type", "size").alias("vector")


def _run_kmeans_iterations(
    points: DataFrame, centres: np.ndarray, iterations: int, tolerance: float
) -> Clusters:
    """Iterate until convergence or the limit. As in Spark ML, empty clusters keep their centres."""
    totals = _compute_cluster_deltas(points, centres)
    for _ in range(iterations):
        prev_centres = centres
        sums = totals[:, :-1]
        sizes = totals[:, -1:]
        centres = np.divide(sums, sizes, out=prev_centres.copy(), where=sizes > 0)
        totals += _compute_cluster_deltas(points, centres, prev_centres)
        if np.linalg.norm(centres - prev_centres, axis=1).max() <= tolerance:
            break
    return Clusters(
        centres, totals[:, -1].astype(int).tolist(), partial(_assign_clusters, centres)
    )


def _compute_cluster_deltas(
    points: DataFrame, centres: np.ndarray, before: np.ndarray | None = None
) -> np.ndarray:
    """Return the change in each cluster's vector sum and size (last column) since `before`."""
    num_clusters = len(centres)
    width = centres.shape[1] + 1
    broadcast_centres = points.sparkSession.sparkContext.broadcast((centres, before))

    def compute_partition_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        new_centres, old_centres = broadcast_centres.value
        deltas = np.zeros((num_clusters, width))
        for batch in batches:
            vectors = batch["vector"]
            copies = batch["copies"].to_numpy()
            labels = _nearest_centre(vectors, new_centres)
            if old_centres is not None:
                old_labels = _nearest_centre(vectors, old_centres)
                changed = np.flatnonzero(old_labels != labels)
                vectors = vectors.take(changed)
                copies = copies[changed]
                labels = labels[changed]
                _accumulate_vectors(deltas, old_labels[changed], vectors, -copies)
            _accumulate_vectors(deltas, labels, vectors, copies)
        cells = np.flatnonzero(deltas)
        yield pa.record_batch(
            {"cell": pa.array(cells, pa.int32()), "gain": deltas.ravel()[cells]}
        )

    try:
        partition_deltas = points.mapInArrow(
            compute_partition_deltas, "cell int, gain double"
        )
        sparse_deltas = (
            partition_deltas.groupBy("cell").agg(F.sum("gain").alias("gain")).toArrow()
        )
    finally:
        broadcast_centres.destroy()
    deltas = np.zeros(num_clusters * width)
    deltas[sparse_deltas["cell"].to_numpy()] = sparse_deltas["gain"].to_numpy()
    return deltas.reshape(num_clusters, width)


def _assign_clusters(centres: np.ndarray, rows: DataFrame) -> DataFrame:
    broadcast_centres = rows.sparkSession.sparkContext.broadcast(centres)

    @F.arrow_udf("long")
    def predict_cluster(vectors: pa.Array) -> pa.Array:
        return pa.array(_nearest_centre(vectors, broadcast_centres.value))

    return rows.withColumn("prediction", predict_cluster(_vector()))


def _to_coo(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse vectors to COO format: row indices, column indices and values."""
    cols = vectors.field("indices")
    values = vectors.field("values")
    rows = np.repeat(np.arange(len(vectors)), cols.value_lengths().to_numpy())
    return rows, cols.flatten().to_numpy(), values.flatten().to_numpy()


def _nearest_centre(vectors: pa.StructArray, centres: np.ndarray) -> np.ndarray:
    """Return each vector's nearest centre index. Its own norm is a constant term and is omitted."""
    rows, cols, values = _to_coo(vectors)
    distances = [
        np.square(centre).sum()
        - 2 * np.bincount(rows, centre[cols] * values, len(vectors))
        for centre in centres
    ]
    return np.argmin(distances, axis=0)


def _accumulate_vectors(
    totals: np.ndarray, labels: np.ndarray, vectors: pa.StructArray, copies: np.ndarray
) -> None:
    rows, cols, values = _to_coo(vectors)
    np.add.at(totals, (labels[rows], cols), values * copies[rows])
    np.add.at(totals[:, -1], labels, copies)
