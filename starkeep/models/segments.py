"""Segment customers by tenure and charges, with k-means on the standardised values."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.measures import churn_rate, count_customers, is_finite
from starkeep.model import AMOUNTS, CUSTOMER_ID
from starkeep.operators.records import latest_records
from starkeep.sources.scratch import checkpoint
from starkeep.sources.table import replace_table

Point = Sequence[float]


def segment_customers(
    staged_df: DataFrame, num_segments: int, profile_path: str
) -> DataFrame:
    """Assign a `segment` to each customer with finite amounts, numbered from 0 by ascending tenure.

    Each segment's size, centroid and churn rate are written to `profile_path`.
    """
    customers_df = latest_records(staged_df, [*AMOUNTS, "churn_value"])
    for name in AMOUNTS:
        customers_df = customers_df.where(is_finite(name))
    points_df = _with_point(checkpoint(customers_df))
    segmented_df = _assign_segments(
        points_df, sorted(_find_centres(points_df, num_segments))
    )
    profile_df = segmented_df.groupBy("segment").agg(
        *count_customers(), *(F.avg(name).alias(f"mean_{name}") for name in AMOUNTS)
    )
    replace_table(profile_df.select("*", churn_rate()), profile_path)
    return segmented_df.select(CUSTOMER_ID, *AMOUNTS, "segment")


def _with_point(customers_df: DataFrame) -> DataFrame:
    """Add the standardised amounts as a `point` array. Constant columns map to 0."""
    stats_df = customers_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in AMOUNTS)
    )
    z_scores = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(AMOUNTS, stats_df.first())
    )
    return customers_df.withColumn("point", F.array(*z_scores))


def _assign_segments(points_df: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Add the index of the nearest cluster centre as `segment`, and the squared `distance` to it."""
    candidates = []
    for i, centre in enumerate(centres):
        squares = (
            f"pow(point[{axis}] - ({value!r}D), 2)" for axis, value in enumerate(centre)
        )
        candidates.append(f"struct({' + '.join(squares)} AS distance, {i} AS segment)")
    nearest = F.expr(f"array_min(array({', '.join(candidates)}))")
    return points_df.withColumn("nearest", nearest).select(
        *points_df.columns, "nearest.*"
    )


def _find_centres(points_df: DataFrame, k: int) -> list[Point]:
    """Return the centres of `k` non-empty clusters, or one per distinct point if there are fewer.

    K-means can produce empty clusters when many points are duplicates. Each empty cluster is
    reseeded with the point farthest from its nearest centre.
    """
    origin = [0.0] * len(AMOUNTS)
    if points_df.where(F.col("point") != F.lit(origin)).isEmpty():
        return [origin]
    features_df = points_df.select(array_to_vector(F.col("point")).alias("features"))
    model = KMeans(k=k, seed=0, maxIter=100, tol=0.005, solver="row").fit(features_df)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    while True:
        farthest_df = (
            _assign_segments(points_df, centres)
            .groupBy("segment")
            .agg(F.max(F.struct("distance", "point")).alias("farthest"))
        )
        farthest_by_segment = dict(farthest_df.collect())
        centres = [centres[segment] for segment in sorted(farthest_by_segment)]
        distance, point = max(farthest_by_segment.values())
        if len(centres) == k or distance == 0:
            return centres
        centres.append(point)
