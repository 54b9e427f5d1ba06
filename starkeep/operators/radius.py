"""Compute exact sums over all points within a radius, without cross joining centres and points.

Space is divided into a grid of cubes as wide as the search sphere, so a sphere overlaps at most
eight, and each cube is subdivided into tiles. Tiles fully inside the radius contribute their
pre-aggregated totals, regardless of density. Per-point distances are computed only for tiles that
intersect the sphere's boundary.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.geo import cartesian_position, chord_km
from starkeep.functions.measures import sums
from starkeep.operators.joins import skew_join
from starkeep.sources.scratch import materialize

_TILES_PER_SIDE = 32
_COORDINATE_COLUMNS = ("latitude", "longitude")
_AXES = ("x", "y", "z")
_CUBE = [f"cube_{axis}" for axis in _AXES]
_TILE = [f"tile_{axis}" for axis in _AXES]


def sum_within_radius(
    centres_df: DataFrame,
    points_df: DataFrame,
    radius_km: float,
    measures: Sequence[str],
) -> DataFrame:
    """Add to each centre the sums of `measures` over the points at most `radius_km` away.

    Both DataFrames must have valid `latitude` and `longitude`. Uses great-circle distance.
    """
    reach = chord_km(radius_km)
    tile_km = 2 * reach / _TILES_PER_SIDE
    points_df = materialize(
        points_df.groupBy(*_COORDINATE_COLUMNS)
        .agg(*sums(*measures))
        .withColumns(cartesian_position())
        .withColumns({f"tile_{axis}": F.floor(F.col(axis) / tile_km) for axis in _AXES})
        .drop(*_COORDINATE_COLUMNS)
    )
    tiles_df = _summarise_tiles(points_df, measures)
    pairs_df = skew_join(
        _cubes_within_radius(centres_df, reach, tile_km), tiles_df, _CUBE
    )
    overlaps_df = materialize(_classify_tiles(pairs_df, reach, measures))

    interior_df = overlaps_df.where("whole").select(*_COORDINATE_COLUMNS, *measures)
    boundary_df = _with_centre(
        overlaps_df.where(~F.col("whole")).select(*_COORDINATE_COLUMNS, *_TILE)
    )
    dist_sq = _squared_length(F.col(axis) - F.col(f"centre_{axis}") for axis in _AXES)
    matched_df = (
        skew_join(points_df, boundary_df, _TILE)
        .where(dist_sq <= reach**2)
        .select(*_COORDINATE_COLUMNS, *measures)
    )
    totals_df = materialize(
        interior_df.unionByName(matched_df)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(*sums(*measures))
    )
    return skew_join(centres_df, totals_df, _COORDINATE_COLUMNS, "left").fillna(
        0, list(measures)
    )


def _squared_length(offsets: Iterable[Column]) -> Column:
    return sum(offset * offset for offset in offsets)


def _cube_of(tile: Column) -> Column:
    return F.floor(tile / _TILES_PER_SIDE)


def _with_centre(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"centre_{axis}": km for axis, km in cartesian_position().items()}
    )


def _summarise_tiles(points_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each tile's parent cube, measure totals and the bounding box of its points."""
    tiles_df = points_df.groupBy(*_TILE).agg(
        *sums(*measures),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    return tiles_df.withColumns(
        {f"cube_{axis}": _cube_of(F.col(f"tile_{axis}")) for axis in _AXES}
    )


def _cubes_within_radius(
    centres_df: DataFrame, reach: float, tile_km: float
) -> DataFrame:
    df = _with_centre(centres_df.select(*_COORDINATE_COLUMNS).distinct())
    for axis in _AXES:
        centre = F.col(f"centre_{axis}")
        first, last = (
            _cube_of(F.floor((centre + offset) / tile_km)) for offset in (-reach, reach)
        )
        df = df.withColumn(f"cube_{axis}", F.explode(F.sequence(first, last)))
    return df


def _classify_tiles(
    pairs_df: DataFrame, reach: float, measures: Sequence[str]
) -> DataFrame:
    """Return, per centre, one row for all interior (`whole`) tiles and one per boundary tile."""
    gaps = [
        (F.expr(f"low_{axis} - centre_{axis}"), F.expr(f"centre_{axis} - high_{axis}"))
        for axis in _AXES
    ]
    min_dist_sq = _squared_length(
        F.greatest(below, above, F.lit(0.0)) for below, above in gaps
    )
    max_dist_sq = _squared_length(F.least(below, above) for below, above in gaps)
    return (
        pairs_df.where(min_dist_sq <= reach**2)
        .withColumn("whole", max_dist_sq <= reach**2)
        .withColumns({name: F.when(~F.col("whole"), F.col(name)) for name in _TILE})
        .groupBy(*_COORDINATE_COLUMNS, "whole", *_TILE)
        .agg(*sums(*measures))
    )
