"""Geospatial churn reports based on the coordinates in each customer's latest staged record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.geo import has_valid_coordinates
from starkeep.functions.measures import (
    churn_rate,
    count_customers,
    exact_product,
    has_churned,
)
from starkeep.model import LOCATION
from starkeep.operators.components import with_component
from starkeep.operators.groups import with_totals
from starkeep.operators.joins import skew_join
from starkeep.operators.radius import sum_within_radius
from starkeep.operators.records import latest_records
from starkeep.sources.scratch import materialize

_CELLS_PER_DEGREE = 10
# Cell IDs are row-major. Rows are padded beyond 360 degrees so adjacency never wraps between rows.
_ROW_LENGTH = 400 * _CELLS_PER_DEGREE


def _located_customers(staging_df: DataFrame) -> DataFrame:
    return latest_records(staging_df, ["latitude", "longitude", "churn_value"]).where(
        has_valid_coordinates()
    )


def nearby_churn(
    staging_df: DataFrame, locations_df: DataFrame, radius_km: float
) -> DataFrame:
    """Compute churn among all customers within `radius_km` of each warehouse location."""
    customers_df = _located_customers(staging_df).withColumns(
        {"customers": F.lit(1), "churned": has_churned().cast("int")}
    )
    centers_df = locations_df.where(has_valid_coordinates()).select(
        LOCATION.key, "latitude", "longitude"
    )
    nearby_counts_df = sum_within_radius(
        centers_df, customers_df, radius_km, ["customers", "churned"]
    )
    return nearby_counts_df.select(LOCATION.key, "customers", "churned", churn_rate())


def _hot_cells(staging_df: DataFrame) -> DataFrame:
    grouped_by_cell = _located_customers(staging_df).groupBy(
        F.floor(_CELLS_PER_DEGREE * F.col("latitude")).alias("cell_y"),
        F.floor(_CELLS_PER_DEGREE * F.col("longitude")).alias("cell_x"),
    )
    cell_counts_df = grouped_by_cell.agg(*count_customers())
    with_totals_df = with_totals(
        cell_counts_df, everyone=F.sum("customers"), all_churned=F.sum("churned")
    )
    scaled_cell_rate = exact_product(F.col("churned"), F.col("everyone"))
    scaled_overall_rate = exact_product(F.col("all_churned"), F.col("customers"))
    return with_totals_df.where(scaled_cell_rate > scaled_overall_rate).select(
        *cell_counts_df.columns,
        (F.col("cell_y") * _ROW_LENGTH + F.col("cell_x")).alias("cell")
    )


def hotspot_regions(staging_df: DataFrame) -> DataFrame:
    """Return the grid cells with above-average churn, each labeled with its connected region."""
    cells_df = materialize(_hot_cells(staging_df))
    forward_offsets = (1, _ROW_LENGTH - 1, _ROW_LENGTH, _ROW_LENGTH + 1)
    neighbors_df = cells_df.select(
        F.col("cell").alias("source"),
        F.explode(
            F.array(*(F.col("cell") + offset for offset in forward_offsets))
        ).alias("target"),
    )
    edges_df = neighbors_df.join(
        cells_df.selectExpr("cell AS target"), "target", "left_semi"
    )
    components_df = materialize(with_component(cells_df, "cell", edges_df))

    regions_df = components_df.groupBy("component").agg(
        F.min_by("cell_y", "cell").alias("region_y"),
        F.min_by("cell_x", "cell").alias("region_x"),
        F.count("*").alias("region_cells"),
        F.sum("churned").alias("region_churned"),
    )
    return skew_join(components_df, regions_df, ["component"]).drop("cell", "component")
