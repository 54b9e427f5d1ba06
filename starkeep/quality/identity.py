"""Entity resolution checks for customers and locations with multiple variants in staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.measures import sums
from starkeep.functions.text import ascii_upper
from starkeep.model import CUSTOMER_ID, LOCATION
from starkeep.operators.components import with_component
from starkeep.operators.joins import skew_join
from starkeep.sources.scratch import materialize

_COORDINATES = ["latitude", "longitude"]


def id_variants(staging_df: DataFrame) -> DataFrame:
    """Find IDs that differ only in case or surrounding spaces, and their most frequent variant."""
    ids_df = staging_df.select(
        CUSTOMER_ID, ascii_upper(F.trim(CUSTOMER_ID)).alias("normal_id")
    )
    row_count = F.count("*").alias("row_count")
    most_frequent_id = F.min_by(CUSTOMER_ID, F.struct(-F.col("row_count"), CUSTOMER_ID))
    inconsistent_ids_df = materialize(
        ids_df.groupBy(*ids_df.columns)
        .agg(row_count)
        .groupBy("normal_id")
        .agg(F.count("*").alias("spellings"), most_frequent_id.alias("preferred_id"))
        .where("spellings > 1")
    )
    grouped_variants = skew_join(ids_df, inconsistent_ids_df, ["normal_id"]).groupBy(
        *ids_df.columns, "preferred_id"
    )
    return grouped_variants.agg(row_count).select(
        *ids_df.columns, "row_count", "preferred_id"
    )


def zip_conflicts(staging_df: DataFrame) -> DataFrame:
    """Find zip codes that map to multiple locations, with the most frequent location for each."""
    location_columns = [name for name in LOCATION.attributes if name != "zip_code"]
    variants_df = (
        staging_df.where(F.isnotnull("zip_code"))
        .groupBy(*LOCATION.attributes)
        .agg(F.count("*").alias("row_count"))
    )
    nulls_last_keys = (
        key for name in location_columns for key in (F.isnull(name), F.col(name))
    )
    zip_summary_df = variants_df.groupBy("zip_code").agg(
        F.count("*").alias("variants"),
        *sums("row_count"),
        F.min_by(
            F.struct(*location_columns), F.struct(-F.col("row_count"), *nulls_last_keys)
        ).alias("winner"),
        F.max("row_count").alias("prevailing_rows"),
    )
    return zip_summary_df.where("variants > 1").select(
        "zip_code", "variants", "row_count", "winner.*", "prevailing_rows"
    )


def location_groups(staging_df: DataFrame) -> DataFrame:
    """Group locations into connected components by shared zip codes or coordinates.

    The graph is built on zip codes rather than location pairs. Each zip code is linked to the
    minimum zip code at the same coordinates, so there is at most one edge per location.
    """
    locations_df = materialize(staging_df.select(*LOCATION.attributes).distinct())
    points_df = locations_df.groupBy(*_COORDINATES).agg(
        F.min("zip_code").alias("point_zip"), F.count("*").alias("point_size")
    )
    location_points_df = skew_join(locations_df, points_df, _COORDINATES, "left")
    edges_df = location_points_df.selectExpr(
        "zip_code AS source", "point_zip AS target"
    )
    nodes_df = location_points_df.withColumn(
        "node", F.coalesce("zip_code", "point_zip")
    )
    components_df = materialize(
        with_component(nodes_df, "node", edges_df.where("source != target"))
    )

    groups_df = components_df.groupBy("component").agg(
        F.min("zip_code").alias("group_zip"), F.count("*").alias("linked_size")
    )
    # With no zip code available, a location is grouped only by its coordinates, if it has any.
    group_size = F.coalesce("linked_size", "point_size", F.lit(1)).alias("group_size")
    location_groups_df = skew_join(components_df, groups_df, ["component"], "left")
    return location_groups_df.select(*LOCATION.attributes, "group_zip", group_size)
