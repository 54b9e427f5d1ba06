"""Data quality queries over a data directory. Detailed results are written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from starkeep.model import (
    CONTROL,
    CUSTOMER,
    LANDING,
    LANDING_QUARANTINE,
    SOURCE,
    STAGING,
)
from starkeep.operators.stamps import stamped_after
from starkeep.plans.staging import to_quarantine_rows, to_staging_schema
from starkeep.plans.warehouse import scratch_warehouse
from starkeep.plans.watermarks import get_watermark
from starkeep.quality import cleansing, drift, identity, keys, loads, values
from starkeep.sources.datasets import read_table, read_tables, table_reader
from starkeep.sources.scratch import scratch_path


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and duplicates in the primary and natural keys of the warehouse tables."""
    return keys.check_keys(
        table_reader(spark, data_dir), scratch_path(spark, "offending_keys")
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, location and service keys in the fact table that have no dimension row."""
    return keys.find_orphan_keys(table_reader(spark, data_dir))


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with an invalid SCD Type 2 history and count each type of violation."""
    return keys.find_invalid_histories(
        read_table(spark, data_dir, CUSTOMER.table), CUSTOMER
    )


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landing rows that fail staging validation and return their invalid values."""
    quarantine_table = scratch_warehouse(spark).table(LANDING_QUARANTINE)
    rejected_df = to_quarantine_rows(read_table(spark, data_dir, LANDING))
    return values.invalid_values(quarantine_table.replace(rejected_df))


def target_type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged rows to the star schema's published types and flag values that do not fit."""
    return values.conform_types(read_table(spark, data_dir, STAGING))


def staging_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows and customers that violate each consistency rule."""
    staging_df = read_table(spark, data_dir, STAGING)
    return values.check_consistency(
        staging_df, scratch_path(spark, "inconsistent_rows")
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and ranges for every staging column."""
    return values.profile_columns(read_table(spark, data_dir, STAGING))


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each target's watermark and the volume of its pending input."""
    return loads.load_backlog(table_reader(spark, data_dir))


def customer_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify newly staged customers as new, changed or unchanged, and list changed columns."""
    return loads.preview_customer_load(table_reader(spark, data_dir))


def lookup_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that lookups on partial join keys would duplicate or drop."""
    return loads.lookup_fanout(table_reader(spark, data_dir))


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving landing rows at or before the watermark set by an earlier batch."""
    return loads.late_rows(read_table(spark, data_dir, LANDING))


def source_staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and staging by day to detect missing, duplicated and modified records."""
    return loads.reconcile(*read_tables(spark, data_dir, SOURCE, STAGING))


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose ID appears with inconsistent case or surrounding spaces."""
    return identity.id_variants(read_table(spark, data_dir, STAGING))


def zip_location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zip codes that map to multiple locations, with the most frequent location for each."""
    return identity.zip_conflicts(read_table(spark, data_dir, STAGING))


def location_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staged location to a group of locations that refer to the same place."""
    return identity.location_groups(read_table(spark, data_dir, STAGING))


def source_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of pending source rows from staging, per column and month."""
    source_df, staging_df, control_df = read_tables(
        spark, data_dir, SOURCE, STAGING, CONTROL
    )
    pending_df = stamped_after(source_df, get_watermark(control_df, STAGING))
    return drift.value_drift(staging_df, to_staging_schema(pending_df))


def staging_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging with text normalized, invalid numbers nulled and duplicates removed."""
    return cleansing.cleanse(
        read_table(spark, data_dir, STAGING), scratch_path(spark, "cleaned")
    )
