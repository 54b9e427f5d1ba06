"""Loads exposed as queries: each runs on a scratch copy of the data and returns what it wrote."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.model import (
    CONTROL,
    CUSTOMER,
    CUSTOMER_ID,
    DIMENSION_KEYS,
    DIMENSION_TABLES,
    FACT,
    FACT_KEY,
    LANDING,
    LOCATION,
    MEASURES,
    SERVICE,
    SOURCE,
    STAGING,
    MODIFIED_AT,
    TARGETS,
    Dimension,
)
from starkeep.operators.scd2 import with_string_dates
from starkeep.operators.stamps import stamped_after
from starkeep.plans import dimensions, drill, facts, staging
from starkeep.plans.warehouse import scratch_copy, scratch_warehouse
from starkeep.plans.watermarks import latest_entries
from starkeep.sources.datasets import read_table, read_tables

RUN_TIME = datetime(2025, 1, 1)
EARLIER_RUN_TIME = datetime(2024, 9, 1)
BACKFILL_RUN_TIMES = (datetime(2024, 5, 1), EARLIER_RUN_TIME, RUN_TIME)

_FACT_COLUMNS = (FACT_KEY, *DIMENSION_KEYS, *MEASURES)
_RECORD_COLUMNS = (
    CUSTOMER_ID,
    MODIFIED_AT,
    *CUSTOMER.attributes,
    *LOCATION.attributes,
    *SERVICE.attributes,
    *MEASURES,
)


def _with_stored_key(
    after: DataFrame, before: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add `stored_key`: the row's surrogate key before the load, or null for inserted rows."""
    key = F.col(dimension.key)
    stored_key = F.when(key <= before.agg(F.max(key)).scalar(), key).alias("stored_key")
    return after.select(key, stored_key, *after.columns[1:])


def staging_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing records that the next incremental load appends to staging."""
    warehouse = scratch_copy(spark, data_dir, CONTROL, STAGING)
    return staging.stage_landing(warehouse, read_table(spark, data_dir, LANDING))


def staging_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table rebuilt from all landing data."""
    return staging.rebuild_staging(
        scratch_warehouse(spark), read_table(spark, data_dir, LANDING)
    )


def dim_location_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension rebuilt from all staged records, restarting keys at 1."""
    warehouse = scratch_copy(spark, data_dir, LOCATION.table)
    return dimensions.rebuild_members(
        warehouse, LOCATION, read_table(spark, data_dir, STAGING)
    )


def dim_service_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing service dimension members inserted by a full load from staging."""
    warehouse = scratch_copy(spark, data_dir, SERVICE.table)
    return dimensions.add_members(
        warehouse, SERVICE, read_table(spark, data_dir, STAGING)
    )


def dim_customer_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension rebuilt from staging as if it had been loaded daily."""
    warehouse = scratch_copy(spark, data_dir, CUSTOMER.table)
    staged = read_table(spark, data_dir, STAGING)
    return with_string_dates(dimensions.rebuild_history(warehouse, CUSTOMER, staged))


def fact_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact staging table: staged rows with all three dimension keys resolved."""
    warehouse = scratch_copy(spark, data_dir, *DIMENSION_TABLES)
    return facts.stage_facts(warehouse, read_table(spark, data_dir, STAGING))


def fact_churn_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table rebuilt from all staged records against the existing dimensions."""
    warehouse = scratch_copy(spark, data_dir, *DIMENSION_TABLES)
    rebuilt_facts = facts.rebuild_facts(warehouse, read_table(spark, data_dir, STAGING))
    enriched = facts.with_attributes(rebuilt_facts, warehouse.read, (CUSTOMER,))
    return enriched.select(*_FACT_COLUMNS, CUSTOMER_ID)
