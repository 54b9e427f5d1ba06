"""Maintenance jobs exposed as queries: each runs on a scratch copy and returns its result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starkeep.maintenance import repairs
from starkeep.maintenance.derived import ChurnSummary, CustomerSnapshot
from starkeep.maintenance.erasure import erase_deleted_accounts
from starkeep.maintenance.missed_rows import load_missed_facts, recover_missed_rows
from starkeep.maintenance.replay import replay_quarantine
from starkeep.maintenance.takeover import migrate_warehouse
from starkeep.model import (
    CONTROL,
    CUSTOMER,
    CUSTOMER_ID,
    DIMENSION_KEYS,
    FACT,
    FACT_INPUTS,
    FACT_KEY,
    LOCATION,
    MEASURES,
    SERVICE,
    SOURCE,
    STAGING,
    TARGETS,
)
from starkeep.operators.scd2 import with_string_dates
from starkeep.plans.facts import with_attributes
from starkeep.plans.warehouse import scratch_copy, scratch_warehouse
from starkeep.plans.watermarks import get_watermark
from starkeep.sources.datasets import read_table, read_tables, table_reader
from starkeep.sources.scratch import scratch_path

RUN_DATE = date(2025, 1, 1)


def missed_row_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill staging with the source records missed by the watermark, and return them."""
    warehouse = scratch_copy(spark, data_dir, CONTROL, STAGING)
    return recover_missed_rows(warehouse, read_table(spark, data_dir, SOURCE))


def late_fact_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts backfilled for missed records that are too old for the daily fact load."""
    warehouse = scratch_copy(spark, data_dir, CONTROL, *TARGETS)
    recover_missed_rows(warehouse, read_table(spark, data_dir, SOURCE))
    new_facts = with_attributes(load_missed_facts(warehouse, RUN_DATE), warehouse.read)
    return new_facts.select(FACT_KEY, *FACT_INPUTS)


def source_delete_sync(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the customer versions closed because their accounts were deleted from the source."""
    warehouse = scratch_copy(spark, data_dir, CUSTOMER.table)
    source = read_table(spark, data_dir, SOURCE)
    return with_string_dates(
        repairs.close_deleted_customers(warehouse, source, run_date)
    )


def dimension_dedup_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's location and service keys after deduplicating those dimensions."""
    warehouse = scratch_copy(spark, data_dir, LOCATION.table, SERVICE.table, FACT)
    facts = repairs.merge_duplicate_members(warehouse)
    return facts.select(FACT_KEY, LOCATION.key, SERVICE.key, "rekeyed")


def scd2_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired customer versions with their merged row counts and fact counts."""
    warehouse = scratch_copy(spark, data_dir, CUSTOMER.table, FACT)
    return with_string_dates(repairs.repair_customer_history(warehouse))


def fact_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts left after removing the join fan-out caused by duplicate locations."""
    facts = repairs.deduplicate_fact_table(
        scratch_copy(spark, data_dir, LOCATION.table, FACT)
    )
    return facts.select(FACT_KEY, *DIMENSION_KEYS, *MEASURES)


def warehouse_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate to a new, repaired warehouse and return its facts with their customer versions."""
    warehouse = scratch_warehouse(spark)
    migrate_warehouse(table_reader(spark, data_dir), warehouse)
    facts = with_string_dates(
        with_attributes(warehouse.read(FACT), warehouse.read, (CUSTOMER,))
    )
    validity_columns = ("effectivedate", "enddate", "iscurrent")
    return facts.select(
        FACT_KEY, *DIMENSION_KEYS, *MEASURES, CUSTOMER_ID, *validity_columns
    )


def deleted_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the accounts deleted at the source and return their erased row counts per layer."""
    return erase_deleted_accounts(
        table_reader(spark, data_dir), scratch_warehouse(spark)
    )


def _build_and_merge(
    spark: SparkSession, data_dir: str, derived: CustomerSnapshot | ChurnSummary
) -> DataFrame:
    staged, control, source = read_tables(spark, data_dir, STAGING, CONTROL, SOURCE)
    derived.build(staged, get_watermark(control, STAGING))
    derived.merge(source)
    return derived.read()


def customer_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's latest record from staging, then upsert the source's changes."""
    snapshot = CustomerSnapshot(spark, scratch_path(spark, "customer_snapshot"))
    return _build_and_merge(spark, data_dir, snapshot)


def churn_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn per state and contract from staging, then merge in new source rows."""
    summary = ChurnSummary(spark, scratch_path(spark, "churn_summary"))
    return _build_and_merge(spark, data_dir, summary)
