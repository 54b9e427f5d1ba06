"""Migrate a legacy loader's tables into a consistent warehouse that is ready for daily loads."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.maintenance.repairs import (
    rebuild_scd2_history,
    deduplicate_members,
    with_surviving_member,
    with_surviving_version,
    drop_fanout_duplicates,
)
from starkeep.model import (
    CONTROL,
    CUSTOMER,
    CUSTOMER_ID,
    FACT,
    LOCATION,
    SERVICE,
    STAGING,
    TARGETS,
)
from starkeep.operators.copies import distinct_records
from starkeep.operators.groups import union_all
from starkeep.operators.joins import Lookup, join_lookups
from starkeep.plans.warehouse import Warehouse
from starkeep.plans.watermarks import EXTRACT, latest_entries
from starkeep.quality.keys import find_orphan_keys, check_keys, find_invalid_histories
from starkeep.session import run_concurrently
from starkeep.sources.datasets import TableReader
from starkeep.sources.scratch import scratch_tables
from starkeep.sources.table import replace_table

log = logging.getLogger(__name__)

_TABLES = (CONTROL, *TARGETS)


def migrate_warehouse(read: TableReader, warehouse: Warehouse) -> DataFrame:
    """Write repaired copies of the tables to a warehouse, verify it, and report row counts.

    Records, members and versions are deduplicated, fan-out duplicates are dropped from the facts,
    and the other facts are remapped to the surviving keys; orphan keys become null. Each table is
    fully overwritten in a single write, so an interrupted migration is safe to rerun.
    """
    spark = warehouse.spark
    with scratch_tables(spark) as store:
        locations, services, runs = run_concurrently(
            spark,
            lambda: store(with_surviving_member(read(LOCATION.table), LOCATION)),
            lambda: store(with_surviving_member(read(SERVICE.table), SERVICE)),
            lambda: store(with_surviving_version(read(CUSTOMER.table))),
        )
        null_id_rows = read(CUSTOMER.table).where(F.isnull(CUSTOMER_ID))
        versions = runs[CUSTOMER.key, "survivor"].union(
            null_id_rows[CUSTOMER.key, CUSTOMER.key]
        )
        key_mappings = {
            CUSTOMER.key: versions,
            LOCATION.key: locations,
            SERVICE.key: services,
        }
        tables = {
            # Landing batches are not migrated, so any unstaged data has to be extracted again.
            CONTROL: latest_entries(
                read(CONTROL).where(F.col("table_name") != EXTRACT)
            ),
            STAGING: distinct_records(read(STAGING), CUSTOMER_ID),
            LOCATION.table: deduplicate_members(read(LOCATION.table), LOCATION),
            SERVICE.table: deduplicate_members(read(SERVICE.table), SERVICE),
            CUSTOMER.table: rebuild_scd2_history(read(CUSTOMER.table), runs),
            FACT: _remap_dimension_keys(
                drop_fanout_duplicates(read(FACT), locations, store), key_mappings
            ),
        }
        run_concurrently(
            spark,
            *(
                partial(warehouse.table(name).replace, df)
                for name, df in tables.items()
            ),
        )
    _verify_migration(warehouse)
    warehouse.register()
    return _build_size_report(read, warehouse)


def _remap_dimension_keys(
    facts: DataFrame, key_mappings: dict[str, DataFrame]
) -> DataFrame:
    lookups = [
        Lookup(mapping.selectExpr(key, f"survivor AS surviving_{key}"), [key])
        for key, mapping in key_mappings.items()
    ]
    replacements = {key: F.col(f"surviving_{key}") for key in key_mappings}
    return join_lookups(facts, lookups).withColumns(replacements)


def _verify_migration(warehouse: Warehouse) -> None:
    def find_invalid_primary_keys() -> DataFrame:
        key_report = check_keys(warehouse.read, f"{warehouse.root}/offending_keys")
        return key_report.where("key_kind = 'primary' AND null_rows + surplus_rows > 0")

    checks = {
        "null or repeated primary keys": find_invalid_primary_keys,
        "damaged histories": lambda: find_invalid_histories(
            warehouse.read(CUSTOMER.table), CUSTOMER
        ),
        "broken references": lambda: find_orphan_keys(warehouse.read),
    }
    tasks = (lambda check=check: check().isEmpty() for check in checks.values())
    for violation, passed in zip(checks, run_concurrently(warehouse.spark, *tasks)):
        if not passed:
            raise RuntimeError(f"After the takeover, {warehouse.root} has {violation}.")


def _build_size_report(read: TableReader, warehouse: Warehouse) -> DataFrame:
    tagged_rows = union_all(
        reader(name).selectExpr(f"'{name}' AS table_name", f"{is_new} AS is_new")
        for name in _TABLES
        for reader, is_new in ((read, False), (warehouse.read, True))
    )
    row_counts = tagged_rows.groupBy("table_name").agg(
        F.count_if(~F.col("is_new")).alias("rows_before"),
        F.count_if("is_new").alias("rows_after"),
    )
    report = replace_table(row_counts, f"{warehouse.root}/takeover_report")
    for row in report.collect():
        log.info("%s: %d rows before, %d after", *row)
    return report
