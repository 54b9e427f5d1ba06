"""Reprocess quarantined records into the fact table."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame

from starkeep.model import (
    CUSTOMER,
    CUSTOMER_ID,
    FACT,
    FACT_KEY,
    FACT_QUARANTINE,
    LOCATION,
    SERVICE,
    STAGING,
)
from starkeep.operators.groups import except_distinct
from starkeep.operators.numbering import add_checkpoint_row_numbers
from starkeep.operators.scd2 import filter_valid_business_keys
from starkeep.plans.dimensions import (
    add_members,
    merge_versions,
    next_surrogate_key,
    prefilter_dimension,
)
from starkeep.plans.facts import resolve_dimension_keys
from starkeep.plans.warehouse import Warehouse
from starkeep.session import run_concurrently
from starkeep.sources.scratch import temporarily_materialized
from starkeep.sources.table import Table


def replay_quarantine(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Insert missing dimension rows for quarantined records, then load and return their facts.

    A customer with no versions gets one effective from `run_date`. Records without a customer id
    stay quarantined with their missing dimensions listed. So do those whose customer has only
    closed versions, as the account may have been closed on purpose. Rejected records are saved
    before the facts are published and swapped into the quarantine afterwards, so the next run
    completes an interrupted replay without creating duplicates.
    """
    _release_replayed(warehouse)
    quarantine = warehouse.table(FACT_QUARANTINE)
    facts = warehouse.table(FACT)
    loads = quarantine.loads()
    records = quarantine.read(loads)
    run_concurrently(
        warehouse.spark,
        lambda: add_members(warehouse, LOCATION, records),
        lambda: add_members(warehouse, SERVICE, records),
        lambda: _add_unknown_customers(warehouse, records, run_date),
    )
    accepted, rejected = resolve_dimension_keys(warehouse, records)
    numbered = add_checkpoint_row_numbers(
        accepted, FACT_KEY, next_surrogate_key(facts, FACT_KEY)
    )
    if not numbered.total:
        if not rejected.select(*records.columns).exceptAll(records).isEmpty():
            quarantine.rewrite(rejected)
        return facts.read([])
    # The marker ends with the number of quarantine loads covered by this replay.
    marker = f"replay-{uuid4().hex[:12]}-{len(loads)}"
    _remainder_table(quarantine).replace(rejected, marker)
    new_facts = facts.append(numbered.rows, marker)
    _release_replayed(warehouse)
    return new_facts


def _add_unknown_customers(
    warehouse: Warehouse, records: DataFrame, run_date: date
) -> None:
    """Create a first version, from the latest staged record, for customers who have none."""
    versions = prefilter_dimension(records, warehouse.read(CUSTOMER.table), CUSTOMER)
    ids = except_distinct(
        filter_valid_business_keys(records, CUSTOMER).select(CUSTOMER_ID), versions
    )
    with temporarily_materialized(ids) as unknown_ids:
        if not unknown_ids.isEmpty():
            staged = warehouse.read(STAGING).join(unknown_ids, CUSTOMER_ID, "left_semi")
            merge_versions(warehouse, CUSTOMER, run_date, staged)


def _remainder_table(quarantine: Table) -> Table:
    return Table(
        quarantine.spark, f"{quarantine.folder.path}_remainder", quarantine.schema
    )


def _release_replayed(warehouse: Warehouse) -> None:
    """Remove replayed records from the quarantine if their facts were published. Idempotent."""
    quarantine = warehouse.table(FACT_QUARANTINE)
    remainder = _remainder_table(quarantine)
    for marker in remainder.marks():
        if marker in warehouse.table(FACT).marks() and marker not in quarantine.marks():
            new_records = quarantine.read(
                quarantine.loads()[int(marker.rpartition("-")[2]) :]
            )
            quarantine.rewrite(remainder.read().unionByName(new_records), marker)
