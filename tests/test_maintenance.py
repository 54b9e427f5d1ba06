"""Tests for table contents after repairs and merges."""

from datetime import date, datetime

import pytest

from starkeep.maintenance import repairs
from starkeep.maintenance.derived import ChurnSummary, CustomerSnapshot
from starkeep.maintenance.missed_rows import recover_missed_rows
from starkeep.model import (
    CONTROL,
    CUSTOMER,
    DIMENSION_KEYS,
    FACT,
    LOCATION,
    SERVICE,
    SOURCE,
    STAGING,
    TARGETS,
)
from starkeep.operators.stamps import filter_as_of
from starkeep.plans.drill import reopen_warehouse
from starkeep.plans.facts import with_attributes
from starkeep.plans.staging import to_staging_schema
from starkeep.quality.keys import find_orphan_keys, find_invalid_histories
from starkeep.sources.datasets import read_table
from starkeep.sources.table import Table
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.tables import make_df, make_record, version

TODAY = date(2025, 1, 1)


@pytest.fixture
def damaged(warehouse, awkward):
    warehouse.adopt(awkward, CONTROL, *TARGETS)
    return warehouse


@pytest.fixture
def source(spark, awkward):
    return read_table(spark, awkward, SOURCE)


def collect_denormalized_facts(warehouse):
    facts_df = with_attributes(warehouse.read(FACT), warehouse.read)
    return collect_rows(
        facts_df.drop(*DIMENSION_KEYS, "effectivedate", "enddate", "iscurrent")
    )


def test_merging_members_deduplicates_dimensions_and_preserves_fact_attributes(damaged):
    facts_before = collect_denormalized_facts(damaged)
    members_before = {
        dim: damaged.read(dim.table).drop(dim.key) for dim in (LOCATION, SERVICE)
    }
    repairs.merge_duplicate_members(damaged)

    assert_same_rows(collect_denormalized_facts(damaged), facts_before)
    for dim, members_df in members_before.items():
        assert (
            damaged.read(dim.table).count()
            == members_df.distinct().count()
            < members_df.count()
        )
    assert repairs.merge_duplicate_members(damaged).where("rekeyed").isEmpty()


def test_repaired_history_is_valid_and_preserves_fact_attributes(damaged):
    def collect_null_id_rows():
        return collect_rows(damaged.read(CUSTOMER.table).where("customerid IS NULL"))

    facts_before = collect_denormalized_facts(damaged)
    null_id_rows_before = collect_null_id_rows()
    assert not find_invalid_histories(damaged.read(CUSTOMER.table), CUSTOMER).isEmpty()
    repairs.repair_customer_history(damaged)

    assert find_invalid_histories(damaged.read(CUSTOMER.table), CUSTOMER).isEmpty()
    assert_same_rows(collect_denormalized_facts(damaged), facts_before)
    assert_same_rows(collect_null_id_rows(), null_id_rows_before)
    assert repairs.repair_customer_history(damaged).where("merged_rows > 1").isEmpty()


def test_recover_missed_rows_is_idempotent_and_preserves_watermark(damaged, source):
    staged_count = damaged.read(STAGING).count()
    watermark = damaged.watermark(STAGING)
    recovered_count = recover_missed_rows(damaged, source).count()

    assert recovered_count > 0
    assert recover_missed_rows(damaged, source).isEmpty()
    assert damaged.read(STAGING).count() == staged_count + recovered_count
    assert reopen_warehouse(damaged).watermark(STAGING) == watermark


def test_close_deleted_customers_is_idempotent_and_preserves_other_rows(
    damaged, source
):
    customer_table = damaged.table(CUSTOMER.table)
    original_by_key = {
        row[CUSTOMER.key]: row for row in collect_rows(customer_table.read())
    }
    closed_rows = collect_rows(
        repairs.close_deleted_customers(damaged, source, date(2025, 1, 1))
    )
    loads_before_rerun = customer_table.loads()

    assert closed_rows
    expected_by_key = original_by_key | {row[CUSTOMER.key]: row for row in closed_rows}
    assert_same_rows(
        collect_rows(customer_table.read()), list(expected_by_key.values())
    )
    assert repairs.close_deleted_customers(damaged, source, date(2025, 1, 2)).isEmpty()
    assert customer_table.loads() == loads_before_rerun


@pytest.mark.parametrize("kind", [CustomerSnapshot, ChurnSummary])
def test_incremental_merge_is_idempotent_and_matches_full_build(
    spark, source, tmp_path, kind
):
    incremental = kind(spark, str(tmp_path / "stepwise"))
    full = kind(spark, str(tmp_path / "once"))
    may = datetime(2024, 5, 1)
    september = datetime(2024, 9, 1)
    end = datetime(2030, 1, 1)
    full.build(to_staging_schema(filter_as_of(source, end)), end)
    incremental.build(to_staging_schema(filter_as_of(source, may)), may)
    for as_of in (september, end, end):
        incremental.merge(filter_as_of(source, as_of))

    actual, expected = (
        collect_rows(table.read().drop("outcome")) for table in (incremental, full)
    )
    assert_same_rows(actual, expected)
    assert len(list((tmp_path / "stepwise").glob("v*/load=*"))) == 3


def test_fact_deduplication_is_idempotent_and_keeps_legitimate_repeats(
    spark, warehouse
):
    locations = [make_record(None, None, location_key=key, city=None) for key in (5, 9)]
    warehouse.table(LOCATION.table).replace(make_df(spark, LOCATION.table, locations))
    foreign_keys = (
        [(5, 1)] * 2 + [(9, 1)] * 3 + [(5, None), (9, None), (None, 1), (7, 1)]
    )
    facts = [
        {
            "churn_key": churn_key,
            "location_key": location_key,
            "customer_key": customer_key,
        }
        for churn_key, (location_key, customer_key) in enumerate(foreign_keys)
    ]
    warehouse.table(FACT).replace(make_df(spark, FACT, facts))

    assert collect_sorted_values(
        repairs.deduplicate_fact_table(warehouse), "churn_key"
    ) == [2, 3, 4, 5, 7, 8]
    loads_before_rerun = warehouse.table(FACT).loads()
    repairs.deduplicate_fact_table(warehouse)
    assert warehouse.table(FACT).loads() == loads_before_rerun
