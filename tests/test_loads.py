"""Tests for the warehouse state after loads, including rerun and interrupted loads."""

from datetime import date, datetime
from functools import partial

import pytest

from starkeep.model import (
    CUSTOMER,
    FACT,
    FACT_QUARANTINE,
    LANDING,
    LANDING_QUARANTINE,
    LOCATION,
    SCHEMAS,
    SERVICE,
    SOURCE,
    STAGING,
)
from starkeep.operators.stamps import stamped_after
from starkeep.plans.dimensions import add_members
from starkeep.plans.drill import reopen_warehouse
from starkeep.plans.facts import with_attributes
from starkeep.plans.staging import stage_landing
from starkeep.sources.datasets import read_table
from starkeep.sources.table import Table
from tests.support.compare import collect_sorted_values
from tests.support.tables import to_landing_row, as_source, make_df, make_record

FRIDAY, SATURDAY, SUNDAY = (datetime(2024, 7, day, 9) for day in (12, 13, 14))
FRIDAY_RECORDS = [
    make_record("A", "2024-07-12 08:00", zip_code=90001),
    make_record("A", "2024-07-12 08:00", zip_code=90001),
    make_record("B", "2024-07-12 08:00", zip_code=90001, partner="Yes"),
    make_record("C", "2024-07-12 08:00", zip_code=90002, dependents=None),
]
SATURDAY_RECORDS = [
    make_record("A", "2024-07-13 08:00", zip_code=90001, partner="Yes"),
    make_record(
        "B", "2024-07-13 08:00", zip_code=90001, partner="Yes", internetservice="Fiber"
    ),
    make_record("C", "2024-07-13 08:00", zip_code=90002, dependents="Yes"),
    make_record("D", "2024-07-13 08:00", zip_code=None),
    make_record(None, "2024-07-13 08:00", zip_code=90001),
]
SATURDAY_ROW_COUNTS = {
    STAGING: 8,
    LOCATION.table: 3,
    SERVICE.table: 5,
    CUSTOMER.table: 6,
    FACT: 7,
    FACT_QUARANTINE: 1,
}


def make_change_reader(spark, records):
    return partial(stamped_after, make_df(spark, SOURCE, map(as_source, records)))


def sizes(warehouse):
    return {name: warehouse.read(name).count() for name in SATURDAY_ROW_COUNTS}


def get_loads_by_table(warehouse):
    return {name: warehouse.table(name).loads() for name in SCHEMAS}


def test_landing_rows_are_staged_or_quarantined_exactly_once(spark, warehouse):
    # The unparsable values are synthetic test data.
    first_batch = [
        to_landing_row(make_record("A", "2024-07-11"), "1", cltv="7"),
        to_landing_row(make_record("A", "2024-07-11"), "1", cltv=" 7.0 "),
        to_landing_row(make_record("B", "2024-07-19"), "1", cltv="n/a", latitude="NaN"),
    ]
    second_batch = [
        to_landing_row(make_record("late", "2024-07-11"), "2"),
        to_landing_row(make_record("C", "2024-07-11 00:00:00.000001"), "2", cltv=" "),
        to_landing_row(make_record("D", None), "2"),
    ]
    stage_landing(warehouse, make_df(spark, LANDING, first_batch))
    stage_landing(warehouse, make_df(spark, LANDING, first_batch + second_batch))
    loads_before_rerun = get_loads_by_table(warehouse)
    assert stage_landing(
        reopen_warehouse(warehouse), make_df(spark, LANDING, first_batch + second_batch)
    ).isEmpty()

    assert get_loads_by_table(warehouse) == loads_before_rerun
    assert collect_sorted_values(warehouse.read(STAGING), "customerid", "cltv") == [
        ("A", 7),
        ("C", None),
    ]
    assert reopen_warehouse(warehouse).control.position(STAGING) == datetime(
        2024, 7, 11, 0, 0, 0, 1
    )
    assert collect_sorted_values(
        warehouse.read(LANDING_QUARANTINE), "customerid", "problems.reason"
    ) == [
        ("B", ["unparsable", "unparsable"]),
        ("D", ["missing"]),
    ]


def test_watermark_never_moves_backward(warehouse):
    for timestamp in (SATURDAY, FRIDAY, None):
        warehouse.control.advance(FACT, timestamp)
    assert reopen_warehouse(warehouse).watermark(FACT) == SATURDAY
    assert warehouse.watermark(STAGING) == datetime(1900, 1, 1)


def test_new_invalid_rows_in_processed_batch_are_quarantined(spark, warehouse):
    # The unparsable value is synthetic test data.
    invalid_row = to_landing_row(make_record("A", "2024-07-11"), "1", cltv="n/a")
    for rows in [invalid_row], [
        invalid_row,
        invalid_row,
        invalid_row | {"customerid": "B"},
    ]:
        stage_landing(warehouse, make_df(spark, LANDING, rows))
    assert collect_sorted_values(warehouse.read(LANDING_QUARANTINE), "customerid") == [
        "A",
        "A",
        "B",
    ]
