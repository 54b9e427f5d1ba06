"""Test that rows round-trip through a relational database and the CSV landing zone."""

import csv
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starkeep.model import SCHEMAS, SOURCE, MODIFIED_AT
from starkeep.sources.datasets import read_table
from starkeep.sources.trial_database import trial_table
from tests.support.awkward import EDGE_CASE_STRINGS
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.tables import as_source, make_df, make_record

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 7, day) for day in (8, 9, 10))


def make_source_df(spark, *records):
    return make_df(spark, SOURCE, map(as_source, records))


def make_source_table(df):
    table = trial_table(SOURCE, fit_for=df)
    table.append(df)
    return table


def get_expected_landing_rows(rows, batch_id):
    normalized_rows = (
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    )
    return [row | {"batch_id": batch_id} for row in normalized_rows]


def read_csv_rows(batch):
    for path in Path(batch.folder.path).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            yield from csv.reader(file)


def test_landing_round_trips_edge_case_strings_and_writes_standard_csv(
    spark, warehouse
):
    texts = [
        *EDGE_CASE_STRINGS,
        "\N{BOM}mark",
        "nul\0byte",
        "\0",
        "\r\n",
        "\n",
        '"\r\n"',
        " \n ",
    ]
    rows = [
        as_source(make_record(text, None, city=text)) | {"entry_channel": text}
        for text in texts
    ]
    rows += [dict.fromkeys(SCHEMAS[SOURCE])]
    rows += [
        as_source(make_record("A", ts))
        for ts in ("0001-01-01", "9999-12-31 23:59:59.999999")
    ]
    batch = warehouse.landing.land(make_df(spark, SOURCE, rows).coalesce(1), "1")

    assert_same_rows(collect_rows(batch.read()), get_expected_landing_rows(rows, "1"))
    header, *records = read_csv_rows(batch)
    assert header == list(SCHEMAS[SOURCE])
    assert [fields[0] for fields in records] == [*texts, "", "A", "A"]


def test_jdbc_read_balances_partitions_after_bulk_update(spark):
    source_df = spark.range(24_000).selectExpr(
        "nullif(id - 100, 7) AS cltv",
        "CASE WHEN id = 0 THEN TIMESTAMP_NTZ '1900-01-01' WHEN id > 1 THEN"
        " TIMESTAMP_NTZ '2024-03-10 02:30:00' + make_dt_interval(greatest(id DIV 100, 160))"
        f" END AS {MODIFIED_AT}",
    )
    extracted_df = replace(make_source_table(source_df), connections=8).read()
    assert_same_rows(collect_rows(extracted_df), collect_rows(source_df))
    partition_sizes_df = (
        extracted_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    assert max(collect_sorted_values(partition_sizes_df, "count")) <= 5000
