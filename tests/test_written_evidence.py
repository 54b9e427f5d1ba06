"""Tests for the output files written by quality checks, slices and the archive."""

import json

import pytest
from pyspark.sql import functions as F

from starkeep.ingest.archive import compact_landing
from starkeep.model import LANDING, STAGING
from starkeep.quality.keys import check_keys
from starkeep.quality.values import check_consistency
from starkeep.sources.datasets import table_reader
from starkeep.sources.table import Draft
from tests.support.compare import collect_rows, collect_sorted_values
from tests.support.tables import (
    to_landing_row,
    make_df,
    make_record,
    version,
    write_data_folder,
)


def read_first_load(spark, path):
    return spark.read.parquet(f"{path}/v00001/load=00001")


def test_key_violations_are_written_with_row_counts(spark, tmp_path):
    duplicate_record = make_record("A", "2024-01-01 00:00:00.000001")
    data_dir = write_data_folder(
        tmp_path / "data",
        churn_staging=[
            duplicate_record,
            duplicate_record,
            make_record("A", "2024-01-01"),
        ],
        dim_customer=[
            version(1, None, "2024-01-01"),
            version(2, None, "2023-01-01", "2024-01-01"),
        ],
    )
    check_keys(table_reader(spark, data_dir), str(tmp_path / "keys"))
    violations = collect_sorted_values(
        read_first_load(spark, tmp_path / "keys"),
        "table_name",
        "row_count",
        "key_value",
    )
    assert [(table, count, json.loads(key)) for table, count, key in violations] == [
        (
            STAGING,
            2,
            {"customerid": "A", "record_modified": "2024-01-01 00:00:00.000001"},
        ),
        ("dim_customer", 1, {"customerid": None}),
    ]


def test_inconsistent_rows_are_written_with_all_columns_and_failed_rules(
    spark, tmp_path
):
    invalid_record = make_record(
        " ", "2024-01-01", churn_value=1, churn_reason="", latitude=90.5
    )
    rows = [make_record("A", "2024-01-01"), invalid_record]
    check_consistency(make_df(spark, STAGING, rows), str(tmp_path))
    failed_rules = [
        "missing_customer",
        "label_mismatch",
        "missing_reason",
        "coordinate_range",
    ]
    assert collect_rows(read_first_load(spark, tmp_path)) == [
        invalid_record | {"rules": failed_rules}
    ]


@pytest.fixture
def landed(spark):
    customer_batches = [("A", "01"), ("A", "02"), ("B", "02")]
    return make_df(
        spark,
        LANDING,
        [
            to_landing_row(make_record(customer_id, None), batch_id)
            for customer_id, batch_id in customer_batches
        ],
    )


def test_archive_is_compressed_and_partitioned_by_first_batch(spark, landed, tmp_path):
    compact_landing(landed, str(tmp_path))
    first_batch_df = spark.read.parquet(f"{tmp_path}/v00001/load=00001/batch=01")
    assert collect_sorted_values(
        first_batch_df, "customerid", "copies", "last_batch_id"
    ) == [("A", 2, "02")]
    assert all(path.endswith(".zstd.parquet") for path in first_batch_df.inputFiles())


def test_archive_with_missing_records_is_not_published(landed, tmp_path, monkeypatch):
    original_read = Draft.read
    monkeypatch.setattr(
        Draft, "read", lambda draft: original_read(draft).where(F.col("copies") > 1)
    )
    with pytest.raises(RuntimeError, match="2 of 3"):
        compact_landing(landed, str(tmp_path))
    assert list(tmp_path.iterdir()) == []
