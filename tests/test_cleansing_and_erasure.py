"""Test cleansing and erasure against plain Python reference implementations."""

import math
import unicodedata
from collections import Counter, defaultdict

import pytest

from starkeep.maintenance.erasure import erase_deleted_accounts
from starkeep.model import (
    CUSTOMER,
    FACT,
    LANDING,
    LANDING_FILES,
    SERVICE,
    SOURCE,
    STAGING,
    STAGING_SCHEMA,
    MODIFIED_AT,
)
from starkeep.quality.cleansing import cleanse
from starkeep.sources.datasets import read_table, table_reader
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.csv_files import parse_header_and_records
from tests.support.tables import (
    as_source,
    make_df,
    read_rows,
    make_record,
    write_data_folder,
)

BOUNDS = {
    **dict.fromkeys(
        ("tenure", "monthlycharges", "totalcharges", "cltv"), (0, math.inf)
    ),
    "churn_value": (0, 1),
    "churn_score": (0, 100),
    "latitude": (-90, 90),
    "longitude": (-180, 180),
}
ERASURE_COUNT_COLUMNS = {
    LANDING_FILES: "file_records",
    LANDING: "landing_rows",
    STAGING: "staging_rows",
    CUSTOMER.table: "dim_customer_rows",
    SERVICE.table: "dim_service_rows",
    FACT: "fact_rows",
}


def clean_column_values(column, values):
    if column in BOUNDS:
        low, high = BOUNDS[column]
        valid_mask = (
            x is not None and math.isfinite(x) and low <= x <= high for x in values
        )
        return [
            value if is_valid else None for value, is_valid in zip(values, valid_mask)
        ]
    if STAGING_SCHEMA[column] != "string":
        return values
    normalized = [
        unicodedata.normalize("NFC", (value or "").strip(" ")) for value in values
    ]
    ranked = sorted(
        Counter(normalized).items(),
        key=lambda entry: (-entry[1], entry[0]),
        reverse=True,
    )
    canonical_spellings = {text.lower(): text for text, _ in ranked}
    return [canonical_spellings[text.lower()] or None for text in normalized]


def test_cleansing_matches_reference(spark, data_dir, tmp_path):
    rows = read_rows(data_dir, STAGING)
    columns = (
        clean_column_values(name, [row[name] for row in rows])
        for name in STAGING_SCHEMA
    )
    row_counts = Counter(zip(*columns)).items()
    expected = [
        dict(zip(STAGING_SCHEMA, values), copies=count) for values, count in row_counts
    ]
    cleaned_df = cleanse(read_table(spark, data_dir, STAGING), str(tmp_path))
    assert_same_rows(collect_rows(cleaned_df), expected)


def test_cleansing_normalizes_spellings_and_is_idempotent(spark, tmp_path):
    cities = [" Se\u0301te", "Séte", "SÉTE", "b", "B", " "]
    staging_df = make_df(
        spark, STAGING, [make_record("A", "2024-01-01", city=city) for city in cities]
    )
    cleaned_df = cleanse(staging_df, str(tmp_path))
    assert collect_sorted_values(cleaned_df, "city", "copies") == [
        (None, 1),
        ("B", 2),
        ("Séte", 3),
    ]
    recleaned_df = cleanse(cleaned_df.drop("copies"), str(tmp_path))
    assert_same_rows(
        collect_rows(recleaned_df.drop("copies")),
        collect_rows(cleaned_df.drop("copies")),
    )


def normalize_customer_id(customer_id):
    return (customer_id or "").strip(" ").encode().upper().decode()


def file_records(files):
    for file in files:
        header, records = parse_header_and_records(file["csv_text"])
        for fields in [[], *records]:
            customer_id = dict(reversed(list(zip(header, fields)))).get("customerid")
            yield {
                "path": file["file_path"],
                "line": header + fields,
                "customerid": customer_id,
            }


def assert_erasure_matches_reference(spark, data_dir, warehouse):
    report_df = erase_deleted_accounts(table_reader(spark, data_dir), warehouse)
    retained_ids = {
        "",
        *(
            normalize_customer_id(row["customerid"])
            for row in read_rows(data_dir, SOURCE)
        ),
    }
    erased_counts = defaultdict(
        lambda: dict.fromkeys(ERASURE_COUNT_COLUMNS.values(), 0)
    )
    erased_keys = {}
    for table, count_column in ERASURE_COUNT_COLUMNS.items():
        input_rows = read_rows(data_dir, table)
        actual = collect_rows(warehouse.read(table))
        expected = []
        if table == LANDING_FILES:
            input_rows = file_records(input_rows)
            actual = list(file_records(actual))
        for row in input_rows:
            keys = [
                (key, row[key]) for key in (CUSTOMER.key, SERVICE.key) if key in row
            ]
            customer_ids = (
                map(erased_keys.get, keys) if table == FACT else [row["customerid"]]
            )
            account = normalize_customer_id(next(filter(None, customer_ids), None))
            if account in retained_ids:
                expected.append(row)
                continue
            erased_counts[account][count_column] += 1
            erased_keys.update(dict.fromkeys([] if table == FACT else keys, account))
        assert_same_rows(
            actual, expected, ignoring=[MODIFIED_AT] if table == FACT else []
        )
    assert_same_rows(
        collect_rows(report_df),
        [{"account": name, **erased_counts[name]} for name in erased_counts],
    )
    return set(erased_counts)


def test_erasure_matches_reference(spark, data_dir, warehouse):
    assert_erasure_matches_reference(spark, data_dir, warehouse)


def test_erasure_handles_id_variants_and_malformed_records_and_rejects_existing_output(
    spark, warehouse, tmp_path
):
    text = '\N{BOM}note, CustomerID \r\n"two\nlines", gone\r\n'
    text += 'x,GONE,ragged\r\nshort\r\ny,"here"\r\n'
    data_dir = write_data_folder(
        tmp_path / "data",
        churn_source=[as_source(make_record(" Here", None))],
        churn_staging=[
            make_record(name, "2024-01-01") for name in ("Gone ", "here", " ", None)
        ],
        landing_files=[{"file_path": "1/a.csv", "csv_text": text}],
    )
    assert assert_erasure_matches_reference(spark, data_dir, warehouse) == {"GONE"}
    with pytest.raises(FileExistsError):
        erase_deleted_accounts(table_reader(spark, data_dir), warehouse)


def test_erasure_removes_many_accounts_from_multi_chunk_file(
    spark, warehouse, tmp_path
):
    lines = [f"{i},{f'gone{i}' if i % 3 else 'here'}\n" for i in range(3500)]
    data_dir = write_data_folder(
        tmp_path / "data",
        churn_source=[as_source(make_record("here", None))],
        landing_files=[
            {"file_path": "1/a.csv", "csv_text": "n,customerid\n\n" + "".join(lines)}
        ],
    )
    report_df = erase_deleted_accounts(table_reader(spark, data_dir), warehouse)
    assert warehouse.read(LANDING_FILES).first().csv_text == "n,customerid\n" + "".join(
        lines[::3]
    )
    assert report_df.count() == len(lines) - len(lines[::3])
