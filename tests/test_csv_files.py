"""Test the CSV readers and the crawler against Python's csv module."""

import csv
import io
import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starkeep.ingest import crawl, queries
from starkeep.ingest.file_catalog import FileCatalog, stage_new_files
from starkeep.model import CONTROL, LANDING_FILES, LANDING_QUARANTINE, STAGING
from starkeep.sources import csv_files
from starkeep.sources.csv_files import parse_csv_texts, read_csv_folder, split_records
from starkeep.sources.folders import Folder
from starkeep.sources.scratch import shared_folder
from starkeep.specs import load_sql
from tests.support.awkward import EDGE_CASE_STRINGS
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_values,
)
from tests.support.csv_files import (
    EXPECTED_COLUMNS,
    parse_header_and_records,
    parse_well_formed_records,
    get_expected_scan_rows,
)
from tests.support.tables import read_rows, write_data_folder


def parse_texts(spark, *texts):
    paths = [f"landing/1/{i}.csv" for i in range(len(texts))]
    return parse_csv_texts(
        spark.createDataFrame(pa.table({"file_path": paths, "csv_text": texts}))
    )


def csv_text(rows, end="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=end).writerows(rows)
    return buffer.getvalue()


def get_expected_parsed_rows(files):
    return [
        {"file_path": path, "header": header, "fields": fields}
        for path, text in files.items()
        for header, records in [parse_header_and_records(text)]
        for fields in [None, *records]
    ]


def write_files(folder, files):
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())


CSV_TABLE_STRATEGY = st.lists(
    st.lists(st.text('a ,"\\\r\né', max_size=4), max_size=3), max_size=5
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.builds(csv_text, CSV_TABLE_STRATEGY, st.sampled_from(["\n", "\r\n"])),
        min_size=25,
    )
)
def test_parsing_well_formed_files_matches_csv_module(spark, texts):
    files = {f"landing/1/{i}.csv": text for i, text in enumerate(texts)}
    assert_same_rows(
        collect_rows(split_records(parse_texts(spark, *texts))),
        get_expected_parsed_rows(files),
    )


def test_long_file_and_large_quoted_field_are_not_truncated(spark):
    rows = [["id", "note"], *([i, "x"] for i in range(2500)), [-1, '"\n,' * 100_000]]
    text = csv_text(rows)
    records_df = split_records(parse_texts(spark, text))
    assert_same_rows(
        collect_rows(records_df), get_expected_parsed_rows({"landing/1/0.csv": text})
    )


def test_unclosed_quote_only_affects_rest_of_same_file(spark):
    # The malformed file is synthetic test data.
    parsed_df = parse_texts(spark, 'a,b\n1,2\n"3,4\n5,6\n', "a,b\n7,8\n")
    assert collect_sorted_values(crawl.parse_landed_rows(parsed_df, ["a"]), "a") == [
        "1",
        "7",
    ]


@pytest.mark.parametrize("whole_file_bytes", [0, 100, 10**6])
def test_block_reads_match_whole_file_reads(
    spark, configure, tmp_path, whole_file_bytes
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    rows = [
        ["Id", "The\nNote", "last"],
        *([7, text, text] for text in EDGE_CASE_STRINGS[:-1] * 4),
    ]
    files = {
        "1/a b+c%20.csv": "\N{BOM}\r\n" + csv_text([*rows, [], [1]], "\r\n"),
        "1/many lines[1].csv": csv_text([["a"], ["line\n" * 600], ["after"]]).rstrip(),
        "2/header only.csv": "a,b\n",
    }
    write_files(tmp_path, files)
    parsed_df = read_csv_folder(spark, str(tmp_path), whole_file_bytes)
    assert_same_rows(
        collect_rows(split_records(parsed_df)), get_expected_parsed_rows(files)
    )


def test_registers_landing_files_as_one_table_and_quarantines_malformed_records(
    spark, awkward, tmp_path
):
    files = [
        file
        for file in read_rows(awkward, LANDING_FILES)
        if "/_" not in file["file_path"]
    ]
    write_files(
        tmp_path / "zone", {file["file_path"]: file["csv_text"] for file in files}
    )
    parsed_df = read_csv_folder(spark, str(tmp_path / "zone"))
    crawl.register_landed_rows(parsed_df, "landed", str(tmp_path / "ragged"))

    assert_same_rows(
        collect_rows(spark.sql("SELECT * FROM landed")), get_expected_scan_rows(files)
    )
    malformed_rows = [
        row
        for row in get_expected_parsed_rows(
            {file["file_path"]: file["csv_text"] for file in files}
        )
        if row["fields"] and len(row["fields"]) != len(row["header"])
    ]
    assert malformed_rows
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/ragged/*/*")), malformed_rows
    )


def test_staging_from_raw_files_matches_staging_from_landing_table(
    spark, data_dir, tmp_path
):
    scanned_rows = get_expected_scan_rows(read_rows(data_dir, LANDING_FILES))
    reference_dir = write_data_folder(
        tmp_path, churn_landing=scanned_rows, control_table=read_rows(data_dir, CONTROL)
    )
    expected = run_sql(reference_dir, load_sql("staging_incremental_load"))
    assert_same_rows(
        collect_rows(queries.landing_files_load(spark, data_dir)), expected
    )


def test_schema_drift_matches_reference(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, LANDING_FILES):
        header, records = parse_header_and_records(file["csv_text"])
        known_columns = [
            name for name in dict.fromkeys(header) if name in EXPECTED_COLUMNS
        ]
        expected.append(
            {
                "file_path": file["file_path"],
                "missing_columns": ",".join(sorted({*EXPECTED_COLUMNS} - {*header})),
                "extra_columns": ",".join(sorted({*header} - {*EXPECTED_COLUMNS})),
                "reordered": known_columns
                != sorted(known_columns, key=EXPECTED_COLUMNS.index),
                "records": len(records),
                "ragged_records": sum(len(fields) != len(header) for fields in records),
            }
        )
    assert_same_rows(
        collect_rows(queries.landing_schema_drift(spark, data_dir)), expected
    )


def is_integer(text):
    match = re.fullmatch(r"([+-]?[0-9]+)(\.0)?", text)
    return bool(match) and -(2**63) <= int(match[1]) < 2**63


def is_number(text):
    try:
        return set(text) <= set("0123456789+-.eE") and math.isfinite(float(text))
    except ValueError:
        return False


def is_stamp(text):
    try:
        formatted = datetime.fromisoformat(text).isoformat(" ", "microseconds")
    except ValueError:
        return False
    return len(text) >= len("yyyy-MM-dd HH:mm:ss") and formatted.startswith(text)


def test_schema_discovery_matches_reference(spark, data_dir):
    file_counts = Counter()
    non_blank_values = defaultdict(list)
    for file in read_rows(data_dir, LANDING_FILES):
        file_counts.update(set(parse_header_and_records(file["csv_text"])[0]))
        for record in parse_well_formed_records(file["csv_text"]):
            for name, value in record.items():
                non_blank_values[name] += filter(None, [value.strip(" ")])

    expected = []
    for name, count in file_counts.items():
        type_counts = [
            sum(map(check, non_blank_values[name]))
            for check in (is_integer, is_number, is_stamp)
        ]
        meets_threshold = [
            0 < 95 * len(non_blank_values[name]) <= 100 * matches
            for matches in type_counts
        ]
        data_type = ["bigint", "double", "timestamp", "string"][
            [*meets_threshold, True].index(True)
        ]
        expected.append(
            {
                "column_name": name,
                "data_type": data_type,
                "files": count,
                "filled": len(non_blank_values[name]),
            }
            | dict(zip(("integers", "numbers", "stamps"), type_counts))
        )
    assert_same_rows(
        collect_rows(queries.landing_schema_discovery(spark, data_dir)), expected
    )


def test_recrawl_updates_registered_table(spark):
    first_csv = csv_text([["Zip Code"], *[[7]] * 19, ["n/a"]])
    crawl.crawl(parse_texts(spark, first_csv), "crawled")
    assert spark.table("crawled").dtypes == [("zip_code", "bigint")]
    assert collect_sorted_values(spark.table("crawled"), "zip_code") == [
        None,
        *[7] * 19,
    ]

    crawl.crawl(
        parse_texts(spark, first_csv, "seen.at,zip code\n2024-01-01 10:00:00,1.5\n"),
        "crawled",
    )
    assert spark.table("crawled").dtypes == [
        ("seen.at", "timestamp_ntz"),
        ("zip_code", "double"),
    ]
    assert spark.table("crawled").count() == 21


def test_block_and_whole_file_reads_agree_on_irregular_line_endings_and_quotes(
    spark, tmp_path
):
    # The malformed files are synthetic test data.
    endings = [
        "x\r",
        "x\r\n",
        "x\r\r\n",
        "x\r\r",
        "x\n\r",
        '"x\r\n',
        '"x\n\n',
        'x"\ny\r',
        '"x"\r',
    ]
    write_files(
        tmp_path, {f"{i}.csv": f"a,b\n1,{ending}" for i, ending in enumerate(endings)}
    )
    whole_file_df, block_df = (
        read_csv_folder(spark, str(tmp_path), size) for size in (10**6, 0)
    )
    assert_same_rows(
        collect_rows(split_records(block_df)),
        collect_rows(split_records(whole_file_df)),
    )


def test_unclosed_quote_does_not_consume_rest_of_large_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "LONGEST_RECORD", 100)
    write_files(tmp_path, {"broken.csv": 'a,b\n"1\n2",3\n"stray\n' + "4,5\n" * 50})
    parsed_df = read_csv_folder(spark, str(tmp_path), whole_file_bytes=100)
    assert collect_sorted_values(crawl.parse_landed_rows(parsed_df, ["a"]), "a") == [
        "1\n2",
        *["4"] * 50,
    ]
    assert crawl.ragged_records(parsed_df).count() == 1


@pytest.mark.parametrize(
    "batch", ["20240702000000/", ""], ids=["one batch", "flat folder"]
)
def test_incremental_load_stages_only_new_files_and_quarantines_all_rejects(
    spark, warehouse, tmp_path, batch
):
    def write_daily_file(day):
        # The unparsable timestamp and the malformed record are synthetic test data.
        text = (
            f"CustomerID,record_modified\nA,2024-07-0{day} 10:00:00\nB,never\nragged\n"
        )
        write_files(tmp_path / "drop", {f"{batch}{day}.csv": text})
        os.utime(tmp_path / "drop" / f"{batch}{day}.csv", (day, day))

    root = str(tmp_path / "drop")
    scratch_dir = Folder(spark, shared_folder(spark))
    initial_entries = {
        name for name in scratch_dir.names() if not name.startswith("rdd-")
    }
    for day in 1, 2, 2:
        write_daily_file(day)
        stage_new_files(warehouse, root)

    paths = [f"{batch}1.csv", f"{batch}2.csv"]
    assert warehouse.read(STAGING).count() == 2
    assert (
        collect_sorted_values(warehouse.read(LANDING_QUARANTINE), "file_path") == paths
    )
    malformed_df = spark.read.parquet(f"{warehouse.root}/quarantine_ragged/*/*")
    assert collect_sorted_values(malformed_df, "file_path") == paths
    assert {
        name for name in scratch_dir.names() if not name.startswith("rdd-")
    } == initial_entries
    recent_df = read_csv_folder(spark, root, modified_from=2_000_000)
    assert collect_sorted_values(recent_df, "file_path") == paths[1:]


def test_catalog_adds_new_files_and_columns_and_persists_across_sessions(
    spark, tmp_path
):
    root = tmp_path / "zone"
    catalog = FileCatalog(spark, str(tmp_path / "catalog"))
    assert catalog.register("nothing_yet").isEmpty()
    for files in (
        {"1/a.csv": "Zip Code\n7\n"},
        {"1/b.csv": "batch_id,zip code\nx,8\n"},
        {},
    ):
        write_files(root, files)
        catalog.crawl(str(root))
    write_files(root, {"2/not crawled.csv": "zip code\n9\n"})

    reopened_catalog = FileCatalog(spark.newSession(), catalog.files.folder.path)
    assert len(reopened_catalog.files.loads()) == 2
    assert reopened_catalog.register("crawled").columns == [
        "file_path",
        "_batch_id",
        "batch_id",
        "zip_code",
    ]
    assert sorted(reopened_catalog.profile("crawled").collect()) == [
        ("1", "batch_id", 2, 2, 1, "x", "x"),
        ("1", "zip_code", 1, 2, 2, "7", "8"),
    ]
