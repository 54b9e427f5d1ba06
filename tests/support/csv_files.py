"""Parse landing files with Python's csv module as an independent reference implementation."""

import csv
import io

from starkeep.model import RECORD

csv.field_size_limit(2**30)

EXPECTED_COLUMNS = [field.source_name for field in RECORD]


def parse_header_and_records(text):
    rows = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("\N{BOM}"), newline=""))
        if row
    ]
    header = (
        [name.strip(" ").lower().replace(" ", "_") for name in rows[0]] if rows else []
    )
    return header, rows[1:]


def parse_well_formed_records(text):
    """Return a dict for each record whose field count matches the header.

    If a column name is duplicated, its first occurrence is used.
    """
    header, records = parse_header_and_records(text)
    valid_records = (fields for fields in records if len(fields) == len(header))
    return [dict(zip(reversed(header), reversed(fields))) for fields in valid_records]


def get_expected_scan_rows(files):
    return [
        {
            "file_path": file["file_path"],
            "batch_id": [None, *file["file_path"].split("/")][-2],
            **{name: record.get(name) or None for name in EXPECTED_COLUMNS},
        }
        for file in files
        for record in parse_well_formed_records(file["csv_text"])
    ]
