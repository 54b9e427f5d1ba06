"""Build small test tables from Python rows using the data model's schemas."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starkeep.model import (
    CONTROL,
    FACT,
    LANDING,
    LANDING_FILES,
    RECORD,
    SCHEMAS,
    SOURCE,
    MODIFIED_AT,
    TARGETS,
    ddl,
)

INPUT_TABLES = (SOURCE, LANDING_FILES, LANDING, CONTROL, *TARGETS)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_VALUES = {"string": "No", "bigint": 0, "double": 1.5}


def make_record(customerid, timestamp, **overrides):
    """Build a staging record with defaults for omitted fields; `timestamp` is an ISO string or None."""
    defaults = {field.name: _DEFAULT_VALUES.get(field.type) for field in RECORD}
    modified_at = timestamp and datetime.fromisoformat(timestamp)
    return defaults | {"customerid": customerid, MODIFIED_AT: modified_at} | overrides


def as_source(record):
    return {field.source_name: record[field.name] for field in RECORD} | {
        "entry_channel": "shop"
    }


def to_landing_row(record, batch_id, **overrides):
    source_row = as_source(record)
    string_values = {
        name: None if value is None else str(value)
        for name, value in source_row.items()
    }
    return string_values | {"batch_id": batch_id} | overrides


def version(customer_key, customerid, start_date, end_date="9999-12-31", **overrides):
    """Build an SCD2 customer dimension row, marked as current if it is open-ended."""
    return {
        "customer_key": customer_key,
        "customerid": customerid,
        **dict.fromkeys(("gender", "seniorcitizen", "partner", "dependents"), "No"),
        "effectivedate": date.fromisoformat(start_date),
        "enddate": date.fromisoformat(end_date),
        "iscurrent": end_date == "9999-12-31",
    } | overrides


def make_arrow_table(table_name, rows):
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in SCHEMAS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), ddl(SCHEMAS[table_name])
    )


def write_data_folder(data_dir, **tables):
    """Write every input table as Parquet, leaving unspecified tables empty.

    The fact table omits the modification timestamp to mimic the output of an older loader.
    """
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(
            table.drop(MODIFIED_AT) if name == FACT else table,
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
