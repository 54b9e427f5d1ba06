"""Load staging: map source columns to the warehouse schema, then cast, validate and deduplicate."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.parsing import PARSERS, parse_stamp
from starkeep.functions.text import is_blank, normalize_column_name, sql_name
from starkeep.functions.timestamps import timestamp_ntz_literal
from starkeep.model import (
    CUSTOMER_ID,
    LANDING_QUARANTINE,
    RECORD,
    STAGING,
    STAGING_SCHEMA,
    MODIFIED_AT,
    Field,
)
from starkeep.operators.copies import distinct_records
from starkeep.operators.joins import prefilter_by_keys
from starkeep.operators.stamps import greatest_stamp, stamped_after
from starkeep.plans.warehouse import Warehouse
from starkeep.plans.watermarks import format_load_marker
from starkeep.session import run_concurrently
from starkeep.sources.scratch import checkpoint
from starkeep.sources.table import Table

_PARSED_FIELDS = [field for field in RECORD if field.type in PARSERS]


def record_columns(source: DataFrame) -> dict[str, str]:
    """Map each staging column to its quoted source column name.

    Matching ignores column order and case, and treats spaces as underscores.
    """
    source_columns = {
        normalize_column_name(name): sql_name(name) for name in reversed(source.columns)
    }
    if missing := [
        field.source_name for field in RECORD if field.source_name not in source_columns
    ]:
        raise ValueError(f"The source lacks the columns {', '.join(missing)}.")
    return {field.name: source_columns[field.source_name] for field in RECORD}


def to_staging_schema(source: DataFrame) -> DataFrame:
    """Rename and cast the 33 record columns of a typed source to match the staging schema."""
    source_columns = record_columns(source)
    casts = (
        f"CAST({source_columns[name]} AS {data_type}) AS `{name}`"
        for name, data_type in STAGING_SCHEMA.items()
    )
    return source.selectExpr(*casts)


def _parse_field(field: Field) -> Column:
    return PARSERS[field.type](field.source_name)


def _is_invalid(field: Field, parsed: Column) -> Column:
    """Flag values that failed to parse. Blank numbers are valid; blank timestamps are not."""
    is_null = parsed.isNull()
    return (
        is_null if field.name == MODIFIED_AT else is_null & ~is_blank(field.source_name)
    )


def accepted_records(landing_df: DataFrame) -> DataFrame:
    """Return the raw landing rows with valid numbers and timestamps as typed staging records."""
    parsed_names = {field: f"parsed_{field.name}" for field in _PARSED_FIELDS}
    parsed_values = F.struct(
        *(_parse_field(field).alias(name) for field, name in parsed_names.items())
    )
    invalid_flags = [
        _is_invalid(field, F.col(name)) for field, name in parsed_names.items()
    ]
    # The generator blocks predicate pushdown, so the filter does not parse the values again.
    accepted = landing_df.select("*", F.inline(F.array(parsed_values))).where(
        ~F.greatest(*invalid_flags)
    )
    selected_columns = (parsed_names.get(field, field.source_name) for field in RECORD)
    return accepted.select(*selected_columns).toDF(*STAGING_SCHEMA)


def _parse_error(field: Field) -> Column:
    source_column = field.source_name
    reason = (
        F.when(is_blank(source_column), "missing")
        .otherwise("unparsable")
        .alias("reason")
    )
    return F.struct(
        F.lit(source_column).alias("column_name"),
        F.col(source_column).alias("raw_value"),
        reason,
    )


def rejected_rows(landing_df: DataFrame) -> DataFrame:
    """Return invalid landing rows unchanged, with one entry in `problems` per invalid value."""
    invalid_flags = {
        field: _is_invalid(field, _parse_field(field)) for field in _PARSED_FIELDS
    }
    parse_errors = F.array(
        *(
            F.when(is_invalid, _parse_error(field))
            for field, is_invalid in invalid_flags.items()
        )
    )
    rejected = landing_df.where(F.greatest(*invalid_flags.values()))
    return rejected.withColumn("problems", F.array_compact(parse_errors))


def append_records(
    warehouse: Warehouse, records: DataFrame, high_watermark: datetime | None = None
) -> DataFrame:
    """Append distinct records newer than the watermark, advance it, and return the appended rows.

    Pass the maximum timestamp of the new records as `high_watermark` if it is already known.
    """
    table = warehouse.table(STAGING)
    new_records = stamped_after(records, warehouse.watermark(STAGING))
    with table.draft(distinct_records(new_records, CUSTOMER_ID)) as draft:
        high_watermark = high_watermark or greatest_stamp(draft.read())
        appended = (
            draft.append(format_load_marker(high_watermark))
            if high_watermark
            else table.read([])
        )
    warehouse.control.advance(STAGING, high_watermark)
    return appended


def to_quarantine_rows(landing_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their `file_path`, which is null for non-file sources."""
    rejected = rejected_rows(landing_df)
    if "file_path" in landing_df.columns:
        return rejected
    return rejected.withColumn("file_path", F.lit(None).cast("string"))


def append_to_quarantine(quarantine: Table, df: DataFrame, origin_key: Column) -> None:
    """Append rows that are not already quarantined, preserving duplicates (EXCEPT ALL).

    Existing rows are prefiltered by `origin_key` when the keys are small enough to broadcast.
    """
    df = df.select(*quarantine.schema)
    if quarantine.loads():
        df = checkpoint(df)
        existing = quarantine.read().withColumn("_origin", origin_key)
        df = df.exceptAll(
            prefilter_by_keys(existing, df.select(origin_key.alias("_origin")))[
                df.columns
            ]
        )
    quarantine.append_if_any(df)


def quarantine_landing(warehouse: Warehouse, landing_df: DataFrame) -> None:
    """Quarantine each rejected row exactly once, even if its batch or file is reprocessed."""
    origin_key = F.xxhash64("batch_id", "file_path")
    append_to_quarantine(
        warehouse.table(LANDING_QUARANTINE), to_quarantine_rows(landing_df), origin_key
    )


def stage_landing(warehouse: Warehouse, landing_df: DataFrame) -> DataFrame:
    """Stage the raw landing rows newer than the watermark, and return the appended records."""
    new_rows = landing_df.where(
        parse_stamp(MODIFIED_AT) > timestamp_ntz_literal(warehouse.watermark(STAGING))
    )
    appended, _ = run_concurrently(
        warehouse.spark,
        lambda: append_records(warehouse, accepted_records(new_rows)),
        lambda: quarantine_landing(warehouse, landing_df),
    )
    return appended


def rebuild_staging(warehouse: Warehouse, landing_df: DataFrame) -> DataFrame:
    """Rebuild staging and its quarantine from all raw landing rows, and return the staged rows."""

    def replace_staging() -> DataFrame:
        records = distinct_records(accepted_records(landing_df), CUSTOMER_ID)
        with warehouse.table(STAGING).draft(records) as draft:
            return draft.replace(format_load_marker(greatest_stamp(draft.read())))

    staged, _ = run_concurrently(
        warehouse.spark,
        replace_staging,
        lambda: warehouse.table(LANDING_QUARANTINE).replace(
            to_quarantine_rows(landing_df)
        ),
    )
    return staged
