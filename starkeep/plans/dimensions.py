"""Load dimension tables from staged records. All loaders are idempotent."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkeep.model import MODIFIED_AT, Dimension
from starkeep.operators.groups import max_row_per_group, max_value, except_distinct
from starkeep.operators.joins import prefilter_by_keys
from starkeep.operators.numbering import (
    NumberedRows,
    add_checkpoint_row_numbers,
    add_row_numbers,
)
from starkeep.operators.scd2 import (
    detect_changes,
    end_versions,
    open_versions,
    filter_valid_business_keys,
    with_end_dates,
)
from starkeep.plans.warehouse import Warehouse
from starkeep.session import run_concurrently
from starkeep.sources.scratch import checkpoint, temporarily_materialized
from starkeep.sources.table import Table


def next_surrogate_key(table: Table, key: str) -> int:
    """Return the maximum stored surrogate key plus one, or 1 for an empty table.

    Keys increase across loads and empty loads are never appended, so only the latest load is read.
    """
    latest_load = table.loads()[-1:]
    max_key = max_value(table.read(latest_load), key) if latest_load else None
    return 1 if max_key is None else max_key + 1


def _with_surrogate_keys(df: DataFrame, table: Table, key: str) -> NumberedRows:
    checkpointed, first_key = run_concurrently(
        table.spark, lambda: checkpoint(df), lambda: next_surrogate_key(table, key)
    )
    return add_checkpoint_row_numbers(checkpointed, key, first_key)


def prefilter_dimension(
    records: DataFrame, dimension_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Prefilter the dimension by the records' business keys. Non-matching rows may remain."""
    return (
        prefilter_by_keys(dimension_df, records.select(dimension.owner))
        if dimension.owner
        else dimension_df
    )


def _select_members(records: DataFrame, dimension: Dimension) -> DataFrame:
    return filter_valid_business_keys(records, dimension).select(
        *dimension.member_columns
    )


def add_members(
    warehouse: Warehouse,
    dimension: Dimension,
    records: DataFrame,
    load_marker: str | None = None,
) -> DataFrame:
    """Append missing dimension members with new surrogate keys, and return them."""
    table = warehouse.table(dimension.table)
    missing = except_distinct(
        _select_members(records, dimension),
        prefilter_dimension(records, table.read(), dimension),
    )
    members, row_count = _with_surrogate_keys(missing, table, dimension.key)
    return table.append(members, load_marker) if row_count else table.read([])


def rebuild_members(
    warehouse: Warehouse, dimension: Dimension, records: DataFrame
) -> DataFrame:
    """Overwrite the dimension with the records' distinct members, restarting keys at 1."""
    members = add_row_numbers(
        _select_members(records, dimension).distinct(), dimension.key
    )
    return warehouse.table(dimension.table).replace(members.rows)


def merge_versions(
    warehouse: Warehouse,
    dimension: Dimension,
    run_date: date,
    records: DataFrame,
    load_marker: str | None = None,
) -> None:
    """Insert an SCD2 version for each new or changed business key and expire superseded versions.

    Both happen in a single upsert of the affected rows, so readers never see a business key with
    two current versions or with none. Nothing is written if there are no changes.
    """
    table = warehouse.table(dimension.table)
    dimension_df = table.read()
    compared = detect_changes(
        records, prefilter_dimension(records, dimension_df, dimension), dimension
    )
    changes = compared.where("change != 'unchanged'")
    inserts, row_count = _with_surrogate_keys(
        changes.select(*dimension.member_columns), table, dimension.key
    )
    if not row_count:
        return
    new_versions = open_versions(inserts, run_date)
    with temporarily_materialized(inserts.select(dimension.owner)) as changed_keys:
        superseded = dimension_df.where("iscurrent").join(
            changed_keys, dimension.owner, "left_semi"
        )
        table.upsert(
            end_versions(superseded, run_date).unionByName(new_versions), load_marker
        )


def rebuild_current_versions(
    warehouse: Warehouse, dimension: Dimension, run_date: date, records: DataFrame
) -> DataFrame:
    """Overwrite the dimension with each business key's latest record as its current version."""
    latest = max_row_per_group(
        filter_valid_business_keys(records, dimension),
        [dimension.owner],
        [MODIFIED_AT, *dimension.attributes],
    )
    versions = add_row_numbers(latest.select(*dimension.member_columns), dimension.key)
    return warehouse.table(dimension.table).replace(
        open_versions(versions.rows, run_date)
    )


def daily_versions(records: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the versions that daily end-of-day loads would have produced from the records.

    Records are first deduplicated per business key and day, so the number of days bounds the size
    of each window partition.
    """
    business_key = dimension.owner
    attributes = dimension.attributes
    dated = filter_valid_business_keys(records, dimension).withColumn(
        "effectivedate", F.date_add(F.to_date(MODIFIED_AT), 1)
    )
    daily = max_row_per_group(
        dated, [business_key, "effectivedate"], [MODIFIED_AT, *attributes]
    )

    window = Window.partitionBy(business_key).orderBy("effectivedate")
    values = F.struct(*attributes)
    changes = daily.withColumn(
        "opens", ~values.eqNullSafe(F.lag(values).over(window))
    ).where("opens")
    versions = changes.select(business_key, *attributes, "effectivedate")
    return with_end_dates(versions, F.lead("effectivedate").over(window))


def rebuild_history(
    warehouse: Warehouse, dimension: Dimension, records: DataFrame
) -> DataFrame:
    """Overwrite the dimension with the records' full version history, restarting keys at 1."""
    versions = add_row_numbers(daily_versions(records, dimension), dimension.key)
    return warehouse.table(dimension.table).replace(versions.rows)
