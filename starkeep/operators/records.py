"""Deduplicate customer records and facts, keeping the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.model import CUSTOMER, CUSTOMER_ID, FACT_KEY, STAGING_SCHEMA, MODIFIED_AT
from starkeep.operators.groups import max_row_per_group

VALUE_COLUMNS = tuple(
    name for name in STAGING_SCHEMA if name not in (CUSTOMER_ID, MODIFIED_AT)
)


def record_order(columns: Sequence[str]) -> list[str]:
    """Return the ranking columns: the modification timestamp, then value columns in schema order.

    Columns after the last of `columns` cannot affect the selected values, so they are omitted.
    """
    return [MODIFIED_AT, *VALUE_COLUMNS[: max(map(VALUE_COLUMNS.index, columns)) + 1]]


def _top_ranked_records(
    records: DataFrame, keys: list[str], columns: Sequence[str]
) -> DataFrame:
    valid_records = records.where(F.isnotnull(CUSTOMER_ID))
    top_ranked = max_row_per_group(valid_records, keys, record_order(columns))
    return top_ranked.select(CUSTOMER_ID, *columns, MODIFIED_AT)


def latest_records(
    records: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Return the customer ID, `columns` and timestamp of each customer's latest record."""
    return _top_ranked_records(records, [CUSTOMER_ID], columns)


def deduplicate_by_timestamp(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep one record per customer and timestamp, so that ordering by timestamp has no ties.

    Returns the customer ID, `columns` and timestamp.
    """
    return _top_ranked_records(records, [CUSTOMER_ID, MODIFIED_AT], columns)


def latest_facts(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each customer's fact with the highest key, joined to its customer version.

    Facts are aggregated per version before the join, so the join key is unique on both sides.
    Spark prunes the aggregates of columns that the caller does not use.
    """

    def get_latest_per_key(df: DataFrame, key: str) -> DataFrame:
        value_columns = df.drop(key).columns
        return df.groupBy(key).agg(
            *(F.expr(f"max_by({name}, {FACT_KEY}) AS {name}") for name in value_columns)
        )

    valid_versions = versions.where(F.isnotnull(CUSTOMER_ID)).select(
        CUSTOMER.key, *CUSTOMER.member_columns
    )
    return get_latest_per_key(
        get_latest_per_key(facts, CUSTOMER.key).join(valid_versions, CUSTOMER.key),
        CUSTOMER_ID,
    )
