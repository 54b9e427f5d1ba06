"""Filter rows by modification timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.timestamps import timestamp_ntz_literal
from starkeep.model import MODIFIED_AT
from starkeep.operators.groups import max_value


def stamped_after(rows: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return rows modified strictly after `cutoff`.

    If `cutoff` is None, return all rows, including those with a null timestamp.
    """
    return (
        rows.where(F.col(MODIFIED_AT) > timestamp_ntz_literal(cutoff))
        if cutoff
        else rows
    )


def filter_as_of(rows: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return rows modified at or before `cutoff`.

    If `cutoff` is None, return all rows, including those with a null timestamp.
    """
    return (
        rows.where(F.col(MODIFIED_AT) <= timestamp_ntz_literal(cutoff))
        if cutoff
        else rows
    )


def greatest_stamp(rows: DataFrame) -> datetime | None:
    return max_value(rows, MODIFIED_AT)


def with_timestamp(rows: DataFrame, timestamp: datetime) -> DataFrame:
    """Set the modification timestamp of every row to `timestamp`."""
    return rows.withColumn(MODIFIED_AT, timestamp_ntz_literal(timestamp))
