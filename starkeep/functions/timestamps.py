"""Timezone-naive timestamp expressions. None of them depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal; `lit` alone would apply the system time zone."""
    return F.lit(timestamp and timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(column: str) -> Column:
    """Convert a `timestamp_ntz` column to microseconds since 1970-01-01."""
    seconds = (F.col(column) - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(20, 6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def month_start(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(F.to_date(column), "month")


def format_batch_id(run_time: datetime) -> str:
    """Format `run_time` as a 14-digit batch id (yyyyMMddHHmmss)."""
    return f"{run_time.year:04d}{run_time:%m%d%H%M%S}"
