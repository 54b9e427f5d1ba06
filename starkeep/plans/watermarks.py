"""Watermarks that track each target's incremental load progress in source event time.

A watermark is stored in both the control table and the marker of the load that reached it. The
marker is committed together with the data, so it is the source of truth if a job fails between
writing a table and updating the control table.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime
from hashlib import sha256
from threading import RLock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.timestamps import timestamp_ntz_literal
from starkeep.model import SOURCE, TARGETS
from starkeep.operators.stamps import greatest_stamp, stamped_after
from starkeep.sources.table import Table, mark_of

INITIAL_WATERMARK = datetime(1900, 1, 1)
"""The watermark of a target that has never been loaded."""

EXTRACT = f"extract:{SOURCE}"
"""The control table key for the source extraction watermark."""

_LOAD_MARKER_PREFIX = "through-"


def format_load_marker(timestamp: datetime | None) -> str | None:
    """Return the marker for a load whose input extends through `timestamp`."""
    return timestamp and _LOAD_MARKER_PREFIX + timestamp.isoformat(
        timespec="microseconds"
    ).replace(":", "")


def marked_stamp(marker: str | None) -> datetime | None:
    """Parse the timestamp from a `format_load_marker` marker; return None for other markers."""
    if marker is None or not marker.startswith(_LOAD_MARKER_PREFIX):
        return None
    return datetime.strptime(
        marker.removeprefix(_LOAD_MARKER_PREFIX), "%Y-%m-%dT%H%M%S.%f"
    )


def max_marker_timestamp(table: Table) -> datetime | None:
    """Return the latest timestamp in the table's load markers."""
    return max(filter(None, map(marked_stamp, table.marks())), default=None)


def _load_upper_bound(table: Table, load: str) -> datetime:
    """Return an inclusive upper bound on the load's row timestamps.

    A load without a marker, such as an adopted table, is scanned once. The result is cached as
    the name of an empty directory, so a failure cannot leave a partial write.
    """
    if upper_bound := marked_stamp(mark_of(load)):
        return upper_bound
    cache_dir = table.folder / "_load_ends" / sha256(load.encode()).hexdigest()
    if not cache_dir.names():
        (
            cache_dir
            / format_load_marker(
                greatest_stamp(table.read([load])) or INITIAL_WATERMARK
            )
        ).create()
    return marked_stamp(cache_dir.names()[0])


def table_upper_bound(table: Table) -> datetime:
    """Return an inclusive upper bound on the table's row timestamps."""
    return max(
        (_load_upper_bound(table, load) for load in table.loads()),
        default=INITIAL_WATERMARK,
    )


def loads_since(table: Table, timestamp: datetime) -> list[str]:
    """Return the loads that may contain rows modified at or after `timestamp`."""
    return [
        load for load in table.loads() if _load_upper_bound(table, load) >= timestamp
    ]


def read_after(table: Table, watermark: datetime) -> DataFrame:
    """Read rows modified after `watermark`, pruning loads that end at or before it."""
    loads = loads_since(table, watermark + datetime.resolution)
    return stamped_after(table.read(loads), watermark)


def latest_entries(control_df: DataFrame) -> DataFrame:
    """Deduplicate control rows to the latest timestamp per name, as the key is not enforced."""
    return control_df.groupBy("table_name").agg(
        F.max("last_load_timestamp").alias("last_load_timestamp")
    )


def stored_positions(
    control_df: DataFrame, names: Iterable[str]
) -> dict[str, datetime | None]:
    """Return the stored watermark for each name, or None if it has none."""
    watermarks = dict.fromkeys(names)
    matching_df = control_df.where(F.col("table_name").isin(list(watermarks)))
    return watermarks | dict(latest_entries(matching_df.coalesce(1)).collect())


def get_watermark(control_df: DataFrame, target: str) -> datetime:
    return stored_positions(control_df, [target])[target] or INITIAL_WATERMARK


class ControlTable:
    """Stores a warehouse's load and extraction watermarks.

    Concurrent loads share one instance.
    """

    def __init__(self, table: Table):
        self.table = table
        self._lock = RLock()
        self._positions: dict[str, datetime | None] = {}

    def position(self, name: str) -> datetime | None:
        with self._lock:
            if name not in self._positions:
                self._positions |= stored_positions(
                    self.table.read(), {name, EXTRACT, *TARGETS}
                )
            return self._positions[name]

    def advance(self, name: str, timestamp: datetime | None) -> None:
        """Store `timestamp` only if it is newer, so the watermark never moves backwards."""
        with self._lock:
            if timestamp and timestamp > (self.position(name) or datetime.min):
                self.store({name: timestamp})

    def store(self, watermarks: Mapping[str, datetime | None]) -> None:
        """Upsert the given watermarks, leaving one row per name."""
        entries = [
            F.struct(
                F.lit(name).alias("name"),
                timestamp_ntz_literal(timestamp).alias("stamp"),
            )
            for name, timestamp in watermarks.items()
        ]
        updates_df = self.table.spark.range(1, numPartitions=1).select(
            F.inline(F.array(*entries))
        )
        with self._lock:
            unchanged_df = self.table.read().where(
                ~F.col("table_name").isin(list(watermarks))
            )
            # There is only one row per warehouse table, so use one partition to avoid a shuffle.
            self.table.replace(
                latest_entries(unchanged_df.union(updates_df).coalesce(1))
            )
            self._positions |= watermarks
