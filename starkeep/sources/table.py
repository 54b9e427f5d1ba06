"""Versioned Parquet tables with atomic writes.

    <table>/v00002/load=00001_<mark>/part-*.parquet

The highest-numbered version directory is current. An append adds a load directory to it, and a
replace creates the next version. Both write to a hidden directory and commit with a single rename.
The optional commit mark in a load's name identifies the input it covers. It is committed with the
data, so a restarted job can tell which writes succeeded. Committed data is never modified or
deleted, so a job may replace the table it is reading. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starkeep.model import Schema, ddl
from starkeep.sources.folders import Folder

_VERSION = re.compile(r"v(\d+)")
_LOAD = re.compile(r"load=(\d+)(?:_(.+))?")
_CLONE_SOURCE_FILE = "_cloned_from"
_MARKERS_FILE = "_earlier_marks"


def read_parquet(
    spark: SparkSession, schema: Schema, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet with an explicit schema. With no paths, the optimizer knows the result is empty."""
    if not paths:
        nulls = (f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
        return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")
    return spark.read.schema(ddl(schema)).parquet(*paths)


def _conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    casts = (f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    return df.selectExpr(*casts)


def mark_of(load_path: str) -> str | None:
    """Return the commit mark in a load directory's name, if any."""
    match = _LOAD.fullmatch(load_path.rpartition("/")[2])
    return match and match[2]


def _list_numbered_entries(
    folder: Folder, pattern: re.Pattern
) -> list[tuple[int, str]]:
    matches = filter(None, map(pattern.fullmatch, folder.names()))
    return sorted((int(match[1]), match[0]) for match in matches)


def _last_number(folder: Folder, pattern: re.Pattern) -> int:
    return max(
        (number for number, _ in _list_numbered_entries(folder, pattern)), default=0
    )


def _load_paths(version: Folder) -> list[str]:
    return [
        f"{version.path}/{name}" for _, name in _list_numbered_entries(version, _LOAD)
    ]


def _read_metadata_lines(version: Folder, filename: str) -> list[str]:
    return (
        version.read_note(filename).splitlines()
        if (version / filename).exists()
        else []
    )


def _load_name(number: int, mark: str | None) -> str:
    return f"load={number:05d}_{mark}" if mark else f"load={number:05d}"


class Table:
    """A table directory with a fixed schema. It reads as empty until the first write.

    With `partition_by`, the data is partitioned by that column. Partitioned tables support only
    full replacement.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: str | None = None,
        compression: str = "snappy",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self.compression = compression

    def current_version(self) -> Folder:
        return self.folder / f"v{_last_number(self.folder, _VERSION) or 1:05d}"

    def next_version(self) -> Folder:
        return self.folder / f"v{_last_number(self.folder, _VERSION) + 1:05d}"

    def cloned_loads(self) -> list[str]:
        """Return the external paths referenced by the current version."""
        return _read_metadata_lines(self.current_version(), _CLONE_SOURCE_FILE)

    def own_loads(self) -> list[str]:
        """Return the load directories inside the current version, oldest first."""
        return _load_paths(self.current_version())

    def loads(self) -> list[str]:
        """Return all of the table's data paths, oldest first."""
        version = self.current_version()
        return _read_metadata_lines(version, _CLONE_SOURCE_FILE) + _load_paths(version)

    def marks(self) -> list[str]:
        """Return the commit marks of the loads that produced the current data, oldest first."""
        previous_marks = _read_metadata_lines(self.current_version(), _MARKERS_FILE)
        return [*previous_marks, *filter(None, map(mark_of, self.loads()))]

    def read(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the given loads (default: all). Later writes do not affect it."""
        return read_parquet(
            self.spark, self.schema, self.loads() if loads is None else loads
        )

    def clone(self, paths: Sequence[str]) -> None:
        """Shallow-clone existing Parquet data, referencing its files without modifying them."""
        uris = "\n".join(Folder(self.spark, path).uri for path in paths)
        with self.folder.temporary_child() as version:
            version.write_note(_CLONE_SOURCE_FILE, uris)
            version.move_to(self.next_version())

    @contextmanager
    def draft(self, df: DataFrame) -> Iterator["Draft"]:
        """Stage rows in a hidden directory so they can be inspected before the commit."""
        with self.folder.temporary_child() as folder:
            draft = Draft(self, folder)
            _conform_to_schema(df, self.schema).write.parquet(
                draft.files.path,
                partitionBy=self.partition_by,
                compression=self.compression,
            )
            yield draft

    def append(self, df: DataFrame, mark: str | None = None) -> DataFrame:
        """Append rows, matching columns by name, and return them as stored."""
        with self.draft(df) as draft:
            return draft.append(mark)

    def append_if_any(self, df: DataFrame, mark: str | None = None) -> DataFrame:
        """Like `append`, but skip the commit if `df` is empty."""
        with self.draft(df) as draft:
            return self.read([]) if draft.read().isEmpty() else draft.append(mark)

    def replace(self, df: DataFrame, mark: str | None = None) -> DataFrame:
        """Replace the table's contents with `df` and return the stored rows."""
        with self.draft(df) as draft:
            return draft.replace(mark)

    def rewrite(self, df: DataFrame, mark: str | None = None) -> DataFrame:
        """Replace the table with revised data for the same input, preserving its commit marks."""
        with self.draft(df) as draft:
            draft.folder.write_note(_MARKERS_FILE, "\n".join(self.marks()))
            return draft.replace(mark)


@dataclass(frozen=True)
class Draft:
    """A staged write that has not yet been committed to its table."""

    table: Table
    folder: Folder

    @property
    def files(self) -> Folder:
        return self.folder / "rows"

    def read(self) -> DataFrame:
        return self.table.read([self.files.path])

    def append(self, mark: str | None = None) -> DataFrame:
        """Commit the staged rows as the table's next load."""
        if self.table.partition_by:
            raise ValueError("A partitioned table can only be replaced.")
        version = self.table.current_version()
        load = version / _load_name(_last_number(version, _LOAD) + 1, mark)
        self.files.move_to(load)
        return self.table.read([load.path])

    def replace(self, mark: str | None = None) -> DataFrame:
        """Commit the staged rows as the table's next version."""
        name = _load_name(1, mark)
        version = self.table.next_version()
        self.files.move_to(self.folder / name)
        self.folder.move_to(version)
        return self.table.read([f"{version.path}/{name}"])


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Create or replace the table at `path` from a DataFrame and return the stored rows."""
    return Table(df.sparkSession, path, dict(df.dtypes), partition_by).replace(df)
