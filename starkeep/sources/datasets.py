"""Read the model's tables from a data directory.

A data directory is either a warehouse root or a plain export with one `<table>.parquet` file or
directory per table.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from starkeep.model import CUSTOMER, SCHEMAS
from starkeep.sources.folders import Folder
from starkeep.sources.keyed_table import KeyedTable
from starkeep.sources.table import Table

TableReader = Callable[[str], DataFrame]
"""A function that reads a model table by name."""


def open_table(spark: SparkSession, root: str, name: str) -> Table:
    """Open a model table in a warehouse. Only the customer dimension supports upserts."""
    if name == CUSTOMER.table:
        return KeyedTable(spark, f"{root}/{name}", SCHEMAS[name], [CUSTOMER.key])
    return Table(spark, f"{root}/{name}", SCHEMAS[name])


def table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a table's Parquet paths, or an empty list if the table does not exist."""
    export = Folder(spark, f"{data_dir}/{name}.parquet")
    if export.exists():
        return [export.path]
    return open_table(spark, data_dir, name).loads()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a model table with its declared schema."""
    paths = table_paths(spark, data_dir, name)
    if not paths and not Folder(spark, f"{data_dir}/{name}").exists():
        raise FileNotFoundError(f"{data_dir} holds no table {name}.")
    return open_table(spark, data_dir, name).read(paths)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several model tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def table_reader(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a memoized reader that lists each table's files only once."""
    return cache(partial(read_table, spark, data_dir))
