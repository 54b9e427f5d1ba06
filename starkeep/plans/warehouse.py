"""A warehouse directory containing the star schema, its watermarks and its landing zone."""

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starkeep.model import (
    CONTROL,
    FACT_QUARANTINE,
    FACT_STAGING,
    LANDING,
    LANDING_QUARANTINE,
    SCHEMAS,
    TARGETS,
)
from starkeep.plans.watermarks import (
    INITIAL_WATERMARK,
    EXTRACT,
    ControlTable,
    max_marker_timestamp,
)
from starkeep.sources import catalog
from starkeep.sources.datasets import open_table, table_paths
from starkeep.sources.folders import Folder
from starkeep.sources.landing import LandingZone
from starkeep.sources.scratch import scratch_path
from starkeep.sources.table import Table


class Warehouse:
    """The tables under `root`. All state is persisted, so any process can resume from it.

    `namespace` is the catalog database for SQL access; it defaults to the directory name.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path
        self.namespace = namespace or re.sub(
            r"\W", "_", self.folder.uri.rpartition("/")[2]
        )
        self.landing = LandingZone(spark, f"{self.root}/landing")
        self._tables = {name: open_table(spark, self.root, name) for name in SCHEMAS}
        self.control = ControlTable(self.table(CONTROL))

    def table(self, name: str) -> Table:
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def watermark(self, target: str) -> datetime:
        """Return the watermark from which the next load of `target` starts.

        If the last load wrote its rows but failed before storing its watermark, the watermark is
        recovered from the load markers so that the rows are not loaded again.
        """
        self.control.advance(target, max_marker_timestamp(self.table(target)))
        return self.control.position(target) or INITIAL_WATERMARK

    def adopt(self, data_dir: str, *table_names: str) -> None:
        """Initialize the given tables as shallow clones of those in `data_dir`, where they exist.

        Clones reference the source files, so no data is copied. Later loads never modify them.
        """
        if non_empty_tables := [
            name for name in table_names if self.table(name).loads()
        ]:
            raise FileExistsError(
                f"{self.root} already holds {', '.join(non_empty_tables)}."
            )
        for name in table_names:
            if paths := table_paths(self.spark, data_dir, name):
                self.table(name).clone(paths)
        self.control = ControlTable(self.table(CONTROL))
        # Landing batches are not cloned, so any data not yet staged must be extracted again.
        if CONTROL in table_names and self.control.position(EXTRACT):
            self.control.store({EXTRACT: None})

    def register(self) -> None:
        """Create any missing namespaces and tables, and point the catalog at the current data."""
        warehouse_namespace = f"`{self.namespace}`"
        landing_namespace = f"`{self.namespace}_landing`"
        catalog.ensure_namespace(self.spark, warehouse_namespace, self.folder)
        optional_tables = {FACT_STAGING, LANDING_QUARANTINE, FACT_QUARANTINE} & set(
            self.folder.names()
        )
        for name in (CONTROL, *TARGETS, *optional_tables):
            catalog.register_table(self.table(name), f"{warehouse_namespace}.{name}")

        catalog.ensure_namespace(self.spark, landing_namespace, self.landing.folder)
        catalog.register_landing_zone(self.landing, landing_namespace, LANDING)


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def scratch_copy(spark: SparkSession, data_dir: str, *table_names: str) -> Warehouse:
    """Create a scratch warehouse with shallow clones of the given tables, for a dry run."""
    warehouse = scratch_warehouse(spark)
    warehouse.adopt(data_dir, *table_names)
    return warehouse
