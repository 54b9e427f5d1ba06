"""Failure recovery drill: inject failures at critical points in a run and verify that it recovers.

Exactly-once loading depends on atomic directory renames. Run the drill on a new cluster or file
system to verify this before loading production data.
"""

from collections.abc import Iterable, Mapping
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.model import CONTROL, DIMENSIONS, FACT, FACT_KEY, TARGETS
from starkeep.operators.groups import union_all
from starkeep.plans.runs import ChangeReader, refresh
from starkeep.plans.warehouse import Warehouse
from starkeep.plans.watermarks import ControlTable
from starkeep.quality.keys import find_orphan_keys
from starkeep.sources.table import Table


class SimulatedFailure(Exception):
    """A failure injected during a recovery drill."""


class _FailingControlTable(ControlTable):
    """A control table that raises `SimulatedFailure` instead of storing one target's watermark."""

    def __init__(self, table: Table, target: str):
        super().__init__(table)
        self._target = target

    def store(self, watermarks: Mapping[str, datetime | None]) -> None:
        if self._target in watermarks:
            raise SimulatedFailure(f"Stopped after writing {self._target}")
        super().store(watermarks)


def reopen_warehouse(warehouse: Warehouse, stop_after: str | None = None) -> Warehouse:
    """Reopen the warehouse as on a restart, optionally set to fail after writing `stop_after`."""
    reopened = Warehouse(warehouse.spark, warehouse.root, warehouse.namespace)
    if stop_after:
        reopened.control = _FailingControlTable(reopened.table(CONTROL), stop_after)
    return reopened


def refresh_with_failures(
    warehouse: Warehouse,
    read_changes: ChangeReader,
    run_time: datetime,
    failure_targets: Iterable[str],
) -> None:
    """Run a refresh, failing and restarting between each given target's write and watermark update.

    Raises if rerunning the completed refresh writes anything, or if a fact has an orphan key.
    """
    for target in failure_targets:
        with suppress(SimulatedFailure):
            refresh(
                reopen_warehouse(warehouse, stop_after=target), read_changes, run_time
            )
    refresh(reopen_warehouse(warehouse), read_changes, run_time)

    loads_before_rerun = _stored_loads(warehouse)
    refresh(reopen_warehouse(warehouse), read_changes, run_time)
    if _stored_loads(warehouse) != loads_before_rerun:
        raise RuntimeError("Repeating a finished run changed the warehouse.")
    if not find_orphan_keys(warehouse.read).isEmpty():
        raise RuntimeError("After the restarts, some facts lead to no dimension row.")


def _stored_loads(warehouse: Warehouse) -> list[list[str]]:
    return [warehouse.table(name).loads() for name in (CONTROL, *TARGETS)]


def table_status(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct surrogate key count and watermark of each target table."""
    surrogate_keys = {
        FACT: FACT_KEY,
        **{dimension.table: dimension.key for dimension in DIMENSIONS},
    }
    counts = union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *(
                [F.count_distinct(surrogate_keys[name]).alias("distinct_keys")]
                if name in surrogate_keys
                else []
            ),
        )
        for name in TARGETS
    )
    return counts.join(warehouse.read(CONTROL), "table_name", "left")
