"""A merge-on-read table whose upserts write only the changed rows.

The first load holds the base rows. Each later load is a delta of inserts, updates and deletes,
applied to the base at read time. The deltas are compacted once they reach a quarter of the base
size, which keeps write amplification low.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.model import Schema
from starkeep.operators.joins import estimated_bytes, coalesce_if_small
from starkeep.sources.table import Table

_MIN_LOADS_TO_COMPACT = 8


class KeyedTable(Table):
    """A table unique on `keys`, using null-safe equality. `log` exposes the unmerged change log."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.log = Table(
            spark, path, {**schema, "_revision": "int", "_removed": "boolean"}
        )

    def read(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Read the given loads (default: all), merging the later deltas into the first load."""
        loads = self.loads() if loads is None else loads
        if len(loads) <= 1:
            return super().read(loads)
        base = self.log.read(loads[:1])
        changes = coalesce_if_small(self.log.read(loads[1:]))
        return self.spark.sql(
            self.merged_sql("{rows}", "{changes}"), rows=base, changes=changes
        )

    def merged_sql(self, base: str, changes: str) -> str:
        """Build the SQL query that applies the `changes` relation to the `base` relation."""
        columns = ", ".join(f"`{name}`" for name in self.schema)
        join_condition = " AND ".join(
            f"stored.{key} <=> changed.{key}" for key in self.keys
        )
        window_spec = f"PARTITION BY {', '.join(self.keys)} ORDER BY _revision DESC"
        return f"""
            SELECT {columns} FROM {base} stored ANTI JOIN {changes} changed ON {join_condition}
            UNION ALL
            SELECT {columns} FROM (SELECT *, row_number() OVER ({window_spec}) _age FROM {changes})
            WHERE _age = 1 AND NOT _removed"""

    def upsert(
        self, df: DataFrame, mark: str | None = None, keep: Column | bool = True
    ) -> None:
        """Upsert rows with unique keys in one write, deleting keys where `keep` is false or null."""
        revision = len(self.loads())
        is_deleted = ~F.lit(keep).eqNullSafe(True)
        changes = df.withColumns({"_revision": F.lit(revision), "_removed": is_deleted})
        self.log.append(changes if revision else changes.where("NOT _removed"), mark)
        if revision + 1 >= _MIN_LOADS_TO_COMPACT:
            base_load, *delta_loads = self.loads()
            if 4 * estimated_bytes(self.log.read(delta_loads)) >= estimated_bytes(
                self.read([base_load])
            ):
                self.rewrite(self.read())
