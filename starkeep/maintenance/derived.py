"""Derived tables that are built once from staging and then updated incrementally from the source.

Each table stores its watermark as the load marker of its latest write. Data and watermark are
therefore committed together, which makes merges idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.functions.measures import has_churned, sums
from starkeep.model import CUSTOMER_ID, STAGING_SCHEMA, MODIFIED_AT
from starkeep.operators.joins import prefilter_by_keys
from starkeep.operators.records import latest_records
from starkeep.operators.stamps import greatest_stamp, stamped_after
from starkeep.plans.staging import to_staging_schema
from starkeep.plans.watermarks import (
    INITIAL_WATERMARK,
    max_marker_timestamp,
    format_load_marker,
)
from starkeep.sources.keyed_table import KeyedTable
from starkeep.sources.table import Table


def _read_new_changes(table: Table, source: DataFrame) -> tuple[DataFrame, str | None]:
    """Return source records after the table's watermark and their load marker (None if empty)."""
    changes = to_staging_schema(
        stamped_after(source, max_marker_timestamp(table) or INITIAL_WATERMARK)
    )
    return changes, format_load_marker(greatest_stamp(changes))


class CustomerSnapshot:
    """The latest full record per customer. `outcome` holds the result of the last merge.

    A merge reads only ids and timestamps from the table, and writes only the changed records.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = {**STAGING_SCHEMA, "outcome": "string", "merge_mark": "string"}
        self.table = KeyedTable(spark, path, schema, [CUSTOMER_ID])

    def build(self, staged: DataFrame, watermark: datetime) -> None:
        """Build the snapshot from staging, which holds the source's changes up to `watermark`."""
        defaults = {"outcome": F.lit("kept"), "merge_mark": F.lit(None)}
        self.table.replace(
            latest_records(staged).withColumns(defaults), format_load_marker(watermark)
        )

    def merge(self, source: DataFrame) -> None:
        """Upsert source changes, updating existing customers only from strictly newer records."""
        changes, marker = _read_new_changes(self.table, source)
        if marker is None:
            return
        existing = self.table.read().select(
            CUSTOMER_ID, F.struct(MODIFIED_AT).alias("stored")
        )
        existing = prefilter_by_keys(existing, changes.select(CUSTOMER_ID))
        is_newer = F.col(MODIFIED_AT) > F.col("stored")[MODIFIED_AT]
        outcome = F.when(F.isnull("stored"), "inserted").when(is_newer, "updated")
        joined = latest_records(changes).join(existing, CUSTOMER_ID, "left")
        classified = joined.withColumns(
            {"outcome": outcome, "merge_mark": F.lit(marker)}
        )
        self.table.upsert(classified.where(F.isnotnull("outcome")), marker)

    def read(self) -> DataFrame:
        in_last_merge = F.col("merge_mark") == F.lit(
            format_load_marker(max_marker_timestamp(self.table))
        )
        outcome = F.when(in_last_merge, F.col("outcome")).otherwise("kept")
        return self.table.read().select(*STAGING_SCHEMA, outcome.alias("outcome"))


class ChurnSummary:
    """Record count, churn count and mean churn score per state and contract.

    The mean is stored as a sum and a count, so it can be updated without rereading old rows.
    """

    _GROUPS = ("state", "contract")
    _SCHEMA = {
        "state": "string",
        "contract": "string",
        "records": "bigint",
        "churn_records": "bigint",
        "scored_records": "bigint",
        "score_sum": "decimal(38, 0)",
        "last_modified": "timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, self._SCHEMA)

    def build(self, staged: DataFrame, watermark: datetime) -> None:
        """Build the summary from staging, which holds the source's changes up to `watermark`."""
        self.table.replace(self._summarise(staged), format_load_marker(watermark))

    def merge(self, source: DataFrame) -> None:
        """Aggregate the source rows after the watermark and merge them into the summary."""
        changes, marker = _read_new_changes(self.table, source)
        if marker is None:
            return
        combined = self.table.read().unionByName(self._summarise(changes))
        merged = combined.groupBy(*self._GROUPS).agg(
            *sums("records", "churn_records", "scored_records", "score_sum"),
            F.max("last_modified").alias("last_modified"),
        )
        self.table.replace(merged, marker)

    def read(self) -> DataFrame:
        mean_score = F.try_divide(F.col("score_sum").cast("double"), "scored_records")
        return self.table.read().select(
            *self._GROUPS,
            "records",
            "churn_records",
            mean_score.alias("mean_score"),
            "last_modified",
        )

    def _summarise(self, records: DataFrame) -> DataFrame:
        return records.groupBy(*self._GROUPS).agg(
            F.count("*").alias("records"),
            F.count_if(has_churned()).alias("churn_records"),
            F.count("churn_score").alias("scored_records"),
            F.sum(F.col("churn_score").cast("decimal(38, 0)")).alias("score_sum"),
            F.max(MODIFIED_AT).alias("last_modified"),
        )
