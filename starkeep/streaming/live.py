"""Tables maintained by streaming aggregations.

Neither aggregation sets an event-time watermark, because late rows must always be counted. The
state store holds one small entry per (day, state) or per customer. Each micro-batch upserts the
full values of only the updated keys, so replaying it after a restart is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkeep.functions.measures import has_churned
from starkeep.model import CUSTOMER_ID, MODIFIED_AT, staged_types
from starkeep.sources.keyed_table import KeyedTable
from starkeep.streaming.streams import start


class DailyChurn:
    """Record count, churn count and mean churn score per day and state."""

    _SCHEMA = {
        "stamp_date": "date",
        "state": "string",
        "records": "bigint",
        "churn_records": "bigint",
        "mean_score": "double",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = KeyedTable(spark, path, self._SCHEMA, ["stamp_date", "state"])

    def follow(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that upserts daily aggregates of the source rows."""
        totals = (
            source.where(F.isnotnull(MODIFIED_AT))
            .groupBy(F.to_date(MODIFIED_AT).alias("stamp_date"), "state")
            .agg(
                F.count("*").alias("records"),
                F.count_if(has_churned()).alias("churn_records"),
                F.avg("churn_score").alias("mean_score"),
            )
        )
        return start(
            totals, self.table.upsert, f"{self.path}/_progress", interval, "update"
        )

    def read(self) -> DataFrame:
        return self.table.read()


class RiskWatchlist:
    """Active customers whose latest churn score is at least `min_score`."""

    _SCHEMA = {
        **staged_types((CUSTOMER_ID, MODIFIED_AT, "churn_score", "cltv")),
        "peak_score": "bigint",
    }

    def __init__(self, spark: SparkSession, path: str, min_score: int = 60):
        self.path = path
        self.table = KeyedTable(spark, path, self._SCHEMA, [CUSTOMER_ID])
        self.min_score = min_score

    def follow(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that inserts, updates and deletes watchlist entries."""
        latest = F.max(F.struct(MODIFIED_AT, "churn_value", "churn_score", "cltv"))
        is_at_risk = (F.col("churn_value") == 0) & (
            F.col("churn_score") >= self.min_score
        )
        customers = (
            source.where(F.isnotnull(CUSTOMER_ID) & F.isnotnull(MODIFIED_AT))
            .groupBy(CUSTOMER_ID)
            .agg(latest.alias("latest"), F.max("churn_score").alias("peak_score"))
            .select("*", "latest.*")
            .select(*self._SCHEMA, is_at_risk.alias("listed"))
        )
        return start(
            customers, self._update, f"{self.path}/_progress", interval, "update"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _update(self, customers: DataFrame, mark: str) -> None:
        self.table.upsert(customers, mark, keep=F.col("listed"))
