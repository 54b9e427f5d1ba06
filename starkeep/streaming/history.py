"""SCD Type 2 customer history in event time, with corrections for late-arriving changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkeep.model import CUSTOMER, CUSTOMER_ID, MODIFIED_AT, staged_types
from starkeep.operators.groups import max_row_per_group
from starkeep.operators.joins import skew_join
from starkeep.operators.sequences import Ordering, apply_per_timeline
from starkeep.plans.staging import to_staging_schema
from starkeep.sources.scratch import checkpoint, temporarily_materialized
from starkeep.sources.table import Table
from starkeep.streaming.streams import start

_NUM_BUCKETS = 128
_KEY_SCHEMA = {CUSTOMER_ID: "string", "valid_from": "timestamp_ntz"}
_ATTRIBUTE_SCHEMA = staged_types(CUSTOMER.attributes)
_OBSERVATION_SCHEMA = {**_KEY_SCHEMA, **_ATTRIBUTE_SCHEMA}
_VERSION_SCHEMA = {
    **_KEY_SCHEMA,
    "valid_to": "timestamp_ntz",
    **_ATTRIBUTE_SCHEMA,
    "iscurrent": "boolean",
}


class CustomerHistory:
    """An SCD Type 2 table and the observation log it is derived from.

    The versions alone are not enough to correct history: a late change splits a version, and the
    next observation, previously a no-op, then starts a new one.

    A batch does not rewrite the history. It appends its inserted, updated and retracted versions
    as the next `revision`, and revisions are compacted once there are `max_revisions` of them. The
    log is compacted at the same time, sorted by customer hash `bucket` and day, so a very late
    change scans old observations only in its own bucket.
    """

    def __init__(self, spark: SparkSession, path: str, max_revisions: int = 50):
        self.path = path
        self.max_revisions = max_revisions
        self.observations = Table(
            spark,
            f"{path}/observations",
            {**_OBSERVATION_SCHEMA, "bucket": "int", "day": "date"},
        )
        self.versions = Table(
            spark,
            f"{path}/versions",
            {**_VERSION_SCHEMA, "revision": "int", "stands": "boolean"},
        )

    def follow(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that merges each micro-batch of source rows into the history."""
        observations = (
            to_staging_schema(source)
            .select(
                CUSTOMER_ID, F.col(MODIFIED_AT).alias("valid_from"), *_ATTRIBUTE_SCHEMA
            )
            .dropna(subset=list(_KEY_SCHEMA))
        )
        return start(observations, self.merge, f"{self.path}/_progress", interval)

    def merge(self, batch_df: DataFrame, mark: str) -> None:
        """Log a batch and update the history, skipping any step already committed with `mark`."""
        if mark not in self.observations.marks():
            bucketed = _deduplicate_observations(batch_df).select(
                "*", *_bucket_and_day("valid_from")
            )
            self.observations.append(
                bucketed.sortWithinPartitions("bucket", "day"), mark
            )
        if mark not in self.versions.marks():
            self._revise(self.observations.read(self.observations.loads()[-1:]), mark)
        if len(self.versions.loads()) >= self.max_revisions:
            self.observations.rewrite(
                self.observations.read().orderBy("bucket", "valid_from")
            )
            self.versions.rewrite(_as_revision(self.read(), 0))

    def read(self) -> DataFrame:
        """Return one row per version, with all revisions applied."""
        loads = self.versions.loads()
        stored = self.versions.read(loads)
        return (_resolve_revisions(stored) if len(loads) > 1 else stored).select(
            *_VERSION_SCHEMA
        )

    def _revise(self, batch_df: DataFrame, mark: str) -> None:
        revision = len(self.versions.loads())
        if revision == 0:
            self.versions.append(
                _as_revision(_build_versions(batch_df), revision), mark
            )
            return
        earliest_changes = batch_df.groupBy(CUSTOMER_ID).agg(
            F.min("valid_from").alias("since")
        )
        with temporarily_materialized(earliest_changes) as changed_customers:
            self.versions.append(self._corrections(changed_customers, revision), mark)

    def _corrections(self, changed_customers: DataFrame, revision: int) -> DataFrame:
        """Recompute each changed customer's history from their earliest new change (`since`)."""
        stored = _resolve_revisions(
            skew_join(self.versions.read(), changed_customers, [CUSTOMER_ID])
        )
        preceding = stored.where(
            "valid_from < since AND (iscurrent OR valid_to >= since)"
        )
        retracted = _as_revision(
            stored.where("valid_from >= since"), revision, stands=False
        )

        recent = self.observations.read().where(_pruning_predicate(changed_customers))
        affected = skew_join(recent, changed_customers, [CUSTOMER_ID]).where(
            "valid_from >= since"
        )
        observations = _deduplicate_observations(affected).select(*_OBSERVATION_SCHEMA)
        revised = _build_versions(
            checkpoint(preceding.select(*_OBSERVATION_SCHEMA).union(observations))
        )
        return retracted.union(_as_revision(revised, revision))


def _bucket_and_day(timestamp_col: str) -> tuple[Column, Column]:
    return F.pmod(F.hash(CUSTOMER_ID), _NUM_BUCKETS).alias("bucket"), F.to_date(
        timestamp_col
    ).alias("day")


def _pruning_predicate(changed_customers: DataFrame) -> str:
    """Build a predicate on the log that lets Parquet statistics skip each bucket's older days."""
    min_days = (
        changed_customers.select(*_bucket_and_day("since"))
        .groupBy("bucket")
        .agg(F.min("day"))
        .collect()
    )
    predicates = (
        f"bucket = {bucket} AND day >= DATE '{day}'" for bucket, day in min_days
    )
    return " OR ".join(["bucket IS NULL", *predicates])


def _deduplicate_observations(observations: DataFrame) -> DataFrame:
    return max_row_per_group(observations, list(_KEY_SCHEMA), CUSTOMER.attributes)


def _build_versions(observations: DataFrame) -> DataFrame:
    return apply_per_timeline(observations, *_KEY_SCHEMA, _versions_from_timeline)


def _versions_from_timeline(observations: DataFrame, timeline: Ordering) -> DataFrame:
    changes = timeline.with_previous(observations, CUSTOMER.attributes).where(
        ~F.struct(*_ATTRIBUTE_SCHEMA).eqNullSafe(F.col("previous"))
    )
    return timeline.with_next(changes, ["valid_from"]).selectExpr(
        *_KEY_SCHEMA,
        "next.valid_from AS valid_to",
        *_ATTRIBUTE_SCHEMA,
        "next IS NULL AS iscurrent",
    )


def _as_revision(versions: DataFrame, revision: int, stands: bool = True) -> DataFrame:
    return versions.selectExpr(
        *_VERSION_SCHEMA, f"{revision} AS revision", f"{stands} AS stands"
    )


def _resolve_revisions(revisions: DataFrame) -> DataFrame:
    """Return each version's latest revision, dropping retracted versions.

    A version that is retracted and reinserted in the same revision is kept.
    """
    return max_row_per_group(
        revisions, list(_KEY_SCHEMA), ["revision", "stands"]
    ).where("stands")
