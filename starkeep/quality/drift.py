"""Measure distribution drift between pending source rows and the staging baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.measures import is_finite
from starkeep.functions.timestamps import month_start
from starkeep.model import CUSTOMER_ID, STAGING_SCHEMA, MODIFIED_AT
from starkeep.operators.sequences import SUM, Ordering
from starkeep.session import run_concurrently
from starkeep.sources.scratch import temporarily_materialized

_DRIFT_COLUMNS = [
    name
    for name in STAGING_SCHEMA
    if name not in (CUSTOMER_ID, "churn_reason", MODIFIED_AT)
]
_NUMERIC_COLUMNS = [
    name
    for name in _DRIFT_COLUMNS
    if STAGING_SCHEMA[name] != "string" and name != "zip_code"
]
_PSEUDOCOUNT = 0.5
_CHUNKS_PER_E_FOLD = 1 << 14


def value_drift(staging_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Compute the population stability index (`psi`) of pending records per column and month.

    Strings and zip codes get one bucket per value; other numbers are bucketed by staging decile.
    Nulls and non-finite numbers share an extra bucket. Every bucket present in either dataset gets
    a pseudocount of 0.5 in both to avoid zero counts.
    """
    boundaries, months = run_concurrently(
        staging_df.sparkSession,
        lambda: deciles(staging_df, _NUMERIC_COLUMNS),
        lambda: pending_df.agg(F.collect_set(month_start(MODIFIED_AT))).first()[0],
    )
    pending_with_month_df = pending_df.withColumn("month", month_start(MODIFIED_AT))
    combined_df = pending_with_month_df.unionByName(
        staging_df, allowMissingColumns=True
    )
    buckets = F.array(*(_bucket(name, boundaries) for name in _DRIFT_COLUMNS))
    bucket_counts_df = (
        combined_df.select("month", F.posexplode(buckets).alias("slot", "bucket"))
        .groupBy("slot", "bucket", "month")
        .agg(F.count("*").alias("size"))
        .groupBy("slot", "bucket")
        .agg(
            F.expr("sum(IF(month IS NULL, size, 0)) AS old"),
            F.expr("collect_list(IF(month IS NULL, NULL, (month, size))) AS by_month"),
        )
        .withColumn("month_start", F.explode(F.lit(months).cast("array<date>")))
        .withColumn(
            "new", F.expr("coalesce(map_from_entries(by_month)[month_start], 0)")
        )
        .where("new + old > 0")
    )
    # Both distributions sum to 1, so their totals cancel out of the log term and one pass suffices.
    pending_count = F.col("new") + _PSEUDOCOUNT
    baseline_count = F.col("old") + _PSEUDOCOUNT
    log_ratio = F.log(pending_count / baseline_count)
    column_name = F.get(F.lit(_DRIFT_COLUMNS), "slot").alias("column_name")
    return bucket_counts_df.groupBy("month_start", column_name).agg(
        F.sum("new").alias("new_rows"),
        F.count("*").alias("buckets"),
        (
            F.sum(pending_count * log_ratio) / F.sum(pending_count)
            - F.sum(baseline_count * log_ratio) / F.sum(baseline_count)
        ).alias("psi"),
    )


def deciles(df: DataFrame, columns: Sequence[str]) -> dict[str, list[int | float]]:
    """Return the nine exact deciles of each staging column's finite values, or [] if none exist."""

    def to_sortable_struct(name: str) -> Column:
        """Wrap doubles and integers in a common type. `whole` preserves full bigint precision."""
        integer_value = (
            F.col(name)
            if STAGING_SCHEMA[name] == "bigint"
            else F.lit(None).cast("bigint")
        )
        double_value = F.col(name).cast("double").alias("number")
        return F.struct(
            F.lit(name).alias("name"), double_value, integer_value.alias("whole")
        )

    values_df = df.select(F.inline(F.array(*map(to_sortable_struct, columns)))).where(
        is_finite("number")
    )
    chunk_id = F.floor(
        F.signum("number") * F.log1p(F.abs("number")) * _CHUNKS_PER_E_FOLD
    )
    with temporarily_materialized(
        values_df.groupBy(*values_df.columns).count()
    ) as value_counts_df:
        totals_df = value_counts_df.groupBy("name").agg(F.sum("count").alias("total"))
        totals_by_column = totals_df.agg(
            F.map_from_entries(F.collect_list(F.struct("name", "total")))
        ).scalar()
        decile_rows = (
            Ordering(["name"], ["number", "whole"], chunk_id)
            .with_running(value_counts_df, SUM, up_to=F.col("count"))
            .withColumn("total", totals_by_column[F.col("name")])
            .withColumn("decile", F.explode(F.sequence(F.lit(1), F.lit(9))))
            .where(
                "10 * (up_to - count) < decile * total AND decile * total <= 10 * up_to"
            )
            .collect()
        )
    boundaries = {name: [] for name in columns}
    for row in sorted(decile_rows, key=lambda row: row.decile):
        boundaries[row.name].append(row.number if row.whole is None else row.whole)
    return boundaries


def _bucket(name: str, boundaries: dict[str, list[int | float]]) -> Column:
    if name not in boundaries:
        return F.col(name).cast("string")
    bucket_index = sum(
        ((F.col(name) > boundary).cast("int") for boundary in boundaries[name]),
        F.lit(0),
    )
    return F.when(is_finite(name), bucket_index.cast("string"))
