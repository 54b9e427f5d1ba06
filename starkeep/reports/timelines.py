"""Reports over each customer's time-ordered records.

The data can be heavily skewed toward one customer, so per-customer window operations run through
`apply_per_timeline`, which splits a hot key across tasks.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.measures import has_churned, has_known_outcome
from starkeep.model import ACCOUNT_ATTRIBUTES, CUSTOMER_ID, MODIFIED_AT
from starkeep.operators.records import deduplicate_by_timestamp
from starkeep.operators.sequences import MIN, SUM, Ordering, apply_per_timeline

_PLAN_ATTRIBUTES = ("contract", "internetservice", "paymentmethod")


def _apply_per_customer(
    staged: DataFrame, func: Callable[[DataFrame, Ordering], DataFrame]
) -> DataFrame:
    return apply_per_timeline(
        staged.where(F.isnotnull(CUSTOMER_ID)), CUSTOMER_ID, MODIFIED_AT, func
    )


def _differs_from_previous(attributes: Sequence[str]) -> Column:
    """Return whether `attributes` differ from the previous record, or null if there is none."""
    return F.struct(*attributes) != F.col("previous")


def _attribute_changes(
    records: DataFrame, attributes: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Return one row for each attribute that changed since the `previous` record."""
    stack_args = ", ".join(f"'{name}', previous.{name}, {name}" for name in attributes)
    unpivot_sql = (
        f"stack({len(attributes)}, {stack_args}) AS (attribute, old_value, new_value)"
    )
    changed = records.where(_differs_from_previous(attributes))
    return changed.selectExpr(*keep_cols, unpivot_sql).where(
        "old_value IS DISTINCT FROM new_value"
    )


def change_log(staged: DataFrame) -> DataFrame:
    """Return each account attribute change with its customer, timestamp, and old and new values."""
    return _apply_per_customer(staged, _build_change_log)


def _build_change_log(staged: DataFrame, timeline: Ordering) -> DataFrame:
    records = deduplicate_by_timestamp(staged, ACCOUNT_ATTRIBUTES)
    with_previous = timeline.with_previous(records, ACCOUNT_ATTRIBUTES)
    return _attribute_changes(
        with_previous, ACCOUNT_ATTRIBUTES, CUSTOMER_ID, MODIFIED_AT
    )


def churn_after_plan_change(staged: DataFrame, within: timedelta) -> DataFrame:
    """Count contract, internet plan and payment method changes, and how often churn follows."""
    return (
        _apply_per_customer(staged, partial(_plan_changes, within=within))
        .groupBy("attribute", "old_value", "new_value")
        .agg(
            F.count("*").alias("moves"),
            F.count_if("followed").alias("followed_by_churn"),
        )
        .withColumn("churn_rate", F.col("followed_by_churn") / F.col("moves"))
    )


def _plan_changes(
    staged: DataFrame, timeline: Ordering, within: timedelta
) -> DataFrame:
    records = deduplicate_by_timestamp(staged, [*_PLAN_ATTRIBUTES, "churn_value"])
    events = timeline.with_previous(records, _PLAN_ATTRIBUTES).where(
        has_churned() | _differs_from_previous(_PLAN_ATTRIBUTES)
    )
    churned_at = F.when(has_churned(), F.col(MODIFIED_AT))
    plan_changes = (
        timeline.reversed()
        .with_running(events, MIN, next_churn=churned_at)
        .where("churn_value = 0")
        .withColumn(
            "followed", F.col("next_churn") - F.col(MODIFIED_AT) <= F.lit(within)
        )
    )
    return _attribute_changes(plan_changes, _PLAN_ATTRIBUTES, "followed")


def win_back_episodes(staged: DataFrame) -> DataFrame:
    """Return each customer's churn episodes, with the win-back time and contract, if any."""
    return _apply_per_customer(staged, _churn_episodes)


def _churn_episodes(staged: DataFrame, timeline: Ordering) -> DataFrame:
    is_churned = has_churned()
    was_churned = F.col("previous.churn_value").eqNullSafe(1)
    is_start = is_churned & ~was_churned

    records = deduplicate_by_timestamp(
        staged, ["contract", "churn_value", "churn_reason"]
    )
    with_previous = timeline.with_previous(
        records.where(has_known_outcome()), ["churn_value"]
    )
    # An episode consists of consecutive churned records plus the win-back record, if any.
    episode_records = timeline.with_running(
        with_previous.where(is_churned | was_churned),
        SUM,
        episode_no=is_start.cast("bigint"),
    )

    def max_if(condition: Column, column: str) -> Column:
        return F.max(F.when(condition, F.col(column)))

    return episode_records.groupBy(CUSTOMER_ID, "episode_no").agg(
        max_if(is_start, MODIFIED_AT).alias("churned_at"),
        max_if(is_start, "churn_reason").alias("churn_reason"),
        F.count_if(is_churned).alias("records"),
        max_if(~is_churned, MODIFIED_AT).alias("returned_at"),
        max_if(~is_churned, "contract").alias("return_contract"),
    )
