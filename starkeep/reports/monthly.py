"""Monthly reports on the customer base.

A customer's status in a month is their latest record as of month end. To avoid one row per customer
and month, these reports build one row per span of months covered by a record, aggregate the spans,
and explode only the aggregates by month. Only months that have staged records are included.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starkeep.functions.measures import has_churned, is_finite, sum_if, sums
from starkeep.functions.timestamps import month_start
from starkeep.model import CUSTOMER_ID, MODIFIED_AT
from starkeep.operators.groups import max_row_per_group
from starkeep.operators.records import record_order
from starkeep.sources.scratch import checkpoint, materialize


def _customer_span_window() -> WindowSpec:
    """Return a window over each customer's spans, which holds at most one row per month."""
    return Window.partitionBy(CUSTOMER_ID).orderBy("since")


def _status_spans(staged: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return each customer's latest record per month with its validity range [`since`, `until`).

    `until` is null for open-ended spans. Records with a null customer ID are kept so that their
    months appear in the reports, but their spans are never `active`.
    """
    with_month = staged.withColumn("since", month_start(MODIFIED_AT))
    order_by = record_order([*columns, "churn_value"])
    return max_row_per_group(with_month, [CUSTOMER_ID, "since"], order_by).select(
        CUSTOMER_ID,
        *columns,
        (F.isnotnull(CUSTOMER_ID) & ~has_churned()).alias("active"),
        "since",
        F.lead("since").over(_customer_span_window()).alias("until"),
    )


def _with_months(spans: DataFrame, staged: DataFrame) -> DataFrame:
    """Add a `months` array column listing the months each span covers."""
    calendar = staged.agg(F.collect_set(month_start(MODIFIED_AT))).scalar()
    months_sql = (
        "filter(calendar, month -> since <= month AND (until IS NULL OR month < until))"
    )
    return spans.withColumn("calendar", calendar).withColumn(
        "months", F.expr(months_sql)
    )


def _explode_months(spans: DataFrame, staged: DataFrame) -> DataFrame:
    return _with_months(spans, staged).withColumn("month_start", F.explode("months"))


def _first_month_aggregates(*columns: str) -> list[Column]:
    """Return sums of `columns` that include each span only in its first month."""
    return [
        sum_if(F.col("month_start") == F.col("since"), name).alias(name)
        for name in columns
    ]


def churn_rate_by_month(staged: DataFrame) -> DataFrame:
    """Compute monthly churn rate and opening, joined, returned, churned and closing counts."""
    spans = _status_spans(staged).withColumn(
        "was_active", F.lag("active").over(_customer_span_window())
    )
    span_counts = spans.groupBy("since", "until").agg(
        F.expr("count_if(active AND was_active IS NULL) AS joined"),
        F.expr("count_if(active AND NOT was_active) AS returned"),
        F.expr("count_if(was_active AND NOT active) AS churned"),
        F.expr("count_if(active) AS closing"),
    )
    return (
        _explode_months(span_counts, staged)
        .groupBy("month_start")
        .agg(
            *_first_month_aggregates("joined", "returned", "churned"), *sums("closing")
        )
        .withColumn("opening", F.expr("closing - joined - returned + churned"))
        .select("month_start", "opening", "joined", "returned", "churned", "closing")
        .withColumn("churn_rate", F.try_divide("churned", "opening"))
    )


def revenue_movements(staged: DataFrame) -> DataFrame:
    """Compute monthly recurring revenue and its gained, lost, expansion and contraction amounts."""
    charges = F.when(is_finite("monthlycharges"), F.col("monthlycharges")).otherwise(
        0.0
    )
    spans = (
        _status_spans(staged, ["monthlycharges"])
        .withColumn("revenue", F.when(F.col("active"), charges))
        .withColumn("earlier", F.lag("revenue").over(_customer_span_window()))
    )
    revenue = F.col("revenue")
    prev_revenue = F.col("earlier")
    span_totals = spans.groupBy("since", "until").agg(
        sum_if(revenue.isNotNull() & prev_revenue.isNull(), revenue).alias("gained"),
        sum_if(revenue.isNull() & prev_revenue.isNotNull(), prev_revenue).alias("lost"),
        sum_if(revenue > prev_revenue, revenue - prev_revenue).alias("expansion"),
        sum_if(revenue < prev_revenue, prev_revenue - revenue).alias("contraction"),
        sum_if(revenue.isNotNull(), revenue).alias("closing_revenue"),
    )
    movement_aggs = _first_month_aggregates(
        "gained", "lost", "expansion", "contraction"
    )
    by_month = _explode_months(span_totals, staged).groupBy("month_start")
    return by_month.agg(*movement_aggs, *sums("closing_revenue"))


def cohort_retention(staged: DataFrame) -> DataFrame:
    """Compute monthly retention, with cohorts defined by the month a customer was first seen."""
    span_counts = (
        _status_spans(staged.where(F.isnotnull(CUSTOMER_ID)))
        .withColumn("cohort", F.first("since").over(_customer_span_window()))
        .groupBy("cohort", "since", "until")
        .agg(
            F.count("*").alias("cohort_size"),
            F.count_if("active").alias("active_customers"),
        )
    )
    return (
        _explode_months(span_counts, staged)
        .groupBy("cohort", "month_start")
        .agg(*sums("cohort_size", "active_customers"))
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def _status_transitions(staged: DataFrame) -> DataFrame:
    """Count monthly transitions from `status` to `target`, and the customers ending in each status.

    Every status has a self-transition row, even if its `moves` count is zero.
    """
    status_label = F.expr(
        "IF(active, concat('active:', coalesce(contract, '')), 'churned')"
    )
    span_counts = (
        _status_spans(staged.where(F.isnotnull(CUSTOMER_ID)), ["contract"])
        .withColumn("status", status_label)
        .withColumn("next_status", F.lead("status").over(_customer_span_window()))
        .groupBy("status", "next_status", "since", "until")
        .agg(F.count("*").alias("spans"))
    )
    transitions_sql = """
        stack(2,
            status, spans * (size(months) - 1), IF(until IS NULL, spans, 0L),
            next_status, spans, 0L
        ) AS (target, moves, customers)"""
    return (
        _with_months(span_counts, staged)
        .selectExpr("status", transitions_sql)
        .where(F.isnotnull("target"))
        .groupBy("status", "target")
        .agg(*sums("moves", "customers"))
    )


def contract_forecast(staged: DataFrame, months: int) -> DataFrame:
    """Forecast customers per status (contract or churned) from observed monthly transitions."""
    transitions = checkpoint(_status_transitions(staged))
    totals = transitions.groupBy("status").agg(
        F.sum("moves").alias("all_moves"), *sums("customers")
    )
    transition_probs = materialize(
        transitions.join(totals, "status").selectExpr(
            "status", "target", "coalesce(try_divide(moves, all_moves), 1) AS chance"
        )
    )
    # Accumulate each status's time series in an array, so the plan is one chain of small joins.
    forecast = totals.select(
        "status", F.array(F.col("customers").cast("double")).alias("course")
    )
    status_series = F.first(
        F.when(F.col("status") == F.col("target"), F.col("course")), True
    )
    next_count = F.sum(F.element_at("course", -1) * F.col("chance"))
    for _ in range(months):
        by_target = forecast.join(transition_probs, "status").groupBy("target")
        forecast = by_target.agg(F.array_append(status_series, next_count)).toDF(
            "status", "course"
        )
    steps = F.posexplode("course").alias("months_ahead", "expected_customers")
    return forecast.select("status", steps).select(
        "months_ahead", "status", "expected_customers"
    )
