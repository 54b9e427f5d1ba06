"""Per-group selection and set operations that reduce each group map-side before the shuffle."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.sources.scratch import checkpoint


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies a limit on `row_number` in every map task (a partial WindowGroupLimit), so
    each task shuffles at most `limit` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= limit
    )


def max_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the top row of each group, ordered by `order_cols` descending with nulls last."""
    return top_n_per_group(
        rows, keys, [F.desc(col) for col in order_cols], 1, "_rank"
    ).drop("_rank")


def max_value(rows: DataFrame, column: str) -> Any:
    """Return the maximum of a column, or None. Unlike an aggregation, this needs no shuffle."""
    top_row = rows.select(column).orderBy(F.desc(column)).first()
    return top_row and top_row[0]


def aggregate_copies(
    rows: DataFrame, columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return one row per distinct combination of `columns`, with `agg_exprs` over its duplicates.

    The columns are packed into one struct key. For full records, Spark aggregates on that about a
    third faster than on dozens of separate keys.
    """
    grouped = rows.groupBy(F.struct(*columns).alias("_record"))
    return grouped.agg(*agg_exprs).select("_record.*", "*").drop("_record")


def except_distinct(
    rows: DataFrame,
    existing_df: DataFrame,
    agg_func: Callable[..., DataFrame] = aggregate_copies,
) -> DataFrame:
    """Return the distinct rows that are not in `existing_df`, using null-safe comparison.

    A single aggregation replaces a DISTINCT and an anti join. Each side is deduplicated map-side
    and shuffled once. For full records, pass `aggregate_records` as `agg_func`.
    """
    combined_df = rows.selectExpr("*", "false AS _stored").unionByName(
        existing_df.select(*rows.columns, F.lit(True).alias("_stored"))
    )
    flagged_df = agg_func(combined_df, rows.columns, F.max("_stored").alias("_found"))
    return flagged_df.where("NOT _found").drop("_found")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fill_missing_labels(
    report: DataFrame, label_col: str, labels: Iterable[str]
) -> DataFrame:
    """Add a row of nulls for each label missing from a report that has one row per label."""
    single_row_df = report.sparkSession.range(1, numPartitions=1)
    labels_df = single_row_df.select(F.explode(F.lit(list(labels))).alias(label_col))
    return labels_df.join(report, label_col, "left")


def with_totals(report: DataFrame, **totals: Column) -> DataFrame:
    """Add aggregates over the whole report to each of its rows, computing the report only once."""
    report = checkpoint(report)
    totals_df = report.agg(
        F.struct(*(total.alias(name) for name, total in totals.items()))
    )
    return report.withColumn("_totals", totals_df.scalar()).select(
        *report.columns, "_totals.*"
    )
