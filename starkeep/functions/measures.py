"""Numeric expressions and churn measures shared across reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(F.col(column).cast("double")) < math.inf


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two 64-bit integers as decimals to avoid overflow."""
    return left.cast("decimal(19, 0)") * right.cast("decimal(19, 0)")


def has_churned() -> Column:
    """Return true where `churn_value` is 1 and false otherwise, including for null."""
    return F.col("churn_value").eqNullSafe(1)


def has_known_outcome() -> Column:
    """Return true where `churn_value` is 0 (retained) or 1 (churned)."""
    return F.col("churn_value").isin(0, 1)


def count_customers() -> list[Column]:
    """Return the `customers` and `churned` count aggregates. Assumes one row per customer."""
    return [F.count("*").alias("customers"), F.count_if(has_churned()).alias("churned")]


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching the condition. Other rows contribute 0."""
    return F.sum(
        F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(
            0
        )
    )


def churn_rate() -> Column:
    """Return `churned` divided by `customers`, or null if there are no customers."""
    return F.try_divide("churned", "customers").alias("churn_rate")
