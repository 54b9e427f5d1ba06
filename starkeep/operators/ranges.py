"""Bucket bigint values into ranges with approximately equal row counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantile_boundaries(df: DataFrame, value: Column, num_ranges: int) -> list[int]:
    """Return sorted lower bounds of at most `num_ranges` ranges, or [] if there are no values."""
    probs = [i / num_ranges for i in range(num_ranges)]
    quantiles = df.select(value.alias("value")).approxQuantile(
        "value", probs, 0.1 / num_ranges
    )
    return sorted({min(int(quantile), 2**63 - 1) for quantile in quantiles})


def range_index(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Binary search for the index of the last lower bound <= `value`, or 0 if there is none."""
    steps = [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(bigint_array(lower_bounds), index + step) <= value
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance) if lower_bounds else F.lit(0)


def bigint_array(values: Sequence[int]) -> Column:
    """Build a bigint array literal in a single call, regardless of its length."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
