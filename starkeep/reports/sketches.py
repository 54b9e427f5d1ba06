"""Approximate reports using mergeable sketches, which shuffle only a few kilobytes per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.measures import is_finite, sums
from starkeep.functions.timestamps import month_start
from starkeep.model import CUSTOMER_ID, MODIFIED_AT
from starkeep.operators.groups import with_totals

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of an estimated quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_PERCENTILES = (25, 50, 75, 95)


def changed_customers(source: DataFrame) -> DataFrame:
    """Count records and estimate distinct customers per day, per month and overall.

    Only daily HyperLogLog sketches are built from the rows; monthly and overall estimates come from
    merging them.
    """
    # Hash the ID first because the sketch ignores empty strings.
    customer_sketch = F.hll_sketch_agg(F.xxhash64(CUSTOMER_ID), _HLL_BITS)
    daily_sketches = (
        source.where(F.isnotnull(CUSTOMER_ID) & F.isnotnull(MODIFIED_AT))
        .groupBy(F.to_date(MODIFIED_AT).alias("day"))
        .agg(F.count("*").alias("records"), customer_sketch.alias("sketch"))
        .withColumn("month", month_start("day"))
    )
    periods = daily_sketches.rollup("month", "day").agg(
        *sums("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )
    grain = (
        F.when(F.isnotnull("day"), "day")
        .when(F.isnotnull("month"), "month")
        .otherwise("all")
    )
    start = F.coalesce("day", "month")
    return periods.select(
        grain.alias("grain"), start.alias("period_start"), "records", "customers"
    )


def charge_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate quartiles and 95th percentile of monthly charges per contract and churn label."""
    probabilities = [percent / 100 for percent in _PERCENTILES]
    quantiles = F.percentile_approx("monthlycharges", probabilities, _QUANTILE_ACCURACY)
    return (
        staged.where(is_finite("monthlycharges"))
        .groupBy("contract", "churn_label")
        .agg(
            F.count("*").alias("records"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(_PERCENTILES)
            ),
        )
    )


def hot_keys(rows: DataFrame, columns: Sequence[str], min_percent: float) -> DataFrame:
    """Find the values of `columns` that appear in at least `min_percent` of the rows.

    A frequent-items sketch yields a small candidate set with no false negatives. Only candidates
    are counted, in the same pass as the total, so the long tail of other values is never shuffled.
    """
    candidates = rows.freqItems(list(columns), support=min_percent / 200).first()
    candidate_keys = (
        F.when(
            F.col(name).isin([value for value in values if value is not None]),
            F.array(F.lit(name), F.col(name).cast("string")),
        )
        for name, values in zip(columns, candidates)
    )
    # Each row emits one entry per column; non-candidates are grouped under a null key.
    counts = (
        rows.select(F.explode(F.array(*candidate_keys)).alias("key"))
        .groupBy("key")
        .count()
    )
    return (
        with_totals(counts, total=F.sum("count") / len(columns))
        .where(
            F.isnotnull("key") & (100 * F.col("count") >= min_percent * F.col("total"))
        )
        .selectExpr(
            "key[0] AS key_column", "key[1] AS key_value", "count AS estimated_rows"
        )
    )
