"""Point-in-time queries on the customer dimension.

Validity depends only on the effective and end dates. If corrupt versions overlap, the one with the
highest surrogate key is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.timestamps import month_start
from starkeep.model import CUSTOMER, CUSTOMER_ID, MODIFIED_AT
from starkeep.operators.groups import max_row_per_group
from starkeep.operators.joins import skew_join
from starkeep.operators.scd2 import filter_valid_business_keys
from starkeep.sources.scratch import materialize

_HOUSEHOLD = ("seniorcitizen", "partner", "dependents")


def version_as_of(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """Left join each staged record's ID and timestamp to the customer version valid on that date.

    Versions are split into one segment per month in which the customer has records, then joined on
    customer and month. A month has at most 496 distinct date ranges and one version is kept per
    range, which avoids a join explosion for customers with many versions and records.
    """
    records = staged.select(
        CUSTOMER_ID, MODIFIED_AT, month_start(MODIFIED_AT).alias("month")
    )
    customer_months = records.groupBy(CUSTOMER_ID).agg(
        F.collect_set("month").alias("months")
    )
    overlap_sql = (
        "filter(months, first -> effectivedate <= last_day(first) AND first < enddate)"
    )
    segments = (
        skew_join(
            versions.where("effectivedate < enddate"), customer_months, [CUSTOMER_ID]
        )
        .withColumn("month", F.explode(F.expr(overlap_sql)))
        .withColumn("first_day", F.greatest("effectivedate", "month"))
        .withColumn("end_day", F.least("enddate", F.add_months("month", 1)))
    )
    join_keys = [CUSTOMER_ID, "month"]
    segment_struct = F.struct(
        CUSTOMER.key, *CUSTOMER.attributes, "first_day", "end_day"
    )
    segments_by_month = (
        max_row_per_group(
            segments, [*join_keys, "first_day", "end_day"], [CUSTOMER.key]
        )
        .groupBy(*join_keys)
        .agg(F.sort_array(F.collect_list(segment_struct), asc=False).alias("pieces"))
    )
    as_of = F.to_date(MODIFIED_AT)
    valid_segments = F.filter(
        "pieces", lambda x: (x.first_day <= as_of) & (as_of < x.end_day)
    )
    return (
        skew_join(records, materialize(segments_by_month), join_keys, "left")
        .select(CUSTOMER_ID, MODIFIED_AT, F.inline_outer(F.slice(valid_segments, 1, 1)))
        .drop("first_day", "end_day")
    )


def month_end_headcount(versions: DataFrame) -> DataFrame:
    """Count customers per household profile at the end of each month in which a version starts.

    Versions are deduplicated by customer, start month and end month, since only one per group can
    apply. The remaining rows, bounded by the number of month pairs, are repartitioned by customer
    before the explode to avoid shuffling one row per month end.
    """
    month_cols = {
        "first_month": month_start("effectivedate"),
        "end_month": month_start("enddate"),
    }
    with_months = filter_valid_business_keys(versions, CUSTOMER).withColumns(month_cols)
    deduplicated = max_row_per_group(
        with_months, [CUSTOMER_ID, *month_cols], [CUSTOMER.key]
    )

    month_ends = versions.agg(F.collect_set(F.last_day("effectivedate"))).scalar()
    covered_dates = F.expr(
        "filter(month_ends, day -> effectivedate <= day AND day < enddate)"
    )
    valid_versions = (
        deduplicated.repartition(CUSTOMER_ID)
        .withColumn("month_ends", month_ends)
        .select(
            CUSTOMER_ID,
            CUSTOMER.key,
            *_HOUSEHOLD,
            F.explode(covered_dates).alias("month_end")
        )
    )
    snapshots = max_row_per_group(
        valid_versions, [CUSTOMER_ID, "month_end"], [CUSTOMER.key]
    )
    return snapshots.groupBy("month_end", *_HOUSEHOLD).agg(
        F.count("*").alias("customers")
    )
