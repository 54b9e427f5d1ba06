"""Load audits: backlog, pending changes, join fan-out, late-arriving rows and reconciliation."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.measures import sums
from starkeep.functions.parsing import parse_stamp
from starkeep.functions.timestamps import timestamp_ntz_literal
from starkeep.model import (
    CONTROL,
    CUSTOMER,
    CUSTOMER_ID,
    LOCATION,
    SERVICE,
    SOURCE,
    STAGING,
    MODIFIED_AT,
    TARGETS,
)
from starkeep.operators.copies import aggregate_records
from starkeep.operators.groups import union_all, fill_missing_labels
from starkeep.operators.joins import Lookup, join_lookups, skew_join
from starkeep.operators.scd2 import detect_changes
from starkeep.operators.sequences import MAX, batch_ordering
from starkeep.operators.stamps import stamped_after
from starkeep.plans.staging import to_staging_schema
from starkeep.plans.watermarks import INITIAL_WATERMARK, stored_positions, get_watermark
from starkeep.sources.datasets import TableReader
from starkeep.sources.scratch import materialize


def load_backlog(read_table: TableReader) -> DataFrame:
    """Report each target's watermark and pending input, scanning each input table once."""
    stored_watermarks = stored_positions(read_table(CONTROL), TARGETS)
    watermarks = {
        target: ts or INITIAL_WATERMARK for target, ts in stored_watermarks.items()
    }
    downstream_watermarks = {
        target: ts for target, ts in watermarks.items() if target != STAGING
    }
    pending_df = _pending_rows(
        read_table(SOURCE), {STAGING: watermarks[STAGING]}
    ).unionByName(_pending_rows(read_table(STAGING), downstream_watermarks))
    backlog_df = pending_df.groupBy("table_name").agg(
        F.count("*").alias("pending_rows"),
        F.count_distinct(CUSTOMER_ID).alias("pending_customers"),
        F.min(MODIFIED_AT).alias("oldest_pending"),
        F.max(MODIFIED_AT).alias("newest_pending"),
    )
    watermark = F.coalesce(
        *(
            F.when(F.col("table_name") == name, timestamp_ntz_literal(ts))
            for name, ts in watermarks.items()
        )
    )
    report_df = fill_missing_labels(backlog_df, "table_name", TARGETS).fillna(0)
    return report_df.select(
        "table_name", watermark.alias("watermark"), *backlog_df.columns[1:]
    )


def _pending_rows(input_df: DataFrame, watermarks: Mapping[str, datetime]) -> DataFrame:
    """Return each input row once for every target that has not yet loaded it."""
    targets = (
        F.when(F.col(MODIFIED_AT) > timestamp_ntz_literal(ts), name)
        for name, ts in watermarks.items()
    )
    return (
        stamped_after(input_df, min(watermarks.values()))
        .select(
            F.explode(F.array(*targets)).alias("table_name"), CUSTOMER_ID, MODIFIED_AT
        )
        .where(F.isnotnull("table_name"))
    )


def preview_customer_load(read_table: TableReader) -> DataFrame:
    """Dry-run the next customer load and report the change for each newly staged customer."""
    versions_df = read_table(CUSTOMER.table)
    pending_df = stamped_after(
        read_table(STAGING), get_watermark(read_table(CONTROL), CUSTOMER.table)
    )
    changes_df = detect_changes(pending_df, versions_df, CUSTOMER).select(
        CUSTOMER_ID, "change", CUSTOMER.key, "changed_columns"
    )
    version_counts_df = versions_df.groupBy(CUSTOMER_ID).agg(
        F.count("*").alias("stored_versions")
    )
    return changes_df.join(version_counts_df, CUSTOMER_ID, "left").fillna(
        0, ["stored_versions"]
    )


def lookup_fanout(read_table: TableReader) -> DataFrame:
    """Measure the fact row fan-out from joining dimensions on customer ID or zip code alone.

    Match counts are multiplied, so the fanned-out rows are never materialized.
    """
    current_customers_df = (
        read_table(CUSTOMER.table).where("iscurrent").select(CUSTOMER_ID, CUSTOMER.key)
    )
    customer_matches_df = (
        union_all(
            [
                current_customers_df,
                read_table(SERVICE.table).select(CUSTOMER_ID, SERVICE.key),
            ]
        )
        .groupBy(CUSTOMER_ID)
        .agg(
            F.count(CUSTOMER.key).alias("customer_matches"),
            F.count(SERVICE.key).alias("service_matches"),
        )
    )
    zip_matches_df = (
        read_table(LOCATION.table)
        .groupBy("zip_code")
        .agg(F.count("*").alias("location_matches"))
    )

    match_columns = ["customer_matches", "location_matches", "service_matches"]
    staging_df = read_table(STAGING).select(CUSTOMER_ID, "zip_code")
    return (
        join_lookups(
            staging_df,
            [
                Lookup(zip_matches_df, ["zip_code"]),
                Lookup(customer_matches_df, [CUSTOMER_ID]),
            ],
        )
        .fillna(0, match_columns)
        .groupBy(*match_columns)
        .agg(F.count("*").alias("staged_rows"))
        .withColumn("fact_rows", F.expr(" * ".join(["staged_rows", *match_columns])))
    )


def late_rows(landing_df: DataFrame) -> DataFrame:
    """Find late-arriving rows with timestamps at or before the watermark of earlier batches.

    Batch-by-batch loading skips these rows, so they are lost unless an earlier batch already
    contained them (`resent`).
    """
    parsed_df = landing_df.select(
        "batch_id", CUSTOMER_ID, parse_stamp(MODIFIED_AT).alias(MODIFIED_AT)
    )
    batch_ends_df = parsed_df.groupBy("batch_id").agg(F.max(MODIFIED_AT).alias("end"))
    watermarks_df = batch_ordering().with_running(
        batch_ends_df, MAX, inclusive=False, watermark=F.col("end")
    )
    late_df = skew_join(
        parsed_df, materialize(watermarks_df.drop("end")), ["batch_id"]
    ).where(F.col(MODIFIED_AT) <= F.col("watermark"))
    key_columns = [CUSTOMER_ID, MODIFIED_AT]
    multi_batch_keys_df = materialize(
        parsed_df.groupBy(*key_columns)
        .agg(
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .where("first_batch < last_batch")
    )
    joined_df = skew_join(
        late_df, multi_batch_keys_df, key_columns, "left", null_safe=[CUSTOMER_ID]
    )
    return joined_df.selectExpr(
        *late_df.columns, "(first_batch < batch_id) IS TRUE AS resent"
    )


def reconcile(source_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Count source rows, staging rows and distinct matched and unmatched records per day."""
    tagged_source_df = to_staging_schema(source_df).selectExpr(
        "*", "1 AS source_rows", "0 AS staged_rows"
    )
    combined_df = tagged_source_df.unionByName(
        staging_df.selectExpr("*", "0 AS source_rows", "1 AS staged_rows")
    )
    record_counts_df = aggregate_records(
        combined_df, staging_df.columns, *sums("source_rows", "staged_rows")
    )
    in_source = F.col("source_rows") > 0
    in_staging = F.col("staged_rows") > 0
    return record_counts_df.groupBy(F.to_date(MODIFIED_AT).alias("stamp_date")).agg(
        *sums("source_rows", "staged_rows"),
        F.count_if(in_source & in_staging).alias("matched"),
        F.count_if(~in_staging).alias("source_only"),
        F.count_if(~in_source).alias("staging_only"),
    )
