"""Compact the landing zone's history into an archive and compute per-batch counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.measures import sum_if, sums
from starkeep.model import CUSTOMER_ID, RECORD
from starkeep.operators.copies import aggregate_records
from starkeep.operators.sequences import SUM, batch_ordering
from starkeep.sources.table import Table


def compact_landing(landing_df: DataFrame, path: str) -> DataFrame:
    """Archive deduplicated raw records with their occurrence count and first and last batch ids.

    The archive is partitioned by first batch. It replaces the one at `path` only after the sum of
    `copies` is verified against the input row count.
    """
    records = aggregate_records(
        landing_df,
        landing_df.drop("batch_id").columns,
        F.count("*").alias("copies"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )
    # Range partitioning writes few files per batch and still splits a large batch across tasks.
    partitioned_df = records.withColumn(
        "batch", F.col("first_batch_id")
    ).repartitionByRange("batch", F.xxhash64(*records.columns))
    archive = Table(
        landing_df.sparkSession,
        path,
        dict(partitioned_df.dtypes),
        "batch",
        compression="zstd",
    )
    with archive.draft(partitioned_df) as draft:
        archived_count = draft.read().agg(F.sum("copies")).first()[0] or 0
        expected_count = landing_df.count()
        if archived_count != expected_count:
            raise RuntimeError(
                f"The archive stands for {archived_count} of {expected_count} landed rows."
            )
        return draft.replace().drop("batch")


def batch_counts(landing_df: DataFrame) -> DataFrame:
    """Count the rows, distinct records and customers per batch, with a running total of rows."""
    columns = ["batch_id", *(field.source_name for field in RECORD)]
    records = aggregate_records(landing_df, columns, F.count("*").alias("row_count"))
    customers = records.groupBy("batch_id", CUSTOMER_ID).agg(
        *sums("row_count"), F.count("*").alias("distinct_rows")
    )
    batches = customers.groupBy("batch_id").agg(
        *sums("row_count", "distinct_rows"),
        F.count(CUSTOMER_ID).alias("customers"),
        sum_if(F.isnull(CUSTOMER_ID), "row_count").alias("rows_without_customer"),
    )
    return batch_ordering().with_running(batches, SUM, running_rows=F.col("row_count"))
