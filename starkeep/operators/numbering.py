"""Consecutive row numbers for surrogate keys and ranks, without moving all rows to one partition.

Rows are checkpointed and counted per partition. A row's number is its index within its partition
plus the row counts of all preceding partitions. The checkpoint makes this deterministic: a task
retried after executor loss sees the same rows in the same order.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.operators.joins import row_salt
from starkeep.operators.sequences import SUM, Ordering
from starkeep.sources.scratch import checkpoint, materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def add_checkpoint_row_numbers(
    df: DataFrame, output_col: str, first: int = 1
) -> NumberedRows:
    """Add row numbers starting at `first` to a checkpoint, or to a filter or projection of one."""
    row_counts = dict(
        df.select(F.spark_partition_id().alias("id")).groupBy("id").count().collect()
    )
    offsets, total = [], 0
    for partition_id in range(max(row_counts, default=0) + 1):
        offsets.append(f"{first + total - (partition_id << _ROW_BITS)}L")
        total += row_counts.get(partition_id, 0)
    offset = F.get(F.expr(f"array({', '.join(offsets)})"), F.spark_partition_id())
    return NumberedRows(
        df.withColumn(output_col, offset + F.monotonically_increasing_id()), total
    )


def add_row_numbers(df: DataFrame, output_col: str, first: int = 1) -> NumberedRows:
    """Add row numbers starting at `first` in no particular order, without a shuffle."""
    return add_checkpoint_row_numbers(checkpoint(df), output_col, first)


def add_parquet_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Number one Parquet directory's rows from 1 by file name and row index, without copying them."""
    indexed_df = df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place"
    )
    counts_df = indexed_df.groupBy("_file").agg(F.count("*").alias("_size"))
    file_order = Ordering([], ["_file"], F.substring("_file", 1, len("part-00")))
    offsets_df = materialize(
        file_order.with_running(counts_df, SUM, _end=F.col("_size"))
    )
    row_number = F.col("_end") - F.col("_size") + F.col("_place") + 1
    return indexed_df.join(offsets_df, "_file").select(
        *df.columns, row_number.alias(output_col)
    )


def rank_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> NumberedRows:
    """Number rows from 0 in the given order, salting ties to spread them across partitions."""
    sorted_df = df.withColumn("_tie", row_salt(df)).orderBy(*order, "_tie").drop("_tie")
    return add_row_numbers(sorted_df, output_col, first=0)
