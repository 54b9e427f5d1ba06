"""Deduplicate wide records that are nearly all unique.

Map-side aggregation does not shrink such data, yet makes each task hold its entire input in memory.
Rows are therefore repartitioned first and aggregated afterwards. Only rows with frequent keys,
which would overload a single task, are aggregated before the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.text import sql_name
from starkeep.operators.groups import aggregate_copies
from starkeep.operators.joins import has_frequent_key

_RECORDS_PER_TASK = 250_000
_SEPARATOR = "\x1f"
_NULL_SENTINEL = "\x1e"


def repartition_by_row_count(rows: DataFrame, key: str, total: int) -> DataFrame:
    """Repartition up to `total` rows by `key`, scaling the partition count with the row count.

    Spark sizes tasks by compressed bytes, which is a poor estimate of memory use for similar rows.
    """
    if total <= _RECORDS_PER_TASK:
        return rows.repartition(key)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(total / _RECORDS_PER_TASK), parallelism), key)


def aggregate_records(
    rows: DataFrame, columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate like `aggregate_copies`, scaling the partition count with the row count.

    The input is scanned several times, so it should be materialized or cheap to compute. String
    columns are packed for the shuffle because, above 200 partitions, map tasks buffer all output.
    """
    total = rows.count()
    if total <= _RECORDS_PER_TASK:
        return aggregate_copies(rows, columns, *agg_exprs)
    is_frequent = has_frequent_key(rows, columns)
    frequent_df = aggregate_copies(rows.where(is_frequent), columns, *agg_exprs)
    string_cols = [
        name for name, dtype in rows.dtypes if dtype == "string" and name in columns
    ]
    record = F.struct(
        *(name for name in columns if name not in string_cols),
        *_pack_strings(string_cols),
    )
    hashed_df = rows.where(~is_frequent).withColumn("_hash", F.xxhash64(*columns))
    packed_df = hashed_df.withColumn("_record", record)
    grouped_df = (
        repartition_by_row_count(packed_df, "_hash", total)
        .groupBy("_hash", "_record")
        .agg(*agg_exprs)
    )
    infrequent_df = _unpack_strings(grouped_df.select("_record.*", "*"), string_cols)
    return infrequent_df.select(*map(sql_name, frequent_df.columns)).unionByName(
        frequent_df
    )


def distinct_records(rows: DataFrame, owner: str) -> DataFrame:
    """Deduplicate rows and co-locate them by the `owner` column, except for frequent keys.

    Records with the same owner are similar. Co-locating them improves compression in downstream
    shuffles and makes map-side aggregation by owner effective.
    """
    string_cols = [
        name for name, dtype in rows.dtypes if dtype == "string" and name != owner
    ]
    is_frequent = has_frequent_key(rows, [owner])
    packed_df = rows.select(
        *rows.drop(*string_cols).columns, *_pack_strings(string_cols)
    )
    infrequent_df = repartition_by_row_count(
        packed_df.where(~is_frequent), owner, rows.count()
    ).distinct()
    deduped_df = infrequent_df.unionByName(packed_df.where(is_frequent).distinct())
    return _unpack_strings(
        deduped_df.sortWithinPartitions(owner, "_joined"), string_cols
    )[rows.columns]


def _pack_strings(texts: Sequence[str]) -> tuple[Column, Column]:
    """Pack string columns into one delimited string, halving the shuffle size of short values.

    Rows whose values would not round-trip exactly fall back to an array.
    """
    values = F.array(*texts).cast("array<string>")
    content = F.concat_ws(" ", *texts)
    has_reserved_chars = content.contains(_SEPARATOR) | content.contains(_NULL_SENTINEL)
    is_packable = F.is_valid_utf8(content) & ~has_reserved_chars
    return (
        F.when(is_packable, F.array_join(values, _SEPARATOR, _NULL_SENTINEL)).alias(
            "_joined"
        ),
        F.when(~is_packable, values).alias("_apart"),
    )


def _unpack_strings(rows: DataFrame, texts: Sequence[str]) -> DataFrame:
    values = {
        name: F.expr(f"coalesce(nullif(_parts[{i}], '{_NULL_SENTINEL}'), _apart[{i}])")
        for i, name in enumerate(texts)
    }
    return rows.withColumn("_parts", F.split("_joined", _SEPARATOR)).withColumns(values)
