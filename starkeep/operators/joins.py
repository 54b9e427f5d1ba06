"""Skew-resistant equi-joins.

If one side is small enough, Spark broadcasts it and skew does not matter. Otherwise each hot key is
salted in proportion to its row count, and only the matching rows on the other side are replicated.
Adaptive query execution is not sufficient here: it does not split skewed partitions when the other
side of the join comes directly from an aggregation, as lookup tables usually do.
"""

import math
import operator
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.text import sql_name
from starkeep.session import shuffle_partitions

# Salts hash to arbitrary partitions, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 16
_MIN_HOT_KEY_ROWS = 128
_MOST_FILTER_CELLS = 1 << 20
_MAX_FREQUENT_KEYS = 10_000
_MAX_BROADCAST_KEYS = 2_000

HotKeys = Mapping[tuple[str, ...], dict[int, int]]
"""Maps the join keys of each lookup that is too large to broadcast to its `hot_key_salts` result."""


class Lookup(NamedTuple):
    """A lookup table with few rows per join key `on`. `null_safe` columns are joined with `<=>`."""

    table: DataFrame
    on: Sequence[str]
    null_safe: Collection[str] = ()


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate in bytes. For file-backed data, this is the file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(rows) <= _broadcast_threshold(rows)


def coalesce_if_small(rows: DataFrame) -> DataFrame:
    """Coalesce to one partition if small enough to broadcast, so that grouping needs no shuffle."""
    return rows.coalesce(1) if fits_broadcast(rows) else rows


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join a large table to `keys_df` if the keys can be broadcast, else return it unfiltered.

    Use this before joining a small batch to a large table. The table is then only scanned, and
    downstream shuffles are proportional to the batch size.
    """
    if fits_broadcast(rows):
        return rows
    keys_df = keys_df.distinct()
    return (
        rows.join(keys_df, keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else rows
    )


def split_match_candidates(
    rows: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible null-safe matches in `existing_df` and definite non-matches.

    When few wide rows match, the rest can skip the join's shuffle. Only a Bloom filter of at most
    2^20 cells is broadcast; if `existing_df` saturates it, the false positive rate increases.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    cell = F.expr(
        f"{key_hash} & {min(1 << existing_df.count().bit_length(), _MOST_FILTER_CELLS) - 1}"
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({key_hash} >> {n}) & 63))" for n in (32, 40, 48)
        )
    )
    bloom_df = existing_df.groupBy(cell.alias("_cell")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined_df = rows.join(F.broadcast(bloom_df), cell == F.col("_cell"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.where(may_match).select(*rows.columns), joined_df.where(
        ~may_match
    ).select(*rows.columns)


def row_salt(rows: DataFrame) -> Column:
    """Return a per-row salt that, unlike a random one, is stable across task retries.

    Duplicate rows share a salt only within the same input partition.
    """
    return F.xxhash64(F.spark_partition_id(), *rows.columns)


def has_frequent_key(
    rows: DataFrame, on: Sequence[str], max_keys: int | None = None
) -> Column:
    """Return a predicate matching at most `max_keys` values of `on`.

    It matches every key with more than 1/`max_keys` of the rows: by default, every key that would
    fill over half a shuffle partition. Requires one scan and no shuffle.
    """
    max_keys = min(
        max_keys or 2 * shuffle_partitions(rows.sparkSession), _MAX_FREQUENT_KEYS
    )
    key_hash = f"xxhash64({', '.join(map(sql_name, on))})"
    (hashes,) = (
        rows.selectExpr(f"{key_hash} AS key").freqItems(["key"], 1 / max_keys).first()
    )
    return F.expr(
        f"{key_hash} IN ({', '.join(f'{h}L' for h in hashes)})" if hashes else "false"
    )


def hot_key_salts(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[dict[int, int]]:
    """Return a mapping of hot key hash to salt count for each set of key columns.

    A key is hot if it alone would fill over half a shuffle partition, which bounds the result at
    two keys per partition. All key sets are counted in a single pass.
    """
    hashes = F.array(*(F.xxhash64(*keys) for keys in key_sets))
    keys_df = rows.select(F.posexplode(hashes).alias("key_set", "key"))
    counts_df = keys_df.groupBy("key_set", "key").agg(F.count("*").alias("size"))
    total_partitions = len(key_sets) * shuffle_partitions(rows.sparkSession)
    fill_ratio = (
        F.col("size") / counts_df.agg(F.sum("size") / total_partitions).scalar()
    )
    hot_df = counts_df.withColumn("fills", fill_ratio).where(
        f"fills > 0.5 AND size >= {_MIN_HOT_KEY_ROWS}"
    )
    salt_counts = [{} for _ in key_sets]
    for row in hot_df.collect():
        salt_counts[row.key_set][row.key] = math.ceil(row.fills * _SALTS_PER_PARTITION)
    return salt_counts


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: Collection[str] = (),
) -> DataFrame:
    """Inner or left join `rows`, whose keys may be skewed, to a table with few rows per key."""
    if how not in ("inner", "left"):
        raise ValueError(f"A spread join is inner or left, not {how}.")
    lookups = [Lookup(other, on, null_safe)]
    return _join_all(rows, lookups, how, find_hot_keys(rows, lookups))


def find_hot_keys(rows: DataFrame, lookups: Iterable[Lookup]) -> HotKeys:
    """Find the hot keys of all lookups that need a shuffle, in a single pass over `rows`."""
    key_sets = [
        tuple(lookup.on) for lookup in lookups if not fits_broadcast(lookup.table)
    ]
    return dict(zip(key_sets, hot_key_salts(rows, key_sets))) if key_sets else {}


def join_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join `rows` to each lookup in order. All join keys must already be columns of `rows`."""
    hot_keys = find_hot_keys(rows, lookups) if hot_keys is None else hot_keys
    return _join_all(rows, lookups, "left", hot_keys)


def build_tiered_lookup(
    rows: DataFrame, lookup: Lookup, hot_keys: HotKeys
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins DataFrames derived from `rows` to `lookup`, like `join_lookups`.

    Use this when most rows match a small part of a large table. Lookup rows for the most frequent
    keys are broadcast, so only the remaining rows are shuffled. The input is not split if the whole
    table can be broadcast or if broadcast joins are disabled.
    """
    if fits_broadcast(lookup.table) or _broadcast_threshold(rows) < 0:
        return lambda df: join_lookups(df, [lookup], hot_keys)
    is_frequent = has_frequent_key(rows, lookup.on, _MAX_BROADCAST_KEYS)
    broadcast_lookup = lookup._replace(
        table=F.broadcast(lookup.table.where(is_frequent))
    )

    def join_tiered(df: DataFrame) -> DataFrame:
        infrequent_df = join_lookups(df.where(~is_frequent), [lookup], hot_keys)
        return _join(df.where(is_frequent), broadcast_lookup, "left").unionByName(
            infrequent_df
        )

    return join_tiered


def _join_all(
    rows: DataFrame, lookups: Sequence[Lookup], how: str, hot_keys: HotKeys
) -> DataFrame:
    """Join each lookup. Hot keys and salts come from the original rows, so no join is recomputed."""
    if any(hot_keys.get(tuple(lookup.on)) for lookup in lookups):
        rows = rows.withColumn("_scatter", row_salt(rows))

    for table, on, null_safe in lookups:
        if salt_counts := hot_keys.get(tuple(on)):
            num_salts = _salt_count(F.xxhash64(*on), salt_counts)
            rows = rows.withColumn("_salt", F.pmod("_scatter", num_salts).cast("int"))
            table = table.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            on = [*on, "_salt"]
        rows = _join(rows, Lookup(table, on, null_safe), how)
    return rows.drop("_scatter", "_salt")


def _salt_count(key_hash: Column, salt_counts: dict[int, int]) -> Column:
    entries = ", ".join(
        f"{key}L, {num_salts}" for key, num_salts in salt_counts.items()
    )
    return F.when(
        key_hash.isin(*salt_counts), F.expr(f"map({entries})")[key_hash]
    ).otherwise(1)


def _join(rows: DataFrame, lookup: Lookup, how: str) -> DataFrame:
    key_aliases = {name: f"_other_{name}" for name in lookup.on}
    conditions = (
        F.expr(f"`{name}` {'<=>' if name in lookup.null_safe else '='} `{alias}`")
        for name, alias in key_aliases.items()
    )
    lookup_df = lookup.table.withColumnsRenamed(key_aliases)
    return rows.join(lookup_df, reduce(operator.and_, conditions), how).drop(
        *key_aliases.values()
    )
