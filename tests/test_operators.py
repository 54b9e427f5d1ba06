"""Tests that scalable operators match naive implementations and balance partitions under skew."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starkeep.operators import joins
from starkeep.operators.components import with_component
from starkeep.operators.groups import max_row_per_group, except_distinct
from starkeep.operators.joins import (
    Lookup,
    fits_broadcast,
    hot_key_salts,
    join_lookups,
    skew_join,
)
from starkeep.operators.numbering import (
    add_checkpoint_row_numbers,
    add_row_numbers,
    add_parquet_row_numbers,
    rank_rows,
)
from starkeep.operators.radius import sum_within_radius
from starkeep.operators.sequences import MAX, MIN, SUM, Ordering, apply_per_timeline
from starkeep.sources.scratch import checkpoint, materialize
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    return spark.range(NUM_ROWS, numPartitions=6).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 500 END AS key",
        "IF(id % 7 < 3, NULL, pmod(hash(id), 100)) AS value",
    )


def get_max_partition_size(df):
    sizes_df = (
        checkpoint(df)
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    return max(collect_sorted_values(sizes_df, "count"))


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("null_safe", [[], ["key"]])
def test_skew_join_matches_plain_join_and_balances_partitions(
    spark, skewed, as_on_a_cluster, how, null_safe
):
    right_df = spark.range(800).selectExpr(
        "nullif(id DIV 2, 5) AS key", "id AS partner"
    )
    condition = F.expr("a.key <=> b.key" if null_safe else "a.key = b.key")
    plain_df = (
        skewed.alias("a")
        .join(right_df.alias("b"), condition, how)
        .select("a.*", "partner")
    )
    salted_df = skew_join(skewed, right_df, ["key"], how, null_safe=null_safe)

    assert_same_rows(collect_rows(salted_df), collect_rows(plain_df))
    assert (
        get_max_partition_size(salted_df)
        < 0.22 * plain_df.count()
        < get_max_partition_size(plain_df)
    )


def test_skew_join_distributes_duplicate_rows_across_partitions(spark, as_on_a_cluster):
    duplicates_df = spark.range(NUM_ROWS, numPartitions=64).selectExpr(
        "id DIV 1000000 AS key"
    )
    joined_df = skew_join(duplicates_df, spark.range(3).toDF("key"), ["key"])
    assert joined_df.count() == NUM_ROWS
    assert get_max_partition_size(joined_df) < NUM_ROWS / 3


def test_duplicate_rows_stay_distributed_through_chained_lookups(
    spark, as_on_a_cluster
):
    duplicates_df = spark.range(NUM_ROWS, numPartitions=64).selectExpr(
        "id DIV 1000000 AS key"
    )
    lookups = [
        Lookup(spark.range(3).selectExpr("id AS key", f"7 AS {n}"), ["key"])
        for n in "abcd"
    ]
    joined_df = join_lookups(duplicates_df, lookups)
    assert joined_df.collect() == [(0, 7, 7, 7, 7)] * NUM_ROWS
    assert get_max_partition_size(joined_df) < NUM_ROWS / 3


def test_only_hot_keys_are_salted_in_proportion_to_row_count(skewed):
    key_salts, id_salts = hot_key_salts(skewed, [["key"], ["id"]])
    assert sorted(key_salts.values()) == [22, 43]
    assert id_salts == {}


@pytest.mark.parametrize("cells, most_suspects", [(1 << 20, 1100), (1, NUM_ROWS)])
def test_match_candidates_have_no_false_negatives(
    spark, skewed, monkeypatch, cells, most_suspects
):
    monkeypatch.setattr(joins, "_MOST_FILTER_CELLS", cells)
    existing_df = spark.range(1, 11).selectExpr("nullif(id, 10) AS key")
    candidates_df, unmatched_df = joins.split_match_candidates(
        skewed, existing_df, ["key"]
    )
    assert unmatched_df.where("key IS NULL OR key BETWEEN 1 AND 9").isEmpty()
    assert NUM_ROWS - unmatched_df.count() == candidates_df.count() <= most_suspects


def test_broadcast_depends_on_size(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("chunk_size", [1, 2, 97, NUM_ROWS])
def test_chunked_windows_match_plain_windows(skewed, chunk_size):
    ordering = Ordering(["key"], ["id"], F.floor(F.col("id") / chunk_size))
    value = F.col("value")
    chunked_df = ordering.with_next(
        ordering.with_previous(skewed, ["value"]), ["value"]
    )
    chunked_df = ordering.with_running(chunked_df, SUM, total=value)
    chunked_df = ordering.with_running(
        chunked_df, MAX, inclusive=False, best_before=value
    )
    chunked_df = ordering.reversed().with_running(chunked_df, MIN, least_to_come=value)

    window = Window.partitionBy("key").orderBy("id")
    plain_df = skewed.select(
        "*",
        F.lag(F.struct("value")).over(window).alias("previous"),
        F.lead(F.struct("value")).over(window).alias("next"),
        F.sum(value).over(window).alias("total"),
        F.max(value)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("best_before"),
        F.min(value).over(window.orderBy(F.desc("id"))).alias("least_to_come"),
    )
    assert_same_rows(collect_rows(chunked_df), collect_rows(plain_df))


def test_chunked_windows_split_hot_key_across_partitions(skewed, as_on_a_cluster):
    ordering = Ordering(["key"], ["id"], F.floor(F.col("id") / 150))
    assert (
        get_max_partition_size(ordering.with_previous(skewed, ["value"]))
        < 0.22 * NUM_ROWS
    )


def test_only_hot_key_timelines_are_chunked_even_within_one_second(
    skewed, as_on_a_cluster
):
    def transform(df, ordering):
        df = ordering.with_previous(df, ["value"])
        return ordering.with_running(df, SUM, inclusive=False, before=F.col("value"))

    timestamp = F.expr(
        "TIMESTAMP_NTZ '2024-03-10 02:30:00' + id * INTERVAL 1 MICROSECOND"
    )
    burst_df = skewed.withColumn("stamp", timestamp)
    result_df = apply_per_timeline(burst_df, "key", "stamp", transform)
    assert_same_rows(
        collect_rows(result_df),
        collect_rows(transform(burst_df, Ordering(["key"], ["id"], F.lit(0)))),
    )
    assert get_max_partition_size(result_df) < 0.22 * NUM_ROWS
    unskewed_df = apply_per_timeline(
        burst_df.where("key > 0"), "key", "stamp", transform
    )
    assert (
        unskewed_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_max_row_per_group_ranks_nulls_lowest_and_deduplicates_ties(spark):
    df = table(spark, key=["a", "a", "a", None, None], value=[None, 2, 2, None, -1])
    result_df = max_row_per_group(df, ["key"], ["value"])
    assert collect_sorted_values(result_df, "key", "value") == [(None, -1), ("a", 2)]


def test_except_distinct_is_null_safe_and_removes_duplicates(spark):
    df = table(spark, name=["a", "a", "A", None, "", "b"])
    assert collect_sorted_values(
        except_distinct(df, table(spark, name=[None, "b", "b"])), "name"
    ) == ["", "A", "a"]


def test_parquet_row_numbers_follow_storage_order_regardless_of_file_splits(
    spark, configure
):
    configure("spark.sql.files.maxPartitionBytes", "500")
    numbered_df = add_parquet_row_numbers(
        materialize(spark.range(900, numPartitions=7)), "number"
    )
    assert collect_sorted_values(numbered_df, "id", "number") == [
        (i, i + 1) for i in range(900)
    ]


@pytest.mark.parametrize("partitions", [1, 5, 40])
@pytest.mark.parametrize("count", [0, 23])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, partitions, count
):
    start = 2**40
    numbered_df, total = add_row_numbers(
        spark.range(count).repartition(partitions), "key", start
    )
    assert total == count
    assert collect_sorted_values(numbered_df, "key") == list(
        range(start, start + count)
    )


def test_row_numbers_are_stable_across_reads_of_nondeterministic_input(spark):
    random_df = checkpoint(
        spark.range(300).selectExpr("reflect('java.util.UUID', 'randomUUID') AS id")
    )
    numbered_df, total = add_checkpoint_row_numbers(random_df.where("id > '8'"), "key")
    assert collect_sorted_values(numbered_df, "key") == list(range(1, total + 1))
    assert collect_sorted_values(numbered_df, "id", "key") == collect_sorted_values(
        numbered_df.repartition(3), "id", "key"
    )


def test_rank_rows_follows_sort_order_and_splits_ties_across_partitions(
    skewed, as_on_a_cluster
):
    ranked_df, _ = rank_rows(skewed.select("key"), ["key"], "place")
    ranked_keys = collect_sorted_values(ranked_df, "place", "key")
    assert ranked_keys == list(enumerate(collect_sorted_values(skewed, "key")))
    assert get_max_partition_size(ranked_df) < 0.22 * NUM_ROWS


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = random.Random(3).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1000, 1200)),
        (1001, 1000),
    ]
    edges_df = table(
        spark, source=[src for src, _ in edges], target=[dst for _, dst in edges]
    )
    nodes_df = table(spark, node=[*chain, *range(1000, 1200), 5000, None])

    labelled_df = with_component(nodes_df, "node", edges_df)
    components_df = labelled_df.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("n")
    )
    assert collect_sorted_values(components_df, "least", "n") == [
        (None, 1),
        (-200, 400),
        (1000, 200),
        (5000, 1),
    ]


def great_circle_km(origin, destination):
    (lat1, lon1), (lat2, lon2) = map(math.radians, origin), map(
        math.radians, destination
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def test_radius_sums_match_brute_force_in_city_at_pole_and_on_antimeridian(spark):
    rng = random.Random(5)
    points = [(rng.gauss(48, 0.05), rng.gauss(11, 0.08)) for _ in range(1500)]
    points += [(rng.uniform(89.85, 90), rng.uniform(-180, 180)) for _ in range(200)]
    points += [(rng.gauss(0, 0.05), rng.gauss(0, 0.05) % 360 - 180) for _ in range(200)]
    centres = [*points[::20], points[0], (-60.0, 0.0)]

    def to_df(coords):
        return table(
            spark, latitude=[y for y, _ in coords], longitude=[x for _, x in coords]
        )

    sums_df = sum_within_radius(
        to_df(centres), to_df(points).withColumn("n", F.lit(1)), 10, ["n"]
    )
    assert collect_sorted_values(sums_df, "latitude", "longitude", "n") == sorted(
        (*centre, sum(great_circle_km(centre, point) <= 10 for point in points))
        for centre in centres
    )
