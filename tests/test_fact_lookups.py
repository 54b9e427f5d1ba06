"""Tests for joining facts to dimensions that are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from starkeep.model import (
    CUSTOMER,
    DIMENSIONS,
    FACT,
    FACT_INPUTS,
    LOCATION,
    SERVICE,
    STAGING,
)
from starkeep.operators import copies
from starkeep.plans.facts import resolve_keys, with_attributes
from starkeep.sources.datasets import table_reader
from starkeep.sources.scratch import materialize
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.histories import generate_staged_history
from tests.support.usage import measured, count_rows_per_partition

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def measure_shuffle_bytes(spark, build_df):
    with measured(spark) as usage:
        build_df().write.format("noop").mode("overwrite").save()
    return usage.shuffled


def test_records_and_facts_are_shuffled_once_for_all_dimensions(spark, configure):
    staging_df = materialize(generate_staged_history(spark, 100_000, customers=2000))
    tables = {}
    for dimension in DIMENSIONS:
        members_df = staging_df.select(*dimension.member_columns).distinct()
        flag_columns = [F.lit(True).alias("iscurrent")] if dimension == CUSTOMER else []
        surrogate_key = F.monotonically_increasing_id().alias(dimension.key)
        tables[dimension.table] = materialize(
            members_df.select(surrogate_key, "*", *flag_columns)
        )
    records_df = staging_df.select(*FACT_INPUTS)
    resolved_df = resolve_keys(records_df, tables.get)
    facts_df = materialize(
        resolved_df.drop(*LOCATION.member_columns, *SERVICE.member_columns)
    )

    configure(BROADCAST_THRESHOLD_KEY, "1")
    for transform, df in (resolve_keys, records_df), (with_attributes, facts_df):
        baseline_bytes = measure_shuffle_bytes(
            spark, lambda: df.repartition("churn_score")
        )
        assert (
            measure_shuffle_bytes(spark, lambda: transform(df, tables.get))
            < 1.8 * baseline_bytes
        )


@pytest.mark.parametrize("threshold", ["1", "-1"])
def test_shuffle_join_matches_broadcast_join_for_duplicate_null_and_orphan_keys(
    spark, awkward, configure, threshold
):
    read = table_reader(spark, awkward)

    def read_duplicated(name):
        return read(name).union(read(name))

    def collect_results():
        resolved_df = resolve_keys(read(STAGING).select(*FACT_INPUTS), read_duplicated)
        return collect_rows(resolved_df), collect_rows(
            with_attributes(read(FACT), read_duplicated)
        )

    broadcast_results = collect_results()
    configure(BROADCAST_THRESHOLD_KEY, threshold)
    for actual, expected in zip(collect_results(), broadcast_results):
        assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def star(spark):
    """Return 20,000 records and a reader for dimension tables containing all their members."""
    staging_df = materialize(generate_staged_history(spark, 20_000, customers=5000))
    tables = {}
    for dimension in DIMENSIONS:
        members_df = staging_df.select(*dimension.member_columns).distinct()
        tables[dimension.table] = materialize(
            members_df.withColumn(dimension.key, F.xxhash64("*"))
        )
    tables[CUSTOMER.table] = tables[CUSTOMER.table].withColumn("iscurrent", F.lit(True))
    return staging_df.select(*FACT_INPUTS), tables.get


def test_resolve_keys_bounds_partition_size(star, configure, monkeypatch):
    expected = collect_rows(resolve_keys(*star))
    configure(BROADCAST_THRESHOLD_KEY, "1")
    monkeypatch.setattr(copies, "_RECORDS_PER_TASK", 1000)
    resolved_df = resolve_keys(*star)
    assert max(count_rows_per_partition(resolved_df)) < 1000
    assert_same_rows(collect_rows(resolved_df), expected)


def test_with_attributes_bounds_partition_size(star, configure, monkeypatch):
    records_df, read = star
    resolved_df = resolve_keys(records_df, read)
    facts_df = materialize(
        resolved_df.drop(*LOCATION.member_columns, *SERVICE.member_columns)
    )
    expected = collect_rows(with_attributes(facts_df, read))
    configure(BROADCAST_THRESHOLD_KEY, "1")
    monkeypatch.setattr(copies, "_RECORDS_PER_TASK", 1000)
    denormalized_df = with_attributes(facts_df, read)
    assert max(count_rows_per_partition(denormalized_df)) < 1200
    assert_same_rows(collect_rows(denormalized_df), expected)
