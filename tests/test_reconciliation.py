"""Tests that full-record reconciliation runs in tasks of bounded size."""

from pyspark.sql import functions as F

from starkeep.model import SOURCE, STAGING, MODIFIED_AT
from starkeep.operators import copies
from starkeep.operators.copies import aggregate_records
from starkeep.quality.loads import reconcile
from starkeep.sources.datasets import read_tables
from starkeep.sources.scratch import materialize
from starkeep.specs import load_sql
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.histories import generate_staged_history, with_source_names
from tests.support.usage import measured


def test_task_memory_is_bounded_for_large_input_partition(spark):
    staging_df = materialize(
        generate_staged_history(spark, 800_000, 1000, partitions=8)
    ).coalesce(1)
    with measured(spark) as usage:
        daily_df = reconcile(with_source_names(staging_df), staging_df)
        assert daily_df.agg(F.sum("matched"), F.sum("source_only")).first() == (
            800_000,
            0,
        )
    assert usage.task_memory < 350e6


def test_reconciliation_is_exact_across_many_partitions(spark, awkward, monkeypatch):
    monkeypatch.setattr(copies, "_RECORDS_PER_TASK", 100)
    daily_df = reconcile(*read_tables(spark, awkward, SOURCE, STAGING))
    assert_same_rows(
        collect_rows(daily_df),
        run_sql(awkward, load_sql("source_staging_reconciliation")),
    )


def test_shuffle_to_many_partitions_uses_less_memory_than_plain_repartition(
    spark, monkeypatch
):
    monkeypatch.setattr(copies, "_RECORDS_PER_TASK", 3200)
    staging_df = materialize(
        generate_staged_history(spark, 800_000, 1000, partitions=8)
    ).coalesce(1)
    with measured(spark) as baseline_usage:
        shuffled_df = staging_df.withColumn(
            "hash", F.xxhash64(MODIFIED_AT)
        ).repartition(250, "hash")
        shuffled_df.write.format("noop").mode("overwrite").save()
    with measured(spark) as usage:
        counts_df = aggregate_records(
            staging_df, staging_df.columns, F.count("*").alias("copies")
        )
        assert counts_df.agg(F.sum("copies"), F.max("copies")).first() == (800_000, 1)
    assert usage.task_memory < 0.75 * baseline_usage.task_memory


def test_aggregate_records_preserves_strings_with_delimiters_or_invalid_utf8(
    spark, monkeypatch
):
    monkeypatch.setattr(copies, "_RECORDS_PER_TASK", 10)
    # The invalid UTF-8 bytes are synthetic test data.
    values = [None, b"", b"a", b"\x1e", b"\x1f", b"a\x1f", b"\x1fa", b"\xff", b"\xfe"]
    rows = [
        (left, number, right)
        for left in values
        for number in (None, 1)
        for right in values
    ]
    binary_df = spark.createDataFrame(rows * 2, "one binary, number long, other binary")
    strings_df = binary_df.selectExpr("string(one)", "number", "string(other)")
    counts_df = aggregate_records(
        strings_df, strings_df.columns, F.count("*").alias("copies")
    )

    assert counts_df.dtypes == [*strings_df.dtypes, ("copies", "bigint")]
    actual = counts_df.selectExpr(
        "binary(one)", "number", "binary(other)", "copies"
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        ((*row, 2) for row in rows), key=repr
    )
