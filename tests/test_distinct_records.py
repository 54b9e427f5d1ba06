"""Test that staging drops exact duplicates with little shuffling and preserves all values."""

from pyspark.sql import functions as F

from starkeep.model import CUSTOMER_ID, STAGING
from starkeep.operators import copies
from starkeep.operators.copies import distinct_records
from starkeep.plans.staging import append_records
from tests.support.awkward import EDGE_CASE_STRINGS
from tests.support.histories import generate_staged_history
from tests.support.usage import measured, count_rows_per_partition


def test_staging_shuffles_less_than_distinct_and_clusters_by_customer(spark, warehouse):
    records_df = generate_staged_history(spark, 50_000, customers=10_000)
    with measured(spark) as baseline_metrics:
        records_df.distinct().write.format("noop").mode("overwrite").save()
    with measured(spark) as staging_metrics:
        append_records(warehouse, records_df)

    assert staging_metrics.shuffled < 0.7 * baseline_metrics.shuffled
    ids = [row[0] for row in warehouse.read(STAGING).select(CUSTOMER_ID).collect()]
    assert len(ids) == 50_000
    assert (
        sum(current_id != next_id for current_id, next_id in zip(ids, ids[1:])) < 10_100
    )


def test_deduplication_preserves_separator_characters_and_invalid_utf8(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    texts = [*EDGE_CASE_STRINGS, "", "a", "\x1e", "\x1f", "a\x1f", "\x1fa"]
    values = [
        None,
        b"\xff",
        b"\xfe",
        *{text.encode() for text in texts if text is not None},
    ]
    rows = [(str(i), left, right) for i, left in enumerate(values) for right in values]
    rows += [(None, left, right) for _, left, right in rows]
    raw_df = spark.createDataFrame(rows * 2, "owner string, one binary, other binary")
    deduplicated_df = distinct_records(
        raw_df.selectExpr("owner", "string(one)", "string(other)"), "owner"
    )

    binary_df = deduplicated_df.select(
        "owner", *(F.col(name).cast("binary") for name in ("one", "other"))
    )
    assert sorted(map(tuple, binary_df.collect()), key=repr) == sorted(rows, key=repr)


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(copies, "_RECORDS_PER_TASK", 1000)
    records_df = generate_staged_history(spark, 20_000, customers=10_000)
    partition_sizes = count_rows_per_partition(
        distinct_records(records_df.union(records_df), CUSTOMER_ID)
    )
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 1000
