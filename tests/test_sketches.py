"""Tests that sketch estimates stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

from starkeep.model import SOURCE, STAGING, MODIFIED_AT
from starkeep.reports import queries, sketches
from tests.support.tables import read_rows


def test_changed_customer_estimates_are_within_five_percent(spark, data_dir):
    ids_by_period = defaultdict(list)
    for row in read_rows(data_dir, SOURCE):
        if row["customerid"] is not None and row[MODIFIED_AT]:
            day = row[MODIFIED_AT].date()
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                ids_by_period[period].append(row["customerid"])

    estimates = queries.approx_changed_customers(spark, data_dir).collect()
    assert Counter((row.grain, row.period_start) for row in estimates) == Counter(
        list(ids_by_period)
    )
    for row in estimates:
        ids = ids_by_period[row.grain, row.period_start]
        assert row.records == len(ids)
        assert abs(row.customers - len(set(ids))) <= max(2, 0.05 * len(set(ids)))


def test_changed_customer_estimates_are_accurate_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "string(id DIV 2) AS customerid",
        f"make_timestamp_ntz(2024, id % 2 + 1, 1, 0, 0, 0) AS {MODIFIED_AT}",
    )
    for row in sketches.changed_customers(df).collect():
        assert math.isclose(row.customers, 300_000, rel_tol=0.03)


def test_charge_quantile_rank_error_is_within_one_percent(spark, data_dir):
    charges_by_group = defaultdict(list)
    for row in read_rows(data_dir, STAGING):
        if row["monthlycharges"] is not None and math.isfinite(row["monthlycharges"]):
            charges_by_group[row["contract"], row["churn_label"]].append(
                row["monthlycharges"]
            )

    estimates = queries.approx_charge_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(charges_by_group)
    for row in estimates:
        values = charges_by_group[row.contract, row.churn_label]
        assert row.records == len(values)
        assert row.p25 <= row.p50 <= row.p75 <= row.p95
        for percent in (25, 50, 75, 95):
            estimate = row[f"p{percent}"]
            assert estimate in values
            assert 100 * sum(value <= estimate for value in values) >= (
                percent - 1
            ) * len(values)
            assert 100 * sum(value < estimate for value in values) <= (
                percent + 1
            ) * len(values)


def test_hot_keys_match_exact_counts_at_one_percent_threshold(spark, data_dir):
    rows = read_rows(data_dir, SOURCE)
    counts = Counter(
        (column, str(row[column]))
        for row in rows
        for column in ("customerid", "zip_code")
        if row[column] is not None
    )
    expected = [
        (*key, count) for key, count in counts.items() if 100 * count >= len(rows)
    ]
    assert sorted(queries.approx_hot_keys(spark, data_dir).collect()) == sorted(
        expected
    )


def test_hot_key_at_exact_threshold_is_detected_among_unique_keys(spark):
    df = spark.range(200_000, numPartitions=50).selectExpr(
        "IF(id % 100 = 0, -1, id) AS key"
    )
    assert sketches.hot_keys(df, ["key"], 1).collect() == [("key", "-1", 2000)]
