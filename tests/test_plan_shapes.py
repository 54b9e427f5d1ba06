"""Tests for physical plan properties whose effects only show at scale."""

import re
from datetime import datetime
from unittest.mock import Mock

import pytest

from starkeep.ingest.crawl import parse_landed_rows
from starkeep.model import FACT_INPUTS, LANDING, SERVICE, STAGING
from starkeep.operators import joins
from starkeep.operators.records import latest_records
from starkeep.operators.stamps import stamped_after
from starkeep.plans.dimensions import prefilter_dimension
from starkeep.plans.facts import resolve_keys
from starkeep.plans.staging import accepted_records
from starkeep.queries import QUERIES
from starkeep.reports import sketches
from starkeep.sources.csv_files import read_csv_folder
from starkeep.sources.datasets import read_table, table_reader


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def staged(spark, awkward):
    return read_table(spark, awkward, STAGING)


def test_watermark_filter_and_projection_are_pushed_down(staged, plan_of):
    plan = plan_of(stamped_after(staged, datetime(2024, 1, 1)).select("city"))
    assert "GreaterThan(record_modified" in plan
    assert "ReadSchema: struct<city:string,record_modified:timestamp_ntz>" in plan


def test_latest_records_applies_group_limit_before_single_shuffle(staged, plan_of):
    plan = plan_of(latest_records(staged, ["city"]))
    assert re.findall(r"^\(\d+\) (WindowGroupLimit|Exchange)", plan, re.MULTILINE) == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
    ]
    assert "zip_code" not in plan


def test_star_schema_reports_prune_unused_columns(spark, awkward, plan_of):
    plan = plan_of(QUERIES["churn_by_geography"](spark, awkward))
    assert "cltv" in plan and "churn_reason" not in plan and "gender" not in plan


def test_landing_values_are_not_reparsed_in_filter(spark, awkward, plan_of):
    plan = plan_of(accepted_records(read_table(spark, awkward, LANDING)))
    assert "RLIKE" in plan and not re.search("^Condition.*RLIKE", plan, re.MULTILINE)


def test_small_dimensions_use_broadcast_join(spark, awkward, staged, plan_of):
    plan = plan_of(
        resolve_keys(staged.select(*FACT_INPUTS), table_reader(spark, awkward))
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_dimensions_use_salted_join(
    spark, awkward, staged, plan_of, as_on_a_cluster
):
    plan = plan_of(
        resolve_keys(staged.select(*FACT_INPUTS), table_reader(spark, awkward))
    )
    assert "_salt" in plan and "Broadcast" not in plan


def test_small_batch_prefilters_large_dimension_before_shuffle(spark, staged, plan_of):
    large_df = spark.range(5_000_000).selectExpr("concat('C-', id) AS customerid")
    filtered_df = prefilter_dimension(staged, large_df, SERVICE)
    assert "BroadcastHashJoin LeftSemi" in plan_of(filtered_df)
    assert (
        filtered_df.count()
        == large_df.intersect(staged.select("customerid")).count()
        > 0
    )
    assert prefilter_dimension(large_df, large_df, SERVICE) is large_df


def test_csv_files_are_scanned_once_and_not_shuffled(spark, tmp_path, plan_of):
    (tmp_path / "a.csv").write_text("customerid\nA\n")
    plan = plan_of(parse_landed_rows(read_csv_folder(spark, str(tmp_path))))
    assert plan.count("Location:") == 1 and "Exchange" not in plan
    assert plan.count("array_position") == 1


def test_hot_keys_for_all_lookups_are_detected_in_one_pass(
    spark, awkward, staged, as_on_a_cluster, monkeypatch
):
    hot_key_salts_spy = Mock(wraps=joins.hot_key_salts)
    monkeypatch.setattr(joins, "hot_key_salts", hot_key_salts_spy)
    resolve_keys(staged.select(*FACT_INPUTS), table_reader(spark, awkward))
    assert [len(call.args[1]) for call in hot_key_salts_spy.call_args_list] == [3]


def test_hot_key_candidates_and_total_share_one_scan(
    spark, awkward, plan_of, monkeypatch
):
    with_totals_spy = Mock(wraps=sketches.with_totals)
    monkeypatch.setattr(sketches, "with_totals", with_totals_spy)
    report_df = QUERIES["approx_hot_keys"](spark, awkward)
    assert plan_of(with_totals_spy.call_args.args[0]).count("Location:") == 1
    assert "Location:" not in plan_of(report_df)


@pytest.mark.parametrize(
    "name",
    [
        "attribute_change_log",
        "cohort_retention",
        "customer_version_as_of",
        "frequent_service_bundles",
        "landing_schema_drift",
        "late_row_audit",
        "load_backlog",
        "lookup_fanout_audit",
        "month_end_headcount",
    ],
)
def test_no_cross_join_forced_broadcast_or_python_udf(
    spark, awkward, plan_of, as_on_a_cluster, name
):
    plan = plan_of(QUERIES[name](spark, awkward))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|Pandas|Arrow", plan)
