"""Tests for model quality on held-out customers and behaviour with limited training data."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from starkeep.model import AMOUNTS, STAGING
from starkeep.models.linear import with_prediction
from starkeep.models.prediction import predict_churn, predict_lifetime_value
from starkeep.models.segments import segment_customers
from starkeep.models.themes import NO_REASON, OTHER, assign_themes
from starkeep.operators.records import latest_records
from starkeep.sources.datasets import read_table
from starkeep.specs import load_sql
from tests.support.compare import run_sql, collect_sorted_values
from tests.support.tables import make_df, make_record
from tests.support.usage import measured

PREDICTION_CASES = [
    (predict_churn, "churn_value", "churn_probability"),
    (predict_lifetime_value, "cltv", "predicted_cltv"),
]


@pytest.fixture(scope="module")
def many(spark, data_root):
    return read_table(spark, str(data_root / "sf0.1"), STAGING)


def make_staging_df(spark, **columns):
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    records = [
        make_record(f"{i:03d}-X", "2024-01-01", **row) for i, row in enumerate(rows)
    ]
    return make_df(spark, STAGING, records)


def test_churn_model_meets_auc_and_calibration_thresholds_on_holdout(many, tmp_path):
    scores_df, metrics_df = predict_churn(many, str(tmp_path))
    test_pdf = scores_df.where("held_out AND churn_value IN (0, 1)").toPandas()
    probabilities = test_pdf.churn_probability.to_numpy()
    churned, retained = (
        probabilities[test_pdf.churn_value == label] for label in (1, 0)
    )
    auc = (np.sign(churned[:, None] - retained[None, :]).mean() + 1) / 2

    assert len(test_pdf) >= 2000
    assert auc >= 0.70
    assert abs(test_pdf.churn_probability.mean() - test_pdf.churn_value.mean()) <= 0.04
    assert metrics_df.first().area_under_roc == pytest.approx(auc, abs=0.005)

    saved_model = PipelineModel.load(f"{tmp_path}/model")
    rescored_df = with_prediction(
        latest_records(many), saved_model, "churn_probability"
    )
    columns = ("customerid", "churn_probability")
    assert collect_sorted_values(rescored_df, *columns) == collect_sorted_values(
        scores_df, *columns
    )


def test_lifetime_value_model_beats_mean_baseline(spark, typical, many, tmp_path):
    for i, customers_df in enumerate((read_table(spark, typical, STAGING), many)):
        scores_df, metrics_df = predict_lifetime_value(customers_df, f"{tmp_path}/{i}")
        valid_pdf = scores_df.where("cltv BETWEEN 0 AND 1000000").toPandas()
        test_pdf = valid_pdf[valid_pdf.held_out]
        train_mean = valid_pdf[~valid_pdf.held_out].cltv.mean()
        mae = (test_pdf.cltv - test_pdf.predicted_cltv).abs().mean()
        assert len(test_pdf) >= 200
        assert mae <= 0.75 * (test_pdf.cltv - train_mean).abs().mean()
        assert (
            metrics_df.first().mean_absolute_error
            < metrics_df.first().error_of_training_mean
        )


@pytest.mark.parametrize(("predict", "label", "result"), PREDICTION_CASES)
def test_all_customers_are_scored_without_holdout_label_leakage(
    spark, awkward, tmp_path, predict, label, result
):
    df = read_table(spark, awkward, STAGING)
    relabelled_df = df.withColumn(
        label, F.expr(f"IF(customerid RLIKE '[01]$', 1, {label})")
    )
    scores_df = predict(df, str(tmp_path / "a")).scores
    rescored_df = predict(relabelled_df, str(tmp_path / "b")).scores

    latest = run_sql(awkward, load_sql("latest_records"))
    assert Counter(
        collect_sorted_values(scores_df, "customerid", "held_out", label)
    ) == Counter(
        (row["customerid"], row["customerid"].endswith(("0", "1")), row[label])
        for row in latest
    )
    predictions = dict(collect_sorted_values(scores_df, "customerid", result))
    assert all(math.isfinite(value) and value >= 0 for value in predictions.values())
    assert dict(
        collect_sorted_values(rescored_df, "customerid", result)
    ) == pytest.approx(predictions, rel=1e-9)


@pytest.mark.parametrize(("predict", "label", "result"), PREDICTION_CASES)
@pytest.mark.parametrize("labels", [[], [None], [1, 1], [0, 0]])
def test_insufficient_labels_yield_constant_prediction(
    spark, tmp_path, predict, label, result, labels
):
    scores_df = predict(make_staging_df(spark, **{label: labels}), str(tmp_path)).scores
    assert collect_sorted_values(scores_df, result) == pytest.approx(
        [value or 0 for value in labels]
    )


def test_segments_are_compact_and_profiles_are_written(spark, typical, many, tmp_path):
    for i, customers_df in enumerate((read_table(spark, typical, STAGING), many)):
        result_pdf = segment_customers(customers_df, 5, f"{tmp_path}/{i}").toPandas()
        features, segments = (
            result_pdf[list(AMOUNTS)].to_numpy(float),
            result_pdf.segment.to_numpy(),
        )
        points = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(5)]
        )
        squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)

        assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
        assert (
            squared_distances[np.arange(len(points)), segments].sum()
            <= (points**2).sum() / 2
        )
        profiles_df = spark.read.parquet(f"{tmp_path}/{i}/*/*")
        assert dict(
            collect_sorted_values(profiles_df, "segment", "customers")
        ) == Counter(segments.tolist())


@pytest.mark.parametrize(
    "tenures",
    [[], [3], [1, 1, 9, None], [0] * 400 + [1, 2, 3, 4], [0] * 400 + list(range(1, 7))],
)
def test_segment_count_is_capped_by_distinct_points(spark, tmp_path, tenures):
    result_df = segment_customers(
        make_staging_df(spark, tenure=tenures), 5, str(tmp_path)
    )
    assignments = set(collect_sorted_values(result_df, "tenure", "segment"))
    points = set(tenures) - {None}
    assert len(assignments) == len(points)
    assert {segment for _, segment in assignments} == set(range(min(5, len(points))))


def test_similar_churn_reasons_share_a_theme(spark):
    # The churn reasons are synthetic test data.
    topics = [
        ["Price too high", "the PRICE is far too high", "High price, sadly"],
        [
            "Router keeps restarting",
            "restarting router",
            "the " * 3000 + "router is restarting",
        ],
        ["料金が高い", "料金が高すぎる"],
    ]
    reasons = [reason for topic in topics for reason in topic] * 5 + [None, " ", "???"]
    churn_values = [1] * len(reasons) + [0]
    customers_df = make_staging_df(
        spark, churn_reason=[*reasons, "stays"], churn_value=churn_values
    )
    result_df = assign_themes(customers_df, 3)
    themes = dict(collect_sorted_values(result_df, "churn_reason", "theme"))

    assert result_df.count() == len(reasons)
    assert [len({themes[reason] for reason in topic}) for topic in topics] == [1, 1, 1]
    assert (
        "price" in themes["Price too high"] and "router" in themes["restarting router"]
    )
    assert [themes[None], themes[" "], themes["???"]] == [NO_REASON, NO_REASON, OTHER]


def test_every_churned_customer_gets_one_theme(spark, data_dir):
    rows = assign_themes(read_table(spark, data_dir, STAGING), 20).collect()
    churned = run_sql(
        data_dir, f"FROM ({load_sql('latest_records')}) WHERE churn_value = 1"
    )
    assert sorted(row.customerid for row in rows) == sorted(
        row["customerid"] for row in churned
    )

    themes_by_reason = defaultdict(set)
    for row in rows:
        themes_by_reason[(row.churn_reason or "").strip(" ").lower()].add(row.theme)
    assert all(
        len(themes) == 1 and None not in themes for themes in themes_by_reason.values()
    )
    stop_words = set(StopWordsRemover.loadDefaultStopWords("english"))
    other_reasons = (row.churn_reason.lower() for row in rows if row.theme == OTHER)
    assert all(
        set(re.findall("[a-z]{2,}", reason)) <= stop_words for reason in other_reasons
    )


def test_themes_beyond_expected_count_are_retained(spark):
    reasons = [f"{letter * 3} {letter * 4}" for letter in "abcdefgh"] * 3
    result_df = assign_themes(
        make_staging_df(spark, churn_reason=reasons, churn_value=[1] * 24), themes=3
    )
    assert set(collect_sorted_values(result_df, "theme_id")) == set(range(8))


def test_clustering_does_not_collect_unused_term_weights_to_driver(spark):
    reasons = [
        f"{letter * 3} {letter * 4}" for letter in "abcdefghijklmnopqrstuvwx"
    ] * 3
    customers_df = make_staging_df(
        spark, churn_reason=reasons, churn_value=[1] * len(reasons)
    )
    with measured(spark) as usage:
        result_df = assign_themes(customers_df, themes=8)
    assert len(set(collect_sorted_values(result_df, "theme_id"))) == 24
    assert usage.to_driver < 1.5e6


def generate_customers(spark, count, **columns):
    """Generate customers that differ only in `columns`, SQL expressions over row number `id`."""
    template_df = make_df(spark, STAGING, [make_record("", "2024-01-01")])
    numbered_df = template_df.withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(count)))
    )
    overrides = {name: F.expr(sql) for name, sql in columns.items()}
    return numbered_df.withColumn("customerid", F.col("id").cast("string")).withColumns(
        overrides
    )


def test_churn_model_learns_high_cardinality_state_feature(spark, tmp_path):
    customers_df = generate_customers(
        spark,
        15_000,
        state="string(pmod(hash(id), 600))",
        churn_value="bigint(pmod(hash(id, 1), 10) < IF(pmod(hash(id), 2) = 0, 2, 8))",
    )
    assert (
        predict_churn(customers_df, str(tmp_path)).quality.first().area_under_roc
        >= 0.76
    )


@pytest.mark.parametrize("marker", ["contract", "monthlycharges"])
def test_small_high_value_segment_is_learned_despite_label_outliers(
    spark, tmp_path, marker
):
    is_premium = "pmod(hash(id), 100) < 7"
    marker_values = {
        "contract": "'Premium', 'Monthly'",
        "monthlycharges": "900D, 50D + id % 20",
    }
    cltv_sql = f"IF({is_premium}, 50000, 4000) + pmod(hash(id, 1), 200)"
    customers_df = generate_customers(
        spark,
        4000,
        cltv=f"bigint(IF(id % 500 = 2, 2000000000, {cltv_sql}))",
        **{marker: f"IF({is_premium}, {marker_values[marker]})"},
    )
    test_pdf = (
        predict_lifetime_value(customers_df, str(tmp_path))
        .scores.where("held_out")
        .toPandas()
    )
    assert test_pdf.predicted_cltv.to_numpy() == pytest.approx(
        test_pdf.cltv.to_numpy(), rel=0.1
    )
