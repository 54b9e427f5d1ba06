"""Predict churn and lifetime value. Held-out customers are scored but excluded from training."""

import logging
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.measures import has_known_outcome
from starkeep.model import ACCOUNT_ATTRIBUTES, AMOUNTS, CUSTOMER_ID
from starkeep.models.linear import fit_model, with_prediction
from starkeep.operators.records import latest_records
from starkeep.sources.scratch import checkpoint
from starkeep.sources.table import replace_table

log = logging.getLogger(__name__)

CATEGORIES = ("country", "state", *ACCOUNT_ATTRIBUTES)


class Prediction(NamedTuple):
    """Per-customer predictions and a single row of evaluation metrics on the holdout set."""

    scores: DataFrame
    quality: DataFrame


def predict_churn(staged_df: DataFrame, path: str) -> Prediction:
    """Train a churn model and score every customer with a `churn_probability`.

    Writes `scores`, `quality` and `model` under the new directory `path`. Load the model with
    `PipelineModel.load` and pass it to `with_prediction` to score any staged records.
    """
    customers_df = _prepare_customer_features(staged_df, "churn_value")
    train_df = customers_df.where(~F.col("held_out") & has_known_outcome())
    model = fit_model(train_df, "churn_value", CATEGORIES, AMOUNTS, logistic=True)
    scores_df = _save_and_score(customers_df, model, "churn_probability", path)

    test_df = scores_df.where(F.col("held_out") & has_known_outcome())
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", labelCol="churn_value"
    )
    has_both_classes = F.min("churn_value") < F.max("churn_value")
    metrics_df = test_df.agg(
        F.count("*").alias("customers"),
        F.when(has_both_classes, evaluator.evaluate(test_df)).alias("area_under_roc"),
        F.avg("churn_probability").alias("mean_probability"),
        F.avg("churn_value").alias("churned_share"),
    )
    return Prediction(scores_df, _write_quality_report(metrics_df, path))


def predict_lifetime_value(staged_df: DataFrame, path: str) -> Prediction:
    """Train a CLTV model and add `predicted_cltv` per customer. See `predict_churn` for `path`."""
    customers_df = _prepare_customer_features(staged_df, "cltv")
    has_valid_label = F.col("cltv").between(0, 2**31 - 1)
    train_df = customers_df.where(~F.col("held_out") & has_valid_label)
    model = fit_model(train_df, "cltv", CATEGORIES, AMOUNTS)
    scores_df = _save_and_score(customers_df, model, "predicted_cltv", path)

    metrics_df = (
        scores_df.where(F.col("held_out") & has_valid_label)
        .withColumn("training_mean", train_df.agg(F.avg("cltv")).scalar())
        .selectExpr(
            "count(*) AS customers",
            "avg(abs(cltv - predicted_cltv)) AS mean_absolute_error",
            "avg(abs(cltv - training_mean)) AS error_of_training_mean",
        )
    )
    return Prediction(scores_df, _write_quality_report(metrics_df, path))


def _prepare_customer_features(staged_df: DataFrame, label_col: str) -> DataFrame:
    """Return each customer's latest features and label. IDs ending in 0 or 1 are `held_out`."""
    feature_cols = (*CATEGORIES, *AMOUNTS)
    held_out = F.right(CUSTOMER_ID, F.lit(1)).isin("0", "1").alias("held_out")
    latest_df = latest_records(staged_df, [*feature_cols, label_col])
    return checkpoint(latest_df.select(CUSTOMER_ID, held_out, label_col, *feature_cols))


def _save_and_score(
    df: DataFrame, model: PipelineModel, output_col: str, path: str
) -> DataFrame:
    """Save the model and write scores from the reloaded copy, verifying that it is reusable."""
    model.save(f"{path}/model")
    scored_df = with_prediction(df, PipelineModel.load(f"{path}/model"), output_col)
    return replace_table(scored_df.drop(*CATEGORIES, *AMOUNTS), f"{path}/scores")


def _write_quality_report(metrics_df: DataFrame, path: str) -> DataFrame:
    saved_df = replace_table(metrics_df, f"{path}/quality")
    log.info("Held-out quality: %s", saved_df.first().asDict())
    return saved_df
