"""Model queries over a data directory. Fitted models and metrics are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from starkeep.model import STAGING
from starkeep.models.prediction import predict_churn, predict_lifetime_value
from starkeep.models.segments import segment_customers
from starkeep.models.themes import assign_themes
from starkeep.sources.datasets import read_table
from starkeep.sources.scratch import scratch_path


def churn_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability."""
    staged_df = read_table(spark, data_dir, STAGING)
    return predict_churn(staged_df, scratch_path(spark, "churn_model")).scores


def cltv_estimation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's lifetime value, including where the source value is missing."""
    staged_df = read_table(spark, data_dir, STAGING)
    return predict_lifetime_value(staged_df, scratch_path(spark, "value_model")).scores


def customer_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Segment customers by tenure and charges."""
    staged_df = read_table(spark, data_dir, STAGING)
    return segment_customers(
        staged_df, num_segments, scratch_path(spark, "segment_profiles")
    )


def churn_reason_themes(
    spark: SparkSession, data_dir: str, themes: int = 20
) -> DataFrame:
    """Assign a theme to each churned customer's churn reason."""
    return assign_themes(read_table(spark, data_dir, STAGING), themes)
