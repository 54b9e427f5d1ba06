"""Report entry points that read their input tables from a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from starkeep.model import (
    CUSTOMER,
    CUSTOMER_ID,
    FACT,
    LOCATION,
    SERVICE,
    SOURCE,
    STAGING,
)
from starkeep.operators.records import latest_facts
from starkeep.reports import (
    accounts,
    maps,
    monthly,
    point_in_time,
    sketches,
    star,
    timelines,
)
from starkeep.sources.datasets import read_table, read_tables, table_reader
from starkeep.sources.scratch import scratch_path


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_facts(*read_tables(spark, data_dir, FACT, CUSTOMER.table))


def star_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts and all their dimension attributes as one denormalized table."""
    return star.export_wide(
        table_reader(spark, data_dir), scratch_path(spark, "star_export")
    )


def churn_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn and lost lifetime value by city, with state, country and grand totals."""
    locations = read_table(spark, data_dir, LOCATION.table)
    return star.churn_by_geography(_read_customers(spark, data_dir), locations)


def churn_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn for every combination of customer attributes, with all subtotals."""
    return star.churn_by_demographics(_read_customers(spark, data_dir))


def churn_by_service_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn for each phone and internet service option."""
    services = read_table(spark, data_dir, SERVICE.table)
    return star.churn_by_service_option(_read_customers(spark, data_dir), services)


def top_churn_reasons(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the most common churn reasons in each state."""
    locations = read_table(spark, data_dir, LOCATION.table)
    return star.top_churn_reasons(_read_customers(spark, data_dir), locations, limit)


def churn_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the source's churn score predicts churn at each threshold."""
    return star.score_thresholds(_read_customers(spark, data_dir))


def retention_call_list(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the active customers with the most lifetime value at risk in each city."""
    locations = read_table(spark, data_dir, LOCATION.table)
    return star.retention_call_list(_read_customers(spark, data_dir), locations, limit)


def cltv_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by customer lifetime value decile."""
    return star.cltv_deciles(_read_customers(spark, data_dir))


def churn_by_contract_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn and monthly charges by contract and billing arrangement."""
    return accounts.churn_by_billing(read_table(spark, data_dir, STAGING))


def churn_driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between churn and each customer, service and billing attribute."""
    return accounts.attribute_associations(read_table(spark, data_dir, STAGING))


def frequent_service_bundles(
    spark: SparkSession, data_dir: str, min_percent: int = 5
) -> DataFrame:
    """Find frequent service bundles and compute the churn rate of each."""
    return accounts.frequent_bundles(read_table(spark, data_dir, STAGING), min_percent)


def tenure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of customers retained beyond each month of tenure, per contract."""
    return accounts.survival_curve(read_table(spark, data_dir, STAGING))


def monthly_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly churn rate with active, joined, returned and churned customer counts."""
    return monthly.churn_rate_by_month(read_table(spark, data_dir, STAGING))


def monthly_revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly recurring revenue changes by gained, lost and repriced customers."""
    return monthly.revenue_movements(read_table(spark, data_dir, STAGING))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly cohort over time."""
    return monthly.cohort_retention(read_table(spark, data_dir, STAGING))


def contract_mix_forecast(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Forecast the customer base from observed transitions between contracts and churn."""
    return monthly.contract_forecast(read_table(spark, data_dir, STAGING), months)


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a customer's household, service or billing attributes."""
    return timelines.change_log(read_table(spark, data_dir, STAGING))


def churn_after_plan_change(
    spark: SparkSession, data_dir: str, days: int = 60
) -> DataFrame:
    """Count plan changes and how often they are followed by churn within `days`."""
    return timelines.churn_after_plan_change(
        read_table(spark, data_dir, STAGING), timedelta(days)
    )


def churn_win_back_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn episodes, with the win-back time if they returned."""
    return timelines.win_back_episodes(read_table(spark, data_dir, STAGING))


def customer_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged record to the customer version that was valid on its date."""
    return point_in_time.version_as_of(
        *read_tables(spark, data_dir, STAGING, CUSTOMER.table)
    )


def month_end_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by household profile, using the dimension as of each month end."""
    return point_in_time.month_end_headcount(
        read_table(spark, data_dir, CUSTOMER.table)
    )


def nearby_churn_rate(
    spark: SparkSession, data_dir: str, radius_km: float = 10.0
) -> DataFrame:
    """Compute the churn rate of customers within `radius_km` of each location in the dimension."""
    return maps.nearby_churn(
        *read_tables(spark, data_dir, STAGING, LOCATION.table), radius_km
    )


def churn_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent grid cells with above-average churn into regions."""
    return maps.hotspot_regions(read_table(spark, data_dir, STAGING))


def approx_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed customers per day, per month and overall."""
    return sketches.changed_customers(read_table(spark, data_dir, SOURCE))


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of monthly charges for each contract type and churn label."""
    return sketches.charge_quantiles(read_table(spark, data_dir, STAGING))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_percent: float = 1
) -> DataFrame:
    """Find customer IDs and zip codes that appear in at least `min_percent` of source rows."""
    source = read_table(spark, data_dir, SOURCE)
    return sketches.hot_keys(source, [CUSTOMER_ID, "zip_code"], min_percent)
