"""Validate and profile the values in landing and staging records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.geo import has_valid_coordinates
from starkeep.functions.measures import has_churned, is_finite
from starkeep.functions.text import is_blank, concat_matching_names
from starkeep.model import CUSTOMER, CUSTOMER_ID, SERVICE, STAGING_SCHEMA, MODIFIED_AT
from starkeep.operators.groups import union_all, fill_missing_labels
from starkeep.sources.table import replace_table

# Column types used when the star schema is published to a SQL warehouse.
_INT_COLUMNS = ("zip_code", "churn_value", "churn_score", "cltv")
_MAX_STRING_LENGTHS = {
    **dict.fromkeys((CUSTOMER_ID, "country", "state", "city", "churn_reason"), 255),
    **dict.fromkeys((*CUSTOMER.attributes, *SERVICE.attributes, "churn_label"), 50),
}


def invalid_values(quarantine_df: DataFrame) -> DataFrame:
    """Return one row per invalid value in the quarantined rows, for correction at the source."""
    return quarantine_df.select("batch_id", CUSTOMER_ID, F.inline("problems"))


def conform_types(staging_df: DataFrame) -> DataFrame:
    """Narrow the star schema's columns to their published types.

    Values that do not fit become null instead of being truncated or overflowing, and their
    columns are listed in `misfits`.
    """
    cast_exprs = {name: f"try_cast({name} AS int)" for name in _INT_COLUMNS} | {
        name: f"IF(length({name}) <= {max_length}, {name}, NULL)"
        for name, max_length in _MAX_STRING_LENGTHS.items()
    }
    invalid_columns = concat_matching_names(
        {
            name: F.expr(f"{name} IS NOT NULL AND {cast_expr} IS NULL")
            for name, cast_expr in sorted(cast_exprs.items())
        }
    )
    customer_id, *other_columns = (
        F.expr(f"{cast_exprs[name]} AS {name}")
        for name in STAGING_SCHEMA
        if name in cast_exprs
    )
    return staging_df.select(
        customer_id, MODIFIED_AT, *other_columns, invalid_columns.alias("misfits")
    )


def _rule_violations() -> dict[str, Column]:
    has_consistent_label = F.expr(
        "churn_label <=> 'Yes' AND churn_value <=> 1 OR churn_label <=> 'No' AND churn_value <=> 0"
    )
    return {
        "missing_customer": is_blank(CUSTOMER_ID),
        "label_mismatch": ~has_consistent_label,
        "missing_reason": has_churned() & is_blank("churn_reason"),
        "score_range": ~F.col("churn_score").between(0, 100),
        "negative_amount": F.least("tenure", "monthlycharges", "totalcharges", "cltv")
        < 0,
        "coordinate_range": ~has_valid_coordinates(),
    }


def check_consistency(staging_df: DataFrame, failures_path: str) -> DataFrame:
    """Write inconsistent or out-of-range rows with their failed `rules` and count them per rule."""
    violations = _rule_violations()
    flagged_df = staging_df.withColumn(
        "rules", concat_matching_names(violations)
    ).where("rules != ''")
    failures_df = replace_table(
        flagged_df.withColumn("rules", F.split("rules", ",")), failures_path
    )
    report_df = (
        failures_df.select(F.explode("rules").alias("rule"), CUSTOMER_ID)
        .groupBy("rule")
        .agg(
            F.count("*").alias("failed_rows"),
            F.count_distinct(CUSTOMER_ID).alias("failed_customers"),
        )
    )
    return fill_missing_labels(report_df, "rule", violations).fillna(0)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts, string lengths and numeric ranges per column.

    Columns of the same type are unpivoted together, so values are compared without casting. All
    statistics are derived from the counts per distinct value.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in df.dtypes:
        columns_by_type.setdefault(dtype, []).append(name)
    profiles_df = union_all(
        _profile_of_type(df, columns, dtype)
        for dtype, columns in columns_by_type.items()
    )
    is_string_column = F.col("column_name").isin(columns_by_type.get("string", []))
    return (
        fill_missing_labels(profiles_df, "column_name", df.columns)
        .fillna(0, ["null_count", "distinct_count", "blank_count"])
        .withColumn("blank_count", F.when(is_string_column, F.col("blank_count")))
    )


def _profile_of_type(df: DataFrame, columns: list[str], dtype: str) -> DataFrame:
    value = F.col("value")
    occurrence_count = F.col("count")
    string_value = value if dtype == "string" else F.lit(None).cast("string")
    numeric_value = (
        F.when(is_finite("value"), value)
        if dtype in ("bigint", "double")
        else F.lit(None)
    )
    value_counts_df = (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    return value_counts_df.groupBy("column_name").agg(
        F.sum(F.when(value.isNull(), occurrence_count)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.sum(F.when(F.trim(string_value) == "", occurrence_count)).alias(
            "blank_count"
        ),
        F.max(F.length(string_value)).cast("bigint").alias("max_length"),
        F.min(numeric_value.cast("double")).alias("min_value"),
        F.max(numeric_value.cast("double")).alias("max_value"),
    )
