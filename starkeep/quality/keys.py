"""Validate key constraints and SCD Type 2 history integrity, which Parquet cannot enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.model import (
    CONTROL,
    CUSTOMER,
    CUSTOMER_ID,
    DIMENSION_KEYS,
    DIMENSIONS,
    FACT,
    FACT_KEY,
    LOCATION,
    SERVICE,
    STAGING,
    MODIFIED_AT,
    Dimension,
)
from starkeep.operators.groups import union_all, except_distinct, fill_missing_labels
from starkeep.operators.joins import skew_join
from starkeep.operators.scd2 import filter_valid_business_keys, version_ordering
from starkeep.sources.datasets import TableReader
from starkeep.sources.scratch import checkpoint, materialize
from starkeep.sources.table import replace_table

_JSON_OPTIONS = "map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"


def _keys_to_check(read_table: TableReader) -> dict[str, DataFrame]:
    """Return a DataFrame of key columns for each check, keyed by the label '<table> <kind>'."""
    return {
        f"{CONTROL} primary": read_table(CONTROL).select("table_name"),
        f"{FACT} primary": read_table(FACT).select(FACT_KEY),
        **{
            f"{dim.table} primary": read_table(dim.table).select(dim.key)
            for dim in DIMENSIONS
        },
        f"{LOCATION.table} natural": read_table(LOCATION.table).select(
            *LOCATION.member_columns
        ),
        f"{SERVICE.table} natural": read_table(SERVICE.table).select(
            *SERVICE.member_columns
        ),
        f"{CUSTOMER.table} natural": read_table(CUSTOMER.table)
        .where("iscurrent")
        .select(CUSTOMER_ID),
        f"{STAGING} natural": read_table(STAGING).select(CUSTOMER_ID, MODIFIED_AT),
    }


def _key_counts(label: str, keys_df: DataFrame) -> DataFrame:
    """Count rows per key value, serializing only null or duplicate keys to JSON."""
    has_null_expr = " OR ".join(f"{name} IS NULL" for name in keys_df.columns)
    json_expr = f"to_json(struct({', '.join(keys_df.columns)}), {_JSON_OPTIONS})"
    counts_df = keys_df.groupBy(*keys_df.columns).agg(F.count("*").alias("row_count"))
    return counts_df.selectExpr(
        f"'{label}' AS label",
        f"IF({has_null_expr} OR row_count > 1, {json_expr}, NULL) AS key_value",
        f"({has_null_expr}) AS has_null",
        "row_count",
    )


def _split_label(df: DataFrame) -> DataFrame:
    label_exprs = (
        "split_part(label, ' ', 1) AS table_name",
        "split_part(label, ' ', 2) AS key_kind",
    )
    return df.selectExpr(*label_exprs, "*").drop("label")


def check_keys(read_table: TableReader, violations_path: str) -> DataFrame:
    """Count nulls and duplicates in every primary and natural key, and write the violations."""
    checks = _keys_to_check(read_table)
    key_counts_df = checkpoint(
        union_all(_key_counts(label, keys_df) for label, keys_df in checks.items())
        .groupBy("label", "key_value", "has_null", "row_count")
        .agg(F.count("*").alias("keys"))
    )
    replace_table(
        _split_label(key_counts_df.where("key_value IS NOT NULL").drop("keys")),
        violations_path,
    )
    report_df = key_counts_df.groupBy("label").agg(
        F.expr("sum(keys * row_count) AS row_count"),
        F.expr("sum(row_count) FILTER (WHERE has_null) AS null_rows"),
        F.expr("count_if(row_count > 1) AS repeated_keys"),
        F.expr("sum(row_count - 1) AS surplus_rows"),
    )
    return _split_label(fill_missing_labels(report_df, "label", checks).fillna(0))


def find_orphan_keys(read_table: TableReader) -> DataFrame:
    """Find non-null foreign keys in the fact table that have no matching dimension row.

    The missing keys are first computed from distinct keys. There are usually few of them, in which
    case the fact table is scanned without being shuffled.
    """
    foreign_keys_df = read_table(FACT).unpivot(
        FACT_KEY, list(DIMENSION_KEYS), "key_column", "missing_key"
    )
    dimension_keys_df = union_all(
        read_table(dim.table).selectExpr(
            f"'{dim.key}' AS key_column", f"{dim.key} AS missing_key"
        )
        for dim in DIMENSIONS
    )
    orphan_keys_df = materialize(
        except_distinct(foreign_keys_df.drop(FACT_KEY).dropna(), dimension_keys_df)
    )
    return skew_join(foreign_keys_df, orphan_keys_df, orphan_keys_df.columns)


def find_invalid_histories(versions_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Find business keys with overlaps, gaps, inverted dates or not exactly one current version."""
    with_next_df = version_ordering(dimension).with_next(
        filter_valid_business_keys(versions_df, dimension), ["effectivedate"]
    )
    end_date = F.col("enddate")
    next_start_date = F.col("next.effectivedate")
    history_stats_df = with_next_df.groupBy(dimension.owner).agg(
        F.count("*").alias("versions"),
        F.count_if("iscurrent").alias("current_rows"),
        F.count_if(end_date > next_start_date).alias("overlap_count"),
        F.count_if(end_date < next_start_date).alias("gap_count"),
        F.count_if(end_date < F.col("effectivedate")).alias("inverted_count"),
    )
    return history_stats_df.where(
        "current_rows != 1 OR overlap_count + gap_count + inverted_count > 0"
    )
