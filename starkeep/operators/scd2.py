"""Operators for type 2 slowly changing dimensions (SCD2).

A version is valid from `effectivedate` (inclusive) to `enddate` (exclusive). Corrupt tables may
have several current versions per business key; the one with the highest surrogate key is used.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.text import concat_matching_names
from starkeep.model import MODIFIED_AT, Dimension
from starkeep.operators.groups import max_row_per_group
from starkeep.operators.joins import skew_join
from starkeep.operators.sequences import Ordering

OPEN_END_DATE = date(9999, 12, 31)


def filter_valid_business_keys(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Drop rows with a null business key, if the dimension defines one."""
    return df.where(F.isnotnull(dimension.owner)) if dimension.owner else df


def version_ordering(dimension: Dimension) -> Ordering:
    """Order each business key's versions by effective date, then surrogate key.

    Each chunk contains at most 65,536 versions.
    """
    chunk = F.struct("effectivedate", F.shiftright(dimension.key, 16))
    return Ordering([dimension.owner], ["effectivedate", dimension.key], chunk)


def detect_changes(
    records: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Compare each business key's latest record with its current version using null-safe equality.

    Returns the business key, the record's attributes, the version's surrogate key, `change`
    ('new', 'changed' or 'unchanged') and, for changed rows, the names of the `changed_columns`.
    """
    business_key = dimension.owner
    surrogate_key = dimension.key
    attributes = dimension.attributes
    latest = max_row_per_group(
        filter_valid_business_keys(records, dimension),
        [business_key],
        [MODIFIED_AT, *attributes],
    )
    current = max_row_per_group(
        filter_valid_business_keys(versions, dimension).where("iscurrent"),
        [business_key],
        [surrogate_key],
    )
    stored = current.select(
        business_key, surrogate_key, F.struct(*attributes).alias("stored")
    )

    changed_columns = concat_matching_names(
        {name: ~F.col(name).eqNullSafe(F.col(f"stored.{name}")) for name in attributes}
    )
    change_type = (
        F.when(F.isnull(surrogate_key), "new")
        .when(changed_columns != "", "changed")
        .otherwise("unchanged")
    )
    return latest.join(stored, business_key, "left").select(
        business_key,
        *attributes,
        surrogate_key,
        change_type.alias("change"),
        F.when(change_type == "changed", changed_columns).alias("changed_columns"),
    )


def open_versions(df: DataFrame, effective_date: date) -> DataFrame:
    """Mark all rows as current versions starting on `effective_date`."""
    return df.withColumns(
        {
            "effectivedate": F.lit(effective_date),
            "enddate": F.lit(OPEN_END_DATE),
            "iscurrent": F.lit(True),
        }
    )


def end_versions(versions: DataFrame, end_date: date) -> DataFrame:
    """Expire all the given versions on `end_date`."""
    return versions.withColumns({"enddate": F.lit(end_date), "iscurrent": F.lit(False)})


def close_versions(
    versions: DataFrame, business_keys: DataFrame, dimension: Dimension, end_date: date
) -> DataFrame:
    """Expire the current versions of `business_keys` on `end_date`, leaving other rows unchanged.

    `business_keys` must not contain duplicates.
    """
    keys_to_expire = business_keys.select(dimension.owner, F.lit(True).alias("_listed"))
    should_expire = F.col("iscurrent") & F.isnotnull("_listed")
    validity_columns = {
        "enddate": F.when(should_expire, F.lit(end_date)).otherwise(F.col("enddate")),
        "iscurrent": F.col("iscurrent") & ~should_expire,
    }
    joined = skew_join(versions, keys_to_expire, [dimension.owner], "left")
    return joined.withColumns(validity_columns).drop("_listed")


def with_end_dates(versions: DataFrame, next_start: Column) -> DataFrame:
    """Set each version's end date to `next_start`; versions with no successor are current."""
    return versions.withColumns(
        {
            "enddate": F.coalesce(next_start, F.lit(OPEN_END_DATE)),
            "iscurrent": next_start.isNull(),
        }
    )


def with_string_dates(versions: DataFrame) -> DataFrame:
    """Cast validity dates to yyyy-MM-dd strings for tools that cannot represent `OPEN_END_DATE`."""
    return versions.withColumns(
        {name: F.col(name).cast("string") for name in ("effectivedate", "enddate")}
    )
