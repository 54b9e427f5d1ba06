"""Build a cleansed copy of staging: normalize text, null out invalid numbers and deduplicate."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.measures import is_finite
from starkeep.functions.text import normalize_nfc
from starkeep.model import STAGING_SCHEMA
from starkeep.operators.copies import aggregate_records
from starkeep.operators.groups import top_n_per_group
from starkeep.operators.joins import Lookup, join_lookups
from starkeep.session import run_concurrently
from starkeep.sources.scratch import Store, scratch_tables
from starkeep.sources.table import replace_table

_STRING_COLUMNS = [name for name, dtype in STAGING_SCHEMA.items() if dtype == "string"]
_VALUE_CONSTRAINTS = {
    **dict.fromkeys(("tenure", "monthlycharges", "totalcharges", "cltv"), ">= 0"),
    "churn_value": "IN (0, 1)",
    "churn_score": "BETWEEN 0 AND 100",
    "latitude": "BETWEEN -90 AND 90",
    "longitude": "BETWEEN -180 AND 180",
}


def cleanse(staging_df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with cleansed, deduplicated records, counting occurrences in `copies`.

    Strings are trimmed, normalized to Unicode NFC and set to null if empty. Values in a column
    that then differ only in case are standardized to the most frequent variant, with ties broken
    by ascending sort order.
    """
    trimmed_df = staging_df.withColumns(
        {name: F.nullif(F.trim(name), F.lit("")) for name in _STRING_COLUMNS}
    )
    with scratch_tables(staging_df.sparkSession) as store:
        corrections_df = _corrections(trimmed_df, store)
        columns_to_correct = [
            row.name for row in corrections_df.select("name").distinct().collect()
        ]

        def build_lookup(name: str) -> Lookup:
            mapping_df = corrections_df.where(corrections_df.name == name).drop("name")
            return Lookup(store(mapping_df.toDF(name, f"_usual_{name}")), [name])

        jobs = (partial(build_lookup, name) for name in columns_to_correct)
        cleansed_df = (
            join_lookups(trimmed_df, run_concurrently(staging_df.sparkSession, *jobs))
            .withColumns(
                {
                    name: F.coalesce(f"_usual_{name}", name)
                    for name in columns_to_correct
                }
            )
            .withColumns({name: _null_if_invalid(name) for name in _VALUE_CONSTRAINTS})
        )
        records_df = store(cleansed_df.select(*STAGING_SCHEMA))
        occurrence_count = F.count("*").alias("copies")
        return replace_table(
            aggregate_records(records_df, records_df.columns, occurrence_count), path
        )


def _null_if_invalid(name: str) -> Column:
    return F.when(
        is_finite(name) & F.expr(f"{name} {_VALUE_CONSTRAINTS[name]}"), F.col(name)
    )


def _corrections(trimmed_df: DataFrame, store: Store) -> DataFrame:
    """Map column `name` and `value` to the canonical form (`usual`), omitting unchanged values."""
    value_counts_df = (
        trimmed_df.unpivot([], _STRING_COLUMNS, "name", "value")
        .dropna()
        .groupBy("name", "value")
        .count()
    )
    normalized_df = value_counts_df.withColumn("usual", normalize_nfc("value"))
    normalized_df = store(normalized_df.withColumn("folded", F.lower("usual")))
    variant_counts_df = normalized_df.groupBy("name", "folded", "usual").agg(
        F.sum("count").alias("uses")
    )
    canonical_df = top_n_per_group(
        variant_counts_df, ["name", "folded"], [F.desc("uses"), "usual"], 1, "_rank"
    )
    corrections_df = (
        normalized_df.drop("usual")
        .join(canonical_df, ["name", "folded"])
        .where("value != usual")
    )
    return store(corrections_df.select("name", "value", "usual"))
