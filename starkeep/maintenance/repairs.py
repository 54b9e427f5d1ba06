"""Dimension repairs for deleted customers, duplicate members and invalid SCD2 history.

When a repair merges dimension rows, the facts are rekeyed first. Rekeyed facts are valid against
both the old and the new dimension, so an interrupted repair is safe to rerun.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkeep.functions.measures import sums
from starkeep.model import (
    CUSTOMER,
    CUSTOMER_ID,
    FACT,
    LOCATION,
    MEASURES,
    SERVICE,
    Dimension,
)
from starkeep.operators.groups import except_distinct
from starkeep.operators.joins import Lookup, join_lookups, skew_join
from starkeep.operators.scd2 import (
    close_versions,
    end_versions,
    filter_valid_business_keys,
    with_end_dates,
    version_ordering,
)
from starkeep.operators.sequences import MAX
from starkeep.plans.warehouse import Warehouse
from starkeep.session import run_concurrently
from starkeep.sources.scratch import Store, materialize, scratch_tables


def close_deleted_customers(
    warehouse: Warehouse, source: DataFrame, run_date: date
) -> DataFrame:
    """Close and return the current versions of customers deleted from the source."""
    table = warehouse.table(CUSTOMER.table)
    versions = table.read()
    current = filter_valid_business_keys(versions, CUSTOMER).where("iscurrent")
    deleted_ids = materialize(except_distinct(current.select(CUSTOMER_ID), source))
    if not deleted_ids.isEmpty():
        table.rewrite(close_versions(versions, deleted_ids, CUSTOMER, run_date))
    return end_versions(skew_join(current, deleted_ids, [CUSTOMER_ID]), run_date)


def _rekey_facts(facts: DataFrame, key_mappings: dict[str, DataFrame]) -> DataFrame:
    """Replace each mapped foreign key with its `survivor`, flagging those facts as `rekeyed`."""
    survivor_columns = {key: f"surviving_{key}" for key in key_mappings}
    lookups = [
        Lookup(key_mappings[key].withColumnRenamed("survivor", name), [key])
        for key, name in survivor_columns.items()
    ]
    return (
        join_lookups(facts, lookups)
        .withColumns(
            {key: F.coalesce(name, key) for key, name in survivor_columns.items()}
        )
        .withColumn("rekeyed", F.coalesce(*survivor_columns.values()).isNotNull())
        .drop(*survivor_columns.values())
    )


def deduplicate_members(dim_rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per member, with its highest surrogate key and its row count as `copies`."""
    return dim_rows.groupBy(*dimension.member_columns).agg(
        F.max(dimension.key).alias(dimension.key), F.count("*").alias("copies")
    )


def with_surviving_member(dim_rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each key to its member's highest key (`survivor`), flagging duplicates as `repeated`."""
    key = dimension.key
    columns = dimension.member_columns
    duplicates = deduplicate_members(dim_rows, dimension).where("copies > 1")
    joined = skew_join(
        dim_rows,
        duplicates.withColumnRenamed(key, "highest"),
        columns,
        "left",
        null_safe=columns,
    )
    return joined.selectExpr(
        key, f"coalesce(highest, {key}) AS survivor", "highest IS NOT NULL AS repeated"
    )


def _get_duplicate_key_mapping(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Map each duplicate member's key to the `survivor` key that replaces it."""
    keys = with_surviving_member(warehouse.read(dimension.table), dimension)
    return materialize(
        keys.where(F.col(dimension.key) != F.col("survivor")).drop("repeated")
    )


def _deduplicate_dimension_table(warehouse: Warehouse, dimension: Dimension) -> None:
    table = warehouse.table(dimension.table)
    table.rewrite(deduplicate_members(table.read(), dimension))


def drop_fanout_duplicates(
    facts: DataFrame, locations: DataFrame, store: Store
) -> DataFrame:
    """Drop duplicate facts caused by join fan-out on locations with multiple surrogate keys.

    `locations` comes from `with_surviving_member`. Among facts that differ only in which key of a
    location they use, keep those under the most frequent key, breaking ties by lowest key.
    Identical facts under one key are legitimate. Returns `facts` itself if nothing is dropped.
    """
    match_columns = [CUSTOMER.key, SERVICE.key, *MEASURES]
    candidates = skew_join(facts, locations.where("repeated"), [LOCATION.key])
    counts = candidates.groupBy("survivor", *match_columns, LOCATION.key).count()
    window = Window.partitionBy("survivor", *match_columns).orderBy(
        F.desc("count"), LOCATION.key
    )
    ranked = counts.select(
        *match_columns, LOCATION.key, F.row_number().over(window).alias("_rank")
    )
    duplicates = store(ranked.where("_rank > 1"))
    if duplicates.isEmpty():
        return facts
    joined = skew_join(
        facts,
        duplicates,
        [*match_columns, LOCATION.key],
        "left",
        null_safe=match_columns,
    )
    return joined.where("_rank IS NULL").drop("_rank")


def deduplicate_fact_table(warehouse: Warehouse) -> DataFrame:
    """Remove any fan-out duplicates from the fact table, and return the remaining facts."""
    table = warehouse.table(FACT)
    with scratch_tables(warehouse.spark) as store:
        locations = store(
            with_surviving_member(warehouse.read(LOCATION.table), LOCATION)
        )
        deduplicated = drop_fanout_duplicates(facts := table.read(), locations, store)
        return facts if deduplicated is facts else table.rewrite(deduplicated)


def merge_duplicate_members(warehouse: Warehouse) -> DataFrame:
    """Deduplicate locations and services, keeping the highest key of each, and rekey the facts.

    Returns all facts, with a `rekeyed` flag on those that changed.
    """
    spark = warehouse.spark
    facts = warehouse.table(FACT)
    locations, services = run_concurrently(
        spark,
        lambda: _get_duplicate_key_mapping(warehouse, LOCATION),
        lambda: _get_duplicate_key_mapping(warehouse, SERVICE),
    )
    rekeyed = _rekey_facts(
        facts.read(), {LOCATION.key: locations, SERVICE.key: services}
    )
    facts.rewrite(rekeyed)
    run_concurrently(
        spark,
        lambda: _deduplicate_dimension_table(warehouse, LOCATION),
        lambda: _deduplicate_dimension_table(warehouse, SERVICE),
    )
    return rekeyed


def with_surviving_version(history: DataFrame) -> DataFrame:
    """Add `survivor`, the first key in each run of a customer's consecutive identical versions."""
    versions = filter_valid_business_keys(history, CUSTOMER).drop(
        "enddate", "iscurrent"
    )
    ordering = version_ordering(CUSTOMER)
    is_run_start = ~F.struct(*CUSTOMER.attributes).eqNullSafe(F.col("previous"))
    run_start = F.when(is_run_start, F.struct(*ordering.order))
    lagged = ordering.with_previous(versions, CUSTOMER.attributes)
    runs = ordering.with_running(lagged, MAX, run_start=run_start)
    return runs.select(
        *versions.columns, F.col("run_start")[CUSTOMER.key].alias("survivor")
    )


def rebuild_scd2_history(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the surviving versions with contiguous validity, plus rows with a null customer id."""
    survivors = runs.where(F.col(CUSTOMER.key) == F.col("survivor"))
    with_next_date = version_ordering(CUSTOMER).with_next(survivors, ["effectivedate"])
    contiguous = with_end_dates(with_next_date, F.col("next.effectivedate")).select(
        *history.columns
    )
    return contiguous.unionByName(history.where(F.isnull(CUSTOMER_ID)))


def repair_customer_history(warehouse: Warehouse) -> DataFrame:
    """Merge redundant versions, make each customer's validity contiguous, and rekey the facts.

    Returns the repaired versions with counts of their original rows (`merged_rows`) and `facts`.
    """
    key = CUSTOMER.key
    dimension = warehouse.table(CUSTOMER.table)
    facts = warehouse.table(FACT)
    history = dimension.read()
    runs = materialize(with_surviving_version(history))
    key_mapping = runs.where(F.col(key) != F.col("survivor")).select(key, "survivor")
    rekeyed = facts.rewrite(_rekey_facts(facts.read(), {key: key_mapping}))
    repaired = dimension.rewrite(rebuild_scd2_history(history, runs))

    indicators = runs.selectExpr(
        f"survivor AS {key}", "1 AS merged_rows", "0 AS facts"
    ).unionByName(rekeyed.selectExpr(key, "0 AS merged_rows", "1 AS facts"))
    version_counts = indicators.groupBy(key).agg(*sums("merged_rows", "facts"))
    return filter_valid_business_keys(repaired, CUSTOMER).join(version_counts, key)
