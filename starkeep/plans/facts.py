"""Load one fact per staged record, quarantining unmatched records with a rejection reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkeep.functions.text import concat_matching_names
from starkeep.model import (
    CUSTOMER,
    CUSTOMER_ID,
    DIMENSIONS,
    FACT,
    FACT_INPUTS,
    FACT_KEY,
    FACT_QUARANTINE,
    FACT_STAGING,
    LOCATION,
    SCHEMAS,
    SERVICE,
    Dimension,
)
from starkeep.operators.copies import repartition_by_row_count
from starkeep.operators.groups import union_all
from starkeep.operators.joins import (
    Lookup,
    build_tiered_lookup,
    find_hot_keys,
    fits_broadcast,
    coalesce_if_small,
    has_frequent_key,
    join_lookups,
)
from starkeep.operators.numbering import (
    add_checkpoint_row_numbers,
    add_parquet_row_numbers,
)
from starkeep.operators.scd2 import filter_valid_business_keys
from starkeep.operators.stamps import stamped_after
from starkeep.plans.dimensions import next_surrogate_key, prefilter_dimension
from starkeep.plans.warehouse import Warehouse
from starkeep.plans.watermarks import max_marker_timestamp, marked_stamp
from starkeep.session import run_concurrently
from starkeep.sources.datasets import TableReader
from starkeep.sources.scratch import checkpoint


def resolve_keys(records: DataFrame, read: TableReader) -> DataFrame:
    """Look up the surrogate keys of each record's current customer version, location and service.

    Unmatched keys are null. Locations and services are joined on all their attributes. If several
    rows match, the highest key is used, so a lookup never duplicates a record.
    """
    versions = prefilter_dimension(
        records, read(CUSTOMER.table).where("iscurrent"), CUSTOMER
    )
    services = prefilter_dimension(records, read(SERVICE.table), SERVICE)
    location_lookup = _dimension_lookup(
        LOCATION, read(LOCATION.table), LOCATION.member_columns
    )
    account_lookups = _account_lookups(versions, services)
    hot_keys = find_hot_keys(records, [location_lookup, *account_lookups])
    add_location_key = build_tiered_lookup(records, location_lookup, hot_keys)
    if fits_broadcast(services):
        return join_lookups(add_location_key(records), account_lookups, hot_keys)

    customer_ids = union_all(
        df.select(CUSTOMER_ID) for df in (records, versions, services)
    )
    is_skewed = has_frequent_key(customer_ids, [CUSTOMER_ID])
    skewed_lookups = _account_lookups(
        versions.where(is_skewed), services.where(is_skewed)
    )
    non_skewed_result = _with_account_keys(
        add_location_key(records.where(~is_skewed)),
        versions.where(~is_skewed),
        services.where(~is_skewed),
        customer_ids.count(),
    )
    return non_skewed_result.unionByName(
        join_lookups(
            add_location_key(records.where(is_skewed)), skewed_lookups, hot_keys
        )
    )


def _dimension_lookup(
    dimension: Dimension, dimension_df: DataFrame, join_keys: Sequence[str]
) -> Lookup:
    lookup_df = (
        coalesce_if_small(dimension_df)
        .groupBy(*join_keys)
        .agg(F.max(dimension.key).alias(dimension.key))
    )
    return Lookup(lookup_df, join_keys, null_safe=dimension.attributes)


def _account_lookups(versions: DataFrame, services: DataFrame) -> list[Lookup]:
    return [
        _dimension_lookup(CUSTOMER, versions, [CUSTOMER_ID]),
        _dimension_lookup(SERVICE, services, SERVICE.member_columns),
    ]


def _with_account_keys(
    records: DataFrame, versions: DataFrame, services: DataFrame, row_count: int
) -> DataFrame:
    """Add the same keys as joining `_account_lookups`, using a single shuffle on customer ID."""
    combined = union_all(
        [
            records.withColumn("_is_record", F.lit(True)),
            filter_valid_business_keys(versions, CUSTOMER).select(
                CUSTOMER_ID, CUSTOMER.key
            ),
            filter_valid_business_keys(services, SERVICE).select(
                *SERVICE.member_columns, SERVICE.key
            ),
        ]
    )
    combined = repartition_by_row_count(combined, CUSTOMER_ID, row_count)
    for surrogate_key, join_keys in (SERVICE.key, SERVICE.member_columns), (
        CUSTOMER.key,
        [CUSTOMER_ID],
    ):
        combined = combined.withColumn(
            surrogate_key, F.max(surrogate_key).over(Window.partitionBy(*join_keys))
        )
    return combined.where("_is_record").drop("_is_record")


def with_attributes(
    facts: DataFrame, read: TableReader, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Denormalize facts by left joining each dimension on its surrogate key.

    A column shared by several dimensions, such as the customer ID, is taken from the first.
    """
    lookups, columns = {}, list(facts.columns)
    for dimension in dimensions:
        members = read(dimension.table).drop(*({*columns} - {dimension.key}))
        lookups[dimension] = Lookup(members, [dimension.key])
        columns += members.drop(dimension.key).columns
    location_lookup = lookups.pop(LOCATION, None)
    if lookups.keys() == {CUSTOMER, SERVICE} and not any(
        fits_broadcast(lookup.table) for lookup in lookups.values()
    ):
        enriched = _with_account_attributes(
            facts, lookups[CUSTOMER].table, lookups[SERVICE].table
        )
    else:
        enriched = join_lookups(facts, [*lookups.values()])
    # Join locations last to keep their columns out of the other shuffles.
    if location_lookup:
        enriched = build_tiered_lookup(
            facts, location_lookup, find_hot_keys(facts, [location_lookup])
        )(enriched)
    return enriched.select(*columns)


def _with_account_attributes(
    facts: DataFrame, versions: DataFrame, services: DataFrame
) -> DataFrame:
    """Left join facts to the customer and service dimensions.

    Services are co-partitioned with the facts by customer key, so the facts are shuffled only once.
    """
    account_keys = [CUSTOMER.key, SERVICE.key]
    referenced_services = (
        facts.select(*account_keys).distinct().join(services, SERVICE.key)
    )
    is_skewed = has_frequent_key(facts, [CUSTOMER.key])
    lookups = {
        "_service": Lookup(referenced_services, account_keys, null_safe=[CUSTOMER.key]),
        "_version": Lookup(versions.where(F.isnotnull(CUSTOMER.key)), [CUSTOMER.key]),
    }
    packed_lookups = (
        lookup_df.select(
            *join_keys, F.struct(*lookup_df.drop(*join_keys).columns).alias(name)
        )
        for name, (lookup_df, join_keys, _) in lookups.items()
    )
    combined = union_all([facts.withColumn("_is_fact", F.lit(True)), *packed_lookups])
    combined = repartition_by_row_count(
        combined.where(~is_skewed), CUSTOMER.key, facts.count() + versions.count()
    )
    for name, lookup in lookups.items():
        combined = combined.withColumn(
            name, F.collect_list(name).over(Window.partitionBy(*lookup.on))
        )
    combined = combined.where("_is_fact").drop("_is_fact")
    for name in lookups:
        combined = combined.select("*", F.inline_outer(name)).drop(name)

    skewed_lookups = [
        lookup._replace(table=lookup.table.where(is_skewed))
        for lookup in lookups.values()
    ]
    return combined.unionByName(join_lookups(facts.where(is_skewed), skewed_lookups))


def resolve_dimension_keys(
    warehouse: Warehouse, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted and rejected records, both read from one checkpoint of the lookups."""
    missing_dimensions = concat_matching_names(
        {dimension.table: F.isnull(dimension.key) for dimension in DIMENSIONS}
    )
    attributes = F.struct(*LOCATION.attributes, *SERVICE.attributes)
    resolved = checkpoint(
        resolve_keys(records.select(*FACT_INPUTS), warehouse.read).select(
            *SCHEMAS[FACT_STAGING],
            missing_dimensions.alias("missing_dimensions"),
            F.when(missing_dimensions != "", attributes).alias("unmatched"),
        )
    )
    rejected = resolved.where("missing_dimensions != ''").select("*", "unmatched.*")
    return resolved.where("missing_dimensions = ''"), rejected


def _quarantine_rejected(
    warehouse: Warehouse, rejected: DataFrame, load_marker: str
) -> None:
    """Quarantine rejected records, skipping those already written by an interrupted attempt."""
    table = warehouse.table(FACT_QUARANTINE)
    if marked_stamp(load_marker):
        rejected = stamped_after(rejected, max_marker_timestamp(table))
    if load_marker not in table.marks() and not rejected.isEmpty():
        table.append(rejected, load_marker)


def append_facts(
    warehouse: Warehouse, records: DataFrame, load_marker: str
) -> DataFrame:
    """Append one fact per record whose three dimension keys resolve, and return the new facts.

    The quarantine is written first because committing the facts marks the load as complete.
    """
    spark = warehouse.spark
    table = warehouse.table(FACT)
    (accepted, rejected), first_key = run_concurrently(
        spark,
        lambda: resolve_dimension_keys(warehouse, records),
        lambda: next_surrogate_key(table, FACT_KEY),
    )
    (facts, row_count), _ = run_concurrently(
        spark,
        lambda: add_checkpoint_row_numbers(accepted, FACT_KEY, first_key),
        lambda: _quarantine_rejected(warehouse, rejected, load_marker),
    )
    return table.append(facts, load_marker) if row_count else table.read([])


def stage_facts(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Overwrite the fact staging table, which retains the customer ID, and the fact quarantine."""
    accepted, rejected = resolve_dimension_keys(warehouse, records)
    staged_facts, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(FACT_STAGING).replace(accepted),
        lambda: warehouse.table(FACT_QUARANTINE).replace(rejected),
    )
    return staged_facts


def rebuild_facts(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Overwrite the fact table via the fact staging table, restarting keys at 1."""
    return warehouse.table(FACT).replace(
        add_parquet_row_numbers(stage_facts(warehouse, records), FACT_KEY)
    )
