"""Erase the accounts that were deleted at the source from every storage layer.

Published files are immutable, and old table versions would keep erased rows readable. Erasure
therefore writes a new warehouse with no history, after which the old one can be decommissioned.

An *account* is a normalized customer id: spaces trimmed and ASCII letters upper-cased. Null and
blank ids have no account.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.functions.text import ascii_upper
from starkeep.model import (
    CONTROL,
    CUSTOMER,
    CUSTOMER_ID,
    FACT,
    LANDING,
    LANDING_FILES,
    LOCATION,
    SERVICE,
    SOURCE,
    STAGING,
)
from starkeep.operators.groups import union_all
from starkeep.operators.joins import Lookup, join_lookups, skew_join
from starkeep.plans.warehouse import Warehouse
from starkeep.session import run_concurrently
from starkeep.sources.csv_files import numbered_values, drop_records
from starkeep.sources.datasets import TableReader
from starkeep.sources.scratch import Store, materialize, scratch_tables

# Maps each layer that holds customer ids to the report column that counts its erased rows.
_ERASED_COUNT_COLUMNS = {
    LANDING_FILES: "file_records",
    LANDING: "landing_rows",
    STAGING: "staging_rows",
    CUSTOMER.table: "dim_customer_rows",
    SERVICE.table: "dim_service_rows",
}
_TABLES = [name for name in _ERASED_COUNT_COLUMNS if name != LANDING_FILES]


def erase_deleted_accounts(read: TableReader, target: Warehouse) -> DataFrame:
    """Copy every layer to the empty `target`, excluding accounts missing from the source.

    A fact is erased with its customer version or, failing that, its service row. The copies are
    verified, and the returned report counts erased rows per account and layer. The report contains
    account ids, so it is not stored in `target`.
    """
    if target.folder.names():
        raise FileExistsError(
            f"{target.root} is not empty, and could hold rows to be erased."
        )
    with scratch_tables(target.spark) as store:
        file_accounts = store(_extract_file_accounts(read(LANDING_FILES)))
        deleted = store(_find_deleted_accounts(read(SOURCE), read, file_accounts))
        accounts = deleted.select("account", F.col("account").alias("erased"))
        flagged = {
            name: skew_join(_with_account(read(name)), accounts, ["account"], "left")
            for name in _TABLES
        }
        flagged[FACT] = _flag_erased_facts(read(FACT), flagged, store)
        copies = {name: df.where("erased IS NULL") for name, df in flagged.items()}
        copies |= {name: read(name) for name in (CONTROL, LOCATION.table)}
        to_erase = file_accounts.join(deleted, "account", "left_semi")
        copies[LANDING_FILES] = _erase_file_records(
            read(LANDING_FILES), to_erase, store
        )
        run_concurrently(
            target.spark,
            *(partial(target.table(name).replace, copies[name]) for name in copies),
        )

        target_file_accounts = _extract_file_accounts(target.read(LANDING_FILES))
        remaining_accounts = _find_deleted_accounts(
            read(SOURCE), target.read, target_file_accounts
        )
        remaining_facts = _flag_erased_facts(target.read(FACT), flagged, store).where(
            "erased IS NOT NULL"
        )
        if not all(
            run_concurrently(
                target.spark, remaining_accounts.isEmpty, remaining_facts.isEmpty
            )
        ):
            raise RuntimeError(f"{target.root} still holds deleted accounts.")
        facts_by_account = flagged[FACT].groupBy(F.col("erased").alias("account"))
        fact_counts = facts_by_account.agg(F.count("*").alias("fact_rows"))
        return materialize(deleted.join(fact_counts, "account", "left").fillna(0))


def _normalize_account_id(customer_id: Column) -> Column:
    return F.nullif(ascii_upper(F.trim(customer_id)), F.lit(""))


def _with_account(df: DataFrame) -> DataFrame:
    return df.withColumn("account", _normalize_account_id(F.col(CUSTOMER_ID)))


def _extract_file_accounts(files: DataFrame) -> DataFrame:
    """Return `file_path`, `number` and `account` of CSV records with an account, even if ragged."""
    ids = numbered_values(files, CUSTOMER_ID)
    return ids.select(
        "file_path", "number", _normalize_account_id(F.col("value")).alias("account")
    ).dropna()


def _find_deleted_accounts(
    source: DataFrame, read: TableReader, file_accounts: DataFrame
) -> DataFrame:
    """Return accounts present in any layer but not in the source, with row counts per layer."""
    layers = {name: _with_account(read(name)) for name in _TABLES}
    layers |= {LANDING_FILES: file_accounts, SOURCE: _with_account(source)}
    accounts = union_all(
        layers[name].select("account", F.lit(name).alias("layer")) for name in layers
    )
    count_exprs = (
        F.count_if(F.col("layer") == name).alias(_ERASED_COUNT_COLUMNS.get(name, name))
        for name in layers
    )
    counts = accounts.dropna().groupBy("account").agg(*count_exprs)
    return counts.where(F.col(SOURCE) == 0).select(
        "account", *_ERASED_COUNT_COLUMNS.values()
    )


def _flag_erased_facts(
    facts: DataFrame, flagged: dict[str, DataFrame], store: Store
) -> DataFrame:
    """Add `erased`, the account of the first erased dimension row that a fact references."""
    lookups = []
    for dimension in CUSTOMER, SERVICE:
        erased_keys = flagged[dimension.table].select(dimension.key, "erased").dropna()
        lookups.append(
            Lookup(
                store(erased_keys.toDF(dimension.key, dimension.table)), [dimension.key]
            )
        )
    return join_lookups(facts, lookups).withColumn(
        "erased", F.coalesce(CUSTOMER.table, SERVICE.table)
    )


def _erase_file_records(
    files: DataFrame, to_erase: DataFrame, store: Store
) -> DataFrame:
    """Remove the `to_erase` records from each file's CSV text. Other files are unchanged."""
    per_file = store(
        to_erase.groupBy("file_path").agg(F.collect_list("number").alias("lost"))
    )
    filtered_text = F.when(
        F.isnotnull("lost"), drop_records(F.col("csv_text"), F.col("lost"))
    )
    joined = files.join(per_file, "file_path", "left")
    return joined.withColumn("csv_text", F.coalesce(filtered_text, "csv_text"))
