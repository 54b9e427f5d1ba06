"""Register stored tables in the SQL catalog as external tables and views that never own data."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import SparkSession

from starkeep.functions.text import normalize_column_name, sql_name, sql_string
from starkeep.model import Schema, ddl
from starkeep.sources.folders import Folder
from starkeep.sources.keyed_table import KeyedTable
from starkeep.sources.landing import CSV_READ_OPTIONS, LandingZone
from starkeep.sources.table import Table


def ensure_namespace(spark: SparkSession, namespace: str, folder: Folder) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {sql_string(folder.uri)}"
    )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _create_external_table(
    spark: SparkSession, name: str, schema: Schema, uri: str
) -> None:
    table_type = _get_table_type(spark, name)
    if table_type == "EXTERNAL":
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(uri)}")
        return
    if table_type == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    spark.sql(
        f"CREATE TABLE {name} ({ddl(schema)}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION {sql_string(uri)}"
    )


def register_table(table: Table, name: str) -> None:
    """Create the catalog table `name` if it is missing, and point it at the current version.

    An external table has a single location and cannot merge changes on read. A clone, or a keyed
    table with changes, is therefore registered as a view over one table per shared path and one for
    its own loads. Fails if `name` is an existing managed table, since that table owns other data.
    """
    spark = table.spark
    version = table.current_version()
    shared_uris = table.cloned_loads()
    version.create()
    has_changes = isinstance(table, KeyedTable) and len(table.loads()) > 1
    if not shared_uris and not has_changes:
        _create_external_table(spark, name, table.schema, version.uri)
        return
    prefix, schema = (
        (f"{name}_log", table.log.schema) if has_changes else (name, table.schema)
    )
    backing_tables = {
        f"{prefix}_shared_{i}": uri for i, uri in enumerate(shared_uris, start=1)
    }
    backing_tables[f"{prefix}_added"] = version.uri
    for table_name, uri in backing_tables.items():
        _create_external_table(spark, table_name, schema, uri)
    query = " UNION ALL ".join(
        f"SELECT * FROM {table_name}" for table_name in backing_tables
    )
    if has_changes:
        subquery = f"(SELECT * FROM ({query}) WHERE {{}})".format
        query = table.merged_sql(
            subquery("coalesce(_revision, 0) = 0"), subquery("_revision > 0")
        )
    _replace_view(spark, name, query)


def register_landing_zone(zone: LandingZone, namespace: str, name: str) -> None:
    """Register new batches in the catalog and expose all their columns through the view `name`.

    Batches with the same header become partitions of one external CSV table. The view unions these
    tables by normalized column name, filling missing columns with nulls.
    """
    spark = zone.spark
    table_rows = spark.sql(
        f"SHOW TABLES IN {namespace} LIKE '{name}_layout_*'"
    ).collect()
    tables = [f"{namespace}.{row.tableName}" for row in table_rows]
    registered = [
        row[0]
        for table in tables
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    ]
    batch_ids_by_schema = defaultdict(list)
    for batch in zone.batches(
        without={spec.removeprefix("batch_id=") for spec in registered}
    ):
        batch_ids_by_schema[ddl(batch.schema)].append(batch.batch_id)

    options = ", ".join(
        f"{key} {sql_string(value)}" for key, value in CSV_READ_OPTIONS.items()
    )
    root = zone.folder.uri
    for schema_ddl, batch_ids in batch_ids_by_schema.items():
        table = (
            f"{namespace}.{name}_layout_{sha256(schema_ddl.encode()).hexdigest()[:12]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}, batch_id string) USING csv "
            f"OPTIONS ({options}) PARTITIONED BY (batch_id) LOCATION {sql_string(root)}"
        )
        tables = list(dict.fromkeys([*tables, table]))
        _replace_view(spark, f"{namespace}.{name}", _union_by_name_sql(spark, tables))
        partitions = " ".join(
            f"PARTITION (batch_id = '{batch_id}') LOCATION {sql_string(f'{root}/{batch_id}')}"
            for batch_id in batch_ids
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")


def _union_by_name_sql(spark: SparkSession, tables: list[str]) -> str:
    column_maps = {
        table: {
            normalize_column_name(column): sql_name(column)
            for column in spark.table(table).columns
        }
        for table in tables
    }
    names = dict.fromkeys(name for columns in column_maps.values() for name in columns)

    def build_select(table: str) -> str:
        columns = (
            f"{column_maps[table].get(name, 'NULL')} AS {sql_name(name)}"
            for name in names
        )
        return f"SELECT {', '.join(columns)} FROM {table}"

    return " UNION ALL ".join(map(build_select, tables))


def _replace_view(spark: SparkSession, name: str, query: str) -> None:
    if _get_table_type(spark, name) == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
