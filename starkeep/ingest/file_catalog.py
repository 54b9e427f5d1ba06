"""Track which CSV files in a folder have been processed, so that each run reads only new ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.ingest.crawl import column_names, parse_landed_rows, ragged_records
from starkeep.model import STAGING
from starkeep.operators.groups import union_all
from starkeep.plans.staging import append_to_quarantine, stage_landing
from starkeep.plans.warehouse import Warehouse
from starkeep.session import run_concurrently
from starkeep.sources.csv_files import list_files, read_csv_folder
from starkeep.sources.folders import Folder
from starkeep.sources.scratch import Store, scratch_tables
from starkeep.sources.table import Table

_FILE_SCHEMA = {
    "root": "string",
    "file_path": "string",
    "header": "array<string>",
    "crawl": "int",
}
_MALFORMED_SCHEMA = {
    "file_path": "string",
    "header": "array<string>",
    "fields": "array<string>",
}


class FileCatalog:
    """A persistent table definition over landed CSV files, which are never moved or modified.

    Each file's path, header and crawl number are stored under the warehouse root, so any later
    session can open the table from this metadata alone.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.files = Table(spark, path, _FILE_SCHEMA)

    def new_chunks(self, root: str, store: Store) -> DataFrame | None:
        """Return chunks of the files under `root` not yet in the catalog, or None if none are new.

        Files are identified by path. A known file is re-read only if its modification time is at
        or after that of the oldest new file.
        """
        new_files = store(
            list_files(self.spark, root).join(
                self._below(root), "file_path", "left_anti"
            )
        )
        min_modified = new_files.agg(F.min("modified")).first()[0]
        if min_modified is None:
            return None
        recent_chunks = read_csv_folder(
            self.spark, root, modified_from=min_modified, store=store
        )
        return recent_chunks.join(new_files, "file_path", "left_semi")

    def add(self, root: str, chunks: DataFrame) -> None:
        """Add any new files in `chunks` to the catalog under the next crawl number."""
        files = chunks.select("file_path", "header").distinct()
        metadata = {
            "root": Folder(self.spark, root).uri,
            "crawl": len(self.files.loads()) + 1,
        }
        new_files = files.join(self._below(root), "file_path", "left_anti")
        self.files.append_if_any(
            new_files.withColumns({name: F.lit(metadata[name]) for name in metadata})
        )

    def crawl(self, root: str) -> None:
        """Add the new files under `root` and their columns. A no-op if there are no new files."""
        with scratch_tables(self.spark) as store:
            if (chunks := self.new_chunks(root, store)) is not None:
                self.add(root, chunks)

    def columns(self) -> DataFrame:
        """Return each `column_name` in any header, with the `first_crawl` that found it."""
        columns_df = self.files.read().select(
            F.explode("header").alias("column_name"), "crawl"
        )
        return columns_df.groupBy("column_name").agg(
            F.min("crawl").alias("first_crawl")
        )

    def register(self, view: str) -> DataFrame:
        """Register `view` over the well-formed records of all known files, with string columns."""
        files = self.files.read()
        roots = [row.root for row in files.select("root").distinct().collect()]
        null_records = F.lit(None).cast("array<string>").alias("records")
        chunk_dfs = [
            read_csv_folder(self.spark, root).join(
                self._below(root), "file_path", "left_semi"
            )
            for root in roots
        ]
        chunks = union_all(
            chunk_dfs or [files.select("file_path", "header", null_records)]
        )
        parse_landed_rows(chunks, column_names(self.columns())).createOrReplaceTempView(
            view
        )
        return self.spark.table(view)

    def profile(self, view: str) -> DataFrame:
        """Return the record count, non-null count, minimum and maximum per batch and column."""
        table = self.register(view)
        names = column_names(self.columns())
        aliases = [f"c{i}" for i in range(len(names))]
        unpivoted_df = table.toDF("file_path", "batch_id", *aliases).select(
            "batch_id",
            F.posexplode(F.array(*aliases).cast("array<string>")).alias(
                "slot", "value"
            ),
        )
        measures = {"records": "count(*)", "filled": "count(value)"}
        measures |= {"min_value": "min(value)", "max_value": "max(value)"}
        return (
            unpivoted_df.groupBy("batch_id", "slot")
            .agg(*(F.expr(measure).alias(name) for name, measure in measures.items()))
            .withColumn(
                "column_name", F.get(F.lit(names).cast("array<string>"), "slot")
            )
            .join(self.columns(), "column_name")
            .select("batch_id", "column_name", "first_crawl", *measures)
        )

    def _below(self, root: str) -> DataFrame:
        return self.files.read().where(F.col("root") == Folder(self.spark, root).uri)


def crawled_files(warehouse: Warehouse) -> FileCatalog:
    """Return the catalog of crawled files, which can be queried with SQL."""
    return FileCatalog(warehouse.spark, f"{warehouse.root}/crawled_files")


def prepare_staging_input(
    warehouse: Warehouse, chunks: DataFrame, store: Store
) -> DataFrame:
    """Parse materialized chunks into staging input and quarantine malformed records.

    Staging scans its input more than once, so the parsed records are materialized too.
    """
    quarantine = Table(
        warehouse.spark, f"{warehouse.root}/quarantine_ragged", _MALFORMED_SCHEMA
    )
    parsed_df, _ = run_concurrently(
        warehouse.spark,
        lambda: store(parse_landed_rows(chunks)),
        lambda: append_to_quarantine(
            quarantine, ragged_records(chunks), F.col("file_path")
        ),
    )
    return parsed_df


def stage_files(warehouse: Warehouse, chunks: DataFrame) -> DataFrame:
    """Stage the new records from materialized chunks and return the appended rows."""
    with scratch_tables(warehouse.spark) as store:
        return stage_landing(warehouse, prepare_staging_input(warehouse, chunks, store))


def stage_new_files(warehouse: Warehouse, root: str) -> DataFrame:
    """Crawl and stage the files under `root` not yet fully loaded, and return the new records."""
    loaded_catalog = FileCatalog(warehouse.spark, f"{warehouse.root}/loaded_files")
    with scratch_tables(warehouse.spark) as store:
        if (chunks := loaded_catalog.new_chunks(root, store)) is None:
            return warehouse.table(STAGING).read([])
        chunks = store(chunks)
        crawled_files(warehouse).add(root, chunks)
        staged_df = stage_files(warehouse, chunks)
        loaded_catalog.add(root, chunks)
        return staged_df
