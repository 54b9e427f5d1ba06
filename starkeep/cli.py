"""Load, repair and query a customer churn warehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from starkeep.ingest.file_catalog import (
    prepare_staging_input,
    crawled_files,
    stage_new_files,
)
from starkeep.maintenance import repairs
from starkeep.maintenance.erasure import erase_deleted_accounts
from starkeep.maintenance.missed_rows import load_missed_facts, recover_missed_rows
from starkeep.maintenance.replay import replay_quarantine
from starkeep.maintenance.takeover import migrate_warehouse
from starkeep.model import LANDING, SCHEMAS, TARGETS
from starkeep.operators.groups import union_all
from starkeep.operators.stamps import stamped_after
from starkeep.plans import runs
from starkeep.plans.warehouse import Warehouse
from starkeep.queries import QUERIES
from starkeep.session import build_session
from starkeep.sources.csv_files import read_csv_folder
from starkeep.sources.datasets import table_reader
from starkeep.sources.jdbc import DatabaseTable
from starkeep.sources.landing import empty_strings_to_null
from starkeep.sources.scratch import Store, scratch_tables
from starkeep.sources.table import replace_table

Options = argparse.Namespace

_CRAWLED_VIEW = "crawled_files"


def _build_warehouse(options: Options) -> Warehouse:
    return Warehouse(
        build_session(options.master), options.warehouse, options.namespace
    )


def _build_source_reader(options: Options) -> runs.ChangeReader:
    spark = build_session(options.master)
    if not options.source.startswith("jdbc:"):
        return partial(stamped_after, spark.read.parquet(options.source))
    lines = options.properties.read_text().splitlines() if options.properties else []
    properties = dict(line.split("=", 1) for line in lines if "=" in line)
    return DatabaseTable(
        spark, options.source, options.table, properties, options.connections
    ).read


def _read_landed_rows(
    warehouse: Warehouse, options: Options, store: Store
) -> DataFrame:
    """The library's own batches have known headers, so Spark's CSV source can read them."""
    zone = warehouse.landing.folder
    batches = warehouse.landing.batches()
    if options.files or len(batches) < sum(
        name[0] not in "._" for name in zone.names()
    ):
        chunks = read_csv_folder(
            warehouse.spark, options.files or zone.path, store=store
        )
        return prepare_staging_input(warehouse, store(chunks), store)
    none = warehouse.table(LANDING).read([])
    return store(union_all([none, *(batch.read_text() for batch in batches)]))


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        replace_table(result, options.output)
    else:
        result.show(options.rows, truncate=40)


def refresh(options: Options) -> None:
    """Run the daily load, from the source to the facts."""
    runs.refresh(
        _build_warehouse(options), _build_source_reader(options), options.run_time
    )


def backfill(options: Options) -> None:
    """Replay past runs in order."""
    runs.backfill(
        _build_warehouse(options), _build_source_reader(options), options.run_times
    )


def extract(options: Options) -> None:
    """Land the source's changes as a CSV batch, for the next refresh to load."""
    runs.extract(
        _build_warehouse(options), _build_source_reader(options), options.run_time
    )


def crawl(options: Options) -> None:
    """Add new CSV files, and any new columns, to the SQL table crawled_files."""
    warehouse = _build_warehouse(options)
    crawled_files(warehouse).crawl(options.files or warehouse.landing.folder.path)


def load_files(options: Options) -> None:
    """Crawl, validate and load the new CSV files landed by another system."""
    warehouse = _build_warehouse(options)
    stage_new_files(warehouse, options.files or warehouse.landing.folder.path)
    runs.load_star(warehouse, options.run_time.date())


def full_build(options: Options) -> None:
    """Rebuild staging, the dimensions and the facts from all landed CSV files."""
    warehouse = _build_warehouse(options)
    with scratch_tables(warehouse.spark) as store:
        runs.full_build(
            warehouse,
            _read_landed_rows(warehouse, options, store),
            options.run_time.date(),
        )


def adopt(options: Options) -> None:
    """Start a warehouse from existing tables, without copying or changing their files."""
    _build_warehouse(options).adopt(options.data_dir, *SCHEMAS)


def takeover(options: Options) -> None:
    """Fill a warehouse with repaired and verified copies of the tables an older loader left."""
    warehouse = _build_warehouse(options)
    migrate_warehouse(table_reader(warehouse.spark, options.data_dir), warehouse)


def erase(options: Options) -> None:
    """Fill a new warehouse with copies of all layers, without accounts deleted at the source."""
    warehouse = _build_warehouse(options)
    read = table_reader(warehouse.spark, options.data_dir)
    _write_or_show(erase_deleted_accounts(read, warehouse), options)


def repair(options: Options) -> None:
    """Remove doubled facts, merge repeated dimension rows and mend the customer history."""
    warehouse = _build_warehouse(options)
    repairs.deduplicate_fact_table(warehouse)
    repairs.merge_duplicate_members(warehouse)
    repairs.repair_customer_history(warehouse)
    warehouse.register()


def replay(options: Options) -> None:
    """Turn quarantined records into facts, adding the dimension rows they lack."""
    warehouse = _build_warehouse(options)
    replay_quarantine(warehouse, options.run_time.date())
    warehouse.register()


def compact(options: Options) -> None:
    """Rewrite a table that many small loads have built up into few files."""
    warehouse = _build_warehouse(options)
    table = warehouse.table(options.table)
    table.rewrite(table.read())
    warehouse.register()


def resync(options: Options) -> None:
    """Compare with the whole source: load missed records and close deleted customers."""
    warehouse = _build_warehouse(options)
    source = _build_source_reader(options)(None)
    recover_missed_rows(warehouse, empty_strings_to_null(source))
    load_missed_facts(warehouse, options.run_time.date())
    repairs.close_deleted_customers(warehouse, source, options.run_time.date())
    warehouse.register()


def sql(options: Options) -> None:
    """Run a SQL statement on the warehouse's tables."""
    warehouse = _build_warehouse(options)
    warehouse.register()
    if _CRAWLED_VIEW in options.statement.lower():
        crawled_files(warehouse).register(_CRAWLED_VIEW)
    warehouse.spark.catalog.setCurrentDatabase(warehouse.namespace)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def query(options: Options) -> None:
    """Run a named query on a warehouse or an export, which it leaves unchanged."""
    _write_or_show(
        QUERIES[options.name](build_session(options.master), options.data_dir), options
    )


def list_queries(_: Options) -> None:
    """List the named queries."""
    for name, function in QUERIES.items():
        print(f"{name:32}{function.__doc__.splitlines()[0]}")


def _warehouse_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("warehouse", help="root folder of the warehouse")
    command.add_argument(
        "--namespace", help="catalog database (default: the folder's name)"
    )


def _origin_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("data_dir", help="folder with the tables")


def _source_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--source", required=True, help="JDBC URL or Parquet path of the source"
    )
    command.add_argument(
        "--table", default="churn_source", help="its table in the database"
    )
    command.add_argument(
        "--properties", type=Path, help="file of key=value JDBC properties"
    )
    command.add_argument(
        "--connections", type=int, default=16, help="most queries at once"
    )


def _time_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )


def _file_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--files", help="folder of CSV batches (default: the landing zone)"
    )


def _result_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--output", help="table folder for the whole result")
    command.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starkeep", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[Options], None], *option_groups: Callable
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for add_options in option_groups:
            add_options(command)
        return command

    for run in (refresh, extract, resync):
        add(run, _warehouse_options, _source_options, _time_options)
    for run in (load_files, full_build):
        add(run, _warehouse_options, _file_options, _time_options)
    add(backfill, _warehouse_options, _source_options).add_argument(
        "--run-times", type=datetime.fromisoformat, nargs="+", required=True
    )
    add(crawl, _warehouse_options, _file_options)
    for run in (adopt, takeover):
        add(run, _warehouse_options, _origin_options)
    add(erase, _warehouse_options, _origin_options, _result_options)
    add(repair, _warehouse_options)
    add(replay, _warehouse_options, _time_options)
    add(compact, _warehouse_options).add_argument("table", choices=TARGETS)
    add(sql, _warehouse_options, _result_options).add_argument("statement")
    named = add(query, _result_options)
    named.add_argument("name", choices=QUERIES, metavar="name", help="see list-queries")
    named.add_argument(
        "data_dir", help="warehouse root, or folder of <table>.parquet exports"
    )
    add(list_queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starkeep").setLevel(logging.INFO)
    options = build_parser().parse_args(arguments)
    options.run(options)
