from pathlib import Path

import pytest

from starkeep.cli import main
from starkeep.model import FACT, SOURCE, STAGING
from starkeep.queries import QUERIES
from starkeep.sources.trial_database import trial_table
from tests.support.compare import collect_sorted_values
from tests.support.tables import as_source, make_df, make_record, write_data_folder


@pytest.fixture
def run(spark, configure):
    """Yield a CLI runner and restore the shared session's state on teardown."""
    timezone_key = "spark.sql.session.timeZone"
    configure(timezone_key, spark.conf.get(timezone_key))
    yield lambda *args: main([str(arg) for arg in args])
    spark.catalog.setCurrentDatabase("default")


def test_load_rebuild_and_query_from_database(spark, run, warehouse, tmp_path, capsys):
    records = [
        make_record("A", "2024-07-01", churn_value=1),
        make_record("B", "2024-07-02", city='"x",\ny'),
    ]
    source_df = make_df(spark, SOURCE, map(as_source, records)).drop("entry_channel")
    source_df = source_df.withColumnsRenamed({"zip_code": "Zip Code", "cltv": "CLTV"})
    table = trial_table(SOURCE, fit_for=source_df)
    table.append(source_df)

    run(
        "backfill",
        warehouse.root,
        "--source",
        table.url,
        "--run-times",
        "2024-07-01T09:00",
    )
    assert warehouse.read(FACT).count() == 1
    run("refresh", warehouse.root, "--source", table.url)
    run("full-build", warehouse.root)
    assert collect_sorted_values(warehouse.read(STAGING), "city") == ['"x",\ny', "No"]

    run("sql", warehouse.root, "SELECT concat(count(*), ' facts') FROM fact_churn")
    assert "2 facts" in capsys.readouterr().out
    run("query", "churn_by_geography", warehouse.root, "--output", tmp_path / "report")
    report_df = spark.read.parquet(f"{tmp_path}/report/v00001").where(
        "geo_level = 'all'"
    )
    assert collect_sorted_values(report_df, "customers", "churn_rate") == [(2, 0.5)]


def test_external_files_are_loaded_once_and_queryable(run, warehouse, tmp_path, capsys):
    batch_dir = tmp_path / "drop" / "20240702000000"
    batch_dir.mkdir(parents=True)
    (batch_dir / "a.csv").write_text(
        "Record_Modified,Zip Code,CustomerID\n2024-07-01 10:00:00,7.0,A\n"
    )
    for _ in range(2):
        run("load-files", warehouse.root, "--files", tmp_path / "drop")
        run("compact", warehouse.root, STAGING)
    assert collect_sorted_values(warehouse.read(STAGING), "customerid", "zip_code") == [
        ("A", 7)
    ]
    assert warehouse.read(FACT).count() == 1

    (batch_dir / "b.csv").write_text("Zip Code,Promo Code\n8,SUMMER\n")
    run("crawl", warehouse.root, "--files", tmp_path / "drop")
    run(
        "sql",
        warehouse.root,
        "SELECT concat(count(zip_code), max(promo_code)) FROM crawled_files",
    )
    assert "2SUMMER" in capsys.readouterr().out


def test_full_build_loads_external_files_from_landing_zone(run, warehouse):
    batch_dir = Path(warehouse.landing.folder.path, "20240702000000")
    batch_dir.mkdir(parents=True)
    (batch_dir / "a.csv").write_text(
        "CustomerID,record_modified\nA,2024-07-01 10:00:00\n"
    )
    run("full-build", warehouse.root)
    assert warehouse.read(FACT).count() == 1


def test_adopted_warehouse_is_repaired_and_resynced(spark, run, warehouse, awkward):
    run("adopt", warehouse.root, awkward)
    assert QUERIES["load_backlog"](spark, warehouse.root).count() == 5
    with pytest.raises(FileExistsError):
        run("adopt", warehouse.root, awkward)

    run("repair", warehouse.root)
    run("replay", warehouse.root)
    assert QUERIES["scd2_integrity_check"](spark, warehouse.root).isEmpty()

    count_before_resync = warehouse.read(STAGING).count()
    run("resync", warehouse.root, "--source", f"{awkward}/{SOURCE}.parquet")
    assert warehouse.read(STAGING).count() > count_before_resync


def test_resync_loads_late_rows_and_treats_empty_strings_as_null(
    run, warehouse, tmp_path
):
    loaded_row = as_source(make_record("A", "2024-07-02", city=""))
    late_row = as_source(make_record("A", "2024-07-01"))
    for command, rows in (
        ("refresh", [loaded_row]),
        ("resync", [loaded_row, late_row]),
    ):
        export_dir = write_data_folder(tmp_path / command, churn_source=rows)
        run(command, warehouse.root, "--source", f"{export_dir}/{SOURCE}.parquet")
    assert warehouse.read(STAGING).count() == warehouse.read(FACT).count() == 2


def test_list_queries_prints_every_query_with_description(run, capsys):
    run("list-queries")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
