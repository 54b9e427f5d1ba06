from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starkeep.model import STAGING
from starkeep.plans.watermarks import (
    max_marker_timestamp,
    read_after,
    table_upper_bound,
    format_load_marker,
)
from starkeep.sources.catalog import register_table
from starkeep.sources.datasets import read_table
from starkeep.sources.keyed_table import KeyedTable
from starkeep.sources.scratch import scratch_path, scratch_tables
from starkeep.sources.table import Table
from tests.support.compare import collect_sorted_values
from tests.support.tables import make_df, make_record, write_data_folder


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), {"id": "bigint"})


def read_files_recursively(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("id", "bigint")]
    assert table.read().isEmpty()


def test_append_accumulates_rows_and_load_markers(spark, table):
    table.append(spark.range(2), "first")
    appended_df = table.append(
        spark.range(5, 7).selectExpr("'dropped' AS other", "id"), "second"
    )
    assert collect_sorted_values(appended_df, "id") == [5, 6]
    assert collect_sorted_values(table.read(), "id") == [0, 1, 5, 6]
    assert table.marks() == ["first", "second"]


def test_rewrite_from_same_table_keeps_previous_snapshot_readable(spark, table):
    original_df = table.append(spark.range(3), "kept")
    table.rewrite(original_df.where("id > 0"))
    assert collect_sorted_values(table.read(), "id") == [1, 2]
    assert collect_sorted_values(original_df, "id") == [0, 1, 2]
    assert table.marks() == ["kept"]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_files_unchanged(spark, table, write):
    table.append(spark.range(2))
    files_before = read_files_recursively(table.folder.path)
    source_df = spark.range(90, numPartitions=1)
    failing_df = source_df.selectExpr("IF(id < 80, id, raise_error('no')) AS id")
    with pytest.raises(PySparkException):
        write(table, failing_df)
    assert read_files_recursively(table.folder.path) == files_before


def test_unpublished_draft_is_isolated_and_discarded(spark, table):
    with table.draft(spark.range(3)) as draft:
        assert draft.read().count() == 3
        assert table.read().isEmpty()
    assert table.folder.names() == []


def test_shallow_clone_reads_source_without_modifying_it(spark, table, tmp_path):
    source_path = tmp_path / "original"
    spark.range(2).write.parquet(str(source_path))
    files_before = read_files_recursively(source_path)

    table.clone([str(source_path)])
    table.append(spark.range(2, 3))
    assert collect_sorted_values(table.read(), "id") == [0, 1, 2]
    table.replace(spark.range(9, 10))
    assert collect_sorted_values(table.read(), "id") == [9]
    assert read_files_recursively(source_path) == files_before


def test_register_table_reflects_append_clone_and_replace(spark, table, tmp_path):
    def register_and_collect_ids():
        register_table(table, "changing_table")
        return collect_sorted_values(spark.table("changing_table"), "id")

    spark.range(1).write.parquet(str(tmp_path / "original"))
    assert register_and_collect_ids() == []
    table.append(spark.range(7, 8))
    assert register_and_collect_ids() == [7]
    table.clone([str(tmp_path / "original")])
    assert register_and_collect_ids() == [0]
    table.append(spark.range(1, 2))
    assert register_and_collect_ids() == [0, 1]
    table.replace(spark.range(5, 6))
    assert register_and_collect_ids() == [5]


def test_read_after_scans_only_loads_newer_than_watermark(spark, warehouse):
    staging = warehouse.table(STAGING)
    for day in ("2024-01-01", "2024-01-02"):
        batch_df = make_df(spark, STAGING, [make_record(day, day)])
        latest_load_df = staging.append(
            batch_df, format_load_marker(datetime.fromisoformat(day))
        )

    pending_df = read_after(staging, datetime(2024, 1, 1))
    assert collect_sorted_values(pending_df, "customerid") == ["2024-01-02"]
    assert set(pending_df.inputFiles()) == set(latest_load_df.inputFiles())
    assert max_marker_timestamp(staging) == datetime(2024, 1, 2)


def test_read_after_skips_adopted_table_once_watermark_reaches_upper_bound(
    warehouse, tmp_path
):
    export_dir = write_data_folder(
        tmp_path / "export", churn_staging=[make_record("A", "2024-01-02")]
    )
    warehouse.adopt(export_dir, STAGING)
    staging = warehouse.table(STAGING)
    assert read_after(staging, datetime(2024, 1, 1)).count() == 1

    (tmp_path / "export" / f"{STAGING}.parquet").write_text(
        "made unreadable for the test"
    )
    assert table_upper_bound(staging) == datetime(2024, 1, 2)
    assert read_after(staging, datetime(2024, 1, 2)).isEmpty()


def test_read_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), STAGING)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {scratch_path(spark, "rows") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith(spark.sparkContext.getCheckpointDir()) for path in paths)


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        files = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_upsert_writes_only_changes_and_is_visible_in_sql(spark, tmp_path):
    def upsert_rows(*rows):
        changes_df = spark.createDataFrame(rows, "key string, value int").coalesce(1)
        table.upsert(changes_df, keep=F.col("value") > 0)

    table = KeyedTable(spark, str(tmp_path), {"key": "string", "value": "int"}, ["key"])
    upsert_rows(("a", 1), ("b", 2), (None, 3), ("never", None))
    files_before = read_files_recursively(tmp_path)
    upsert_rows(("b", 0), (None, 4), ("c", 5))
    upsert_rows(("c", 6))
    register_table(table, "keyed_table")

    assert files_before.items() <= read_files_recursively(tmp_path).items()
    assert table.log.read().count() == 7
    for result_df in table.read(), spark.table("keyed_table"):
        assert collect_sorted_values(result_df, "key", "value") == [
            (None, 4),
            ("a", 1),
            ("c", 6),
        ]


@pytest.mark.parametrize("rows, loads", [(10, 2), (200_000, 9)])
def test_changes_are_compacted_only_at_relative_size_threshold(
    spark, tmp_path, rows, loads
):
    table = KeyedTable(spark, str(tmp_path), {"id": "bigint"}, ["id"])
    table.upsert(spark.range(rows), "start")
    for row_id in range(8):
        table.upsert(spark.range(row_id, row_id + 1, numPartitions=1), keep=False)
    assert (len(table.loads()), table.read().count(), table.marks()) == (
        loads,
        rows - 8,
        ["start"],
    )
