"""Store intermediate results under `spark.checkpoint.dir` so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starkeep.session import changed_setting, is_local
from starkeep.sources.folders import Folder

Store = Callable[[DataFrame], DataFrame]
"""A function that writes a DataFrame to the checkpoint directory and reads it back."""


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless the session is local."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="starkeep-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the checkpoint directory for output retained for inspection."""
    return f"{shared_folder(spark)}/{name}_{uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, pinning its partitions and the row order within each."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that downstream joins have accurate size statistics.

    The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    return _materialize(Folder(spark, shared_folder(spark)).session_child("rows"), rows)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a job-scoped version of `materialize` whose files are deleted on exit.

    Inside the block, shuffle files are cleaned up after each step, so peak disk usage is that of
    the largest step rather than the sum of all steps.
    """
    with (
        Folder(spark, shared_folder(spark)).temporary_child() as folder,
        changed_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
    ):
        yield partial(_materialize, folder)


@contextmanager
def temporarily_materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit so long-running jobs do not leak them."""
    spark = rows.sparkSession
    with Folder(spark, shared_folder(spark)).temporary_child() as folder:
        yield _materialize(folder, rows)


def _materialize(folder: Folder, rows: DataFrame) -> DataFrame:
    path = f"{folder.path}/{uuid4().hex[:12]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
