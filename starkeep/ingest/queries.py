"""Ingest jobs exposed as queries over a data folder. All writes go to scratch space."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.functions.timestamps import timestamp_ntz_literal
from starkeep.ingest import archive, crawl
from starkeep.ingest.file_catalog import stage_files
from starkeep.model import (
    CONTROL,
    CUSTOMER_ID,
    LANDING,
    LANDING_FILES,
    SOURCE,
    STAGING,
    MODIFIED_AT,
)
from starkeep.plans.warehouse import scratch_copy
from starkeep.sources.csv_files import parse_csv_texts
from starkeep.sources.datasets import read_table
from starkeep.sources.scratch import scratch_path, temporarily_materialized
from starkeep.sources.trial_database import trial_table


def landing_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the landed files and register the view `landing_crawled` over them."""
    chunks = parse_csv_texts(read_table(spark, data_dir, LANDING_FILES))
    return crawl.crawl(chunks, "landing_crawled")


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's missing, extra and reordered columns and malformed record count."""
    return crawl.detect_schema_drift(
        parse_csv_texts(read_table(spark, data_dir, LANDING_FILES))
    )


def landing_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw CSV files, whatever their headers, and return the appended records."""
    warehouse = scratch_copy(spark, data_dir, CONTROL, STAGING)
    files = read_table(spark, data_dir, LANDING_FILES)
    with temporarily_materialized(parse_csv_texts(files)) as chunks:
        return stage_files(warehouse, chunks)


def landing_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct records and customers in each batch of the landing table."""
    return archive.batch_counts(read_table(spark, data_dir, LANDING))


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing table into an archive of deduplicated raw records."""
    landing_df = read_table(spark, data_dir, LANDING)
    return archive.compact_landing(landing_df, scratch_path(spark, "landing_archive"))
