"""Backfill records missed by a watermark: late arrivals and updates without a new timestamp."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.maintenance.replay import replay_quarantine
from starkeep.model import FACT, FACT_QUARANTINE, STAGING
from starkeep.operators.copies import aggregate_records
from starkeep.operators.groups import except_distinct
from starkeep.operators.stamps import filter_as_of
from starkeep.plans.staging import to_staging_schema
from starkeep.plans.warehouse import Warehouse
from starkeep.plans.watermarks import marked_stamp, format_load_marker
from starkeep.sources.table import mark_of

# A recovery load's marker ends with the fact watermark at the time the load was staged.
_FACT_LOAD_TAG = "-facts-"


def recover_missed_rows(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Append to staging the missing source records up to its watermark, and return them.

    The watermark is not advanced.
    """
    table = warehouse.table(STAGING)
    watermark = warehouse.watermark(STAGING)
    marker = f"recovered-{uuid4().hex[:12]}{_FACT_LOAD_TAG}{format_load_marker(warehouse.watermark(FACT))}"
    expected = filter_as_of(to_staging_schema(source), watermark)
    missed = except_distinct(
        expected, filter_as_of(table.read(), watermark), aggregate_records
    )
    return table.append_if_any(missed, marker)


def load_missed_facts(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Backfill and return facts for recovered records that the daily fact load would skip.

    Each recovery load is appended to the fact quarantine once, then the quarantine is replayed.
    """
    staging = warehouse.table(STAGING)
    quarantine = warehouse.table(FACT_QUARANTINE)
    queued_markers = quarantine.marks()
    for load in staging.own_loads():
        marker = mark_of(load) or ""
        if _FACT_LOAD_TAG in marker and marker not in queued_markers:
            missed = filter_as_of(
                staging.read([load]), marked_stamp(marker.partition(_FACT_LOAD_TAG)[2])
            )
            quarantine.append(
                missed.withColumn("missing_dimensions", F.lit("")), marker
            )
    return replay_quarantine(warehouse, run_date)
