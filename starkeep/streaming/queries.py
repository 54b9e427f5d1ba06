"""Streaming jobs as queries: each processes a table's available data and returns the stored output."""

from pyspark.sql import DataFrame, SparkSession

from starkeep.model import (
    CUSTOMER_ID,
    DIMENSION_KEYS,
    FACT,
    FACT_KEY,
    LANDING,
    LOCATION,
    MEASURES,
    SERVICE,
    SOURCE,
    STAGING,
    MODIFIED_AT,
)
from starkeep.plans.facts import with_attributes
from starkeep.plans.warehouse import scratch_warehouse
from starkeep.sources.scratch import scratch_path
from starkeep.streaming.history import CustomerHistory
from starkeep.streaming.live import DailyChurn, RiskWatchlist
