"""A temporary database table for trying out the JDBC jobs."""

from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.measures import is_finite
from starkeep.session import is_local
from starkeep.sources.jdbc import DatabaseTable
from starkeep.sources.scratch import scratch_path

URL_SETTING = "spark.starkeep.trialDatabase.url"


def trial_table(name: str, fit_for: DataFrame) -> DatabaseTable:
    """Return a handle to a table, not yet created, that can store the rows of `fit_for`.

    Uses the database configured by `URL_SETTING`, falling back to a new embedded Derby database.
    Embedded Derby needs no server but is visible only to the process that opens it, so the
    fallback works only in a local session.
    """
    spark = fit_for.sparkSession
    if url := spark.conf.get(URL_SETTING, None):
        return DatabaseTable(spark, url, f"{name}_{uuid4().hex[:8]}")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )
    db_path = urlparse(scratch_path(spark, "database")).path
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{db_path}.log"
    )
    url = f"jdbc:derby:{db_path};create=true"
    return DatabaseTable(spark, url, name, doubles_as_text=_non_finite_columns(fit_for))


def _non_finite_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the columns containing NaN or infinity, which Derby's DOUBLE rejects."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    (counts,) = df.agg(
        F.array(*(F.count_if(~is_finite(name)) for name in double_cols))
    ).first()
    return tuple(name for name, count in zip(double_cols, counts) if count)
