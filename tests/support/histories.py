"""Generate large synthetic datasets for tests that measure data movement."""

from pyspark.sql import functions as F

from starkeep.model import ACCOUNT_ATTRIBUTES, RECORD, STAGING_SCHEMA, MODIFIED_AT


def generate_staged_history(spark, num_rows, customers, partitions=2):
    """Generate distinct staging records in timestamp order.

    Each customer has constant attributes and is assigned to one of 50 locations.
    """
    customer_expr = f"id % {customers}"
    column_exprs = {
        name: f"IF(hash({customer_expr}, '{name}') > 0, 'Yes', 'No')"
        for name in ACCOUNT_ATTRIBUTES
    }
    column_exprs |= {
        "customerid": f"concat('C-', {customer_expr})",
        "zip_code": f"{customer_expr} % 50",
        "churn_score": "pmod(hash(id), 100)",
        MODIFIED_AT: "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id)",
    }
    columns = (
        F.expr(column_exprs.get(name, "1")).cast(data_type).alias(name)
        for name, data_type in STAGING_SCHEMA.items()
    )
    return spark.range(num_rows, numPartitions=partitions).select(*columns)


def with_source_names(staging_df):
    return staging_df.toDF(*(field.source_name for field in RECORD))
