"""Star schema reports. `customers` holds each customer's latest fact; see `latest_facts`.

Customers are pre-aggregated by dimension key before the dimension is joined, so skewed location and
service keys enter the join as single rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.measures import (
    churn_rate,
    count_customers,
    exact_product,
    has_churned,
    has_known_outcome,
    sums,
)
from starkeep.functions.text import ascii_lower, concat_matching_names
from starkeep.model import (
    CUSTOMER,
    CUSTOMER_ID,
    FACT,
    FACT_KEY,
    LOCATION,
    MEASURES,
    SERVICE,
)
from starkeep.operators.groups import top_n_per_group, with_totals
from starkeep.operators.joins import skew_join
from starkeep.operators.numbering import rank_rows
from starkeep.operators.sequences import SUM, Ordering
from starkeep.plans.facts import with_attributes
from starkeep.sources.datasets import TableReader
from starkeep.sources.scratch import checkpoint
from starkeep.sources.table import replace_table

_STATE = ["country", "state"]
_CITY = ["country", "state", "city"]


def export_wide(reader: TableReader, path: str) -> DataFrame:
    """Write the facts and the attributes of their three dimensions as one denormalized table."""
    denormalized = with_attributes(reader(FACT), reader).select(
        FACT_KEY,
        *CUSTOMER.member_columns,
        "iscurrent",
        *LOCATION.attributes,
        *SERVICE.attributes,
        *MEASURES,
    )
    return replace_table(denormalized, path)


def churn_by_geography(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute churn and lost lifetime value by city, with state, country and grand totals."""
    lost_cltv = F.when(has_churned(), F.zeroifnull("cltv")).otherwise(0)
    location_totals = customers.groupBy(LOCATION.key).agg(
        *count_customers(), F.sum(lost_cltv).alias("lost_cltv")
    )
    geo_level = F.get(
        F.lit(["city", "state", "country", "all"]), F.bit_count(F.grouping_id())
    )
    return (
        location_totals.join(locations, LOCATION.key, "left")
        .rollup(*_CITY)
        .agg(geo_level.alias("geo_level"), *sums("customers", "churned", "lost_cltv"))
        .select("geo_level", *_CITY, "customers", "churned", churn_rate(), "lost_cltv")
    )


def churn_by_demographics(customers: DataFrame) -> DataFrame:
    """Compute churn and mean churn score over a cube of the customer attributes."""
    attributes = CUSTOMER.attributes
    profiles = customers.groupBy(*attributes).agg(
        *count_customers(),
        F.sum(F.col("churn_score").cast("double")).alias("score_sum"),
        F.count("churn_score").alias("scored"),
    )
    grouped_by = concat_matching_names(
        {name: F.grouping(name) == 0 for name in attributes}
    )
    cube = profiles.cube(*attributes).agg(
        grouped_by.alias("names"), *sums("customers", "churned", "score_sum", "scored")
    )
    return cube.select(
        F.expr("IF(names = '', 'all', names) AS grouped_by"),
        *attributes,
        "customers",
        "churned",
        churn_rate(),
        F.try_divide("score_sum", "scored").alias("mean_score"),
    )


def churn_by_service_option(customers: DataFrame, services: DataFrame) -> DataFrame:
    """Compute the churn rate of each service option and its lift over the overall rate."""
    option_counts = (
        customers.groupBy(SERVICE.key)
        .agg(*count_customers())
        .join(services, SERVICE.key)
        .unpivot(
            ["customers", "churned"],
            list(SERVICE.attributes),
            "service",
            "option_value",
        )
        .groupBy("service", "option_value")
        .agg(*sums("customers", "churned"))
    )
    # Each customer is counted once per service, so the rate over all rows equals the overall rate.
    report = with_totals(
        option_counts, overall_rate=F.sum("churned") / F.sum("customers")
    )
    lift = F.try_divide(churn_rate(), "overall_rate").alias("lift")
    return report.select(*option_counts.columns, churn_rate(), lift)


def top_churn_reasons(
    customers: DataFrame, locations: DataFrame, limit: int
) -> DataFrame:
    """Return each state's most common churn reasons and their share of its churned customers."""
    counts = (
        customers.where(has_churned())
        .groupBy(LOCATION.key, ascii_lower(F.trim("churn_reason")).alias("reason"))
        .agg(F.count("*").alias("customers"))
    )
    with_state = skew_join(
        counts, locations.select(LOCATION.key, *_STATE), [LOCATION.key], "left"
    )
    reason_counts = checkpoint(
        with_state.groupBy(F.struct(*_STATE).alias("place"), "reason").agg(
            *sums("customers")
        )
    )
    nonempty = reason_counts.where("reason != ''")
    top = top_n_per_group(
        nonempty, ["place"], [F.desc("customers"), "reason"], limit, "reason_rank"
    )
    state_totals = reason_counts.groupBy("place").agg(F.sum("customers").alias("total"))
    return top.join(state_totals, "place").selectExpr(
        "place.*", "reason_rank", "reason", "customers", "customers / total AS share"
    )


def score_thresholds(customers: DataFrame) -> DataFrame:
    """Compute precision, recall and false positive rate at each churn score threshold.

    A customer is flagged if their score is at or above the threshold.
    """
    score_counts = (
        customers.where(F.isnotnull("churn_score") & has_known_outcome())
        .groupBy(F.col("churn_score").alias("threshold"))
        .agg(*count_customers())
    )
    threshold_desc = Ordering(
        [], ["threshold"], F.shiftright("threshold", 16), descending=True
    )
    report = threshold_desc.with_running(
        with_totals(
            score_counts, everyone=F.sum("customers"), all_churned=F.sum("churned")
        ),
        SUM,
        flagged=F.col("customers"),
        hits=F.col("churned"),
    )
    return report.select(
        "threshold",
        "customers",
        churn_rate(),
        "flagged",
        F.expr("hits / flagged AS hit_rate"),
        F.expr("try_divide(hits, all_churned) AS recall"),
        F.expr(
            "try_divide(flagged - hits, everyone - all_churned) AS false_alarm_rate"
        ),
    )


def retention_call_list(
    customers: DataFrame, locations: DataFrame, limit: int
) -> DataFrame:
    """Return the active customers with the most lifetime value at risk in each city."""
    active_customers = (
        customers.where("churn_value = 0")
        .select(LOCATION.key, CUSTOMER_ID, "churn_score", "cltv")
        .withColumn("risk", exact_product(F.col("cltv"), F.col("churn_score")))
        .where(F.isnotnull("risk"))
    )
    order_by = [F.desc("risk"), CUSTOMER_ID]
    # Prune before the join: a customer in a city's top N is also in their location's top N.
    candidates = top_n_per_group(
        active_customers, [LOCATION.key], order_by, limit, "location_rank"
    )
    with_location = candidates.join(locations, LOCATION.key, "left")
    return top_n_per_group(
        with_location, _CITY, order_by, limit, "call_rank"
    ).selectExpr(
        *_CITY,
        "call_rank",
        CUSTOMER_ID,
        "churn_score",
        "cltv",
        "double(risk) / 100 AS value_at_risk",
    )


def cltv_deciles(customers: DataFrame) -> DataFrame:
    """Compute churn by customer lifetime value decile, where decile 1 is the most valuable."""
    with_cltv = customers.where(F.isnotnull("cltv")).select(
        CUSTOMER_ID, "cltv", "churn_value"
    )
    ranked, total = rank_rows(with_cltv, [F.desc("cltv"), CUSTOMER_ID], "place")
    deciles = ranked.groupBy(
        F.expr(f"int(10 * place DIV {max(total, 1)}) + 1 AS decile")
    ).agg(
        *count_customers(),
        F.min("cltv").alias("min_cltv"),
        F.max("cltv").alias("max_cltv"),
        F.sum("cltv").alias("total_cltv"),
    )
    return deciles.select(
        "decile",
        "customers",
        "churned",
        churn_rate(),
        "min_cltv",
        "max_cltv",
        "total_cltv",
    )
