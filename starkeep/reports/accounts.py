"""Account reports on each customer's latest record. Only staging has contracts and charges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkeep.functions.measures import (
    churn_rate,
    count_customers,
    has_churned,
    has_known_outcome,
    is_finite,
    sum_if,
)
from starkeep.functions.text import concat_matching_names
from starkeep.model import ACCOUNT_ATTRIBUTES, BILLING, SERVICE
from starkeep.operators.groups import fill_missing_labels, with_totals
from starkeep.operators.records import latest_records

# Yes/no services, each assigned one bit in the bundle bitmask.
_YES_NO_SERVICES = sorted({*SERVICE.attributes} - {"internetservice"})
_BUNDLE_BITS = {name: 1 << index for index, name in enumerate(_YES_NO_SERVICES)}


def churn_by_billing(staging_df: DataFrame) -> DataFrame:
    """Report churn, tenure and lost and retained monthly charges by contract and billing setup."""
    customers_df = latest_records(
        staging_df, [*BILLING, "tenure", "monthlycharges", "churn_value"]
    )
    group_columns = ("contract", "paymentmethod", "paperlessbilling")
    has_finite_charges = is_finite("monthlycharges")
    report_df = customers_df.groupBy(*group_columns).agg(
        *count_customers(),
        F.avg("tenure").alias("mean_tenure"),
        sum_if(has_finite_charges & has_churned(), "monthlycharges").alias(
            "lost_charges"
        ),
        sum_if(has_finite_charges & ~has_churned(), "monthlycharges").alias(
            "kept_charges"
        ),
    )
    return report_df.select(
        *group_columns,
        "customers",
        "churned",
        churn_rate(),
        "mean_tenure",
        "lost_charges",
        "kept_charges",
    )


def attribute_associations(staging_df: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each account attribute and churn.

    With a binary outcome, a category's two contingency table cells contribute
    (churned - expected)^2 divided by the variance of that count, so empty cells need no rows.
    """
    category_counts_df = (
        latest_records(staging_df, [*ACCOUNT_ATTRIBUTES, "churn_value"])
        .where(has_known_outcome())
        .unpivot("churn_value", list(ACCOUNT_ATTRIBUTES), "attribute", "value")
        .groupBy("attribute", "value")
        .agg(*count_customers())
    )
    expected = F.col("customers") * F.col("rate")
    chi_square_term = F.try_divide(
        (F.col("churned") - expected) ** 2, expected * (1 - F.col("rate"))
    )
    chi_square = F.when(F.count("*") > 1, F.sum(chi_square_term))
    report_df = (
        with_totals(category_counts_df, rate=F.sum("churned") / F.sum("customers"))
        .groupBy("attribute")
        .agg(
            F.count("*").alias("categories"),
            chi_square.alias("chi_square"),
            F.sqrt(chi_square / F.sum("customers")).alias("cramers_v"),
        )
    )
    return fill_missing_labels(report_df, "attribute", ACCOUNT_ATTRIBUTES).fillna(
        0, ["categories"]
    )


def frequent_bundles(staging_df: DataFrame, min_support_percent: int) -> DataFrame:
    """Report churn for service bundles held by at least `min_support_percent` of customers.

    Customers are first aggregated by their exact set of services, so at most 256 rows are matched
    against the candidate bundles instead of one row per customer.
    """
    service_mask = sum(
        F.when(F.col(name) == "Yes", bit).otherwise(0)
        for name, bit in _BUNDLE_BITS.items()
    )
    customers_df = latest_records(staging_df, [*_BUNDLE_BITS, "churn_value"])
    mask_counts_df = customers_df.groupBy(service_mask.alias("held")).agg(
        *count_customers()
    )

    def has_all_bits(mask_column: str, required_bits: Column | int) -> Column:
        return F.col(mask_column).bitwiseAND(required_bits) == required_bits

    has_bundle = has_all_bits("held", F.col("bits"))
    bundle_masks = F.sequence(F.lit(1), F.lit(sum(_BUNDLE_BITS.values())))
    bundles_df = (
        mask_counts_df.withColumn("bits", F.explode(bundle_masks))
        .groupBy("bits")
        .agg(
            F.sum("customers").alias("everyone"),
            sum_if(has_bundle, "customers").alias("customers"),
            sum_if(has_bundle, "churned").alias("churned"),
        )
    )
    service_names = concat_matching_names(
        {name: has_all_bits("bits", bit) for name, bit in _BUNDLE_BITS.items()}
    )
    return bundles_df.where(
        100 * F.col("customers") >= min_support_percent * F.col("everyone")
    ).select(
        service_names.alias("bundle"),
        F.bit_count("bits").alias("bundle_size"),
        "customers",
        F.expr("customers / everyone AS support"),
        churn_rate(),
    )


def survival_curve(staging_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for each contract type by month of tenure.

    The window functions run over one aggregated row per month of tenure, not individual customers.
    """
    tenure_counts_df = (
        latest_records(staging_df, ["contract", "tenure", "churn_value"])
        .where((F.col("tenure") >= 0) & has_known_outcome())
        .groupBy("contract", "tenure")
        .agg(*count_customers())
    )
    contract_window = Window.partitionBy("contract")
    at_risk = F.sum("customers").over(contract_window.orderBy(F.desc("tenure")))
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(
        contract_window.orderBy("tenure")
    )
    return tenure_counts_df.withColumn("at_risk", at_risk).select(
        "contract",
        "tenure",
        "at_risk",
        "churned",
        F.expr("customers - churned AS censored"),
        survival.alias("survival"),
    )
