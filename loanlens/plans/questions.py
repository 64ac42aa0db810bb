"""Business questions answered over the gold tables.

``loans`` is gold loan performance, ``customers`` gold customer 360 and
``summary`` the gold portfolio summary. Rates are exact percentages
rounded half away from zero; top-k answers always end their ordering on a
unique key so ties never depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.exprs import mean_exact, ratio_pct
from loanlens.operators.relational import rank_desc, top_k

MONEY_SUM = "decimal(25,2)"

DEFAULT_STATES = ("NSW", "VIC")
DEFAULT_PRODUCTS = ("Term Loan", "Line of Credit")
HIGH_RISK_EXPOSURE_OVER = 1_000_000



def is_delinquent() -> Column:
    """A loan row is delinquent when it has at least one late payment."""
    return F.col("late_payment_count") > 0


def _delinquency(loans: DataFrame, key: str) -> DataFrame:
    return (
        loans.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("total_loans"),
            F.count_if(is_delinquent()).alias("delinquent_loans"),
        )
        .withColumn("delinquency_rate", ratio_pct("delinquent_loans", "total_loans"))
    )


def total_portfolio_value(loans: DataFrame) -> DataFrame:
    """Sum of the original amount of every approved loan row."""
    return loans.agg(F.sum("loan_amount").cast(MONEY_SUM).alias("total_portfolio_value"))


def delinquency_by_product(loans: DataFrame) -> DataFrame:
    """Loans, delinquent loans (any late payment) and their rate per product."""
    return _delinquency(loans, "loan_product").orderBy(
        F.col("delinquency_rate").desc_nulls_last(), F.col("loan_product").asc_nulls_last()
    )


def delinquency_by_risk_tier(loans: DataFrame) -> DataFrame:
    """Loans, delinquent loans and their rate per risk tier."""
    return _delinquency(loans, "risk_tier").orderBy(
        F.col("delinquency_rate").desc_nulls_last(), F.col("risk_tier").asc_nulls_last()
    )


def delinquency_by_industry(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Delinquency per customer industry; loans without a known customer are dropped.

    Loans are counted per customer before the join, so the join carries one
    row per customer however many loans (or hot keys) it holds.
    """
    per_customer = (
        loans.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_delinquent()).alias("d"))
    )
    joined = per_customer.join(customers.select("customer_id", "industry"), "customer_id", "inner")
    return (
        joined.groupBy("industry")
        .agg(F.sum("n").cast("bigint").alias("total_loans"), F.sum("d").cast("bigint").alias("delinquent_loans"))
        .withColumn("delinquency_rate", ratio_pct("delinquent_loans", "total_loans"))
        .orderBy(F.col("delinquency_rate").desc_nulls_last(), F.col("industry").asc_nulls_last())
    )


def _approval_totals(summary: DataFrame, key: str) -> DataFrame:
    return summary.groupBy(key).agg(
        F.sum("total_applications").cast("bigint").alias("total_applications"),
        F.sum("total_approvals").cast("bigint").alias("total_approvals"),
    )


def approval_rate_by_industry(summary: DataFrame) -> DataFrame:
    """Summed approvals over summed applications per industry (a ratio of sums)."""
    return (
        _approval_totals(summary, "industry")
        .select("industry", ratio_pct("total_approvals", "total_applications").alias("approval_rate"))
        .orderBy(F.col("approval_rate").desc_nulls_last(), F.col("industry").asc_nulls_last())
    )


def approval_rate_by_state(summary: DataFrame) -> DataFrame:
    """Applications, approvals and their rate per state."""
    return (
        _approval_totals(summary, "state")
        .withColumn("approval_rate", ratio_pct("total_approvals", "total_applications"))
        .orderBy(F.col("approval_rate").desc_nulls_last(), F.col("state").asc_nulls_last())
    )


def monthly_application_trend(summary: DataFrame, n: int = 12) -> DataFrame:
    """The latest ``n`` months present in the summary (gaps skipped), newest first."""
    monthly = (
        summary.where(F.col("application_month").isNotNull())
        .groupBy("application_month")
        .agg(
            F.sum("total_applications").cast("bigint").alias("applications"),
            F.sum("total_approvals").cast("bigint").alias("approvals"),
        )
    )
    latest = top_k(monthly, [F.col("application_month").desc()], n)
    return latest.withColumn("approval_rate", ratio_pct("approvals", "applications"))


def high_risk_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` High Risk customers with the largest exposure."""
    risky = customers.where(F.col("customer_risk_category") == "High Risk")
    return top_k(risky, [F.col("total_exposure").desc(), F.col("customer_id").asc()], k).select(
        "customer_id", "business_name", "industry", "state", "total_exposure", "avg_payment_health"
    )


def top_customers_by_exposure(customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest positive exposure."""
    exposed = customers.where(F.col("total_exposure") > 0)
    return top_k(exposed, [F.col("total_exposure").desc(), F.col("customer_id").asc()], k).select(
        "customer_id",
        "business_name",
        "industry",
        "state",
        "total_exposure",
        "total_loans",
        "avg_payment_health",
        "customer_risk_category",
    )


def loan_size_by_product(loans: DataFrame) -> DataFrame:
    """Loan count and mean loan size per product."""
    return loans.groupBy("loan_product").agg(
        F.count(F.lit(1)).alias("total_loans"),
        mean_exact("loan_amount", 2, 17, MONEY_SUM).alias("avg_loan_size"),
    )


def exposed_unhealthy_customers(customers: DataFrame, min_exposure: float | None = None) -> DataFrame:
    """Active customers above an exposure threshold whose mean health is below 50.

    Without ``min_exposure`` the threshold is the exact mean exposure of
    active customers, compared by cross-multiplication so no rounding of
    the mean can move a customer across it.
    """
    active = customers.where(F.col("total_loans") > 0)
    unhealthy = active.where(F.col("avg_payment_health") < 50)
    if min_exposure is not None:
        chosen = unhealthy.where(F.col("total_exposure") > F.lit(min_exposure))
    else:
        mean = active.agg(
            F.struct(
                F.sum("total_exposure").cast("decimal(35,2)").alias("total"),
                F.count(F.lit(1)).cast("decimal(20,0)").alias("n"),
            )
        ).scalar()
        chosen = unhealthy.where(F.col("total_exposure") * mean["n"] > mean["total"])
    return chosen.select(
        "customer_id",
        "business_name",
        "industry",
        "state",
        "total_exposure",
        "avg_payment_health",
        "customer_risk_category",
    )


def compare_state_approval(summary: DataFrame, state_a: str = DEFAULT_STATES[0], state_b: str = DEFAULT_STATES[1]) -> DataFrame:
    """Two states' approval rates, per (industry, product) and in total, in one pass.

    Grouping sets compute the detail rows and the total row from a single
    scan of the two states' cells.
    """
    cells = summary.where(F.col("state").isin(state_a, state_b))

    def side(state: str, column: str) -> Column:
        return F.sum(F.when(F.col("state") == state, F.col(column)).otherwise(F.lit(0))).cast("bigint")

    grouped = cells.groupingSets([["industry", "loan_product"], []], "industry", "loan_product").agg(
        F.grouping_id().alias("__gid"),
        side(state_a, "total_applications").alias("applications_a"),
        side(state_a, "total_approvals").alias("approvals_a"),
        side(state_b, "total_applications").alias("applications_b"),
        side(state_b, "total_approvals").alias("approvals_b"),
    )
    rate_a = ratio_pct("approvals_a", "applications_a")
    rate_b = ratio_pct("approvals_b", "applications_b")
    out = grouped.select(
        F.when(F.col("__gid") == 0, "detail").otherwise("total").alias("segment"),
        "industry",
        "loan_product",
        "applications_a",
        "approvals_a",
        rate_a.alias("rate_a"),
        "applications_b",
        "approvals_b",
        rate_b.alias("rate_b"),
    )
    return out.withColumn("rate_gap", (F.col("rate_a") - F.col("rate_b")).cast("decimal(5,1)"))


def repayment_by_product(loans: DataFrame) -> DataFrame:
    """Products ranked by mean repayment ratio; equal means share a rank."""
    means = loans.groupBy("loan_product").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.try_divide(F.sum("repayment_ratio"), F.count("repayment_ratio").cast("decimal(20,0)")).alias("__mean"),
    )
    ranked = rank_desc(means, "__mean", "repayment_rank")
    return ranked.select(
        "loan_product",
        "total_loans",
        F.round("__mean", 2).cast("decimal(22,2)").alias("avg_repayment_ratio"),
        "repayment_rank",
    ).orderBy("repayment_rank", F.col("loan_product").asc_nulls_last())


def high_risk_exposure_count(customers: DataFrame, over: float = HIGH_RISK_EXPOSURE_OVER) -> DataFrame:
    """How many High Risk customers have exposure above ``over``, and their exposure."""
    chosen = customers.where((F.col("customer_risk_category") == "High Risk") & (F.col("total_exposure") > F.lit(over)))
    return chosen.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("total_exposure"), F.lit(0)).cast("decimal(35,2)").alias("exposure"),
    )


def compare_product_delinquency(loans: DataFrame, products: Sequence[str] = DEFAULT_PRODUCTS) -> DataFrame:
    """Delinquency of the listed products side by side, one row per product even without loans."""
    spark = loans.sparkSession
    wanted = spark.createDataFrame([(p, i) for i, p in enumerate(products)], "loan_product string, __pos int")
    stats = _delinquency(loans.where(F.col("loan_product").isin(*products)), "loan_product")
    joined = wanted.join(stats, "loan_product", "left")
    return joined.select(
        "loan_product",
        F.coalesce("total_loans", F.lit(0).cast("bigint")).alias("total_loans"),
        F.coalesce("delinquent_loans", F.lit(0).cast("bigint")).alias("delinquent_loans"),
        "delinquency_rate",
        "__pos",
    ).orderBy("__pos").drop("__pos")
