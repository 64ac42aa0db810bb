"""Datasets behind the portfolio dashboard, aggregated in Spark.

The dashboard only ever receives these small results, never whole gold
tables, so it works the same at any portfolio size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.exprs import compact_amount, fixed_decimals, ratio_pct, whole_dollars


def dashboard_kpis(loans: DataFrame, customers: DataFrame, summary: DataFrame) -> DataFrame:
    """Portfolio value, mean monthly approval rate, mean health and active customers.

    Each figure is a one-row aggregate of its own table, brought together
    as scalar subqueries. Display strings round the exact values half away
    from zero.
    """
    loan_kpis = loans.agg(
        F.sum("loan_amount").cast("decimal(25,2)").alias("total_portfolio_value"),
        F.sum("payment_health_score").cast("decimal(20,0)").alias("__health_sum"),
        F.count("payment_health_score").cast("decimal(20,0)").alias("__health_n"),
    )
    monthly = (
        summary.groupBy("application_month")
        .agg(F.sum("total_applications").alias("a"), F.sum("total_approvals").alias("p"))
        .select(ratio_pct("p", "a").alias("rate"))
    )
    rate_kpi = monthly.agg(
        F.struct(
            F.sum("rate").cast("decimal(20,1)").alias("total"), F.count("rate").cast("decimal(20,0)").alias("n")
        )
    ).scalar()
    active = customers.agg(F.count_if(F.col("total_loans") > 0)).scalar()
    row = loan_kpis.withColumn("active_customers", active)
    exact_rate = F.try_divide(rate_kpi["total"], rate_kpi["n"])
    exact_health = F.try_divide(F.col("__health_sum"), F.col("__health_n"))
    return row.select(
        "total_portfolio_value",
        exact_rate.cast("double").alias("avg_approval_rate"),
        exact_health.cast("double").alias("avg_payment_health"),
        "active_customers",
        F.concat(F.lit("$"), compact_amount("total_portfolio_value")).alias("portfolio_display"),
        F.concat(fixed_decimals(exact_rate, 1), F.lit("%")).alias("approval_display"),
        F.concat(fixed_decimals(exact_health, 0), F.lit("/100")).alias("health_display"),
        compact_amount("active_customers").alias("customers_display"),
    )


def exposure_by_industry(customers: DataFrame) -> DataFrame:
    """Positive exposure summed per known industry, smallest first."""
    return (
        customers.where((F.col("total_exposure") > 0) & F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(F.sum("total_exposure").cast("decimal(35,2)").alias("total_exposure"))
        .orderBy("total_exposure", "industry")
    )


def risk_distribution(customers: DataFrame) -> DataFrame:
    """Customers per risk category, without those that have no loan history."""
    return (
        customers.where(F.col("customer_risk_category") != "No Loan History")
        .groupBy("customer_risk_category")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def monthly_trend(summary: DataFrame) -> DataFrame:
    """Applications, approvals and approval rate for every month, oldest first."""
    return (
        summary.groupBy("application_month")
        .agg(
            F.sum("total_applications").cast("bigint").alias("total_applications"),
            F.sum("total_approvals").cast("bigint").alias("total_approvals"),
        )
        .withColumn("approval_rate", ratio_pct("total_approvals", "total_applications"))
        .orderBy(F.col("application_month").asc_nulls_last())
    )


def top_customers_table(customers: DataFrame, k: int = 10) -> DataFrame:
    """The top customers by exposure with exposure as whole dollars (``$1,234,568``)."""
    exposed = customers.where(F.col("total_exposure") > 0)
    top = exposed.orderBy(F.col("total_exposure").desc(), F.col("customer_id").asc()).limit(k)
    return top.select(
        "customer_id",
        "business_name",
        "industry",
        "state",
        "total_loans",
        whole_dollars("total_exposure").alias("total_exposure_display"),
        "avg_payment_health",
        "customer_risk_category",
    )
