"""Origination-month views of the book: vintage delinquency and exposure trend.

Vintage (cohort) delinquency shows how fast each origination month's loans
turn delinquent. For every origination month and every month on book from 0 up to the
as-of month, the share of that cohort's loan rows whose first late fee came
within that many months of the application date. Late fees are reduced to
one first date per loan before the join, so a loan with many fees reaches
it as one row; the output grows with the calendar, not with the rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.exprs import month_start, months_between_index, ratio_pct

DEFAULT_AS_OF = date(2024, 6, 30)


def first_late_fee(silver_txns: DataFrame) -> DataFrame:
    """The earliest late-fee date per loan."""
    return (
        silver_txns.where((F.col("transaction_type") == "Late Fee") & F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(F.min("transaction_date").alias("first_late_date"))
    )


def vintage_delinquency(loans: DataFrame, silver_txns: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Cumulative delinquency per (origination month, months on book)."""
    late = first_late_fee(silver_txns)
    dated = loans.where(F.col("application_date").isNotNull()).select("application_id", "application_date")
    joined = dated.join(late, dated["application_id"] == late["loan_id"], "left")
    # A first late fee dated before origination counts from month 0.
    offset = F.greatest(
        F.lit(0), months_between_index("first_late_date") - months_between_index("application_date")
    )
    per_loan = joined.select(
        month_start("application_date").alias("origination_month"),
        F.when(F.col("first_late_date").isNotNull(), offset).alias("months_to_late"),
    )
    cohorts = per_loan.groupBy("origination_month").agg(F.count(F.lit(1)).alias("loans"))
    firsts = (
        per_loan.where(F.col("months_to_late").isNotNull())
        .groupBy("origination_month", F.col("months_to_late").alias("months_on_book"))
        .agg(F.count(F.lit(1)).alias("__new_late"))
    )
    end = month_start(F.lit(as_of))
    span = months_between_index(end) - months_between_index("origination_month")
    grid = cohorts.where(F.col("origination_month") <= end).select(
        "origination_month", "loans", F.explode(F.sequence(F.lit(0), span)).alias("months_on_book")
    )
    # One window partition per cohort, ordered over its months on book.
    running = Window.partitionBy("origination_month").orderBy("months_on_book").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = grid.join(firsts, ["origination_month", "months_on_book"], "left").withColumn(
        "delinquent_loans", F.sum(F.coalesce(F.col("__new_late"), F.lit(0))).over(running).cast("bigint")
    )
    return filled.select(
        "origination_month",
        F.col("months_on_book").cast("int").alias("months_on_book"),
        "loans",
        "delinquent_loans",
        ratio_pct("delinquent_loans", "loans").alias("cumulative_delinquency_pct"),
    ).orderBy("origination_month", "months_on_book")


def exposure_trend_by_risk_category(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """New and cumulative exposure per month of origination and customer risk category.

    Loan amounts are summed per (customer, month) before customers are
    joined, so a customer with many loans reaches the join as one row per
    month; the running total is a window per category over its months.
    """
    per_customer = (
        loans.where(F.col("application_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("application_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("__loans"), F.sum("loan_amount").alias("__amount"))
    )
    joined = per_customer.join(customers.select("customer_id", "customer_risk_category"), "customer_id", "inner")
    monthly = joined.groupBy("month", "customer_risk_category").agg(
        F.sum("__loans").cast("bigint").alias("new_loans"),
        F.coalesce(F.sum("__amount"), F.lit(0)).cast("decimal(25,2)").alias("new_exposure"),
    )
    running = Window.partitionBy("customer_risk_category").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "month",
        "customer_risk_category",
        "new_loans",
        "new_exposure",
        F.sum("new_exposure").over(running).cast("decimal(35,2)").alias("cumulative_exposure"),
    ).orderBy("customer_risk_category", "month")
