"""What borrowers still owe at the end of every month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.exprs import month_start


def outstanding_balance_by_month(loans: DataFrame, silver_txns: DataFrame, as_of: date = date(2024, 6, 30)) -> DataFrame:
    """Open loans and their balances per product and month, from the first application up to ``as_of``.

    A balance is the loan amount less all dated repayments so far, and never
    below 0. Only months in which a loan starts or is repaid make rows: each
    says by how much the balance changed, and the changes are summed per
    product and month before they are added up over time. So no row is made
    per loan and month, and a loan with very many repayments is first reduced
    to one sum a month.
    """
    last = F.trunc(F.lit(as_of), "month")
    repaid = silver_txns.where("transaction_type = 'Repayment' and loan_id is not null and transaction_date is not null")
    repaid = repaid.groupBy("loan_id", month_start("transaction_date").alias("paid_in")).agg(F.sum("amount").alias("paid"))

    # Rows of one loan that agree in all that matters here have one balance.
    loan = ["application_id", "loan_product", "started", "loan_amount"]
    rows = loans.where("loan_amount is not null and application_date is not null").withColumn("started", month_start("application_date"))
    rows = rows.where(F.col("started") <= last).groupBy(*loan).agg(F.count("*").alias("n"))
    # Repayments before the application count from its month on.
    paid = rows.join(repaid, rows["application_id"] == repaid["loan_id"]).where(F.col("paid_in") <= last)
    events = paid.select(*loan, "n", F.greatest("started", "paid_in").alias("month"), "paid").unionByName(
        rows.select(*loan, "n", F.col("started").alias("month"), F.lit(0).cast("decimal(25,2)").alias("paid"))
    )
    events = events.groupBy(*loan, "n", "month").agg(F.sum("paid").alias("paid"))

    over_time = Window.partitionBy(*loan).orderBy("month")
    balance = F.greatest(F.col("loan_amount") - F.sum("paid").over(over_time), F.lit(0)).cast("decimal(25,2)")
    events = events.withColumn("balance", balance).withColumn("before", F.lag("balance").over(over_time))
    first = F.col("before").isNull()
    opened = (F.col("balance") > 0).cast("int") - F.coalesce((F.col("before") > 0).cast("int"), F.lit(0))
    changes = events.groupBy("loan_product", "month").agg(
        F.sum(F.when(first, F.col("n")).otherwise(0)).alias("loans"),
        F.sum(opened * F.col("n")).alias("open_loans"),
        F.sum(F.when(first, F.col("loan_amount") * F.col("n")).otherwise(0)).alias("original_amount"),
        F.sum((F.col("balance") - F.coalesce("before", F.lit(0))) * F.col("n")).alias("outstanding"),
    )

    # From here on there is one row for each product and calendar month.
    figures = {"loans": "bigint", "open_loans": "bigint", "original_amount": "decimal(25,2)", "outstanding": "decimal(38,2)"}
    months = changes.groupBy("loan_product").agg(F.explode(F.sequence(F.min("month"), last, F.expr("interval 1 month"))).alias("month"))
    blank = months.select("loan_product", "month", *(F.lit(0).cast(kind).alias(name) for name, kind in figures.items()))
    monthly = changes.unionByName(blank).groupBy("loan_product", "month").agg(*(F.sum(name).alias(name) for name in figures))
    so_far = Window.partitionBy("loan_product").orderBy("month")
    return monthly.select(
        "month", "loan_product", *(F.sum(name).over(so_far).cast(kind).alias(name) for name, kind in figures.items())
    )
