"""Loans that have repaid less than was due."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.exprs import months_between_index


def repayment_arrears(loans: DataFrame, silver_txns: DataFrame, as_of: date = date(2024, 6, 30)) -> DataFrame:
    """Loan rows behind schedule on ``as_of``, with the shortfall and the instalments not covered.

    A loan is repaid in equal instalments, due on the last day of each month
    after that of its decision. Loans without a decision date or without a
    positive amount and term have no schedule and are left out. Repayments are
    summed per loan before the join, so a loan with very many of them is no
    burden to one task.
    """
    repaid = silver_txns.where((F.col("transaction_type") == "Repayment") & (F.col("transaction_date") <= F.lit(as_of)))
    repaid = repaid.groupBy("loan_id").agg(F.sum("amount").cast("decimal(25,2)").alias("repaid"))
    planned = loans.where("decision_date is not null and loan_amount > 0 and loan_term_months > 0")
    last_due = F.lit(as_of) if _ends_month(as_of) else F.add_months(F.lit(as_of), -1)
    passed = months_between_index(last_due) - months_between_index("decision_date")
    due = F.least("loan_term_months", F.greatest(passed, F.lit(0)))
    rows = planned.withColumn("instalments_due", due).where("instalments_due > 0")
    rows = rows.join(repaid, rows["application_id"] == repaid["loan_id"], "left")
    rows = rows.withColumn("repaid", F.coalesce("repaid", F.lit(0).cast("decimal(25,2)")))
    # Compared as whole multiples of the term, so that no instalment is ever rounded.
    rows = rows.withColumn("instalments_behind", F.expr("instalments_due - (repaid * loan_term_months) div loan_amount").cast("int"))
    missing = F.col("loan_amount") * F.col("instalments_due") - F.col("repaid") * F.col("loan_term_months")
    arrears = F.round(missing.cast("decimal(27,2)") / F.col("loan_term_months"), 2).cast("decimal(25,2)")
    return rows.where("instalments_behind > 0").select(
        "application_id",
        "customer_id",
        "loan_product",
        "loan_amount",
        "loan_term_months",
        "decision_date",
        "instalments_due",
        "repaid",
        arrears.alias("arrears"),
        "instalments_behind",
    )


def _ends_month(day: date) -> bool:
    return date.fromordinal(day.toordinal() + 1).day == 1
