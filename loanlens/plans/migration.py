"""How loans move between the early-warning severities from month to month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.plans.early_warning import WarningRules, severity_of
from loanlens.plans.gold import MONEY_SUM, payment_health, repayment_ratio


def month_ends(as_of: date, n: int) -> list[date]:
    """The ``n`` latest month ends up to ``as_of``, oldest first."""
    ends = [(as_of + timedelta(days=1)).replace(day=1) - timedelta(days=1)]
    while len(ends) < n:
        ends.append(ends[-1].replace(day=1) - timedelta(days=1))
    return ends[::-1]


def early_warning_migration(
    loans: DataFrame, silver_txns: DataFrame, as_of: date = date(2024, 6, 30), n: int = 12, rules: WarningRules = WarningRules()
) -> DataFrame:
    """Loan rows and their amounts per month, severity at its start and severity at its end.

    Each severity is the one the scan would have given on that day. 'None' means
    that no rule was met, 'New' that the loan came within the month. Loans and
    transactions without a date never count. Transactions are read once and
    summed per loan for all month ends together; the months of a loan are
    then graded within its row, so only counts are shuffled.
    """
    ends = month_ends(as_of, n + 1)
    dated = silver_txns.where(F.col("transaction_date") <= F.lit(ends[-1])).where(F.col("transaction_type").isin("Repayment", "Late Fee"))

    def by(end: date, kind: str) -> Column:
        return (F.col("transaction_type") == kind) & (F.col("transaction_date") <= F.lit(end))

    so_far = dated.groupBy("loan_id").agg(
        F.array(*(F.sum(F.when(by(end, "Repayment"), F.col("amount"))).cast(MONEY_SUM) for end in ends)).alias("repaid"),
        F.array(*(F.count_if(by(end, "Late Fee")) for end in ends)).alias("late"),
    )
    rows = loans.where(F.col("application_date") <= F.lit(ends[-1])).select("application_id", "application_date", "loan_amount", "risk_tier")
    amounts = [F.when(F.col("application_date") <= F.lit(end), F.col("loan_amount")) for end in ends]
    # The portfolio's mean amount on each day, as sums and counts in one row.
    means = rows.agg(F.array(*(F.struct(F.sum(a).cast(MONEY_SUM).alias("total"), F.count(a).cast("decimal(20,0)").alias("n")) for a in amounts))).scalar()
    rows = rows.join(so_far, rows["application_id"] == so_far["loan_id"], "left").withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n))))
    days = F.array(*(F.lit(end) for end in ends))

    def severity(k: Column) -> Column:
        repaid = F.coalesce(F.col("repaid")[k], F.lit(0).cast(MONEY_SUM))
        late = F.coalesce(F.col("late")[k], F.lit(0).cast("bigint"))
        amount = F.col("loan_amount")
        above_mean = amount * means[k]["n"] > means[k]["total"]
        graded = severity_of(payment_health(late, repaid, amount), late, repayment_ratio(repaid, amount), F.col("risk_tier"), above_mean, rules)
        return F.when(F.col("application_date") <= days[k], F.coalesce(graded, F.lit("None"))).otherwise("New")

    moved = rows.where(F.col("application_date") <= days[F.col("k")]).select(
        F.trunc(days[F.col("k")], "month").alias("month"),
        severity(F.col("k") - 1).alias("from_severity"),
        severity(F.col("k")).alias("to_severity"),
        "loan_amount",
    )
    return moved.groupBy("month", "from_severity", "to_severity").agg(
        F.count("*").alias("loans"), F.coalesce(F.sum("loan_amount"), F.lit(0)).cast(MONEY_SUM).alias("exposure")
    )
