"""What the lender knew of every applicant on the day of the application."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(25,2)"
COUNTS = {"prior_applications": "bigint", "prior_declined": "bigint", "prior_loans": "bigint", "repaid": MONEY, "late_fees": "bigint"}
LOAN = ["customer_id", "application_id"]


def applicant_history(applications: DataFrame, customers: DataFrame, silver_txns: DataFrame) -> DataFrame:
    """Other applications, loans and payments of the same customer before each application date, and its last known revenue.

    Everything that happened is first summed per customer and day, so the
    running totals over a customer's past take one row a day, however many
    applications and payments there are. An application filed again on a later
    day is no part of its own past: what it added is taken off again.
    """
    asked = applications.select("application_id", "customer_id", "application_date").distinct()
    filings = applications.where("customer_id is not null and application_date is not null").groupBy(*LOAN).agg(
        F.min("application_date").alias("applied"), _first_decision("Declined").alias("declined"), _first_decision("Approved").alias("started")
    )
    payments = _payments(filings, silver_txns)
    past = _past(asked, filings, payments, customers)

    # What the application itself had added by then.
    again = asked.join(filings, LOAN).where("applied < application_date")
    day = F.col("application_date")
    own = (
        again.join(payments, LOAN, "left")
        .groupBy(*LOAN, "application_date", "declined", "started")
        .agg(*(F.sum(F.when(F.col("day") < day, F.col(name))).alias(f"own_{name}") for name in ("repaid", "late_fees")))
        .withColumns({
            "own_prior_applications": F.lit(1),
            "own_prior_declined": (F.col("declined") < day).cast("int"),
            "own_prior_loans": (F.col("started") < day).cast("int"),
        })
        .drop("declined", "started")
    )
    joined = asked.join(past, ["customer_id", "application_date"], "left").join(own, [*LOAN, "application_date"], "left")

    def others(name: str) -> Column:
        return (F.coalesce(name, F.lit(0)) - F.coalesce(f"own_{name}", F.lit(0))).cast(COUNTS[name]).alias(name)

    last_fee = F.when(F.col("latest.application_id") == F.col("application_id"), F.col("next_latest")).otherwise(F.col("latest.fee"))
    return joined.select(
        "application_id",
        "customer_id",
        "application_date",
        *(others(name) for name in COUNTS),
        last_fee.alias("last_late_fee"),
        F.col("record.annual_revenue").alias("annual_revenue"),
    )


def _first_decision(status: str) -> Column:
    """The first day on which an application had been both filed and decided so."""
    decided = (F.col("status") == status) & F.col("decision_date").isNotNull()
    return F.min(F.when(decided, F.greatest("application_date", "decision_date")))


def _payments(filings: DataFrame, silver_txns: DataFrame) -> DataFrame:
    """Repayments and late fees per loan and ``day``, none before the loan was approved."""
    dated = silver_txns.where("transaction_type in ('Repayment', 'Late Fee') and transaction_date is not null")
    late = F.col("transaction_type") == "Late Fee"
    daily = dated.groupBy("loan_id", "transaction_date").agg(
        F.sum(F.when(~late, F.col("amount"))).alias("repaid"), F.count_if(late).alias("late_fees")
    )
    loans = filings.where("started is not null")
    paid = loans.join(daily, loans["application_id"] == daily["loan_id"]).withColumn("day", F.greatest("started", "transaction_date"))
    return paid.groupBy(*LOAN, "day").agg(
        F.sum("repaid").alias("repaid"),
        F.sum("late_fees").alias("late_fees"),
        F.max(F.when(F.col("late_fees") > 0, F.col("transaction_date"))).alias("fee"),
    )


def _past(asked: DataFrame, filings: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Totals per customer over all days before each ``application_date``.

    ``latest`` is the latest late fee with its application, ``next_latest`` the
    latest one of any other application.
    """
    firsts = {"applied": "prior_applications", "declined": "prior_declined", "started": "prior_loans"}
    events = [
        *(filings.select("customer_id", F.col(first).alias("day"), F.lit(1).alias(name)) for first, name in firsts.items()),
        payments.select("customer_id", "day", "repaid", "late_fees"),
        customers.select("customer_id", F.to_date("created_at").alias("day"), F.struct("created_at", "annual_revenue").alias("record")),
    ]
    changes = events[0]
    for more in events[1:]:
        changes = changes.unionByName(more, allowMissingColumns=True)
    changes = changes.where("customer_id is not null and day is not null").groupBy("customer_id", "day")
    changes = changes.agg(*(F.sum(name).alias(name) for name in COUNTS), F.max("record").alias("record"))

    # Two applications a day are enough to know the latest fee without any one of them.
    newest = Window.partitionBy("customer_id", "day").orderBy(F.desc("fee"), F.desc("application_id"))
    fees = payments.where("fee is not null").withColumn("place", F.row_number().over(newest)).where("place <= 2")
    fees = fees.select("customer_id", "day", F.struct("fee", "application_id").alias("late"))

    days = asked.where("customer_id is not null").select("customer_id", F.col("application_date").alias("day"), F.lit(True).alias("asked")).distinct()
    line = changes.unionByName(fees, allowMissingColumns=True).unionByName(days, allowMissingColumns=True)
    # An application comes before all else that happened on its day.
    in_order = Window.partitionBy("customer_id").orderBy("day", F.desc_nulls_last("asked"), "late")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = line.withColumns({
        **{name: F.sum(name).over(so_far) for name in COUNTS},
        "record": F.max("record").over(so_far),
        "latest": F.max("late").over(so_far),
        "before": F.max("late").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
    })
    # Beaten fees: those that are not the latest when they come, and the latest ones that another application replaces.
    leader = F.col("latest.application_id")
    beaten = F.when(F.col("late.application_id") != leader, F.col("late.fee")).when(F.col("before.application_id") != leader, F.col("before.fee"))
    line = line.withColumn("next_latest", F.max(beaten).over(so_far))
    return line.where("asked").select("customer_id", F.col("day").alias("application_date"), *COUNTS, "record", "latest", "next_latest")
