"""Gold layer: loan performance, customer 360 and the monthly portfolio summary.

Every table aggregates its child rows before joining them to the parent
(one row per key on the child side), which keeps joins one-to-one and lets
partial aggregation absorb hot loans and customers before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.exprs import ratio_pct

MONEY_SUM = "decimal(25,2)"

# Payment health: points lost per late payment, and for repaying under 20%.
LATE_PAYMENT_PENALTY = 10
LOW_REPAYMENT_PENALTY = 20
LOW_REPAYMENT_RATIO = 20

# Customer risk category from the mean payment health of its loans.
RISK_CATEGORY_LOW = 80
RISK_CATEGORY_MEDIUM = 50

LOAN_PERFORMANCE_COLUMNS = [
    "application_id",
    "customer_id",
    "loan_product",
    "loan_amount",
    "loan_term_months",
    "interest_rate",
    "risk_tier",
    "credit_score",
    "application_date",
    "decision_date",
    "total_repaid",
    "total_interest_paid",
    "total_late_fees",
    "late_payment_count",
    "repayment_count",
    "last_payment_date",
    "repayment_ratio",
    "payment_health_score",
]


def _sum_of_type(kind: str) -> Column:
    return F.sum(F.when(F.col("transaction_type") == kind, F.col("amount")).otherwise(F.lit(0))).cast(MONEY_SUM)


def transaction_rollup(silver_txns: DataFrame) -> DataFrame:
    """Per loan: repayment, interest and late-fee sums and counts, last activity."""
    return silver_txns.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        _sum_of_type("Repayment").alias("total_repaid"),
        _sum_of_type("Interest").alias("total_interest_paid"),
        _sum_of_type("Late Fee").alias("total_late_fees"),
        F.count_if(F.col("transaction_type") == "Late Fee").alias("late_payment_count"),
        F.count_if(F.col("transaction_type") == "Repayment").alias("repayment_count"),
        F.max("transaction_date").alias("last_payment_date"),
    )


def repayment_ratio(repaid: Column, amount: Column) -> Column:
    """Percentage of the loan amount repaid."""
    return F.round(F.try_divide(repaid * F.lit(100).cast("decimal(3,0)"), amount), 2).cast("decimal(20,2)")


def payment_health(late_payments: Column, repaid: Column, amount: Column) -> Column:
    """100 less the penalties for late payments and for having repaid little, at least 0."""
    # The unrounded ratio is below 20 exactly when repaid * 100 < 20 * amount
    # (sign-aware); cross-multiplying keeps the test exact.
    low_repayment = (
        F.when(amount > 0, repaid * 100 < amount * LOW_REPAYMENT_RATIO)
        .when(amount < 0, repaid * 100 > amount * LOW_REPAYMENT_RATIO)
        .otherwise(F.lit(False))
    )
    return F.greatest(
        F.lit(0).cast("bigint"),
        F.lit(100) - late_payments * LATE_PAYMENT_PENALTY - F.when(low_repayment, LOW_REPAYMENT_PENALTY).otherwise(0),
    ).cast("int")


def loan_performance_from_rollup(apps: DataFrame, rollup: DataFrame) -> DataFrame:
    """Joins approved application rows to a per-loan transaction rollup and scores them."""
    approved = apps.where(F.col("status") == "Approved").select(
        "application_id",
        "customer_id",
        "loan_product",
        "loan_amount",
        "loan_term_months",
        "interest_rate",
        "risk_tier",
        "credit_score",
        "application_date",
        "decision_date",
    )
    joined = approved.join(rollup, approved["application_id"] == rollup["loan_id"], "left").drop("loan_id")
    zero_money = F.lit(0).cast(MONEY_SUM)
    filled = joined.select(
        *approved.columns,
        F.coalesce("total_repaid", zero_money).alias("total_repaid"),
        F.coalesce("total_interest_paid", zero_money).alias("total_interest_paid"),
        F.coalesce("total_late_fees", zero_money).alias("total_late_fees"),
        F.coalesce("late_payment_count", F.lit(0).cast("bigint")).alias("late_payment_count"),
        F.coalesce("repayment_count", F.lit(0).cast("bigint")).alias("repayment_count"),
        "last_payment_date",
    )
    amount = F.col("loan_amount")
    repaid = F.col("total_repaid")
    return filled.select(
        *LOAN_PERFORMANCE_COLUMNS[:16],
        repayment_ratio(repaid, amount).alias("repayment_ratio"),
        payment_health(F.col("late_payment_count"), repaid, amount).alias("payment_health_score"),
    )


def gold_loan_performance(silver_apps: DataFrame, silver_txns: DataFrame) -> DataFrame:
    """One row per approved application row, with its payment performance.

    Repeated or twice-assessed applications give several rows, as in silver.
    """
    return loan_performance_from_rollup(silver_apps, transaction_rollup(silver_txns))


CUSTOMER_360_COLUMNS = [
    "customer_id",
    "business_name",
    "industry",
    "state",
    "annual_revenue",
    "employees",
    "years_in_business",
    "revenue_band",
    "employee_band",
    "total_loans",
    "total_exposure",
    "total_repaid",
    "avg_credit_score",
    "avg_payment_health",
    "total_late_payments",
    "last_activity_date",
    "avg_interest_rate",
    "customer_risk_category",
]


#: Sums over a customer's loans. They can be added up over any parts of the loans.
CUSTOMER_LOAN_SUMS = {
    "total_loans": "bigint",
    "total_exposure": MONEY_SUM,
    "total_repaid": "decimal(35,2)",
    "total_late_payments": "bigint",
    "score": "bigint",
    "scored": "bigint",
    "health": "bigint",
    "rate": "decimal(25,2)",
    "rated": "bigint",
    "activity_days": "bigint",
}


def add_up(df: DataFrame, keys: list[str], sums: dict[str, str], *others: Column) -> DataFrame:
    """Sums of columns per key, null counted as 0, in the given types; ``others`` are further aggregates."""
    added = [F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in sums.items()]
    return df.groupBy(*keys).agg(*added, *others)


def customer_loan_sums(loans: DataFrame) -> DataFrame:
    """``CUSTOMER_LOAN_SUMS`` and the last activity of each customer with loans."""
    one = F.lit(1)
    rows = loans.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        one.alias("total_loans"),
        F.col("loan_amount").alias("total_exposure"),
        "total_repaid",
        F.col("late_payment_count").alias("total_late_payments"),
        F.col("credit_score").alias("score"),
        F.when(F.col("credit_score").isNotNull(), one).alias("scored"),
        F.col("payment_health_score").alias("health"),
        F.col("interest_rate").alias("rate"),
        F.when(F.col("interest_rate").isNotNull(), one).alias("rated"),
        F.datediff("last_payment_date", F.lit("1970-01-01")).alias("activity_days"),
        "last_payment_date",
    )
    return add_up(rows, ["customer_id"], CUSTOMER_LOAN_SUMS, F.max("last_payment_date").alias("last_activity_date"))


def customer_360_from_sums(silver_customers: DataFrame, sums: DataFrame) -> DataFrame:
    """One row per clean customer from the sums over its loans."""
    base = silver_customers.select(*CUSTOMER_360_COLUMNS[:9])
    joined = base.join(sums.withColumnRenamed("customer_id", "__key"), F.col("customer_id") == F.col("__key"), "left")

    def total(name: str) -> Column:
        return F.coalesce(name, F.lit(0).cast(CUSTOMER_LOAN_SUMS[name])).alias(name)

    def mean(value: str, count: str) -> Column:
        return F.try_divide(F.col(value).cast("double"), F.col(count))

    health = mean("health", "total_loans")
    category = (
        F.when(health.isNull(), "No Loan History")
        .when(health >= RISK_CATEGORY_LOW, "Low Risk")
        .when(health >= RISK_CATEGORY_MEDIUM, "Medium Risk")
        .otherwise("High Risk")
    )
    return joined.select(
        *base.columns,
        total("total_loans"),
        total("total_exposure"),
        total("total_repaid"),
        mean("score", "scored").alias("avg_credit_score"),
        health.alias("avg_payment_health"),
        total("total_late_payments"),
        "last_activity_date",
        mean("rate", "rated").alias("avg_interest_rate"),
        category.alias("customer_risk_category"),
    )


def gold_customer_360(silver_customers: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per clean customer, with or without loans; orphan loans are ignored."""
    return customer_360_from_sums(silver_customers, customer_loan_sums(loans))


PORTFOLIO_KEYS = ["application_month", "industry", "state", "loan_product"]


#: Sums over applications. They can be added up over any parts of the applications.
APPLICATION_SUMS = {
    "apps": "bigint",
    "approved": "bigint",
    "amount": MONEY_SUM,
    "amount_n": "bigint",
    "score": "bigint",
    "score_n": "bigint",
    "days": "bigint",
    "days_n": "bigint",
}
CUSTOMER_MONTH_KEYS = ["application_month", "customer_id", "loan_product"]


def customer_months(silver_apps: DataFrame) -> DataFrame:
    """``APPLICATION_SUMS`` per month, customer and product."""
    one = F.lit(1)
    rows = silver_apps.select(
        *CUSTOMER_MONTH_KEYS,
        one.alias("apps"),
        F.col("is_approved").alias("approved"),
        F.col("loan_amount").alias("amount"),
        F.when(F.col("loan_amount").isNotNull(), one).alias("amount_n"),
        F.col("credit_score").alias("score"),
        F.when(F.col("credit_score").isNotNull(), one).alias("score_n"),
        F.col("days_to_decision").alias("days"),
        F.when(F.col("days_to_decision").isNotNull(), one).alias("days_n"),
    )
    return add_up(rows, CUSTOMER_MONTH_KEYS, APPLICATION_SUMS)


PORTFOLIO_SUMS = APPLICATION_SUMS | {"customers": "bigint"}


def portfolio_cells(months: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """``PORTFOLIO_SUMS`` per (month, industry, state, product) from one row per month, customer and product."""
    attrs = silver_customers.select(F.col("customer_id").alias("__cust"), "industry", "state")
    joined = months.join(attrs, months["customer_id"] == attrs["__cust"], "left")
    named = joined.withColumn("customers", F.when(F.col("customer_id").isNotNull(), 1))
    return add_up(named, PORTFOLIO_KEYS, PORTFOLIO_SUMS)


def summary_from_cells(cells: DataFrame) -> DataFrame:
    """The published monthly figures; means are exact sums over counts."""

    def mean(total: str, count: str, scale: int, precision: int, sum_type: str) -> Column:
        q = F.try_divide(F.col(total).cast(sum_type), F.col(count).cast("decimal(20,0)"))
        return F.round(q, scale).cast(f"decimal({precision},{scale})")

    return cells.select(
        *PORTFOLIO_KEYS,
        F.col("apps").alias("total_applications"),
        F.col("approved").alias("total_approvals"),
        F.when(F.col("amount_n") > 0, F.col("amount")).alias("total_loan_amount"),
        mean("amount", "amount_n", 2, 17, MONEY_SUM).alias("avg_loan_amount"),
        mean("score", "score_n", 0, 6, "decimal(20,0)").alias("avg_credit_score"),
        mean("days", "days_n", 1, 8, "decimal(20,0)").alias("avg_days_to_decision"),
        F.col("customers").alias("unique_customers"),
        ratio_pct("approved", "apps", 1, 4).alias("approval_rate"),
    )


def gold_portfolio_summary(silver_apps: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Monthly figures per (month, industry, state, product); NULLs form their own groups.

    Applications are first rolled up per (month, customer, product), so the
    join to customers carries at most one row per customer, month and product
    however many applications a customer files.
    """
    return summary_from_cells(portfolio_cells(customer_months(silver_apps), silver_customers))
