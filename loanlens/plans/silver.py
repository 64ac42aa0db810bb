"""Silver layer: cleaned raw lending tables.

Each function is a pure ``DataFrame -> DataFrame`` plan; writing is left to
the caller. Filters that decide which rows exist come first so Catalyst can
push them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.exprs import band, month_start
from loanlens.operators.relational import latest_per_key

# Annual revenue bands (AUD, upper bounds exclusive).
REVENUE_BANDS = [(500_000, "Micro"), (2_000_000, "Small"), (10_000_000, "Medium")]
REVENUE_TOP_BAND = "Large"

# Employee-count bands (upper bounds exclusive).
EMPLOYEE_BANDS = [(5, "1-4"), (20, "5-19"), (100, "20-99")]
EMPLOYEE_TOP_BAND = "100+"

# Transaction amount categories (AUD, upper bounds exclusive).
AMOUNT_CATEGORIES = [(1_000, "Small"), (10_000, "Medium"), (100_000, "Large")]
AMOUNT_TOP_CATEGORY = "Very Large"

ABN_LENGTH = 11

CUSTOMER_COLUMNS = [
    "customer_id",
    "business_name",
    "abn",
    "industry",
    "state",
    "annual_revenue",
    "employees",
    "years_in_business",
    "registration_date",
    "created_at",
]

APPLICATION_COLUMNS = [
    "application_id",
    "customer_id",
    "application_date",
    "loan_amount",
    "loan_product",
    "loan_term_months",
    "interest_rate",
    "purpose",
    "status",
    "decision_date",
    "created_at",
]

ASSESSMENT_COLUMNS = ["credit_score", "risk_tier", "debt_service_ratio", "collateral_value", "model_version"]

TRANSACTION_COLUMNS = [
    "transaction_id",
    "loan_id",
    "customer_id",
    "transaction_date",
    "amount",
    "transaction_type",
    "status",
    "payment_method",
    "created_at",
]


def silver_customers(raw_customers: DataFrame) -> DataFrame:
    """One current row per customer with a valid 11-character ABN.

    The ABN filter runs before picking the newest version, so an older valid
    row beats a newer invalid one. A NULL ``created_at`` never wins over a
    value. State is upper-cased and trimmed; revenue and employee bands are
    added (NULL falls into the top band).
    """
    valid = raw_customers.where(F.length("abn") == ABN_LENGTH)
    current = latest_per_key(valid, ["customer_id"], [F.col("created_at").desc_nulls_last()])
    return current.select(
        *[F.upper(F.trim("state")).alias("state") if c == "state" else F.col(c) for c in CUSTOMER_COLUMNS],
        band("annual_revenue", REVENUE_BANDS, REVENUE_TOP_BAND).alias("revenue_band"),
        band("employees", EMPLOYEE_BANDS, EMPLOYEE_TOP_BAND).alias("employee_band"),
    )


def silver_loan_applications(raw_applications: DataFrame, raw_assessments: DataFrame) -> DataFrame:
    """Applications that were not withdrawn, each paired with its assessments.

    The status test is exact: NULL and ``'Withdrawn'`` go, ``'WITHDRAWN'``
    stays. An application without an assessment keeps one row with NULL
    assessment columns; one with two assessments gets two rows.
    """
    kept = raw_applications.where(F.col("status") != "Withdrawn").select(*APPLICATION_COLUMNS)
    scores = raw_assessments.select(F.col("application_id").alias("__app"), *ASSESSMENT_COLUMNS)
    joined = kept.join(scores, kept["application_id"] == scores["__app"], "left").drop("__app")
    return joined.select(
        *APPLICATION_COLUMNS,
        *ASSESSMENT_COLUMNS,
        F.datediff("decision_date", "application_date").alias("days_to_decision"),
        month_start("application_date").alias("application_month"),
        F.when(F.col("status") == "Approved", 1).otherwise(0).cast("int").alias("is_approved"),
    )


def silver_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Transactions that did not fail and moved a positive amount.

    Pending rows and their later re-sent copies both stay, as do exact
    repeats: the result is a multiset, the same as the raw feed minus
    dropped rows.
    """
    kept = raw_transactions.where((F.col("status") != "Failed") & (F.col("amount") > 0))
    return kept.select(
        *TRANSACTION_COLUMNS,
        F.coalesce(F.col("transaction_type") == "Late Fee", F.lit(False)).alias("is_late_payment"),
        month_start("transaction_date").alias("transaction_month"),
        band("amount", AMOUNT_CATEGORIES, AMOUNT_TOP_CATEGORY).alias("amount_category"),
    )
