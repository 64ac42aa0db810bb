"""Build checks and exploratory profiles of the lending tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.exprs import mean_exact, ratio_pct
from loanlens.operators.relational import rank_desc, with_share_of_total

MONEY_SUM = "decimal(25,2)"

# Months of the July-based fiscal year, by fiscal quarter.
FISCAL_QUARTERS = {"Q1": (7, 8, 9), "Q2": (10, 11, 12), "Q3": (1, 2, 3), "Q4": (4, 5, 6)}

# Approximate quantile settings: deciles, with rank error far below 1%.
DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
QUANTILE_ACCURACY = 10_000


def row_counts(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """``(layer, table_name, rows)`` for each named table, in one Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows"
        )
        for layer, name, df in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def filter_reconciliation(raw: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]) -> DataFrame:
    """Raw against silver row counts for customers, applications and transactions."""
    pairs = [
        ("Customers", raw["raw_customers"], silver["silver_customers"]),
        ("Loan Applications", raw["raw_loan_applications"], silver["silver_loan_applications"]),
        ("Transactions", raw["raw_transactions"], silver["silver_transactions"]),
    ]
    parts = [
        r.agg(F.count(F.lit(1)).alias("raw_count")).select(
            F.lit(name).alias("table_name"), "raw_count", s.agg(F.count(F.lit(1))).scalar().alias("silver_count")
        )
        for name, r, s in pairs
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("filtered", F.col("raw_count") - F.col("silver_count"))


def build_parity(build_a: Mapping[str, DataFrame], build_b: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of two builds side by side; ``matches`` only when both exist and agree."""
    a = row_counts([("a", name, df) for name, df in build_a.items()]).select(
        "table_name", F.col("rows").alias("rows_a")
    )
    b = row_counts([("b", name, df) for name, df in build_b.items()]).select(
        "table_name", F.col("rows").alias("rows_b")
    )
    joined = a.join(b, "table_name", "full")
    matches = F.coalesce(F.col("rows_a") == F.col("rows_b"), F.lit(False))
    return joined.select("table_name", "rows_a", "rows_b", matches.alias("matches")).orderBy("table_name")


def industry_profile(silver_customers: DataFrame) -> DataFrame:
    """Clean customers per industry, largest first."""
    return (
        silver_customers.groupBy("industry")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.col("customer_count").desc(), F.col("industry").asc_nulls_last())
    )


def status_profile(silver_apps: DataFrame) -> DataFrame:
    """Count, mean amount and mean score per exact status spelling."""
    return (
        silver_apps.groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("count"),
            mean_exact("loan_amount", 2, 17, MONEY_SUM).alias("avg_loan_amount"),
            mean_exact("credit_score", 0, 6).alias("avg_credit_score"),
        )
        .orderBy(F.col("count").desc(), F.col("status").asc_nulls_last())
    )


def risk_tier_profile(silver_apps: DataFrame) -> DataFrame:
    """Count and mean score per known risk tier, best tier first."""
    return (
        silver_apps.where(F.col("risk_tier").isNotNull())
        .groupBy("risk_tier")
        .agg(F.count(F.lit(1)).alias("count"), mean_exact("credit_score", 0, 6).alias("avg_credit_score"))
        .orderBy(F.col("avg_credit_score").desc_nulls_last(), "risk_tier")
    )


def _fiscal_quarter(month: F.Column) -> F.Column:
    out = None
    for label, months in FISCAL_QUARTERS.items():
        out = F.when(month.isin(*months), label) if out is None else out.when(month.isin(*months), label)
    return out


def seasonal_volume(raw_apps: DataFrame) -> DataFrame:
    """Applications by calendar month with the July-based fiscal quarter and share."""
    monthly = (
        raw_apps.where(F.col("application_date").isNotNull())
        .groupBy(F.month("application_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("applications"))
    )
    shares = with_share_of_total(monthly, "applications", "share_pct")
    return shares.select(
        F.col("month").cast("int").alias("month"),
        _fiscal_quarter(F.col("month")).alias("fiscal_quarter"),
        "applications",
        "share_pct",
    ).orderBy("month")


def score_by_industry(silver_apps: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Mean, lowest and highest credit score of scored applications per industry."""
    scored = silver_apps.where(F.col("credit_score").isNotNull()).select("customer_id", "credit_score")
    joined = scored.join(silver_customers.select("customer_id", "industry"), "customer_id", "inner")
    return joined.groupBy("industry").agg(
        F.count(F.lit(1)).alias("applications"),
        mean_exact("credit_score", 1, 6).alias("avg_credit_score"),
        F.min("credit_score").alias("min_credit_score"),
        F.max("credit_score").alias("max_credit_score"),
    )


def score_by_model_version(raw_assessments: DataFrame) -> DataFrame:
    """Exact score distribution per scoring model version.

    ``percentile`` interpolates linearly at position p x (n - 1); it keeps
    one counter per distinct score, and credit scores take a few hundred
    values, so its memory stays bounded at any row count.
    """
    scored = raw_assessments.where(F.col("credit_score").isNotNull())
    quartiles = F.percentile(F.col("credit_score"), [0.25, 0.5, 0.75])
    grouped = scored.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("assessments"),
        mean_exact("credit_score", 1, 6).alias("avg_credit_score"),
        F.min("credit_score").alias("min_credit_score"),
        quartiles.alias("__q"),
        F.max("credit_score").alias("max_credit_score"),
    )
    return grouped.select(
        "model_version",
        "assessments",
        "avg_credit_score",
        "min_credit_score",
        F.col("__q")[0].cast("double").alias("p25"),
        F.col("__q")[1].cast("double").alias("p50"),
        F.col("__q")[2].cast("double").alias("p75"),
        "max_credit_score",
    )


def late_fee_share_by_industry(silver_txns: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Late fees as a share of clean transactions, and their amount, per industry.

    Transactions are rolled up per customer before joining customers, so a
    customer holding a large share of all transactions reaches the join as
    one row.
    """
    per_customer = (
        silver_txns.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("is_late_payment").alias("late"),
            F.sum(F.when(F.col("is_late_payment"), F.col("amount")).otherwise(F.lit(0))).alias("late_amount"),
        )
    )
    joined = per_customer.join(silver_customers.select("customer_id", "industry"), "customer_id", "inner")
    return (
        joined.groupBy("industry")
        .agg(
            F.sum("n").cast("bigint").alias("transactions"),
            F.sum("late").cast("bigint").alias("late_fees"),
            F.sum("late_amount").cast(MONEY_SUM).alias("late_fee_amount"),
        )
        .select(
            "industry",
            "transactions",
            "late_fees",
            ratio_pct("late_fees", "transactions").alias("late_fee_share_pct"),
            "late_fee_amount",
        )
    )


def revenue_by_industry(silver_customers: DataFrame) -> DataFrame:
    """Industries ranked by the combined annual revenue of their clean customers."""
    totals = silver_customers.groupBy("industry").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("annual_revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        mean_exact("annual_revenue", 2, 17, MONEY_SUM).alias("avg_revenue"),
    )
    return rank_desc(totals, "total_revenue", "revenue_rank").orderBy("revenue_rank", F.col("industry").asc_nulls_last())


def score_quantiles_approx(raw_assessments: DataFrame, quantiles: Sequence[float] = DECILES) -> DataFrame:
    """Approximate credit-score quantiles per (model version, risk tier).

    ``percentile_approx`` keeps a bounded summary per group (rank error
    about 1/accuracy of n), so memory does not grow with the rows.
    """
    scored = raw_assessments.where(F.col("credit_score").isNotNull())
    grouped = scored.groupBy("model_version", "risk_tier").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("credit_score", list(quantiles), QUANTILE_ACCURACY).alias("__scores"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    exploded = grouped.select("model_version", "risk_tier", "n", F.posexplode("__scores").alias("__pos", "__score"))
    return exploded.select(
        "model_version",
        "risk_tier",
        F.element_at(qs, F.col("__pos") + 1).alias("q"),
        "n",
        F.col("__score").cast("int").alias("score"),
    )
