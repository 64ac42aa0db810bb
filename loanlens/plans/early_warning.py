"""Early-warning scan: grade every approved loan Critical, Warning or Watch.

Rules (first severity with any rule met wins; a NULL meets no rule):

* Critical: health below 30, 5 or more late payments, or repayment ratio below 10.
* Warning: health 30 to 50, 3 or 4 late payments, or repayment ratio below 30.
* Watch: health above 50 up to 65, 1 or 2 late payments, or a High or Very
  High risk tier with an amount above the portfolio's mean loan amount.

A loan without repayments has ratio 0 and is therefore Critical.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.exprs import ratio_pct

SEVERITIES = ("Critical", "Warning", "Watch")

# Recommended interventions per severity, in priority order.
ACTIONS = {
    "Critical": (
        "Immediate outreach to customer",
        "Review collateral position",
        "Consider restructuring options",
        "Escalate to credit committee",
    ),
    "Warning": (
        "Schedule customer check-in call",
        "Increase monitoring frequency",
        "Review against original risk assessment",
        "Consider early intervention offers (payment plan adjustments)",
    ),
    "Watch": (
        "Flag for next portfolio review",
        "Monitor for escalation to Warning",
        "No immediate action needed but track closely",
    ),
}

HIGH_RISK_TIERS = ("High", "Very High")


@dataclass(frozen=True)
class WarningRules:
    critical_health_below: int = 30
    critical_late_at_least: int = 5
    critical_ratio_below: int = 10
    warning_health_from: int = 30
    warning_health_to: int = 50
    warning_late: tuple[int, ...] = (3, 4)
    warning_ratio_below: int = 30
    watch_health_above: int = 50
    watch_health_to: int = 65
    watch_late: tuple[int, ...] = (1, 2)


SCAN_COLUMNS = [
    "application_id",
    "customer_id",
    "business_name",
    "industry",
    "loan_amount",
    "loan_product",
    "payment_health_score",
    "late_payment_count",
    "repayment_ratio",
    "risk_tier",
    "severity",
]


def severity_of(
    health: Column, late: Column, ratio: Column, tier: Column, above_mean: Column, rules: WarningRules = WarningRules()
) -> Column:
    """The first severity with any rule met, else NULL."""
    critical = (health < rules.critical_health_below) | (late >= rules.critical_late_at_least) | (
        ratio < rules.critical_ratio_below
    )
    warning = (
        health.between(rules.warning_health_from, rules.warning_health_to)
        | late.isin(*rules.warning_late)
        | (ratio < rules.warning_ratio_below)
    )
    watch = (
        ((health > rules.watch_health_above) & (health <= rules.watch_health_to))
        | late.isin(*rules.watch_late)
        | (tier.isin(*HIGH_RISK_TIERS) & above_mean)
    )
    return F.when(critical, "Critical").when(warning, "Warning").when(watch, "Watch")


def graded_loans(loans: DataFrame, customers: DataFrame, rules: WarningRules = WarningRules()) -> DataFrame:
    """Every loan row with its customer's name and industry and a severity (NULL if unflagged).

    The mean loan amount is one global aggregate used as a scalar
    subquery; the amount test cross-multiplies (amount x n > sum) so it is
    exact.
    """
    mean = loans.agg(
        F.struct(
            F.sum("loan_amount").cast("decimal(25,2)").alias("total"),
            F.count("loan_amount").cast("decimal(20,0)").alias("n"),
        )
    ).scalar()
    cust = customers.select(F.col("customer_id").alias("__cid"), "business_name", "industry")
    joined = loans.join(cust, loans["customer_id"] == cust["__cid"], "left")
    severity = severity_of(
        F.col("payment_health_score"),
        F.col("late_payment_count"),
        F.col("repayment_ratio"),
        F.col("risk_tier"),
        F.col("loan_amount") * mean["n"] > mean["total"],
        rules,
    )
    return joined.withColumn("severity", severity).drop("__cid")


def early_warning_scan(loans: DataFrame, customers: DataFrame, rules: WarningRules = WarningRules()) -> DataFrame:
    """One row per flagged loan row, with customer, amount, product, health, late count, ratio, tier."""
    return graded_loans(loans, customers, rules).where(F.col("severity").isNotNull()).select(*SCAN_COLUMNS)


def severity_order() -> F.Column:
    return F.when(F.col("severity") == "Critical", 0).when(F.col("severity") == "Warning", 1).otherwise(2)


def early_warning_summary(flags: DataFrame, loans: DataFrame) -> DataFrame:
    """Per severity: loans, customers, exposure, top industry and share of all loan rows.

    The top industry is the one with most flagged rows, ties to the
    alphabetically first: ``min_by`` over (-count, name) picks it inside
    the aggregate, with no window.
    """
    per_industry = (
        flags.where(F.col("industry").isNotNull())
        .groupBy("severity", "industry")
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy("severity")
        .agg(F.min_by("industry", F.struct(-F.col("__n"), F.col("industry"))).alias("top_industry"))
    )
    stats = flags.groupBy("severity").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("loan_amount").cast("decimal(25,2)").alias("exposure"),
    )
    total = loans.agg(F.count(F.lit(1))).scalar()
    return (
        stats.join(per_industry, "severity", "left")
        .select(
            "severity",
            "loans",
            "customers",
            "exposure",
            "top_industry",
            ratio_pct("loans", total).alias("portfolio_share_pct"),
        )
        .orderBy(severity_order())
    )


def early_warning_top(flags: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most concerning flagged loans: worst severity, lowest health, largest amount."""
    return flags.orderBy(
        severity_order(),
        F.col("payment_health_score").asc_nulls_last(),
        F.col("loan_amount").desc_nulls_last(),
        F.col("application_id").asc_nulls_last(),
    ).limit(k)


def early_warning_patterns(graded: DataFrame) -> DataFrame:
    """Flagged share against portfolio share by industry, product, score band and origination year.

    ``graded`` is every loan row with its severity (``graded_loans``). The
    four dimensions are unpivoted into (dimension, value) rows and counted
    in one aggregation.
    """
    score = F.col("credit_score")
    band_low = F.floor(score / 50) * 50
    score_band = F.when(score.isNotNull(), F.concat(band_low.cast("string"), F.lit("-"), (band_low + 49).cast("string")))
    pairs = F.array(
        F.struct(F.lit("industry").alias("dimension"), F.col("industry").alias("value")),
        F.struct(F.lit("loan_product").alias("dimension"), F.col("loan_product").alias("value")),
        F.struct(F.lit("score_band").alias("dimension"), score_band.alias("value")),
        F.struct(
            F.lit("origination_year").alias("dimension"), F.year("application_date").cast("string").alias("value")
        ),
    )
    long = graded.select(F.col("severity").isNotNull().alias("__flagged"), F.explode(pairs).alias("__p")).select(
        "__flagged", "__p.dimension", "__p.value"
    )
    counts = long.groupBy("dimension", "value").agg(
        F.count_if("__flagged").alias("flagged_loans"), F.count(F.lit(1)).alias("portfolio_loans")
    )
    totals = graded.agg(
        F.struct(
            F.count_if(F.col("severity").isNotNull()).alias("flagged"), F.count(F.lit(1)).alias("all")
        )
    ).scalar()
    out = counts.select(
        "dimension",
        "value",
        "flagged_loans",
        "portfolio_loans",
        ratio_pct("flagged_loans", totals["flagged"]).alias("flagged_share_pct"),
        ratio_pct("portfolio_loans", totals["all"]).alias("portfolio_share_pct"),
    )
    return out.withColumn(
        "over_representation", (F.col("flagged_share_pct") - F.col("portfolio_share_pct")).cast("decimal(5,1)")
    )


def early_warning_actions(flags: DataFrame) -> DataFrame:
    """The fixed interventions of each severity found, with the loans and exposure they cover."""
    spark = flags.sparkSession
    actions = spark.createDataFrame(
        [(sev, rank, text) for sev, texts in ACTIONS.items() for rank, text in enumerate(texts, start=1)],
        "severity string, action_rank int, action string",
    )
    stats = flags.groupBy("severity").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("loan_amount").cast("decimal(25,2)").alias("exposure")
    )
    return (
        stats.join(F.broadcast(actions), "severity", "inner")
        .select("severity", "action_rank", "action", "loans", "exposure")
        .orderBy(severity_order(), "action_rank")
    )
