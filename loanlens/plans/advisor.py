"""Loan risk advisor: benchmark new loan requests against the portfolio.

Decision rules (``AdviceRules``), first that holds wins:

1. Decline, tier Very High: score below 550, industry x product delinquency
   above 40%, or an existing loan of the customer with health below 50.
2. Review, tier High: score missing or below 650; amount, product mean or
   industry delinquency missing; amount above 1.5 x the product mean;
   industry delinquency above 30%; or any late payment in the history.
3. Approve, tier Low: score 750 or more, amount below the product mean,
   industry delinquency below 15%, and existing loans with mean health
   above 80.
4. Otherwise Conditional Approve, tier Medium.

Benchmarks have one row per category value (product, industry, tier), so
joining them to requests never fans out. A customer's history is rolled up
to one row before it is joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AdviceRules:
    decline_score_below: int = 550
    decline_combo_delinquency_above: float = 40.0
    decline_history_health_below: int = 50
    review_score_below: int = 650
    review_amount_over_product_mean: float = 1.5
    review_industry_delinquency_above: float = 30.0
    approve_score_at_least: int = 750
    approve_industry_delinquency_below: float = 15.0
    approve_history_health_above: float = 80.0


BENCHMARK_COLUMNS = ["benchmark", "segment1", "segment2", "n", "value"]


def _mean(column: str) -> Column:
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def _delinquency(df: DataFrame, name: str, seg1: str, seg2: str | None = None) -> DataFrame:
    keys = [seg1] + ([seg2] if seg2 else [])
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.count_if(F.col("late_payment_count") > 0).cast("double") * 100.0, F.count(F.lit(1))).alias(
            "value"
        ),
    )
    return grouped.select(
        F.lit(name).alias("benchmark"),
        F.col(seg1).alias("segment1"),
        (F.col(seg2) if seg2 else F.lit(None).cast("string")).alias("segment2"),
        "n",
        "value",
    )


def advisor_benchmarks(loans: DataFrame, customers: DataFrame, summary: DataFrame) -> DataFrame:
    """Score and size per product, approval per industry, delinquency per tier, industry and product."""
    none = F.lit(None).cast("string")
    by_product = loans.groupBy("loan_product").agg(
        F.count("credit_score").alias("__n_score"),
        F.avg("credit_score").cast("double").alias("__score"),
        F.count("loan_amount").alias("__n_amount"),
        _mean("loan_amount").alias("__amount"),
    )
    score = by_product.select(
        F.lit("avg_credit_score_by_product").alias("benchmark"),
        F.col("loan_product").alias("segment1"),
        none.alias("segment2"),
        F.col("__n_score").alias("n"),
        F.col("__score").alias("value"),
    )
    size = by_product.select(
        F.lit("avg_loan_size_by_product").alias("benchmark"),
        F.col("loan_product").alias("segment1"),
        none.alias("segment2"),
        F.col("__n_amount").alias("n"),
        F.col("__amount").alias("value"),
    )
    approval = (
        summary.groupBy("industry")
        .agg(F.sum("total_applications").alias("__a"), F.sum("total_approvals").alias("__p"))
        .select(
            F.lit("approval_rate_by_industry").alias("benchmark"),
            F.col("industry").alias("segment1"),
            none.alias("segment2"),
            F.col("__a").cast("bigint").alias("n"),
            F.try_divide(F.col("__p").cast("double") * 100.0, F.col("__a").cast("double")).alias("value"),
        )
    )
    with_industry = loans.join(customers.select("customer_id", "industry"), "customer_id", "inner")
    parts = [
        score,
        size,
        approval,
        _delinquency(loans, "delinquency_by_tier_product", "risk_tier", "loan_product"),
        _delinquency(with_industry, "delinquency_by_industry", "industry"),
        _delinquency(with_industry, "delinquency_by_industry_product", "industry", "loan_product"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*BENCHMARK_COLUMNS)


def _lookup(benchmarks: DataFrame, name: str, alias: str, two_keys: bool = False) -> DataFrame:
    chosen = benchmarks.where(F.col("benchmark") == name)
    cols = [F.col("segment1").alias(f"{alias}_k1")]
    if two_keys:
        cols.append(F.col("segment2").alias(f"{alias}_k2"))
    return chosen.select(*cols, F.col("value").alias(alias))


def customer_history(loans: DataFrame) -> DataFrame:
    """One row per customer: loan count, lowest and mean health, late payments."""
    return (
        loans.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("__hist_cid"))
        .agg(
            F.count(F.lit(1)).alias("history_loans"),
            F.min("payment_health_score").alias("history_min_health"),
            F.avg("payment_health_score").cast("double").alias("history_mean_health"),
            F.sum("late_payment_count").cast("bigint").alias("history_late_payments"),
            F.count_if(F.col("late_payment_count") > 0).alias("history_late_loans"),
        )
    )


def requests_with_context(requests: DataFrame, benchmarks: DataFrame, loans: DataFrame) -> DataFrame:
    """Each request with its product mean (pm), industry (di) and combo (dc) delinquency and history."""
    pm = _lookup(benchmarks, "avg_loan_size_by_product", "product_mean")
    di = _lookup(benchmarks, "delinquency_by_industry", "industry_delinquency")
    dc = _lookup(benchmarks, "delinquency_by_industry_product", "combo_delinquency", two_keys=True)
    hist = customer_history(loans)
    out = requests.join(pm, requests["loan_product"] == pm["product_mean_k1"], "left")
    out = out.join(di, out["industry"] == di["industry_delinquency_k1"], "left")
    out = out.join(
        dc,
        (out["industry"] == dc["combo_delinquency_k1"]) & (out["loan_product"] == dc["combo_delinquency_k2"]),
        "left",
    )
    out = out.join(hist, out["customer_id"] == hist["__hist_cid"], "left")
    return out.drop("product_mean_k1", "industry_delinquency_k1", "combo_delinquency_k1", "combo_delinquency_k2", "__hist_cid")


def _conditions(rules: AdviceRules) -> dict[str, Column]:
    score = F.col("credit_score")
    amount = F.col("loan_amount").cast("double")
    pm = F.col("product_mean")
    di = F.col("industry_delinquency")
    dc = F.col("combo_delinquency")
    return {
        "score_below_550": score < rules.decline_score_below,
        "combo_delinquency_over_40": dc > rules.decline_combo_delinquency_above,
        "history_health_below_50": F.col("history_min_health") < rules.decline_history_health_below,
        "score_550_to_649": (score >= rules.decline_score_below) & (score < rules.review_score_below),
        "score_missing": score.isNull(),
        "input_or_benchmark_missing": amount.isNull() | pm.isNull() | di.isNull(),
        "amount_over_1_5x_product_mean": amount > pm * rules.review_amount_over_product_mean,
        "industry_delinquency_over_30": di > rules.review_industry_delinquency_above,
        "prior_late_payment": F.col("history_late_loans") > 0,
        "score_750_plus": score >= rules.approve_score_at_least,
        "amount_below_product_mean": amount < pm,
        "industry_delinquency_below_15": di < rules.approve_industry_delinquency_below,
        "history_health_over_80": F.col("history_mean_health") > rules.approve_history_health_above,
    }


def _holds(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def advise(context: DataFrame, rules: AdviceRules = AdviceRules()) -> DataFrame:
    """Adds ``recommendation`` and ``risk_tier`` to requests with context."""
    c = {k: _holds(v) for k, v in _conditions(rules).items()}
    decline = c["score_below_550"] | c["combo_delinquency_over_40"] | c["history_health_below_50"]
    review = (
        c["score_missing"]
        | c["score_550_to_649"]
        | c["input_or_benchmark_missing"]
        | c["amount_over_1_5x_product_mean"]
        | c["industry_delinquency_over_30"]
        | c["prior_late_payment"]
    )
    approve = (
        c["score_750_plus"]
        & c["amount_below_product_mean"]
        & c["industry_delinquency_below_15"]
        & c["history_health_over_80"]
    )
    decision = (
        F.when(decline, F.struct(F.lit("Decline").alias("r"), F.lit("Very High").alias("t")))
        .when(review, F.struct(F.lit("Review").alias("r"), F.lit("High").alias("t")))
        .when(approve, F.struct(F.lit("Approve").alias("r"), F.lit("Low").alias("t")))
        .otherwise(F.struct(F.lit("Conditional Approve").alias("r"), F.lit("Medium").alias("t")))
    )
    return context.withColumn("__d", decision).select(
        "*", F.col("__d.r").alias("recommendation"), F.col("__d.t").alias("advised_risk_tier")
    ).drop("__d")


def loan_risk_advisor(requests: DataFrame, benchmarks: DataFrame, loans: DataFrame, rules: AdviceRules = AdviceRules()) -> DataFrame:
    """One recommendation and risk tier per request, with the benchmarks it used."""
    advised = advise(requests_with_context(requests, benchmarks, loans), rules)
    return advised.select(
        "request_id",
        "recommendation",
        F.col("advised_risk_tier").alias("risk_tier"),
        "credit_score",
        "loan_amount",
        "product_mean",
        "industry_delinquency",
        "combo_delinquency",
    )


def advice_factors(requests: DataFrame, benchmarks: DataFrame, loans: DataFrame, rules: AdviceRules = AdviceRules()) -> DataFrame:
    """Every rule condition that held for each request, with observed value and threshold."""
    ctx = requests_with_context(requests, benchmarks, loans)
    conds = _conditions(rules)
    score = F.col("credit_score").cast("double")
    ratio_to_mean = F.try_divide(F.col("loan_amount").cast("double"), F.col("product_mean"))
    evidence: dict[str, tuple[Column, float | None]] = {
        "score_below_550": (score, rules.decline_score_below),
        "combo_delinquency_over_40": (F.col("combo_delinquency"), rules.decline_combo_delinquency_above),
        "history_health_below_50": (F.col("history_min_health").cast("double"), rules.decline_history_health_below),
        "score_550_to_649": (score, rules.review_score_below),
        "score_missing": (F.lit(None).cast("double"), None),
        "input_or_benchmark_missing": (F.lit(None).cast("double"), None),
        "amount_over_1_5x_product_mean": (ratio_to_mean, rules.review_amount_over_product_mean),
        "industry_delinquency_over_30": (F.col("industry_delinquency"), rules.review_industry_delinquency_above),
        "prior_late_payment": (F.col("history_late_payments").cast("double"), 0),
        "score_750_plus": (score, rules.approve_score_at_least),
        "amount_below_product_mean": (ratio_to_mean, 1),
        "industry_delinquency_below_15": (F.col("industry_delinquency"), rules.approve_industry_delinquency_below),
        "history_health_over_80": (F.col("history_mean_health"), rules.approve_history_health_above),
    }
    items = [
        F.when(
            _holds(conds[name]),
            F.struct(
                F.lit(name).alias("factor"),
                observed.cast("double").alias("observed"),
                (F.lit(float(threshold)) if threshold is not None else F.lit(None)).cast("double").alias("threshold"),
            ),
        )
        for name, (observed, threshold) in evidence.items()
    ]
    exploded = ctx.select("request_id", F.explode(F.array_compact(F.array(*items))).alias("__f"))
    return exploded.select("request_id", "__f.factor", "__f.observed", "__f.threshold")
