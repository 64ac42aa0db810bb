"""Every branch of the early-warning, advice and health-check rules, plus the metric layer and sources."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanlens.functions.exprs import compact_amount, ratio_pct, whole_dollars
from loanlens.plans import advisor, early_warning, health, metrics
from loanlens.sources.raw import SchemaMismatch, read_source

LOAN_SCHEMA = (
    "application_id string, customer_id string, loan_product string, loan_amount decimal(15,2), "
    "loan_term_months int, interest_rate decimal(5,2), risk_tier string, credit_score int, application_date date, "
    "decision_date date, total_repaid decimal(25,2), total_interest_paid decimal(25,2), total_late_fees decimal(25,2), "
    "late_payment_count bigint, repayment_count bigint, last_payment_date date, repayment_ratio decimal(20,2), "
    "payment_health_score int"
)
CUSTOMER_SCHEMA = "customer_id string, business_name string, industry string, state string, total_loans bigint"


def _loan(aid, health_score, late, ratio, tier="Low", amount="1000.00", cid="C1", product="Term Loan", score=700):
    r = None if ratio is None else Decimal(ratio)
    return (
        aid, cid, product, Decimal(amount), 12, Decimal("8.00"), tier, score, date(2023, 5, 1), date(2023, 5, 9),
        Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), late, 0, None, r, health_score,
    )


def _severity(spark, loans):
    df = spark.createDataFrame(loans, LOAN_SCHEMA)
    customers = spark.createDataFrame([("C1", "Biz", "Retail", "NSW", 1)], CUSTOMER_SCHEMA)
    return {r.application_id: r.severity for r in early_warning.graded_loans(df, customers).collect()}


def test_early_warning_severity_branches(spark):
    loans = [
        _loan("crit_health", 29, 0, "90"),
        _loan("crit_late", 90, 5, "90"),
        _loan("crit_ratio", 90, 0, "9.99"),
        _loan("warn_health_30", 30, 0, "90"),
        _loan("warn_health_50", 50, 0, "90"),
        _loan("warn_late", 90, 3, "90"),
        _loan("warn_ratio", 90, 0, "29.99"),
        _loan("watch_health", 65, 0, "90"),
        _loan("watch_late", 90, 1, "90"),
        _loan("watch_big_risky", 90, 0, "90", tier="Very High", amount="5000.00"),
        _loan("small_risky", 90, 0, "90", tier="High", amount="10.00"),
        _loan("healthy", 66, 0, "30"),
        _loan("null_ratio", 100, 0, None),
    ]
    got = _severity(spark, loans)
    assert {k: v for k, v in got.items() if k.startswith("crit")} == dict.fromkeys(["crit_health", "crit_late", "crit_ratio"], "Critical")
    assert {k: v for k, v in got.items() if k.startswith("warn")} == dict.fromkeys(
        ["warn_health_30", "warn_health_50", "warn_late", "warn_ratio"], "Warning"
    )
    assert got["watch_health"] == got["watch_late"] == got["watch_big_risky"] == "Watch"
    assert got["small_risky"] is None and got["healthy"] is None and got["null_ratio"] is None


def _requests(spark, rows):
    schema = (
        "request_id string, requested_at timestamp_ntz, customer_id string, loan_product string, "
        "loan_amount decimal(15,2), loan_term_months int, industry string, state string, credit_score int"
    )
    return spark.createDataFrame([(r[0], None, r[1], r[2], Decimal(r[3]) if r[3] else None, 12, r[4], "NSW", r[5]) for r in rows], schema)


def test_advisor_branches(spark):
    benchmarks = spark.createDataFrame(
        [
            ("avg_loan_size_by_product", "Term Loan", None, 10, 1000.0),
            ("delinquency_by_industry", "Retail", None, 10, 10.0),
            ("delinquency_by_industry", "Mining", None, 10, 35.0),
            ("delinquency_by_industry", "Farming", None, 10, 20.0),
            ("delinquency_by_industry_product", "Retail", "Term Loan", 10, 10.0),
            ("delinquency_by_industry_product", "Farming", "Term Loan", 10, 45.0),
        ],
        "benchmark string, segment1 string, segment2 string, n long, value double",
    )
    loans = spark.createDataFrame(
        [_loan("L1", 95, 0, "90", cid="GOOD"), _loan("L2", 40, 0, "90", cid="SICK"), _loan("L3", 85, 2, "90", cid="LATE")],
        LOAN_SCHEMA,
    )
    rows = [
        ("low_score", None, "Term Loan", "500.00", "Retail", 540),
        ("bad_combo", None, "Term Loan", "500.00", "Farming", 700),
        ("sick_history", "SICK", "Term Loan", "500.00", "Retail", 800),
        ("mid_score", None, "Term Loan", "500.00", "Retail", 600),
        ("no_score", None, "Term Loan", "500.00", "Retail", None),
        ("big_amount", None, "Term Loan", "1600.00", "Retail", 700),
        ("risky_industry", None, "Term Loan", "500.00", "Mining", 700),
        ("late_history", "LATE", "Term Loan", "500.00", "Retail", 800),
        ("new_product", None, "Trade Finance", "500.00", "Retail", 800),
        ("approve", "GOOD", "Term Loan", "500.00", "Retail", 760),
        ("new_customer_strong", None, "Term Loan", "500.00", "Retail", 760),
        ("middle", None, "Term Loan", "1200.00", "Retail", 700),
    ]
    out = {r.request_id: (r.recommendation, r.risk_tier) for r in advisor.loan_risk_advisor(_requests(spark, rows), benchmarks, loans).collect()}
    decline, review = ("Decline", "Very High"), ("Review", "High")
    assert out["low_score"] == out["bad_combo"] == out["sick_history"] == decline
    for rid in ("mid_score", "no_score", "big_amount", "risky_industry", "late_history", "new_product"):
        assert out[rid] == review, rid
    assert out["approve"] == ("Approve", "Low")
    assert out["new_customer_strong"] == out["middle"] == ("Conditional Approve", "Medium")
    factors = {(r.request_id, r.factor) for r in advisor.advice_factors(_requests(spark, rows), benchmarks, loans).collect()}
    assert ("approve", "history_health_over_80") in factors and ("no_score", "score_missing") in factors
    assert ("new_product", "input_or_benchmark_missing") in factors and ("big_amount", "amount_over_1_5x_product_mean") in factors


def test_health_verdict_thresholds(spark):
    customers = spark.createDataFrame([("C1", "Biz", "Retail", "NSW", 20)], CUSTOMER_SCHEMA).withColumn(
        "total_exposure", F.lit(Decimal("1.00")).cast("decimal(25,2)")
    )

    def verdict(late_loans, poor_loans, n=20):
        rows = [
            _loan(f"L{i}", 40 if i < poor_loans else 90, 1 if i < late_loans else 0, "90", product=f"P{i % 5}", cid=f"C{i}")
            for i in range(n)
        ]
        loans = spark.createDataFrame(rows, LOAN_SCHEMA)
        custs = spark.createDataFrame([(f"C{i}", "B", f"I{i % 5}", f"S{i % 5}", 1) for i in range(n)], CUSTOMER_SCHEMA)
        summary = spark.createDataFrame([], "application_month date, total_applications long, total_approvals long")
        kpis = health.health_kpis(loans, custs, summary)
        conc = health.concentration_risk(loans, custs, top_customers=3)
        return health.portfolio_health_check(kpis, conc, loans).collect()[0]

    assert verdict(7, 2).status == "Concern"  # 35% delinquent
    assert verdict(0, 3).status == "Concern"  # 15% of loans below 50 health
    assert verdict(3, 2).status == "Watch"  # exactly 15% delinquent
    healthy = verdict(2, 2)  # 10% and 10%: neither threshold crossed
    assert healthy.status == "Healthy" and healthy.concentration_flags == 0
    assert customers.count() == 1


def test_metric_layer_refuses_fan_out_and_agrees_with_direct_sums(spark):
    loans = spark.createDataFrame([_loan("L1", 90, 1, "50", cid="C1"), _loan("L2", 70, 0, "50", cid="C1")], LOAN_SCHEMA)
    customers = spark.createDataFrame([("C1", "B", "Retail", "NSW", 2)], CUSTOMER_SCHEMA).withColumns(
        {
            "total_exposure": F.lit(Decimal("2000.00")).cast("decimal(25,2)"),
            "avg_payment_health": F.lit(80.0),
            "revenue_band": F.lit("Micro"),
            "employee_band": F.lit("1-4"),
            "customer_risk_category": F.lit("Low Risk"),
        }
    )
    tables = {metrics.LOANS: loans, metrics.CUSTOMERS: customers, metrics.SUMMARY: customers}
    with pytest.raises(metrics.MetricQueryError):
        metrics.metric_query(tables, ["total_exposure"], ["loans.loan_product"])
    (row,) = metrics.metric_query(tables, ["total_loans", "total_exposure", "overall_delinquency_rate"], ["customers.industry"]).collect()
    assert (row.industry, row.total_loans, row.total_exposure, row.overall_delinquency_rate) == ("Retail", 2, Decimal("2000.00"), 50.0)
    healthy_only = {metrics.LOANS: F.col("payment_health_score") >= 80}
    (row,) = metrics.metric_query(tables, ["total_loans", "avg_payment_health"], [], filters=healthy_only).collect()
    assert (row.total_loans, row.avg_payment_health) == (1, 90.0)
    with pytest.raises(metrics.MetricQueryError):
        metrics.metric_query(tables, ["total_loans"], ["summary.application_month"])


def test_display_and_rounding_helpers(spark):
    df = spark.createDataFrame(
        [(23, 80, Decimal("1234567.50"), Decimal("1249999999.99"), Decimal("999.49"))],
        "a long, b long, money decimal(25,2), big decimal(25,2), small decimal(25,2)",
    )
    (r,) = df.select(
        ratio_pct("a", "b").alias("rate"),
        whole_dollars("money").alias("dollars"),
        compact_amount("big").alias("big"),
        compact_amount("money").alias("mid"),
        compact_amount("small").alias("small"),
    ).collect()
    assert r.rate == Decimal("28.8")
    assert r.dollars == "$1,234,568"
    assert (r.big, r.mid, r.small) == ("1.2B", "1.2M", "999")


def test_source_with_wrong_types_fails_the_read(spark, tmp_path):
    table = pa.table({"customer_id": ["C1"], "annual_revenue": [1.5]})
    pq.write_table(table, str(tmp_path / "raw_customers.parquet"))
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(tmp_path), "raw_customers")
