"""Balances, shared credits, raw checks and the model backtest on small tables worked out by hand. All rows are made up."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanlens.plans import backtest, balances, usage, validation
from loanlens.plans.classify import ClassifierSettings
from loanlens.sources.raw import RawLending
from loanlens.sources.schemas import RAW_LENDING_TABLES, SOURCE_SCHEMAS


def _frame(spark, schema, rows: list[dict]):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)


def test_balances_follow_repayments_and_stop_at_zero(spark):
    loans = [("a", "Term", date(2024, 1, 9), 100), ("b", "Term", date(2024, 3, 1), 50), ("b", "Term", date(2024, 3, 1), 50), ("c", None, date(2024, 2, 2), 10)]
    paid = [("a", date(2023, 12, 1), 5), ("a", date(2024, 2, 28), 20), ("a", date(2024, 4, 1), 900), ("b", date(2024, 4, 2), 10), ("c", None, 10), ("a", date(2024, 5, 1), 7)]
    loans = spark.createDataFrame(loans, "application_id string, loan_product string, application_date date, loan_amount int")
    txns = spark.createDataFrame(paid, "loan_id string, transaction_date date, amount int").withColumn("transaction_type", F.lit("Repayment"))
    loans, txns = loans.withColumn("loan_amount", F.col("loan_amount").cast("decimal(15,2)")), txns.withColumn("amount", F.col("amount").cast("decimal(15,2)"))
    found = balances.outstanding_balance_by_month(loans, txns, date(2024, 4, 30)).collect()
    assert {(r.loan_product, r.month.month): (r.loans, r.open_loans, int(r.original_amount), int(r.outstanding)) for r in found} == {
        ("Term", 1): (1, 1, 100, 95),
        ("Term", 2): (1, 1, 100, 75),
        ("Term", 3): (3, 3, 200, 175),
        ("Term", 4): (3, 2, 200, 80),
        (None, 2): (1, 1, 10, 10),
        (None, 3): (1, 1, 10, 10),
        (None, 4): (1, 1, 10, 10),
    }


def test_credits_are_shared_by_the_time_each_query_ran(spark):
    start = datetime(2024, 6, 1, 8, tzinfo=timezone.utc)

    def at(minutes: int) -> datetime:
        return start + timedelta(minutes=minutes)

    queries = [("q1", "ann", "W", 30, 90), ("q2", "bob", "W", 50, 60), ("q3", "bob", "W", 70, 70), ("q4", "bob", "w", 0, 9), ("q5", "cy", None, 0, 90)]
    history = spark.createDataFrame(
        [(q, user, name, at(a), at(b)) for q, user, name, a, b in queries],
        "query_id string, user_name string, warehouse_name string, start_time timestamp, end_time timestamp",
    )
    metering = spark.createDataFrame(
        [("W", at(0), at(60), Decimal(4)), ("W", at(60), at(120), Decimal(3)), ("W", at(120), at(180), Decimal(1))],
        "warehouse_name string, start_time timestamp, end_time timestamp, credits_used decimal(38,9)",
    )
    found = {r.user_name: (r.warehouse_name, r.queries, pytest.approx(r.credits)) for r in usage.credits_by_user(history, metering).collect()}
    assert found == {"ann": ("W", 1, 3.0 + 3.0), "bob": ("W", 1, 1.0), None: ("W", 0, 1.0)}


def test_failing_raw_rows_are_set_aside_once_with_all_rules(spark):
    rows = {
        "raw_customers": [{"customer_id": "C1", "abn": "12345678901"}, {"customer_id": "C2", "abn": "12345678901\n"}],
        "raw_loan_applications": [
            {"application_id": "A1", "customer_id": "C1", "status": "Approved"},
            {"application_id": "A2", "customer_id": None, "status": "approved"},
        ],
        "raw_risk_assessments": [{"application_id": "A1", "credit_score": 750, "risk_tier": "Low"}, {"application_id": "A2", "credit_score": 549}],
        "raw_transactions": [
            {"transaction_id": "T1", "loan_id": "A1", "status": "Completed", "amount": Decimal(1)},
            {"transaction_id": "T2", "loan_id": "A2", "status": None, "amount": Decimal(0)},
            {"transaction_id": "T3", "loan_id": "A1", "status": "Failed", "amount": Decimal(1)},
            {"transaction_id": "T3", "loan_id": "A1", "status": "Pending", "amount": Decimal(1)},
        ],
    }
    raw = RawLending(*(_frame(spark, SOURCE_SCHEMAS[t], rows[t]) for t in RAW_LENDING_TABLES))
    failing = validation.failing_rows(raw)
    found = {table: sorted((r[0], r.broken_rules) for r in df.collect()) for table, df in failing.items()}
    assert found["raw_customers"] == [("C2", ["bad_abn"])]
    assert found["raw_loan_applications"] == [("A2", ["unknown_customer", "bad_status"])]
    assert found["raw_risk_assessments"] == [(None, ["wrong_tier"])]
    assert found["raw_transactions"] == [("T2", ["unknown_loan", "bad_status", "bad_amount"]), ("T3", ["repeated_id"]), ("T3", ["repeated_id"])]
    counts = {(r.table_name, r.rule): r.failed_rows for r in validation.failures_per_rule(failing).collect()}
    assert len(counts) == 12 and counts["raw_transactions", "repeated_id"] == 2 and counts["raw_customers", "repeated_id"] == 0


def test_later_outcomes_never_reach_an_earlier_fit(spark):
    assert backtest.months_to_test(date(2024, 6, 30), 2) == [date(2023, 5, 1), date(2023, 6, 1)]
    assert backtest.months_to_test(date(2025, 2, 28), 1) == [date(2024, 2, 1)]
    base = {"status": "Approved", "risk_tier": "Low", "loan_product": "Term", "loan_term_months": 12, "loan_amount": 5.0, "interest_rate": 5.0}
    schema = "application_id string, application_date date, credit_score int, " + ", ".join(
        f"{name} {'string' if isinstance(value, str) else 'int' if isinstance(value, int) else 'double'}" for name, value in base.items()
    )
    days = [date(2021, 1, 1) + timedelta(days=7 * k) for k in range(130)]
    apps = spark.createDataFrame([(f"A{k}", day, 500 + k % 3 * 100, *base.values()) for k, day in enumerate(days)], schema)
    fees = [(f"A{k}", days[k] + timedelta(days=40), "Late Fee") for k in range(130) if k % 3 == 0]
    # A fee more than a year after the application is no default, and one within the year isn't known at once.
    fees += [("A1", days[1] + timedelta(days=366), "Late Fee"), ("A2", None, "Late Fee")]

    def run(more: list[tuple]) -> list:
        txns = spark.createDataFrame(fees + more, "loan_id string, transaction_date date, transaction_type string")
        outcomes = backtest.known_outcomes(apps, txns)
        return backtest.backtest_default_model(outcomes, date(2023, 12, 31), 2, ClassifierSettings(num_trees=5, max_depth=3)).collect()

    plain = run([])
    for row in plain:
        known = [k for k, day in enumerate(days) if day.replace(year=day.year + 1) < row.month]
        scored = [k for k, day in enumerate(days) if day.replace(day=1) == row.month]
        assert (row.training_loans, row.training_defaults) == (len(known), sum(k % 3 == 0 for k in known))
        assert (row.scored_loans, row.observed_defaults) == (len(scored), sum(k % 3 == 0 for k in scored))
        assert row.auc == 1.0 and 0 <= row.mean_probability <= 1
    # Loans of 2022 turn bad: their outcome is not known before the months tested, so only what is observed changes.
    late = run([(f"A{k}", date(2022, 12, 20), "Late Fee") for k, day in enumerate(days) if day >= date(2022, 1, 1) and day < date(2022, 12, 1)])
    fitted = ["month", "training_loans", "training_defaults", "mean_probability"]
    assert [[r[c] for c in fitted] for r in late] == [[r[c] for c in fitted] for r in plain]
    assert late[0].observed_defaults > plain[0].observed_defaults
