"""Arrears, severity moves, warehouse use, query patterns and reports of the default model. All rows are made up."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanlens.jobs import ml
from loanlens.plans import arrears, classify, early_warning, gold, history, migration, patterns, usage
from loanlens.plans.layers import shared_layers


def test_arrears_count_whole_instalments(spark):
    loans = [
        ("a", 100, 3, date(2024, 1, 31)),  # 33.33... a month
        ("b", 100, 3, date(2024, 1, 1)),
        ("c", 120, 12, date(2024, 5, 31)),
        ("d", 120, 12, date(2024, 6, 1)),
        ("e", 120, 2, date(2020, 1, 1)),
        ("f", 0, 2, date(2020, 1, 1)),
        ("g", 9, None, date(2020, 1, 1)),
        ("h", 9, 1, None),
    ]
    loans = spark.createDataFrame(
        [(name, "C", "Term", Decimal(amount), term, day) for name, amount, term, day in loans],
        "application_id string, customer_id string, loan_product string, loan_amount decimal(15,2), loan_term_months int, decision_date date",
    )
    paid = [("a", "66.66", date(2024, 4, 1)), ("b", "66.67", date(2024, 4, 1)), ("b", "9", None), ("e", "60", date(2024, 7, 1))]
    txns = spark.createDataFrame(
        [(loan, Decimal(amount), day, "Repayment") for loan, amount, day in paid] + [("c", Decimal(50), date(2024, 6, 2), "Interest")],
        "loan_id string, amount decimal(15,2), transaction_date date, transaction_type string",
    )

    def behind(day: date) -> dict:
        rows = arrears.repayment_arrears(loans, txns, day).collect()
        return {r.application_id: (r.instalments_due, str(r.repaid), str(r.arrears), r.instalments_behind) for r in rows}

    assert behind(date(2024, 6, 30)) == {
        "a": (3, "66.66", "33.34", 2),
        "b": (3, "66.67", "33.33", 1),
        "c": (1, "0.00", "10.00", 1),
        "e": (2, "0.00", "120.00", 2),
    }
    # The last instalment is not due before the month has ended.
    assert behind(date(2024, 6, 29)).keys() == {"a", "b", "e"}
    assert behind(date(2024, 3, 30)) == {"a": (1, "0.00", "33.33", 1), "b": (1, "0.00", "33.33", 1), "e": (2, "0.00", "120.00", 2)}


def test_severity_moves_equal_scans_of_the_past(spark, small_dir):
    layers = shared_layers(spark, small_dir)
    txns, customers = layers.silver_transactions, layers.silver_customers
    # Loans are told apart by id here, so repeated ones are left out.
    once = layers.silver_loan_applications.groupBy("application_id").count().where("count = 1")
    apps = layers.silver_loan_applications.join(once, "application_id", "left_semi").cache()
    now = gold.gold_loan_performance(apps, txns)
    ends = migration.month_ends(date(2024, 3, 30), 4)
    assert ends == [date(2023, 11, 30), date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]
    past = []
    for end in ends:
        loans = gold.gold_loan_performance(apps.where(F.col("application_date") <= F.lit(end)), txns.where(F.col("transaction_date") <= F.lit(end)))
        graded = early_warning.graded_loans(loans, customers).groupBy("application_id", "severity").count().collect()
        past.append({r.application_id: r.severity or "None" for r in graded})
    amounts = {r.application_id: r.loan_amount or 0 for r in now.collect()}
    loans, exposure = Counter(), Counter()
    for end, before, after in zip(ends[1:], past, past[1:]):
        for loan, severity in after.items():
            key = end.replace(day=1), before.get(loan, "New"), severity
            loans[key] += 1
            exposure[key] += amounts[loan]
    found = migration.early_warning_migration(now, txns, date(2024, 3, 30), 3).collect()
    assert {(r.month, r.from_severity, r.to_severity): (r.loans, r.exposure) for r in found} == {k: (loans[k], exposure[k]) for k in loans}


def test_utilisation_equals_a_count_at_every_second(spark):
    start, rng = datetime(2024, 6, 1, 8, tzinfo=timezone.utc), random.Random(3)

    def at(seconds: int) -> datetime:
        return start + timedelta(seconds=seconds)

    queries = [(rng.choice("VW"), a, a + rng.choice([0, 1, 60, 900, 5000]), rng.randrange(2)) for a in (rng.randrange(-4000, 15000) for _ in range(60))]
    history = spark.createDataFrame(
        [(name, at(a), at(b), q) for name, a, b, q in queries + [(None, 0, 9000, 1)]],
        "warehouse_name string, start_time timestamp, end_time timestamp, queued_overload_time long",
    )
    # Spans of an hour, one over a full hour, and one of a warehouse that never ran.
    spans = [(1, "V", 0, 3600), (1, "V", 3600, 7200), (2, "W", 1800, 9000), (3, "X", 0, 3600), (4, "V", 0, 3600)]
    metering = spark.createDataFrame(
        [(k, name, at(a), at(b), Decimal(1)) for k, name, a, b in spans],
        "warehouse_id long, warehouse_name string, start_time timestamp, end_time timestamp, credits_used decimal(38,9)",
    )
    expected = {}
    for k, name, low, high in spans:
        ran = [(a, b, q) for n, a, b, q in queries if n == name and b > a and a < high and b > low]
        running = [sum(a <= second < b for a, b, _ in ran) for second in range(low, high)]
        expected[k, at(low)] = len(ran), sum(q > 0 for *_, q in ran), max(running), pytest.approx(sum(r > 0 for r in running))
    found = usage.warehouse_utilisation(history, metering).collect()
    assert {
        (r.warehouse_id, r.start_time.astimezone(timezone.utc)): (r.queries, r.queued_queries, r.peak_queries, r.busy_seconds) for r in found
    } == expected


@pytest.mark.parametrize(
    "text, pattern",
    [
        ("  SELECT *\n\tFROM T1 -- all of 'it\nWHERE a = 'it''s' AND b<10.5;", "select * from t1 where a = ? and b<?;"),
        ('SELECT "My  Col ""9""", x/2-1 /* it\'s */ FROM t_9', 'select "My  Col ""9""", x/?-? from t_9'),
        ("a/**/b 1e5 9x x9.5y 7", "a b 1e5 9x x9.5y ?"),
        ("-- only a comment", ""),
        ("", ""),
        ("x = 'never closed -- ", "x = ?"),
        ('x = "Never closed  ', 'x = "Never closed  '),
        ("x /* never closed ' ", "x"),
        ("É = 'é' || Éa1", "É = ? || Éa1"),
        ("in ('" + "a''" * 50_000 + "', 5)", "in (?, ?)"),
    ],
)
def test_patterns_leave_constants_and_comments_out(spark, text, pattern):
    row = spark.createDataFrame([(text,)], "text string").select(patterns.query_pattern(F.col("text"))).first()
    assert row[0] == pattern


def test_pattern_figures_add_up(spark):
    day = datetime(2024, 6, 1, tzinfo=timezone.utc)
    rows = [("select 1", "SUCCESS", "ann", 5, 7, day), ("SELECT 2", "FAILED", "bob", 6, 8, day + timedelta(1)), ("select 'x'", "success", "ann", 1, 1, day)]
    schema = "query_text string, execution_status string, user_name string, total_elapsed_time long, bytes_scanned long, start_time timestamp"
    (row,) = patterns.query_patterns(spark.createDataFrame(rows, schema)).drop("last_run").collect()
    assert tuple(row) == ("select ?", 3, 2, 2, 12, 16)


def test_model_reports(spark, small_dir):
    report = ml.default_prediction_report(spark, small_dir).collect()
    (total,), products = [r for r in report if r.segment == "all"], [r for r in report if r.segment == "product"]
    for name in ("total_loans", "predicted_defaults", "observed_defaults", "correct_defaults"):
        assert total[name] == sum(r[name] for r in products)
    assert total.total_loans == ml.default_training_set(spark, small_dir).count()
    if total.observed_defaults >= 30:
        assert total.correct_defaults / total.predicted_defaults > total.observed_defaults / total.total_loans

    apps = shared_layers(spark, small_dir).silver_loan_applications
    pending = ml.review_new_applications(spark, small_dir)
    assert pending.count() == apps.where("status = 'Pending'").count() > 0
    assert pending.where("(default_probability is null) != (credit_score is null or risk_tier is null)").count() == 0
    assert pending.where("manual_review is distinct from (default_probability > 0.5)").count() == 0


def test_an_empty_portfolio_still_has_a_total(spark):
    pred = spark.createDataFrame([], "application_id string, loan_product string, predicted_class string")
    txns = spark.createDataFrame([], "loan_id string, transaction_type string")
    assert [tuple(r) for r in classify.prediction_report(pred, txns).collect()] == [("all", None, 0, 0, None, 0, 0)]


def test_history_ends_before_the_application(spark):
    rng, start = random.Random(8), date(2024, 1, 1)

    def some_day(most: int = 40) -> date | None:
        return start + timedelta(days=rng.randrange(most)) if rng.random() < 0.9 else None

    # Few ids, so that many applications were filed more than once, also by different customers.
    filed = [
        (f"A{rng.randrange(25)}", rng.choice(["C1", "C1", "C2", None]), some_day() or start, rng.choice(["Approved", "Approved", "Declined"]), some_day())
        for _ in range(70)
    ]
    paid = [(f"A{rng.randrange(25)}", some_day(), rng.choice(["Repayment", "Late Fee", "Interest"]), Decimal(rng.randrange(1, 99))) for _ in range(150)]
    known = [(rng.choice(["C1", "C2"]), Decimal(rng.randrange(9)) if rng.random() < 0.8 else None, datetime(2024, 1, rng.randrange(1, 29), 12)) for _ in range(12)]
    apps = spark.createDataFrame(filed, "application_id string, customer_id string, application_date date, status string, decision_date date")
    txns = spark.createDataFrame(paid, "loan_id string, transaction_date date, transaction_type string, amount decimal(15,2)")
    customers = spark.createDataFrame(known, "customer_id string, annual_revenue decimal(15,2), created_at timestamp")

    expected = set()
    for app, customer, day in {row[:3] for row in filed}:
        earlier = [row for row in filed if customer and row[1] == customer and row[0] != app and row[2] < day]
        decided = [(row[0], row[3]) for row in earlier if row[4] and row[4] < day]
        loans = {name for name, status in decided if status == "Approved"}
        events = [row for row in paid if row[0] in loans and row[1] and row[1] < day]
        fees = [row[1] for row in events if row[2] == "Late Fee"]
        records = [(at, revenue is not None, revenue) for name, revenue, at in known if name == customer and at.date() < day]
        expected.add((
            app, customer, day,
            len({row[0] for row in earlier}), len({name for name, status in decided if status == "Declined"}), len(loans),
            sum(row[3] for row in events if row[2] == "Repayment"), len(fees), max(fees, default=None), max(records)[2] if records else None,
        ))
    found = [tuple(row) for row in history.applicant_history(apps, customers, txns).collect()]
    assert len(found) == len(expected) and set(found) == expected
