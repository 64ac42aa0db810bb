"""Cleaning and scoring rules on small hand-built rows, including odd ones."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal


from loanlens.plans import gold, silver
from loanlens.sources import schemas


def _customers(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_CUSTOMERS)


def _cust(cid, abn, created, state=" nsw ", revenue=Decimal("100.00"), employees=3):
    return (cid, "Biz", abn, "Retail", state, revenue, employees, 5, date(2020, 1, 1), created)


def test_abn_filter_runs_before_latest_version(spark):
    rows = [
        _cust("C1", "12345678901", datetime(2024, 1, 1)),
        _cust("C1", "1234", datetime(2024, 6, 1)),  # newer but invalid ABN
        _cust("C2", "12 345 678 9", None),  # 12 characters with spaces: invalid
        _cust("C3", "ABCDEFGHIJK", None),  # eleven letters count as valid
        _cust("C3", "ABCDEFGHIJK", datetime(2023, 1, 1), state=None, revenue=None, employees=None),
    ]
    out = {r.customer_id: r for r in silver.silver_customers(_customers(spark, rows)).collect()}
    assert set(out) == {"C1", "C3"}
    assert out["C1"].created_at == datetime(2024, 1, 1)
    assert out["C1"].state == "NSW"
    # A NULL created_at never beats a value.
    assert out["C3"].created_at == datetime(2023, 1, 1)
    assert out["C3"].state is None
    assert out["C3"].revenue_band == "Large" and out["C3"].employee_band == "100+"


def test_revenue_and_employee_band_edges(spark):
    rows = [
        _cust("A", "12345678901", datetime(2024, 1, 1), revenue=Decimal("499999.99"), employees=4),
        _cust("B", "12345678901", datetime(2024, 1, 1), revenue=Decimal("500000.00"), employees=5),
        _cust("C", "12345678901", datetime(2024, 1, 1), revenue=Decimal("2000000.00"), employees=20),
        _cust("D", "12345678901", datetime(2024, 1, 1), revenue=Decimal("10000000.00"), employees=100),
    ]
    out = {r.customer_id: (r.revenue_band, r.employee_band) for r in silver.silver_customers(_customers(spark, rows)).collect()}
    assert out == {"A": ("Micro", "1-4"), "B": ("Small", "5-19"), "C": ("Medium", "20-99"), "D": ("Large", "100+")}


def _app(aid, status, amount=Decimal("1000.00"), decided=date(2024, 1, 10), cid="C1"):
    return (aid, cid, date(2024, 1, 5), amount, "Term Loan", 12, Decimal("8.50"), "Growth", status, decided, datetime(2024, 1, 5))


def _risk(rid, aid, score):
    return (rid, aid, date(2024, 1, 6), score, "Medium", Decimal("1.00"), Decimal("0.00"), "ASR-001", "v3.0", datetime(2024, 1, 6))


def test_application_status_rules_and_assessment_fanout(spark):
    apps = spark.createDataFrame(
        [
            _app("A1", "Approved"),
            _app("A2", "Withdrawn"),
            _app("A3", "WITHDRAWN"),
            _app("A4", None),
            _app("A5", "Approved "),
            _app("A6", "Pending", decided=None),
        ],
        schemas.RAW_LOAN_APPLICATIONS,
    )
    risk = spark.createDataFrame(
        [_risk("R1", "A1", 700), _risk("R2", "A1", 640), _risk("R3", "A5", 800)], schemas.RAW_RISK_ASSESSMENTS
    )
    out = silver.silver_loan_applications(apps, risk).collect()
    ids = sorted(r.application_id for r in out)
    assert ids == ["A1", "A1", "A3", "A5", "A6"]
    approved = {r.application_id: r.is_approved for r in out}
    assert approved == {"A1": 1, "A3": 0, "A5": 0, "A6": 0}
    a6 = next(r for r in out if r.application_id == "A6")
    assert a6.days_to_decision is None and a6.credit_score is None
    assert a6.application_month == date(2024, 1, 1)


def _txn(tid, loan, amount, kind, status="Completed", day=date(2024, 2, 1)):
    return (tid, loan, "C1", day, amount, kind, status, "EFT", datetime(2024, 2, 1))


def test_transaction_filter_keeps_pending_and_repeats(spark):
    rows = [
        _txn("T1", "A1", Decimal("10.00"), "Repayment", "Pending"),
        _txn("T1", "A1", Decimal("10.00"), "Repayment", "Completed"),
        _txn("T2", "A1", Decimal("10.00"), "Repayment", "Failed"),
        _txn("T3", "A1", Decimal("-5.00"), "Repayment"),
        _txn("T4", "A1", Decimal("0.00"), "Fee"),
        _txn("T5", "A1", None, "Fee"),
        _txn("T6", "A1", Decimal("1000.00"), None, None),
        _txn("T7", "A1", Decimal("1000.00"), None),
        _txn("T7", "A1", Decimal("1000.00"), None),
    ]
    out = silver.silver_transactions(spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS)).collect()
    assert sorted(r.transaction_id for r in out) == ["T1", "T1", "T7", "T7"]
    t7 = next(r for r in out if r.transaction_id == "T7")
    assert t7.is_late_payment is False and t7.amount_category == "Medium"


def test_loan_without_transactions_scores_80_and_zero_amount_has_no_ratio(spark):
    apps = spark.createDataFrame(
        [_app("A1", "Approved"), _app("A2", "Approved", amount=Decimal("0.00")), _app("A3", "Approved")],
        schemas.RAW_LOAN_APPLICATIONS,
    )
    risk = spark.createDataFrame([], schemas.RAW_RISK_ASSESSMENTS)
    txns = spark.createDataFrame(
        [
            _txn("T1", "A3", Decimal("150.00"), "Repayment"),
            _txn("T2", "A3", Decimal("50.00"), "Repayment"),
            _txn("T3", "A3", Decimal("20.00"), "Late Fee"),
            _txn("T4", "A3", Decimal("30.00"), "Interest", day=date(2024, 3, 9)),
        ],
        schemas.RAW_TRANSACTIONS,
    )
    loans = gold.gold_loan_performance(
        silver.silver_loan_applications(apps, risk), silver.silver_transactions(txns)
    ).collect()
    by_id = {r.application_id: r for r in loans}
    assert by_id["A1"].repayment_ratio == Decimal("0.00") and by_id["A1"].payment_health_score == 80
    assert by_id["A2"].repayment_ratio is None and by_id["A2"].payment_health_score == 100
    a3 = by_id["A3"]
    # 200 of 1000 repaid is exactly 20%: not below 20, so no penalty; one late fee costs 10.
    assert a3.repayment_ratio == Decimal("20.00") and a3.payment_health_score == 90
    assert (a3.repayment_count, a3.late_payment_count) == (2, 1)
    assert a3.last_payment_date == date(2024, 3, 9)
    assert a3.total_interest_paid == Decimal("30.00") and a3.total_late_fees == Decimal("20.00")


def test_customer_360_keeps_customers_without_loans(spark):
    customers = silver.silver_customers(
        _customers(spark, [_cust("C1", "12345678901", datetime(2024, 1, 1)), _cust("C2", "12345678901", datetime(2024, 1, 1))])
    )
    apps = spark.createDataFrame([_app("A1", "Approved"), _app("A9", "Approved", cid="C404")], schemas.RAW_LOAN_APPLICATIONS)
    loans = gold.gold_loan_performance(
        silver.silver_loan_applications(apps, spark.createDataFrame([], schemas.RAW_RISK_ASSESSMENTS)),
        silver.silver_transactions(spark.createDataFrame([], schemas.RAW_TRANSACTIONS)),
    )
    out = {r.customer_id: r for r in gold.gold_customer_360(customers, loans).collect()}
    assert set(out) == {"C1", "C2"}
    assert out["C1"].total_loans == 1 and out["C1"].customer_risk_category == "Low Risk"
    assert out["C2"].total_loans == 0 and out["C2"].total_exposure == Decimal("0.00")
    assert out["C2"].customer_risk_category == "No Loan History" and out["C2"].avg_payment_health is None


def test_portfolio_summary_rounds_half_away_from_zero(spark):
    customers = silver.silver_customers(_customers(spark, [_cust("C1", "12345678901", datetime(2024, 1, 1))]))
    rows = [_app(f"A{i}", "Approved" if i < 23 else "Declined") for i in range(80)]
    apps = silver.silver_loan_applications(
        spark.createDataFrame(rows, schemas.RAW_LOAN_APPLICATIONS), spark.createDataFrame([], schemas.RAW_RISK_ASSESSMENTS)
    )
    (cell,) = gold.gold_portfolio_summary(apps, customers).collect()
    assert cell.total_applications == 80 and cell.total_approvals == 23
    assert cell.approval_rate == Decimal("28.8")
    assert cell.unique_customers == 1 and cell.state == "NSW"
    assert cell.avg_days_to_decision == Decimal("5.0")


def test_vintage_counts_first_late_fee_by_months_on_book(spark):
    from loanlens.plans import vintage

    apps = silver.silver_loan_applications(
        spark.createDataFrame(
            [_app("A1", "Approved"), _app("A2", "Approved"), _app("A3", "Approved")], schemas.RAW_LOAN_APPLICATIONS
        ),
        spark.createDataFrame([], schemas.RAW_RISK_ASSESSMENTS),
    )
    txns = spark.createDataFrame(
        [
            _txn("T1", "A1", Decimal("5.00"), "Late Fee", day=date(2024, 3, 2)),  # two months on book
            _txn("T2", "A1", Decimal("5.00"), "Late Fee", day=date(2024, 5, 2)),  # later fee: not the first
            _txn("T3", "A2", Decimal("5.00"), "Late Fee", day=date(2023, 12, 30)),  # dated before origination
        ],
        schemas.RAW_TRANSACTIONS,
    )
    loans = gold.gold_loan_performance(apps, silver.silver_transactions(txns))
    out = vintage.vintage_delinquency(loans, silver.silver_transactions(txns), as_of=date(2024, 4, 15)).collect()
    assert [r.months_on_book for r in out] == [0, 1, 2, 3]
    assert [r.delinquent_loans for r in out] == [1, 1, 2, 2]
    assert out[2].cumulative_delinquency_pct == Decimal("66.7") and out[0].loans == 3
