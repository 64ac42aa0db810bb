"""DuckDB reference SQL for ``validation``, one statement for each rule."""

from __future__ import annotations


def _several(table: str, key: str) -> str:
    return f"{key} IS NULL OR {key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"


def _unknown(key: str, known: str) -> str:
    return f"{key} IS NULL OR {key} NOT IN (SELECT {known} AND application_id IS NOT NULL)"


_TIER = "CASE WHEN credit_score >= 750 THEN 'Low' WHEN credit_score >= 650 THEN 'Medium' WHEN credit_score >= 550 THEN 'High' ELSE 'Very High' END"

_BROKEN = [
    ("raw_customers", "repeated_id", _several("raw_customers", "customer_id")),
    ("raw_customers", "bad_abn", "abn IS NULL OR NOT regexp_full_match(abn, '[0-9]{11}')"),
    ("raw_loan_applications", "repeated_id", _several("raw_loan_applications", "application_id")),
    ("raw_loan_applications", "unknown_customer", "customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM raw_customers)"),
    ("raw_loan_applications", "bad_status", "status IS NULL OR status NOT IN ('Approved', 'Declined', 'Pending', 'Withdrawn')"),
    ("raw_risk_assessments", "unknown_application", _unknown("application_id", "application_id FROM raw_loan_applications WHERE true")),
    ("raw_risk_assessments", "repeated_application", _several("raw_risk_assessments", "application_id")),
    ("raw_risk_assessments", "wrong_tier", f"credit_score IS NOT NULL AND risk_tier IS DISTINCT FROM {_TIER}"),
    ("raw_transactions", "repeated_id", _several("raw_transactions", "transaction_id")),
    ("raw_transactions", "unknown_loan", _unknown("loan_id", "application_id FROM raw_loan_applications WHERE status = 'Approved'")),
    ("raw_transactions", "bad_status", "status IS NULL OR status NOT IN ('Completed', 'Failed', 'Pending')"),
    ("raw_transactions", "bad_amount", "amount IS NULL OR amount <= 0"),
]

VALIDATE_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS failed_rows FROM {table} WHERE {broken}" for table, rule, broken in _BROKEN
)
