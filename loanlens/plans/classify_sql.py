"""DuckDB reference SQL for the exact parts of ``classify``: training rows and their checks."""

from __future__ import annotations

from loanlens.plans.sqlfrag import layers_query, pct

TRAINING_CTES = """
, late_loans AS (SELECT DISTINCT loan_id FROM silver_transactions WHERE transaction_type = 'Late Fee'),
default_training AS (
    SELECT a.application_id, a.loan_amount, a.loan_term_months, a.interest_rate, a.credit_score, a.risk_tier,
           a.loan_product, CASE WHEN l.loan_id IS NULL THEN 0 ELSE 1 END AS is_default
    FROM silver_loan_applications a LEFT JOIN late_loans l ON a.application_id = l.loan_id
    WHERE a.status = 'Approved' AND a.credit_score IS NOT NULL AND a.risk_tier IS NOT NULL
)
"""

DEFAULT_TRAINING_SET_SQL = layers_query(TRAINING_CTES + "SELECT * FROM default_training")

CLASS_BALANCE_SQL = layers_query(
    TRAINING_CTES
    + f"""
SELECT is_default, count(*) AS count, {pct("count(*)", "(SELECT count(*) FROM default_training)")} AS percentage
FROM default_training GROUP BY is_default
"""
)

TRAINING_CHECKS_SQL = layers_query(
    TRAINING_CTES
    + """
, per_class AS (SELECT is_default, count(*) AS n FROM default_training GROUP BY is_default),
stats AS (SELECT coalesce(sum(n), 0) AS total_rows, count(*) AS classes, min(n) AS smallest FROM per_class)
SELECT CAST(total_rows AS BIGINT) AS total_rows, classes,
       CAST(CASE WHEN classes = 2 THEN smallest ELSE 0 END AS BIGINT) AS minority_count,
       CASE WHEN total_rows >= 100 THEN 'PASS - sufficient data' ELSE 'WARNING - very small dataset' END AS data_check,
       CASE WHEN classes = 2 AND smallest >= 10 THEN 'PASS - both classes represented'
            ELSE 'WARNING - severe class imbalance' END AS balance_check
FROM stats
"""
)
