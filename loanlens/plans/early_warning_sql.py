"""DuckDB reference SQL for the early-warning scan in ``early_warning``."""

from __future__ import annotations

from loanlens.plans.sqlfrag import layers_query, pct

# Every loan row with customer name, industry and severity (NULL when unflagged).
GRADED_LOANS_CTES = """
, amount_mean AS (SELECT sum(loan_amount) AS s, count(loan_amount) AS n FROM gold_loan_performance),
graded AS (
    SELECT l.*, c.business_name, c.industry,
           CASE WHEN l.payment_health_score < 30 OR l.late_payment_count >= 5 OR l.repayment_ratio < 10 THEN 'Critical'
                WHEN l.payment_health_score BETWEEN 30 AND 50 OR l.late_payment_count IN (3, 4)
                     OR l.repayment_ratio < 30 THEN 'Warning'
                WHEN (l.payment_health_score > 50 AND l.payment_health_score <= 65) OR l.late_payment_count IN (1, 2)
                     OR (l.risk_tier IN ('High', 'Very High') AND l.loan_amount * m.n > m.s) THEN 'Watch'
           END AS severity
    FROM gold_loan_performance l
    LEFT JOIN (SELECT customer_id AS cid, business_name, industry FROM gold_customer_360) c ON l.customer_id = c.cid
    CROSS JOIN amount_mean m
),
flags AS (
    SELECT application_id, customer_id, business_name, industry, loan_amount, loan_product, payment_health_score,
           late_payment_count, repayment_ratio, risk_tier, severity
    FROM graded WHERE severity IS NOT NULL
)
"""

_SEVERITY_ORDER = "CASE severity WHEN 'Critical' THEN 0 WHEN 'Warning' THEN 1 ELSE 2 END"

EARLY_WARNING_SCAN_SQL = layers_query(GRADED_LOANS_CTES + "SELECT * FROM flags")

EARLY_WARNING_SUMMARY_SQL = layers_query(
    GRADED_LOANS_CTES
    + f"""
, industry_counts AS (
    SELECT severity, industry, row_number() OVER (PARTITION BY severity ORDER BY count(*) DESC, industry) AS pos
    FROM flags WHERE industry IS NOT NULL GROUP BY severity, industry
),
stats AS (
    SELECT severity, count(*) AS loans, count(DISTINCT customer_id) AS customers,
           CAST(sum(loan_amount) AS DECIMAL(25,2)) AS exposure
    FROM flags GROUP BY severity
)
SELECT s.severity, s.loans, s.customers, s.exposure, i.industry AS top_industry,
       {pct("s.loans", "(SELECT count(*) FROM gold_loan_performance)")} AS portfolio_share_pct
FROM stats s LEFT JOIN industry_counts i ON s.severity = i.severity AND i.pos = 1
"""
)

EARLY_WARNING_TOP_SQL = layers_query(
    GRADED_LOANS_CTES
    + f"""
SELECT * FROM flags
ORDER BY {_SEVERITY_ORDER}, payment_health_score, loan_amount DESC NULLS LAST, application_id LIMIT 10
"""
)

EARLY_WARNING_PATTERNS_SQL = layers_query(
    GRADED_LOANS_CTES
    + f"""
, long AS (
    SELECT 'industry' AS dimension, industry AS value, severity IS NOT NULL AS flagged FROM graded
    UNION ALL SELECT 'loan_product', loan_product, severity IS NOT NULL FROM graded
    UNION ALL SELECT 'score_band',
        CASE WHEN credit_score IS NULL THEN NULL
             ELSE CAST(CAST(floor(credit_score / 50) * 50 AS BIGINT) AS VARCHAR) || '-'
                  || CAST(CAST(floor(credit_score / 50) * 50 + 49 AS BIGINT) AS VARCHAR) END,
        severity IS NOT NULL FROM graded
    UNION ALL SELECT 'origination_year', CAST(year(application_date) AS VARCHAR), severity IS NOT NULL FROM graded
),
totals AS (SELECT count(*) FILTER (WHERE severity IS NOT NULL) AS fa, count(*) AS a FROM graded),
counts AS (
    SELECT dimension, value, count(*) FILTER (WHERE flagged) AS flagged_loans, count(*) AS portfolio_loans
    FROM long GROUP BY dimension, value
)
SELECT dimension, value, flagged_loans, portfolio_loans,
       {pct("flagged_loans", "fa")} AS flagged_share_pct, {pct("portfolio_loans", "a")} AS portfolio_share_pct,
       CAST({pct("flagged_loans", "fa")} - {pct("portfolio_loans", "a")} AS DECIMAL(5,1)) AS over_representation
FROM counts, totals
"""
)

EARLY_WARNING_ACTIONS_SQL = layers_query(
    GRADED_LOANS_CTES
    + """
, actions(severity, action_rank, action) AS (VALUES
    ('Critical', 1, 'Immediate outreach to customer'),
    ('Critical', 2, 'Review collateral position'),
    ('Critical', 3, 'Consider restructuring options'),
    ('Critical', 4, 'Escalate to credit committee'),
    ('Warning', 1, 'Schedule customer check-in call'),
    ('Warning', 2, 'Increase monitoring frequency'),
    ('Warning', 3, 'Review against original risk assessment'),
    ('Warning', 4, 'Consider early intervention offers (payment plan adjustments)'),
    ('Watch', 1, 'Flag for next portfolio review'),
    ('Watch', 2, 'Monitor for escalation to Warning'),
    ('Watch', 3, 'No immediate action needed but track closely')
),
stats AS (SELECT severity, count(*) AS loans, CAST(sum(loan_amount) AS DECIMAL(25,2)) AS exposure FROM flags GROUP BY severity)
SELECT s.severity, CAST(a.action_rank AS INTEGER) AS action_rank, a.action, s.loans, s.exposure
FROM stats s JOIN actions a ON s.severity = a.severity
"""
)
