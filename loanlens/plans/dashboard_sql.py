"""DuckDB reference SQL for the dashboard datasets in ``dashboard``."""

from __future__ import annotations

from loanlens.plans.sqlfrag import cents, layers_query, pct, round_ratio


def _compact(value_cents: str) -> str:
    """B/M/K display with one decimal, else a whole number, from an amount in cents."""
    return f"""(CASE
    WHEN {value_cents} >= 100000000000 THEN CAST({round_ratio(value_cents, "100000000000", 1, 38)} AS VARCHAR) || 'B'
    WHEN {value_cents} >= 100000000 THEN CAST({round_ratio(value_cents, "100000000", 1, 38)} AS VARCHAR) || 'M'
    WHEN {value_cents} >= 100000 THEN CAST({round_ratio(value_cents, "100000", 1, 38)} AS VARCHAR) || 'K'
    ELSE CAST({round_ratio(value_cents, "100", 0, 38)} AS VARCHAR) END)"""


DASHBOARD_KPIS_SQL = layers_query(
    f"""
, loan_kpis AS (
    SELECT CAST(sum(loan_amount) AS DECIMAL(25,2)) AS v, sum(payment_health_score) AS hs,
           count(payment_health_score) AS hn
    FROM gold_loan_performance
),
monthly AS (
    SELECT application_month, {pct("sum(total_approvals)", "sum(total_applications)")} AS rate
    FROM gold_portfolio_summary GROUP BY application_month
),
rate_kpi AS (SELECT sum(rate) AS rs, count(rate) AS rn FROM monthly),
customer_kpi AS (SELECT count(*) FILTER (WHERE total_loans > 0) AS ac FROM gold_customer_360)
SELECT v AS total_portfolio_value,
       CASE WHEN rn = 0 THEN NULL ELSE CAST(rs AS DOUBLE) / rn END AS avg_approval_rate,
       CASE WHEN hn = 0 THEN NULL ELSE CAST(hs AS DOUBLE) / hn END AS avg_payment_health,
       ac AS active_customers,
       '$' || {_compact(cents("v"))} AS portfolio_display,
       CAST({round_ratio("rs * 10", "rn * 10", 1, 38)} AS VARCHAR) || '%' AS approval_display,
       CAST({round_ratio("hs", "hn", 0, 38)} AS VARCHAR) || '/100' AS health_display,
       {_compact("ac * 100")} AS customers_display
FROM loan_kpis, rate_kpi, customer_kpi
"""
)

EXPOSURE_BY_INDUSTRY_SQL = layers_query(
    """
SELECT industry, CAST(sum(total_exposure) AS DECIMAL(35,2)) AS total_exposure
FROM gold_customer_360 WHERE total_exposure > 0 AND industry IS NOT NULL
GROUP BY industry ORDER BY total_exposure
"""
)

RISK_DISTRIBUTION_SQL = layers_query(
    """
SELECT customer_risk_category, count(*) AS count
FROM gold_customer_360 WHERE customer_risk_category <> 'No Loan History'
GROUP BY customer_risk_category
"""
)

MONTHLY_TREND_SQL = layers_query(
    f"""
SELECT application_month, CAST(sum(total_applications) AS BIGINT) AS total_applications,
       CAST(sum(total_approvals) AS BIGINT) AS total_approvals,
       {pct("sum(total_approvals)", "sum(total_applications)")} AS approval_rate
FROM gold_portfolio_summary GROUP BY application_month ORDER BY application_month
"""
)

TOP_CUSTOMERS_TABLE_SQL = layers_query(
    f"""
SELECT customer_id, business_name, industry, state, total_loans,
       '$' || format('{{:,}}', CAST({round_ratio(cents("total_exposure"), "100", 0, 38)} AS HUGEINT)) AS total_exposure_display,
       avg_payment_health, customer_risk_category
FROM gold_customer_360 WHERE total_exposure > 0
ORDER BY total_exposure DESC, customer_id ASC LIMIT 10
"""
)
