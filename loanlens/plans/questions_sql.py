"""DuckDB reference SQL for the business questions in ``questions``."""

from __future__ import annotations

from loanlens.plans.sqlfrag import cents, layers_query, pct, round_ratio


def _delinquency(key: str, source: str = "gold_loan_performance") -> str:
    return f"""
SELECT {key}, count(*) AS total_loans,
       count(*) FILTER (WHERE late_payment_count > 0) AS delinquent_loans,
       {pct("count(*) FILTER (WHERE late_payment_count > 0)", "count(*)")} AS delinquency_rate
FROM {source} GROUP BY {key}
"""


TOTAL_PORTFOLIO_VALUE_SQL = layers_query(
    "SELECT CAST(sum(loan_amount) AS DECIMAL(25,2)) AS total_portfolio_value FROM gold_loan_performance"
)

APPROVAL_RATE_BY_INDUSTRY_SQL = layers_query(
    f"""
SELECT industry, {pct("sum(total_approvals)", "sum(total_applications)")} AS approval_rate
FROM gold_portfolio_summary GROUP BY industry
"""
)

HIGH_RISK_CUSTOMERS_SQL = layers_query(
    """
SELECT customer_id, business_name, industry, state, total_exposure, avg_payment_health
FROM gold_customer_360 WHERE customer_risk_category = 'High Risk'
ORDER BY total_exposure DESC, customer_id ASC LIMIT 10
"""
)

MONTHLY_APPLICATION_TREND_SQL = layers_query(
    f"""
SELECT application_month, CAST(sum(total_applications) AS BIGINT) AS applications,
       CAST(sum(total_approvals) AS BIGINT) AS approvals,
       {pct("sum(total_approvals)", "sum(total_applications)")} AS approval_rate
FROM gold_portfolio_summary WHERE application_month IS NOT NULL
GROUP BY application_month ORDER BY application_month DESC LIMIT 12
"""
)

DELINQUENCY_BY_PRODUCT_SQL = layers_query(_delinquency("loan_product"))

DELINQUENCY_BY_RISK_TIER_SQL = layers_query(_delinquency("risk_tier"))

DELINQUENCY_BY_INDUSTRY_SQL = layers_query(
    _delinquency(
        "industry",
        "(SELECT c.industry, l.late_payment_count FROM gold_loan_performance l "
        "JOIN gold_customer_360 c ON l.customer_id = c.customer_id)",
    )
)

TOP_CUSTOMERS_BY_EXPOSURE_SQL = layers_query(
    """
SELECT customer_id, business_name, industry, state, total_exposure, total_loans, avg_payment_health,
       customer_risk_category
FROM gold_customer_360 WHERE total_exposure > 0
ORDER BY total_exposure DESC, customer_id ASC LIMIT 10
"""
)

APPROVAL_RATE_BY_STATE_SQL = layers_query(
    f"""
SELECT state, CAST(sum(total_applications) AS BIGINT) AS total_applications,
       CAST(sum(total_approvals) AS BIGINT) AS total_approvals,
       {pct("sum(total_approvals)", "sum(total_applications)")} AS approval_rate
FROM gold_portfolio_summary GROUP BY state
"""
)

LOAN_SIZE_BY_PRODUCT_SQL = layers_query(
    f"""
SELECT loan_product, count(*) AS total_loans,
       {round_ratio("sum(" + cents("loan_amount") + ")", "count(loan_amount) * 100", 2, 17)} AS avg_loan_size
FROM gold_loan_performance GROUP BY loan_product
"""
)

EXPOSED_UNHEALTHY_CUSTOMERS_SQL = layers_query(
    """
, active_mean AS (SELECT sum(total_exposure) AS s, count(*) AS n FROM gold_customer_360 WHERE total_loans > 0)
SELECT c.customer_id, c.business_name, c.industry, c.state, c.total_exposure, c.avg_payment_health,
       c.customer_risk_category
FROM gold_customer_360 c, active_mean m
WHERE c.total_loans > 0 AND c.avg_payment_health < 50 AND c.total_exposure * m.n > m.s
"""
)


def _side(state: str, column: str) -> str:
    return f"sum(CASE WHEN state = '{state}' THEN {column} ELSE 0 END)"


_COMPARE_SUMS = ", ".join(
    [
        f"{_side('NSW', 'total_applications')} AS aa",
        f"{_side('NSW', 'total_approvals')} AS pa",
        f"{_side('VIC', 'total_applications')} AS ab",
        f"{_side('VIC', 'total_approvals')} AS pb",
    ]
)

COMPARE_STATE_APPROVAL_SQL = layers_query(
    f"""
, cells AS (SELECT * FROM gold_portfolio_summary WHERE state IN ('NSW', 'VIC')),
sides AS (
    SELECT 'detail' AS segment, industry, loan_product, {_COMPARE_SUMS} FROM cells GROUP BY industry, loan_product
    UNION ALL
    SELECT 'total', NULL, NULL, {_COMPARE_SUMS} FROM cells
)
SELECT segment, industry, loan_product,
       CAST(aa AS BIGINT) AS applications_a, CAST(pa AS BIGINT) AS approvals_a, {pct("pa", "aa")} AS rate_a,
       CAST(ab AS BIGINT) AS applications_b, CAST(pb AS BIGINT) AS approvals_b, {pct("pb", "ab")} AS rate_b,
       CAST({pct("pa", "aa")} - {pct("pb", "ab")} AS DECIMAL(5,1)) AS rate_gap
FROM sides
"""
)

REPAYMENT_BY_PRODUCT_SQL = layers_query(
    f"""
SELECT loan_product, count(*) AS total_loans,
       {round_ratio("sum(" + cents("repayment_ratio") + ")", "count(repayment_ratio) * 100", 2, 22)} AS avg_repayment_ratio,
       CAST(rank() OVER (ORDER BY CAST(sum(repayment_ratio) AS DOUBLE) / count(repayment_ratio) DESC NULLS LAST)
            AS INTEGER) AS repayment_rank
FROM gold_loan_performance GROUP BY loan_product
"""
)

HIGH_RISK_EXPOSURE_COUNT_SQL = layers_query(
    """
SELECT count(*) AS customers, CAST(coalesce(sum(total_exposure), 0) AS DECIMAL(35,2)) AS exposure
FROM gold_customer_360 WHERE customer_risk_category = 'High Risk' AND total_exposure > 1000000
"""
)

COMPARE_PRODUCT_DELINQUENCY_SQL = layers_query(
    f"""
SELECT p.loan_product, count(l.loan_product) AS total_loans,
       count(l.loan_product) FILTER (WHERE l.late_payment_count > 0) AS delinquent_loans,
       {pct("count(l.loan_product) FILTER (WHERE l.late_payment_count > 0)", "count(l.loan_product)")} AS delinquency_rate
FROM (VALUES ('Term Loan'), ('Line of Credit')) AS p(loan_product)
LEFT JOIN gold_loan_performance l ON l.loan_product = p.loan_product
GROUP BY p.loan_product
"""
)
