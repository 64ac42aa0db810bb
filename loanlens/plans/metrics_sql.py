"""DuckDB reference SQL for the metric layer in ``metrics``."""

from __future__ import annotations

from loanlens.plans.sqlfrag import layers_query

_LOAN_METRICS = """
CAST(sum(loan_amount) AS DECIMAL(25,2)) AS total_portfolio_value,
CASE WHEN count(loan_amount) = 0 THEN NULL ELSE CAST(sum(loan_amount) AS DOUBLE) / count(loan_amount) END AS avg_loan_size,
count(application_id) AS total_loans,
CASE WHEN count(application_id) = 0 THEN NULL
     ELSE 100.0 * count(*) FILTER (WHERE late_payment_count > 0) / count(application_id) END AS overall_delinquency_rate,
avg(payment_health_score) AS avg_payment_health,
CASE WHEN count(repayment_ratio) = 0 THEN NULL ELSE CAST(sum(repayment_ratio) AS DOUBLE) / count(repayment_ratio) END
    AS avg_repayment_ratio
"""

_CUSTOMER_METRICS = """
count(DISTINCT CASE WHEN total_loans > 0 THEN customer_id END) AS total_active_customers,
CAST(sum(total_exposure) AS DECIMAL(35,2)) AS total_exposure,
avg(avg_payment_health) AS avg_customer_health
"""

LOAN_METRICS_SQL = layers_query(
    f"SELECT loan_product, risk_tier, {_LOAN_METRICS} FROM gold_loan_performance GROUP BY loan_product, risk_tier"
)

CUSTOMER_METRICS_SQL = layers_query(
    f"SELECT industry, state, {_CUSTOMER_METRICS} FROM gold_customer_360 GROUP BY industry, state"
)

PORTFOLIO_METRICS_SQL = layers_query(
    """
SELECT application_month, CAST(sum(total_applications) AS BIGINT) AS total_applications,
       CAST(sum(total_approvals) AS BIGINT) AS total_approvals,
       CAST(sum(approval_rate) AS DOUBLE) / count(approval_rate) AS avg_approval_rate,
       CAST(sum(total_loan_amount) AS DECIMAL(35,2)) AS total_loan_volume
FROM gold_portfolio_summary GROUP BY application_month
"""
)

# Every loan and customer metric by customer industry: loans reach the
# industry through their customer; each side is aggregated on its own.
LOAN_AND_CUSTOMER_METRICS_BY_INDUSTRY_SQL = layers_query(
    f"""
, loan_side AS (
    SELECT c.industry, {_LOAN_METRICS}
    FROM gold_loan_performance l LEFT JOIN (SELECT customer_id AS cid, industry FROM gold_customer_360) c
      ON l.customer_id = c.cid
    GROUP BY c.industry
),
customer_side AS (SELECT industry, {_CUSTOMER_METRICS} FROM gold_customer_360 GROUP BY industry)
SELECT coalesce(l.industry, c.industry) AS industry,
       l.total_portfolio_value, l.avg_loan_size, l.total_loans, l.overall_delinquency_rate, l.avg_payment_health,
       l.avg_repayment_ratio, c.total_active_customers, c.total_exposure, c.avg_customer_health
FROM loan_side l FULL JOIN customer_side c ON l.industry IS NOT DISTINCT FROM c.industry
"""
)
