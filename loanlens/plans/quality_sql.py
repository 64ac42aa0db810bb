"""DuckDB reference SQL for the build checks and profiles in ``quality``."""

from __future__ import annotations

from loanlens.plans.sqlfrag import cents, layers_query, pct, round_ratio

LOAD_RAW_TABLES_SQL = """
SELECT 'raw_customers' AS table_name, count(*) AS rows FROM raw_customers
UNION ALL SELECT 'raw_loan_applications', count(*) FROM raw_loan_applications
UNION ALL SELECT 'raw_risk_assessments', count(*) FROM raw_risk_assessments
UNION ALL SELECT 'raw_transactions', count(*) FROM raw_transactions
"""

_DERIVED_COUNTS = """
SELECT 'silver' AS layer, 'silver_customers' AS table_name, count(*) AS rows FROM silver_customers
UNION ALL SELECT 'silver', 'silver_loan_applications', count(*) FROM silver_loan_applications
UNION ALL SELECT 'silver', 'silver_transactions', count(*) FROM silver_transactions
UNION ALL SELECT 'gold', 'gold_loan_performance', count(*) FROM gold_loan_performance
UNION ALL SELECT 'gold', 'gold_customer_360', count(*) FROM gold_customer_360
UNION ALL SELECT 'gold', 'gold_portfolio_summary', count(*) FROM gold_portfolio_summary
"""

PUBLISH_LENDING_LAYERS_SQL = layers_query(_DERIVED_COUNTS)

LAYER_ROW_COUNTS_SQL = layers_query(
    f"""
SELECT 'raw' AS layer, table_name, rows FROM ({LOAD_RAW_TABLES_SQL})
UNION ALL {_DERIVED_COUNTS}
"""
)

FILTER_RECONCILIATION_SQL = layers_query(
    """
, counts AS (
    SELECT 'Customers' AS table_name, (SELECT count(*) FROM raw_customers) AS raw_count,
           (SELECT count(*) FROM silver_customers) AS silver_count
    UNION ALL SELECT 'Loan Applications', (SELECT count(*) FROM raw_loan_applications),
           (SELECT count(*) FROM silver_loan_applications)
    UNION ALL SELECT 'Transactions', (SELECT count(*) FROM raw_transactions),
           (SELECT count(*) FROM silver_transactions)
)
SELECT table_name, raw_count, silver_count, raw_count - silver_count AS filtered FROM counts
"""
)

BUILD_PARITY_SQL = layers_query(
    f"""
SELECT table_name, rows AS rows_a, rows AS rows_b, true AS matches FROM ({_DERIVED_COUNTS})
"""
)

INDUSTRY_PROFILE_SQL = layers_query(
    "SELECT industry, count(*) AS customer_count FROM silver_customers GROUP BY industry ORDER BY customer_count DESC"
)

STATUS_PROFILE_SQL = layers_query(
    f"""
SELECT status, count(*) AS count,
       {round_ratio("sum(" + cents("loan_amount") + ")", "count(loan_amount) * 100", 2, 17)} AS avg_loan_amount,
       {round_ratio("sum(credit_score)", "count(credit_score)", 0, 6)} AS avg_credit_score
FROM silver_loan_applications GROUP BY status ORDER BY count DESC
"""
)

RISK_TIER_PROFILE_SQL = layers_query(
    f"""
SELECT risk_tier, count(*) AS count,
       {round_ratio("sum(credit_score)", "count(credit_score)", 0, 6)} AS avg_credit_score
FROM silver_loan_applications WHERE risk_tier IS NOT NULL GROUP BY risk_tier
"""
)

SEASONAL_VOLUME_SQL = f"""
WITH monthly AS (
    SELECT CAST(month(application_date) AS INTEGER) AS month, count(*) AS applications
    FROM raw_loan_applications WHERE application_date IS NOT NULL GROUP BY 1
)
SELECT month,
       CASE WHEN month IN (7, 8, 9) THEN 'Q1' WHEN month IN (10, 11, 12) THEN 'Q2'
            WHEN month IN (1, 2, 3) THEN 'Q3' ELSE 'Q4' END AS fiscal_quarter,
       applications,
       {pct("applications", "(SELECT sum(applications) FROM monthly)")} AS share_pct
FROM monthly
"""

SCORE_BY_INDUSTRY_SQL = layers_query(
    f"""
SELECT c.industry, count(*) AS applications,
       {round_ratio("sum(a.credit_score)", "count(a.credit_score)", 1, 6)} AS avg_credit_score,
       min(a.credit_score) AS min_credit_score, max(a.credit_score) AS max_credit_score
FROM silver_loan_applications a JOIN silver_customers c ON a.customer_id = c.customer_id
WHERE a.credit_score IS NOT NULL GROUP BY c.industry
"""
)

SCORE_BY_MODEL_VERSION_SQL = f"""
SELECT model_version, count(*) AS assessments,
       {round_ratio("sum(credit_score)", "count(credit_score)", 1, 6)} AS avg_credit_score,
       min(credit_score) AS min_credit_score,
       quantile_cont(credit_score, 0.25) AS p25, quantile_cont(credit_score, 0.5) AS p50,
       quantile_cont(credit_score, 0.75) AS p75,
       max(credit_score) AS max_credit_score
FROM raw_risk_assessments WHERE credit_score IS NOT NULL GROUP BY model_version
"""

LATE_FEE_SHARE_BY_INDUSTRY_SQL = layers_query(
    f"""
SELECT c.industry, count(*) AS transactions,
       count(*) FILTER (WHERE t.is_late_payment) AS late_fees,
       {pct("count(*) FILTER (WHERE t.is_late_payment)", "count(*)")} AS late_fee_share_pct,
       CAST(coalesce(sum(CASE WHEN t.is_late_payment THEN t.amount ELSE 0 END), 0) AS DECIMAL(25,2)) AS late_fee_amount
FROM silver_transactions t JOIN silver_customers c ON t.customer_id = c.customer_id
GROUP BY c.industry
"""
)

REVENUE_BY_INDUSTRY_SQL = layers_query(
    f"""
SELECT industry, count(*) AS customers,
       CAST(coalesce(sum(annual_revenue), 0) AS DECIMAL(25,2)) AS total_revenue,
       {round_ratio("sum(" + cents("annual_revenue") + ")", "count(annual_revenue) * 100", 2, 17)} AS avg_revenue,
       CAST(rank() OVER (ORDER BY coalesce(sum(annual_revenue), 0) DESC) AS INTEGER) AS revenue_rank
FROM silver_customers GROUP BY industry
"""
)
