"""DuckDB reference SQL for the loan risk advisor in ``advisor``."""

from __future__ import annotations

from loanlens.plans.sqlfrag import layers_query

BENCHMARK_CTES = """
, with_industry AS (
    SELECT l.*, c.industry FROM gold_loan_performance l JOIN gold_customer_360 c ON l.customer_id = c.customer_id
),
benchmarks AS (
    SELECT 'avg_credit_score_by_product' AS benchmark, loan_product AS segment1, CAST(NULL AS VARCHAR) AS segment2,
           count(credit_score) AS n, avg(credit_score) AS value
    FROM gold_loan_performance GROUP BY loan_product
    UNION ALL
    SELECT 'avg_loan_size_by_product', loan_product, NULL, count(loan_amount),
           CASE WHEN count(loan_amount) = 0 THEN NULL ELSE CAST(sum(loan_amount) AS DOUBLE) / count(loan_amount) END
    FROM gold_loan_performance GROUP BY loan_product
    UNION ALL
    SELECT 'approval_rate_by_industry', industry, NULL, CAST(sum(total_applications) AS BIGINT),
           CASE WHEN sum(total_applications) = 0 THEN NULL
                ELSE CAST(sum(total_approvals) AS DOUBLE) * 100.0 / sum(total_applications) END
    FROM gold_portfolio_summary GROUP BY industry
    UNION ALL
    SELECT 'delinquency_by_tier_product', risk_tier, loan_product, count(*),
           CAST(count(*) FILTER (WHERE late_payment_count > 0) AS DOUBLE) * 100.0 / count(*)
    FROM gold_loan_performance GROUP BY risk_tier, loan_product
    UNION ALL
    SELECT 'delinquency_by_industry', industry, NULL, count(*),
           CAST(count(*) FILTER (WHERE late_payment_count > 0) AS DOUBLE) * 100.0 / count(*)
    FROM with_industry GROUP BY industry
    UNION ALL
    SELECT 'delinquency_by_industry_product', industry, loan_product, count(*),
           CAST(count(*) FILTER (WHERE late_payment_count > 0) AS DOUBLE) * 100.0 / count(*)
    FROM with_industry GROUP BY industry, loan_product
)
"""

ADVISOR_BENCHMARKS_SQL = layers_query(BENCHMARK_CTES + "SELECT * FROM benchmarks")

CONTEXT_CTES = (
    BENCHMARK_CTES
    + """
, history AS (
    SELECT customer_id, min(payment_health_score) AS min_health, avg(payment_health_score) AS mean_health,
           sum(late_payment_count) AS late_payments, count(*) FILTER (WHERE late_payment_count > 0) AS late_loans
    FROM gold_loan_performance WHERE customer_id IS NOT NULL GROUP BY customer_id
),
context AS (
    SELECT r.*, pm.value AS pm, di.value AS di, dc.value AS dc,
           h.min_health, h.mean_health, h.late_payments, h.late_loans
    FROM advice_requests r
    LEFT JOIN (SELECT * FROM benchmarks WHERE benchmark = 'avg_loan_size_by_product') pm
           ON r.loan_product = pm.segment1
    LEFT JOIN (SELECT * FROM benchmarks WHERE benchmark = 'delinquency_by_industry') di ON r.industry = di.segment1
    LEFT JOIN (SELECT * FROM benchmarks WHERE benchmark = 'delinquency_by_industry_product') dc
           ON r.industry = dc.segment1 AND r.loan_product = dc.segment2
    LEFT JOIN history h ON r.customer_id = h.customer_id
),
conditions AS (
    SELECT *,
           coalesce(credit_score < 550, false) AS c_score_below_550,
           coalesce(dc > 40, false) AS c_combo_over_40,
           coalesce(min_health < 50, false) AS c_history_below_50,
           coalesce(credit_score >= 550 AND credit_score < 650, false) AS c_score_550_649,
           credit_score IS NULL AS c_score_missing,
           (loan_amount IS NULL OR pm IS NULL OR di IS NULL) AS c_missing,
           coalesce(CAST(loan_amount AS DOUBLE) > pm * 1.5, false) AS c_amount_over,
           coalesce(di > 30, false) AS c_industry_over_30,
           coalesce(late_loans > 0, false) AS c_prior_late,
           coalesce(credit_score >= 750, false) AS c_score_750,
           coalesce(CAST(loan_amount AS DOUBLE) < pm, false) AS c_amount_below,
           coalesce(di < 15, false) AS c_industry_below_15,
           coalesce(mean_health > 80, false) AS c_history_over_80
    FROM context
)
"""
)

LOAN_RISK_ADVISOR_SQL = layers_query(
    CONTEXT_CTES
    + """
SELECT request_id,
       CASE WHEN c_score_below_550 OR c_combo_over_40 OR c_history_below_50 THEN 'Decline'
            WHEN c_score_missing OR c_score_550_649 OR c_missing OR c_amount_over OR c_industry_over_30 OR c_prior_late
                THEN 'Review'
            WHEN c_score_750 AND c_amount_below AND c_industry_below_15 AND c_history_over_80 THEN 'Approve'
            ELSE 'Conditional Approve' END AS recommendation,
       CASE WHEN c_score_below_550 OR c_combo_over_40 OR c_history_below_50 THEN 'Very High'
            WHEN c_score_missing OR c_score_550_649 OR c_missing OR c_amount_over OR c_industry_over_30 OR c_prior_late
                THEN 'High'
            WHEN c_score_750 AND c_amount_below AND c_industry_below_15 AND c_history_over_80 THEN 'Low'
            ELSE 'Medium' END AS risk_tier,
       credit_score, loan_amount, pm AS product_mean, di AS industry_delinquency, dc AS combo_delinquency
FROM conditions
"""
)

ADVICE_FACTORS_SQL = layers_query(
    CONTEXT_CTES
    + """
, ratio AS (SELECT *, CASE WHEN pm = 0 THEN NULL ELSE CAST(loan_amount AS DOUBLE) / pm END AS amount_ratio FROM conditions)
SELECT request_id, 'score_below_550' AS factor, CAST(credit_score AS DOUBLE) AS observed, 550.0 AS threshold
FROM ratio WHERE c_score_below_550
UNION ALL SELECT request_id, 'combo_delinquency_over_40', dc, 40.0 FROM ratio WHERE c_combo_over_40
UNION ALL SELECT request_id, 'history_health_below_50', CAST(min_health AS DOUBLE), 50.0 FROM ratio WHERE c_history_below_50
UNION ALL SELECT request_id, 'score_550_to_649', CAST(credit_score AS DOUBLE), 650.0 FROM ratio WHERE c_score_550_649
UNION ALL SELECT request_id, 'score_missing', NULL, NULL FROM ratio WHERE c_score_missing
UNION ALL SELECT request_id, 'input_or_benchmark_missing', NULL, NULL FROM ratio WHERE c_missing
UNION ALL SELECT request_id, 'amount_over_1_5x_product_mean', amount_ratio, 1.5 FROM ratio WHERE c_amount_over
UNION ALL SELECT request_id, 'industry_delinquency_over_30', di, 30.0 FROM ratio WHERE c_industry_over_30
UNION ALL SELECT request_id, 'prior_late_payment', CAST(late_payments AS DOUBLE), 0.0 FROM ratio WHERE c_prior_late
UNION ALL SELECT request_id, 'score_750_plus', CAST(credit_score AS DOUBLE), 750.0 FROM ratio WHERE c_score_750
UNION ALL SELECT request_id, 'amount_below_product_mean', amount_ratio, 1.0 FROM ratio WHERE c_amount_below
UNION ALL SELECT request_id, 'industry_delinquency_below_15', di, 15.0 FROM ratio WHERE c_industry_below_15
UNION ALL SELECT request_id, 'history_health_over_80', mean_health, 80.0 FROM ratio WHERE c_history_over_80
"""
)
