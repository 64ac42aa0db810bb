"""DuckDB reference SQL for the portfolio health check in ``health`` (as of 2024-06-30)."""

from __future__ import annotations

from loanlens.plans.sqlfrag import cents, layers_query, pct, round_ratio

HEALTH_KPIS_SQL = layers_query(
    f"""
, approvals AS (
    SELECT sum(total_approvals) FILTER (WHERE application_month = DATE '2024-06-01') AS cp,
           sum(total_applications) FILTER (WHERE application_month = DATE '2024-06-01') AS ca,
           sum(total_approvals) FILTER (WHERE application_month >= DATE '2023-06-01'
                                        AND application_month < DATE '2024-06-01') AS tp,
           sum(total_applications) FILTER (WHERE application_month >= DATE '2023-06-01'
                                           AND application_month < DATE '2024-06-01') AS ta
    FROM gold_portfolio_summary
),
loan_kpis AS (
    SELECT CAST(sum(loan_amount) AS DECIMAL(25,2)) AS v, count(*) FILTER (WHERE late_payment_count > 0) AS late,
           count(*) AS n, avg(payment_health_score) AS h
    FROM gold_loan_performance
),
active AS (SELECT count(*) FILTER (WHERE total_loans > 0) AS ac FROM gold_customer_360)
SELECT DATE '2024-06-01' AS as_of_month, v AS total_portfolio_value, ac AS active_customers,
       {pct("cp", "ca")} AS current_approval_rate, {pct("tp", "ta")} AS trailing_approval_rate,
       {pct("late", "n")} AS delinquency_rate, h AS avg_payment_health
FROM loan_kpis, active, approvals
"""
)


def _direction(value: str, count: str) -> str:
    return (
        f"CASE WHEN {count} < 2 THEN NULL WHEN {value} > 0.01 THEN 'increasing' "
        f"WHEN {value} < -0.01 THEN 'decreasing' ELSE 'stable' END"
    )


HEALTH_TRENDS_SQL = layers_query(
    f"""
, calendar AS (
    SELECT CAST(m AS DATE) AS month, CAST(row_number() OVER (ORDER BY m) - 1 AS INTEGER) AS pos
    FROM range(TIMESTAMP '2023-06-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH) AS t(m)
),
monthly AS (
    SELECT application_month AS month, sum(total_applications) AS apps, sum(total_approvals) AS appr
    FROM gold_portfolio_summary GROUP BY application_month
),
delinq AS (
    SELECT CAST(date_trunc('month', application_date) AS DATE) AS month,
           count(*) FILTER (WHERE late_payment_count > 0) AS late, count(*) AS n
    FROM gold_loan_performance GROUP BY 1
),
base AS (
    SELECT c.pos, c.month, CAST(coalesce(m.apps, 0) AS BIGINT) AS applications, m.appr, m.apps, d.late, d.n,
           CASE WHEN coalesce(m.apps, 0) = 0 THEN NULL ELSE CAST(m.appr AS DOUBLE) * 100.0 / m.apps END AS ar,
           CASE WHEN coalesce(d.n, 0) = 0 THEN NULL ELSE CAST(d.late AS DOUBLE) * 100.0 / d.n END AS dr
    FROM calendar c LEFT JOIN monthly m ON c.month = m.month LEFT JOIN delinq d ON c.month = d.month
),
with_changes AS (
    SELECT *, applications - lag(applications) OVER (ORDER BY pos) AS applications_change,
           ar - lag(ar) OVER (ORDER BY pos) AS approval_rate_change,
           dr - lag(dr) OVER (ORDER BY pos) AS delinquency_rate_change
    FROM base
),
window_months AS (SELECT * FROM with_changes WHERE pos > 0),
directions AS (
    SELECT regr_slope(applications, pos) / avg(applications) AS v1, count(applications) AS c1,
           regr_slope(ar, pos) / avg(ar) AS v2, count(ar) AS c2,
           regr_slope(dr, pos) / avg(dr) AS v3, count(dr) AS c3
    FROM window_months
)
SELECT month, applications, {pct("appr", "apps")} AS approval_rate, {pct("late", "n")} AS delinquency_rate,
       applications_change, approval_rate_change, delinquency_rate_change,
       {_direction("v1", "c1")} AS volume_direction,
       {_direction("v2", "c2")} AS approval_direction,
       {_direction("v3", "c3")} AS delinquency_direction
FROM window_months, directions
"""
)

# Exposure rows per dimension and value, with rank and flags.
CONCENTRATION_CTES = f"""
, enriched AS (
    SELECT l.loan_amount, l.loan_product, c.industry, c.state
    FROM gold_loan_performance l
    LEFT JOIN (SELECT customer_id AS cid, industry, state FROM gold_customer_360) c ON l.customer_id = c.cid
),
portfolio_total AS (SELECT sum(loan_amount) AS t FROM gold_loan_performance),
segments AS (
    SELECT 'industry' AS dimension, industry AS value, sum(loan_amount) AS exposure FROM enriched GROUP BY industry
    UNION ALL SELECT 'state', state, sum(loan_amount) FROM enriched GROUP BY state
    UNION ALL SELECT 'loan_product', loan_product, sum(loan_amount) FROM enriched GROUP BY loan_product
),
ranked_segments AS (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY exposure DESC NULLS LAST, value ASC NULLS LAST) AS rank
    FROM segments
),
top_customers AS (
    SELECT 'customer' AS dimension, customer_id AS value, sum(loan_amount) AS exposure
    FROM gold_loan_performance WHERE customer_id IS NOT NULL GROUP BY customer_id
    ORDER BY exposure DESC NULLS LAST, value ASC LIMIT 10
),
ranked_customers AS (
    SELECT *, row_number() OVER (ORDER BY exposure DESC NULLS LAST, value ASC) AS rank FROM top_customers
),
top3 AS (
    SELECT 'top3_industries' AS dimension, CAST(NULL AS VARCHAR) AS value, sum(exposure) AS exposure, 1 AS rank
    FROM ranked_segments WHERE dimension = 'industry' AND rank <= 3
),
concentration AS (
    SELECT r.dimension, r.value, CAST(r.exposure AS DECIMAL(25,2)) AS exposure,
           {round_ratio(cents("r.exposure") + " * 100", cents("p.t"), 2, 5)} AS share_pct,
           CAST(r.rank AS INTEGER) AS rank,
           coalesce(CASE WHEN r.dimension IN ('industry', 'state', 'loan_product')
                             THEN p.t > 0 AND r.exposure * 100 > p.t * 30
                         WHEN r.dimension = 'customer' THEN p.t > 0 AND r.exposure * 100 > p.t * 5
                         ELSE false END, false) AS flagged
    FROM (SELECT * FROM ranked_segments UNION ALL SELECT * FROM ranked_customers UNION ALL SELECT * FROM top3) r,
         portfolio_total p
)
"""

CONCENTRATION_RISK_SQL = layers_query(CONCENTRATION_CTES + "SELECT * FROM concentration")

PROBLEM_AREAS_SQL = layers_query(
    """
, per_customer AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE late_payment_count > 0) AS d
    FROM gold_loan_performance WHERE customer_id IS NOT NULL GROUP BY customer_id
),
by_industry AS (
    SELECT c.industry, CAST(sum(p.d) AS DOUBLE) * 100.0 / sum(p.n) AS rate
    FROM per_customer p JOIN gold_customer_360 c ON p.customer_id = c.customer_id
    WHERE c.industry IS NOT NULL GROUP BY c.industry
),
by_product AS (
    SELECT loan_product, CAST(count(*) FILTER (WHERE late_payment_count > 0) AS DOUBLE) * 100.0 / count(*) AS rate
    FROM gold_loan_performance WHERE loan_product IS NOT NULL GROUP BY loan_product
),
multi AS (
    SELECT customer_id FROM gold_loan_performance
    WHERE customer_id IS NOT NULL AND risk_tier IN ('High', 'Very High')
    GROUP BY customer_id HAVING count(*) >= 2
)
SELECT 'most_delinquent_industry' AS finding,
       (SELECT industry FROM by_industry ORDER BY rate DESC, industry LIMIT 1) AS subject,
       (SELECT rate FROM by_industry ORDER BY rate DESC, industry LIMIT 1) AS value
UNION ALL
SELECT 'weakest_product', (SELECT loan_product FROM by_product ORDER BY rate DESC, loan_product LIMIT 1),
       (SELECT rate FROM by_product ORDER BY rate DESC, loan_product LIMIT 1)
UNION ALL
SELECT 'loans_health_below_50', NULL,
       CAST((SELECT count(*) FROM gold_loan_performance WHERE payment_health_score < 50) AS DOUBLE)
UNION ALL
SELECT 'customers_multiple_high_risk_loans', NULL, CAST((SELECT count(*) FROM multi) AS DOUBLE)
"""
)

PORTFOLIO_HEALTH_CHECK_SQL = layers_query(
    CONCENTRATION_CTES
    + f"""
, counts AS (
    SELECT count(*) FILTER (WHERE late_payment_count > 0) AS late,
           count(*) FILTER (WHERE payment_health_score < 50) AS poor, count(*) AS n,
           CAST(sum(loan_amount) AS DECIMAL(25,2)) AS v, avg(payment_health_score) AS h
    FROM gold_loan_performance
),
flags AS (SELECT count(*) FILTER (WHERE flagged) AS f FROM concentration),
active AS (SELECT count(*) FILTER (WHERE total_loans > 0) AS ac FROM gold_customer_360)
SELECT CASE WHEN n > 0 AND (late * 100 > n * 30 OR poor * 100 > n * 10) THEN 'Concern'
            WHEN (n > 0 AND late * 100 >= n * 15) OR f > 0 THEN 'Watch'
            ELSE 'Healthy' END AS status,
       {pct("late", "n")} AS delinquency_rate, {pct("poor", "n")} AS share_health_below_50,
       f AS concentration_flags, v AS total_portfolio_value, ac AS active_customers, h AS avg_payment_health
FROM counts, flags, active
"""
)
