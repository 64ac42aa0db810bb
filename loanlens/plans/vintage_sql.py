"""DuckDB reference SQL for ``vintage`` (as of 2024-06-30)."""

from __future__ import annotations

from loanlens.plans.sqlfrag import layers_query, pct

VINTAGE_DELINQUENCY_SQL = layers_query(
    f"""
, first_late AS (
    SELECT loan_id, min(transaction_date) AS first_late_date FROM silver_transactions
    WHERE transaction_type = 'Late Fee' AND loan_id IS NOT NULL GROUP BY loan_id
),
per_loan AS (
    SELECT CAST(date_trunc('month', l.application_date) AS DATE) AS origination_month,
           CASE WHEN f.first_late_date IS NULL THEN NULL
                ELSE greatest(0, (year(f.first_late_date) * 12 + month(f.first_late_date))
                                 - (year(l.application_date) * 12 + month(l.application_date))) END AS months_to_late
    FROM gold_loan_performance l LEFT JOIN first_late f ON l.application_id = f.loan_id
    WHERE l.application_date IS NOT NULL
),
cohorts AS (SELECT origination_month, count(*) AS loans FROM per_loan GROUP BY origination_month),
grid AS (
    SELECT c.origination_month, c.loans, CAST(m.months_on_book AS INTEGER) AS months_on_book
    FROM cohorts c,
         LATERAL (SELECT unnest(range(0, (2024 * 12 + 6) - (year(c.origination_month) * 12
                                          + month(c.origination_month)) + 1)) AS months_on_book) m
    WHERE c.origination_month <= DATE '2024-06-01'
),
firsts AS (
    SELECT origination_month, months_to_late AS months_on_book, count(*) AS n
    FROM per_loan WHERE months_to_late IS NOT NULL GROUP BY 1, 2
),
running AS (
    SELECT g.origination_month, g.months_on_book, g.loans,
           CAST(sum(coalesce(f.n, 0)) OVER (PARTITION BY g.origination_month ORDER BY g.months_on_book
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
               AS delinquent_loans
    FROM grid g LEFT JOIN firsts f
      ON g.origination_month = f.origination_month AND g.months_on_book = f.months_on_book
)
SELECT origination_month, months_on_book, loans, delinquent_loans,
       {pct("delinquent_loans", "loans")} AS cumulative_delinquency_pct
FROM running
"""
)

EXPOSURE_TREND_BY_RISK_CATEGORY_SQL = layers_query(
    """
, monthly AS (
    SELECT CAST(date_trunc('month', l.application_date) AS DATE) AS month, c.customer_risk_category,
           count(*) AS new_loans, CAST(coalesce(sum(l.loan_amount), 0) AS DECIMAL(25,2)) AS new_exposure
    FROM gold_loan_performance l JOIN gold_customer_360 c ON l.customer_id = c.customer_id
    WHERE l.application_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, customer_risk_category, new_loans, new_exposure,
       CAST(sum(new_exposure) OVER (PARTITION BY customer_risk_category ORDER BY month
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(35,2))
           AS cumulative_exposure
FROM monthly
"""
)
