"""DuckDB reference SQL for ``balances``: the balance of every loan at the end of every month."""

from __future__ import annotations

OUTSTANDING_BALANCE_BY_MONTH_SQL = """
WITH starts AS (
    SELECT loan_product, min(date_trunc('month', application_date)) AS first
    FROM gold_loan_performance WHERE loan_amount IS NOT NULL GROUP BY loan_product
),
months AS (
    SELECT loan_product, CAST(unnest(range(first, TIMESTAMP '2024-06-02', INTERVAL 1 MONTH)) AS DATE) AS month FROM starts
),
paid AS (
    SELECT loan_id, date_trunc('month', transaction_date) AS month, sum(amount) AS amount
    FROM silver_transactions WHERE transaction_type = 'Repayment' AND transaction_date IS NOT NULL GROUP BY ALL
),
balances AS (
    SELECT m.month, m.loan_product, l.loan_amount,
           greatest(0, l.loan_amount - coalesce((SELECT sum(amount) FROM paid p
                                                 WHERE p.loan_id = l.application_id AND p.month <= m.month), 0)) AS balance
    FROM months m JOIN gold_loan_performance l
      ON l.loan_product IS NOT DISTINCT FROM m.loan_product AND date_trunc('month', l.application_date) <= m.month
    WHERE l.loan_amount IS NOT NULL
)
SELECT month, loan_product, count(*) AS loans, count(*) FILTER (WHERE balance > 0) AS open_loans,
       CAST(sum(loan_amount) AS DECIMAL(25,2)) AS original_amount, CAST(sum(balance) AS DECIMAL(38,2)) AS outstanding
FROM balances GROUP BY month, loan_product
"""
