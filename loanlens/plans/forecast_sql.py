"""DuckDB reference SQL for the exact parts of ``forecast``: its input series and checks."""

from __future__ import annotations

from loanlens.plans.sqlfrag import layers_query

FORECAST_INPUT_CTES = """
, forecast_input AS (
    SELECT CAST(application_month AS TIMESTAMP) AS month, CAST(sum(total_applications) AS DOUBLE) AS total_applications
    FROM gold_portfolio_summary WHERE application_month IS NOT NULL GROUP BY application_month
)
"""

FORECAST_INPUT_SQL = layers_query(FORECAST_INPUT_CTES + "SELECT * FROM forecast_input")

SERIES_CHECKS_SQL = layers_query(
    FORECAST_INPUT_CTES
    + """
, stats AS (
    SELECT count(*) AS total_months, min(month) AS earliest_month, max(month) AS latest_month,
           CAST(12 * (year(max(month)) - year(min(month))) + month(max(month)) - month(min(month)) + 1 - count(*)
                AS BIGINT) AS missing_months
    FROM forecast_input
)
SELECT total_months, earliest_month, latest_month,
       CASE WHEN total_months >= 12 THEN 'PASS - enough data' ELSE 'WARNING - need at least 12 months' END AS data_check,
       missing_months,
       CASE WHEN missing_months = 0 THEN 'PASS - no gaps'
            ELSE 'WARNING - ' || CAST(missing_months AS VARCHAR) || ' month(s) missing' END AS gap_check
FROM stats
"""
)
