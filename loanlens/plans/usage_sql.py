"""DuckDB reference SQL for ``usage``: every query against every metered span of its warehouse."""

from __future__ import annotations

CREDITS_BY_USER_SQL = """
WITH spans AS (SELECT row_number() OVER () AS span, * FROM metering_history),
shared AS (
    SELECT s.span, s.warehouse_name, s.credits_used, q.user_name, q.query_id,
           epoch_us(least(q.end_time, s.end_time)) - epoch_us(greatest(q.start_time, s.start_time)) AS ran
    FROM spans s JOIN query_history q
      ON q.warehouse_name = s.warehouse_name AND q.start_time < s.end_time AND q.end_time > s.start_time AND q.end_time > q.start_time
),
shares AS (SELECT *, CAST(credits_used AS DOUBLE) * ran / sum(ran) OVER (PARTITION BY span) AS credits FROM shared)
SELECT warehouse_name, user_name, count(DISTINCT query_id) AS queries, sum(credits) AS credits
FROM shares GROUP BY warehouse_name, user_name
UNION ALL
SELECT warehouse_name, NULL, 0, CAST(sum(credits_used) AS DOUBLE)
FROM spans WHERE span NOT IN (SELECT span FROM shared) GROUP BY warehouse_name
"""
