"""DuckDB reference SQL for the query-log reports in ``querylog`` (as of 2024-07-01 UTC)."""

from __future__ import annotations

from loanlens.plans.sqlfrag import round_ratio

WINDOW_START = "TIMESTAMPTZ '2024-06-29 00:00:00+00'"
RECENT = f"start_time >= {WINDOW_START}"
LENDING = f"{RECENT} AND warehouse_name = 'LENDING_WH'"
LENDING_OK = f"{LENDING} AND execution_status = 'SUCCESS'"


def _sec(ms: str) -> str:
    return round_ratio(ms, "1000", 2, 20)


def _mean_sec(ms: str) -> str:
    return round_ratio(f"sum({ms})", f"count({ms}) * 1000", 2, 20)


QUERIES_BY_STATUS_SQL = f"""
SELECT execution_status, count(*) AS query_count, {_mean_sec("total_elapsed_time")} AS avg_duration_sec,
       {round_ratio("sum(bytes_scanned)", "1048576", 1, 20)} AS total_mb_scanned
FROM query_history WHERE {LENDING} GROUP BY execution_status ORDER BY query_count DESC
"""

QUERIES_BY_TYPE_SQL = f"""
SELECT query_type, count(*) AS query_count, {_mean_sec("total_elapsed_time")} AS avg_duration_sec,
       {_sec("max(total_elapsed_time)")} AS max_duration_sec
FROM query_history WHERE {LENDING_OK} GROUP BY query_type ORDER BY query_count DESC
"""

SLOWEST_QUERIES_SQL = f"""
SELECT query_id, query_type, {_sec("total_elapsed_time")} AS duration_sec, {_sec("compilation_time")} AS compile_sec,
       {_sec("execution_time")} AS exec_sec, {round_ratio("bytes_scanned", "1048576", 2, 20)} AS mb_scanned,
       rows_produced, partitions_scanned, partitions_total, substring(query_text, 1, 80) AS query_preview
FROM query_history WHERE {LENDING_OK}
ORDER BY total_elapsed_time DESC, query_id ASC LIMIT 10
"""

TIME_BREAKDOWN_SQL = f"""
SELECT query_type, count(*) AS queries, {_mean_sec("compilation_time")} AS avg_compile_sec,
       {_mean_sec("execution_time")} AS avg_exec_sec, {_mean_sec("queued_overload_time")} AS avg_queue_sec,
       {round_ratio("sum(compilation_time) * 100", "sum(total_elapsed_time)", 1, 8)} AS compile_pct
FROM query_history WHERE {LENDING_OK} AND total_elapsed_time > 0
GROUP BY query_type ORDER BY avg_compile_sec DESC
"""

PRUNING_ASSESSMENT_SQL = f"""
SELECT query_id, partitions_scanned, partitions_total,
       {round_ratio("partitions_scanned * 100", "partitions_total", 1, 5)} AS scan_pct,
       CASE WHEN partitions_scanned * 100 <= partitions_total * 20 THEN 'EXCELLENT pruning'
            WHEN partitions_scanned * 100 <= partitions_total * 50 THEN 'GOOD pruning'
            WHEN partitions_scanned * 100 <= partitions_total * 80 THEN 'MODERATE - consider clustering'
            ELSE 'FULL SCAN - needs optimization' END AS pruning_assessment,
       {round_ratio("bytes_scanned", "1048576", 2, 20)} AS mb_scanned,
       substring(query_text, 1, 60) AS query_preview
FROM query_history WHERE {LENDING_OK} AND partitions_total > 0
ORDER BY scan_pct DESC, query_id ASC LIMIT 15
"""

HOURLY_CREDITS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, start_time) AS hour, warehouse_name,
       CAST(round(sum(credits_used), 4) AS DECIMAL(38,4)) AS credits_used, count(*) AS queries_run
FROM metering_history WHERE {RECENT}
GROUP BY 1, 2 ORDER BY 1, 2
"""

STREAM_HOURLY_CREDITS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, start_time) AS hour, warehouse_name,
       CAST(round(sum(credits_used), 4) AS DECIMAL(38,4)) AS credits_used, count(*) AS queries_run
FROM metering_history GROUP BY 1, 2 ORDER BY 1, 2
"""

SIZING_RECOMMENDATION_SQL = f"""
SELECT warehouse_size, count(*) AS total_queries, {_mean_sec("total_elapsed_time")} AS avg_duration_sec,
       {_sec("max(total_elapsed_time)")} AS max_duration_sec,
       CAST(sum(bytes_spilled_to_local_storage) AS BIGINT) AS total_local_spill,
       CAST(sum(bytes_spilled_to_remote_storage) AS BIGINT) AS total_remote_spill,
       CASE WHEN sum(bytes_spilled_to_remote_storage) > 0 THEN 'SIZE UP - remote spilling detected'
            WHEN sum(bytes_spilled_to_local_storage) > 0 THEN 'CONSIDER sizing up - local spilling'
            WHEN max(total_elapsed_time) > 60000 THEN 'CONSIDER sizing up - queries > 60s'
            ELSE 'CURRENT SIZE OK' END AS sizing_recommendation
FROM query_history WHERE {LENDING_OK} GROUP BY warehouse_size
"""

LIST_INSIGHTS_SQL = f"""
SELECT query_id, insight_type_id, insight_topic, is_opportunity, message, suggestions,
       {_sec("total_elapsed_time")} AS duration_sec
FROM query_insights WHERE {RECENT}
ORDER BY is_opportunity DESC, total_elapsed_time DESC
"""

INSIGHT_SUMMARY_SQL = f"""
SELECT insight_topic, insight_type_id, count(*) AS occurrence_count,
       count(*) FILTER (WHERE is_opportunity) AS actionable_count
FROM query_insights WHERE {RECENT}
GROUP BY insight_topic, insight_type_id ORDER BY occurrence_count DESC
"""

ACTIONABLE_INSIGHTS_SQL = f"""
SELECT query_id, insight_type_id, insight_topic,
       CASE WHEN json_valid(message) AND json_type(message) = 'OBJECT'
            THEN json_extract_string(message, '$.description') END AS issue_description,
       suggestions[1] AS recommendation,
       {_sec("total_elapsed_time")} AS duration_sec
FROM query_insights WHERE {RECENT} AND is_opportunity
ORDER BY total_elapsed_time DESC, query_id, insight_type_id LIMIT 10
"""
