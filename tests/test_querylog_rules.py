"""Query-log rules on hand-built rows: the window edge, exact names, zero guards and bad JSON."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from loanlens.plans import querylog
from loanlens.sources import schemas

AS_OF = datetime(2024, 7, 1, tzinfo=timezone.utc)


def _query(qid, start, warehouse="LENDING_WH", status="SUCCESS", elapsed=2500, compile_ms=500, parts=(5, 10), kind="SELECT", size="X-Small"):
    # Made-up warehouse log rows for the test.
    return (
        qid, "SELECT 1 -- é " + "x" * 100, "LENDING", kind, 1, "analyst", warehouse, size, status, None,
        start, start + timedelta(milliseconds=elapsed), elapsed, compile_ms, elapsed - compile_ms, 0,
        1048576 * 3, 10, parts[0], parts[1], 0, 0,
    )


def _history(spark, rows):
    return spark.createDataFrame(rows, schemas.QUERY_HISTORY)


def test_window_edge_and_exact_warehouse_name(spark):
    edge = AS_OF - timedelta(days=2)
    rows = [
        _query("q_edge", edge),
        _query("q_before", edge - timedelta(microseconds=1)),
        _query("q_lower", edge, warehouse="lending_wh"),
        _query("q_null", edge, warehouse=None),
        _query("q_fail", edge, status="FAIL"),
        _query("q_later", AS_OF + timedelta(days=5)),
    ]
    by_status = {r.execution_status: r.query_count for r in querylog.queries_by_status(_history(spark, rows)).collect()}
    assert by_status == {"SUCCESS": 2, "FAIL": 1}
    slow = querylog.slowest_queries(_history(spark, rows)).collect()
    assert [r.query_id for r in slow] == ["q_edge", "q_later"]
    assert slow[0].duration_sec == Decimal("2.50") and slow[0].mb_scanned == Decimal("3.00")
    assert len(slow[0].query_preview) == 80 and "é" in slow[0].query_preview


def test_zero_elapsed_and_zero_partitions_are_left_out(spark):
    start = AS_OF - timedelta(hours=1)
    rows = [
        _query("a", start, elapsed=0, compile_ms=0, parts=(0, 0), kind="SHOW"),
        _query("b", start, elapsed=4000, compile_ms=1000, parts=(2, 10)),
        _query("c", start, elapsed=6000, compile_ms=2000, parts=(9, 10)),
        _query("d", start, elapsed=61000, compile_ms=1000, parts=(5, 10), size="Small"),
    ]
    breakdown = {r.query_type: r for r in querylog.time_breakdown(_history(spark, rows)).collect()}
    assert set(breakdown) == {"SELECT"}
    assert breakdown["SELECT"].compile_pct == Decimal("5.6")  # 4000 / 71000 compile share
    grades = {r.query_id: r.pruning_assessment for r in querylog.pruning_assessment(_history(spark, rows)).collect()}
    assert grades == {"b": "EXCELLENT pruning", "c": "FULL SCAN - needs optimization", "d": "GOOD pruning"}
    sizing = {r.warehouse_size: r.sizing_recommendation for r in querylog.sizing_recommendation(_history(spark, rows)).collect()}
    assert sizing == {"X-Small": "CURRENT SIZE OK", "Small": "CONSIDER sizing up - queries > 60s"}


def test_actionable_insights_tolerate_bad_json_and_missing_suggestions(spark):
    start = AS_OF - timedelta(hours=3)
    rows = [
        ("q1", "T1", "Pruning", True, '{"description": "Scan too wide", "x": 1}', ["Cluster by date", "b"], 9000, start, "LENDING_WH"),
        ("q2", "T1", "Pruning", True, '{"description": "Cut off', [], 8000, start, "LENDING_WH"),
        ("q3", "T2", "Joins", True, '["not", "an", "object"]', None, 7000, start, None),
        ("q4", "T2", "Joins", False, '{"description": "ignored"}', ["x"], 99999, start, "LENDING_WH"),
    ]
    insights = spark.createDataFrame(rows, schemas.QUERY_INSIGHTS)
    out = [(r.query_id, r.issue_description, r.recommendation) for r in querylog.actionable_insights(insights).collect()]
    assert out == [("q1", "Scan too wide", "Cluster by date"), ("q2", None, None), ("q3", None, None)]
    listed = [r.query_id for r in querylog.list_insights(insights).collect()]
    assert listed == ["q1", "q2", "q3", "q4"]


def test_hourly_credits_bucket_by_utc_hour(spark):
    rows = [
        (datetime(2024, 6, 30, 10, 0, tzinfo=timezone.utc), datetime(2024, 6, 30, 11, 0, tzinfo=timezone.utc), 1, "WH",
         Decimal("0.123456789"), Decimal("0"), Decimal("0")),
        (datetime(2024, 6, 30, 10, 30, tzinfo=timezone.utc), datetime(2024, 6, 30, 11, 0, tzinfo=timezone.utc), 1, "WH",
         Decimal("0.000050000"), Decimal("0"), Decimal("0")),
    ]
    metering = spark.createDataFrame(rows, schemas.METERING_HISTORY)
    (r,) = querylog.hourly_credits(metering).collect()
    assert r.queries_run == 2 and r.credits_used == Decimal("0.1235")
