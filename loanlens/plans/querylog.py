"""Warehouse query-log and cost analytics.

Inputs are query history, metering history and query insights. Every
report looks at a recent window: rows starting at or after ``as_of``
minus two days, with no upper bound. Times are milliseconds shown as
seconds; MB is bytes / 1024². ``as_of`` is an instant (time-zone aware).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.exprs import bytes_to_mb, hour_floor_utc, instant, mean_ms_to_seconds, ms_to_seconds

DEFAULT_AS_OF = datetime(2024, 7, 1, tzinfo=timezone.utc)
LENDING_WAREHOUSE = "LENDING_WH"


@dataclass(frozen=True)
class LogWindow:
    as_of: datetime = DEFAULT_AS_OF
    days: int = 2
    warehouse: str = LENDING_WAREHOUSE

    def start(self) -> Column:
        return instant(self.as_of - timedelta(days=self.days))


def recent(df: DataFrame, window: LogWindow, ts: str = "start_time") -> DataFrame:
    """Rows at or after ``as_of`` minus the window's days; no upper bound."""
    return df.where(F.col(ts) >= window.start())


def lending_queries(history: DataFrame, window: LogWindow, successful: bool = True) -> DataFrame:
    """Recent queries on the lending warehouse (exact name), optionally only successful ones."""
    out = recent(history, window).where(F.col("warehouse_name") == window.warehouse)
    if successful:
        out = out.where(F.col("execution_status") == "SUCCESS")
    return out


def queries_by_status(history: DataFrame, window: LogWindow = LogWindow()) -> DataFrame:
    """Count, mean duration and MB scanned per execution status."""
    rows = lending_queries(history, window, successful=False)
    return (
        rows.groupBy("execution_status")
        .agg(
            F.count(F.lit(1)).alias("query_count"),
            mean_ms_to_seconds("total_elapsed_time").alias("avg_duration_sec"),
            bytes_to_mb(F.sum("bytes_scanned"), 1).alias("total_mb_scanned"),
        )
        .orderBy(F.col("query_count").desc(), "execution_status")
    )


def queries_by_type(history: DataFrame, window: LogWindow = LogWindow()) -> DataFrame:
    """Count, mean and longest duration per query type of successful queries."""
    return (
        lending_queries(history, window)
        .groupBy("query_type")
        .agg(
            F.count(F.lit(1)).alias("query_count"),
            mean_ms_to_seconds("total_elapsed_time").alias("avg_duration_sec"),
            ms_to_seconds(F.max("total_elapsed_time")).alias("max_duration_sec"),
        )
        .orderBy(F.col("query_count").desc(), "query_type")
    )


def slowest_queries(history: DataFrame, window: LogWindow = LogWindow(), k: int = 10) -> DataFrame:
    """The ``k`` slowest successful queries with their time split and an 80-character preview."""
    top = lending_queries(history, window).orderBy(F.col("total_elapsed_time").desc(), F.col("query_id").asc()).limit(k)
    return top.select(
        "query_id",
        "query_type",
        ms_to_seconds("total_elapsed_time").alias("duration_sec"),
        ms_to_seconds("compilation_time").alias("compile_sec"),
        ms_to_seconds("execution_time").alias("exec_sec"),
        bytes_to_mb("bytes_scanned", 2).alias("mb_scanned"),
        "rows_produced",
        "partitions_scanned",
        "partitions_total",
        F.left("query_text", F.lit(80)).alias("query_preview"),
    )


def time_breakdown(history: DataFrame, window: LogWindow = LogWindow()) -> DataFrame:
    """Mean compile, run and queue seconds per type, and compile share as a ratio of means."""
    rows = lending_queries(history, window).where(F.col("total_elapsed_time") > 0)
    grouped = rows.groupBy("query_type").agg(
        F.count(F.lit(1)).alias("queries"),
        mean_ms_to_seconds("compilation_time").alias("avg_compile_sec"),
        mean_ms_to_seconds("execution_time").alias("avg_exec_sec"),
        mean_ms_to_seconds("queued_overload_time").alias("avg_queue_sec"),
        F.sum("compilation_time").cast("decimal(20,0)").alias("__compile"),
        F.sum("total_elapsed_time").cast("decimal(20,0)").alias("__elapsed"),
    )
    # Ratio of means over the same rows equals the ratio of sums.
    share = F.round(F.try_divide(F.col("__compile") * F.lit(100).cast("decimal(3,0)"), F.col("__elapsed")), 1)
    return grouped.select(
        "query_type",
        "queries",
        "avg_compile_sec",
        "avg_exec_sec",
        "avg_queue_sec",
        share.cast("decimal(8,1)").alias("compile_pct"),
    ).orderBy(F.col("avg_compile_sec").desc(), "query_type")


PRUNING_GRADES = [
    (20, "EXCELLENT pruning"),
    (50, "GOOD pruning"),
    (80, "MODERATE - consider clustering"),
]
PRUNING_WORST = "FULL SCAN - needs optimization"


def pruning_assessment(history: DataFrame, window: LogWindow = LogWindow(), k: int = 15) -> DataFrame:
    """Queries scanning the largest share of their partitions, graded by that share.

    Grades compare partitions_scanned x 100 with bound x partitions_total,
    which is the unrounded percentage test without division.
    """
    rows = lending_queries(history, window).where(F.col("partitions_total") > 0)
    scanned = F.col("partitions_scanned").cast("decimal(20,0)")
    total = F.col("partitions_total").cast("decimal(20,0)")
    pct = F.round(scanned * F.lit(100).cast("decimal(3,0)") / total, 1).cast("decimal(5,1)")
    grade = None
    for bound, label in PRUNING_GRADES:
        cond = scanned * 100 <= total * bound
        grade = F.when(cond, label) if grade is None else grade.when(cond, label)
    assert grade is not None
    graded = rows.select(
        "query_id",
        "partitions_scanned",
        "partitions_total",
        pct.alias("scan_pct"),
        grade.otherwise(PRUNING_WORST).alias("pruning_assessment"),
        bytes_to_mb("bytes_scanned", 2).alias("mb_scanned"),
        F.left("query_text", F.lit(60)).alias("query_preview"),
    )
    return graded.orderBy(F.col("scan_pct").desc(), F.col("query_id").asc()).limit(k)


def hourly_credits(metering: DataFrame, window: LogWindow = LogWindow()) -> DataFrame:
    """Credits (4 places) and metering rows per UTC hour and warehouse, all warehouses."""
    return credits_by_hour(recent(metering, window)).orderBy("hour", "warehouse_name")


def credits_by_hour(metering: DataFrame) -> DataFrame:
    """Credits and metering-row counts per (UTC hour, warehouse), over every row given."""
    return metering.groupBy(hour_floor_utc("start_time").alias("hour"), "warehouse_name").agg(
        F.round(F.sum("credits_used"), 4).cast("decimal(38,4)").alias("credits_used"),
        F.count(F.lit(1)).alias("queries_run"),
    )


SIZING_VERDICTS = (
    "SIZE UP - remote spilling detected",
    "CONSIDER sizing up - local spilling",
    "CONSIDER sizing up - queries > 60s",
    "CURRENT SIZE OK",
)
SLOW_QUERY_MS = 60_000


def sizing_recommendation(history: DataFrame, window: LogWindow = LogWindow()) -> DataFrame:
    """Per warehouse size: durations, spill totals and whether to size up."""
    grouped = lending_queries(history, window).groupBy("warehouse_size").agg(
        F.count(F.lit(1)).alias("total_queries"),
        mean_ms_to_seconds("total_elapsed_time").alias("avg_duration_sec"),
        ms_to_seconds(F.max("total_elapsed_time")).alias("max_duration_sec"),
        F.sum("bytes_spilled_to_local_storage").cast("bigint").alias("total_local_spill"),
        F.sum("bytes_spilled_to_remote_storage").cast("bigint").alias("total_remote_spill"),
        F.max("total_elapsed_time").alias("__max_ms"),
    )
    verdict = (
        F.when(F.col("total_remote_spill") > 0, SIZING_VERDICTS[0])
        .when(F.col("total_local_spill") > 0, SIZING_VERDICTS[1])
        .when(F.col("__max_ms") > SLOW_QUERY_MS, SIZING_VERDICTS[2])
        .otherwise(SIZING_VERDICTS[3])
    )
    return grouped.withColumn("sizing_recommendation", verdict).drop("__max_ms")


def list_insights(insights: DataFrame, window: LogWindow = LogWindow()) -> DataFrame:
    """All recent insights, opportunities first, then slowest first."""
    return recent(insights, window).select(
        "query_id",
        "insight_type_id",
        "insight_topic",
        "is_opportunity",
        "message",
        "suggestions",
        ms_to_seconds("total_elapsed_time").alias("duration_sec"),
        "total_elapsed_time",
    ).orderBy(
        F.col("is_opportunity").desc(), F.col("total_elapsed_time").desc(), "query_id", "insight_type_id"
    ).drop("total_elapsed_time")


def insight_summary(insights: DataFrame, window: LogWindow = LogWindow()) -> DataFrame:
    """Occurrences and actionable occurrences per insight topic and type."""
    return (
        recent(insights, window)
        .groupBy("insight_topic", "insight_type_id")
        .agg(F.count(F.lit(1)).alias("occurrence_count"), F.count_if("is_opportunity").alias("actionable_count"))
        .orderBy(F.col("occurrence_count").desc(), "insight_topic", "insight_type_id")
    )


def actionable_insights(insights: DataFrame, window: LogWindow = LogWindow(), k: int = 10) -> DataFrame:
    """The slowest recent opportunities, with the issue description and first suggestion.

    The description is read from the message only when it parses as a JSON
    object; a truncated message gives NULL instead of an error.
    """
    top = (
        recent(insights, window)
        .where(F.col("is_opportunity"))
        .orderBy(F.col("total_elapsed_time").desc(), "query_id", "insight_type_id")
        .limit(k)
    )
    parsed = F.from_json(F.col("message"), "description string", {"mode": "PERMISSIVE"})
    is_object = F.trim(F.col("message")).startswith("{")
    description = F.when(is_object & F.json_object_keys("message").isNotNull(), parsed["description"])
    return top.select(
        "query_id",
        "insight_type_id",
        "insight_topic",
        description.alias("issue_description"),
        F.get(F.col("suggestions"), 0).alias("recommendation"),
        ms_to_seconds("total_elapsed_time").alias("duration_sec"),
    )
