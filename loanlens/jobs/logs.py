"""Warehouse query-log and cost jobs over the last two days before 2024-07-01 UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import patterns, querylog, usage
from loanlens.sources.raw import read_source


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "query_history")


def queries_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent lending-warehouse queries by execution status."""
    return querylog.queries_by_status(_history(spark, source_dir))


def queries_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent successful lending-warehouse queries by type."""
    return querylog.queries_by_type(_history(spark, source_dir))


def slowest_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten slowest recent successful queries."""
    return querylog.slowest_queries(_history(spark, source_dir))


def time_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compile, execution and queue time per query type."""
    return querylog.time_breakdown(_history(spark, source_dir))


def pruning_assessment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen recent queries scanning the largest share of their partitions."""
    return querylog.pruning_assessment(_history(spark, source_dir))


def hourly_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits per hour and warehouse over the last two days."""
    return querylog.hourly_credits(read_source(spark, source_dir, "metering_history"))


def sizing_recommendation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Durations, spills and a sizing verdict per warehouse size."""
    return querylog.sizing_recommendation(_history(spark, source_dir))


def list_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """All recent query insights, opportunities first."""
    return querylog.list_insights(read_source(spark, source_dir, "query_insights"))


def insight_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences and actionable counts per insight kind."""
    return querylog.insight_summary(read_source(spark, source_dir, "query_insights"))


def actionable_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten slowest recent optimisation opportunities."""
    return querylog.actionable_insights(read_source(spark, source_dir, "query_insights"))


def credits_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """All metered credits by warehouse and user, idle ones under a null user."""
    return usage.credits_by_user(_history(spark, source_dir), read_source(spark, source_dir, "metering_history"))


def warehouse_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queries, peak and busy time of every metered hour."""
    return usage.warehouse_utilisation(_history(spark, source_dir), read_source(spark, source_dir, "metering_history"))


def query_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole log by query pattern."""
    return patterns.query_patterns(_history(spark, source_dir))
