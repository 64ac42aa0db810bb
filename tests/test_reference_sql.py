"""Every query with an exact answer against its DuckDB reference SQL.

Runs on the smallest generated tables and on the odd copy, which carries
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from loanlens.jobs import logs, ml, pipeline, playbooks, reports
from loanlens.plans import (
    advisor_sql,
    balances_sql,
    classify_sql,
    dashboard_sql,
    early_warning_sql,
    forecast_sql,
    health_sql,
    metrics_sql,
    quality_sql,
    querylog_sql,
    questions_sql,
    usage_sql,
    validation_sql,
    vintage_sql,
)
from loanlens.plans.layers import shared_layers
from loanlens.streaming import credits
from tests.conftest import assert_matches_sql, duck_views

CASES = [
    (pipeline.load_raw_tables, quality_sql.LOAD_RAW_TABLES_SQL),
    (pipeline.validate_raw_tables, validation_sql.VALIDATE_RAW_TABLES_SQL),
    (pipeline.publish_lending_layers, quality_sql.PUBLISH_LENDING_LAYERS_SQL),
    (pipeline.layer_row_counts, quality_sql.LAYER_ROW_COUNTS_SQL),
    (pipeline.filter_reconciliation, quality_sql.FILTER_RECONCILIATION_SQL),
    (pipeline.build_parity, quality_sql.BUILD_PARITY_SQL),
    (credits.stream_hourly_credits, querylog_sql.STREAM_HOURLY_CREDITS_SQL),
    (reports.industry_profile, quality_sql.INDUSTRY_PROFILE_SQL),
    (reports.status_profile, quality_sql.STATUS_PROFILE_SQL),
    (reports.risk_tier_profile, quality_sql.RISK_TIER_PROFILE_SQL),
    (reports.seasonal_volume, quality_sql.SEASONAL_VOLUME_SQL),
    (reports.score_by_industry, quality_sql.SCORE_BY_INDUSTRY_SQL),
    (reports.score_by_model_version, quality_sql.SCORE_BY_MODEL_VERSION_SQL),
    (reports.late_fee_share_by_industry, quality_sql.LATE_FEE_SHARE_BY_INDUSTRY_SQL),
    (reports.revenue_by_industry, quality_sql.REVENUE_BY_INDUSTRY_SQL),
    (reports.metric_query, metrics_sql.LOAN_AND_CUSTOMER_METRICS_BY_INDUSTRY_SQL),
    (reports.loan_metrics, metrics_sql.LOAN_METRICS_SQL),
    (reports.customer_metrics, metrics_sql.CUSTOMER_METRICS_SQL),
    (reports.portfolio_metrics, metrics_sql.PORTFOLIO_METRICS_SQL),
    (reports.total_portfolio_value, questions_sql.TOTAL_PORTFOLIO_VALUE_SQL),
    (reports.approval_rate_by_industry, questions_sql.APPROVAL_RATE_BY_INDUSTRY_SQL),
    (reports.high_risk_customers, questions_sql.HIGH_RISK_CUSTOMERS_SQL),
    (reports.monthly_application_trend, questions_sql.MONTHLY_APPLICATION_TREND_SQL),
    (reports.delinquency_by_product, questions_sql.DELINQUENCY_BY_PRODUCT_SQL),
    (reports.delinquency_by_industry, questions_sql.DELINQUENCY_BY_INDUSTRY_SQL),
    (reports.top_customers_by_exposure, questions_sql.TOP_CUSTOMERS_BY_EXPOSURE_SQL),
    (reports.approval_rate_by_state, questions_sql.APPROVAL_RATE_BY_STATE_SQL),
    (reports.loan_size_by_product, questions_sql.LOAN_SIZE_BY_PRODUCT_SQL),
    (reports.exposed_unhealthy_customers, questions_sql.EXPOSED_UNHEALTHY_CUSTOMERS_SQL),
    (reports.compare_state_approval, questions_sql.COMPARE_STATE_APPROVAL_SQL),
    (reports.delinquency_by_risk_tier, questions_sql.DELINQUENCY_BY_RISK_TIER_SQL),
    (reports.repayment_by_product, questions_sql.REPAYMENT_BY_PRODUCT_SQL),
    (reports.high_risk_exposure_count, questions_sql.HIGH_RISK_EXPOSURE_COUNT_SQL),
    (reports.compare_product_delinquency, questions_sql.COMPARE_PRODUCT_DELINQUENCY_SQL),
    (reports.vintage_delinquency, vintage_sql.VINTAGE_DELINQUENCY_SQL),
    (reports.exposure_trend_by_risk_category, vintage_sql.EXPOSURE_TREND_BY_RISK_CATEGORY_SQL),
    (reports.outstanding_balance_by_month, balances_sql.OUTSTANDING_BALANCE_BY_MONTH_SQL),
    (reports.dashboard_kpis, dashboard_sql.DASHBOARD_KPIS_SQL),
    (reports.exposure_by_industry, dashboard_sql.EXPOSURE_BY_INDUSTRY_SQL),
    (reports.risk_distribution, dashboard_sql.RISK_DISTRIBUTION_SQL),
    (reports.monthly_trend, dashboard_sql.MONTHLY_TREND_SQL),
    (reports.top_customers_table, dashboard_sql.TOP_CUSTOMERS_TABLE_SQL),
    (playbooks.early_warning_scan, early_warning_sql.EARLY_WARNING_SCAN_SQL),
    (playbooks.early_warning_summary, early_warning_sql.EARLY_WARNING_SUMMARY_SQL),
    (playbooks.early_warning_top, early_warning_sql.EARLY_WARNING_TOP_SQL),
    (playbooks.early_warning_patterns, early_warning_sql.EARLY_WARNING_PATTERNS_SQL),
    (playbooks.early_warning_actions, early_warning_sql.EARLY_WARNING_ACTIONS_SQL),
    (playbooks.health_kpis, health_sql.HEALTH_KPIS_SQL),
    (playbooks.health_trends, health_sql.HEALTH_TRENDS_SQL),
    (playbooks.concentration_risk, health_sql.CONCENTRATION_RISK_SQL),
    (playbooks.problem_areas, health_sql.PROBLEM_AREAS_SQL),
    (playbooks.portfolio_health_check, health_sql.PORTFOLIO_HEALTH_CHECK_SQL),
    (playbooks.advisor_benchmarks, advisor_sql.ADVISOR_BENCHMARKS_SQL),
    (playbooks.loan_risk_advisor, advisor_sql.LOAN_RISK_ADVISOR_SQL),
    (playbooks.advice_factors, advisor_sql.ADVICE_FACTORS_SQL),
    (ml.default_training_set, classify_sql.DEFAULT_TRAINING_SET_SQL),
    (ml.class_balance, classify_sql.CLASS_BALANCE_SQL),
    (ml.training_checks, classify_sql.TRAINING_CHECKS_SQL),
    (ml.forecast_input, forecast_sql.FORECAST_INPUT_SQL),
    (ml.series_checks, forecast_sql.SERIES_CHECKS_SQL),
    (logs.queries_by_status, querylog_sql.QUERIES_BY_STATUS_SQL),
    (logs.queries_by_type, querylog_sql.QUERIES_BY_TYPE_SQL),
    (logs.slowest_queries, querylog_sql.SLOWEST_QUERIES_SQL),
    (logs.time_breakdown, querylog_sql.TIME_BREAKDOWN_SQL),
    (logs.pruning_assessment, querylog_sql.PRUNING_ASSESSMENT_SQL),
    (logs.hourly_credits, querylog_sql.HOURLY_CREDITS_SQL),
    (logs.credits_by_user, usage_sql.CREDITS_BY_USER_SQL),
    (logs.sizing_recommendation, querylog_sql.SIZING_RECOMMENDATION_SQL),
    (logs.list_insights, querylog_sql.LIST_INSIGHTS_SQL),
    (logs.insight_summary, querylog_sql.INSIGHT_SUMMARY_SQL),
    (logs.actionable_insights, querylog_sql.ACTIONABLE_INSIGHTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root, spark, tmp_path_factory):
    """The tables and, as built by Spark, the silver and gold tables as views."""
    path, con = os.path.join(data_root, request.param), duck_views(os.path.join(data_root, request.param))
    layers, folder = shared_layers(spark, path), tmp_path_factory.mktemp("layers")
    for name in layers.names():
        layers.table(name).write.parquet(f"{folder}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    return path, con


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_query_matches_reference_sql(spark, source, job, sql):
    path, con = source
    assert_matches_sql(job(spark, path), sql, con)
