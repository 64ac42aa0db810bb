"""Risk playbook jobs: early warning, portfolio health check and loan advice."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import advisor, arrears, early_warning, health, migration
from loanlens.plans.layers import shared_layers
from loanlens.sources.raw import read_source


def early_warning_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every at-risk approved loan graded Critical, Warning or Watch."""
    layers = shared_layers(spark, source_dir)
    return early_warning.early_warning_scan(layers.gold_loan_performance, layers.gold_customer_360)


def early_warning_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged loans, customers, exposure, top industry and portfolio share per severity."""
    layers = shared_layers(spark, source_dir)
    flags = early_warning.early_warning_scan(layers.gold_loan_performance, layers.gold_customer_360)
    return early_warning.early_warning_summary(flags, layers.gold_loan_performance)


def early_warning_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most concerning flagged loans."""
    return early_warning.early_warning_top(early_warning_scan(spark, source_dir), k=10)


def early_warning_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where flagged loans concentrate compared with the whole portfolio."""
    layers = shared_layers(spark, source_dir)
    return early_warning.early_warning_patterns(
        early_warning.graded_loans(layers.gold_loan_performance, layers.gold_customer_360)
    )


def early_warning_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interventions for each severity found, with the loans and exposure they cover."""
    return early_warning.early_warning_actions(early_warning_scan(spark, source_dir))


def early_warning_migration(spark: SparkSession, source_dir: str, as_of: date = date(2024, 6, 30), n: int = 12) -> DataFrame:
    """Moves of loans between severities in each of the ``n`` months up to ``as_of``."""
    layers = shared_layers(spark, source_dir)
    return migration.early_warning_migration(layers.gold_loan_performance, layers.silver_transactions, as_of, n)


def repayment_arrears(spark: SparkSession, source_dir: str, as_of: date = date(2024, 6, 30)) -> DataFrame:
    """Loans behind their repayment schedule on ``as_of``."""
    layers = shared_layers(spark, source_dir)
    return arrears.repayment_arrears(layers.gold_loan_performance, layers.silver_transactions, as_of)


def health_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline KPIs as of 2024-06-30."""
    layers = shared_layers(spark, source_dir)
    return health.health_kpis(layers.gold_loan_performance, layers.gold_customer_360, layers.gold_portfolio_summary)


def health_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly change and direction of volume, approval and delinquency over twelve months."""
    layers = shared_layers(spark, source_dir)
    return health.health_trends(layers.gold_portfolio_summary, layers.gold_loan_performance)


def concentration_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposure shares by segment and largest customers, with concentration flags."""
    layers = shared_layers(spark, source_dir)
    return health.concentration_risk(layers.gold_loan_performance, layers.gold_customer_360)


def problem_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most delinquent industry, weakest product, poor-health loans, multi-high-risk customers."""
    layers = shared_layers(spark, source_dir)
    return health.problem_areas(layers.gold_loan_performance, layers.gold_customer_360)


def portfolio_health_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row verdict on the portfolio: Healthy, Watch or Concern."""
    layers = shared_layers(spark, source_dir)
    kpis = health.health_kpis(layers.gold_loan_performance, layers.gold_customer_360, layers.gold_portfolio_summary)
    concentration = health.concentration_risk(layers.gold_loan_performance, layers.gold_customer_360)
    return health.portfolio_health_check(kpis, concentration, layers.gold_loan_performance)


def advisor_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portfolio benchmarks used to advise on new loans."""
    layers = shared_layers(spark, source_dir)
    return advisor.advisor_benchmarks(
        layers.gold_loan_performance, layers.gold_customer_360, layers.gold_portfolio_summary
    )


def loan_risk_advisor(spark: SparkSession, source_dir: str) -> DataFrame:
    """A recommendation and risk tier for every incoming loan request."""
    layers = shared_layers(spark, source_dir)
    return advisor.loan_risk_advisor(
        read_source(spark, source_dir, "advice_requests"),
        advisor_benchmarks(spark, source_dir),
        layers.gold_loan_performance,
    )


def advice_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rule condition that held for each advised request."""
    layers = shared_layers(spark, source_dir)
    return advisor.advice_factors(
        read_source(spark, source_dir, "advice_requests"),
        advisor_benchmarks(spark, source_dir),
        layers.gold_loan_performance,
    )
