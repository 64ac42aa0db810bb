"""Report jobs over the shared gold build: questions, metrics, dashboard, profiles.

Each job takes the Spark session and the source directory and returns a
lazy DataFrame. The silver and gold tables come from ``shared_layers``,
built once per session and source and reused by every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import balances, dashboard, history, metrics, quality, questions, vintage
from loanlens.plans.layers import LendingLayers, shared_layers
from loanlens.sources.raw import read_source


def _layers(spark: SparkSession, source_dir: str) -> LendingLayers:
    return shared_layers(spark, source_dir)


def _metric_tables(layers: LendingLayers) -> dict[str, DataFrame]:
    return {
        metrics.LOANS: layers.gold_loan_performance,
        metrics.CUSTOMERS: layers.gold_customer_360,
        metrics.SUMMARY: layers.gold_portfolio_summary,
    }


# Business questions


def total_portfolio_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total original amount of all approved loans."""
    return questions.total_portfolio_value(_layers(spark, source_dir).gold_loan_performance)


def approval_rate_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approval rate per industry as a ratio of sums, highest first."""
    return questions.approval_rate_by_industry(_layers(spark, source_dir).gold_portfolio_summary)


def high_risk_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten High Risk customers with the largest exposure."""
    return questions.high_risk_customers(_layers(spark, source_dir).gold_customer_360, k=10)


def monthly_application_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications, approvals and rate for the latest twelve months present."""
    return questions.monthly_application_trend(_layers(spark, source_dir).gold_portfolio_summary, n=12)


def delinquency_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans, delinquent loans and delinquency rate per product."""
    return questions.delinquency_by_product(_layers(spark, source_dir).gold_loan_performance)


def delinquency_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which industry is most delinquent: delinquency per customer industry."""
    layers = _layers(spark, source_dir)
    return questions.delinquency_by_industry(layers.gold_loan_performance, layers.gold_customer_360)


def top_customers_by_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the largest positive exposure."""
    return questions.top_customers_by_exposure(_layers(spark, source_dir).gold_customer_360, k=10)


def approval_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications, approvals and approval rate per state."""
    return questions.approval_rate_by_state(_layers(spark, source_dir).gold_portfolio_summary)


def loan_size_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean loan size per product."""
    return questions.loan_size_by_product(_layers(spark, source_dir).gold_loan_performance)


def exposed_unhealthy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with above-average exposure and mean payment health below 50."""
    return questions.exposed_unhealthy_customers(_layers(spark, source_dir).gold_customer_360)


def compare_state_approval(spark: SparkSession, source_dir: str) -> DataFrame:
    """NSW against VIC approval rates, overall and per industry and product."""
    return questions.compare_state_approval(_layers(spark, source_dir).gold_portfolio_summary)


def delinquency_by_risk_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans, delinquent loans and delinquency rate per risk tier."""
    return questions.delinquency_by_risk_tier(_layers(spark, source_dir).gold_loan_performance)


def repayment_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products ranked by mean repayment ratio."""
    return questions.repayment_by_product(_layers(spark, source_dir).gold_loan_performance)


def high_risk_exposure_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """High Risk customers with exposure above one million, and their exposure."""
    return questions.high_risk_exposure_count(_layers(spark, source_dir).gold_customer_360)


def compare_product_delinquency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Term Loan against Line of Credit delinquency."""
    return questions.compare_product_delinquency(_layers(spark, source_dir).gold_loan_performance)


# Metric layer


def metric_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """All loan and customer metrics by customer industry, through the loans → customers relationship."""
    layers = _layers(spark, source_dir)
    return metrics.metric_query(
        _metric_tables(layers), metrics.LOAN_METRICS + metrics.CUSTOMER_METRICS, ["customers.industry"]
    )


def loan_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six loan metrics by product and risk tier."""
    return metrics.loan_metrics(_metric_tables(_layers(spark, source_dir)))


def customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three customer metrics by industry and state."""
    return metrics.customer_metrics(_metric_tables(_layers(spark, source_dir)))


def portfolio_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four summary metrics by application month."""
    return metrics.portfolio_metrics(_metric_tables(_layers(spark, source_dir)))


# Dashboard datasets


def dashboard_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four headline figures with their display strings."""
    layers = _layers(spark, source_dir)
    return dashboard.dashboard_kpis(
        layers.gold_loan_performance, layers.gold_customer_360, layers.gold_portfolio_summary
    )


def exposure_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive exposure per industry, smallest first."""
    return dashboard.exposure_by_industry(_layers(spark, source_dir).gold_customer_360)


def risk_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per risk category, without those with no loan history."""
    return dashboard.risk_distribution(_layers(spark, source_dir).gold_customer_360)


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications, approvals and approval rate for every month, oldest first."""
    return dashboard.monthly_trend(_layers(spark, source_dir).gold_portfolio_summary)


def top_customers_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten customers by exposure, exposure shown as whole dollars."""
    return dashboard.top_customers_table(_layers(spark, source_dir).gold_customer_360)


# Profiles


def industry_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customers per industry, largest first."""
    return quality.industry_profile(_layers(spark, source_dir).silver_customers)


def status_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean amount and mean score of clean applications per status."""
    return quality.status_profile(_layers(spark, source_dir).silver_loan_applications)


def risk_tier_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and mean score per risk tier, best first."""
    return quality.risk_tier_profile(_layers(spark, source_dir).silver_loan_applications)


def seasonal_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications by calendar month and July-based fiscal quarter."""
    return quality.seasonal_volume(read_source(spark, source_dir, "raw_loan_applications"))


def score_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit-score level of clean applications per industry."""
    layers = _layers(spark, source_dir)
    return quality.score_by_industry(layers.silver_loan_applications, layers.silver_customers)


def score_by_model_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact credit-score distribution per scoring model version."""
    return quality.score_by_model_version(read_source(spark, source_dir, "raw_risk_assessments"))


def late_fee_share_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late fees as a share of clean transactions, and their amount, per industry."""
    layers = _layers(spark, source_dir)
    return quality.late_fee_share_by_industry(layers.silver_transactions, layers.silver_customers)


def revenue_by_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Industries ranked by combined revenue of their clean customers."""
    return quality.revenue_by_industry(_layers(spark, source_dir).silver_customers)


def score_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate credit-score deciles per model version and risk tier."""
    return quality.score_quantiles_approx(read_source(spark, source_dir, "raw_risk_assessments"))


def vintage_delinquency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative delinquency by origination month and months on book."""
    layers = _layers(spark, source_dir)
    return vintage.vintage_delinquency(layers.gold_loan_performance, layers.silver_transactions)


def exposure_trend_by_risk_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """New and cumulative exposure per origination month and customer risk category."""
    layers = _layers(spark, source_dir)
    return vintage.exposure_trend_by_risk_category(layers.gold_loan_performance, layers.gold_customer_360)


def outstanding_balance_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """What borrowers still owed at the end of every month, per product."""
    layers = _layers(spark, source_dir)
    return balances.outstanding_balance_by_month(layers.gold_loan_performance, layers.silver_transactions)


def applicant_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every applicant's record with the lender as it stood on the application date."""
    raw = read_source(spark, source_dir, "raw_loan_applications")
    customers = read_source(spark, source_dir, "raw_customers")
    return history.applicant_history(raw, customers, _layers(spark, source_dir).silver_transactions)
