"""Forecasting and classification jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import backtest, classify, forecast
from loanlens.plans.layers import shared_layers
from loanlens.sources.store import store_for

DEFAULT_MODEL_NAME = "loan_default"


# Demand forecast


def forecast_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the monthly application series."""
    series = forecast.forecast_input(shared_layers(spark, source_dir).gold_portfolio_summary)
    return store_for(spark, source_dir).write(series, "ml", "forecast_input")


def _series(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.forecast_input(shared_layers(spark, source_dir).gold_portfolio_summary)


def series_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enough months and no gaps in the monthly series."""
    return forecast.series_checks(_series(spark, source_dir))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the six-month application forecast with 95% intervals."""
    result = forecast.demand_forecast(_series(spark, source_dir))
    return store_for(spark, source_dir).write(result, "ml", "forecast_results").orderBy("month")


def segment_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-month forecasts for every loan product, in one job."""
    summary = shared_layers(spark, source_dir).gold_portfolio_summary
    return forecast.segment_demand_forecast(forecast.segment_series(summary, "loan_product"), "loan_product")


def actuals_and_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual months followed by forecast months, tagged."""
    series = _series(spark, source_dir)
    return forecast.actuals_and_forecast(series, forecast.demand_forecast(series))


def forecast_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling-origin MAE, MAPE and MSE of the forecast method."""
    return forecast.forecast_metrics(_series(spark, source_dir))


def segment_forecast_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length, gaps and forecast errors of every product's monthly series."""
    summary = shared_layers(spark, source_dir).gold_portfolio_summary
    return forecast.segment_forecast_quality(forecast.segment_series(summary, "loan_product"), "loan_product")


def forecast_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast mean against the mean of the last three months."""
    series = _series(spark, source_dir)
    return forecast.forecast_summary(series, forecast.demand_forecast(series))


# Default classifier


def _training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = shared_layers(spark, source_dir)
    return classify.default_training_set(layers.silver_loan_applications, layers.silver_transactions)


def default_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the default model's training table."""
    return store_for(spark, source_dir).write(_training_set(spark, source_dir), "ml", "default_training")


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and percentage per default class."""
    return classify.class_balance(_training_set(spark, source_dir))


def training_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and balance gates of the training table."""
    return classify.training_checks(_training_set(spark, source_dir))


def model_path(spark: SparkSession, source_dir: str, name: str = DEFAULT_MODEL_NAME) -> str:
    return store_for(spark, source_dir).path("models", name)


def fit_and_save_default_model(spark: SparkSession, source_dir: str, name: str = DEFAULT_MODEL_NAME) -> PipelineModel:
    """Trains the default model on the training side of the split and saves it by name."""
    model = classify.train_default_model(_training_set(spark, source_dir))
    model.write().overwrite().save(model_path(spark, source_dir, name))
    return model


def load_default_model(spark: SparkSession, source_dir: str, name: str = DEFAULT_MODEL_NAME) -> PipelineModel:
    """The saved model, trained and saved first when none exists yet."""
    path = model_path(spark, source_dir, name)
    try:
        # A saved pipeline always has a metadata folder; its absence means no model yet.
        spark.read.text(f"{path}/metadata")
    except AnalysisException:
        return fit_and_save_default_model(spark, source_dir, name)
    return PipelineModel.load(path)


def train_default_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trains and saves the default model; returns its holdout metrics."""
    model = fit_and_save_default_model(spark, source_dir)
    return classify.holdout_metrics(model, _training_set(spark, source_dir))


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six features ranked by importance in the saved model."""
    model = load_default_model(spark, source_dir)
    return classify.importance_frame(spark, classify.feature_importance(model))


def score_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns predictions of the saved model for every eligible loan."""
    model = load_default_model(spark, source_dir)
    scored = classify.score_loans(model, shared_layers(spark, source_dir).silver_loan_applications)
    return store_for(spark, source_dir).write(scored, "ml", "default_predictions")


def backtest_default_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default model refitted for each of six past months, with its quality there."""
    layers = shared_layers(spark, source_dir)
    outcomes = backtest.known_outcomes(layers.silver_loan_applications, layers.silver_transactions)
    # Every fit reads these rows again.
    return backtest.backtest_default_model(store_for(spark, source_dir).write(outcomes, "ml", "known_outcomes"))


def default_prediction_report(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """What the saved model predicts, in total and per product; also writes the ``k`` riskiest loans."""
    scored = score_loans(spark, source_dir)
    store_for(spark, source_dir).write(classify.riskiest_predictions(scored, k), "ml", "riskiest_loans")
    return classify.prediction_report(scored, shared_layers(spark, source_dir).silver_transactions)


def review_new_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications awaiting a decision, with the saved model's default probability."""
    model = load_default_model(spark, source_dir)
    return classify.review_new_applications(model, shared_layers(spark, source_dir).silver_loan_applications)


def customer_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout quality of a multiclass customer risk-category model."""
    _, metrics = classify.customer_risk_model(shared_layers(spark, source_dir).gold_customer_360)
    return metrics
