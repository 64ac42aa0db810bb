"""Forecast laws on series built by the test, with exact answers."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loanlens.plans import forecast


def _months(start_year: int, start_month: int, n: int) -> list[datetime]:
    out = []
    y, m = start_year, start_month
    for _ in range(n):
        out.append(datetime(y, m, 1))
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return out


SEASON = [5.0, -3.0, 2.0, 0.0, 7.0, -1.0, 4.0, -6.0, 1.0, 3.0, -2.0, 8.0]


def _exact_series(spark, n=40, slope=2.5, level=100.0):
    rows = [(m, level + slope * i + SEASON[m.month - 1]) for i, m in enumerate(_months(2021, 1, n))]
    return spark.createDataFrame(rows, "month timestamp_ntz, total_applications double")


def test_exact_trend_plus_season_is_continued_exactly(spark):
    series = _exact_series(spark)
    out = forecast.demand_forecast(series).collect()
    assert [r.month for r in out] == _months(2024, 5, 6)
    for i, r in enumerate(out):
        t = 40 + i
        expected = 100.0 + 2.5 * t + SEASON[r.month.month - 1]
        assert r.forecast == pytest.approx(expected, abs=1e-6)
        assert r.upper_bound - r.lower_bound == pytest.approx(0.0, abs=1e-6)


def test_backtest_of_exact_series_has_no_error(spark):
    rows = {r.metric: r for r in forecast.forecast_metrics(_exact_series(spark)).collect()}
    assert set(rows) == {"MAE", "MAPE", "MSE"}
    assert all(r.value == pytest.approx(0.0, abs=1e-6) for r in rows.values())
    assert {r.quality for r in rows.values()} == {"Excellent"}


def test_noisy_series_interval_contains_forecast(spark):
    noise = [((i * 7919) % 13 - 6) * 1.5 for i in range(30)]
    rows = [(m, 50.0 + i + noise[i]) for i, m in enumerate(_months(2022, 3, 30))]
    series = spark.createDataFrame(rows, "month timestamp_ntz, total_applications double")
    for r in forecast.demand_forecast(series).collect():
        assert math.isfinite(r.forecast) and r.lower_bound <= r.forecast <= r.upper_bound
        assert r.upper_bound > r.lower_bound
    metrics = {r.metric: r.value for r in forecast.forecast_metrics(series).collect()}
    assert metrics["MSE"] >= metrics["MAE"] ** 2 - 1e-9


def test_segments_are_forecast_independently(spark):
    a = [("A", m, 10.0 + i) for i, m in enumerate(_months(2021, 1, 30))]
    b = [("B", m, 500.0 - 3 * i + SEASON[m.month - 1]) for i, m in enumerate(_months(2020, 6, 36))]
    short = [("C", m, 1.0) for m in _months(2023, 1, 5)]
    schema = "loan_product string, month timestamp_ntz, y double"
    both = forecast.segment_demand_forecast(spark.createDataFrame(a + b + short, schema), "loan_product")
    only_b = forecast.segment_demand_forecast(spark.createDataFrame(b, schema), "loan_product")
    got_b = {(r.month, round(r.forecast, 9)) for r in both.where(F.col("loan_product") == "B").collect()}
    assert got_b == {(r.month, round(r.forecast, 9)) for r in only_b.collect()}
    assert {r.loan_product for r in both.collect()} == {"A", "B"}


def test_series_checks_counts_missing_months(spark):
    rows = [(datetime(2024, 1, 1), 1.0), (datetime(2024, 2, 1), 2.0), (datetime(2024, 4, 1), 3.0)]
    (r,) = forecast.series_checks(spark.createDataFrame(rows, "month timestamp_ntz, total_applications double")).collect()
    assert (r.total_months, r.missing_months) == (3, 1)
    assert r.gap_check == "WARNING - 1 month(s) missing" and r.data_check.startswith("WARNING")


def test_series_with_gaps_is_tested_over_the_months_it_has(spark):
    months = [m for i, m in enumerate(_months(2020, 1, 54)) if i not in (20, 37, 50, 52)]
    exact = [("exact", m, 40.0 + 1.5 * (12 * m.year + m.month - 24240) + SEASON[m.month - 1]) for m in months]
    wild = [("wild", m, float((7919 * i) % 97)) for i, m in enumerate(months[:15])]
    short = [("short", m, 3.0) for m in months[:12]]
    series = spark.createDataFrame(exact + wild + short, "loan_product string, month timestamp_ntz, y double")
    found = {r.loan_product: r for r in forecast.segment_forecast_quality(series, "loan_product").collect()}
    assert (found["exact"].total_months, found["exact"].missing_months, found["exact"].tested_months) == (50, 4, 6)
    assert all(found["exact"][c] == pytest.approx(0.0, abs=1e-6) for c in ("mae", "mape", "mse")) and found["exact"].quality == "Excellent"
    assert found["wild"].tested_months == 3 and found["wild"].mse >= found["wild"].mae ** 2 - 1e-9
    assert tuple(found["short"])[5:] == (0, None, None, None, None)
    alone = forecast.segment_forecast_quality(series.where("loan_product = 'wild'"), "loan_product").first()
    assert alone.mae == pytest.approx(found["wild"].mae)
    tested = forecast.backtest_errors(series.where("loan_product = 'exact'"), ["loan_product"]).collect()
    assert {r.month for r in tested} == set(months[-6:])
