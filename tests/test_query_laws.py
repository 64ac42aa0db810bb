"""Laws for queries without one exact answer, checked on the generated tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime

import pytest

from loanlens.jobs import ml, reports
from loanlens.sources.raw import read_source


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approximate_deciles_stay_within_one_percent_rank_error(spark, mid_dir):
    raw = read_source(spark, mid_dir, "raw_risk_assessments").where("credit_score IS NOT NULL")
    groups = defaultdict(list)
    for r in raw.select("model_version", "risk_tier", "credit_score").collect():
        groups[(r.model_version, r.risk_tier)].append(r.credit_score)
    out = reports.score_quantiles_approx(spark, mid_dir).collect()
    assert len(out) == 9 * len(groups)
    for r in out:
        scores = sorted(groups[(r.model_version, r.risk_tier)])
        n = len(scores)
        assert r.n == n and r.score in scores
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, s in enumerate(scores) if s == r.score]
        assert min(abs(k - target) for k in ranks) <= 0.01 * n, (r.model_version, r.risk_tier, r.q)
    assert sorted({r.q for r in out}) == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def _add_months(month: datetime, k: int) -> datetime:
    total = month.year * 12 + month.month - 1 + k
    return datetime(total // 12, total % 12 + 1, 1)


def test_forecasts_on_the_portfolio_follow_their_laws(spark, mid_dir):
    actual = ml.forecast_input(spark, mid_dir).collect()
    last = max(r.month for r in actual)
    rows = ml.demand_forecast(spark, mid_dir).collect()
    assert [r.month for r in rows] == [_add_months(last, k) for k in range(1, 7)]
    for r in rows:
        assert all(math.isfinite(v) for v in (r.forecast, r.lower_bound, r.upper_bound))
        assert r.lower_bound <= r.forecast <= r.upper_bound
    combined = ml.actuals_and_forecast(spark, mid_dir).collect()
    assert max(r.month for r in combined if r.type == "Actual") < min(r.month for r in combined if r.type == "Forecast")
    (summary,) = ml.forecast_summary(spark, mid_dir).collect()
    change = summary.forecast_avg / summary.recent_avg - 1
    assert summary.direction == ("increasing" if change > 0 else "decreasing" if change < 0 else "stable")
    metrics = {r.metric: r.value for r in ml.forecast_metrics(spark, mid_dir).collect()}
    assert set(metrics) == {"MAE", "MAPE", "MSE"} and all(v >= 0 for v in metrics.values())
    assert metrics["MSE"] >= metrics["MAE"] ** 2 - 1e-9
    segments = ml.segment_demand_forecast(spark, mid_dir).collect()
    per_product = defaultdict(list)
    for r in segments:
        per_product[r.loan_product].append(r.month)
        assert r.lower_bound <= r.forecast <= r.upper_bound
    assert per_product and all(len(months) == 6 for months in per_product.values())


def test_customer_risk_model_reports_metrics_in_range(spark, mid_dir):
    metrics = {r.metric: r.value for r in ml.customer_risk_model(spark, mid_dir).collect()}
    assert set(metrics) == {"accuracy", "weightedPrecision", "weightedRecall", "f1"}
    assert all(0.0 <= v <= 1.0 for v in metrics.values())
