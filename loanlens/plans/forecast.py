"""Monthly demand forecasting with one model per series key.

The model is a regression on time alone: a linear trend shared by all
months plus a level for each calendar month (month-of-year seasonality),
fitted by closed-form least squares from grouped sums (``regr_sxx``,
``regr_sxy``, means). A series with fewer than 24 points fits the trend
only. With month index t and calendar month m:

* slope ``b = Σ Sxy_m / Σ Sxx_m`` and fit ``ŷ = ȳ_m + b (t − t̄_m)``;
* residual variance ``s² = SSE / (n − 13)`` (``n − 2`` for trend only);
* 95% interval ``ŷ ± 1.96 s sqrt(1 + 1/n_m + (t − t̄_m)² / Σ Sxx_m)``.

Any number of series (keys) are fitted in one Spark job: every step is a
grouped aggregate or a join on the key, so keys never meet in one task
unless they share a key value. Months absent from a series take no part in it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Z_95 = 1.96
MIN_SEASONAL_POINTS = 24
MIN_POINTS = 12
DEFAULT_PERIODS = 6
BACKTEST_CUTOFFS = 6

# Forecast quality from MAPE (percent): upper bounds, exclusive.
MAPE_QUALITY = [(10, "Excellent"), (25, "Good"), (50, "Fair")]
MAPE_WORST = "Weak"


# Key of the single series when a forecast is not split by any column.
SERIES_KEY = "__series"


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    return left.join(right, list(keys), how)


def _keyed(series: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Gives an unsplit series a key of its own, so every step joins on a key."""
    if keys:
        return series, list(keys)
    return series.withColumn(SERIES_KEY, F.lit("all")), [SERIES_KEY]


def month_index(ts: Column) -> Column:
    """Consecutive month number: 12 x year + month − 1."""
    return F.year(ts) * 12 + F.month(ts) - 1


def forecast_input(summary: DataFrame) -> DataFrame:
    """Applications per non-null month as (month timestamp, total_applications double)."""
    return (
        summary.where(F.col("application_month").isNotNull())
        .groupBy("application_month")
        .agg(F.sum("total_applications").cast("double").alias("total_applications"))
        .select(F.col("application_month").cast("timestamp_ntz").alias("month"), "total_applications")
    )


def segment_series(summary: DataFrame, key: str) -> DataFrame:
    """Applications per (key, month) for non-null keys and months."""
    return (
        summary.where(F.col("application_month").isNotNull() & F.col(key).isNotNull())
        .groupBy(key, "application_month")
        .agg(F.sum("total_applications").cast("double").alias("y"))
        .select(key, F.col("application_month").cast("timestamp_ntz").alias("month"), "y")
    )


def series_checks(series: DataFrame) -> DataFrame:
    """Months present, span, and whether the series is long enough and gap-free."""
    t = month_index(F.col("month"))
    stats = series.agg(
        F.count(F.lit(1)).alias("total_months"),
        F.min("month").alias("earliest_month"),
        F.max("month").alias("latest_month"),
        (F.max(t) - F.min(t) + 1).alias("__span"),
    )
    missing = (F.col("__span") - F.col("total_months")).cast("bigint")
    return stats.select(
        "total_months",
        "earliest_month",
        "latest_month",
        F.when(F.col("total_months") >= MIN_POINTS, "PASS - enough data")
        .otherwise("WARNING - need at least 12 months")
        .alias("data_check"),
        missing.alias("missing_months"),
        F.when(missing == 0, "PASS - no gaps")
        .otherwise(F.concat(F.lit("WARNING - "), missing.cast("string"), F.lit(" month(s) missing")))
        .alias("gap_check"),
    )


def fit(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and calendar month: the fitted line and the terms of its interval.

    ``series`` has ``keys``, ``month`` and ``y``; absent months take no part in the fit.
    Returns one row per (keys, m) for m = 1..12 with ``center_t``,
    ``center_y``, ``slope``, ``inv_n``, ``sxx``, ``dof``, ``last_t`` and
    ``last_month``; ``sigma`` is added by ``with_sigma``.
    """
    s = series.select(*keys, "month", "y", month_index(F.col("month")).cast("double").alias("t"), F.month("month").alias("m"))
    overall = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("t").alias("tbar"),
        F.avg("y").alias("ybar"),
        F.regr_sxx("y", "t").alias("sxx"),
        F.regr_sxy("y", "t").alias("sxy"),
        F.max("t").alias("last_t"),
        F.max("month").alias("last_month"),
    )
    by_month = s.groupBy(*keys, "m").agg(
        F.count(F.lit(1)).alias("n_m"),
        F.avg("t").alias("tbar_m"),
        F.avg("y").alias("ybar_m"),
        F.regr_sxx("y", "t").alias("sxx_m"),
        F.regr_sxy("y", "t").alias("sxy_m"),
    )
    pooled = by_month.groupBy(*keys).agg(F.sum("sxx_m").alias("psxx"), F.sum("sxy_m").alias("psxy"))
    model = _join(overall, pooled, keys)
    seasonal = F.col("n") >= MIN_SEASONAL_POINTS
    model = model.select(
        *keys,
        "n",
        "tbar",
        "ybar",
        "last_t",
        "last_month",
        seasonal.alias("seasonal"),
        F.when(seasonal, F.col("psxx")).otherwise(F.col("sxx")).alias("sxx"),
        F.coalesce(
            F.when(seasonal, F.try_divide(F.col("psxy"), F.col("psxx"))).otherwise(F.try_divide(F.col("sxy"), F.col("sxx"))),
            F.lit(0.0),
        ).alias("slope"),
        F.when(seasonal, F.col("n") - 13).otherwise(F.col("n") - 2).alias("dof"),
    )
    months = model.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
    per_month = _join(months, model, keys).join(by_month, [*keys, "m"], "left")
    use_month = F.col("seasonal") & F.col("n_m").isNotNull()
    return per_month.select(
        *keys,
        "m",
        F.when(use_month, F.col("tbar_m")).otherwise(F.col("tbar")).alias("center_t"),
        F.when(use_month, F.col("ybar_m")).otherwise(F.col("ybar")).alias("center_y"),
        F.when(use_month, 1.0 / F.col("n_m")).otherwise(1.0 / F.col("n")).alias("inv_n"),
        "slope",
        "sxx",
        "dof",
        "last_t",
        "last_month",
    )


def _predict(t: Column) -> Column:
    return F.col("center_y") + F.col("slope") * (t - F.col("center_t"))


def with_sigma(model: DataFrame, series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds the residual standard error per key, from the residuals of the fit."""
    s = series.select(*keys, "y", month_index(F.col("month")).cast("double").alias("t"), F.month("month").alias("m"))
    resid = s.join(model, [*keys, "m"]).groupBy(*keys).agg(
        F.sum(F.pow(F.col("y") - _predict(F.col("t")), 2)).alias("__sse")
    )
    sigma = F.when(F.col("dof") > 0, F.sqrt(F.col("__sse") / F.col("dof"))).otherwise(F.lit(0.0))
    return _join(model, resid, keys, "left").withColumn("sigma", F.coalesce(sigma, F.lit(0.0))).drop("__sse")


def forecast(model: DataFrame, keys: Sequence[str], periods: int = DEFAULT_PERIODS) -> DataFrame:
    """``periods`` months after each key's last month, with a 95% prediction interval."""
    ahead = (
        model.select(*keys, "last_t", "last_month")
        .distinct()
        .select(*keys, "last_t", "last_month", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("__h"))
        .select(
            *keys,
            (F.col("last_t") + F.col("__h")).alias("t"),
            F.add_months(F.col("last_month").cast("date"), F.col("__h")).cast("timestamp_ntz").alias("month"),
        )
        .withColumn("m", F.month("month"))
    )
    joined = ahead.join(model, [*keys, "m"])
    yhat = _predict(F.col("t"))
    se = F.col("sigma") * F.sqrt(1.0 + F.col("inv_n") + F.pow(F.col("t") - F.col("center_t"), 2) / F.col("sxx"))
    se = F.coalesce(F.when(F.col("sxx") > 0, se), F.col("sigma") * F.sqrt(1.0 + F.col("inv_n")))
    return joined.select(
        *keys,
        "month",
        yhat.alias("forecast"),
        (yhat - Z_95 * se).alias("lower_bound"),
        (yhat + Z_95 * se).alias("upper_bound"),
    )


def fit_and_forecast(series: DataFrame, keys: Sequence[str], periods: int = DEFAULT_PERIODS) -> DataFrame:
    """Fits every key and forecasts ``periods`` months ahead."""
    keyed, ks = _keyed(series, keys)
    model = with_sigma(fit(keyed, ks), keyed, ks)
    out = forecast(model, ks, periods)
    return out if keys else out.drop(SERIES_KEY)


def demand_forecast(input_series: DataFrame, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """Six-month forecast of total monthly applications."""
    series = input_series.select("month", F.col("total_applications").alias("y"))
    return fit_and_forecast(series, [], periods).orderBy("month")


def segment_demand_forecast(
    series: DataFrame, key: str, periods: int = DEFAULT_PERIODS, min_points: int = MIN_POINTS
) -> DataFrame:
    """One forecast per key value with at least ``min_points`` months, all in one job."""
    counts = series.groupBy(key).agg(F.count(F.lit(1)).alias("__months"))
    eligible = series.join(counts.where(F.col("__months") >= min_points).select(key), key)
    return fit_and_forecast(eligible, [key], periods).orderBy(key, "month")


def actuals_and_forecast(input_series: DataFrame, forecast_rows: DataFrame) -> DataFrame:
    """Actual months and forecast months as one tagged series."""
    actual = input_series.select("month", F.col("total_applications").alias("value"), F.lit("Actual").alias("type"))
    predicted = forecast_rows.select("month", F.col("forecast").alias("value"), F.lit("Forecast").alias("type"))
    return actual.unionByName(predicted).orderBy("month", "type")


def backtest_errors(series: DataFrame, keys: Sequence[str], cutoffs: int = BACKTEST_CUTOFFS, min_train: int = MIN_POINTS) -> DataFrame:
    """Rolling-origin errors: each of the last ``cutoffs`` months is forecast from the months before it.

    Only months of the series count. An absent month is neither tested nor
    taken for a zero, and a month is tested when at least ``min_train`` others
    come before it. Cutoffs become an extra key, so every refit runs in the same job.
    """
    unsplit = not keys
    series, keys = _keyed(series, keys)
    fkeys = [*keys, "__cut"]
    # A key has one row for each month.
    order = Window.partitionBy(*keys)
    ranked = series.select(
        *fkeys[:-1],
        "month",
        "y",
        F.row_number().over(order.orderBy("month")).alias("__place"),
        F.row_number().over(order.orderBy(F.desc("month"))).alias("__from_end"),
    )
    tested = ranked.where((F.col("__from_end") <= cutoffs) & (F.col("__place") > min_train))
    tested = tested.select(*keys, month_index(F.col("month")).alias("__cut"), "month", "y")
    train = _join(series, tested.select(*fkeys), keys).where(month_index(F.col("month")) < F.col("__cut"))
    errors = tested.withColumn("m", F.month("month")).join(fit(train, fkeys), [*fkeys, "m"])
    errors = errors.withColumn("forecast", _predict(F.col("__cut"))).select(
        *keys, "month", "y", "forecast", (F.col("y") - F.col("forecast")).alias("error")
    )
    return errors.drop(SERIES_KEY) if unsplit else errors


def _error_figures() -> list[Column]:
    """Aggregates over ``backtest_errors``: mean absolute, relative and squared error."""
    return [
        F.avg(F.abs("error")).alias("mae"),
        F.avg(F.when(F.col("y") != 0, F.abs(F.col("error")) / F.abs(F.col("y")))).alias("mape"),
        F.avg(F.pow("error", 2)).alias("mse"),
    ]


def _quality() -> Column:
    """The label of ``mape``."""
    label = F.lit(MAPE_WORST)
    for bound, name in reversed(MAPE_QUALITY):
        label = F.when(F.col("mape") * 100 < bound, name).otherwise(label)
    return label


def forecast_metrics(input_series: DataFrame) -> DataFrame:
    """Cross-validated MAE, MAPE (a fraction) and MSE, each row labelled by MAPE quality."""
    series = input_series.select("month", F.col("total_applications").alias("y"))
    stats = backtest_errors(series, []).agg(*_error_figures())
    rows = F.array(*(F.struct(F.lit(name.upper()).alias("metric"), F.col(name).alias("value")) for name in ("mae", "mape", "mse")))
    return stats.select(F.explode(rows).alias("__r"), _quality().alias("quality")).select("__r.metric", "__r.value", "quality")


def segment_forecast_quality(series: DataFrame, key: str) -> DataFrame:
    """For every series its length and gaps, and how well its last months are forecast from those before.

    ``series`` has ``key``, ``month`` and ``y``. Errors are null where the series is too short to test any month.
    """
    t = month_index(F.col("month"))
    spans = series.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_months"),
        F.min("month").alias("earliest_month"),
        F.max("month").alias("latest_month"),
        (F.max(t) - F.min(t) + 1 - F.count(F.lit(1))).cast("bigint").alias("missing_months"),
    )
    errors = backtest_errors(series, [key]).groupBy(key).agg(F.count(F.lit(1)).alias("tested_months"), *_error_figures())
    return spans.join(errors, key, "left").select(
        *spans.columns,
        F.coalesce("tested_months", F.lit(0)).alias("tested_months"),
        "mae",
        "mape",
        "mse",
        F.when(F.col("tested_months") > 0, _quality()).alias("quality"),
    )


def forecast_summary(input_series: DataFrame, forecast_rows: DataFrame, recent_months: int = 3) -> DataFrame:
    """Mean of the last three actual months against the forecast mean."""
    recent = input_series.orderBy(F.col("month").desc()).limit(recent_months).agg(
        F.avg("total_applications").alias("recent_avg")
    )
    row = recent.withColumn("forecast_avg", forecast_rows.agg(F.avg("forecast")).scalar())
    r, f = F.col("recent_avg"), F.col("forecast_avg")
    change = F.when(r != 0, F.round((f / r - 1.0) * 100.0, 1))
    direction = F.when(f > r, "increasing").when(f < r, "decreasing").otherwise("stable")
    return row.select("recent_avg", "forecast_avg", change.alias("change_pct"), direction.alias("direction"))
