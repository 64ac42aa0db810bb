"""How the default model would have done in the past: retrained every month on what was known then."""

from __future__ import annotations

from calendar import monthrange
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.plans.classify import FEATURES, LABEL, ClassifierSettings, binary_metrics, eligible_loans, fit_default_model, score

OUTCOME_MONTHS = 12
FITS_AT_ONCE = 3
BACKTEST_SCHEMA = """month date, training_loans bigint, training_defaults bigint, scored_loans bigint,
                     observed_defaults bigint, mean_probability double, auc double"""


def known_outcomes(silver_apps: DataFrame, silver_txns: DataFrame) -> DataFrame:
    """Loan rows with their features, whether a late fee fell within a year, and from when on that is known.

    A late fee after the year doesn't count, whenever the table is read. So a
    row has the same outcome in every later backtest.
    """
    late = silver_txns.where("transaction_type = 'Late Fee' and loan_id is not null")
    first = late.groupBy("loan_id").agg(F.min("transaction_date").alias("__first"))
    rows = eligible_loans(silver_apps).select("application_id", "application_date", *FEATURES)
    known = F.add_months("application_date", OUTCOME_MONTHS)
    joined = rows.join(first, rows["application_id"] == first["loan_id"], "left").withColumn("known_on", known)
    return joined.withColumn(LABEL, F.coalesce(F.col("__first") < known, F.lit(False)).cast("int")).drop("__first", "loan_id")


def months_to_test(as_of: date, n: int) -> list[date]:
    """First days of the ``n`` latest months whose last day plus a year is not after ``as_of``, oldest first."""
    months, year, month = [], as_of.year, as_of.month
    while len(months) < n:
        later = year + OUTCOME_MONTHS // 12
        day = min(monthrange(year, month)[1], monthrange(later, month)[1])
        if date(later, month, day) <= as_of:
            months.append(date(year, month, 1))
        year, month = (year, month - 1) if month > 1 else (year - 1, 12)
    return months[::-1]


def backtest_default_model(
    outcomes: DataFrame, as_of: date = date(2024, 6, 30), n: int = 6, settings: ClassifierSettings = ClassifierSettings()
) -> DataFrame:
    """One row for each of the ``n`` latest months whose outcomes are known: a new model's view of its loans.

    ``outcomes`` comes from ``known_outcomes``. The model of a month is fitted
    to the loans whose outcome was known before the month began. Its figures
    are null where there was nothing to learn from or to score; ``auc`` also
    needs both outcomes among the scored loans.
    """

    def test(month: date) -> tuple:
        train = outcomes.where(F.col("known_on") < F.lit(month))
        rows = outcomes.where(F.trunc("application_date", "month") == F.lit(month))
        count = [F.count("*"), F.coalesce(F.sum(LABEL), F.lit(0))]
        (loans, defaults), (scored, observed) = train.agg(*count).first(), rows.agg(*count).first()
        if not scored or defaults in (0, loans):
            return month, loans, defaults, scored, observed, None, None
        found = score(fit_default_model(train, settings), rows).select(LABEL, "probability_1")
        mean = found.agg(F.avg("probability_1")).first()[0]
        return month, loans, defaults, scored, observed, mean, binary_metrics(found, LABEL, "probability_1").first().auc

    # The driver holds one row for each month; the fits are Spark jobs that run side by side.
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        months = list(pool.map(test, months_to_test(as_of, n)))
    return outcomes.sparkSession.createDataFrame(months, BACKTEST_SCHEMA)
