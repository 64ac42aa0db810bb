"""Checks of the raw tables against their data dictionary, before a build."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.relational import exists_flag
from loanlens.sources.raw import RawLending

#: Lowest credit score of each risk tier; lower scores belong to the last one.
TIER_SCORES = [(750, "Low"), (650, "Medium"), (550, "High")]
LOWEST_TIER = "Very High"

#: Rules of each table. A row breaks a rule unless its condition is true, so a null breaks it.
RULES = {
    "raw_customers": ["repeated_id", "bad_abn"],
    "raw_loan_applications": ["repeated_id", "unknown_customer", "bad_status"],
    "raw_risk_assessments": ["unknown_application", "repeated_application", "wrong_tier"],
    "raw_transactions": ["repeated_id", "unknown_loan", "bad_status", "bad_amount"],
}


def _occurs_once(rows: DataFrame, key: str, flag: str) -> DataFrame:
    """Adds ``flag``: the key is on this row alone. Only keys on several rows take part in the join."""
    several = rows.groupBy(key).count().where("count > 1")
    marked = exists_flag(rows, several, key, key, flag)
    return marked.withColumn(flag, F.col(key).isNotNull() & (F.col(flag) == 0))


def _with_broken_rules(rows: DataFrame, holds: dict[str, Column | str]) -> DataFrame:
    """The rows that break a rule, with the names of all such rules in ``broken_rules``."""
    broken = [F.when(~F.coalesce(F.col(ok) if isinstance(ok, str) else ok, F.lit(False)), F.lit(rule)) for rule, ok in holds.items()]
    flags = [ok for ok in holds.values() if isinstance(ok, str)]
    return rows.withColumn("broken_rules", F.array_compact(F.array(*broken))).where(F.size("broken_rules") > 0).drop(*flags)


def failing_rows(raw: RawLending) -> dict[str, DataFrame]:
    """For each raw table its failing rows, each once, with the rules they break."""
    customers = _occurs_once(raw.customers, "customer_id", "__once")
    applications = _occurs_once(raw.applications, "application_id", "__once")
    applications = exists_flag(applications, raw.customers, "customer_id", "customer_id", "__known")
    assessments = _occurs_once(raw.assessments, "application_id", "__once")
    assessments = exists_flag(assessments, raw.applications, "application_id", "application_id", "__known")
    approved = raw.applications.where("status = 'Approved'")
    transactions = exists_flag(_occurs_once(raw.transactions, "transaction_id", "__once"), approved, "loan_id", "application_id", "__known")
    known = F.col("__known") == 1
    tier = F.lit(LOWEST_TIER)
    for score, name in reversed(TIER_SCORES):
        tier = F.when(F.col("credit_score") >= score, name).otherwise(tier)
    return {
        "raw_customers": _with_broken_rules(
            customers, {"repeated_id": "__once", "bad_abn": F.col("abn").rlike(r"\A[0-9]{11}\z")}
        ),
        "raw_loan_applications": _with_broken_rules(
            applications,
            {
                "repeated_id": "__once",
                "unknown_customer": known,
                "bad_status": F.col("status").isin("Approved", "Declined", "Pending", "Withdrawn"),
            },
        ).drop("__known"),
        "raw_risk_assessments": _with_broken_rules(
            assessments,
            {
                "unknown_application": known,
                "repeated_application": "__once",
                "wrong_tier": F.col("credit_score").isNull() | (F.col("risk_tier") == tier),
            },
        ).drop("__known"),
        "raw_transactions": _with_broken_rules(
            transactions,
            {
                "repeated_id": "__once",
                "unknown_loan": known,
                "bad_status": F.col("status").isin("Completed", "Failed", "Pending"),
                "bad_amount": F.col("amount") > 0,
            },
        ).drop("__known"),
    }


def failures_per_rule(quarantined: dict[str, DataFrame]) -> DataFrame:
    """How many rows break each rule, from the failing rows; 0 where none does."""
    spark = next(iter(quarantined.values())).sparkSession
    rules = spark.createDataFrame([(t, rule, 0) for t, names in RULES.items() for rule in names], "table_name string, rule string, n long")
    for table, rows in quarantined.items():
        broken = rows.select(F.lit(table).alias("table_name"), F.explode("broken_rules").alias("rule"))
        rules = rules.unionByName(broken.groupBy("table_name", "rule").agg(F.count("*").alias("n")))
    return rules.groupBy("table_name", "rule").agg(F.sum("n").alias("failed_rows"))
