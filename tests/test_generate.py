"""Generated raw tables: exact shares, valid references, ranges, and the same rows at any number of tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.jobs import pipeline
from loanlens.plans import generate, validation
from loanlens.sources.raw import read_raw_lending

PERCENT = {("raw_loan_applications", "status"): "application_status", ("raw_transactions", "status"): "transaction_status"}


def test_generated_tables_are_valid_exact_and_repeatable(spark, tmp_path):
    n = 300
    tables = generate.generate_raw_tables(spark, str(tmp_path / "a"), n, seed=7)
    assert [df.count() for df in tables.values()] == [n, 4 * n, 4 * n, 30 * n]
    rows = {"raw_customers": n, "raw_loan_applications": 4 * n, "raw_transactions": 30 * n}
    report = generate.make_up(tables).collect()
    want = {
        (table, column, value): total * percent // 100
        for table, total in rows.items()
        for column in generate.REPORTED[table]
        for value, percent in generate.SHARES[PERCENT.get((table, column), column)].items()
    }
    assert {(r.table_name, r.column_name, r.value): r.rows for r in report} == want

    # The folder serves as a source, and no row breaks a rule of the data dictionary.
    raw = read_raw_lending(spark, str(tmp_path / "a"))
    assert all(r.failed_rows == 0 for r in validation.failures_per_rule(validation.failing_rows(raw)).collect())
    nulls = raw.applications.where("decision_date is null").select("status").distinct().collect()
    assert [r.status for r in nulls] == ["Pending"]
    for df in (raw.customers, raw.assessments, raw.transactions):
        assert df.where(" or ".join(f"{c} is null" for c in df.columns)).count() == 0
    owner = raw.transactions.join(raw.applications.select(F.col("application_id").alias("loan_id"), F.col("customer_id").alias("owner")), "loan_id")
    assert owner.where("owner = customer_id").count() == 30 * n
    per_loan = raw.transactions.groupBy("loan_id").count().agg(F.min("count"), F.max("count"), F.count("*")).first()
    assert tuple(per_loan) == (11, 12, 780)
    # Columns are drawn apart from each other: no state belongs to one industry.
    assert raw.customers.where("state = 'NSW'").select("industry").distinct().count() == 8

    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = generate.generate_raw_tables(spark, str(tmp_path / "b"), n, seed=7)
        assert all(tables[t].exceptAll(again[t]).count() == 0 for t in tables)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    with pytest.raises(ValueError):
        generate.generate_raw_tables(spark, str(tmp_path / "c"), 150, seed=7)


def test_default_size_follows_the_given_customers(spark, small_dir):
    report = pipeline.generate_raw_tables(spark, small_dir)
    given = read_raw_lending(spark, small_dir).customers.select("customer_id").distinct().count()
    made = report.where("table_name = 'raw_customers' and column_name = 'state'").agg(F.sum("rows")).first()[0]
    assert made % 100 == 0 and 0 <= made - given < 100
