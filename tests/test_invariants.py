"""Invariants: partition-count independence, idempotent publishing, conserved exposure, exact rounding."""

from __future__ import annotations

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from loanlens.functions.exprs import mean_exact, ratio_pct
from loanlens.jobs import pipeline
from loanlens.plans.layers import build_layers
from loanlens.sources.raw import read_raw_lending
from loanlens.sources.store import store_for


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_gold_tables_do_not_depend_on_partition_counts(spark, small_dir):
    layers = build_layers(read_raw_lending(spark, small_dir))
    baseline = {n: _rows(layers.table(n)) for n in ("gold_loan_performance", "gold_customer_360", "gold_portfolio_summary")}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            again = build_layers(read_raw_lending(spark, small_dir))
            for name, rows in baseline.items():
                assert _rows(again.table(name)) == rows, (parts, name)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_second_publish_changes_nothing(spark, small_dir):
    first = {(r.layer, r.table_name): r.rows for r in pipeline.publish_lending_layers(spark, small_dir).collect()}
    store = store_for(spark, small_dir)
    snapshot = {(layer, name): _rows(store.read(spark, layer, name)) for layer, name in first}
    second = {(r.layer, r.table_name): r.rows for r in pipeline.publish_lending_layers(spark, small_dir).collect()}
    assert first == second
    for (layer, name), rows in snapshot.items():
        assert _rows(store.read(spark, layer, name)) == rows


def test_customer_exposure_equals_exposure_of_their_loans(spark, small_dir):
    layers = build_layers(read_raw_lending(spark, small_dir))
    loans = layers.gold_loan_performance
    known = loans.join(layers.silver_customers.select("customer_id"), "customer_id", "left_semi")
    from_loans = known.agg(F.coalesce(F.sum("loan_amount"), F.lit(0))).first()[0]
    from_customers = layers.gold_customer_360.agg(F.sum("total_exposure")).first()[0]
    assert from_loans == from_customers
    loans_per_customer = layers.gold_customer_360.agg(F.sum("total_loans")).first()[0]
    assert loans_per_customer == known.count()


def _half_up(value: Fraction, places: int) -> Decimal:
    q = Decimal(value.numerator) / Decimal(value.denominator)
    return q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_percentages_and_means_round_half_up_exactly(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(400):
        den = rng.choice([rng.randint(1, 50), rng.randint(1, 10**7)])
        rows.append((rng.randint(0, den), den))
    rows += [(23, 80), (1, 8), (3, 8), (5, 8), (7, 8), (1, 3), (2, 3)]
    df = spark.createDataFrame(rows, "num long, den long")
    got = df.select("num", "den", ratio_pct("num", "den", 1, 6).alias("pct")).collect()
    for r in got:
        assert r.pct == _half_up(Fraction(r.num * 100, r.den), 1), (r.num, r.den)
    amounts = [Decimal(rng.randint(1, 10**9)) / 100 for _ in range(999)]
    money = spark.createDataFrame([(a,) for a in amounts], "amount decimal(15,2)")
    (mean,) = money.agg(mean_exact("amount", 2, 17, "decimal(25,2)").alias("m")).first()
    assert mean == _half_up(Fraction(sum(amounts)) / len(amounts), 2)


def test_published_build_is_reused_only_while_raw_files_are_unchanged(spark, small_dir, tmp_path):
    import shutil

    from loanlens.plans import layers as layer_plans
    from loanlens.sources.schemas import RAW_LENDING_TABLES

    source = tmp_path / "source"
    source.mkdir()
    for table in RAW_LENDING_TABLES:
        shutil.copyfile(f"{small_dir}/{table}.parquet", source / f"{table}.parquet")
    pipeline.publish_lending_layers(spark, str(source)).collect()
    store = store_for(spark, str(source))
    reused = layer_plans.published_if_current(spark, str(source), store)
    assert reused is not None
    rebuilt = build_layers(read_raw_lending(spark, str(source)))
    for name in ("silver_transactions", "gold_customer_360"):
        shape = [(f.name, f.dataType) for f in reused.table(name).schema.fields]
        assert shape == [(f.name, f.dataType) for f in rebuilt.table(name).schema.fields]
        assert _rows(reused.table(name)) == _rows(rebuilt.table(name))
    # A changed raw file (new content, new size and time) makes the build stale.
    rewritten = tmp_path / "rewritten"
    spark.read.parquet(f"{small_dir}/raw_customers.parquet").limit(5).coalesce(1).write.parquet(str(rewritten))
    (part,) = [p for p in rewritten.iterdir() if p.name.endswith(".parquet")]
    shutil.copyfile(part, source / "raw_customers.parquet")
    assert layer_plans.published_if_current(spark, str(source), store) is None
    # Rewriting one table on its own also stops the published build from counting as current.
    pipeline.publish_lending_layers(spark, str(source)).collect()
    assert layer_plans.published_if_current(spark, str(source), store) is not None
    pipeline.gold_customer_360(spark, str(source)).collect()
    assert layer_plans.published_if_current(spark, str(source), store) is None
