"""Order-dependent operators and the classifier against brute force and planted signals."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from loanlens.operators.ordering import global_index, prefix_sum_before
from loanlens.plans import classify


def test_prefix_sum_matches_brute_force(spark):
    rng = random.Random(7)
    values = {round(rng.uniform(0, 1), 3): rng.randint(0, 9) for _ in range(400)}
    df = spark.createDataFrame(list(values.items()), "p double, w long")
    got = {r.p: r.before for r in prefix_sum_before(df, "p", "w", "before", ranges=16).collect()}
    for p in values:
        assert got[p] == sum(w for q, w in values.items() if q < p)


def test_global_index_is_gapless(spark):
    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000)
    idx = sorted((r["k"], r["index"]) for r in global_index(df, "k", ranges=8).collect())
    assert [i for _, i in idx] == list(range(1, 1001))


def _brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_binary_metrics_auc_is_exact(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), round(rng.random(), 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "y int, p double")
    (m,) = classify.binary_metrics(df, "y", "p").collect()
    assert m.auc == pytest.approx(_brute_auc(rows), abs=1e-12)
    tp = sum(1 for y, p in rows if y == 1 and p >= 0.5)
    assert m.tp == tp and m.tp + m.fp + m.tn + m.fn == len(rows)


def _planted(spark, n=1500):
    # Made-up loans for the test: late fees depend on the credit score.
    rng = random.Random(11)
    rows = []
    for i in range(n):
        score = rng.randint(480, 880)
        tier = "Low" if score >= 750 else "Medium" if score >= 650 else "High" if score >= 550 else "Very High"
        default = 1 if rng.random() < (880 - score) / 450 else 0
        rows.append((f"APP-{i:06d}", 50000.0 + rng.random() * 1e5, 36, 7.5, score, tier, "Term Loan", default))
    schema = (
        "application_id string, loan_amount double, loan_term_months int, interest_rate double, "
        "credit_score int, risk_tier string, loan_product string, is_default int"
    )
    return spark.createDataFrame(rows, schema)


def test_classifier_finds_planted_signal_and_round_trips(spark, tmp_path):
    train = _planted(spark)
    model = classify.train_default_model(train, classify.ClassifierSettings(num_trees=20, max_depth=4))
    metrics = {r.metric: r.value for r in classify.holdout_metrics(model, train).collect()}
    assert metrics["auc"] >= 0.7
    assert all(v is None or 0.0 <= v <= 1.0 for v in metrics.values())
    importance = dict(classify.feature_importance(model))
    assert set(importance) == set(classify.FEATURES)
    assert sum(importance.values()) == pytest.approx(1.0)
    assert max(importance, key=importance.get) in ("credit_score", "risk_tier")
    scored = classify.score(model, train)
    probs = scored.select("probability_0", "probability_1").collect()
    assert all(0.0 <= a <= 1.0 and a + b == pytest.approx(1.0) for a, b in probs)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    again = classify.score(PipelineModel.load(path), train).select("probability_1").collect()
    assert [r[0] for r in again] == [r.probability_1 for r in scored.select("probability_1").collect()]


def test_holdout_split_is_stable_and_by_application(spark):
    df = spark.range(0, 2000).select(F.format_string("APP-%06d", "id").alias("application_id"))
    first = {r.application_id for r in df.where(classify.in_holdout()).collect()}
    second = {r.application_id for r in df.where(classify.in_holdout()).collect()}
    assert first == second and 300 < len(first) < 500


def test_multiclass_metrics_match_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    rng = random.Random(5)
    rows = [(float(rng.randint(0, 2)), float(rng.randint(0, 2))) for _ in range(500)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    got = {r.metric: r.value for r in classify.multiclass_metrics(df, "label", "prediction").collect()}
    for name, value in got.items():
        expected = MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        assert value == pytest.approx(expected, abs=1e-12), name


def test_tuned_classifier_picks_from_the_grid(spark):
    train = _planted(spark, n=800)
    settings = classify.ClassifierSettings(tune=True, depth_grid=(2, 3), trees_grid=(5,))
    model = classify.train_default_model(train, settings)
    forest = model.stages[-1]
    assert forest.getOrDefault("maxDepth") in (2, 3) and forest.getNumTrees == 5
    metrics = {r.metric: r.value for r in classify.holdout_metrics(model, train).collect()}
    assert metrics["auc"] >= 0.7
