"""Loan default classifier and customer risk model (Spark MLlib).

"Default" means the loan incurred at least one late fee. The six features
are known when a loan is approved: amount, term, rate, credit score, risk
tier and product. Identifiers are never features; the application id only
decides the train/holdout split, by hash, so every run splits the same way
and all rows of one application land on the same side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.exprs import ratio_pct
from loanlens.session import ensure_checkpoint_dir
from loanlens.operators.ordering import prefix_sum_before
from loanlens.operators.relational import exists_flag, with_share_of_total

NUMERIC_FEATURES = ["loan_amount", "loan_term_months", "interest_rate", "credit_score"]
CATEGORICAL_FEATURES = ["risk_tier", "loan_product"]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABEL = "is_default"
HOLDOUT_PERCENT = 20
MIN_TRAINING_ROWS = 100
MIN_CLASS_ROWS = 10

# AUC quality labels: lower bounds, exclusive.
AUC_QUALITY = [(0.9, "Excellent"), (0.8, "Good"), (0.7, "Fair"), (0.5, "Weak")]
AUC_WORST = "No better than random"


def default_training_set(silver_apps: DataFrame, silver_txns: DataFrame) -> DataFrame:
    """Approved, scored and tiered application rows with their default label."""
    eligible = eligible_loans(silver_apps).select("application_id", *FEATURES)
    late = silver_txns.where(F.col("transaction_type") == "Late Fee")
    labelled = exists_flag(eligible, late, "application_id", "loan_id", LABEL)
    return labelled.select(
        "application_id",
        "loan_amount",
        "loan_term_months",
        "interest_rate",
        "credit_score",
        "risk_tier",
        "loan_product",
        F.col(LABEL).cast("int").alias(LABEL),
    )


def eligible_loans(silver_apps: DataFrame) -> DataFrame:
    """Approved application rows with a credit score and a risk tier."""
    return silver_apps.where(
        (F.col("status") == "Approved") & F.col("credit_score").isNotNull() & F.col("risk_tier").isNotNull()
    )


def class_balance(train: DataFrame) -> DataFrame:
    """Rows and percentage per class."""
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("count"))
    return with_share_of_total(counts, "count", "percentage").select(LABEL, "count", "percentage").orderBy(LABEL)


def training_checks(train: DataFrame) -> DataFrame:
    """Warns (never stops) when the data is small or a class is rare or missing."""
    per_class = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    stats = per_class.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(LABEL).alias("classes"),
        F.min("n").alias("__min"),
    )
    minority = F.when(F.col("classes") == 2, F.col("__min")).otherwise(F.lit(0)).cast("bigint")
    return stats.select(
        "total_rows",
        "classes",
        minority.alias("minority_count"),
        F.when(F.col("total_rows") >= MIN_TRAINING_ROWS, "PASS - sufficient data")
        .otherwise("WARNING - very small dataset")
        .alias("data_check"),
        F.when((F.col("classes") == 2) & (minority >= MIN_CLASS_ROWS), "PASS - both classes represented")
        .otherwise("WARNING - severe class imbalance")
        .alias("balance_check"),
    )


def in_holdout(key: str = "application_id", percent: int = HOLDOUT_PERCENT) -> Column:
    """Deterministic split: a hash of the key decides the side."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < percent


@dataclass(frozen=True)
class ClassifierSettings:
    """A random forest: every tree level of every tree is grown in one pass over the data."""

    num_trees: int = 60
    max_depth: int = 6
    seed: int = 42
    # With ``tune``, depth and tree count are chosen from these grids by AUC
    # on a validation split of the training rows.
    tune: bool = False
    depth_grid: tuple[int, ...] = (4, 6, 8)
    trees_grid: tuple[int, ...] = (30, 60)


def _with_class_weight(train: DataFrame) -> DataFrame:
    """Weights each row by n / (2 n_class) so both classes weigh the same in total."""
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("__n_class"))
    total = counts.agg(F.struct(F.sum("__n_class").alias("n"), F.count(F.lit(1)).alias("k"))).scalar()
    weights = counts.select(LABEL, (total["n"] / (total["k"] * F.col("__n_class"))).alias("weight"))
    # One row per class: a broadcast of at most two rows.
    return train.join(F.broadcast(weights), LABEL)


def bins_for(rows: DataFrame, categories: Sequence[str], least: int = 32) -> int:
    """Tree bins that hold every value of the widest category and one for unseen values."""
    widest = rows.agg(F.greatest(F.lit(0), *(F.count_distinct(c) for c in categories))).first()[0]
    return max(least, widest + 2)


def default_pipeline(settings: ClassifierSettings = ClassifierSettings(), bins: int = 64) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    imputed = [f"{c}_num" for c in NUMERIC_FEATURES]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep"),
            Imputer(inputCols=[f"__f_{c}" for c in NUMERIC_FEATURES], outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed + indexed, outputCol="features"),
            RandomForestClassifier(
                featuresCol="features",
                labelCol=LABEL,
                weightCol="weight",
                numTrees=settings.num_trees,
                maxDepth=settings.max_depth,
                seed=settings.seed,
                maxBins=bins,
            ),
        ]
    )


def prepare(df: DataFrame) -> DataFrame:
    """Adds the numeric features as doubles (``__f_<name>``), keeping the originals."""
    return df.withColumns({f"__f_{c}": F.col(c).cast("double") for c in NUMERIC_FEATURES})


def train_default_model(train_set: DataFrame, settings: ClassifierSettings = ClassifierSettings()) -> PipelineModel:
    """Fits the default model on the training side of the split."""
    return fit_default_model(train_set.where(~in_holdout()), settings)


def fit_default_model(train_set: DataFrame, settings: ClassifierSettings = ClassifierSettings()) -> PipelineModel:
    """Fits the default model on all given rows."""
    train = prepare(train_set)
    train = _with_class_weight(train.withColumn(LABEL, F.col(LABEL).cast("double")))
    # The indexer, the imputer and every boosting round read the training
    # rows again; keep them instead of re-deriving them from the raw feed.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(default_pipeline(settings, bins_for(train, CATEGORICAL_FEATURES)), train, settings)
    finally:
        train.unpersist()


def _fit(pipeline: Pipeline, train: DataFrame, settings: ClassifierSettings) -> PipelineModel:
    if not settings.tune:
        return pipeline.fit(train)
    forest = pipeline.getStages()[-1]
    grid = (
        ParamGridBuilder()
        .addGrid(forest.maxDepth, list(settings.depth_grid))
        .addGrid(forest.numTrees, list(settings.trees_grid))
        .build()
    )
    search = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(labelCol=LABEL, metricName="areaUnderROC"),
        trainRatio=0.8,
        seed=settings.seed,
        parallelism=2,
    )
    return search.fit(train).bestModel


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds probability_0, probability_1 and predicted_class ('1' when p1 >= 0.5)."""
    scored = model.transform(prepare(rows))
    probs = vector_to_array(F.col("probability"))
    return scored.withColumn("probability_0", probs[0]).withColumn("probability_1", probs[1]).withColumn(
        "predicted_class", F.when(F.col("probability_1") >= 0.5, "1").otherwise("0")
    )


def score_loans(model: PipelineModel, silver_apps: DataFrame) -> DataFrame:
    """Class and class probabilities for every eligible loan row (training rows included)."""
    scored = score(model, eligible_loans(silver_apps))
    return scored.select(
        "application_id",
        "loan_amount",
        "loan_product",
        "risk_tier",
        "credit_score",
        "predicted_class",
        "probability_0",
        "probability_1",
    )


def binary_metrics(scored: DataFrame, label: str, probability: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1, exact AUC and its label, in one row.

    AUC is the share of (positive, negative) pairs ordered correctly, ties
    counting one half, computed from per-score class counts and a prefix
    sum of negatives below each score; no pairs are formed. The two columns
    used are checkpointed first (an eager job), because several aggregates
    read them and scoring is the expensive part.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    scored = scored.select(label, probability).checkpoint(eager=True)
    y = F.col(label) == 1
    pred = F.col(probability) >= threshold
    counts = scored.agg(
        F.count_if(y & pred).alias("tp"),
        F.count_if(~y & pred).alias("fp"),
        F.count_if(~y & ~pred).alias("tn"),
        F.count_if(y & ~pred).alias("fn"),
    )
    per_score = scored.groupBy(F.col(probability).alias("__p")).agg(
        F.count_if(y).alias("__pos"), F.count_if(~y).alias("__neg")
    )
    below = prefix_sum_before(per_score, "__p", "__neg", "__neg_below")
    auc_parts = below.agg(
        F.struct(
            F.sum(F.col("__pos") * (F.col("__neg_below") + 0.5 * F.col("__neg"))).alias("wins"),
            F.sum("__pos").cast("double").alias("P"),
            F.sum("__neg").cast("double").alias("N"),
        )
    ).scalar()
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    auc = F.when((auc_parts["P"] > 0) & (auc_parts["N"] > 0), auc_parts["wins"] / (auc_parts["P"] * auc_parts["N"]))
    quality = F.when(auc > AUC_QUALITY[0][0], AUC_QUALITY[0][1])
    for bound, lab in AUC_QUALITY[1:]:
        quality = quality.when(auc > bound, lab)
    return counts.select(
        "tp",
        "fp",
        "tn",
        "fn",
        F.try_divide(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
        auc.cast("double").alias("auc"),
        F.when(auc.isNotNull(), quality.otherwise(AUC_WORST)).alias("auc_quality"),
    )


def holdout_metrics(model: PipelineModel, train_set: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 and AUC on the holdout side, as (metric, value) rows."""
    holdout = score(model, train_set.where(in_holdout())).select(LABEL, "probability_1")
    m = binary_metrics(holdout, LABEL, "probability_1")
    return m.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"))
                    for name in ("accuracy", "precision", "recall", "f1", "auc")
                ]
            )
        ).alias("__m")
    ).select("__m.metric", "__m.value")


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance) for the six features; a categorical feature is one entry."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    names = [c[: -len("_num")] if c.endswith("_num") else c[: -len("_idx")] for c in assembler.getInputCols()]
    weights = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(weights) or 1.0
    return [(n, float(w) / total) for n, w in zip(names, weights)]


def importance_frame(spark, pairs: list[tuple[str, float]]) -> DataFrame:
    """Importances as rows ranked 1..n by importance, ties by feature name."""
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    rows = [(name, value, rank) for rank, (name, value) in enumerate(ranked, start=1)]
    return spark.createDataFrame(rows, "feature string, importance double, importance_rank int")


def riskiest_predictions(pred: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` scored loans most likely to default, probability as a percentage."""
    top = pred.orderBy(F.col("probability_1").desc(), F.col("application_id").asc()).limit(k)
    return top.select(
        "application_id",
        "loan_product",
        "loan_amount",
        "risk_tier",
        "credit_score",
        "predicted_class",
        F.round(F.col("probability_1").cast("decimal(20,10)") * 100, 1).cast("decimal(4,1)").alias("default_probability_pct"),
    )


def prediction_summary(pred: DataFrame) -> DataFrame:
    """Loans scored, predicted defaults and their percentage."""
    stats = pred.agg(
        F.count(F.lit(1)).alias("total_loans"), F.count_if(F.col("predicted_class") == "1").alias("predicted_defaults")
    )
    return stats.withColumn("default_pct", ratio_pct("predicted_defaults", "total_loans"))


def flagged_by_product(pred: DataFrame) -> DataFrame:
    """Predicted defaults per product, most first."""
    return (
        pred.where(F.col("predicted_class") == "1")
        .groupBy("loan_product")
        .agg(F.count(F.lit(1)).alias("flagged"))
        .orderBy(F.col("flagged").desc(), F.col("loan_product").asc_nulls_last())
    )


def prediction_report(pred: DataFrame, silver_txns: DataFrame) -> DataFrame:
    """Loans scored, predicted and observed defaults, in total and per product."""
    late = silver_txns.where(F.col("transaction_type") == "Late Fee")
    judged = exists_flag(pred, late, "application_id", "loan_id", LABEL)
    predicted, observed = F.col("predicted_class") == "1", F.col(LABEL).cast("int") == 1
    counts = {
        "total_loans": F.count("*"),
        "predicted_defaults": F.count_if(predicted),
        "observed_defaults": F.count_if(observed),
        "correct_defaults": F.count_if(predicted & observed),
    }
    products = judged.groupBy("loan_product").agg(*(count.alias(name) for name, count in counts.items()))
    total = products.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts))
    both = total.select(F.lit("all").alias("segment"), F.lit(None).cast("string").alias("loan_product"), *counts).unionByName(
        products.select(F.lit("product").alias("segment"), "loan_product", *counts)
    )
    share = ratio_pct("predicted_defaults", "total_loans").alias("default_pct")
    return both.select("segment", "loan_product", "total_loans", "predicted_defaults", share, "observed_defaults", "correct_defaults")


def review_new_applications(model: PipelineModel, silver_apps: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pending application rows with their default probability, marked for manual review above ``threshold``.

    Both are null without a credit score or risk tier, which the model needs.
    """
    scored = score(model, silver_apps.where(F.col("status") == "Pending"))
    assessed = F.col("credit_score").isNotNull() & F.col("risk_tier").isNotNull()
    probability = F.when(assessed, F.col("probability_1"))
    return scored.select(
        "application_id",
        "customer_id",
        "application_date",
        "loan_product",
        "loan_amount",
        "risk_tier",
        "credit_score",
        probability.alias("default_probability"),
        (probability > threshold).alias("manual_review"),
    )


CUSTOMER_FEATURES_NUMERIC = ["annual_revenue", "employees", "years_in_business"]
CUSTOMER_FEATURES_CATEGORICAL = ["industry", "state", "revenue_band", "employee_band"]


def customer_risk_model(customers: DataFrame, seed: int = 42) -> tuple[PipelineModel, DataFrame]:
    """A random forest predicting a customer's risk category from its attributes.

    Only customers with loan history are used; health and late-payment
    columns define the category, so they are left out. Returns the model
    and holdout metrics as (metric, value) rows.
    """
    rows = customers.where(F.col("customer_risk_category") != "No Loan History").withColumns(
        {c: F.col(c).cast("double") for c in CUSTOMER_FEATURES_NUMERIC}
    )
    cat_idx = [f"{c}_idx" for c in CUSTOMER_FEATURES_CATEGORICAL]
    num = [f"{c}_num" for c in CUSTOMER_FEATURES_NUMERIC]
    bins = bins_for(rows, CUSTOMER_FEATURES_CATEGORICAL)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="customer_risk_category", outputCol="label", handleInvalid="keep"),
            StringIndexer(inputCols=CUSTOMER_FEATURES_CATEGORICAL, outputCols=cat_idx, handleInvalid="keep"),
            Imputer(inputCols=CUSTOMER_FEATURES_NUMERIC, outputCols=num, strategy="median"),
            VectorAssembler(inputCols=num + cat_idx, outputCol="features"),
            RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=50, maxDepth=6, seed=seed, maxBins=bins),
        ]
    )
    holdout = in_holdout("customer_id")
    model = pipeline.fit(rows.where(~holdout))
    predicted = model.transform(rows.where(holdout))
    return model, multiclass_metrics(predicted, "label", "prediction")


def multiclass_metrics(predicted: DataFrame, label: str, prediction: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 from one confusion-matrix aggregate."""
    cells = predicted.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))
    per_label = cells.groupBy(F.col(label).alias("c")).agg(
        F.sum("n").alias("actual"), F.sum(F.when(F.col(label) == F.col(prediction), F.col("n"))).alias("tp")
    )
    per_prediction = cells.groupBy(F.col(prediction).alias("c")).agg(F.sum("n").alias("predicted"))
    classes = per_label.join(per_prediction, "c", "left")
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("double")
    precision = F.coalesce(F.try_divide(tp, F.col("predicted").cast("double")), F.lit(0.0))
    recall = F.try_divide(tp, F.col("actual").cast("double"))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    total = F.sum("actual").cast("double")
    summary = classes.agg(
        (F.sum(tp) / total).alias("accuracy"),
        (F.sum(precision * F.col("actual")) / total).alias("weightedPrecision"),
        (F.sum(recall * F.col("actual")) / total).alias("weightedRecall"),
        (F.sum(f1 * F.col("actual")) / total).alias("f1"),
    )
    return summary.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                    for m in ("accuracy", "weightedPrecision", "weightedRecall", "f1")
                ]
            )
        ).alias("__m")
    ).select("__m.metric", "__m.value")
