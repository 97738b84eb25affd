"""The two logistic-regression heads: fitting, cross-validation, evaluation and scoring.

Both heads read one presence-vector column and are stored together with the
vocabulary as one MLlib ``PipelineModel`` (vectoriser, positive head, negative
head), so scoring chains the two heads over the same rows with no join, and
the term indices can never drift from the weights they belong to.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancegrid.constants import MAX_ITER, NUM_FOLDS, REG_GRID
from stancegrid.functions import columns as C

HEADS = (("pos", "pos_target"), ("neg", "neg_target"))


def logistic_regression(target: str, reg: float = 1.0, max_iter: int = MAX_ITER, features: str = "features") -> LogisticRegression:
    """Binary L2 logistic regression with standardised features and an intercept."""
    return LogisticRegression(
        featuresCol=features,
        labelCol=target,
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
    )


def train_classifier(df: DataFrame, target: str, reg: float = 1.0, max_iter: int = MAX_ITER) -> LogisticRegressionModel:
    return logistic_regression(target, reg, max_iter).fit(df)


def auc_evaluator(label: str, score: str = "rawPrediction") -> BinaryClassificationEvaluator:
    """Exact area under the ROC curve (no binning); ties count one half."""
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)


def evaluate_auc(df: DataFrame, score: str, label: str) -> float | None:
    """AUC of a score column against a 0/1 label column; None if a class is missing."""
    counts = df.agg(F.sum(F.col(label).cast("long")).alias("p"), F.count(F.lit(1)).alias("n")).first()
    if counts is None or not counts["n"] or not counts["p"] or counts["p"] == counts["n"]:
        return None
    value = auc_evaluator(label, score).evaluate(df)
    return None if value is None or math.isnan(value) else float(value)


def cross_validate(
    df: DataFrame,
    target: str,
    fold_col: str = "fold",
    grid=REG_GRID,
    folds: int = NUM_FOLDS,
    max_iter: int = MAX_ITER,
    parallelism: int = NUM_FOLDS,
) -> tuple[LogisticRegressionModel, list[tuple[float, float | None]]]:
    """K-fold search over ``regParam`` values on precomputed folds, then a refit on all rows.

    Returns the refitted best model and ``(reg_param, mean_auc)`` per grid
    point.  The grid is tried from the largest penalty down, so ties go to the
    larger penalty.  Up to ``parallelism`` fold fits are submitted at once;
    each fit is itself a distributed job, so this only fills idle executors.
    """
    lr = logistic_regression(target, max_iter=max_iter)
    ordered = sorted({float(g) for g in grid}, reverse=True)
    params = ParamGridBuilder().addGrid(lr.regParam, ordered).build()
    cv = CrossValidator(
        estimator=lr,
        estimatorParamMaps=params,
        evaluator=auc_evaluator(target),
        numFolds=folds,
        foldCol=fold_col,
        parallelism=parallelism,
    )
    fitted = cv.fit(df)
    metrics = [(reg, None if math.isnan(m) else float(m)) for reg, m in zip(ordered, fitted.avgMetrics)]
    return fitted.bestModel, metrics


def heads_pipeline(vectorizer, pos_model: LogisticRegressionModel, neg_model: LogisticRegressionModel) -> PipelineModel:
    """One stored model: vocabulary, then the positive and the negative head."""
    pos_model.setRawPredictionCol("pos_raw").setProbabilityCol("pos_probability").setPredictionCol("pos_prediction")
    neg_model.setRawPredictionCol("neg_raw").setProbabilityCol("neg_probability").setPredictionCol("neg_prediction")
    return PipelineModel(stages=[vectorizer, pos_model, neg_model])


def score(df: DataFrame, model: PipelineModel, as_float: bool = True) -> DataFrame:
    """Add ``pos_prob`` and ``neg_prob``: each head's probability of its class.

    They are 32-bit floats, as the thresholds expect; ``as_float=False`` keeps
    the full doubles (for evaluation).
    """
    # Catalyst may evaluate a filter on the outputs before the caller's NULL
    # filters, so a NULL bag is scored as an empty one instead of failing.
    out = model.transform(df.withColumn("grams", F.coalesce(F.col("grams"), F.array().cast("array<string>"))))
    if as_float:
        pos, neg = C.class_probability("pos_probability"), C.class_probability("neg_probability")
    else:
        pos = vector_to_array(F.col("pos_probability")).getItem(1)
        neg = vector_to_array(F.col("neg_probability")).getItem(1)
    out = out.withColumn("pos_prob", pos).withColumn("neg_prob", neg)
    return out.drop(
        "features", "pos_raw", "pos_probability", "pos_prediction", "neg_raw", "neg_probability", "neg_prediction"
    )


def head_models(model: PipelineModel) -> dict[str, LogisticRegressionModel]:
    return {"pos": model.stages[1], "neg": model.stages[2]}


def vocabulary_of(model: PipelineModel) -> list[str]:
    return list(model.stages[0].vocabulary)
