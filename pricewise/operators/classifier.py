"""Multinomial logistic classifier and its evaluation.

The fit is MLlib's ``LogisticRegression`` (L-BFGS over a distributed gradient aggregate).
The objective is the summed negative log-likelihood plus ``0.5 * sum(w^2) / C`` with
unpenalised intercepts; MLlib minimises the mean loss plus ``regParam / 2 * sum(w^2)``, so
``regParam = 1 / (C * n)`` gives the same optimum.  Features are used unscaled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions.features import is_complete

FEATURES_VEC = "features"


def complete_rows(df: DataFrame, measures: Sequence[str], label: str) -> DataFrame:
    """Rows whose measures and label are all present (NaN counts as missing)."""
    return df.where(is_complete(list(measures)) & F.col(label).isNotNull())


def assemble(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(measures), outputCol=FEATURES_VEC).transform(df)


def fit_logistic(
    train: DataFrame,
    measures: Sequence[str],
    label: str,
    C: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-12,
) -> LogisticRegressionModel:
    """Fit the multinomial classifier on complete rows of ``train``."""
    rows = assemble(complete_rows(train, measures, label), measures).select(
        FEATURES_VEC, F.col(label).cast("double").alias("label")
    ).persist()
    try:
        n = rows.count()
        if n == 0:
            raise ValueError("no complete rows to train the classifier on")
        lr = LogisticRegression(
            family="multinomial",
            regParam=1.0 / (C * n),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=max_iter,
            tol=tol,
            labelCol="label",
            featuresCol=FEATURES_VEC,
        )
        return lr.fit(rows)
    finally:
        rows.unpersist()


def coefficient_rows(model: LogisticRegressionModel, measures: Sequence[str], intercept_term: str = "(intercept)") -> list[tuple[int, str, float]]:
    """(class, term, coefficient) rows; weights and intercepts centred to sum to 0 over classes."""
    w = model.coefficientMatrix.toArray()
    b = np.asarray(model.interceptVector.toArray())
    w = w - w.mean(axis=0, keepdims=True)
    b = b - b.mean()
    rows = []
    for k in range(w.shape[0]):
        rows.append((k, intercept_term, float(b[k])))
        rows += [(k, m, float(w[k, j])) for j, m in enumerate(measures)]
    return rows


def predict(model: LogisticRegressionModel, df: DataFrame, measures: Sequence[str], label: str) -> DataFrame:
    """Complete rows of ``df`` with the most probable class as ``prediction`` (integer)."""
    scored = model.transform(assemble(complete_rows(df, measures, label), measures))
    return scored.withColumn("prediction", F.col("prediction").cast("int")).drop(FEATURES_VEC, "rawPrediction", "probability")


def accuracy(pred: DataFrame, label: str) -> DataFrame:
    """n, n_correct and accuracy of predictions."""
    return pred.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count(F.when(F.col(label) == F.col("prediction"), 1)).cast("bigint").alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n").cast("double")))


def classification_report(pred: DataFrame, label: str, classes: Sequence[int]) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted averages.

    The confusion counts are one aggregate (classes x classes cells); an empty denominator
    gives 0.
    """
    spark = pred.sparkSession
    cells = {
        (r[label], r["prediction"]): r["n"]
        for r in pred.groupBy(label, "prediction").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    rows = []
    total = sum(cells.values())
    for c in classes:
        tp = cells.get((c, c), 0)
        predicted = sum(v for (t, p), v in cells.items() if p == c)
        support = sum(v for (t, p), v in cells.items() if t == c)
        precision = tp / predicted if predicted else 0.0
        recall = tp / support if support else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        rows.append((str(c), precision, recall, f1, support))
    k = len(rows)
    macro = tuple(sum(r[i] for r in rows) / k for i in (1, 2, 3))
    weighted = tuple((sum(r[i] * r[4] for r in rows) / total) if total else 0.0 for i in (1, 2, 3))
    rows.append(("macro avg", *macro, total))
    rows.append(("weighted avg", *weighted, total))
    return spark.createDataFrame(rows, "label string, precision double, recall double, f1 double, support bigint")
