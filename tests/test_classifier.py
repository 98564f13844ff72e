"""The classifier: optimum of the penalised likelihood, reports, and the split pipeline."""

from __future__ import annotations

import numpy as np

from pricewise import recipe
from pricewise.plans import classification as cp
from tests.conftest import duck


def _complete(tables):
    cols = ", ".join(recipe.MEASURES)
    cond = " AND ".join(f"{m} IS NOT NULL AND NOT isnan({m})" for m in recipe.MEASURES)
    return duck(tables).sql(f"SELECT {cols}, target FROM flower_measures WHERE {cond}").fetchnumpy()


def test_logistic_fit_is_the_penalised_optimum(spark, tables):
    coef = {(r["class"], r.term): r.coefficient for r in cp.logistic_fit_report(spark, tables).collect()}
    rows = _complete(tables)
    X = np.column_stack([rows[m] for m in recipe.MEASURES])
    y = rows["target"].astype(int)
    W = np.array([[coef[(k, m)] for m in recipe.MEASURES] for k in recipe.CLASSES])
    b = np.array([coef[(k, "(intercept)")] for k in recipe.CLASSES])
    z = X @ W.T + b
    p = np.exp(z - z.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    onehot = np.eye(3)[y]
    grad_w = (p - onehot).T @ X + W  # summed NLL gradient + penalty gradient (C = 1)
    grad_b = (p - onehot).sum(0)
    scale = len(y)
    assert np.abs(grad_w).max() / scale < 1e-5 and np.abs(grad_b).max() / scale < 1e-5
    assert np.allclose(W.sum(0), 0, atol=1e-9) and abs(b.sum()) < 1e-9


def test_reports_are_consistent(spark, tables):
    acc = cp.accuracy_report(spark, tables).first()
    rep = {r.label: r for r in cp.classification_report_report(spark, tables).collect()}
    assert set(rep) == {"0", "1", "2", "macro avg", "weighted avg"}
    assert rep["macro avg"].support == acc.n == sum(rep[c].support for c in "012")
    weighted_recall = sum(rep[c].recall * rep[c].support for c in "012") / acc.n
    assert abs(weighted_recall - acc.accuracy) < 1e-12
    assert abs(rep["weighted avg"].recall - acc.accuracy) < 1e-12


def test_split_pipeline(spark, tables):
    rep = {r.label: r for r in cp.train_evaluate_report(spark, tables).collect()}
    split = cp.split_report(spark, tables)
    n = split.count()
    assert split.where("split = 'test'").count() == int(np.ceil(0.2 * n))
    assert rep["accuracy"].support == rep["macro avg"].support
    if rep["accuracy"].support >= 50:
        assert rep["accuracy"].precision >= 0.9


def test_split_is_stable_and_complete(spark, tables):
    a = cp.split_report(spark, tables)
    b = cp.split_report(spark, tables)
    assert a.count() == spark.read.parquet(f"{tables}/flower_measures.parquet").count()
    assert a.subtract(b).count() == 0
