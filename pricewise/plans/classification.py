"""The labelled-measurement classifier: split, persist as CSV, train, store, reload, evaluate."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import recipe
from pricewise.operators import classifier as clf
from pricewise.operators.sampling import stratified_split
from pricewise.session import fresh_workspace
from pricewise.sources.csv import read_labelled_csv, write_labelled_csv
from pricewise.sources.tables import read_source

TABLE = "flower_measures"


def split_report(spark: SparkSession, tables: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded stratified 80/20 split of every labelled row."""
    rows = read_source(spark, tables, TABLE)
    return stratified_split(rows, recipe.CLASS_LABEL, "sample_id", test_share, seed).select("sample_id", recipe.CLASS_LABEL, "split")


def _fit_and_store(spark: SparkSession, rows: DataFrame, label: str) -> tuple[LogisticRegressionModel, str]:
    model = clf.fit_logistic(rows, recipe.MEASURES, recipe.CLASS_LABEL)
    path = f"{fresh_workspace(spark, label)}/model"
    model.write().overwrite().save(path)
    return LogisticRegressionModel.load(path), path


def logistic_fit_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the classifier on all complete rows, store and reload it, report its coefficients."""
    model, _ = _fit_and_store(spark, read_source(spark, tables, TABLE), "classifier")
    return spark.createDataFrame(clf.coefficient_rows(model, recipe.MEASURES), "class int, term string, coefficient double")


def accuracy_report(spark: SparkSession, tables: str) -> DataFrame:
    """Share of complete labelled rows the classifier (fitted on them) predicts correctly."""
    rows = read_source(spark, tables, TABLE)
    model = clf.fit_logistic(rows, recipe.MEASURES, recipe.CLASS_LABEL)
    return clf.accuracy(clf.predict(model, rows, recipe.MEASURES, recipe.CLASS_LABEL), recipe.CLASS_LABEL)


def classification_report_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per-class precision, recall and F1 of the classifier on the complete rows."""
    rows = read_source(spark, tables, TABLE)
    model = clf.fit_logistic(rows, recipe.MEASURES, recipe.CLASS_LABEL)
    pred = clf.predict(model, rows, recipe.MEASURES, recipe.CLASS_LABEL)
    return clf.classification_report(pred, recipe.CLASS_LABEL, recipe.CLASSES)


def train_evaluate(spark: SparkSession, rows: DataFrame, workspace: str, test_share: float = 0.2, seed: int = 42) -> dict:
    """Split, save both parts as CSV, train on the training CSV, store, reload and evaluate
    on the test CSV.  Returns the test report, train and test accuracy and the paths."""
    split = stratified_split(rows, recipe.CLASS_LABEL, "sample_id", test_share, seed)
    columns = ["sample_id", *recipe.MEASURES, recipe.CLASS_LABEL]
    paths = {}
    for part in ("train", "test"):
        paths[part] = f"{workspace}/{part}.csv"
        write_labelled_csv(split.where(F.col("split") == part).select(*columns), paths[part])
    train = read_labelled_csv(spark, paths["train"], recipe.MEASURES, recipe.CLASS_LABEL)
    test = read_labelled_csv(spark, paths["test"], recipe.MEASURES, recipe.CLASS_LABEL)
    model = clf.fit_logistic(train, recipe.MEASURES, recipe.CLASS_LABEL)
    model_path = f"{workspace}/model"
    model.write().overwrite().save(model_path)
    reloaded = LogisticRegressionModel.load(model_path)
    test_pred = clf.predict(reloaded, test, recipe.MEASURES, recipe.CLASS_LABEL).persist()
    train_acc = clf.accuracy(clf.predict(reloaded, train, recipe.MEASURES, recipe.CLASS_LABEL), recipe.CLASS_LABEL).first()
    test_acc = clf.accuracy(test_pred, recipe.CLASS_LABEL).first()
    report = clf.classification_report(test_pred, recipe.CLASS_LABEL, recipe.CLASSES)
    acc_row = spark.createDataFrame(
        [("accuracy", test_acc["accuracy"], test_acc["accuracy"], test_acc["accuracy"], test_acc["n"])],
        report.schema,
    )
    return {
        "report": report.unionByName(acc_row),
        "train_accuracy": train_acc["accuracy"],
        "test_accuracy": test_acc["accuracy"],
        "paths": paths,
        "model_path": model_path,
    }


def train_evaluate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Test-part classification report of the split / CSV / train / reload pipeline."""
    result = train_evaluate(spark, read_source(spark, tables, TABLE), fresh_workspace(spark, "classifier-pipeline"))
    return result["report"]
