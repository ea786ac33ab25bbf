"""Model jobs: fitting the pooled direction models on each series' training
window, scoring, saving and evaluating them.

Training rows are checkpointed into the session's checkpoint folder before
fitting: fitting scans them many times, and a reliable copy cuts the lineage
back through the feature plan, so a lost executor costs a re-read, not a
recomputation of all features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.models import pipeline as mp
from tickwise.operators import metrics as m
from tickwise.operators.features import FEATURE_COLUMNS
from tickwise.operators.series import latest_rows
from tickwise.operators import splits
from tickwise.operators.splits import Split
from tickwise.plans.training import stored_features
from tickwise.session import checkpointed, scratch_dir, write_reports


def stored_split(features: DataFrame) -> Split:
    """The chronological split of every series' training window, written to
    the checkpoint folder. ``features`` should be materialised: the window
    cut-off, the split sizes and the row positions each read them."""
    split = splits.training_rows(features)
    return Split(rows=checkpointed(split.rows, "training-rows"), rejected=split.rejected)


def prepared_split(spark: SparkSession, data_dir: str) -> Split:
    """The split of the stored bars, over a feature table that is written first:
    reading a copy is cheaper than recomputing its windows for each reader."""
    return stored_split(stored_features(spark, data_dir))


def _train(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "train")


def _test(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "test")


@dataclass
class TrainResult:
    """A fitted pooled model and its per-series evaluation: split sizes and
    class-1 F1 (``metrics``), the scored test rows, the per-class report, and
    where the model was saved (if it was)."""

    fitted: mp.FittedModel
    metrics: DataFrame
    scored: DataFrame
    report: DataFrame
    model_path: str | None


def train_evaluate(rows: DataFrame, algorithm: str, model_path: str | None = None) -> TrainResult:
    """Fit ``algorithm`` on the 'train' rows of all series, score the 'test'
    rows and evaluate per series. Every row is scored once: the scores are written
    to the checkpoint folder, where metrics and reports read them."""
    fitted = mp.fit(_train(rows), algorithm)
    scored = checkpointed(mp.score(fitted.model, _test(rows)), "scored-rows")
    sizes = rows.groupBy("series_id").agg(
        F.count_if(F.col("split") == "train").cast("long").alias("train_size"),
        F.count_if(F.col("split") == "test").cast("long").alias("test_size"),
    )
    f1 = m.f1_scores(scored, ["series_id"]).select("series_id", "f1_score")
    metrics = sizes.join(f1, "series_id", "inner")
    report = m.classification_report(scored, ["series_id"])
    if model_path is not None:
        mp.save(fitted, model_path)
    return TrainResult(fitted=fitted, metrics=metrics, scored=scored, report=report, model_path=model_path)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the ten inputs, fitted on the pooled training
    rows, for training and test rows alike."""
    rows = prepared_split(spark, data_dir).rows
    fitted = mp.fit_scaler(_train(rows))
    return mp.standardized(fitted, rows).select("series_id", "datetime", "split", "z")


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and input weights of the pooled L2 logistic regression."""
    rows = prepared_split(spark, data_dir).rows
    fitted = mp.fit(_train(rows), mp.LOGISTIC_REGRESSION)
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(mp.logistic_terms(fitted), schema)


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = prepared_split(spark, data_dir).rows
    fitted = mp.fit(_train(rows), mp.LOGISTIC_REGRESSION)
    return mp.score(fitted.model, _test(rows)).select("series_id", "datetime", "prob_up", "prediction")


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save to a new folder, load back and score every window row."""
    rows = prepared_split(spark, data_dir).rows
    fitted = mp.fit(_train(rows), mp.LOGISTIC_REGRESSION)
    path = scratch_dir(spark, "direction-model")
    mp.save(fitted, path)
    loaded = mp.load(path)
    return mp.score(loaded, rows).select("series_id", "datetime", "prob_up", "prediction")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = prepared_split(spark, data_dir).rows
    fitted = mp.fit(_train(rows), mp.RANDOM_FOREST)
    return mp.score(fitted.model, _test(rows)).select("series_id", "datetime", "direction", "prediction")


def _train_evaluate_query(spark: SparkSession, data_dir: str, algorithm: str, reports: str | None) -> DataFrame:
    split = prepared_split(spark, data_dir)
    result = train_evaluate(split.rows, algorithm, scratch_dir(spark, f"{algorithm}-model"))
    scored = result.scored.select("series_id", "datetime", "direction", "prob_up", "prediction")
    write_reports(spark, reports, scored_rows=scored, class_report=result.report, rejected_series=split.rejected)
    return result.metrics.select("series_id", "train_size", "test_size", "f1_score")


def train_evaluate_forest(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Split sizes and hold-out F1 per series; scored test rows, scores per
    class and series too short to split go to ``reports``."""
    return _train_evaluate_query(spark, data_dir, mp.RANDOM_FOREST, reports)


def train_evaluate_logistic(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Split sizes and hold-out F1 per series; scored test rows, scores per
    class and series too short to split go to ``reports``."""
    return _train_evaluate_query(spark, data_dir, mp.LOGISTIC_REGRESSION, reports)


def algorithm_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out F1 of both classifiers per series, on the same splits."""
    rows = prepared_split(spark, data_dir).rows
    forest = train_evaluate(rows, mp.RANDOM_FOREST).metrics
    logistic = train_evaluate(rows, mp.LOGISTIC_REGRESSION).metrics
    return forest.select(
        "series_id", "train_size", "test_size", F.col("f1_score").alias("f1_random_forest")
    ).join(logistic.select("series_id", F.col("f1_score").alias("f1_logistic_regression")), "series_id")


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled logistic regression applied to each series' latest feature
    row, whether or not the series was trained on."""
    features = stored_features(spark, data_dir)
    fitted = mp.fit(_train(stored_split(features).rows), mp.LOGISTIC_REGRESSION)
    latest = latest_rows(features, 1).select("series_id", "datetime", *FEATURE_COLUMNS)
    return mp.score(fitted.model, latest).select("series_id", "datetime", "prob_up", "prediction")
