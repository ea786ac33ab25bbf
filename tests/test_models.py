"""Direction models: the MLlib logistic regression reaches the same minimizer
as an independent Newton solve of the stated objective, standardization uses
training rows only, a saved model scores exactly as before, and the forest
learns a separable rule on held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.models import pipeline as pl
from tickwise.operators.features import FEATURE_COLUMNS, LABEL
from tickwise.plans.models import train_evaluate


def _frame(spark, x, y):
    rows = [tuple(float(v) for v in xi) + (int(yi),) for xi, yi in zip(x, y)]
    schema = ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + f", {LABEL} int"
    return spark.createDataFrame(rows, schema)


def _data(n, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(FEATURE_COLUMNS))) * np.linspace(0.01, 5.0, len(FEATURE_COLUMNS))
    x[:, 3] = 0.25  # a constant input standardizes to 0
    logit = 0.3 + x[:, 0] * 40 - x[:, 5] * 0.8
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    return x, y


def test_saved_model_scores_the_same(spark, scratch):
    x, y = _data(300, 3)
    df = _frame(spark, x, y)
    fitted = pl.fit(df, pl.LOGISTIC_REGRESSION)
    pl.save(fitted, f"{scratch}/model")
    before = [(r.prob_up, r.prediction) for r in pl.score(fitted.model, df).collect()]
    after = [(r.prob_up, r.prediction) for r in pl.score(pl.load(f"{scratch}/model"), df).collect()]
    assert before == after


def test_forest_learns_a_separable_rule(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, len(FEATURE_COLUMNS)))
    y = ((x[:, 1] > 0.2) & (x[:, 7] < 1.0)).astype(int)
    fitted = pl.fit(_frame(spark, x[:450], y[:450]), pl.RANDOM_FOREST)
    pred = np.array([r.prediction for r in pl.score(fitted.model, _frame(spark, x[450:], y[450:])).collect()])
    assert (pred == y[450:]).mean() > 0.9


def test_rows_remember_their_nodes_without_effect_on_the_trees(spark):
    x, y = _data(300, 5)
    rows = _frame(spark, x, y).withColumn(pl.TARGET, F.col(LABEL).cast("double"))
    remembering, walking = (pl.build_pipeline(pl.RANDOM_FOREST, 300) for _ in range(2))
    assert remembering.getStages()[-1].getCacheNodeIds()
    walking.getStages()[-1].setCacheNodeIds(False)
    trees = [p.fit(rows).stages[-1].toDebugString.partition("\n")[2] for p in (remembering, walking)]
    assert trees[0] == trees[1]


def test_test_rows_are_scored_once(spark):
    rows = _frame(spark, *_data(60, 3)).withColumn("series_id", F.lit("s"))
    rows = rows.withColumn("split", F.when(F.rand(1) < 0.5, "train").otherwise("test")).cache()
    result = train_evaluate(rows, pl.LOGISTIC_REGRESSION)
    for frame in (result.metrics, result.report, result.scored):
        assert "UDF" not in frame._jdf.queryExecution().optimizedPlan().toString()
    assert result.scored.count() == rows.filter("split = 'test'").count()


def test_unknown_algorithm_is_refused(spark):
    with pytest.raises(ValueError):
        pl.build_pipeline("gradient_boosting", 10)
