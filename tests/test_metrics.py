"""Classification metrics, F1 checks, the volatility spike and the retrain
verdict, on small hand-built tables with answers worked out by hand."""

import datetime as dt
import statistics

import pytest

from tickwise.operators import metrics as mt

T0 = dt.datetime(2024, 1, 1)
PRED_SCHEMA = "run_id long, series_id string, datetime timestamp, direction int, prediction int"


def _preds(spark, rows):
    full = [(run, "s", T0 + dt.timedelta(days=i), y, p) for i, (run, y, p) in enumerate(rows)]
    return spark.createDataFrame(full, PRED_SCHEMA)


def test_counts_skip_unscored_rows_and_repeats(spark):
    df = _preds(spark, [(1, 1, 1), (1, 1, 0), (1, 0, 1), (1, 0, 0), (1, 1, None), (1, 0, 0)])
    repeated = df.unionByName(df.limit(2))
    got = mt.confusion_counts(mt.scored_rows(repeated), ["run_id"]).collect()[0]
    assert (got.tp, got.fp, got.fn, got.tn) == (1, 1, 1, 2)


def test_classification_report_by_hand(spark):
    # labels 1,1,1,0,0 ; predictions 1,1,0,1,0 -> tp 2, fn 1, fp 1, tn 1
    df = _preds(spark, [(1, 1, 1), (1, 1, 1), (1, 1, 0), (1, 0, 1), (1, 0, 0)])
    rows = {r.label: r for r in mt.classification_report(df, ["run_id"]).collect()}
    assert set(rows) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    p1, r1 = 2 / 3, 2 / 3
    p0, r0 = 1 / 2, 1 / 2
    f1_1, f1_0 = 2 / 3, 1 / 2
    assert (rows["1"].precision, rows["1"].recall, rows["1"].f1, rows["1"].support) == pytest.approx((p1, r1, f1_1, 3))
    assert (rows["0"].precision, rows["0"].recall, rows["0"].f1, rows["0"].support) == pytest.approx((p0, r0, f1_0, 2))
    assert rows["accuracy"].f1 == pytest.approx(3 / 5) and rows["accuracy"].precision is None
    assert rows["macro avg"].f1 == pytest.approx((f1_1 + f1_0) / 2)
    assert rows["weighted avg"].recall == pytest.approx((r1 * 3 + r0 * 2) / 5)


def test_report_of_a_single_class_and_undefined_f1(spark):
    # every label and prediction 0: class 1 never appears, its F1 is 0 by convention
    df = _preds(spark, [(2, 0, 0), (2, 0, 0), (2, 0, 0)])
    rows = {r.label: r for r in mt.classification_report(df, ["run_id"]).collect()}
    assert set(rows) == {"0", "accuracy", "macro avg", "weighted avg"}
    assert rows["macro avg"].f1 == pytest.approx(1.0)
    scores = mt.f1_scores(df, ["run_id"]).collect()[0]
    assert scores.f1_score == 0.0 and scores.n_scored == 3


def test_f1_floor_and_drop(spark):
    scores = spark.createDataFrame(
        [(1, 0.59, 0.70), (2, 0.60, 0.60), (3, 0.66, 0.70), (4, 0.665, 0.70), (5, 0.5, None)],
        "run_id long, f1_score double, baseline_f1 double",
    )
    floor = {r.run_id: r.f1_floor for r in mt.f1_floor_flags(scores).collect()}
    assert floor == {1: True, 2: False, 3: False, 4: False, 5: True}
    drop = {r.run_id: r.f1_drop for r in mt.f1_drop_flags(scores).collect()}
    # (0.70 - 0.66) / 0.70 = 5.7% fires; (0.70 - 0.665) / 0.70 = 5.0% minus epsilon does not
    assert drop == {1: True, 2: False, 3: True, 4: False, 5: False}


def _series(spark, prices, key="s"):
    rows = [(key, T0 + dt.timedelta(days=i), p) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "series_id string, datetime timestamp, price_usd double")
