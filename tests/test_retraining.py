"""The retraining loop: later decisions read what earlier fits left."""

import datetime as dt
import math
import random

import pytest

from tickwise.operators import features as feat
from tickwise.plans import retraining

START = dt.datetime(2023, 1, 1)


@pytest.fixture(scope="module")
def features(spark):
    """Two made-up series; the second turns wild after day 250."""
    rng = random.Random(1)
    bars = []
    for series in ("calm", "wild"):
        price = 100.0
        for i in range(330):
            scale = 0.08 if series == "wild" and i > 250 else 0.01
            price *= math.exp(rng.gauss(0.001, scale))
            bars.append((series, START + dt.timedelta(days=i), price, 1e6 * price, 1e5 * (1 + rng.random())))
    df = spark.createDataFrame(bars, "series_id string, datetime timestamp, price_usd double, market_cap_usd double, total_volume_usd double")
    return feat.feature_table(df, with_next_time=True).cache()


def run(run_id, series, day):
    end = START + dt.timedelta(days=day)
    return (run_id, series, end, end, 730, 0.2)


RUNS = "run_id long, series_id string, trained_at timestamp, train_end timestamp, window_days int, test_size double"


def test_rows_of_all_dates_are_not_gathered_for_a_broadcast(spark, features, monkeypatch):
    written = {}
    keep = retraining.checkpointed
    monkeypatch.setattr(retraining, "checkpointed", lambda df, name: keep(written.setdefault(name, df), name))
    runs = spark.createDataFrame([run(1, "calm", 260), run(2, "wild", 300)], RUNS)
    rows = keep(retraining.dated_rows(features), "dated-rows")
    assert retraining.checks_at_dates(runs, rows).count() == 2
    samples = written["drift-samples"]
    assert samples.count() == 2 * 2 * retraining.DRIFT_ROWS
    assert "Broadcast" not in samples._jdf.queryExecution().sparkPlan().toString()


def test_nothing_fires_nothing_is_fitted(spark, features, scratch):
    runs = spark.createDataFrame([("calm", 1, START, 0.9, 0.9)], "series_id string, run_id long, trained_at timestamp, f1_score double, baseline_f1 double")
    calm = features.filter("datetime < '2023-06-01'")
    rows = retraining.run_retrain_cycle(runs, calm, retraining.RunStore(spark, scratch)).collect()
    assert [(r.retrain, r.triggers, r.new_f1) for r in rows] == [(False, [], None)]
    assert retraining.RunStore(spark, scratch).next_cycle() == 1
