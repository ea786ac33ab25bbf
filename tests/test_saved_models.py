"""Models saved as arrays: hand-made trees reach the expected leaves, incomplete
models are left out, and the jobs over them follow their definitions."""

import datetime as dt
import math
import re

import pytest

from tickwise.models import saved
from tickwise.operators.features import FEATURE_COLUMNS
from tickwise.plans import serving
from tickwise.schemas import FOREST_TREES_SCHEMA, MODEL_RUNS_SCHEMA, SAVED_MODELS_SCHEMA
from tickwise.session import checkpointed

DAY = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)]
MEANS, SCALES = [1.0] * 10, [2.0] * 9 + [0.0]
# Input 1 at most 0 leads left, where input 2 decides; on the right input 10 does.
TREE = ([1, 2, 10], [0.0, -1.0, 5.0], [0.1, 0.2, 0.3, 0.4])


def run(run_id, trained, status="deployed", series="a", trees=2, end=9):
    return (run_id, series, "random_forest", 730, 0.2, DAY[trained], DAY[end], None, status, (trees, 10, 5, 1000, 42))


def model(run_id, classifier="random_forest", weights=(), means=MEANS, scales=SCALES):
    return (run_id, DAY[0], classifier, list(means), list(scales), list(weights))


def tables(spark, runs, models, trees):
    return (
        spark.createDataFrame(runs, MODEL_RUNS_SCHEMA),
        spark.createDataFrame(models, SAVED_MODELS_SCHEMA),
        spark.createDataFrame(trees, FOREST_TREES_SCHEMA),
    )


def inputs(*first, last=1.0):
    return dict(zip(FEATURE_COLUMNS, [*first, *[1.0] * (9 - len(first)), last]))


def test_trees_and_regressions_score_rows(spark):
    deep = ([1] * 7, [-3.0, -3.0, 0.0, 0.0, 0.0, -1.0, 2.0], [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7])
    runs, models, trees = tables(
        spark,
        [run(1, 1, trees=1), run(2, 1), run(3, 1)],
        [model(1), model(2), model(3, "logistic_regression", [0.5, 1.0, -2.0] + [0.0] * 8)],
        [(1, 1, *TREE), (2, 1, *TREE), (2, 2, *deep)],
    )
    complete = saved.complete_models(runs, models, trees)
    rows = [{"run_id": r, "k": k, **x} for r in (1, 2, 3) for k, x in enumerate([inputs(1.0, -5.0), inputs(1.0, 5.0), inputs(4.0, last=99.0)])]
    got = {(r.run_id, r.k): r for r in saved.score_saved(spark.createDataFrame(rows), complete).collect()}
    # scaled: (0, -3), (0, 2), (1.5, 0); a constant input counts as 0, at most 5
    leaves = [0.1, 0.2, 0.3]
    deeper = [0.5, 0.5, 0.6]
    for k in range(3):
        assert got[1, k].prob_up == pytest.approx(leaves[k])
        assert got[2, k].prob_up == pytest.approx((leaves[k] + deeper[k]) / 2)
        total = 0.5 + [0, 0, 1.5][k] - 2 * [-3, 2, 0][k]
        assert got[3, k].prob_up == pytest.approx(1 / (1 + math.exp(-total)))
        assert got[3, k].prediction == (total > 0)


def test_incomplete_models_are_left_out(spark):
    short, holey = (TREE[0], TREE[1], TREE[2][:3]), (TREE[0], [0.0, None, 1.0], TREE[2])
    runs, models, trees = tables(
        spark,
        [run(i, 1) for i in range(1, 9)],
        [
            model(1), model(2), model(3), model(4), model(5, means=[1.0] * 9), model(6, scales=[None] * 10),
            model(7, "logistic_regression", [0.0] * 10), model(8, "logistic_regression", [0.0] * 11),
        ],
        [(1, 1, *TREE), (1, 2, *TREE), (2, 1, *TREE), (3, 1, *TREE), (3, 2, *short), (4, 1, *TREE), (4, 2, *holey)]
        + [(i, n, *TREE) for i in (5, 6) for n in (1, 2)],
    )
    assert {r.run_id for r in saved.complete_models(runs, models, trees).collect()} == {1, 8}


def current(spark, directions, extra=None):
    rows = [
        {"series_id": "a", "datetime": DAY[i], "next_datetime": DAY[i + 1], "direction": d, **inputs(*([5.0] if i % 2 else [-5.0]))}
        for i, d in enumerate(directions)
    ]
    rows = spark.createDataFrame(rows).withColumn("settled", serving.F.col("datetime") < DAY[len(directions) - 1])
    return serving.CurrentRows(rows=rows, stored=rows.drop("settled"))


def counting(frame):
    """``frame``, and the number of its rows that were computed so far."""
    read = frame.sparkSession.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return frame.mapInArrow(counted, frame.schema), read


def test_current_rows_merge_the_history_once(spark):
    # "a" has five new bars and no market cap for its last stored and its newest one, "b" is
    # all new, and the last bars belong to no series
    bars = [("a", DAY[i], 1.0 + i % 3, None if i in (34, 39) else 1.0, 1.0, i > 34) for i in range(40)]
    bars += [("b", DAY[i], 1.0 + i % 3, 1.0, 1.0, True) for i in range(31)]
    bars += [(None, DAY[i], 1.0, 1.0, 1.0, False) for i in range(40)]
    schema = "series_id string, datetime timestamp, price_usd double, market_cap_usd double, total_volume_usd double, is_new boolean"
    merged, read = counting(spark.createDataFrame(bars, schema))
    now = serving.current_rows(merged)
    settled = {(r.series_id, r.datetime): r.settled for r in now.rows.collect()}
    assert settled == {("a", DAY[i]): i < 38 for i in range(29, 39) if i != 34} | {("b", DAY[29]): True, ("b", DAY[30]): False}
    stored = {(r.series_id, r.datetime): r.next_datetime for r in now.stored.collect()}
    assert stored == {("a", DAY[i]): DAY[i + 1] for i in range(29, 34)}
    assert read.value == len(bars)


def test_watching_and_promoting_models(spark):
    # up on odd days, never up, and a run that never served
    up, down = [0.0, 1.0] + [0.0] * 9, [-9.0] + [0.0] * 10
    runs, models, trees = tables(
        spark,
        [run(1, 1), run(2, 2, end=11), run(3, 3, "candidate"), run(4, 4, "failed")],
        [model(1, "logistic_regression", up), model(2, "logistic_regression", down), model(3, "logistic_regression", up), model(4, "logistic_regression", up)],
        [],
    )
    logged = serving.LoggedModels(runs=runs, models=saved.complete_models(runs, models, trees))
    now = current(spark, [i % 2 for i in range(20)])
    (watched,) = serving.watch_models(serving.in_service(logged), logged.models, now).collect()
    assert (watched.run_id, watched.n_live, watched.live_f1) == (2, 7, 0.0)
    assert watched.baseline_f1 == 0.0 and watched.f1_floor and not watched.f1_drop
    contest = {r.run_id: r for r in serving.promote_models(logged, now).collect()}
    assert {i: (r.in_service, r.n_rows, r.f1_score, r.serve) for i, r in contest.items()} == {
        1: (False, 7, 1.0, False), 2: (True, 7, 0.0, False), 3: (False, 7, 1.0, True),
    }
    (unseen,) = serving.watch_models(serving.in_service(logged), logged.models, current(spark, [0] * 12)).collect()
    assert (unseen.n_live, unseen.live_f1, unseen.f1_floor, unseen.f1_drop) == (0, None, False, False)
    stays = {r.run_id for r in serving.promote_models(logged, current(spark, [0] * 12)).filter("serve").collect()}
    assert stays == {2}


def test_contenders_are_scored_once(spark):
    up = [0.0, 1.0] + [0.0] * 9
    runs, models, trees = tables(
        spark,
        [run(1, 1), run(2, 2, "candidate"), run(3, 3, series="without rows"), run(4, 4, series=None)],
        [model(i, "logistic_regression", up) for i in (1, 2, 3, 4)],
        [],
    )
    logged = serving.LoggedModels(runs=runs, models=saved.complete_models(runs, models, trees))
    now = current(spark, [i % 2 for i in range(20)])
    now.rows, read = counting(now.rows)
    contest = {r.run_id: (r.n_rows, r.f1_score, r.serve) for r in serving.promote_models(logged, now).collect()}
    assert contest == {1: (9, 1.0, True), 2: (9, 1.0, False), 3: (0, None, True)}
    assert read.value == 20


def test_inputs_that_no_split_reads_are_worth_nothing(spark):
    runs, models, trees = tables(spark, [run(1, 1, trees=1)], [model(1)], [(1, 1, [1], [0.0], [0.2, 0.9])])
    rows = [{"run_id": 1, "series_id": "a", "direction": k % 2, **inputs(5.0 if k % 2 else -5.0)} for k in range(6)]
    got = {r.input: r for r in serving.measure_inputs(spark.createDataFrame(rows), saved.complete_models(runs, models, trees)).collect()}
    assert len(got) == 10 and {r.f1_score for r in got.values()} == {1.0}
    assert (got["return_1d"].f1_without, got["return_1d"].n_flipped) == (0.0, 3)
    assert got["return_1d"].mean_shift == pytest.approx(0.35)
    assert all((r.n_flipped, r.mean_shift, r.f1_without) == (0, 0.0, 1.0) for c, r in got.items() if c != "return_1d")


def test_models_are_not_gathered_to_score_rows(spark, capsys, monkeypatch):
    runs, models, trees = tables(spark, [run(i, 1, trees=1) for i in (1, 2)], [model(1), model(2)], [(1, 1, *TREE), (2, 1, *TREE)])
    models = checkpointed(saved.complete_models(runs, models, trees))
    rows = [{"run_id": 1 + k % 2, "series_id": "a", "k": k, "direction": k % 2, **inputs(float(k % 5), float(-k))} for k in range(40)]
    rows = checkpointed(spark.createDataFrame(rows))
    whole = saved.score_saved(rows, models)
    effects = sorted(serving.measure_inputs(rows, models).drop("mean_shift").collect())
    for frame in (whole, serving.measure_inputs(rows, models)):
        frame.explain("formatted")
        gathered = re.findall(r"BroadcastExchange.*\nInput.*", capsys.readouterr().out)
        assert not [part for part in gathered if "means" in part]
    monkeypatch.setattr(saved, "BLOCK_ROWS", 3)
    assert sorted(saved.score_saved(rows, models).collect()) == sorted(whole.collect())
    assert sorted(serving.measure_inputs(rows, models).drop("mean_shift").collect()) == effects
