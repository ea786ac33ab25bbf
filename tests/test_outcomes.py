"""Settling forecasts against later prices, on hand-made rows."""

import datetime as dt

import pytest

from tickwise.plans.outcomes import best_known_prices, settle_forecasts

DAY = [dt.datetime(2024, 1, k, tzinfo=dt.timezone.utc) for k in range(1, 9)]
BARS = "series_id string, datetime timestamp, price_usd double"
FORECASTS = "run_id bigint, series_id string, datetime timestamp, direction int, prediction int, prob_up double, scored_at timestamp"


def test_forecasts_are_settled(spark):
    prices = [100.0, 200.0, 100.0, 50.0, 100.0]
    bars = spark.createDataFrame([("a", DAY[k], x) for k, x in enumerate(prices)], BARS)
    guesses = [(0, 1, 1), (1, 1, 0), (2, 0, 1), (3, 0, 1), (4, 1, 1)]  # day, prediction, label logged at the time
    rows = [(1, "a", DAY[k], label, guess, None, DAY[5]) for k, guess, label in guesses]
    rows += [rows[0], (1, "a", DAY[0], 0, 0, None, DAY[4]), (1, "a", DAY[1], 1, None, None, DAY[7])]
    rows += [(2, "b", DAY[0], 1, 1, None, DAY[5])]
    got = {r.run_id: r for r in settle_forecasts(spark.createDataFrame(rows, FORECASTS), bars.withColumnRenamed("price_usd", "price")).collect()}
    one = got[1]
    assert (one.n_forecasts, one.n_settled, one.n_relabelled) == (5, 4, 1)
    assert one.f1_score == 0.5  # one rise foreseen, one false, one missed
    assert (one.followed, one.held, one.worst_fall) == pytest.approx((0.0, 0.0, 0.5))
    assert tuple(got[2])[2:] == (1, 0, 0, None, None, None, None)


def test_landed_prices_come_first(spark):
    nan, inf = float("nan"), float("inf")
    landed = spark.createDataFrame([("a", DAY[0], 2.0), ("a", DAY[1], nan), ("a", DAY[2], None), ("a", DAY[3], inf), ("a", DAY[4], 0.0)], BARS)
    stored = spark.createDataFrame([("a", DAY[k], 1.0) for k in range(4)] + [("a", DAY[5], -1.0)], BARS)
    got = [r.price for r in best_known_prices(landed, stored).orderBy("datetime").collect()]
    assert got == [2.0, 1.0, 1.0, 1.0]
