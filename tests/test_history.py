"""Jobs that examine the stored history, on a few made-up bars."""

import datetime as dt

from tickwise.plans import history
from tickwise.plans.history import features_as_of, missing_days, revised_bars
from tickwise.schemas import BAR_HISTORY_SCHEMA, BARS_SCHEMA


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=n)


def raw(spark, rows):
    """Stored rows ``(series, time, price, batch)``."""
    full = [(s, t, p, 1.0, 1.0, b, day(400 + b)) for s, t, p, b in rows]
    return spark.createDataFrame(full, BAR_HISTORY_SCHEMA)


def test_missing_days(spark):
    rows = [("a:usd", day(0, 5), 1.0, 1), ("a:usd", day(3), None, 1), ("a:usd", day(3), 2.0, 2), ("a:usd", day(5, 23), 1.0, 1)]
    gaps = missing_days(raw(spark, [*rows, ("b:usd", day(9), 1.0, 1)])).collect()
    assert sorted(tuple(g) for g in gaps) == [("a:usd", day(n).date()) for n in (1, 2, 4)]
    assert missing_days(raw(spark, [])).count() == 0


def test_features_ignore_later_batches(spark):
    first = [("a:usd", day(n), 10.0 + n % 7, 1) for n in range(40)]
    later = [("a:usd", day(35), 99.0, 2), ("a:usd", day(40), 5.0, 2)]
    then = features_as_of(raw(spark, first + later), 1).orderBy("datetime").collect()
    assert then == features_as_of(raw(spark, first), 2).orderBy("datetime").collect()
    assert len(then) > 0 and then[-1].direction == 0
    assert features_as_of(raw(spark, first), None).count() == 0


def test_revised_bars(spark):
    nan = float("nan")
    stored = [("a", day(0), 2.0, 1.0, 1.0), ("a", day(1), None, 1.0, 1.0), ("a", day(2), 0.0, None, 1.0), ("a", day(3), 1.0, 1.0, 1.0)]
    landed = [("a", day(0), 3.0, 1.0, 1.0), ("a", day(1), nan, 1.0, 1.0), ("a", day(2), 1.0, 4.0, 1.0), ("b", day(3), 5.0, 1.0, 1.0)]
    found = revised_bars(spark.createDataFrame(stored, BARS_SCHEMA), spark.createDataFrame(landed, BARS_SCHEMA))
    assert [tuple(r)[2:] for r in found.orderBy("datetime").collect()] == [
        (2.0, 3.0, 0.5, ["price_usd"]),
        (0.0, 1.0, None, ["price_usd", "market_cap_usd"]),
    ]
