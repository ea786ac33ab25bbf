"""Known values of the indicators, and block mode against plain windows."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null
from tickwise.operators import features as feat
from tickwise.operators.series import number_rows
from tickwise.plans.features import bars_of

UTC = dt.timezone.utc
DAY0 = dt.datetime(2024, 1, 1, tzinfo=UTC)

# Made-up prices: a slow rise with a five-day wave, one row short of 32.
SAMPLE_PRICES = [200 + 7 * day + 25 * (day % 5) for day in range(31)]

BAR_SCHEMA = "series_id string, datetime timestamp, price_usd double, market_cap_usd double, total_volume_usd double"


def bars(spark, prices, series="s", spacing_days=1, volume=1e10, cap=8e11):
    rows = [
        (series, DAY0 + dt.timedelta(days=i * spacing_days), None if p is None else float(p), cap, volume)
        for i, p in enumerate(prices)
    ]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def by_time(df, col):
    return [r[col] for r in df.orderBy("datetime").collect()]


def expected_row(prices, at):
    """The features of one row by plain arithmetic."""
    mean = lambda n: statistics.fmean(prices[at - n + 1 : at + 1])
    changes = [b / a - 1 for a, b in zip(prices[:-1], prices[1:])]
    out = {"price_usd": prices[at], "volume_ma_7d": 1e10, "volume_ratio": 1}
    out |= {f"return_{n}d": prices[at] / prices[at - n] - 1 for n in (1, 3, 7, 14)}
    out |= {f"ma_{n}d": mean(n) for n in (7, 14, 30)}
    out |= {f"price_to_ma_{n}d": prices[at] / mean(n) for n in (7, 14, 30)}
    out |= {f"volatility_{n}d": statistics.stdev(changes[at - n : at]) for n in (7, 14)}
    return out | {"direction": int(at + 1 < len(prices) and prices[at + 1] > prices[at])}


def test_rows_with_full_windows_have_expected_values(spark):
    out = feat.feature_table(bars(spark, SAMPLE_PRICES)).orderBy("datetime").collect()
    assert len(out) == 2
    for row, at in zip(out, (29, 30)):
        for column, value in expected_row(SAMPLE_PRICES, at).items():
            assert row[column] == pytest.approx(value, rel=1e-9), column


def test_first_29_rows_give_no_feature_rows(spark):
    assert feat.feature_table(bars(spark, SAMPLE_PRICES[:29])).count() == 0


def test_windows_count_rows_not_days(spark):
    daily = feat.feature_table(bars(spark, SAMPLE_PRICES)).drop("datetime").collect()
    spaced = feat.feature_table(bars(spark, SAMPLE_PRICES, spacing_days=2)).drop("datetime").collect()
    assert [r.asDict() for r in daily] == [r.asDict() for r in spaced]


def test_returns_without_and_with_fill(spark):
    prices = [10, None, 12, 0, 0, 5]
    plain = feat.add_returns(bars(spark, prices), windows=[1])
    assert by_time(plain, "return_1d") == [None, None, None, -1.0, None, None]
    filled = feat.add_returns(bars(spark, prices), windows=[1], ffill=True)
    got = by_time(filled, "return_1d")
    assert got[0] is None and got[1] == 0.0 and got[2] == pytest.approx(0.2) and got[3] == -1.0
    assert got[4] is None and got[5] is None
    assert by_time(filled, "price_usd")[1] is None


def test_moving_average_needs_a_full_window(spark):
    out = feat.add_moving_averages(bars(spark, [1, None, 3, 4, 5]), windows=[2], with_ratio=False)
    assert by_time(out, "ma_2d") == [None, None, None, 3.5, 4.5]


def test_direction_label(spark):
    df = bars(spark, [5, 5, 6, float("nan"), 7]).withColumn("price_usd", nan_to_null("price_usd"))
    assert by_time(feat.add_direction(df), "direction") == [0, 1, 0, 0, 0]


def test_zero_price_gives_null_ratio_not_infinity(spark):
    out = feat.add_returns(bars(spark, [0, 5, 5]), windows=[1])
    assert by_time(out, "return_1d") == [None, None, 0.0]


@pytest.fixture(scope="module")
def stored_bars(spark, data_root):
    return bars_of(spark, f"{data_root}/sf0.01").cache()


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_block_mode_equals_plain_windows(stored_bars):
    cols = feat.FEATURE_TABLE_COLUMNS
    plain = _rows(feat.feature_table(stored_bars, block_rows=None), cols)
    for block in (31, 97, 500):
        blocked = _rows(feat.feature_table(stored_bars, block_rows=block), cols)
        assert blocked == plain


def test_all_features_equal_the_single_indicators(stored_bars):
    together = feat.add_all_features(stored_bars, block_rows=500).cache()
    for add in (feat.add_returns, feat.add_moving_averages, feat.add_volatility, feat.add_volume_features, feat.add_direction):
        alone = add(stored_bars, block_rows=400)
        changed = together.select(alone.columns).exceptAll(alone).count()
        assert (changed, together.count()) == (0, alone.count())


def test_feature_table_evaluates_no_frame_per_row(spark):
    plan = feat.feature_table(bars(spark, SAMPLE_PRICES))._jdf.queryExecution().optimizedPlan().toString()
    assert "RowFrame, -29" not in plan


def test_forward_fill_across_blocks(stored_bars):
    cols = ["series_id", "datetime", "return_1d", "return_14d"]
    plain = _rows(feat.add_returns(stored_bars.select("series_id", "datetime", "price_usd"), ffill=True, block_rows=None), cols)
    blocked = _rows(feat.add_returns(stored_bars.select("series_id", "datetime", "price_usd"), ffill=True, block_rows=40), cols)
    assert plain == blocked


def test_row_numbers_match_a_plain_row_number(stored_bars):
    from pyspark.sql import Window

    by_day = number_rows(stored_bars, ["series_id"], "datetime", out="n")
    plain = stored_bars.withColumn("n", F.row_number().over(Window.partitionBy("series_id").orderBy("datetime")))
    cols = ["series_id", "datetime", "n"]
    assert _rows(by_day, cols) == _rows(plain, cols)
    for period in ("week", "month"):
        assert _rows(number_rows(stored_bars, ["series_id"], "datetime", out="n", period=period), cols) == _rows(plain, cols)


def test_series_do_not_affect_each_other(spark):
    one = feat.feature_table(bars(spark, SAMPLE_PRICES, series="a"))
    other = bars(spark, [p * 3 for p in reversed(SAMPLE_PRICES)], series="b")
    both = feat.feature_table(bars(spark, SAMPLE_PRICES, series="a").unionByName(other))
    cols = feat.FEATURE_TABLE_COLUMNS
    assert _rows(both.filter("series_id = 'a'"), cols) == _rows(one, cols)


def test_a_later_price_changes_no_earlier_feature(spark):
    base = feat.feature_table(bars(spark, SAMPLE_PRICES + [61000, 62000]))
    changed = feat.feature_table(bars(spark, SAMPLE_PRICES + [61000, 1.0]))
    cutoff = DAY0 + dt.timedelta(days=31)
    cols = feat.FEATURE_TABLE_COLUMNS
    assert _rows(base.filter(F.col("datetime") < cutoff), cols) == _rows(
        changed.filter(F.col("datetime") < cutoff), cols
    )
