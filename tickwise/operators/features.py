"""Price and volume indicators per series, and the next-move label.

All windows count rows, not days: an intraday point is one more row. A
statistic over ``N`` rows is defined only when all ``N`` rows exist and carry a
value; division by zero gives NULL. Every function takes the series key
columns, the time column, and ``block_rows`` (see
:mod:`tickwise.operators.series`); ``block_rows=None`` uses one plain window per
series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.columns import full_window, safe_ratio, simple_return
from tickwise.operators.series import (
    BLOCK,
    DEFAULT_BLOCK_ROWS,
    HOME,
    ROW_NO,
    blocked_windows,
    forward_fill,
    number_rows,
    series_blocks,
)
from tickwise.schemas import SERIES_KEYS, TIME_COL

RETURN_WINDOWS = (1, 3, 7, 14)
MA_WINDOWS = (7, 14, 30)
VOLATILITY_WINDOWS = (7, 14)
VOLUME_WINDOW = 7

PRICE = "price_usd"
VOLUME = "total_volume_usd"
LABEL = "direction"

# The ten model inputs, in the order the model expects them.
FEATURE_COLUMNS = [
    "return_1d",
    "return_3d",
    "return_7d",
    "return_14d",
    "price_to_ma_7d",
    "price_to_ma_14d",
    "price_to_ma_30d",
    "volatility_7d",
    "volatility_14d",
    "volume_ratio",
]

FEATURE_TABLE_COLUMNS = [
    "series_id",
    "datetime",
    "price_usd",
    "market_cap_usd",
    "total_volume_usd",
    "return_1d",
    "return_3d",
    "return_7d",
    "return_14d",
    "ma_7d",
    "ma_14d",
    "ma_30d",
    "price_to_ma_7d",
    "price_to_ma_14d",
    "price_to_ma_30d",
    "volatility_7d",
    "volatility_14d",
    "volume_ma_7d",
    "volume_ratio",
    "direction",
]


def _return_cols(price: str, w: WindowSpec, windows: Sequence[int]) -> dict:
    return {f"return_{n}d": simple_return(price, F.lag(price, n).over(w)) for n in windows}


def _ma_cols(price: str, w: WindowSpec, windows: Sequence[int]) -> dict:
    return {f"ma_{n}d": full_window(F.avg, price, w, n) for n in windows}


def _direction_col(price: str, w: WindowSpec):
    return F.when(F.lead(price, 1).over(w) > F.col(price), 1).otherwise(0).cast("int")


def _volatility_cols(ret: str, w: WindowSpec, windows: Sequence[int]) -> dict:
    return {f"volatility_{n}d": full_window(F.stddev_samp, ret, w, n) for n in windows}


def add_returns(
    bars: DataFrame,
    windows: Sequence[int] = RETURN_WINDOWS,
    price: str = PRICE,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
    ffill: bool = False,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``return_{N}d = p / (p N rows earlier) - 1``.

    Missing prices are not filled unless ``ffill`` is set, in which case each
    missing price takes the latest earlier known price of its series first
    (the older percentage-change convention); the output keeps the original
    price.
    """
    source = price
    if ffill:
        numbered = number_rows(bars, keys, time_col, plain=block_rows is None)
        df = forward_fill(numbered, keys, price, "_filled", block_rows or DEFAULT_BLOCK_ROWS)
        source = "_filled"
    else:
        df = bars

    def build(d: DataFrame, w: WindowSpec) -> DataFrame:
        return d.withColumns(_return_cols(source, w, windows))

    out = blocked_windows(df, keys, time_col, build, lookback=max(windows), block_rows=block_rows, numbered=ffill)
    return out.drop("_filled", ROW_NO) if ffill else out


def add_moving_averages(
    bars: DataFrame,
    windows: Sequence[int] = MA_WINDOWS,
    price: str = PRICE,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
    with_ratio: bool = True,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``ma_{N}d``, the mean price over the row and the ``N - 1`` before it, and
    ``price_to_ma_{N}d = p / ma_{N}d``."""

    def build(d: DataFrame, w: WindowSpec) -> DataFrame:
        d = d.withColumns(_ma_cols(price, w, windows))
        if with_ratio:
            d = d.withColumns({f"price_to_ma_{n}d": safe_ratio(price, f"ma_{n}d") for n in windows})
        return d

    return blocked_windows(bars, keys, time_col, build, lookback=max(windows) - 1, block_rows=block_rows)


def add_volatility(
    bars: DataFrame,
    windows: Sequence[int] = VOLATILITY_WINDOWS,
    price: str = PRICE,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``volatility_{N}d``: sample standard deviation of the one-step return
    over the row and the ``N - 1`` before it. Not annualised."""

    def build(d: DataFrame, w: WindowSpec) -> DataFrame:
        d = d.withColumn("_r1", simple_return(price, F.lag(price, 1).over(w)))
        return d.withColumns(_volatility_cols("_r1", w, windows)).drop("_r1")

    return blocked_windows(bars, keys, time_col, build, lookback=max(windows), block_rows=block_rows)


def add_volume_features(
    bars: DataFrame,
    volume: str = VOLUME,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``volume_ma_7d`` (mean volume over 7 rows) and ``volume_ratio``."""

    def build(d: DataFrame, w: WindowSpec) -> DataFrame:
        d = d.withColumn("volume_ma_7d", full_window(F.avg, volume, w, VOLUME_WINDOW))
        return d.withColumn("volume_ratio", safe_ratio(volume, "volume_ma_7d"))

    return blocked_windows(bars, keys, time_col, build, lookback=VOLUME_WINDOW - 1, block_rows=block_rows)


def add_direction(
    bars: DataFrame,
    price: str = PRICE,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``direction``: 1 when the next row's price is strictly higher, else 0.

    Equal prices, a missing price on either row, and the last row of a series
    all give 0, so the last row carries a label although its next move is not
    known yet.
    """

    def build(d: DataFrame, w: WindowSpec) -> DataFrame:
        return d.withColumn(LABEL, _direction_col(price, w))

    return blocked_windows(bars, keys, time_col, build, lookback=0, lookahead=1, block_rows=block_rows)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL or NaN in any of ``columns`` (all by default)."""
    return df.na.drop("any", subset=list(columns) if columns else None)


def feature_lookback() -> int:
    """Rows before the current one that any feature reads: the widest mean
    needs ``N - 1``; a return over ``N`` and a deviation of ``N`` one-step
    returns need ``N``."""
    return max(max(RETURN_WINDOWS), max(MA_WINDOWS) - 1, max(VOLATILITY_WINDOWS), VOLUME_WINDOW - 1)


def _numbers(rows: pa.Table, name: str) -> np.ndarray:
    return rows[name].cast(pa.float64()).to_numpy()


def _ratio(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    return np.divide(num, den, out=np.full(len(num), np.nan), where=den != 0)


def _earlier(values: np.ndarray, n: int) -> np.ndarray:
    """For each row the value ``n`` rows before it."""
    return np.concatenate([np.full(n, np.nan), values])[: len(values)]


def _mean(values: np.ndarray, n: int) -> np.ndarray:
    """The mean of each row and the ``n - 1`` before it, added from the oldest on, as a
    window aggregate does."""
    return sum(_earlier(values, k) for k in reversed(range(n))) / n


def _deviation(values: np.ndarray, n: int) -> np.ndarray:
    """The sample deviation of each row and the ``n - 1`` before it, by the running update
    that a window aggregate uses."""
    mean = squares = np.zeros(len(values))
    for seen, k in enumerate(reversed(range(n)), 1):
        delta = _earlier(values, k) - mean
        mean = mean + delta / seen
        squares = squares + delta * (delta - delta / seen)
    return np.sqrt(squares / (n - 1))


def _indicators(price: np.ndarray, volume: np.ndarray) -> dict[str, np.ndarray]:
    """All indicators of consecutive rows; NaN where a value is missing."""
    out = {f"return_{n}d": _ratio(price, _earlier(price, n)) - 1 for n in RETURN_WINDOWS}
    out |= {f"ma_{n}d": _mean(price, n) for n in MA_WINDOWS}
    out |= {f"price_to_ma_{n}d": _ratio(price, out[f"ma_{n}d"]) for n in MA_WINDOWS}
    out |= {f"volatility_{n}d": _deviation(out["return_1d"], n) for n in VOLATILITY_WINDOWS}
    out["volume_ma_7d"] = _mean(volume, VOLUME_WINDOW)
    out["volume_ratio"] = _ratio(volume, out["volume_ma_7d"])
    return out


def add_all_features(
    bars: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
    with_next_time: bool = False,
) -> DataFrame:
    """All indicators and the label in one pass over each series; NaN counts as missing.

    Spark evaluates a trailing frame anew for every row, so many frames over many rows
    take long. Here each block of a series is one group, and NumPy computes an indicator
    for all its rows at once. ``with_next_time`` also adds ``next_<time_col>``, the time
    of the row the label looks at.
    """
    given, names = bars.columns, list(_indicators(np.array([]), np.array([])))
    schema = T.StructType([*bars.schema, *[T.StructField(name, T.DoubleType()) for name in names]])
    schema = schema.add(LABEL, T.IntegerType())
    if with_next_time:
        schema = schema.add(f"next_{time_col}", bars.schema[time_col].dataType)

    def compute(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(time_col)
        price = _numbers(rows, PRICE)
        with np.errstate(all="ignore"):
            columns = _indicators(price, _numbers(rows, VOLUME))
        columns = {name: pa.array(values, mask=np.isnan(values)) for name, values in columns.items()}
        columns[LABEL] = pa.array(np.append(price[1:] > price[:-1], False).astype(np.int32))
        if with_next_time:
            following = np.arange(1, len(rows) + 1)
            columns[f"next_{time_col}"] = rows[time_col].take(pa.array(following, mask=following == len(rows)))
        kept = rows.select(given)
        for name, values in columns.items():
            kept = kept.append_column(name, values)
        return kept.filter(rows[HOME]) if block_rows else kept

    if block_rows is None:
        return bars.groupBy(*keys).applyInArrow(compute, schema)
    blocks = series_blocks(bars, keys, time_col, feature_lookback(), 1, block_rows)
    return blocks.groupBy(*keys, BLOCK).applyInArrow(compute, schema)


def feature_table(
    bars: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
    with_next_time: bool = False,
) -> DataFrame:
    """The model's feature table: bars, 14 indicators and the label, with rows
    that miss any value dropped (market cap included, as the stored layout has
    always done). ``with_next_time`` keeps ``next_<time_col>`` as well."""
    bars = bars.select(*keys, time_col, PRICE, "market_cap_usd", VOLUME)
    full = add_all_features(bars, keys, time_col, block_rows, with_next_time)
    cols = [*keys, time_col, *[c for c in FEATURE_TABLE_COLUMNS if c not in ("series_id", "datetime")]]
    extra = [f"next_{time_col}"] if with_next_time else []
    return drop_incomplete(full.select(*cols, *extra), cols)
