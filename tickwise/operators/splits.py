"""Training windows and chronological train/test splits per series.

The window is calendar time counted back from each series' latest feature
row, inclusive. The split is positional: the earlier ``floor(n * (1 -
test_size))`` rows train. Positions come from
:func:`tickwise.operators.series.number_rows`, and per-series figures from
hash aggregates joined back on the series key, so no step orders a whole
series in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.features import FEATURE_COLUMNS, LABEL
from tickwise.operators.series import ROW_NO, number_rows
from tickwise.schemas import SERIES_KEYS, TIME_COL

WINDOW_DAYS = 730
TEST_SIZE = 0.2


def training_window(
    features: DataFrame,
    window_days: int = WINDOW_DAYS,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
) -> DataFrame:
    """Rows with ``time >= latest - window_days x 24 h``, per series, plus
    ``window_start`` (the cut-off) and ``latest``."""
    keys = list(keys)
    latest = features.groupBy(*keys).agg(F.max(time_col).alias("latest"))
    cut = latest.withColumn("window_start", F.col("latest") - F.make_dt_interval(days=F.lit(window_days)))
    joined = features.join(cut, keys, "inner")
    return joined.filter(F.col(time_col) >= F.col("window_start"))


def train_size_expr(n: str, test_size: float):
    """``floor(n * (1 - test_size))`` with ``1 - test_size`` evaluated in
    binary floating point, as the split has always been computed (90 rows with
    0.3 held out give 62 training rows, not 63)."""
    keep = 1.0 - test_size
    return F.floor(F.col(n).cast("double") * F.lit(keep)).cast("long")


def split_sizes(window_rows: DataFrame, test_size: float = TEST_SIZE, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series: ``window_rows``, ``train_size``, ``test_size``, and the
    window's ``window_start`` and ``latest``."""
    keys = list(keys)
    sizes = window_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("window_rows"),
        F.first("window_start").alias("window_start"),
        F.first("latest").alias("latest"),
    )
    sizes = sizes.withColumn("train_size", train_size_expr("window_rows", test_size))
    return sizes.withColumn("test_size", F.col("window_rows") - F.col("train_size"))


@dataclass
class Split:
    """Window rows tagged 'train' or 'test', and the series left out because
    one side would be empty (with their sizes)."""

    rows: DataFrame
    rejected: DataFrame


def chronological_split(
    window_rows: DataFrame,
    test_size: float = TEST_SIZE,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
) -> Split:
    """Tag each window row 'train' or 'test' by its position in time order."""
    keys = list(keys)
    sizes = split_sizes(window_rows, test_size, keys).select(*keys, "window_rows", "train_size", "test_size")
    usable = (F.col("train_size") > 0) & (F.col("test_size") > 0)
    numbered = number_rows(window_rows, keys, time_col)
    tagged = numbered.join(sizes.filter(usable), keys, "inner").withColumn(
        "split", F.when(F.col(ROW_NO) <= F.col("train_size"), F.lit("train")).otherwise(F.lit("test"))
    )
    rows = tagged.drop(ROW_NO, "window_rows", "train_size", "test_size")
    return Split(rows=rows, rejected=sizes.filter(~usable))


def feature_vector(columns: Sequence[str] = FEATURE_COLUMNS):
    """The model inputs as an array of doubles, in model order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def training_rows(
    features: DataFrame,
    window_days: int = WINDOW_DAYS,
    test_size: float = TEST_SIZE,
    keys: Sequence[str] = SERIES_KEYS,
) -> Split:
    """Feature rows of each series' training window, split in time order; the
    inputs, label and keys only."""
    window = training_window(features, window_days, keys).select(
        *keys, TIME_COL, *FEATURE_COLUMNS, LABEL, "window_start", "latest"
    )
    split = chronological_split(window, test_size, keys)
    return Split(rows=split.rows.drop("window_start", "latest"), rejected=split.rejected)
