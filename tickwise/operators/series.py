"""Ordered operations on many time series at once, without putting a whole
series into one task.

A series is the set of rows that share the key columns, ordered by a time
column. Row-based windows (``lag``, ``lead``, trailing frames) normally need a
``Window.partitionBy(keys)``, which sends every row of a series to one task; a
series that holds a large share of all rows would then dominate the job.

Here such windows run in *row blocks* instead:

1. :func:`series_blocks` cuts each series of more than ``block_rows`` rows between two
   days into blocks of about that many, and copies the days that hold the ``lookback``
   rows before each block and the ``lookahead`` rows after it into the block as context.
   The cuts come from counts per day of the long series only, and there are few of them,
   so they are broadcast; a shorter series is one block.
2. :func:`blocked_windows` evaluates the window expressions per (series, block), and
   keeps each row only in its home block. Results equal those of a plain per-series
   window as long as no expression looks further than ``lookback`` rows back or
   ``lookahead`` rows ahead.

:func:`number_rows` gives every row its exact 1-based position in its series. Positions
come from per-(series, day) counts, a prefix sum over those small counts, and a
``row_number`` inside each (series, day). No step here orders a whole series in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Rows per block for windowed series work. Large enough that the copied context
# rows are a negligible overhead, small enough that one block is a modest task.
DEFAULT_BLOCK_ROWS = 200_000

ROW_NO = "_row_no"
BLOCK = "_block"
HOME = "_home"


def _keys(keys: Sequence[str]) -> list[str]:
    return list(keys)


def series_window(keys: Sequence[str], *order: str | Column) -> WindowSpec:
    spec = Window.partitionBy(*_keys(keys)) if keys else Window.partitionBy()
    return spec.orderBy(*order)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak: Sequence[str | Column] = (),
    out: str = ROW_NO,
    plain: bool = False,
    period: str = "day",
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its series by ascending
    ``time_col`` (then ``tiebreak``). Key and time columns must be non-null.

    ``plain`` asks for one ``row_number`` per series, in one task. Otherwise:

    A ``row_number`` inside each (series, calendar day) gives the position
    within the day; per-(series, day) counts, a hash aggregate that reads
    only the key columns, give each day's starting offset through a prefix
    sum over one small row per day; a join on (series, day) adds the two. The
    largest sort is one day of one series, and the join keeps the existing
    partitioning of the rows (or broadcasts the small offsets).

    ``period`` names a longer unit than the day ("week", "month"). Where a day holds few
    rows there are nearly as many counts as rows, and a longer unit needs fewer.
    """
    keys = _keys(keys)
    if plain:
        w = series_window(keys, F.col(time_col), *tiebreak)
        return df.withColumn(out, F.row_number().over(w).cast("long"))
    parts = [*keys, "_day"]
    first_day = F.to_date(F.col(time_col)) if period == "day" else F.trunc(F.col(time_col), period)
    with_day = df.withColumn("_day", first_day)
    in_day = with_day.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*parts).orderBy(F.col(time_col), *tiebreak))
    )
    offsets = (
        with_day.groupBy(*parts)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_start",
            F.coalesce(
                F.sum("_n").over(series_window(keys, "_day").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .drop("_n")
    )
    numbered = in_day.join(offsets, parts, "inner")
    return numbered.withColumn(out, (F.col("_start") + F.col("_rn")).cast("long")).drop("_day", "_rn", "_start")


def _long_series_blocks(
    df: DataFrame, keys: list[str], time_col: str, lookback: int, lookahead: int, block_rows: int
) -> DataFrame:
    """The blocks of every series of more than ``block_rows`` rows: ``_since`` and
    ``_until`` are the first and last day whose rows the block needs, ``_first`` and
    ``_next`` its own first day and that of the block after it."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > block_rows)
    days = (
        df.join(F.broadcast(sizes.drop("_rows")), keys, "left_semi")
        .groupBy(*keys, F.to_date(time_col).alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    before = F.sum("_n").over(series_window(keys, "_day").rowsBetween(Window.unboundedPreceding, -1))
    starts = days.select(*keys, "_day", F.coalesce(before, F.lit(0)).alias("_start"))
    by_start = series_window(keys, "_start")
    back = F.max("_day").over(by_start.rangeBetween(Window.unboundedPreceding, -lookback))
    ahead = F.max("_day").over(by_start.rangeBetween(0, lookahead - 1)) if lookahead else F.date_sub("_day", 1)
    blocks = (
        starts.select(
            *keys, "_day", F.floor(F.col("_start") / block_rows).alias(BLOCK), back.alias("_back"), ahead.alias("_ahead")
        )
        .groupBy(*keys, BLOCK)
        .agg(F.min("_day").alias("_first"), F.min_by("_back", "_day").alias("_since"), F.min("_ahead").alias("_ahead"))
    )
    by_block = series_window(keys, BLOCK)
    return blocks.select(
        *keys,
        BLOCK,
        "_first",
        F.coalesce("_since", F.min("_first").over(by_block)).alias("_since"),
        F.lead("_first").over(by_block).alias("_next"),
        F.lead("_ahead").over(by_block).alias("_until"),
    )


def series_blocks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: int,
    lookahead: int = 0,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``df`` with :data:`BLOCK`, numbers of blocks of about ``block_rows`` consecutive
    rows of a series, which end with a day. Rows that other blocks need as context appear
    there again; :data:`HOME` is true in a row's own block only. Rows without a key or
    time are left out."""
    keys = _keys(keys)
    rows = df.dropna(subset=[*keys, time_col])
    blocks = _long_series_blocks(rows, keys, time_col, lookback, lookahead, block_rows)
    blocks = F.broadcast(blocks.withColumnsRenamed({key: f"_of_{key}" for key in keys}))
    day = F.col("_day")
    needed = (day >= F.col("_since")) & (F.col("_until").isNull() | (day <= F.col("_until")))
    for key in keys:
        needed &= F.col(key) == F.col(f"_of_{key}")
    home = (day >= F.col("_first")) & (F.col("_next").isNull() | (day < F.col("_next")))
    return rows.withColumn("_day", F.to_date(time_col)).join(blocks, needed, "left").select(
        *df.columns, F.coalesce(BLOCK, F.lit(0)).alias(BLOCK), F.coalesce(home, F.lit(True)).alias(HOME)
    )


def _numbered_blocks(df: DataFrame, lookback: int, lookahead: int, block_rows: int) -> DataFrame:
    """Like :func:`series_blocks`, for rows that carry :data:`ROW_NO`."""
    pos = (F.col(ROW_NO) - 1) % block_rows
    home = F.floor((F.col(ROW_NO) - 1) / block_rows)
    targets = [home]
    if lookback > 0:
        targets.append(F.when(pos >= block_rows - lookback, home + 1))
    if lookahead > 0:
        targets.append(F.when((pos < lookahead) & (home > 0), home - 1))
    spread = df.withColumn(BLOCK, F.explode(F.array_compact(F.array(*targets))))
    return spread.withColumn(HOME, F.col(BLOCK) == home)


def blocked_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    build: Callable[[DataFrame, WindowSpec], DataFrame],
    lookback: int,
    lookahead: int = 0,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
    numbered: bool = False,
) -> DataFrame:
    """Evaluate ``build(df, w)`` where ``w`` orders each series by time, running
    it per block of about ``block_rows`` rows rather than per series.

    ``build`` may use ``lag`` up to ``lookback``, ``lead`` up to ``lookahead``
    and trailing frames of up to ``lookback + 1`` rows over ``w``. Only
    ``block_rows=None`` asks for plain per-series windows.
    ``numbered`` says that ``df`` already carries :data:`ROW_NO`, which then gives the blocks.
    """
    keys = _keys(keys)
    if block_rows is None:
        return build(df, series_window(keys, time_col))
    if block_rows <= lookback + lookahead:
        raise ValueError("block_rows must exceed lookback + lookahead")
    if numbered:
        spread = _numbered_blocks(df, lookback, lookahead, block_rows)
    else:
        spread = series_blocks(df, keys, time_col, lookback, lookahead, block_rows)
    w = Window.partitionBy(*keys, BLOCK).orderBy(time_col)
    return build(spread, w).filter(HOME).drop(BLOCK, HOME)


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``out``: ``value``, or when it is NULL the latest earlier non-null
    ``value`` of the series (NULL before the first one).

    ``df`` must carry :data:`ROW_NO`. The look-back is unbounded, so it cannot
    use context copies: each block fills from its own rows, and a block that
    starts with NULLs takes the last value of the nearest earlier block that
    has one, found over a small per-block summary.
    """
    keys = _keys(keys)
    blk = F.floor((F.col(ROW_NO) - 1) / F.lit(block_rows))
    rows = df.withColumn("_fblock", blk)
    summary = (
        rows.groupBy(*keys, "_fblock")
        .agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(ROW_NO))).alias("_last"))
        .withColumn(
            "_carry",
            F.last("_last", ignorenulls=True).over(
                series_window(keys, "_fblock").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("_last")
    )
    w = Window.partitionBy(*keys, "_fblock").orderBy(ROW_NO).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("_within", F.last(F.col(value), ignorenulls=True).over(w))
    joined = within.join(summary, [*keys, "_fblock"], "inner")
    return joined.withColumn(out, F.coalesce("_within", "_carry")).drop("_fblock", "_within", "_carry")


def sort_by_time(bars: DataFrame, keys: Sequence[str] = ("series_id",), time_col: str = "datetime") -> DataFrame:
    """Number each series' rows by ascending time and order the output by
    series, then time. The global sort is a range-partitioned sort, so it
    spreads one large series over many tasks."""
    keys = _keys(keys)
    numbered = number_rows(bars, keys, time_col, out="row_no")
    return numbered.orderBy(*keys, time_col)


def latest_rows(
    df: DataFrame,
    n: int,
    keys: Sequence[str] = ("series_id",),
    time_col: str = "datetime",
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the ``n`` latest rows of each series with their rank (1 = latest).

    A ``row_number() <= n`` filter is planned as a window group limit, which
    also runs before the shuffle, so each task ships at most ``n`` rows per
    series.
    """
    w = series_window(keys, F.col(time_col).desc())
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
