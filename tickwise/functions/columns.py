"""Column-level building blocks shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so that
expressions stay inside whole-stage code generation; none of them runs Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN marks a missing value in the source data; Spark treats NaN as a
    number larger than any other, so turn it into SQL NULL on entry."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when either side is NULL or the divisor is 0.

    ``try_divide`` returns NULL for a zero divisor instead of raising under ANSI
    mode or producing infinity.
    """
    return F.try_divide(col(num), col(den))


def simple_return(price: str | Column, earlier: Column) -> Column:
    """``price / earlier - 1`` with the NULL rules of :func:`safe_ratio`."""
    return safe_ratio(price, earlier) - F.lit(1.0)


def trailing(w: WindowSpec, rows: int) -> WindowSpec:
    """The frame of the current row and the ``rows - 1`` rows before it."""
    return w.rowsBetween(-(rows - 1), Window.currentRow)


def full_window(fn, c: str | Column, w: WindowSpec, rows: int) -> Column:
    """Aggregate ``fn`` over a trailing frame of ``rows`` rows, but only when all
    of them exist and are non-null.

    Spark aggregates partial frames at the start of a series and skips NULLs,
    whereas a rolling statistic is only defined over a complete window.
    """
    frame = trailing(w, rows)
    return F.when(F.count(col(c)).over(frame) == rows, fn(col(c)).over(frame))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even, as Python's ``round`` does.

    ``rint`` rounds half to even on the scaled double; Spark's ``round`` would
    round half up instead (1/32 would give 0.0313 rather than 0.0312).
    """
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def utc_wall_clock(ts: str | Column) -> Column:
    """The wall-clock time of a timestamp in UTC, as ``timestamp_ntz``.

    Formatting a ``timestamp`` uses the session time zone; converting to the UTC
    wall clock first makes text output independent of that setting.
    """
    return F.convert_timezone(None, F.lit("UTC"), col(ts).cast("timestamp_ntz"))


def utc_text(ts: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS+00:00``, with ``.ffffff`` before the offset when the
    time is not a whole second."""
    wall = utc_wall_clock(ts)
    whole = F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
    micros = F.unix_micros(col(ts)) % F.lit(1_000_000)
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(whole, frac, F.lit("+00:00"))
