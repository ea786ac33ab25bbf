"""Stored bar history: reading it and reducing it to one row per series and time.

The store is append-only and written by many load runs, so it holds exact
repeats and corrected copies of the same point. :func:`latest_bars` keeps one
row per (series, time): the one written last (``loaded_at``), then by the
larger ``ingest_batch``, then the larger price with missing prices losing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null
from tickwise.schemas import BAR_HISTORY_SCHEMA, BARS_SCHEMA, VALUE_COLUMNS


def read_bar_history(spark: SparkSession, path: str) -> DataFrame:
    """Scan the raw bar store with its declared schema."""
    return spark.read.schema(BAR_HISTORY_SCHEMA).parquet(path)


def missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or (name is None and "Path does not exist" in str(err))


def read_bar_history_or_empty(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_bar_history`, but a store that does not exist yet is an
    empty history. Any other read failure still raises."""
    try:
        return read_bar_history(spark, path)
    except AnalysisException as err:
        if missing_path(err):
            return spark.createDataFrame([], BAR_HISTORY_SCHEMA)
        raise


def latest_bars(
    raw: DataFrame,
    keep_loaded_at: bool = False,
    keep_batch: bool = False,
    values: Sequence[str] = VALUE_COLUMNS,
) -> DataFrame:
    """One row per (series_id, datetime) with the ``values`` columns, NaN
    turned into NULL.

    The winner is the row with the latest ``loaded_at``, then the larger
    ``ingest_batch``, then the larger price (a missing price loses). It is
    picked with a ``max`` over an ordered struct: a hash aggregate with
    map-side partial aggregation, so repeats of a point collapse before the
    shuffle and no sort is needed. Only the columns the winner rule and
    ``values`` need are read, so a price-only job does not scan market cap or
    volume.
    """
    values = list(values)
    carried = ["price_usd", *[c for c in values if c != "price_usd"]]
    clean = raw.select(
        "series_id",
        "datetime",
        *[nan_to_null(c).alias(c) for c in carried],
        "ingest_batch",
        "loaded_at",
    )
    order_key = F.struct(
        F.col("loaded_at").alias("loaded_at"),
        F.col("ingest_batch").alias("ingest_batch"),
        *[
            part
            for c in carried
            for part in (F.col(c).isNotNull().alias(f"has_{c}"), F.col(c).alias(c))
        ],
    )
    best = clean.groupBy("series_id", "datetime").agg(F.max(order_key).alias("w"))
    cols = [F.col("series_id"), F.col("datetime"), *[F.col(f"w.{c}").alias(c) for c in values]]
    if keep_loaded_at:
        cols.append(F.col("w.loaded_at").alias("loaded_at"))
    if keep_batch:
        cols.append(F.col("w.ingest_batch").alias("ingest_batch"))
    return best.select(*cols)


def load_bars(spark: SparkSession, path: str, values: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """The reduced bars of the store at ``path``."""
    return latest_bars(read_bar_history(spark, path), values=values)


def history_scan(spark: SparkSession, path: str) -> DataFrame:
    """Reduced bars with the ``loaded_at`` of each kept row; a store that does
    not exist yet gives an empty result with the same schema."""
    return latest_bars(read_bar_history_or_empty(spark, path), keep_loaded_at=True)


def empty_bars(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], BARS_SCHEMA)
