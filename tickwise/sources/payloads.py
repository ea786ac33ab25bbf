"""Landed market-chart payloads.

A payload is one fetched response, already decoded into three arrays of
``[epoch milliseconds, value]`` pairs: prices, market caps and total volumes.
Landing can repeat a payload (same ``payload_id``); those rows are copies and
count once. A payload with a NULL array is invalid: it yields no bars and is
reported, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import CHART_PAYLOAD_SCHEMA

ARRAYS = {"price": "prices", "market_cap": "market_caps", "total_volume": "total_volumes"}

OK = "ok"
EMPTY = "empty"
MISSING_ARRAY = "missing_array"


def read_chart_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed payloads with their declared schema."""
    return spark.read.schema(CHART_PAYLOAD_SCHEMA).parquet(path)


def distinct_payloads(payloads: DataFrame, key: str = "payload_id") -> DataFrame:
    """One row per payload; repeated landings are exact copies."""
    return payloads.dropDuplicates([key])


def nullable_size(c: str) -> Column:
    """Array length, NULL for a NULL array."""
    return F.when(F.col(c).isNotNull(), F.size(c))


def has_all_arrays(arrays: tuple[str, ...] = tuple(ARRAYS.values())) -> Column:
    cond = None
    for a in arrays:
        term = F.col(a).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def payload_verdict(arrays: tuple[str, ...] = tuple(ARRAYS.values())) -> Column:
    """'missing_array' when an array is NULL, 'empty' when all are empty, else
    'ok'. NULL values inside pairs do not matter."""
    all_empty = None
    for a in arrays:
        term = F.size(a) == 0
        all_empty = term if all_empty is None else all_empty & term
    return (
        F.when(~has_all_arrays(arrays), F.lit(MISSING_ARRAY))
        .when(all_empty, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )


def scan_payloads(payloads: DataFrame, currency: str = "usd", days: int = 365) -> DataFrame:
    """Payloads quoted in ``currency`` and fetched within ``days`` days of the
    latest fetch in the table, inclusive: the landed equivalent of asking the
    market API for that currency and look-back.

    The latest fetch time is a scalar subquery: one partial aggregate, no join.
    """
    distinct = distinct_payloads(payloads)
    as_of = payloads.select(F.max("fetched_at")).scalar()
    quote = F.lower(F.substring_index(F.col("series_id"), ":", -1))
    kept = distinct.filter(quote == F.lit(currency.lower())).filter(
        F.col("fetched_at") >= as_of - F.make_dt_interval(days=F.lit(days))
    )
    return kept.select(
        "payload_id",
        "series_id",
        "payload_seq",
        "fetched_at",
        nullable_size("prices").alias("n_prices"),
        nullable_size("market_caps").alias("n_caps"),
        nullable_size("total_volumes").alias("n_volumes"),
    )
