"""Feature jobs over the stored bar history, and the bars-from-lineitem entry
job.

Each job takes the Spark session and the folder holding the tables. The SQL
constants state the same results for DuckDB over the same tables (registered
as views under their table names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import features as feat
from tickwise.operators.series import latest_rows as take_latest
from tickwise.operators.series import sort_by_time as order_by_time
from tickwise.sources.bars import load_bars
from tickwise.sources.tables import read_table, table_path

# DuckDB: the stored bars reduced to one row per series and time.
LATEST_BARS_SQL = """
WITH raw AS (
  SELECT series_id, datetime,
         CASE WHEN isnan(price_usd) THEN NULL ELSE price_usd END AS price_usd,
         CASE WHEN isnan(market_cap_usd) THEN NULL ELSE market_cap_usd END AS market_cap_usd,
         CASE WHEN isnan(total_volume_usd) THEN NULL ELSE total_volume_usd END AS total_volume_usd,
         ingest_batch, loaded_at
  FROM bar_history
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY series_id, datetime
      ORDER BY loaded_at DESC, ingest_batch DESC, price_usd DESC NULLS LAST,
               market_cap_usd DESC NULLS LAST, total_volume_usd DESC NULLS LAST) AS rn
  FROM raw
)
SELECT series_id, datetime, price_usd, market_cap_usd, total_volume_usd, loaded_at
FROM ranked WHERE rn = 1
"""


def _frame(n: int) -> str:
    return f"(PARTITION BY series_id ORDER BY datetime ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _full(fn: str, c: str, n: int) -> str:
    return f"CASE WHEN count({c}) OVER {_frame(n)} = {n} THEN {fn}({c}) OVER {_frame(n)} END"


_W = "(PARTITION BY series_id ORDER BY datetime)"


def _features_sql(bars_cte: str) -> str:
    return f"""
WITH bars AS ({bars_cte}),
l1 AS (
  SELECT series_id, datetime, price_usd, market_cap_usd, total_volume_usd,
         price_usd / nullif(lag(price_usd, 1) OVER {_W}, 0) - 1 AS return_1d,
         price_usd / nullif(lag(price_usd, 3) OVER {_W}, 0) - 1 AS return_3d,
         price_usd / nullif(lag(price_usd, 7) OVER {_W}, 0) - 1 AS return_7d,
         price_usd / nullif(lag(price_usd, 14) OVER {_W}, 0) - 1 AS return_14d,
         {_full('avg', 'price_usd', 7)} AS ma_7d,
         {_full('avg', 'price_usd', 14)} AS ma_14d,
         {_full('avg', 'price_usd', 30)} AS ma_30d,
         {_full('avg', 'total_volume_usd', 7)} AS volume_ma_7d,
         CASE WHEN lead(price_usd, 1) OVER {_W} > price_usd THEN 1 ELSE 0 END AS direction
  FROM bars
), l2 AS (
  SELECT *,
         price_usd / nullif(ma_7d, 0) AS price_to_ma_7d,
         price_usd / nullif(ma_14d, 0) AS price_to_ma_14d,
         price_usd / nullif(ma_30d, 0) AS price_to_ma_30d,
         {_full('stddev_samp', 'return_1d', 7)} AS volatility_7d,
         {_full('stddev_samp', 'return_1d', 14)} AS volatility_14d,
         total_volume_usd / nullif(volume_ma_7d, 0) AS volume_ratio
  FROM l1
)
SELECT series_id, datetime, price_usd, market_cap_usd, total_volume_usd,
       return_1d, return_3d, return_7d, return_14d, ma_7d, ma_14d, ma_30d,
       price_to_ma_7d, price_to_ma_14d, price_to_ma_30d, volatility_7d, volatility_14d,
       volume_ma_7d, volume_ratio, CAST(direction AS INTEGER) AS direction
FROM l2
WHERE price_usd IS NOT NULL AND market_cap_usd IS NOT NULL AND total_volume_usd IS NOT NULL
  AND return_1d IS NOT NULL AND return_3d IS NOT NULL AND return_7d IS NOT NULL AND return_14d IS NOT NULL
  AND ma_7d IS NOT NULL AND ma_14d IS NOT NULL AND ma_30d IS NOT NULL
  AND price_to_ma_7d IS NOT NULL AND price_to_ma_14d IS NOT NULL AND price_to_ma_30d IS NOT NULL
  AND volatility_7d IS NOT NULL AND volatility_14d IS NOT NULL
  AND volume_ma_7d IS NOT NULL AND volume_ratio IS NOT NULL
"""


# DuckDB: the feature table of the stored bars.
FEATURE_TABLE_SQL = _features_sql(LATEST_BARS_SQL)

# DuckDB: daily bars per return flag from lineitem, with integer cents so that
# both engines sum exactly.
LINEITEM_BARS_SQL = """
SELECT l_returnflag AS series_id, CAST(l_shipdate AS TIMESTAMP) AS datetime,
       cents / 100 / nullif(qty, 0) AS price_usd, cents / nullif(qty, 0) * 1000 AS market_cap_usd,
       cents / 100 AS total_volume_usd
FROM (
  SELECT l_returnflag, l_shipdate,
         CAST(CAST(sum(CAST(round(l_extendedprice * 100) AS BIGINT)) AS BIGINT) AS DOUBLE) AS cents,
         sum(l_quantity) AS qty
  FROM lineitem WHERE l_returnflag IS NOT NULL AND l_shipdate IS NOT NULL
  GROUP BY l_returnflag, l_shipdate
)
"""

# DuckDB: the feature table of the lineitem bars.
LINEITEM_FEATURE_TABLE_SQL = _features_sql(LINEITEM_BARS_SQL)

# DuckDB: returns without filling missing prices.
RETURNS_SQL = f"""
WITH bars AS ({LATEST_BARS_SQL})
SELECT series_id, datetime, price_usd,
       price_usd / nullif(lag(price_usd, 1) OVER {_W}, 0) - 1 AS return_1d,
       price_usd / nullif(lag(price_usd, 3) OVER {_W}, 0) - 1 AS return_3d,
       price_usd / nullif(lag(price_usd, 7) OVER {_W}, 0) - 1 AS return_7d,
       price_usd / nullif(lag(price_usd, 14) OVER {_W}, 0) - 1 AS return_14d
FROM bars
"""

# DuckDB: returns after carrying the last known price forward.
RETURNS_FFILL_SQL = f"""
WITH bars AS ({LATEST_BARS_SQL}),
filled AS (
  SELECT *, last_value(price_usd IGNORE NULLS) OVER (
      PARTITION BY series_id ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM bars
)
SELECT series_id, datetime, price_usd,
       f / nullif(lag(f, 1) OVER {_W}, 0) - 1 AS return_1d,
       f / nullif(lag(f, 3) OVER {_W}, 0) - 1 AS return_3d,
       f / nullif(lag(f, 7) OVER {_W}, 0) - 1 AS return_7d,
       f / nullif(lag(f, 14) OVER {_W}, 0) - 1 AS return_14d
FROM filled
"""

# DuckDB: 7-, 14- and 30-row moving averages of price.
MOVING_AVERAGES_SQL = f"""
WITH bars AS ({LATEST_BARS_SQL})
SELECT series_id, datetime,
       {_full('avg', 'price_usd', 7)} AS ma_7d,
       {_full('avg', 'price_usd', 14)} AS ma_14d,
       {_full('avg', 'price_usd', 30)} AS ma_30d
FROM bars
"""

# DuckDB: price relative to its moving averages.
PRICE_TO_MA_SQL = f"""
WITH m AS ({MOVING_AVERAGES_SQL}), bars AS ({LATEST_BARS_SQL})
SELECT m.series_id, m.datetime,
       b.price_usd / nullif(ma_7d, 0) AS price_to_ma_7d,
       b.price_usd / nullif(ma_14d, 0) AS price_to_ma_14d,
       b.price_usd / nullif(ma_30d, 0) AS price_to_ma_30d
FROM m JOIN bars b USING (series_id, datetime)
"""

# DuckDB: rolling sample deviation of one-step returns.
ROLLING_VOLATILITY_SQL = f"""
WITH bars AS ({LATEST_BARS_SQL}),
r AS (SELECT series_id, datetime, price_usd / nullif(lag(price_usd, 1) OVER {_W}, 0) - 1 AS r FROM bars)
SELECT series_id, datetime,
       {_full('stddev_samp', 'r', 7)} AS volatility_7d,
       {_full('stddev_samp', 'r', 14)} AS volatility_14d
FROM r
"""

# DuckDB: 7-row mean volume and the volume ratio.
VOLUME_FEATURES_SQL = f"""
WITH bars AS ({LATEST_BARS_SQL}),
v AS (SELECT series_id, datetime, total_volume_usd, {_full('avg', 'total_volume_usd', 7)} AS volume_ma_7d FROM bars)
SELECT series_id, datetime, volume_ma_7d, total_volume_usd / nullif(volume_ma_7d, 0) AS volume_ratio FROM v
"""

# DuckDB: the next-move label.
DIRECTION_LABEL_SQL = f"""
WITH bars AS ({LATEST_BARS_SQL})
SELECT series_id, datetime, price_usd,
       CAST(CASE WHEN lead(price_usd, 1) OVER {_W} > price_usd THEN 1 ELSE 0 END AS INTEGER) AS direction
FROM bars
"""

# DuckDB: bars with every value present.
DROP_INCOMPLETE_SQL = f"""
WITH bars AS ({LATEST_BARS_SQL})
SELECT series_id, datetime, price_usd, market_cap_usd, total_volume_usd FROM bars
WHERE price_usd IS NOT NULL AND market_cap_usd IS NOT NULL AND total_volume_usd IS NOT NULL
"""

# DuckDB: each series' bars numbered by ascending time.
SORT_BY_TIME_SQL = f"""
WITH bars AS ({LATEST_BARS_SQL})
SELECT series_id, datetime, row_number() OVER {_W} AS row_no, price_usd FROM bars
ORDER BY series_id, datetime
"""

# DuckDB: the five latest bars of every series.
LATEST_ROWS_SQL = f"""
WITH bars AS ({LATEST_BARS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY datetime DESC) AS INTEGER) AS rank FROM bars)
SELECT series_id, datetime, price_usd, market_cap_usd, total_volume_usd, rank FROM r WHERE rank <= 5
"""


def bars_of(spark: SparkSession, data_dir: str, values=("price_usd", "market_cap_usd", "total_volume_usd")) -> DataFrame:
    """Reduced stored bars with the ``values`` columns."""
    return load_bars(spark, table_path(data_dir, "bar_history"), values)


def lineitem_bars(lineitem: DataFrame) -> DataFrame:
    """Daily bars per return flag: turnover in whole cents (summed as integers,
    so the sum does not depend on the order of addition), divided by the
    quantity shipped. Items without a flag or ship date belong to no bar."""
    cents = F.sum(F.round(F.col("l_extendedprice") * 100).cast("long")).cast("double")
    keyed = lineitem.filter(F.col("l_returnflag").isNotNull() & F.col("l_shipdate").isNotNull())
    daily = keyed.groupBy("l_returnflag", "l_shipdate").agg(
        cents.alias("cents"), F.sum("l_quantity").alias("qty")
    )
    return daily.select(
        F.col("l_returnflag").alias("series_id"),
        F.col("l_shipdate").cast("timestamp_ntz").alias("datetime"),
        F.try_divide(F.col("cents") / 100, F.col("qty")).alias("price_usd"),
        (F.try_divide(F.col("cents"), F.col("qty")) * 1000).alias("market_cap_usd"),
        (F.col("cents") / 100).alias("total_volume_usd"),
    )


def entry_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of daily bars built from lineitem, one series per
    return flag."""
    items = read_table(spark, data_dir, "lineitem").select(
        "l_returnflag", "l_shipdate", "l_extendedprice", "l_quantity"
    )
    return feat.feature_table(lineitem_bars(items))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature table over the stored bar history."""
    return feat.feature_table(bars_of(spark, data_dir))


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = bars_of(spark, data_dir, ["price_usd"])
    return feat.add_returns(bars)


def returns_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = bars_of(spark, data_dir, ["price_usd"])
    return feat.add_returns(bars, ffill=True)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = bars_of(spark, data_dir, ["price_usd"])
    out = feat.add_moving_averages(bars, with_ratio=False)
    return out.select("series_id", "datetime", "ma_7d", "ma_14d", "ma_30d")


def price_to_ma(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = bars_of(spark, data_dir, ["price_usd"])
    out = feat.add_moving_averages(bars)
    return out.select("series_id", "datetime", "price_to_ma_7d", "price_to_ma_14d", "price_to_ma_30d")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = bars_of(spark, data_dir, ["price_usd"])
    return feat.add_volatility(bars).select("series_id", "datetime", "volatility_7d", "volatility_14d")


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = bars_of(spark, data_dir, ["total_volume_usd"])
    return feat.add_volume_features(bars).select("series_id", "datetime", "volume_ma_7d", "volume_ratio")


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = bars_of(spark, data_dir, ["price_usd"])
    return feat.add_direction(bars)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.drop_incomplete(bars_of(spark, data_dir))


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = bars_of(spark, data_dir, ["price_usd"])
    return order_by_time(bars).select("series_id", "datetime", "row_no", "price_usd")


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return take_latest(bars_of(spark, data_dir), 5)
