"""Training windows and splits over the feature table of the stored bars.

Each job takes the Spark session and the folder holding the tables. The SQL
constants state the same results for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import features as feat
from tickwise.operators import splits
from tickwise.plans.features import FEATURE_TABLE_SQL, bars_of
from tickwise.session import checkpointed, write_reports

_WINDOW = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
l AS (SELECT series_id, max(datetime) AS latest FROM f GROUP BY series_id)
SELECT f.*, l.latest, l.latest - INTERVAL (730 * 24) HOUR AS window_start
FROM f JOIN l USING (series_id)
WHERE f.datetime >= l.latest - INTERVAL (730 * 24) HOUR
"""

# DuckDB: feature rows of each series' last 730 calendar days.
TRAINING_WINDOW_SQL = f"SELECT series_id, datetime, direction, window_start FROM ({_WINDOW})"

# DuckDB: the ten model inputs as one array, for the window rows.
FEATURE_MATRIX_SQL = f"""
SELECT series_id, datetime,
       [return_1d, return_3d, return_7d, return_14d, price_to_ma_7d, price_to_ma_14d, price_to_ma_30d,
        volatility_7d, volatility_14d, volume_ratio]::DOUBLE[] AS features,
       direction
FROM ({_WINDOW})
"""

_SIZES = f"""
SELECT series_id, any_value(window_start) AS window_start, any_value(latest) AS latest,
       count(*) AS window_rows,
       CAST(floor(CAST(count(*) AS DOUBLE) * (CAST(1.0 AS DOUBLE) - CAST(0.2 AS DOUBLE))) AS BIGINT) AS train_size
FROM ({_WINDOW}) GROUP BY series_id
"""

# DuckDB: per-series window size and train/test sizes.
TRAINING_SPLIT_SQL = f"""
SELECT series_id, window_start, latest, CAST(window_rows AS BIGINT) AS window_rows,
       train_size, CAST(window_rows - train_size AS BIGINT) AS test_size
FROM ({_SIZES})
"""

# DuckDB: window rows tagged train or test in time order.
CHRONOLOGICAL_SPLIT_SQL = f"""
WITH w AS ({_WINDOW}), s AS ({_SIZES}),
n AS (SELECT series_id, datetime, row_number() OVER (PARTITION BY series_id ORDER BY datetime) AS k FROM w)
SELECT n.series_id, n.datetime, CASE WHEN n.k <= s.train_size THEN 'train' ELSE 'test' END AS split
FROM n JOIN s USING (series_id)
WHERE s.train_size > 0 AND s.window_rows - s.train_size > 0
"""


def features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_table(bars_of(spark, data_dir))


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written once to the checkpoint folder. The window
    and split jobs read it in several branches (the latest time per series,
    the join back, sizes, row positions); a copy spares recomputing the
    indicator windows for each."""
    return checkpointed(features_of(spark, data_dir), "feature-table")


def training_window(spark: SparkSession, data_dir: str) -> DataFrame:
    window = splits.training_window(stored_features(spark, data_dir))
    return window.select("series_id", "datetime", "direction", "window_start")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    window = splits.training_window(stored_features(spark, data_dir))
    return window.select("series_id", "datetime", splits.feature_vector().alias("features"), "direction")


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    window = splits.training_window(stored_features(spark, data_dir))
    sizes = splits.split_sizes(window)
    return sizes.select("series_id", "window_start", "latest", "window_rows", "train_size", "test_size")


def chronological_split(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Training and test rows of every series; series too short for both go to
    ``reports``/rejected_series."""
    window = splits.training_window(stored_features(spark, data_dir)).select(
        "series_id", "datetime", "window_start", "latest"
    )
    split = splits.chronological_split(window)
    write_reports(spark, reports, rejected_series=split.rejected)
    return split.rows.select("series_id", "datetime", "split")


def training_rows(spark: SparkSession, data_dir: str) -> splits.Split:
    """Split training rows (inputs, label, keys) of the stored bars."""
    return splits.training_rows(stored_features(spark, data_dir))

