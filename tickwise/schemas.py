"""Declared schemas and fixed column lists.

Sources are read with these schemas rather than inferred ones, so a changed or
broken file fails at the scan instead of producing silently different types.
"""

from __future__ import annotations

from pyspark.sql import types as T

SERIES_KEYS = ("series_id",)
TIME_COL = "datetime"

VALUE_COLUMNS = ["price_usd", "market_cap_usd", "total_volume_usd"]

BAR_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("market_cap_usd", T.DoubleType()),
        T.StructField("total_volume_usd", T.DoubleType()),
        T.StructField("ingest_batch", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

BARS_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("market_cap_usd", T.DoubleType()),
        T.StructField("total_volume_usd", T.DoubleType()),
    ]
)

PAIRS = T.ArrayType(T.ArrayType(T.DoubleType()))

CHART_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("payload_seq", T.LongType()),
        T.StructField("requested_days", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("prices", PAIRS),
        T.StructField("market_caps", PAIRS),
        T.StructField("total_volumes", PAIRS),
    ]
)

API_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("vs_currency", T.StringType()),
        T.StructField("requested_days", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The body of a market-chart response: three arrays of [epoch ms, value] pairs.
# Pairs are read as doubles; JSON null stays null.
RESPONSE_BODY_SCHEMA = T.StructType(
    [
        T.StructField("prices", PAIRS),
        T.StructField("market_caps", PAIRS),
        T.StructField("total_volumes", PAIRS),
    ]
)

HISTORY_CSV_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("window_days", T.IntegerType()),
        T.StructField("test_size", T.DoubleType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("train_end", T.TimestampType()),
        T.StructField("baseline_f1", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField(
            "params",
            T.StructType(
                [
                    T.StructField("n_estimators", T.IntegerType()),
                    T.StructField("max_depth", T.IntegerType()),
                    T.StructField("min_samples_split", T.IntegerType()),
                    T.StructField("max_iter", T.IntegerType()),
                    T.StructField("random_state", T.IntegerType()),
                ]
            ),
        ),
    ]
)

SAVED_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("classifier", T.StringType()),
        T.StructField("means", T.ArrayType(T.DoubleType())),
        T.StructField("scales", T.ArrayType(T.DoubleType())),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
)

FOREST_TREES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("tree_no", T.IntegerType()),
        T.StructField("split_inputs", T.ArrayType(T.IntegerType())),
        T.StructField("thresholds", T.ArrayType(T.DoubleType())),
        T.StructField("leaf_up", T.ArrayType(T.DoubleType())),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("direction", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("prob_up", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

FEATURE_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
