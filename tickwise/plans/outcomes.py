"""What became of logged forecasts: each is settled against the prices that really
followed, which may have arrived or been corrected after the run was scored.

The job takes the Spark session and the folder holding the tables. The SQL constant
states the same result for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import metrics as m
from tickwise.plans.features import LATEST_BARS_SQL
from tickwise.plans.ingest import DEDUPE_KEEP_LAST_SQL, dedupe_keep_last, history_scan
from tickwise.schemas import PREDICTIONS_SCHEMA
from tickwise.sources.tables import read_table

# DuckDB: outcome, F1 and earnings of every run's forecasts.
PREDICTION_OUTCOMES_SQL = f"""
WITH forecasts AS (
  SELECT run_id, series_id, datetime, direction, prediction FROM predictions WHERE prediction IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, series_id, datetime
                             ORDER BY scored_at DESC, prediction DESC, direction DESC) = 1
),
known AS (
  SELECT series_id, datetime, price_usd, 1 AS landed FROM ({DEDUPE_KEEP_LAST_SQL})
  UNION ALL SELECT series_id, datetime, price_usd, 0 FROM ({LATEST_BARS_SQL})
),
prices AS (
  SELECT series_id, datetime, arg_max(price_usd, landed) AS price FROM known
  WHERE isfinite(price_usd) AND price_usd > 0 GROUP BY ALL
),
settled AS (
  SELECT f.*, b.price / a.price AS growth, CASE WHEN b.price / a.price > 1 THEN 1 ELSE 0 END AS outcome
  FROM forecasts f
  JOIN prices a ON a.series_id = f.series_id AND a.datetime = f.datetime
  JOIN prices b ON b.series_id = f.series_id AND b.datetime = f.datetime + INTERVAL 24 HOUR
),
running AS (
  SELECT *, product(CASE WHEN prediction = 1 THEN growth ELSE 1 END) OVER (PARTITION BY run_id, series_id ORDER BY datetime) AS worth
  FROM settled
),
falls AS (
  SELECT *, 1 - worth / greatest(1, max(worth) OVER (PARTITION BY run_id, series_id ORDER BY datetime)) AS fall FROM running
),
results AS (
  SELECT run_id, series_id, count(*) AS n_settled, count(*) FILTER (outcome != direction) AS n_relabelled,
         2 * count(*) FILTER (outcome = 1 AND prediction = 1) AS hits,
         count(*) FILTER (outcome = 1) + count(*) FILTER (prediction = 1) AS ups,
         product(CASE WHEN prediction = 1 THEN growth ELSE 1 END) - 1 AS followed, product(growth) - 1 AS held, max(fall) AS worst_fall
  FROM falls GROUP BY ALL
)
SELECT f.run_id, f.series_id, f.n AS n_forecasts, coalesce(n_settled, 0) AS n_settled, coalesce(n_relabelled, 0) AS n_relabelled,
       CASE WHEN ups = 0 THEN 0 ELSE round_even(hits / ups, 4) END AS f1_score, followed, held, worst_fall
FROM (SELECT run_id, series_id, count(*) AS n FROM forecasts GROUP BY ALL) f
LEFT JOIN results r ON r.run_id IS NOT DISTINCT FROM f.run_id AND r.series_id = f.series_id
"""


def daily_growth(prices: DataFrame) -> DataFrame:
    """``growth`` of the price over the 24 hours after each (series_id, datetime)
    that has a price then and 24 hours later. ``prices`` has one ``price`` per
    series and time. Each price meets the earlier one in one shuffle."""
    day = F.expr("INTERVAL 24 HOURS")
    at = F.array(
        F.struct("datetime", F.col("price").alias("now"), F.lit(None).cast("double").alias("later")),
        F.struct((F.col("datetime") - day).alias("datetime"), F.lit(None).cast("double").alias("now"), F.col("price").alias("later")),
    )
    met = prices.select("series_id", F.inline(at)).groupBy("series_id", "datetime").agg(F.max("now").alias("now"), F.max("later").alias("later"))
    return met.filter("now is not null and later is not null").select("series_id", "datetime", (F.col("later") / F.col("now")).alias("growth"))


def _worst_fall(steps: Column) -> Column:
    """Largest relative fall of a running product below its highest value so far,
    which starts at 1. ``steps`` are its factors in order."""
    one = F.lit(1.0)
    start = F.struct(one.alias("worth"), one.alias("peak"), F.lit(0.0).alias("fall"))

    def step(state: Column, factor: Column) -> Column:
        worth = state["worth"] * factor
        peak = F.greatest(state["peak"], worth)
        return F.struct(worth.alias("worth"), peak.alias("peak"), F.greatest(state["fall"], 1 - worth / peak).alias("fall"))

    return F.aggregate(steps, start, step, lambda state: state["fall"])


def settle_forecasts(predictions: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per run and series: how many of its forecasts can be settled with
    ``prices`` (``series_id``, ``datetime``, ``price``), their F1 against the real
    outcome, what buying on every forecast rise would have earned (``followed``),
    what holding throughout would have (``held``), and the worst fall on the way.

    Of repeated forecasts the one scored last counts. A run forecasts each day once,
    so the ordered list of its settled days stays short however large the tables.
    """
    key = ["run_id", "series_id", "datetime"]
    last = F.max(F.struct("scored_at", "prediction", "direction")).alias("last")
    forecasts = predictions.filter("prediction is not null").groupBy(*key).agg(last).select(*key, "last.prediction", "last.direction")
    settled = forecasts.join(daily_growth(prices), ["series_id", "datetime"], "left").withColumn("outcome", (F.col("growth") > 1).cast("int"))

    up, rose = F.col("prediction") == 1, F.col("outcome") == 1
    day = F.when(F.col("growth").isNotNull(), F.struct("datetime", "growth", F.when(up, F.col("growth")).otherwise(1.0).alias("earned")))
    runs = settled.groupBy("run_id", "series_id").agg(
        F.count("*").alias("n_forecasts"),
        F.count("growth").alias("n_settled"),
        F.count_if(F.col("outcome") != F.col("direction")).alias("n_relabelled"),
        F.count_if(rose & up).alias("tp"),
        F.count_if(~rose & up).alias("fp"),
        F.count_if(rose & ~up).alias("fn"),
        F.array_sort(F.collect_list(day)).alias("days"),
    )
    product = lambda factors: F.aggregate(factors, F.lit(1.0), lambda total, x: total * x)
    results = {
        "f1_score": m.rounded_f1(),
        "followed": product(F.col("days.earned")) - 1,
        "held": product(F.col("days.growth")) - 1,
        "worst_fall": _worst_fall(F.col("days.earned")),
    }
    return runs.select(
        "run_id", "series_id", "n_forecasts", "n_settled", "n_relabelled", *(F.when(F.col("n_settled") > 0, x).alias(name) for name, x in results.items())
    )


def best_known_prices(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """One ``price`` per series and time: the provider's last landed one, else the
    stored one. Prices that are missing, infinite or not above 0 don't count."""
    each = landed.select("series_id", "datetime", F.lit(1).alias("rank"), F.col("price_usd").alias("price")).unionByName(
        stored.select("series_id", "datetime", F.lit(0).alias("rank"), F.col("price_usd").alias("price"))
    )
    sound = each.filter((F.col("price") > 0) & (F.col("price") < float("inf")))
    return sound.groupBy("series_id", "datetime").agg(F.max(F.struct("rank", "price"))["price"].alias("price"))


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome, F1 and earnings of every logged run's forecasts."""
    prices = best_known_prices(dedupe_keep_last(spark, data_dir), history_scan(spark, data_dir))
    return settle_forecasts(read_table(spark, data_dir, "predictions", PREDICTIONS_SCHEMA), prices)
