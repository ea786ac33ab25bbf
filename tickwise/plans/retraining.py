"""Retraining that feeds itself: each decision reads the F1 that earlier fits left.

``retrain_cycle`` runs one cycle over the stored history: decide per series, refit the
pooled random forest on the series that fire, and record the new runs in a run store,
where the next cycle finds them. ``continuous_training_replay`` replays the past: it
walks through the retraining dates of every series in order and carries each series'
model in service from one date to the next. Series don't depend on each other, so all
dates of one rank are decided, fitted and scored together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import full_window, simple_return
from tickwise.models import pipeline as mp
from tickwise.operators import drift as dr
from tickwise.operators import features as feat
from tickwise.operators import metrics as m
from tickwise.operators import monitoring as mon
from tickwise.operators import splits
from tickwise.operators.series import ROW_NO, blocked_windows, number_rows
from tickwise.plans import audit
from tickwise.plans.evaluation import model_runs_of, runs_with_f1
from tickwise.plans.features import bars_of
from tickwise.plans.models import train_evaluate
from tickwise.plans.monitoring import decide_retrain
from tickwise.session import checkpointed, scratch_dir
from tickwise.sources.store import complete_folders

RECORDED_RUNS = (
    "series_id string, run_id long, trained_at timestamp, f1_score double, baseline_f1 double, algorithm string, "
    "window_days int, test_size double, model_path string"
)


class RunStore:
    """Runs recorded by past retraining cycles, one sub-folder per cycle. A cycle
    counts once its records are completely written; one that stopped before is
    repeated under the same number."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _cycles(self) -> list[str]:
        return complete_folders(self.spark, f"{self.path}/runs/cycle=*")

    def runs(self) -> DataFrame:
        if not (folders := self._cycles()):
            return self.spark.createDataFrame([], RECORDED_RUNS)
        return self.spark.read.schema(RECORDED_RUNS).parquet(*folders)

    def next_cycle(self) -> int:
        return 1 + max((int(folder.rpartition("=")[2]) for folder in self._cycles()), default=0)

    def model_path(self, cycle: int) -> str:
        return f"{self.path}/models/cycle={cycle}"

    def record(self, metrics: DataFrame, cycle: int) -> None:
        """One run per row of ``metrics`` (``series_id``, ``f1_score``). Its F1 is
        the baseline that the series' next decision compares against."""
        f1, path = F.col("f1_score"), F.lit(self.model_path(cycle))
        runs = metrics.select(
            "series_id",
            F.xxhash64("series_id", path).alias("run_id"),
            F.current_timestamp().alias("trained_at"),
            f1,
            f1.alias("baseline_f1"),
            F.lit(mp.RANDOM_FOREST).alias("algorithm"),
            F.lit(splits.WINDOW_DAYS).alias("window_days"),
            F.lit(splits.TEST_SIZE).alias("test_size"),
            path.alias("model_path"),
        )
        runs.write.mode("overwrite").parquet(f"{self.path}/runs/cycle={cycle}")


def run_retrain_cycle(runs_f1: DataFrame, features: DataFrame, store: RunStore) -> DataFrame:
    """Decide per series from its latest run, logged (``runs_f1``) or recorded in
    ``store``; refit the series that fire, save the model and record their runs.
    Nothing is fitted when no series fires."""
    columns = ["series_id", "run_id", "trained_at", "f1_score", "baseline_f1"]
    known = runs_f1.select(columns).unionByName(store.runs().select(columns))
    decision = checkpointed(decide_retrain(known, features), "retrain-decision")
    base = decision.select("series_id", "retrain", "triggers")
    firing = decision.filter("retrain").select("series_id")
    rows = checkpointed(splits.training_rows(features.join(firing, "series_id", "left_semi")).rows, "training-rows")
    if rows.isEmpty():
        return base.selectExpr("*", "null::bigint AS train_size", "null::bigint AS test_size", "null::double AS new_f1")
    cycle = store.next_cycle()
    metrics = checkpointed(train_evaluate(rows, mp.RANDOM_FOREST, store.model_path(cycle)).metrics, "new-runs")
    store.record(metrics, cycle)
    return base.join(metrics.withColumnRenamed("f1_score", "new_f1"), "series_id", "left").select(
        *base.columns, "train_size", "test_size", "new_f1"
    )


def retrain_cycle(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """One retraining cycle over the stored history. ``store`` is the folder of the
    run store, by default a fresh one; later cycles given the same folder go on from
    the runs that earlier ones recorded."""
    features = checkpointed(feat.feature_table(bars_of(spark, data_dir)), "feature-table")
    runs = RunStore(spark, store or scratch_dir(spark, "run-store"))
    return run_retrain_cycle(runs_with_f1(spark, data_dir), features, runs)


SPIKE, DRIFT_ROWS = mon.SPIKE_WINDOW, 90


def dated_rows(features: DataFrame) -> DataFrame:
    """Feature rows with their position in the series, the one-step return between
    rows (``_r``) and its deviation over the last rows (``_recent``)."""

    def build(d: DataFrame, w) -> DataFrame:
        d = d.withColumn("_r", simple_return("price_usd", F.lag("price_usd", 1).over(w)))
        return d.withColumn("_recent", full_window(F.stddev_samp, "_r", w, SPIKE))

    numbered = number_rows(features, ["series_id"], "datetime")
    return blocked_windows(numbered, ["series_id"], "datetime", build, lookback=SPIKE, numbered=True)


def checks_at_dates(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Per run that has feature rows up to its ``train_end``: how many (``n_rows``),
    the newest one's time, and whether volatility or daily returns had moved then.

    Rows are summed once, between one date and the next; running sums over these
    parts give the figures of all dates without reading a row again for each."""
    ends = runs.groupBy("series_id").agg(F.collect_set("train_end").alias("_ends"))
    until = F.array_min(F.filter("_ends", lambda end: end >= F.col("datetime"))).alias("_until")
    parts = (
        rows.join(ends, "series_id")
        .select("series_id", "datetime", "_r", "_recent", until)
        .groupBy("series_id", "_until")
        .agg(
            F.count("*").alias("n"),
            F.count("_r").alias("k"),
            F.coalesce(F.avg("_r"), F.lit(0.0)).alias("mean"),
            F.coalesce(F.var_pop("_r"), F.lit(0.0)).alias("spread"),
            F.max("datetime").alias("newest"),
            F.max_by("_recent", "datetime").alias("recent"),
        )
        .filter("_until is not null")
    )
    so_far = Window.partitionBy("series_id").orderBy("_until").rowsBetween(Window.unboundedPreceding, 0)
    k, total = F.sum("k").over(so_far), F.sum(F.expr("k * mean")).over(so_far)
    squares = F.sum(F.expr("k * (spread + mean * mean)")).over(so_far)
    long_term = F.when(k > 1, F.sqrt(F.greatest((squares - total * total / k) / (k - 1), F.lit(0.0))))
    states = parts.select(
        "series_id",
        "_until",
        F.sum("n").over(so_far).alias("n_rows"),
        "newest",
        F.coalesce(F.col("recent") > mon.SPIKE_MULTIPLIER * long_term, F.lit(False)).alias("volatility_spike"),
    )
    at_date = runs.join(states, "series_id").filter(F.col("_until") <= F.col("train_end"))
    latest = at_date.groupBy("run_id").agg(F.max_by(F.struct("n_rows", "newest", "volatility_spike"), "_until").alias("_s"))
    dated = checkpointed(runs.join(latest.select("run_id", "_s.*"), "run_id", "left"), "dates")
    window = F.explode(F.sequence(F.col("n_rows") - 2 * DRIFT_ROWS + 1, F.col("n_rows"))).alias(ROW_NO)
    wanted = dated.filter(F.col("n_rows") > 2 * DRIFT_ROWS).select("run_id", "series_id", "n_rows", window)
    side = F.when(F.col(ROW_NO) > F.col("n_rows") - DRIFT_ROWS, dr.CURRENT).otherwise(dr.REFERENCE)
    # The wanted rows are many more than the dates that Spark takes them for: no broadcast.
    samples = rows.join(wanted.hint("merge"), ["series_id", ROW_NO]).select("run_id", side.alias("side"), F.col("return_1d").alias("value"))
    drift = dr.ks_test(checkpointed(samples, "drift-samples"), ["run_id"], ranges=1)
    return dated.join(drift.select("run_id", F.col("drift").alias("feature_drift")), "run_id", "left").fillna(
        False, ["volatility_spike", "feature_drift"]
    )


def replay_training(runs: DataFrame, features: DataFrame, folder: str) -> DataFrame:
    """Replay the retraining dates ``runs`` (``run_id``, ``series_id``, ``trained_at``,
    ``train_end``, ``window_days``, ``test_size``) over ``features``, which carry
    ``next_datetime``. One row per run: the checks, F1 and baseline of the model in
    service at that date, whether a new one was fitted, and which serves afterwards.

    Rank after rank, every series' model in service scores the rows that arrived since
    its training, whose outcome is known by now; a new forest is fitted where a check
    fires or no model serves. Its F1 is the series' baseline until the next fit.
    Models and decisions of each rank are written to ``folder``, where the next rank
    reads them."""
    spark = runs.sparkSession
    rows = checkpointed(dated_rows(features), "dated-rows")
    rank = F.row_number().over(Window.partitionBy("series_id").orderBy("trained_at", "run_id"))
    dates = checkpointed(checks_at_dates(runs.withColumn("_rank", rank), rows), "checked-dates")
    state = spark.createDataFrame([], "series_id string, serving long, served_end timestamp, f1 double")
    models = spark.createDataFrame([], "run_id long, model binary")
    decided = []
    for number in range(1, (dates.agg(F.max("_rank")).first()[0] or 0) + 1):
        now = dates.filter(F.col("_rank") == number).join(state, "series_id", "left")
        arrived = rows.join(now.select("series_id", "serving", "served_end", "newest"), "series_id").filter(
            (F.col("datetime") > F.col("served_end")) & (F.col("datetime") < F.col("newest"))
        )
        current = audit.score_models(arrived.withColumn("run_id", F.col("serving")).withColumn("_at", F.col(ROW_NO)), models)
        now = now.join(current.withColumnsRenamed({"run_id": "serving", "f1_score": "current_f1"}), "serving", "left")
        now = m.f1_drop_flags(
            m.f1_floor_flags(now.withColumns({"f1_score": F.col("current_f1"), "baseline_f1": F.col("f1")}))
        ).fillna(False, ["f1_floor"])
        fired = F.array_compact(F.array(*[F.when(F.col(t), F.lit(t)) for t in mon.TRIGGERS]))
        now = checkpointed(now.withColumn("triggers", fired), "dated-decisions")

        due = now.filter((F.size("triggers") > 0) | F.col("serving").isNull())
        due = due.select("run_id", "series_id", "train_end", "window_days", "test_size", F.lit(mp.RANDOM_FOREST).alias("algorithm"))
        placed = audit.placed_rows(due, features)
        path = f"{folder}/models/rank={number}"
        audit.fit_models(placed).write.mode("overwrite").parquet(path)
        fitted = spark.read.parquet(path)
        new_f1 = audit.score_models(audit.held_out(placed), fitted).withColumnRenamed("f1_score", "_new_f1")
        new = fitted.select("run_id", F.lit(True).alias("refit")).join(new_f1, "run_id", "left")
        path = f"{folder}/decisions/rank={number}"
        after = now.join(new, "run_id", "left").withColumn("refit", F.coalesce("refit", F.lit(False)))
        after.withColumns(
            {
                "serving": F.when(F.col("refit"), F.col("run_id")).otherwise(F.col("serving")),
                "served_end": F.when(F.col("refit"), F.col("train_end")).otherwise(F.col("served_end")),
                "f1": F.when(F.col("refit"), F.col("_new_f1")).otherwise(F.col("f1")),
            }
        ).write.mode("overwrite").parquet(path)
        decided.append(path)
        state = spark.read.parquet(path).select(state.columns)
        models = models.unionByName(fitted)
    columns = ["run_id", "series_id", "volatility_spike", "feature_drift", "current_f1", "baseline_f1", "triggers", "refit"]
    if not decided:
        return spark.createDataFrame(
            [],
            "run_id long, series_id string, volatility_spike boolean, feature_drift boolean, current_f1 double, "
            "baseline_f1 double, triggers array<string>, refit boolean, serving_run_id long",
        )
    return spark.read.parquet(*decided).select(*columns, F.col("serving").alias("serving_run_id"))


def continuous_training_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How continuous training would have gone over the logged retraining dates."""
    runs = model_runs_of(spark, data_dir).dropDuplicates(["run_id"])
    runs = runs.select("run_id", "series_id", "trained_at", "train_end", "window_days", "test_size")
    features = checkpointed(feat.feature_table(bars_of(spark, data_dir), with_next_time=True), "feature-table")
    return replay_training(runs, features, scratch_dir(spark, "replay"))
