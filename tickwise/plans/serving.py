"""Jobs over saved models: scoring logged runs again, watching the models in service
on points that arrived since, choosing which should serve, and what their inputs are
worth. None of them fits a model.

Each job takes the Spark session and the folder holding the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.models import saved
from tickwise.operators import features as feat
from tickwise.operators import metrics as m
from tickwise.operators.monitoring import current_runs
from tickwise.plans.audit import held_out_rows
from tickwise.plans.evaluation import model_runs_of
from tickwise.plans.features import bars_of
from tickwise.plans.ingest import incremental_ingest
from tickwise.schemas import FOREST_TREES_SCHEMA, SAVED_MODELS_SCHEMA
from tickwise.session import checkpointed, scratch_dir
from tickwise.sources.tables import read_table


@dataclass
class LoggedModels:
    """Training runs with a complete saved model, and these models."""

    runs: DataFrame
    models: DataFrame


def logged_models(spark: SparkSession, data_dir: str) -> LoggedModels:
    runs = model_runs_of(spark, data_dir).dropDuplicates(["run_id"])
    models = saved.complete_models(
        runs,
        read_table(spark, data_dir, "saved_models", SAVED_MODELS_SCHEMA),
        read_table(spark, data_dir, "forest_trees", FOREST_TREES_SCHEMA),
    )
    models = checkpointed(models, "saved-models")
    return LoggedModels(runs=runs.join(models.select("run_id"), "run_id", "left_semi"), models=models)


def rescore_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged run's hold-out rows, scored with the model that the run saved."""
    logged = logged_models(spark, data_dir)
    features = checkpointed(feat.feature_table(bars_of(spark, data_dir), with_next_time=True), "feature-table")
    scored = saved.score_saved(held_out_rows(logged.runs, features), logged.models)
    return scored.select("run_id", "series_id", "datetime", feat.LABEL, "prob_up", "prediction")


@dataclass
class CurrentRows:
    """Feature rows of the history with all landed points (``settled`` is false for
    each series' newest row, whose outcome is unknown), and, if asked for, those of the
    history as it was stored before."""

    rows: DataFrame
    stored: DataFrame | None = None


def current_rows(merged: DataFrame, with_stored: bool = True) -> CurrentRows:
    """Feature rows of ``merged``, bars flagged ``is_new`` where just appended.

    Merging takes a shuffle of the whole history, so the merged bars are written once for
    all that read them. The newest and the last stored time of each series are written
    too: Spark then knows how small they are before it plans the joins, and doesn't
    shuffle the feature rows for them."""
    merged = checkpointed(merged, "merged-history")
    features = checkpointed(feat.feature_table(merged, with_next_time=True), "feature-table")
    newest = checkpointed(features.groupBy("series_id").agg(F.max("datetime").alias("_newest")), "newest-times")
    rows = features.join(newest, "series_id").withColumn("settled", F.col("datetime") < F.col("_newest")).drop("_newest")
    if not with_stored:
        return CurrentRows(rows=rows)
    marks = merged.filter(~F.col("is_new")).groupBy("series_id").agg(F.max("datetime").alias("_mark"))
    stored = features.join(checkpointed(marks, "stored-times"), "series_id").filter(F.col("datetime") <= F.col("_mark"))
    known = F.when(F.col("next_datetime") <= F.col("_mark"), F.col("next_datetime"))
    return CurrentRows(rows=rows, stored=stored.withColumn("next_datetime", known).drop("_mark"))


def in_service(logged: LoggedModels) -> DataFrame:
    """The latest deployed run of each series (ties: the larger id)."""
    deployed = logged.runs.filter(F.col("status") == "deployed")
    return current_runs(deployed.drop("params"))


def watch_models(serving: DataFrame, models: DataFrame, current: CurrentRows) -> DataFrame:
    """One row per run in ``serving``: its class-1 F1 on the settled rows after its
    training (``n_live``, ``live_f1``), on its own hold-out rows (``baseline_f1``),
    and whether the first is below the floor or has dropped from the second. An F1
    over no rows is null, and flags that need it are false."""
    after = current.rows.filter("settled").join(serving.select("series_id", "run_id", "train_end"), "series_id")
    after = checkpointed(after.filter(F.col("datetime") > F.col("train_end")), "live-rows")
    live = saved.score_saved(after, models)
    live = m.f1_scores(live, ["run_id"]).select("run_id", F.col("f1_score").alias("live_f1"), F.col("n_scored").alias("n_live"))
    held_out = saved.score_saved(held_out_rows(serving, current.stored), models)
    baseline = m.f1_scores(held_out, ["run_id"]).select("run_id", F.col("f1_score").alias("baseline_f1"))
    both = serving.select("series_id", "run_id").join(live, "run_id", "left").join(baseline, "run_id", "left")
    return both.select(
        "series_id",
        "run_id",
        F.coalesce("n_live", F.lit(0)).cast("bigint").alias("n_live"),
        "live_f1",
        "baseline_f1",
        F.coalesce(F.col("live_f1") < m.F1_FLOOR, F.lit(False)).alias("f1_floor"),
        F.coalesce(m.relative_drop("baseline_f1", "live_f1") > m.F1_DROP_THRESHOLD, F.lit(False)).alias("f1_drop"),
    )


def live_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the model in service of each series does on points that arrived since."""
    logged = logged_models(spark, data_dir)
    current = current_rows(incremental_ingest(spark, data_dir))
    return watch_models(checkpointed(in_service(logged), "in-service"), logged.models, current)


def promote_models(logged: LoggedModels, current: CurrentRows) -> DataFrame:
    """Every deployed or candidate run with its F1 on the settled rows that no run of
    its series was trained on, and which one run of each series should ``serve``: the
    best, then the one in service, then the latest.

    The runs, the rows they are scored on and the results are each written once, since
    several steps read them."""
    runs = checkpointed(logged.runs.filter(F.col("status").isin("deployed", "candidate")), "contending-runs")
    seen = runs.groupBy("series_id").agg(F.max("train_end").alias("_seen"))
    unseen = current.rows.filter("settled").join(seen, "series_id").filter(F.col("datetime") > F.col("_seen"))
    unseen = checkpointed(unseen.select("series_id", "datetime", *feat.FEATURE_COLUMNS, feat.LABEL), "unseen-rows")
    scored = saved.score_saved(unseen.join(runs.select("series_id", "run_id"), "series_id"), logged.models)
    serving = in_service(logged).select("run_id", F.lit(True).alias("in_service"))
    contenders = runs.join(m.f1_scores(scored, ["run_id"]), "run_id", "left").join(serving, "run_id", "left")
    contenders = checkpointed(contenders.withColumn("in_service", F.coalesce("in_service", F.lit(False))), "contenders")
    order = F.struct(F.coalesce("f1_score", F.lit(-1.0)), "in_service", "trained_at", "run_id")
    best = contenders.groupBy("series_id").agg(F.max_by("run_id", order).alias("_best"))
    return contenders.join(best, "series_id").select(
        "run_id",
        "series_id",
        "in_service",
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_rows"),
        "f1_score",
        (F.col("run_id") == F.col("_best")).alias("serve"),
    )


def model_promotion(spark: SparkSession, data_dir: str, registry: str | None = None) -> DataFrame:
    """The contest of every series' saved models; ``registry`` (by default a fresh
    folder) gets one serving run per series."""
    current = current_rows(incremental_ingest(spark, data_dir), with_stored=False)
    contest = checkpointed(promote_models(logged_models(spark, data_dir), current), "promotion")
    chosen = contest.filter("serve").select("series_id", "run_id", F.current_timestamp().alias("chosen_at"))
    chosen.write.mode("overwrite").parquet(registry or scratch_dir(spark, "model-registry"))
    return contest


def _effects(rows: pa.Table, model: dict) -> pa.Table:
    """Counts over ``rows`` for every input: rises and falls predicted with and without
    it, flipped predictions, and the summed shifts of the probability."""
    whole, *without = saved.probabilities_up(rows, model, range(1, saved.INPUTS + 1))
    rose, up = rows[feat.LABEL].to_numpy() == 1, saved.above(whole, 0.5)
    effects = []
    for name, probability in zip(feat.FEATURE_COLUMNS, without):
        up_without = saved.above(probability, 0.5)
        effects.append({
            "run_id": rows["run_id"][0].as_py(),
            "series_id": rows["series_id"][0].as_py(),
            "input": name,
            "n_rows": len(rows),
            **{f"tp{end}": int((rose & ups).sum()) for end, ups in (("", up), ("_w", up_without))},
            **{f"fp{end}": int((~rose & ups).sum()) for end, ups in (("", up), ("_w", up_without))},
            **{f"fn{end}": int((rose & ~ups).sum()) for end, ups in (("", up), ("_w", up_without))},
            "n_flipped": int((up != up_without).sum()),
            "shift": float(np.abs(whole - probability).sum()),
        })
    return pa.Table.from_pylist(effects)


COUNTS = ["n_rows", "tp", "tp_w", "fp", "fp_w", "fn", "fn_w", "n_flipped"]


def measure_inputs(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Per run and input: class-1 F1 on ``rows`` as they are and with the input held
    at its training mean, how many predictions that flips, and by how much it shifts
    the probability on average."""
    schema = f"run_id long, series_id string, input string, {', '.join(f'{c} long' for c in COUNTS)}, shift double"
    rows = rows.select("run_id", "series_id", *feat.FEATURE_COLUMNS, feat.LABEL)
    effects = saved.with_models(rows, models, _effects, schema)
    totals = effects.groupBy("run_id", "series_id", "input").agg(*[F.sum(c).alias(c) for c in (*COUNTS, "shift")])
    return totals.select(
        "run_id",
        "series_id",
        "input",
        "n_rows",
        m.rounded_f1().alias("f1_score"),
        m.rounded_f1("tp_w", "fp_w", "fn_w").alias("f1_without"),
        "n_flipped",
        (F.col("shift") / F.col("n_rows")).alias("mean_shift"),
    )


def input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each input is worth to every saved model, on the run's hold-out rows."""
    logged = logged_models(spark, data_dir)
    features = checkpointed(feat.feature_table(bars_of(spark, data_dir), with_next_time=True), "feature-table")
    return measure_inputs(held_out_rows(logged.runs, features), logged.models)
