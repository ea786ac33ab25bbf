"""Scoring with models that training runs saved as plain arrays.

A saved model is a row: the scaler's means and deviations, and either regression
weights or a forest. Each tree is stored level by level, as the inputs and thresholds
of its splits and the shares of rises in its leaves. Spark brings the rows of each run
and its model together in blocks of bounded size, and NumPy walks a block's rows
through all trees at once. So any number of runs is scored in one pass, and no process
holds the models of all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.models.pipeline import LOGISTIC_REGRESSION, RANDOM_FOREST
from tickwise.operators.features import FEATURE_COLUMNS

INPUTS = len(FEATURE_COLUMNS)

# Rows of one run that one call scores.
BLOCK_ROWS = 20_000

# Pairs of a row and a tree that are walked together, few enough for a core's cache.
TOGETHER = 100_000


def _filled(array: str, size: int | Column) -> Column:
    return F.coalesce((F.size(array) == size) & F.forall(array, lambda x: x.isNotNull()), F.lit(False))


def complete_models(runs: DataFrame, saved: DataFrame, trees: DataFrame) -> DataFrame:
    """The saved models of ``runs`` that lack nothing: ``run_id``, ``classifier``,
    ``means``, ``scales``, ``weights`` and the trees one after another (null for a
    regression), as their numbers of ``splits`` and the joined ``split_inputs``,
    ``thresholds`` and ``leaf_up``.

    A forest needs as many trees as its run asked for, or all numbers up to its
    highest where the run doesn't say, each with one leaf more than splits.
    """
    whole = (
        _filled("thresholds", F.size("split_inputs"))
        & _filled("split_inputs", F.size("thresholds"))
        & _filled("leaf_up", F.size("thresholds") + 1)
    )
    forests = (
        trees.filter(whole)
        .dropDuplicates(["run_id", "tree_no"])
        .groupBy("run_id")
        .agg(
            F.max("tree_no").alias("_highest"),
            F.collect_list(F.struct("split_inputs", "thresholds", "leaf_up")).alias("forest"),
        )
    )
    asked = runs.select("run_id", F.col("params.n_estimators").alias("_asked"))
    models = saved.join(asked, "run_id").join(forests, "run_id", "left")
    scaler = _filled("means", INPUTS) & _filled("scales", INPUTS)
    regression = (F.col("classifier") == LOGISTIC_REGRESSION) & _filled("weights", INPUTS + 1)
    forest = (F.col("classifier") == RANDOM_FOREST) & (F.size("forest") == F.coalesce("_asked", "_highest"))
    trees = [F.flatten(f"forest.{part}").alias(part) for part in ("split_inputs", "thresholds", "leaf_up")]
    return models.filter(scaler & (regression | forest)).select(
        "run_id", "classifier", "means", "scales", "weights", F.transform("forest.thresholds", F.size).alias("splits"), *trees
    )


def _scaled(rows: pa.Table, model: dict) -> np.ndarray:
    """The inputs, numbered from 1, as deviations from their training means; 0 for an
    input that was constant in training. Place 0 stands for numbers without an input."""
    z = np.full((len(rows), INPUTS + 1), np.nan)
    for i, (name, mean, scale) in enumerate(zip(FEATURE_COLUMNS, model["means"], model["scales"]), 1):
        z[:, i] = (rows[name].cast(pa.float64()).fill_null(mean).to_numpy() - mean) / scale if scale else 0.0
    return z


def _neutral(z: np.ndarray, place: int) -> np.ndarray:
    """The scaled inputs with the one at ``place`` held at its training mean, 0."""
    held = z.copy()
    held[:, place] = 0.0
    return held


def above(values: np.ndarray, limit) -> np.ndarray:
    """``values > limit``, where NaN is above every number, as in Spark."""
    return ~(values <= limit)


def _leaf_shares(z: np.ndarray, model: dict, trees: np.ndarray) -> np.ndarray:
    """The share of rises in the leaf that each row reaches in each of ``trees``: from
    split i on to node 2i if the tested input is at most the threshold, else to 2i + 1."""
    inputs = np.where((model["split_inputs"] > 0) & (model["split_inputs"] <= INPUTS), model["split_inputs"], 0)
    splits = model["splits"][trees]
    start = (np.cumsum(model["splits"]) - model["splits"])[trees]
    rows = np.arange(len(z))[:, None]
    node = np.ones((len(z), len(trees)), dtype=np.int64)
    while (inner := node <= splits).any():
        at = np.where(inner, start + node - 1, 0)
        right = above(z[rows, inputs[at]], model["thresholds"][at])
        node = np.where(inner, 2 * node + right, node)
    return model["leaf_up"][start + trees + node - splits - 1]


def _forest_up(z: np.ndarray, model: dict, held: Sequence[int]) -> np.ndarray:
    trees = np.arange(len(model["splits"]))
    tree_of = np.repeat(trees, model["splits"])
    whole = _leaf_shares(z, model, trees)
    up = [whole.mean(axis=1)]
    for place in held:
        # Trees that don't test the input lead to the same leaves without it.
        testing = np.unique(tree_of[model["split_inputs"] == place])
        without = whole.copy()
        without[:, testing] = _leaf_shares(_neutral(z, place), model, testing)
        up.append(without.mean(axis=1))
    return np.stack(up)


def _regression_up(z: np.ndarray, model: dict) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-(model["weights"][0] + z[:, 1:] @ model["weights"][1:])))


def probabilities_up(rows: pa.Table, model: dict, held: Sequence[int] = ()) -> np.ndarray:
    """The probability of a rise for each row under ``model``; below it, once for each
    input numbered in ``held``, the same with that input at its training mean."""
    z = _scaled(rows, model)
    if model["classifier"] == LOGISTIC_REGRESSION:
        return np.stack([_regression_up(x, model) for x in (z, *[_neutral(z, place) for place in held])])
    step = max(1, TOGETHER // len(model["splits"]))
    return np.concatenate([_forest_up(z[i : i + step], model, held) for i in range(0, len(z), step)], axis=1)


def _as_arrays(models: pa.Table) -> Iterator[dict]:
    for place in range(len(models)):
        row = {name: models[name][place] for name in models.column_names}
        yield {k: v.values.to_numpy() if isinstance(v, pa.ListScalar) and v.is_valid else v.as_py() for k, v in row.items()}


def with_models(
    rows: DataFrame, models: DataFrame, score: Callable[[pa.Table, dict], pa.Table], schema: T.StructType | str
) -> DataFrame:
    """What ``score`` returns for the ``rows`` of each run and its model, called with at
    most about :data:`BLOCK_ROWS` of them. Models travel to their rows through a shuffle.
    Scoring takes long for the few bytes of a row, so blocks are dealt over an explicit
    number of tasks, which adaptive execution doesn't merge."""
    sizes = rows.groupBy("run_id").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("_blocks"))
    sizes = sizes.join(models.select("run_id").distinct(), "run_id", "left_semi")
    block = F.pmod(F.xxhash64(*rows.columns), F.col("_blocks")).cast("int")
    dealt = rows.join(sizes, "run_id").select(*rows.columns, block.alias("_block"))
    blocks = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    spread = models.hint("merge").join(sizes, "run_id").select(*models.columns, blocks.alias("_block"))

    def score_block(part: pa.Table, saved: pa.Table) -> pa.Table:
        scored = [score(part.drop_columns("_block"), model) for model in _as_arrays(saved)] if len(part) else []
        return pa.concat_tables(scored) if scored else pa.table({})

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(parts, "run_id", "_block")
    return dealt.groupBy("run_id", "_block").cogroup(spread.groupBy("run_id", "_block")).applyInArrow(score_block, schema)


def _score(rows: pa.Table, model: dict) -> pa.Table:
    (up,) = probabilities_up(rows, model)
    return rows.append_column("prob_up", pa.array(up)).append_column("prediction", pa.array(above(up, 0.5).astype(np.int32)))


def score_saved(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``rows`` (``run_id``, the ten inputs and others) with ``prob_up`` and
    ``prediction`` of their run's model."""
    schema = [*rows.schema, T.StructField("prob_up", T.DoubleType()), T.StructField("prediction", T.IntegerType())]
    return with_models(rows, models, _score, T.StructType(schema))
