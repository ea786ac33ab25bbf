"""Direction models: MLlib pipelines of input assembly, standardization and a
classifier.

One model is fitted on the training rows of every series passed in (the ten
inputs are scale-free ratios, so series can share a model); splits, scores and
metrics stay per series.

Standardization uses the training rows only. MLlib's ``StandardScaler``
divides by the *sample* deviation, so its output is the population-standardized
input ``z`` times ``c = sqrt((n - 1) / n)`` for ``n`` training rows. The
logistic regression is defined on ``z``: minimize
``sum log(1 + exp(-y (b + w.z))) + 1/2 |w|^2`` with an unpenalized intercept.
MLlib minimizes ``1/n sum loss + regParam/2 |w'|^2`` over the scaler output,
so ``w = c w'`` and ``regParam = c^2 / n = (n - 1) / n^2`` give the same
minimizer; ``standardization=False`` keeps MLlib from rescaling again. Trees
do not depend on the scale factor.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.features import FEATURE_COLUMNS, LABEL

RANDOM_FOREST = "random_forest"
LOGISTIC_REGRESSION = "logistic_regression"
ALGORITHMS = (RANDOM_FOREST, LOGISTIC_REGRESSION)

ASSEMBLED = "_inputs"
SCALED = "_scaled"
TARGET = "_target"

# Forest settings: 100 trees on bootstrap samples, depth at most 10, 3 inputs
# tried per split, seed 42. A node may only be split when it holds at least 5
# rows; MLlib bounds child sizes instead, and 3 rows per child guarantees a
# split node holds at least 6.
FOREST = {"numTrees": 100, "maxDepth": 10, "minInstancesPerNode": 3, "featureSubsetStrategy": "3", "seed": 42}
MAX_ITER = 1000

# How the forest is grown, without effect on its trees: every row remembers the node it
# has reached in each tree, instead of walking down from the root again for each level.
# Trees are too shallow for checkpoints of these nodes to pay.
GROWING = {"cacheNodeIds": True, "checkpointInterval": -1}


def build_pipeline(algorithm: str, n_train: int) -> Pipeline:
    """Assembler, scaler and the named classifier. Any other name raises
    ``ValueError``."""
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol=ASSEMBLED, handleInvalid="error")
    scaler = StandardScaler(inputCol=ASSEMBLED, outputCol=SCALED, withMean=True, withStd=True)
    if algorithm == RANDOM_FOREST:
        clf = RandomForestClassifier(featuresCol=SCALED, labelCol=TARGET, bootstrap=True, **FOREST, **GROWING)
    elif algorithm == LOGISTIC_REGRESSION:
        clf = LogisticRegression(
            featuresCol=SCALED,
            labelCol=TARGET,
            regParam=(n_train - 1) / n_train**2,
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=MAX_ITER,
            tol=1e-12,
        )
    else:
        raise ValueError(f"unknown algorithm: {algorithm}")
    return Pipeline(stages=[assembler, scaler, clf])


@dataclass
class FittedModel:
    model: PipelineModel
    algorithm: str
    n_train: int

    @property
    def scale_factor(self) -> float:
        """``c``: scaler output = population z-score x ``c``."""
        n = self.n_train
        return math.sqrt((n - 1) / n) if n > 1 else 1.0


def fit(train: DataFrame, algorithm: str) -> FittedModel:
    """Fit the pipeline on ``train`` (rows with the ten inputs and the label).

    ``train`` should be materialised (checkpointed) by the caller: fitting
    scans it several times.
    """
    if algorithm not in ALGORITHMS:
        raise ValueError(f"unknown algorithm: {algorithm}")
    n = train.count()
    if n == 0:
        raise ValueError("no training rows")
    labelled = train.withColumn(TARGET, F.col(LABEL).cast("double"))
    model = build_pipeline(algorithm, n).fit(labelled)
    return FittedModel(model=model, algorithm=algorithm, n_train=n)


def fit_scaler(train: DataFrame) -> FittedModel:
    """Fit only the input assembly and standardization stages."""
    n = train.count()
    if n == 0:
        raise ValueError("no training rows")
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol=ASSEMBLED, handleInvalid="error")
    scaler = StandardScaler(inputCol=ASSEMBLED, outputCol=SCALED, withMean=True, withStd=True)
    model = Pipeline(stages=[assembler, scaler]).fit(train)
    return FittedModel(model=model, algorithm="scaler", n_train=n)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prob_up`` (probability of a rise) and ``prediction`` (0 or 1).
    Scoring is a narrow transformation: no shuffle."""
    out = model.transform(rows)
    out = out.withColumn("prob_up", vector_to_array("probability")[1]).withColumn(
        "prediction", F.col("prediction").cast("int")
    )
    return out.drop(ASSEMBLED, SCALED, "rawPrediction", "probability")


def standardized(fitted: FittedModel, rows: DataFrame) -> DataFrame:
    """Add ``z``: the ten inputs as population z-scores over the training
    rows, in model order (a constant input gives 0)."""
    scaler = fitted.model.stages[1]
    assembled = fitted.model.stages[0].transform(rows)
    c = 1.0 / fitted.scale_factor
    out = scaler.transform(assembled).withColumn(
        "z", F.transform(vector_to_array(SCALED), lambda v: v * F.lit(c))
    )
    return out.drop(ASSEMBLED, SCALED)


def logistic_terms(fitted: FittedModel) -> list[tuple[str, float]]:
    """``(term, coefficient)`` for the intercept and each input, as weights of
    the population z-scores."""
    lr = fitted.model.stages[-1]
    c = fitted.scale_factor
    terms = [("intercept", float(lr.intercept))]
    terms += [(name, float(w) * c) for name, w in zip(FEATURE_COLUMNS, lr.coefficients.toArray())]
    return terms


def save(fitted: FittedModel, path: str) -> None:
    fitted.model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
