"""Whitening embeddings: directions of equal variance, without correlation.

Entries are rounded down to multiples of 1/64, so that sums over vectors are exact
whatever their order. Repeated vectors count once in the fit, else a group of copies
would bend the directions. Spark forms the covariance from one partial matrix a task;
only that matrix, whose size follows the dimensions and not the rows, reaches the
driver, where :mod:`tickwise.llm.spectrum` finds its leading eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.spectrum import leading_eigenpairs
from tickwise.session import checkpointed

STEPS = 64
OFFSET = 1_000_000

#: Entries from here on have no exact multiple of 1/64 in a double.
TOO_LARGE = 2.0**46

#: Components with less than this share of the variance are rounding errors.
LEAST_SHARE = 1e-12

_LONG = 2.0**63


def rounded(vector: Column | str) -> Column:
    """The entries as whole numbers of steps, shifted by OFFSET; null unless all
    are finite numbers within range."""
    column = F.col(vector) if isinstance(vector, str) else vector
    entries = column.cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < TOO_LARGE, F.lit(False)))
    steps = F.transform(entries, lambda c: F.floor(c * STEPS).cast("bigint") + OFFSET)
    return F.when(usable & (F.size(entries) > 0), steps)


def _matrix(lists: pa.Array, dimensions: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


@dataclass
class Whitening:
    """A fitted transform: how many different vectors it was fitted on, their sums,
    and the unit eigenvectors of their covariance with its eigenvalues."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    covariance: np.ndarray

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """``steps - sums / n``, subtracting the whole part first to keep digits."""
        whole = self.sums // self.n
        return (steps - whole) - (self.sums - whole * self.n) / self.n

    @property
    def scaled(self) -> np.ndarray:
        return self.vectors / np.sqrt(self.values)

    @property
    def explained(self) -> np.ndarray:
        return self.values / np.trace(self.covariance)

    @property
    def identity_error(self) -> float:
        """How far the whitened vectors' covariance is from the identity."""
        whitened = self.scaled.T @ self.covariance @ self.scaled
        return float(np.max(np.abs(whitened - np.eye(len(self.values)))))

    def deviations(self, steps: np.ndarray) -> pa.Array:
        """Sum over dimensions of ``(n * steps - sums) ** 2``; null if it exceeds a
        long."""
        whole = self.sums // self.n
        rest = self.sums - whole * self.n
        reach = ((float(self.n) * (steps - whole) - rest) ** 2).sum(axis=1)
        with np.errstate(over="ignore"):
            exact = ((self.n * (steps - whole) - rest) ** 2).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=reach >= _LONG * (1 - 1e-9))


def fit_whitening(steps: DataFrame, components: int) -> Whitening | None:
    """Fit on the different vectors of ``steps``, a table with the one column
    ``steps`` as :func:`rounded` returns it. Vectors of another length than most
    have are left out. None without two different vectors."""
    distinct = checkpointed(steps.filter("steps is not null").distinct(), "vectors")
    most = distinct.groupBy(F.size("steps").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if most is None or most["count"] < 2:
        return None
    dimensions, n = most["d"], most["count"]
    fitted = distinct.filter(F.size("steps") == dimensions)
    sums = fitted.select(F.posexplode("steps")).groupBy("pos").agg(F.sum("col").alias("s")).toPandas()
    sums = sums.sort_values("pos")["s"].to_numpy(np.int64)
    unfitted = Whitening(n, sums, np.zeros(0), np.zeros((dimensions, 0)), np.zeros((0, 0)))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            centred = unfitted.centred(_matrix(batch.column(0), dimensions))
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["products"])

    partial = fitted.mapInArrow(products, "products array<double>")
    cells = partial.select(F.posexplode("products")).groupBy("pos").agg(F.sum("col").alias("s")).toPandas()
    covariance = cells.sort_values("pos")["s"].to_numpy().reshape(dimensions, dimensions) / n
    covariance = (covariance + covariance.T) / 2
    values, vectors = leading_eigenpairs(covariance, components)
    kept = values > LEAST_SHARE * np.trace(covariance)
    return Whitening(n, sums, values[kept], vectors[:, kept], covariance)


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row for every usable row of ``vectors`` (``vec_id``, ``embedding``) and
    component, numbered from 1 by falling variance: ``vec_id``, ``component``, ``n``
    (different vectors in the fit), ``deviation`` (squared distance from their mean,
    times n squared, in steps; null if it exceeds a long), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``.

    Rows are left out whose vector is null or empty, has null, non-finite or huge
    entries, or another length than most. Copies get equal values, and columns
    besides the two are ignored. Directions without variance have no component, so
    tables without two different vectors give no rows.
    """
    spark = vectors.sparkSession
    steps = vectors.select("vec_id", rounded("embedding").alias("steps"))
    model = fit_whitening(steps.select("steps"), components)
    if model is None:
        schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    dimensions = len(model.sums)

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def transform(rows: pa.Array) -> pa.Array:
        matrix = _matrix(rows, dimensions)
        whitened = model.centred(matrix) @ model.scaled
        ends = np.arange(len(matrix) + 1, dtype=np.int32) * whitened.shape[1]
        lists = pa.ListArray.from_arrays(ends, whitened.ravel())
        return pa.StructArray.from_arrays([model.deviations(matrix), lists], ["deviation", "whitened"])

    usable = steps.filter(F.size("steps") == dimensions)
    out = usable.select("vec_id", transform("steps").alias("r"))
    out = out.select("vec_id", "r.deviation", F.posexplode("r.whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return out.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
