"""Drift of the whole market from stored daily summaries.

A summary is a quantile sketch (KLL) of one model input over all feature rows of
one day. Sketches merge, so any period is compared with any other without
reading its feature rows again. With :data:`SKETCH_K` a rank read from a sketch
is off by less than 0.001 with 99 percent certainty, whatever the values are;
samples that fit into the sketch are exact.

:class:`DaySummaries` keeps the summaries in a folder, one sub-folder for each
refresh, named after the latest load batch that it saw. A refresh reads only the
feature rows of days that later batches may have changed. One that stops halfway
leaves a folder that nobody reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickwise.operators.drift import CURRENT, REFERENCE, running_counts, value_counts
from tickwise.operators.features import FEATURE_COLUMNS, feature_lookback
from tickwise.operators.series import blocked_windows
from tickwise.session import checkpointed
from tickwise.sources.store import complete_folders

SKETCH_K = 4096
REFERENCE_DAYS = 730

# Evenly spaced quantiles that stand for a sample when two are compared.
POINTS = 1000


def changed_days(raw: DataFrame, after: int) -> DataFrame:
    """Days (``day``) on which load batches later than ``after`` may have changed
    a model input: those of the bars they wrote and of the rows whose windows
    reach back to these."""
    bars = raw.groupBy("series_id", "datetime").agg(F.max("ingest_batch").alias("batch"))
    back = feature_lookback()

    def build(d: DataFrame, w: WindowSpec) -> DataFrame:
        return d.withColumn("latest", F.max("batch").over(w.rowsBetween(-back, 0)))

    touched = blocked_windows(bars, ["series_id"], "datetime", build, lookback=back).filter(F.col("latest") > after)
    return touched.select(F.to_date("datetime").alias("day")).distinct()


def _of_days(features: DataFrame, days: list[dt.date]) -> DataFrame:
    """Rows of the given days, as ranges of time that reach the file scan."""
    wanted = F.lit(False)
    step = dt.timedelta(days=1)
    first = None
    for day in sorted(days):
        first = first or day
        if day + step not in days:
            wanted |= (F.col("datetime") >= F.lit(first).cast("timestamp")) & (F.col("datetime") < F.lit(day + step).cast("timestamp"))
            first = None
    return features.filter(wanted)


def summarise_days(features: DataFrame) -> DataFrame:
    """``day``, ``feature`` and ``sketch`` of every model input."""
    sketches = [F.kll_sketch_agg_double(c, F.lit(SKETCH_K)).alias(c) for c in FEATURE_COLUMNS]
    daily = features.groupBy(F.to_date("datetime").alias("day")).agg(*sketches)
    return daily.unpivot("day", FEATURE_COLUMNS, "feature", "sketch")


class DaySummaries:
    """Daily summaries of a feature table, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _refreshes(self) -> dict[int, str]:
        return {int(p.rpartition("=")[2]): p for p in complete_folders(self.spark, f"{self.path}/batch=*")}

    def refresh(self, raw: DataFrame, features: DataFrame) -> int | None:
        """Summarise the days that load batches of ``raw`` changed since the last
        refresh, from ``features``, the feature table of these bars. Returns how
        many days that were, None for all at the first refresh."""
        newest = raw.agg(F.max("ingest_batch")).first()[0]
        seen = max(self._refreshes(), default=None)
        if newest is None or newest == seen:
            return 0
        days = None
        if seen is not None:
            # at most one row for each day of the calendar
            days = [r.day for r in changed_days(raw, seen).collect()]
            features = _of_days(features, set(days))
        found = summarise_days(features)
        # a row without a sketch tells that older summaries of the day don't count
        if days is not None:
            found = found.unionByName(
                self.spark.createDataFrame([(d, None, None) for d in days], "day date, feature string, sketch binary")
            )
        found.write.mode("overwrite").parquet(f"{self.path}/batch={newest}")
        return None if days is None else len(days)

    def read(self) -> DataFrame:
        """The current summaries: those of the last refresh of each day."""
        folders = self._refreshes().values()
        if not folders:
            return self.spark.createDataFrame([], "day date, feature string, sketch binary")
        stored = self.spark.read.option("basePath", self.path).parquet(*folders)
        latest = stored.groupBy("day").agg(F.max("batch").alias("batch"))
        return stored.join(latest, ["day", "batch"]).filter("sketch is not null").select("day", "feature", "sketch")


def _merged(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("month", "feature").agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_K)).alias("sketch"))


def monthly_drift(summaries: DataFrame, reference_days: int = REFERENCE_DAYS) -> DataFrame:
    """How far each input moved in every month against the ``reference_days``
    days (31 or more) before it: ``month``, ``feature``, exact sample sizes
    ``n_reference`` and ``n_current``, the largest gap between the two
    distribution functions (``statistic``) and both medians. Months without any
    earlier rows in reach are left out.

    Months are merged once. A reference sample is made of whole months and the
    single days of the month that it begins in, so no day is merged for each of
    the 24 months that need it.
    """
    months = checkpointed(_merged(summaries.withColumn("month", F.trunc("day", "month"))), "month-summaries")
    reach = F.date_add("month", reference_days)
    later = F.sequence(F.add_months("month", 1), reach, F.expr("interval 1 month"))
    whole = months.select(F.explode(later).alias("month"), "feature", "sketch")
    begun = summaries.select(
        F.trunc(F.date_add("day", reference_days), "month").alias("month"),
        F.date_add(F.trunc("day", "month"), reference_days).alias("covered"),
        "feature",
        "sketch",
    )
    pieces = whole.unionByName(begun.filter("month > covered").drop("covered"))
    reference = _merged(pieces.join(months.select("month", "feature"), ["month", "feature"], "left_semi"))
    both = checkpointed(
        reference.withColumnRenamed("sketch", REFERENCE).join(months.withColumnRenamed("sketch", CURRENT), ["month", "feature"]),
        "compared-months",
    )

    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    keys = ["month", "feature"]
    side = lambda name: both.select(*keys, F.lit(name).alias("side"), F.explode(F.kll_sketch_get_quantile_double(name, ranks)).alias("value"))
    counts = running_counts(value_counts(side(REFERENCE).unionByName(side(CURRENT)), keys), keys, ranges=1)
    gaps = counts.groupBy(*keys).agg((F.max(F.abs(F.col("A") - F.col("B"))) / POINTS).alias("statistic"))
    return both.join(gaps, keys).select(
        *keys,
        F.kll_sketch_get_n_double(REFERENCE).alias("n_reference"),
        F.kll_sketch_get_n_double(CURRENT).alias("n_current"),
        "statistic",
        F.kll_sketch_get_quantile_double(REFERENCE, F.lit(0.5)).alias("reference_median"),
        F.kll_sketch_get_quantile_double(CURRENT, F.lit(0.5)).alias("current_median"),
    )
