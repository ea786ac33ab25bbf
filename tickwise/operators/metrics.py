"""Classification metrics of scored rows, per group (a training run, or a
series).

All metrics come from one confusion-count aggregate per group: a hash
aggregate with partial aggregation, so a group with many rows is combined from
per-task partial counts rather than collected in one place. F1 is that of the
up class (label 1); any 0/0 ratio is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import round_half_even

LABEL = "direction"
PREDICTION = "prediction"

F1_FLOOR = 0.60
F1_DROP_THRESHOLD = 0.05
# Added to the baseline in the relative drop so that a zero baseline does not
# divide by zero and an exact 5% drop stays below the threshold.
DROP_EPSILON = 1e-9


def scored_rows(predictions: DataFrame) -> DataFrame:
    """Logged predictions with exact repeats counted once and unscored rows
    (NULL prediction) left out."""
    return predictions.dropDuplicates().filter(F.col(PREDICTION).isNotNull())


def confusion_counts(
    scored: DataFrame,
    group: Sequence[str],
    label: str = LABEL,
    prediction: str = PREDICTION,
    carry: Sequence[str] = (),
) -> DataFrame:
    """``tp, fp, fn, tn`` per group (class 1 is positive); ``carry`` columns
    are constant within a group and kept with ``any_value``."""
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*group).agg(
        *[F.any_value(c).alias(c) for c in carry],
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def f1_from_counts(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> Column:
    """Unrounded class-1 F1, ``2TP / (2TP + FP + FN)``, 0 when undefined."""
    num = F.col(tp) * 2
    den = F.col(tp) * 2 + F.col(fp) + F.col(fn)
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def rounded_f1(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> Column:
    """Class-1 F1 rounded to 4 decimals, ties to even."""
    return round_half_even(f1_from_counts(tp, fp, fn), 4)


def f1_scores(
    scored: DataFrame,
    group: Sequence[str],
    carry: Sequence[str] = (),
    label: str = LABEL,
    prediction: str = PREDICTION,
) -> DataFrame:
    """Per group: ``f1_score`` (4 decimals) and ``n_scored``."""
    counts = confusion_counts(scored, group, label, prediction, carry)
    return counts.select(
        *group,
        *carry,
        rounded_f1().alias("f1_score"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("long").alias("n_scored"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(
    scored: DataFrame, group: Sequence[str], label: str = LABEL, prediction: str = PREDICTION
) -> DataFrame:
    """Precision, recall, F1 and support per class seen among labels or
    predictions, then 'accuracy', 'macro avg' and 'weighted avg' rows; one
    row per (group, label). Not rounded."""
    counts = confusion_counts(scored, group, label, prediction)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    # class 1: hits tp, predicted tp+fp, labelled tp+fn; class 0: hits tn,
    # predicted tn+fn, labelled tn+fp.
    per_class = {
        1: (tp, tp + fp, tp + fn),
        0: (tn, tn + fn, tn + fp),
    }
    stats = {}
    for c, (hit, pred, sup) in per_class.items():
        prec = _ratio(hit, pred)
        rec = _ratio(hit, sup)
        f1 = _ratio(prec * 2 * rec, prec + rec)
        seen = (pred + sup) > 0
        stats[c] = (prec, rec, f1, sup, seen)
    n_seen = sum(F.when(stats[c][4], 1).otherwise(0) for c in (0, 1))

    def mean(i: int) -> Column:
        total = sum(F.when(stats[c][4], stats[c][i]).otherwise(0.0) for c in (0, 1))
        return _ratio(total, n_seen)

    def weighted(i: int) -> Column:
        total = sum(F.when(stats[c][4], stats[c][i] * stats[c][3]).otherwise(0.0) for c in (0, 1))
        return _ratio(total, n)

    def row(name: str, prec, rec, f1, sup, keep) -> Column:
        return F.when(
            keep,
            F.struct(
                F.lit(name).alias("label"),
                prec.cast("double").alias("precision"),
                rec.cast("double").alias("recall"),
                f1.cast("double").alias("f1"),
                sup.cast("long").alias("support"),
            ),
        )

    rows = F.array_compact(
        F.array(
            *[row(str(c), *stats[c][:4], stats[c][4]) for c in (0, 1)],
            row("accuracy", F.lit(None), F.lit(None), _ratio(tp + tn, n), n, F.lit(True)),
            row("macro avg", mean(0), mean(1), mean(2), n, F.lit(True)),
            row("weighted avg", weighted(0), weighted(1), weighted(2), n, F.lit(True)),
        )
    )
    return counts.select(*group, F.inline(rows))


def f1_floor_flags(scores: DataFrame, floor: float = F1_FLOOR) -> DataFrame:
    """``f1_floor``: true when ``f1_score`` is strictly below ``floor``."""
    return scores.withColumn("f1_floor", F.col("f1_score") < F.lit(floor))


def relative_drop(baseline: str | Column, current: str | Column) -> Column:
    b = F.col(baseline) if isinstance(baseline, str) else baseline
    c = F.col(current) if isinstance(current, str) else current
    return (b - c) / (b + F.lit(DROP_EPSILON))


def f1_drop_flags(scores: DataFrame, threshold: float = F1_DROP_THRESHOLD) -> DataFrame:
    """``drop`` relative to ``baseline_f1`` and ``f1_drop`` when it exceeds
    ``threshold`` strictly; a missing baseline never fires."""
    with_drop = scores.withColumn("drop", relative_drop("baseline_f1", "f1_score"))
    return with_drop.withColumn("f1_drop", F.coalesce(F.col("drop") > F.lit(threshold), F.lit(False)))
