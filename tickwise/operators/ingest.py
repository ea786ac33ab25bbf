"""From landed payloads to new bar rows, appended to a stored history.

The steps, each usable on its own:

* :func:`unnest_pairs` - one row per ``[ms, value]`` pair of each array;
* :func:`align_metrics` - price, cap and volume points of a payload matched on
  the exact millisecond (the rows of an inner equi-join, so a timestamp
  missing from any array disappears and repeats multiply);
* :func:`payload_rows` - the aligned rows as UTC bars, with the payload's
  series, sequence number and pair positions;
* :func:`payload_marks` / :func:`keep_newer` - a payload keeps only rows
  strictly later than its *mark*: the latest stored time of the series and
  every time in the series' earlier payloads. Stored rows are never corrected
  and gaps never back-filled;
* :func:`dedupe_keep_last` - one row per (series, time): the highest payload
  sequence, then the highest array positions.

Alignment is one hash aggregate on ``(payload_id, ms)``; the joins are
equi-joins of the series key against a per-series summary; adaptive execution broadcasts the
summary when its measured size allows and splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.schemas import VALUE_COLUMNS
from tickwise.sources.payloads import ARRAYS, distinct_payloads, has_all_arrays

POS_COLUMNS = {"price": "pos_price", "market_cap": "pos_cap", "total_volume": "pos_volume"}
VALUE_OF = {"price": "price_usd", "market_cap": "market_cap_usd", "total_volume": "total_volume_usd"}


def valid_payloads(payloads: DataFrame) -> DataFrame:
    """Distinct payloads with all three arrays present."""
    return distinct_payloads(payloads).filter(has_all_arrays())


_PAIRS = "array<array<double>>"


def explode_array(payloads: DataFrame, metric: str, ids: Sequence[str]) -> DataFrame:
    """One row per pair of one array: ``(*ids, metric, pos, ts_ms, value)``."""
    array = ARRAYS[metric]
    exploded = payloads.select(*ids, F.posexplode(array).alias("pos", "pair"))
    return exploded.select(
        *ids,
        F.lit(metric).alias("metric"),
        F.col("pos").cast("int").alias("pos"),
        F.try_element_at("pair", F.lit(1)).cast("long").alias("ts_ms"),
        F.try_element_at("pair", F.lit(2)).alias("value"),
    )


def _tag(metric: str):
    def tag(pair, i):
        return F.struct(F.lit(metric).alias("metric"), i.alias("pos"), pair.alias("pair"))

    return tag


def unnest_pairs(payloads: DataFrame, ids: Sequence[str] = ("payload_id", "series_id")) -> DataFrame:
    """One row per pair of each of the three arrays:
    ``(*ids, metric, pos, ts_ms, value)``. Empty or NULL arrays give no rows.

    The three arrays are tagged and unnested in one generator, so each payload
    is read (and, for raw responses, decoded) once. The generator is the outer
    form followed by a filter on its output: an inner generator would make
    the optimizer add a non-empty-array filter below it, and that filter
    would repeat the array expressions.
    """
    tagged = F.concat(
        *[
            F.transform(F.coalesce(F.col(array), F.array().cast(_PAIRS)), _tag(metric))
            for metric, array in ARRAYS.items()
        ]
    )
    exploded = payloads.select(*ids, F.inline_outer(tagged)).filter(F.col("metric").isNotNull())
    return exploded.select(
        *ids,
        "metric",
        F.col("pos").cast("int").alias("pos"),
        F.try_element_at("pair", F.lit(1)).cast("long").alias("ts_ms"),
        F.try_element_at("pair", F.lit(2)).alias("value"),
    )


def align_metrics(payloads: DataFrame, ids: Sequence[str] = ("payload_id",), id_key: str = "payload_id") -> DataFrame:
    """Match every price pair with every cap and volume pair of the same
    payload carrying exactly the same millisecond: the rows of an inner
    equi-join of the three arrays on ``(id_key, ms)``, so a millisecond
    missing from any array disappears and repeats multiply.

    Output: ``(*ids, ts_ms, price_usd, market_cap_usd, total_volume_usd,
    pos_price, pos_cap, pos_volume)``. ``ids`` must include ``id_key``, the
    payload identity; the others are constant within a payload.

    The payloads are read (and raw responses decoded) once: the three arrays
    are unnested together, and one hash aggregate per ``(id_key, ms)``, with
    partial aggregation, gathers each array's ``(pos, value)`` entries at that
    millisecond. Unnesting the three lists then yields exactly the join's
    rows. A group holds the points of one fetched response at one
    millisecond, a handful at most.
    """
    ids = list(ids)
    carried = [c for c in ids if c != id_key]
    points = unnest_pairs(payloads, ids).filter(F.col("ts_ms").isNotNull())
    entry = F.struct("pos", "value")
    at_ms = points.groupBy(id_key, "ts_ms").agg(
        *[F.any_value(c).alias(c) for c in carried],
        *[F.collect_list(F.when(F.col("metric") == m, entry)).alias(f"_{m}") for m in ARRAYS],
    )
    rows = at_ms
    for m in ARRAYS:
        rows = rows.withColumn(f"_{m}", F.explode(f"_{m}"))
    return rows.select(
        *ids,
        "ts_ms",
        *[F.col(f"_{m}.value").alias(VALUE_OF[m]) for m in ARRAYS],
        *[F.col(f"_{m}.pos").alias(POS_COLUMNS[m]) for m in ARRAYS],
    )


def payload_rows(payloads: DataFrame) -> DataFrame:
    """Valid distinct payloads turned into aligned bar rows:
    ``series_id, payload_id, payload_seq, datetime, price_usd, market_cap_usd,
    total_volume_usd, pos_price, pos_cap, pos_volume``."""
    valid = valid_payloads(payloads)
    aligned = align_metrics(valid, ids=("payload_id", "series_id", "payload_seq"))
    return aligned.select(
        "series_id",
        "payload_id",
        "payload_seq",
        F.timestamp_millis("ts_ms").alias("datetime"),
        *VALUE_COLUMNS,
        "pos_price",
        "pos_cap",
        "pos_volume",
    )


def aligned_row_counts(payloads: DataFrame) -> DataFrame:
    """Per distinct payload, how many bar rows alignment yields: the sum over
    timestamps of (prices at it) x (caps at it) x (volumes at it), computed from
    per-timestamp counts instead of materialising the products."""
    distinct = distinct_payloads(payloads)
    pairs = unnest_pairs(distinct.filter(has_all_arrays()), ids=("payload_id",)).filter(F.col("ts_ms").isNotNull())
    per_ts = pairs.groupBy("payload_id", "ts_ms").agg(
        *[F.count_if(F.col("metric") == m).alias(m) for m in ARRAYS]
    )
    product = F.col("price") * F.col("market_cap") * F.col("total_volume")
    return per_ts.groupBy("payload_id").agg(F.sum(product).cast("long").alias("n_rows"))


def stored_marks(history: DataFrame, keys: Sequence[str] = ("series_id",), time_col: str = "datetime") -> DataFrame:
    """The latest stored time per series (``mark``)."""
    return history.groupBy(*keys).agg(F.max(time_col).alias("mark"))


def keep_newer_than_stored(rows: DataFrame, marks: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Rows strictly later than their series' stored mark; a series without a
    mark keeps every row."""
    joined = rows.join(marks, list(keys), "left")
    return joined.filter(F.col("mark").isNull() | (F.col("datetime") > F.col("mark"))).drop("mark")


def payload_marks(
    rows: DataFrame,
    marks: DataFrame,
    order_col: str = "payload_seq",
    payload_key: str = "payload_id",
    keys: Sequence[str] = ("series_id",),
) -> DataFrame:
    """Per payload, the mark its rows must beat: the greatest of the series'
    stored mark and every row time of the series' payloads that come earlier
    in ``order_col`` (strictly lower values).

    Works on one summary row per payload (its latest row time), so the running
    maximum orders payloads, not points.
    """
    keys = list(keys)
    per_payload = rows.groupBy(*keys, payload_key, order_col).agg(F.max("datetime").alias("_payload_max"))
    if dict(per_payload.dtypes)[order_col] in ("timestamp", "timestamp_ntz"):
        w = Window.partitionBy(*keys).orderBy(order_col, payload_key).rowsBetween(Window.unboundedPreceding, -1)
        running = per_payload.withColumn("_earlier", F.max("_payload_max").over(w))
    else:
        running = _earlier_in_blocks(per_payload, keys, order_col)
    with_stored = running.join(marks, keys, "left")
    return with_stored.select(
        payload_key,
        F.greatest(F.col("mark"), F.col("_earlier")).alias("payload_mark"),
    )


# Consecutive sequence numbers per block of the running payload maximum.
SEQ_BLOCK = 4096


def _earlier_in_blocks(per_payload: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Add ``_earlier``: the greatest ``_payload_max`` among the series'
    payloads with a strictly lower ``order_col``.

    Sequence numbers are cut into blocks of SEQ_BLOCK consecutive values, so a
    series with very many payloads is not ordered in one task: the maximum of
    every earlier block comes from a hash aggregate and a running maximum over
    one row per block, the rest from a running maximum inside the payload's
    own block.
    """
    blocked = per_payload.withColumn("_blk", F.floor(F.col(order_col) / F.lit(SEQ_BLOCK)).cast("long"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    running = blocked.withColumn("_in_block", F.max("_payload_max").over(inside))
    per_block = blocked.groupBy(*keys, "_blk").agg(F.max("_payload_max").alias("_block_max"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.select(*keys, "_blk", F.max("_block_max").over(before).alias("_prior_blocks"))
    joined = running.join(prior, [*keys, "_blk"], "inner")
    return joined.withColumn("_earlier", F.greatest("_in_block", "_prior_blocks")).drop(
        "_blk", "_in_block", "_prior_blocks"
    )


def keep_newer(rows: DataFrame, marks: DataFrame, payload_key: str = "payload_id") -> DataFrame:
    """Rows strictly later than their payload's mark (no mark keeps all)."""
    joined = rows.join(marks, payload_key, "left")
    return joined.filter(
        F.col("payload_mark").isNull() | (F.col("datetime") > F.col("payload_mark"))
    ).drop("payload_mark")


def dedupe_keep_last(
    rows: DataFrame,
    order: Sequence[str] = ("payload_seq", "pos_price", "pos_cap", "pos_volume"),
    keys: Sequence[str] = ("series_id", "datetime"),
    carry: Sequence[str] = (*VALUE_COLUMNS, "payload_id"),
) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``order`` tuple.

    A hash aggregate of ``max(struct(order..., carry...))``: repeats collapse
    map-side and no sort is needed.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry])).alias("_w")
    picked = rows.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in (*order, *carry)])


def append_batch(stored: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Stored rows then new rows, matched by column name, tagged with
    ``source``; nothing is merged or removed."""
    s = stored.select(*cols).withColumn("source", F.lit("stored"))
    n = new.select(*cols).withColumn("source", F.lit("new"))
    return s.unionByName(n)


def new_rows_after_marks(rows: DataFrame, history: DataFrame, order_col: str = "payload_seq", payload_key: str = "payload_id") -> DataFrame:
    """Aligned payload rows that an incremental ingest keeps, before repeated
    timestamps are merged."""
    marks = stored_marks(history)
    pm = payload_marks(rows, marks, order_col=order_col, payload_key=payload_key)
    return keep_newer(rows, pm, payload_key=payload_key)


def merge_new_rows(
    history: DataFrame,
    kept: DataFrame,
    order: Sequence[str] = ("payload_seq", "pos_price", "pos_cap", "pos_volume"),
) -> DataFrame:
    """The merged history: stored bars (``is_new`` false) and one kept row per
    new (series, time) (``is_new`` true). Kept rows are later than every stored
    time of their series, so the two parts never share a key."""
    newest = dedupe_keep_last(kept, order=order, carry=VALUE_COLUMNS)
    cols = ["series_id", "datetime", *VALUE_COLUMNS]
    return history.select(*cols).withColumn("is_new", F.lit(False)).unionByName(
        newest.select(*cols).withColumn("is_new", F.lit(True))
    )


def stored_series(history: DataFrame) -> DataFrame:
    """Per series: the latest stored time (``previous_latest``) and ``stored_rows``."""
    return history.groupBy("series_id").agg(
        F.max("datetime").alias("previous_latest"), F.count(F.lit(1)).alias("stored_rows")
    )


def ingest_summary(
    history: DataFrame, kept: DataFrame, offered: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Per series that has bars or is ``offered`` (rows with a ``series_id``, one
    or more for each valid payload, even an empty one): the previous latest stored time, stored rows, kept payload
    rows (repeated timestamps counted each time) and the total after merging.
    ``stored`` is :func:`stored_series` of the history, where the caller has it already."""
    stored = stored_series(history) if stored is None else stored
    added = kept.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("new_rows"), F.count_distinct("datetime").alias("new_distinct")
    )
    added = added.join(offered.select("series_id").distinct(), "series_id", "right")
    both = stored.join(added, "series_id", "full")
    return both.select(
        "series_id",
        "previous_latest",
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
        F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows"),
        (F.coalesce("stored_rows", F.lit(0)) + F.coalesce("new_distinct", F.lit(0))).cast("long").alias("total_rows"),
    )
