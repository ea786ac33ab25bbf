"""Ingestion jobs: landed payloads to bars, and bars appended to a stored
history.

Each job takes the Spark session and the folder holding the tables. Jobs that
write take a fresh folder under the session's checkpoint directory. The SQL
constants state the same results for DuckDB over the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import ingest as ing
from tickwise.plans.features import LATEST_BARS_SQL
from tickwise.schemas import VALUE_COLUMNS
from tickwise.session import checkpointed, scratch_dir, write_reports
from tickwise.sources.bars import latest_bars, load_bars, read_bar_history
from tickwise.sources.payloads import (
    distinct_payloads,
    payload_verdict,
    read_chart_payloads,
    scan_payloads,
)
from tickwise.sources.store import HistoryStore, read_history, write_history
from tickwise.sources.tables import table_path

# DuckDB: one row per landed payload.
DISTINCT_PAYLOADS_SQL = """
SELECT * FROM chart_payloads
QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY payload_id) = 1
"""

_VALID = f"""
SELECT * FROM ({DISTINCT_PAYLOADS_SQL})
WHERE prices IS NOT NULL AND market_caps IS NOT NULL AND total_volumes IS NOT NULL
"""


def _unnest_sql(array: str, metric: str, source: str) -> str:
    return f"""
SELECT payload_id, series_id, payload_seq, '{metric}' AS metric, CAST(i - 1 AS INTEGER) AS pos,
       CAST(trunc({array}[i][1]) AS BIGINT) AS ts_ms, {array}[i][2] AS value
FROM ({source}) s, unnest(generate_series(1, len({array}))) t(i)
"""


# DuckDB: one row per pair of each array of each valid payload.
PAYLOAD_UNNEST_SQL = f"""
SELECT payload_id, series_id, metric, pos, ts_ms, value FROM (
  {_unnest_sql('prices', 'price', _VALID)}
  UNION ALL {_unnest_sql('market_caps', 'market_cap', _VALID)}
  UNION ALL {_unnest_sql('total_volumes', 'total_volume', _VALID)}
)
"""

# DuckDB: price, cap and volume pairs matched on the exact millisecond.
ALIGN_METRICS_SQL = f"""
WITH p AS ({_unnest_sql('prices', 'price', _VALID)}),
     c AS ({_unnest_sql('market_caps', 'market_cap', _VALID)}),
     v AS ({_unnest_sql('total_volumes', 'total_volume', _VALID)})
SELECT p.payload_id, p.ts_ms, p.value AS price_usd, c.value AS market_cap_usd, v.value AS total_volume_usd,
       p.pos AS pos_price, c.pos AS pos_cap, v.pos AS pos_volume
FROM p JOIN c ON p.payload_id = c.payload_id AND p.ts_ms = c.ts_ms
       JOIN v ON p.payload_id = v.payload_id AND p.ts_ms = v.ts_ms
"""

# DuckDB: aligned payload rows as UTC bars.
PAYLOADS_TO_BARS_SQL = f"""
WITH p AS ({_unnest_sql('prices', 'price', _VALID)}),
     c AS ({_unnest_sql('market_caps', 'market_cap', _VALID)}),
     v AS ({_unnest_sql('total_volumes', 'total_volume', _VALID)})
SELECT p.series_id, p.payload_id, p.payload_seq,
       epoch_ms(p.ts_ms) AT TIME ZONE 'UTC' AS datetime,
       p.value AS price_usd, c.value AS market_cap_usd, v.value AS total_volume_usd,
       p.pos AS pos_price, c.pos AS pos_cap, v.pos AS pos_volume
FROM p JOIN c ON p.payload_id = c.payload_id AND p.ts_ms = c.ts_ms
       JOIN v ON p.payload_id = v.payload_id AND p.ts_ms = v.ts_ms
"""

# DuckDB: times of price points as UTC timestamps.
EPOCH_TO_TIMESTAMP_SQL = f"""
SELECT payload_id, pos, epoch_ms(ts_ms) AT TIME ZONE 'UTC' AS datetime
FROM ({_unnest_sql('prices', 'price', _VALID)})
"""

# DuckDB: payloads of one quote currency within the look-back.
PAYLOAD_SCAN_SQL = f"""
SELECT payload_id, series_id, payload_seq, fetched_at,
       CAST(len(prices) AS INTEGER) AS n_prices, CAST(len(market_caps) AS INTEGER) AS n_caps,
       CAST(len(total_volumes) AS INTEGER) AS n_volumes
FROM ({DISTINCT_PAYLOADS_SQL})
WHERE lower(split_part(series_id, ':', -1)) = 'usd'
  AND fetched_at >= (SELECT max(fetched_at) FROM chart_payloads) - INTERVAL 365 DAY
"""

# DuckDB: validity of each payload and how many bar rows it yields.
PAYLOAD_VALIDATION_SQL = f"""
WITH d AS ({DISTINCT_PAYLOADS_SQL}),
u AS (
  {_unnest_sql('prices', 'price', _VALID)}
  UNION ALL {_unnest_sql('market_caps', 'market_cap', _VALID)}
  UNION ALL {_unnest_sql('total_volumes', 'total_volume', _VALID)}
),
per_ts AS (
  SELECT payload_id, ts_ms,
         count(*) FILTER (WHERE metric = 'price') * count(*) FILTER (WHERE metric = 'market_cap')
         * count(*) FILTER (WHERE metric = 'total_volume') AS combos
  FROM u WHERE ts_ms IS NOT NULL GROUP BY payload_id, ts_ms
),
n AS (SELECT payload_id, CAST(sum(combos) AS BIGINT) AS n_rows FROM per_ts GROUP BY payload_id)
SELECT d.payload_id, d.series_id, d.payload_seq,
       CASE WHEN d.prices IS NULL OR d.market_caps IS NULL OR d.total_volumes IS NULL THEN 'missing_array'
            WHEN len(d.prices) = 0 AND len(d.market_caps) = 0 AND len(d.total_volumes) = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       CASE WHEN d.prices IS NULL OR d.market_caps IS NULL OR d.total_volumes IS NULL THEN 0
            ELSE coalesce(n.n_rows, 0) END AS n_rows
FROM d LEFT JOIN n USING (payload_id)
"""

_ROWS = f"({PAYLOADS_TO_BARS_SQL})"

# DuckDB: payload rows strictly later than the stored mark of their series.
NEWER_THAN_STORED_SQL = f"""
WITH marks AS (SELECT series_id, max(datetime) AS mark FROM bar_history GROUP BY series_id)
SELECT r.payload_id, r.series_id, r.datetime, r.price_usd, r.market_cap_usd, r.total_volume_usd,
       r.pos_price, r.pos_cap, r.pos_volume
FROM {_ROWS} r LEFT JOIN marks m USING (series_id)
WHERE m.mark IS NULL OR r.datetime > m.mark
"""

# DuckDB: stored bars followed by the newer payload rows.
APPEND_BATCH_SQL = f"""
SELECT series_id, datetime, price_usd, market_cap_usd, total_volume_usd, 'stored' AS source
FROM ({LATEST_BARS_SQL})
UNION ALL
SELECT series_id, datetime, price_usd, market_cap_usd, total_volume_usd, 'new' AS source
FROM ({NEWER_THAN_STORED_SQL})
"""

# DuckDB: the last arriving payload row per series and time.
DEDUPE_KEEP_LAST_SQL = f"""
SELECT series_id, datetime, price_usd, market_cap_usd, total_volume_usd, payload_id
FROM {_ROWS}
QUALIFY row_number() OVER (PARTITION BY series_id, datetime
                           ORDER BY payload_seq DESC, pos_price DESC, pos_cap DESC, pos_volume DESC) = 1
"""

_KEPT = f"""
WITH r AS {_ROWS},
marks AS (SELECT series_id, max(datetime) AS mark FROM bar_history GROUP BY series_id),
pmax AS (SELECT series_id, payload_id, payload_seq, max(datetime) AS pm FROM r GROUP BY ALL),
earlier AS (
  SELECT payload_id, series_id,
         max(pm) OVER (PARTITION BY series_id ORDER BY payload_seq
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS e
  FROM pmax
),
pmark AS (
  SELECT e.payload_id, CASE WHEN m.mark IS NULL THEN e.e WHEN e.e IS NULL THEN m.mark
                            ELSE greatest(m.mark, e.e) END AS payload_mark
  FROM earlier e LEFT JOIN marks m USING (series_id)
)
SELECT r.* FROM r JOIN pmark USING (payload_id)
WHERE pmark.payload_mark IS NULL OR r.datetime > pmark.payload_mark
"""

# DuckDB: the merged history after an incremental ingest.
INCREMENTAL_INGEST_SQL = f"""
WITH kept AS ({_KEPT}),
newest AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY series_id, datetime
                             ORDER BY payload_seq DESC, pos_price DESC, pos_cap DESC, pos_volume DESC) = 1
)
SELECT series_id, datetime, price_usd, market_cap_usd, total_volume_usd, false AS is_new
FROM ({LATEST_BARS_SQL})
UNION ALL
SELECT series_id, datetime, price_usd, market_cap_usd, total_volume_usd, true AS is_new FROM newest
"""

# DuckDB: per-series counts of an incremental ingest.
INGEST_SUMMARY_SQL = f"""
WITH kept AS ({_KEPT}),
s AS (SELECT series_id, max(datetime) AS previous_latest, count(*) AS stored_rows
      FROM ({LATEST_BARS_SQL}) GROUP BY series_id),
k AS (SELECT series_id, count(*) AS new_rows, count(DISTINCT datetime) AS nd FROM kept GROUP BY series_id)
SELECT coalesce(s.series_id, k.series_id) AS series_id, s.previous_latest,
       CAST(coalesce(s.stored_rows, 0) AS BIGINT) AS stored_rows,
       CAST(coalesce(k.new_rows, 0) AS BIGINT) AS new_rows,
       CAST(coalesce(s.stored_rows, 0) + coalesce(k.nd, 0) AS BIGINT) AS total_rows
FROM s FULL JOIN k ON s.series_id = k.series_id
"""

# DuckDB: the stored bars as one row per series and time.
HISTORY_SCAN_SQL = LATEST_BARS_SQL

# DuckDB: the written and re-read bars.
HISTORY_SINK_SQL = f"""
SELECT series_id, datetime, price_usd, market_cap_usd, total_volume_usd FROM ({LATEST_BARS_SQL})
"""


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_chart_payloads(spark, table_path(data_dir, "chart_payloads"))


def payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed payloads for USD quotes within the last 365 days of fetches."""
    return scan_payloads(_payloads(spark, data_dir), currency="usd", days=365)


def payload_verdicts(payloads: DataFrame) -> DataFrame:
    """Per distinct payload: verdict ('ok', 'empty', 'missing_array'). Each landing is
    judged before repeated ones are dropped, which then doesn't shuffle the arrays."""
    return distinct_payloads(
        payloads.select("payload_id", "series_id", "payload_seq", payload_verdict().alias("verdict"))
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Per distinct payload: its verdict and the number of bar rows alignment
    yields (0 unless 'ok')."""
    counts = ing.aligned_row_counts(payloads)
    joined = payload_verdicts(payloads).join(counts, "payload_id", "left")
    return joined.select(
        "payload_id",
        "series_id",
        "payload_seq",
        "verdict",
        F.when(F.col("verdict") == "missing_array", F.lit(0))
        .otherwise(F.coalesce("n_rows", F.lit(0)))
        .cast("long")
        .alias("n_rows"),
    )


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_payloads(_payloads(spark, data_dir))


def payload_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.unnest_pairs(ing.valid_payloads(_payloads(spark, data_dir)))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = ing.valid_payloads(_payloads(spark, data_dir))
    pairs = ing.explode_array(valid, "price", ["payload_id"])
    return pairs.select("payload_id", "pos", F.timestamp_millis("ts_ms").alias("datetime"))


def align_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.align_metrics(ing.valid_payloads(_payloads(spark, data_dir)))


@dataclass
class PayloadBars:
    """Bars of the valid payloads, the verdicts of these payloads, and those
    rejected for a missing array (reported rather than dropped)."""

    rows: DataFrame
    valid: DataFrame
    rejected: DataFrame


def payloads_to_bars_job(payloads: DataFrame) -> PayloadBars:
    missing = F.col("verdict") == "missing_array"
    # A payload without an array yields no bars, so nothing is counted to report it.
    rejected = payload_verdicts(payloads).filter(missing).withColumn("n_rows", F.lit(0).cast("long"))
    return PayloadBars(
        rows=ing.payload_rows(payloads), valid=validate_payloads(payloads).filter(~missing), rejected=rejected
    )


def payloads_to_bars(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Bars of the valid payloads; the others go to ``reports``/rejected_payloads."""
    job = payloads_to_bars_job(_payloads(spark, data_dir))
    write_reports(spark, reports, rejected_payloads=job.rejected)
    return job.rows


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bar_history(spark, table_path(data_dir, "bar_history"))


def newer_than_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ing.payload_rows(_payloads(spark, data_dir))
    marks = ing.stored_marks(_stored(spark, data_dir))
    kept = ing.keep_newer_than_stored(rows, marks)
    return kept.select(
        "payload_id", "series_id", "datetime", *VALUE_COLUMNS, "pos_price", "pos_cap", "pos_volume"
    )


def append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = load_bars(spark, table_path(data_dir, "bar_history"))
    new = newer_than_stored(spark, data_dir)
    return ing.append_batch(bars, new, ["series_id", "datetime", *VALUE_COLUMNS])


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ing.payload_rows(_payloads(spark, data_dir))
    out = ing.dedupe_keep_last(rows)
    return out.select("series_id", "datetime", *VALUE_COLUMNS, "payload_id")


@dataclass
class IngestResult:
    """What one incremental ingest did: the merged history, the per-series
    summary, the payloads rejected for a missing array, and the batch id
    written to the store."""

    merged: DataFrame
    summary: DataFrame
    rejected: DataFrame
    batch_id: int


def run_incremental_ingest(store: HistoryStore, payloads: DataFrame) -> IngestResult:
    """Append the newer payload points to ``store`` as one new batch.

    Marks come from the committed store only. The new rows are written in one
    overwrite of the batch's own folder, so a retry replaces a partial write
    and a rerun with the same payloads appends nothing. Results are read back
    from the store: rows of earlier batches form the previous history, rows of
    this batch are the new ones. Marks, new rows and summary all read the aligned
    payload rows, which are written once, as are the latest time and the number of
    rows of each stored series.
    """
    batch = store.next_batch_id()
    before = latest_bars(store.read_raw().filter(F.col("ingest_batch") < batch))
    parsed = payloads_to_bars_job(payloads)
    rows = checkpointed(parsed.rows, "payload-rows")
    stored = checkpointed(ing.stored_series(before), "stored-series")
    latest = stored.select("series_id", F.col("previous_latest").alias("datetime"))
    kept = checkpointed(ing.new_rows_after_marks(rows, latest), "new-rows")
    newest = ing.dedupe_keep_last(kept, carry=VALUE_COLUMNS)
    store.append(newest, batch)
    after = store.read_raw()
    merged = latest_bars(after.filter(F.col("ingest_batch") <= batch), keep_batch=True)
    merged = merged.select(
        "series_id", "datetime", *VALUE_COLUMNS, (F.col("ingest_batch") == batch).alias("is_new")
    )
    summary = ing.ingest_summary(before, kept, parsed.valid, stored)
    return IngestResult(merged=merged, summary=summary, rejected=parsed.rejected, batch_id=batch)


def _ingest_into_scratch(spark: SparkSession, data_dir: str) -> IngestResult:
    store = HistoryStore(
        spark, appends=scratch_dir(spark, "bar-appends"), base=table_path(data_dir, "bar_history")
    )
    return run_incremental_ingest(store, _payloads(spark, data_dir))


def incremental_ingest(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Append the landed payloads to a layered copy of the stored history (the
    table itself plus a fresh appends folder) and return the merged history.
    Counts per series go to ``reports``/summary, payloads without an array to
    ``reports``/rejected_payloads."""
    result = _ingest_into_scratch(spark, data_dir)
    write_reports(spark, reports, summary=result.summary, rejected_payloads=result.rejected)
    return result.merged


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series counts of an incremental ingest of the landed payloads."""
    history = load_bars(spark, table_path(data_dir, "bar_history"))
    rows = ing.payload_rows(_payloads(spark, data_dir))
    kept = ing.new_rows_after_marks(rows, history)
    valid = validate_payloads(_payloads(spark, data_dir)).filter("verdict != 'missing_array'")
    return ing.ingest_summary(history, kept, valid)


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    from tickwise.sources.bars import history_scan as scan

    return scan(spark, table_path(data_dir, "bar_history"))


def history_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reduced bars to a new store and read it back."""
    bars = load_bars(spark, table_path(data_dir, "bar_history"))
    path = scratch_dir(spark, "bar-store") + "/history"
    write_history(bars, path)
    return read_history(spark, path)
