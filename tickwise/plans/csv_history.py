"""Jobs over legacy CSV history exports: import, export, and the CSV-based
incremental ingest.

Each job takes the Spark session and the folder holding the tables. Jobs that
write take a fresh folder under the session's checkpoint directory. The SQL
constants state the same results for DuckDB over the same tables.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import ingest as ing
from tickwise.plans.features import bars_of
from tickwise.plans.ingest import _ROWS
from tickwise.schemas import HISTORY_CSV_SCHEMA, VALUE_COLUMNS
from tickwise.session import checkpointed, scratch_dir, write_reports
from tickwise.sources import csv_history as csvh
from tickwise.sources.payloads import read_chart_payloads
from tickwise.sources.store import read_history, write_history
from tickwise.sources.tables import read_table, table_path

_CELLS = r"""
WITH d AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS text
  FROM (SELECT * FROM history_csv QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY line) = 1)
),
h AS (SELECT file_name, string_split(text, ',') AS header FROM d WHERE line_no = 1),
x AS (
  SELECT d.file_name, d.line_no, string_split(d.text, ',') AS cells, h.header,
         regexp_extract(d.file_name, '^(?:.*/)?(.+)_([^_/]+)_daily\.csv$', 1) AS coin,
         regexp_extract(d.file_name, '^(?:.*/)?(.+)_([^_/]+)_daily\.csv$', 2) AS cur
  FROM d LEFT JOIN h USING (file_name)
  WHERE d.line_no > 1 AND d.text <> ''
),
c AS (
  SELECT file_name, line_no, coin || ':' || cur AS series_id, coin, len(cells) AS n_cells, header,
         CASE WHEN list_position(header, 'datetime') > 0 THEN cells[list_position(header, 'datetime')] END AS t,
         CASE WHEN list_position(header, 'price_usd') > 0 THEN cells[list_position(header, 'price_usd')] END AS p,
         CASE WHEN list_position(header, 'market_cap_usd') > 0 THEN cells[list_position(header, 'market_cap_usd')] END AS m,
         CASE WHEN list_position(header, 'total_volume_usd') > 0 THEN cells[list_position(header, 'total_volume_usd')] END AS v
  FROM x
),
ok AS (
  SELECT * FROM c
  WHERE coin <> '' AND header IS NOT NULL AND n_cells = 4
    AND t IS NOT NULL AND p IS NOT NULL AND m IS NOT NULL AND v IS NOT NULL
    AND regexp_matches(t, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{6})?\+00:00$')
    AND try_strptime(t, ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z']) IS NOT NULL
    AND (p = '' OR regexp_matches(p, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'))
    AND (m = '' OR regexp_matches(m, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'))
    AND (v = '' OR regexp_matches(v, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'))
)
SELECT series_id, try_strptime(t, ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z']) AS datetime,
       CAST(nullif(p, '') AS DOUBLE) AS price_usd, CAST(nullif(m, '') AS DOUBLE) AS market_cap_usd,
       CAST(nullif(v, '') AS DOUBLE) AS total_volume_usd, line_no
FROM ok
"""

_IMPORTED = f"""
SELECT series_id, datetime, price_usd, market_cap_usd, total_volume_usd FROM ({_CELLS})
QUALIFY row_number() OVER (PARTITION BY series_id, datetime ORDER BY line_no DESC) = 1
"""

# DuckDB: typed bars imported from the legacy CSV lines.
CSV_HISTORY_IMPORT_SQL = _IMPORTED

# DuckDB: the merged history after ingesting payloads on top of the CSV history.
CSV_INCREMENTAL_INGEST_SQL = f"""
WITH hist AS ({_IMPORTED}),
r AS {_ROWS},
marks AS (SELECT series_id, max(datetime) AS mark FROM hist GROUP BY series_id),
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
),
kept AS (
  SELECT r.* FROM r JOIN pmark USING (payload_id)
  WHERE pmark.payload_mark IS NULL OR r.datetime > pmark.payload_mark
),
newest AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY series_id, datetime
                             ORDER BY payload_seq DESC, pos_price DESC, pos_cap DESC, pos_volume DESC) = 1
)
SELECT series_id, datetime, price_usd, market_cap_usd, total_volume_usd, false AS is_new FROM hist
UNION ALL
SELECT series_id, datetime, price_usd, market_cap_usd, total_volume_usd, true AS is_new FROM newest
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_csv", HISTORY_CSV_SCHEMA)


def import_and_store(lines: DataFrame, store_path: str) -> csvh.CsvImport:
    """Import CSV lines and write the bars as a stored history."""
    imported = csvh.import_csv_lines(lines)
    write_history(imported.bars, store_path)
    return imported


def csv_history_import(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Bars of the legacy exports, as stored; broken lines go to
    ``reports``/quarantined_lines."""
    store = scratch_dir(spark, "csv-import") + "/history"
    imported = import_and_store(_lines(spark, data_dir), store)
    write_reports(spark, reports, quarantined_lines=imported.quarantined)
    return read_history(spark, store).select(imported.bars.columns)


def history_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bars as legacy CSV lines per series, also written as one
    CSV file per series. Both come from one written copy of the lines."""
    lines = checkpointed(csvh.export_csv_lines(bars_of(spark, data_dir)), "export-lines")
    csvh.write_csv_files(lines, scratch_dir(spark, "csv-export"))
    return lines.select("series_id", "line_no", "line")


def import_csv_folders(spark: SparkSession, folders: dict[str, str], reports: str | None = None) -> DataFrame:
    """Bars of the history files in several folders, with the name of their folder
    in ``folders`` as ``source``. Broken lines go to ``reports``/quarantined_lines
    with their file and line number; a missing folder has no bars."""
    imports = {source: csvh.import_csv_lines(csvh.read_csv_files(spark, path)) for source, path in folders.items()}

    def together(part: str) -> DataFrame:
        frames = [getattr(done, part).select(F.lit(source).alias("source"), "*") for source, done in imports.items()]
        return functools.reduce(DataFrame.unionByName, frames)

    write_reports(spark, reports, quarantined_lines=together("quarantined"))
    return together("bars")


@dataclass
class CsvIngestResult:
    merged: DataFrame
    summary: DataFrame
    quarantined_lines: DataFrame
    rejected_payloads: DataFrame


def run_csv_incremental_ingest(lines: DataFrame, payloads: DataFrame, out_dir: str) -> CsvIngestResult:
    """Append newer payload points to CSV histories and rewrite the files.

    Writes ``out_dir/csv``, one CSV file per series, whose lines a second run can
    take as its input. The merged result is read back from these files.
    """
    from tickwise.plans.ingest import payloads_to_bars_job

    imported = csvh.import_csv_lines(lines)
    history = imported.bars
    parsed = payloads_to_bars_job(payloads)
    # The kept payload rows (only points newer than each series' history) are
    # written once: the merge, the export and the final new-row flags all read
    # them, and recomputing them means decoding payloads and marks again.
    kept = checkpointed(ing.new_rows_after_marks(parsed.rows, history), "csv-kept-rows")
    merged = ing.merge_new_rows(history, kept)
    summary = ing.ingest_summary(history, kept, parsed.valid)
    exported = csvh.export_csv_lines(merged.select("series_id", "datetime", *VALUE_COLUMNS))
    csvh.write_csv_files(exported, f"{out_dir}/csv")
    reread = csvh.import_csv_lines(csvh.read_csv_files(lines.sparkSession, f"{out_dir}/csv")).bars
    new_keys = merged.filter(F.col("is_new")).select("series_id", "datetime", F.lit(True).alias("is_new"))
    result = reread.join(new_keys, ["series_id", "datetime"], "left").withColumn(
        "is_new", F.coalesce(F.col("is_new"), F.lit(False))
    )
    return CsvIngestResult(
        merged=result,
        summary=summary,
        quarantined_lines=imported.quarantined,
        rejected_payloads=parsed.rejected,
    )


def csv_incremental_ingest(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """The CSV histories with newer payload points; counts per series, broken
    lines and payloads without an array go to ``reports``."""
    payloads = read_chart_payloads(spark, table_path(data_dir, "chart_payloads"))
    result = run_csv_incremental_ingest(_lines(spark, data_dir), payloads, scratch_dir(spark, "csv-ingest"))
    write_reports(
        spark,
        reports,
        summary=result.summary,
        quarantined_lines=result.quarantined_lines,
        rejected_payloads=result.rejected_payloads,
    )
    return result.merged
