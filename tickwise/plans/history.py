"""Jobs that examine the stored bar history: missing days, tracked series
without bars, bars that the provider revised, and the features of a past load.

Each job takes the Spark session and the folder holding the tables. The SQL
constants state the same results for DuckDB over the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null
from tickwise.operators import features as feat
from tickwise.plans import ingest
from tickwise.plans.features import LATEST_BARS_SQL, _features_sql, bars_of
from tickwise.schemas import VALUE_COLUMNS
from tickwise.session import checkpointed, scratch_dir, write_reports
from tickwise.sources.bars import latest_bars, read_bar_history
from tickwise.sources.store import HistoryStore
from tickwise.sources.tables import read_table, table_path

# DuckDB: calendar days without a stored bar, per series.
SERIES_GAPS_SQL = """
WITH days AS (SELECT DISTINCT series_id, CAST(datetime AS DATE) AS day FROM bar_history),
ends AS (SELECT series_id, min(day) AS first, max(day) AS last FROM days GROUP BY series_id),
every AS (SELECT series_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM ends)
SELECT series_id, day FROM every ANTI JOIN days USING (series_id, day)
"""

# DuckDB: landed bars of the days that the stored history misses.
GAP_BACKFILL_SQL = f"""
SELECT p.series_id, datetime, price_usd, market_cap_usd, total_volume_usd, payload_id
FROM ({ingest.DEDUPE_KEEP_LAST_SQL}) p JOIN ({SERIES_GAPS_SQL}) g
  ON p.series_id = g.series_id AND CAST(p.datetime AS DATE) = g.day
"""

_SPACE = r"[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _trimmed_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{_SPACE}|{_SPACE}$', '', 'g')"


# DuckDB: tracked currencies of every coin, with their stored bars.
COIN_CATALOG_SQL = f"""
WITH tracked AS (
  SELECT DISTINCT coin_id, symbol, {_trimmed_sql('name')} AS name, coalesce(category, 'unknown') AS category, listed_at,
         lower({_trimmed_sql('c')}) AS currency
  FROM (SELECT *, unnest(currencies) AS c FROM coins) WHERE c IS NOT NULL
),
bars AS (SELECT series_id, count(DISTINCT datetime) AS n FROM bar_history GROUP BY series_id)
SELECT t.*, lower({_trimmed_sql('coin_id')}) || ':' || currency AS series_id,
       coalesce(n, 0) AS n_bars, coalesce(n, 0) > 0 AS has_bars
FROM tracked t LEFT JOIN bars b ON b.series_id = lower({_trimmed_sql('coin_id')}) || ':' || currency
"""

# DuckDB: the feature table as the first logged training run saw it.
FEATURE_TABLE_AS_OF_SQL = _features_sql(
    LATEST_BARS_SQL.replace(
        "FROM bar_history",
        """FROM bar_history WHERE ingest_batch <= (
    SELECT max(ingest_batch) FROM bar_history WHERE loaded_at <= (SELECT min(trained_at) FROM model_runs))""",
    )
)

# DuckDB: stored bars that differ from the last landed values.
STORED_BAR_REVISIONS_SQL = f"""
WITH s AS ({LATEST_BARS_SQL}),
p AS (SELECT series_id, datetime, CASE WHEN NOT isnan(price_usd) THEN price_usd END AS price,
             CASE WHEN NOT isnan(market_cap_usd) THEN market_cap_usd END AS cap,
             CASE WHEN NOT isnan(total_volume_usd) THEN total_volume_usd END AS volume
      FROM ({ingest.DEDUPE_KEEP_LAST_SQL}))
SELECT series_id, datetime, price_usd AS stored_price, price AS latest_price,
       price / nullif(price_usd, 0) - 1 AS price_change,
       list_filter([CASE WHEN price_usd IS DISTINCT FROM price THEN 'price_usd' END,
                    CASE WHEN market_cap_usd IS DISTINCT FROM cap THEN 'market_cap_usd' END,
                    CASE WHEN total_volume_usd IS DISTINCT FROM volume THEN 'total_volume_usd' END],
                   lambda x: x IS NOT NULL) AS revised
FROM s JOIN p USING (series_id, datetime)
WHERE price_usd IS DISTINCT FROM price OR market_cap_usd IS DISTINCT FROM cap OR total_volume_usd IS DISTINCT FROM volume
"""


def missing_days(bars: DataFrame) -> DataFrame:
    """Calendar days (UTC) without a bar, between the first and the latest bar
    of each series. Days are made distinct first, so the window orders at most
    one row per series and day."""
    days = bars.select("series_id", F.to_date("datetime").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("series_id").orderBy("day"))
    gaps = days.withColumn("before", before).filter(F.datediff("day", "before") > 1)
    return gaps.select("series_id", F.explode(F.sequence(F.date_add("before", 1), F.date_sub("day", 1))).alias("day"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days missing from the stored history, to be back-filled deliberately."""
    return missing_days(read_bar_history(spark, table_path(data_dir, "bar_history")))


@dataclass
class Backfill:
    """Bars added to a store, and the missing days that no payload covers."""

    added: DataFrame
    uncovered: DataFrame


def backfill_gaps(store: HistoryStore, landed: DataFrame) -> Backfill:
    """Append the ``landed`` bars (one per series and time) whose day is missing
    between stored days of their series, as one batch. Days with any bar are left
    alone, so a second run with the same bars adds nothing; a run that stopped
    midway is repeated under the same batch id."""
    missing = checkpointed(missing_days(store.read_raw()), "missing-days")
    dated = landed.withColumn("day", F.to_date("datetime"))
    added = checkpointed(dated.join(missing, ["series_id", "day"], "left_semi"), "backfill")
    if not added.isEmpty():
        store.append(added, store.next_batch_id())
    return Backfill(added=added.drop("day"), uncovered=missing.join(added, ["series_id", "day"], "left_anti"))


def gap_backfill(spark: SparkSession, data_dir: str, reports: str | None = None) -> DataFrame:
    """Landed bars added for the missing days of a layered copy of the stored history
    (the table itself plus a fresh appends folder). Missing days that no payload
    covers go to ``reports``/uncovered_days."""
    store = HistoryStore(spark, appends=scratch_dir(spark, "bar-appends"), base=table_path(data_dir, "bar_history"))
    done = backfill_gaps(store, ingest.dedupe_keep_last(spark, data_dir))
    write_reports(spark, reports, uncovered_days=done.uncovered)
    return done.added


def _trimmed(column: str) -> Column:
    """``column`` without white space of any kind at its ends."""
    return F.regexp_replace(column, r"(?U)^\s+|\s+\z", "")


def coin_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tracked currency of every coin, and how many bars are stored for
    it: those without any were never loaded."""
    coins = read_table(spark, data_dir, "coins").withColumn("currency", F.explode("currencies"))
    tracked = coins.filter("currency IS NOT NULL").select(
        "coin_id",
        "symbol",
        _trimmed("name").alias("name"),
        F.coalesce("category", F.lit("unknown")).alias("category"),
        "listed_at",
        F.lower(_trimmed("currency")).alias("currency"),
    )
    tracked = tracked.dropDuplicates(["coin_id", "currency"])
    tracked = tracked.withColumn("series_id", F.concat_ws(":", F.lower(_trimmed("coin_id")), "currency"))
    points = read_bar_history(spark, table_path(data_dir, "bar_history")).select("series_id", "datetime").distinct()
    counts = points.groupBy("series_id").agg(F.count("*").alias("n_bars"))
    return (
        tracked.join(counts, "series_id", "left")
        .select(*tracked.columns, F.coalesce("n_bars", F.lit(0)).cast("bigint").alias("n_bars"))
        .withColumn("has_bars", F.col("n_bars") > 0)
    )


def features_as_of(raw: DataFrame, batch: int | None) -> DataFrame:
    """The feature table from the rows of ``raw`` that load batches up to
    ``batch`` wrote; later corrections and back-filled days don't count. None
    stands for the time before any load: no rows."""
    return feat.feature_table(latest_bars(raw.filter(F.col("ingest_batch") <= F.lit(batch).cast("bigint"))))


def feature_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inputs of the first logged training run, reproduced."""
    raw = read_bar_history(spark, table_path(data_dir, "bar_history"))
    trained = read_table(spark, data_dir, "model_runs").agg(F.min("trained_at")).first()[0]
    batch = raw.filter(F.col("loaded_at") <= F.lit(trained)).agg(F.max("ingest_batch")).first()[0]
    return features_as_of(raw, batch)


def revised_bars(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored bars whose values differ from the ``landed`` ones of the same
    series and time, with the names of the columns that do. NaN is a missing
    value."""
    landed = landed.select("series_id", "datetime", *[nan_to_null(c).alias(f"latest_{c}") for c in VALUE_COLUMNS])
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"latest_{c}")), F.lit(c)) for c in VALUE_COLUMNS]
    matched = stored.join(landed, ["series_id", "datetime"]).withColumn("revised", F.array_compact(F.array(*differs)))
    return matched.filter(F.size("revised") > 0).select(
        "series_id",
        "datetime",
        F.col("price_usd").alias("stored_price"),
        F.col("latest_price_usd").alias("latest_price"),
        (F.try_divide("latest_price_usd", "price_usd") - 1).alias("price_change"),
        "revised",
    )


def stored_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars that the provider has corrected since: the history only
    grows, so it never picks such corrections up."""
    return revised_bars(bars_of(spark, data_dir), ingest.dedupe_keep_last(spark, data_dir))
