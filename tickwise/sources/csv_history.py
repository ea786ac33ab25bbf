"""Legacy CSV history exports: one file per series, header first.

Files arrive as line tables ``(file_name, line_no, line)``; a file is named
``.../<coin_id>_<currency>_daily.csv``. The header names the columns
``datetime``, ``price_usd``, ``market_cap_usd`` and ``total_volume_usd`` in any
order. Times are UTC, written ``YYYY-MM-DD HH:MM:SS+00:00`` with six
fractional digits when not whole seconds; an empty cell is a missing value.

Import matches cells to columns by the header, sets aside broken lines with
their file and line number, and keeps the later line when a file repeats a
time. Export writes the same layout, so importing an export returns the bars.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import utc_text
from tickwise.operators.series import number_rows
from tickwise.schemas import HISTORY_CSV_SCHEMA, VALUE_COLUMNS
from tickwise.session import checkpointed
from tickwise.sources.bars import missing_path

HEADER_COLUMNS = ["datetime", *VALUE_COLUMNS]
HEADER = ",".join(HEADER_COLUMNS)

FILE_PATTERN = r"^(?:.*/)?(.+)_([^_/]+)_daily\.csv$"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{6})?\+00:00$"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"


def series_from_file(file_name: str | Column = "file_name") -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    coin = F.regexp_extract(c, FILE_PATTERN, 1)
    cur = F.regexp_extract(c, FILE_PATTERN, 2)
    return F.when(coin != "", F.concat_ws(":", coin, cur))


def file_for_series(series: str | Column = "series_id") -> Column:
    c = F.col(series) if isinstance(series, str) else series
    return F.concat(
        F.lit("data/raw/"), F.substring_index(c, ":", 1), F.lit("_"), F.substring_index(c, ":", -1), F.lit("_daily.csv")
    )


def clean_line(line: str | Column = "line") -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^﻿", ""), "\r$", "")


@dataclass
class CsvImport:
    """Imported bars, and the broken lines set aside with a reason."""

    bars: DataFrame
    quarantined: DataFrame


def import_csv_lines(lines: DataFrame) -> CsvImport:
    """Parse line tables of legacy CSV files into bars.

    The header of each file is one row per file, joined to its data lines on
    the file name; all parsing is column expressions.
    """
    distinct = lines.dropDuplicates(["file_name", "line_no"]).withColumn("text", clean_line("line"))
    headers = distinct.filter(F.col("line_no") == 1).select(
        "file_name", F.split(F.col("text"), ",", -1).alias("header")
    )
    data = distinct.filter((F.col("line_no") > 1) & (F.col("text") != ""))
    joined = data.join(headers, "file_name", "left").withColumn("cells", F.split(F.col("text"), ",", -1))

    def cell(name: str) -> Column:
        pos = F.array_position(F.col("header"), name)
        return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))

    parsed = joined.select(
        "file_name",
        "line_no",
        series_from_file().alias("series_id"),
        F.size("cells").alias("n_cells"),
        *[cell(c).alias(f"_{c}") for c in HEADER_COLUMNS],
        F.col("header").isNotNull().alias("has_header"),
    )
    time_ok = F.regexp_like(F.col("_datetime"), F.lit(TIME_PATTERN))
    ts = F.try_to_timestamp(F.col("_datetime"), F.lit(TIME_FORMAT))
    value_ok = [
        F.col(f"_{c}").isNull() | (F.col(f"_{c}") == "") | F.regexp_like(F.col(f"_{c}"), F.lit(NUMBER_PATTERN))
        for c in VALUE_COLUMNS
    ]
    header_ok = F.col("has_header")
    for c in HEADER_COLUMNS:
        header_ok = header_ok & F.col(f"_{c}").isNotNull()
    reason = (
        F.when(F.col("series_id").isNull(), F.lit("bad_file_name"))
        .when(~F.col("has_header"), F.lit("no_header"))
        .when(F.col("n_cells") != 4, F.lit("cell_count"))
        .when(~header_ok, F.lit("header"))
        .when(~time_ok | ts.isNull(), F.lit("datetime"))
        .when(~(value_ok[0] & value_ok[1] & value_ok[2]), F.lit("number"))
    )
    checked = parsed.withColumn("reason", reason).withColumn("_ts", ts)
    good = checked.filter(F.col("reason").isNull()).select(
        "series_id",
        F.col("_ts").alias("datetime"),
        "line_no",
        *[F.when(F.col(f"_{c}") != "", F.col(f"_{c}").cast("double")).alias(c) for c in VALUE_COLUMNS],
    )
    latest = good.groupBy("series_id", "datetime").agg(
        F.max(F.struct("line_no", *VALUE_COLUMNS)).alias("_w")
    )
    bars = latest.select("series_id", "datetime", *[F.col(f"_w.{c}").alias(c) for c in VALUE_COLUMNS])
    quarantined = checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    return CsvImport(bars=bars, quarantined=quarantined)


def number_text(c: str) -> Column:
    """A double as text that reads back as the same double; NULL as ''."""
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def export_csv_lines(bars: DataFrame) -> DataFrame:
    """``(series_id, file_name, line_no, line)``: per series a header line,
    then one line per bar in ascending time.

    Bars are mostly daily, so they are numbered by month; a task that writes a file sorts
    a whole series anyway."""
    numbered = number_rows(bars, ["series_id"], "datetime", out="_n", period="month")
    data = numbered.select(
        "series_id",
        (F.col("_n") + 1).alias("line_no"),
        F.concat_ws(",", utc_text("datetime"), *[number_text(c) for c in VALUE_COLUMNS]).alias("line"),
    )
    headers = bars.select("series_id").distinct().select(
        "series_id", F.lit(1).cast("long").alias("line_no"), F.lit(HEADER).alias("line")
    )
    out = headers.unionByName(data)
    return out.withColumn("file_name", file_for_series()).select("series_id", "file_name", "line_no", "line")


def write_csv_files(lines: DataFrame, path: str) -> None:
    """Write ``lines`` (``file_name``, ``line_no``, ``line``) as the files they name,
    side by side in the folder ``path``, which must not hold them yet.

    One file has one writer, so each file's lines go to one task, which sorts them on
    disk if they don't fit in memory. Small files take long for their few bytes, so they
    are dealt over an explicit number of tasks, which also move their files out of the
    attempt's folder. The driver only names the finished files.
    """
    parts = f"{path.rstrip('/')}/_parts"
    named = lines.select(F.regexp_extract("file_name", "[^/]+$", 0).alias("name"), "line_no", "line")
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = named.repartition(tasks, "name").sortWithinPartitions("name", "line_no").select("name", "line")
    writer = ordered.write.partitionBy("name").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.option("lineSep", "\n").text(parts)
    jvm = lines.sparkSession._jvm.org.apache.hadoop.fs
    folder = jvm.Path(parts)
    fs = folder.getFileSystem(lines.sparkSession._jsc.hadoopConfiguration())
    for part in fs.globStatus(jvm.Path(f"{parts}/name=*/part-*")) or []:
        name = unquote(part.getPath().getParent().getName().partition("=")[2])
        target = jvm.Path(path, name)
        if fs.exists(target) or not fs.rename(part.getPath(), target):
            raise FileExistsError(f"{target.toString()} is there already")
    fs.delete(folder, True)


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all history files in the folder ``path`` as ``file_name``,
    ``line_no`` and ``line``; none if there is no such folder.

    Large files are read in blocks by several tasks. A line's number is its place in
    its block plus the lines of the blocks before.
    """
    try:
        texts = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*_daily.csv").text(path)
    except AnalysisException as err:
        if missing_path(err):
            return spark.createDataFrame([], HISTORY_CSV_SCHEMA)
        raise
    # Paths come percent-encoded; a plus sign in them is a plus sign.
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = texts.select(
        name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    lines = checkpointed(lines, "csv-lines")
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    number = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return lines.join(blocks, ["file_name", "_block"]).select("file_name", number.alias("line_no"), "line")
