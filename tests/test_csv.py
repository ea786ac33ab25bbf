"""Legacy CSV history: import of hand-written files with broken lines, and the
export -> files -> import round trip."""

import datetime as dt
import os

import pytest

from tickwise.plans.csv_history import history_csv_export, import_csv_folders
from tickwise.schemas import BAR_HISTORY_SCHEMA
from tickwise.sources import csv_history as csvh

UTC = dt.timezone.utc
BOM = "﻿"


def _lines(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


FILES = {
    # header in another column order, with a byte-order mark and CR line ends
    "data/raw/alpha_usd_daily.csv": [
        BOM + "datetime,total_volume_usd,price_usd,market_cap_usd\r",
        "2024-01-01 00:00:00+00:00,5.0,10.5,100.0\r",
        "2024-01-02 00:00:00+00:00,,11.0,\r",
        "2024-01-02 12:30:00.250000+00:00,7.0,11.5,115.0\r",
        "2024-01-03 00:00:00+00:00,8.0,12\r",
        "2024-01-04 00:00:00+00:00,9.0,13.0,130.0\r",
        "2024-01-04 00:00:00+00:00,9.5,13.5,135.0\r",
        "",
    ],
    "data/raw/beta_eur_daily.csv": [
        "datetime,price_usd,market_cap_usd,total_volume_usd",
        "2024-02-01 00:00:00+00:00,1e-06,2.5E+16,0",
        "2024-02-02 00:00:00,2.0,3.0,4.0",
        "2024-02-03 00:00:00+00:00,abc,3.0,4.0",
    ],
    "data/raw/gamma_usd_daily.csv": ["datetime,price_usd,market_cap_usd,total_volume_usd"],
}


def test_import_parses_and_sets_aside_broken_lines(spark):
    result = csvh.import_csv_lines(_lines(spark, FILES))
    bars = {(r.series_id, r.datetime.astimezone(UTC).replace(tzinfo=None)): r for r in result.bars.collect()}
    assert set(bars) == {
        ("alpha:usd", dt.datetime(2024, 1, 1)),
        ("alpha:usd", dt.datetime(2024, 1, 2)),
        ("alpha:usd", dt.datetime(2024, 1, 2, 12, 30, 0, 250000)),
        ("alpha:usd", dt.datetime(2024, 1, 4)),
        ("beta:eur", dt.datetime(2024, 2, 1)),
    }
    first = bars[("alpha:usd", dt.datetime(2024, 1, 1))]
    assert (first.price_usd, first.market_cap_usd, first.total_volume_usd) == (10.5, 100.0, 5.0)
    empty = bars[("alpha:usd", dt.datetime(2024, 1, 2))]
    assert (empty.price_usd, empty.market_cap_usd, empty.total_volume_usd) == (11.0, None, None)
    assert bars[("alpha:usd", dt.datetime(2024, 1, 4))].price_usd == 13.5  # the later line wins
    assert bars[("beta:eur", dt.datetime(2024, 2, 1))].market_cap_usd == 2.5e16
    reasons = {(r.file_name.split("/")[-1], r.line_no): r.reason for r in result.quarantined.collect()}
    assert reasons == {
        ("alpha_usd_daily.csv", 5): "cell_count",
        ("beta_eur_daily.csv", 3): "datetime",
        ("beta_eur_daily.csv", 4): "number",
    }


def test_export_files_and_reimport_round_trip(spark, scratch):
    bars = csvh.import_csv_lines(_lines(spark, FILES)).bars
    lines = csvh.export_csv_lines(bars)
    csvh.write_csv_files(lines, f"{scratch}/csv")
    assert sorted(os.listdir(f"{scratch}/csv")) == [".alpha_usd_daily.csv.crc", ".beta_eur_daily.csv.crc", "alpha_usd_daily.csv", "beta_eur_daily.csv"]
    text = open(f"{scratch}/csv/alpha_usd_daily.csv", encoding="utf-8").read().splitlines()
    assert text == [
        csvh.HEADER,
        "2024-01-01 00:00:00+00:00,10.5,100.0,5.0",
        "2024-01-02 00:00:00+00:00,11.0,,",
        "2024-01-02 12:30:00.250000+00:00,11.5,115.0,7.0",
        "2024-01-04 00:00:00+00:00,13.5,135.0,9.5",
    ]
    reread = csvh.import_csv_lines(csvh.read_csv_files(spark, f"{scratch}/csv"))
    assert sorted(reread.bars.collect()) == sorted(bars.collect())
    assert reread.quarantined.count() == 0


def test_exported_lines_are_computed_once(spark, scratch, capsys):
    def bar(series, time, price, batch=0):
        return (series, time, price, None, 1.0, batch, dt.datetime(2024, 6, 1, tzinfo=UTC))

    # a gap of months, two bars a day, a correction, a missing price, and bars without time or series
    times = [dt.datetime(2023, 12, 31), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 5, 2)]
    times = [time.replace(tzinfo=UTC) for time in times]
    bars = [bar("a:usd", time, float(n)) for n, time in enumerate(times)] + [bar("a:usd", times[1], None, 1)]
    bars += [bar("timeless:usd", None, 1.0), bar(None, times[0], 1.0)]
    spark.createDataFrame(bars, BAR_HISTORY_SCHEMA).write.parquet(f"{scratch}/bar_history.parquet")
    lines = history_csv_export(spark, scratch)
    assert {(r.series_id, r.line_no, r.line) for r in lines.collect()} == {
        ("a:usd", 1, csvh.HEADER),
        ("a:usd", 2, "2023-12-31 00:00:00+00:00,0.0,,1.0"),
        ("a:usd", 3, "2024-01-01 00:00:00+00:00,,,1.0"),
        ("a:usd", 4, "2024-01-01 12:00:00+00:00,2.0,,1.0"),
        ("a:usd", 5, "2024-05-02 00:00:00+00:00,3.0,,1.0"),
        ("timeless:usd", 1, csvh.HEADER),
        (None, 1, csvh.HEADER),
    }
    lines.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_folders_keep_line_numbers_across_blocks(spark, scratch):
    long = [csvh.HEADER] + [f"2024-01-01 {i // 3600:02}:{i // 60 % 60:02}:{i % 60:02}+00:00,{i},1,1" for i in range(3000)]
    long[2000] = "broken"
    csvh.write_csv_files(_lines(spark, FILES | {"long coin_usd_daily.csv": long}), f"{scratch}/files")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        folders = {"here": f"{scratch}/files", "nowhere": f"{scratch}/missing"}
        bars = import_csv_folders(spark, folders, f"{scratch}/reports")
        counts = {(r.source, r.series_id): r["count"] for r in bars.groupBy("source", "series_id").count().collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert counts == {("here", "alpha:usd"): 4, ("here", "beta:eur"): 1, ("here", "long coin:usd"): 2999}
    broken = spark.read.parquet(f"{scratch}/reports/quarantined_lines").collect()
    assert {(os.path.basename(r.file_name), r.line_no) for r in broken} == {
        ("alpha_usd_daily.csv", 5),
        ("beta_eur_daily.csv", 3),
        ("beta_eur_daily.csv", 4),
        ("long coin_usd_daily.csv", 2001),
    }


def test_files_are_not_overwritten(spark, scratch):
    lines = _lines(spark, {"a_usd_daily.csv": [csvh.HEADER]})
    csvh.write_csv_files(lines, scratch)
    with pytest.raises(FileExistsError):
        csvh.write_csv_files(lines, scratch)


def test_small_files_are_written_by_several_tasks(spark, scratch):
    rows = [(f"data/raw/coin{i}_usd_daily.csv", n, f"line {n}") for i in range(40) for n in (2, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1)
    spark.sparkContext.setJobGroup("small-files", "")
    try:
        csvh.write_csv_files(lines, f"{scratch}/files")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("small-files") for s in status.getJobInfo(job).stageIds]
    assert max(info.numTasks for s in stages if (info := status.getStageInfo(s))) > 1
    assert csvh.read_csv_files(spark, f"{scratch}/files").filter("line = concat('line ', line_no)").count() == 80
