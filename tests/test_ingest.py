"""Payload alignment and incremental ingestion on small hand-built inputs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickwise.operators import ingest as ing
from tickwise.plans.ingest import payloads_to_bars_job, validate_payloads
from tickwise.schemas import BAR_HISTORY_SCHEMA, CHART_PAYLOAD_SCHEMA

D1 = 1704067200000  # 2024-01-01 00:00 UTC in epoch milliseconds
DAY = 86_400_000
FETCHED = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def d(i):
    return float(D1 + (i - 1) * DAY)


def payloads(spark, rows):
    """rows: (payload_id, series_id, payload_seq, prices, caps, volumes)."""
    full = [(pid, sid, seq, 365, FETCHED, p, c, v) for pid, sid, seq, p, c, v in rows]
    return spark.createDataFrame(full, CHART_PAYLOAD_SCHEMA)


def test_pairs_without_a_time_match_nothing(spark):
    pairs = [[None, 1.0], [d(1), 2.0]]
    df = payloads(spark, [(1, "c:usd", 1, pairs, pairs, pairs), (2, "c:usd", 2, pairs[:1], pairs[:1], pairs[:1])])
    assert {r.payload_id: (r.verdict, r.n_rows) for r in validate_payloads(df).collect()} == {1: ("ok", 1), 2: ("ok", 0)}
    assert ing.payload_rows(df).count() == 1


def test_alignment_loses_and_multiplies_rows(spark):
    prices = [[d(1), 10.0], [d(2), 11.0], [d(2), 12.0], [d(3), 13.0], [d(4), 14.0]]
    caps = [[d(1), 100.0], [d(2), 110.0], [d(3), None], [d(4), 140.0]]
    vols = [[d(1), 1.0], [d(2), 2.0], [d(3), 3.0]]
    df = payloads(spark, [(1, "c:usd", 1, prices, caps, vols)])
    rows = ing.payload_rows(df).orderBy("datetime", "pos_price").collect()
    assert [r.price_usd for r in rows] == [10.0, 11.0, 12.0, 13.0]
    assert rows[3].market_cap_usd is None
    kept = ing.dedupe_keep_last(ing.payload_rows(df)).orderBy("datetime").collect()
    assert [r.price_usd for r in kept] == [10.0, 12.0, 13.0]


def test_invalid_and_empty_payloads_are_reported(spark):
    df = payloads(
        spark,
        [
            (1, "c:usd", 1, [[d(1), 1.0]], None, [[d(1), 1.0]]),
            (2, "c:usd", 2, [], [], []),
            (2, "c:usd", 2, [], [], []),
            (3, "c:usd", 3, [[d(1), 1.0], [d(1), 2.0]], [[d(1), 5.0], [d(1), 6.0]], [[d(1), None]]),
        ],
    )
    verdicts = {r.payload_id: (r.verdict, r.n_rows) for r in validate_payloads(df).collect()}
    assert verdicts == {1: ("missing_array", 0), 2: ("empty", 0), 3: ("ok", 4)}
    job = payloads_to_bars_job(df)
    assert [r.payload_id for r in job.rejected.collect()] == [1]
    assert job.rows.count() == 4


def test_rejected_payloads_are_found_without_shuffling_arrays(spark, capsys):
    pairs = [[d(1), 1.0]]
    rows = [(1, "c:usd", 1, pairs, None, pairs)] * 2 + [(2, "c:usd", 2, pairs, pairs, pairs), (3, "c:usd", 3, [], [], [])]
    rows += [(None, None, None, None, None, None)] * 2 + [(4, None, 4, None, [], pairs)]
    rejected = payloads_to_bars_job(payloads(spark, rows)).rejected
    rejected.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    assert "prices" not in plan.split("Exchange hashpartitioning")[0]
    missing = "missing_array"
    assert {tuple(r) for r in rejected.collect()} == {
        (1, "c:usd", 1, missing, 0),
        (4, None, 4, missing, 0),
        (None, None, None, missing, 0),
    }
    assert rejected.count() == 3


def test_later_payloads_are_marked_by_earlier_ones(spark):
    first = [[d(1), 1.0], [d(5), 5.0]]
    second = [[d(3), 3.0], [d(6), 6.0]]
    df = payloads(spark, [(1, "c:usd", 1, first, first, first), (2, "c:usd", 2, second, second, second)])
    empty = spark.createDataFrame([], BAR_HISTORY_SCHEMA)
    kept = ing.new_rows_after_marks(ing.payload_rows(df), empty)
    got = sorted((r.payload_id, r.datetime.day) for r in kept.collect())
    assert got == [(1, 1), (1, 5), (2, 6)]
    assert kept.filter(F.col("payload_id") == 2).count() == 1


def test_payload_marks_across_sequence_blocks(spark):
    block = ing.SEQ_BLOCK
    # (payload_id, series_id, payload_seq, latest row day)
    summary = [
        (1, "a:usd", 0, 5),
        (2, "a:usd", block - 1, 3),
        (3, "a:usd", block, 9),
        (4, "a:usd", block, 2),
        (5, "a:usd", block + 1, 4),
        (6, "a:usd", 2 * block - 1, 1),
        (7, "a:usd", 2 * block, 6),
        (8, "a:usd", 5 * block + 7, 12),
        (9, "b:usd", 3, 7),
        (10, "b:usd", 3 * block, 8),
    ]
    rows = spark.createDataFrame(
        [(pid, sid, seq, dt.datetime(2024, 1, day)) for pid, sid, seq, day in summary],
        "payload_id long, series_id string, payload_seq long, datetime timestamp",
    )
    stored = spark.createDataFrame([("b:usd", dt.datetime(2024, 1, 10))], "series_id string, mark timestamp")
    got = {r.payload_id: r.payload_mark for r in ing.payload_marks(rows, stored).collect()}
    for pid, sid, seq, _ in summary:
        earlier = [day for p, s, q, day in summary if s == sid and q < seq]
        want = max(earlier + ([10] if sid == "b:usd" else []), default=None)
        assert (got[pid].day if got[pid] else None) == want, pid
