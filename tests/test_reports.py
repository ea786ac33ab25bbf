"""Jobs write what they set aside or counted to the folder they are given."""

import pytest

from helpers import duck
from tickwise.plans import ingest, models, training

MISSING = """SELECT DISTINCT payload_id FROM chart_payloads
WHERE prices IS NULL OR market_caps IS NULL OR total_volumes IS NULL"""


@pytest.fixture()
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def values(spark, path, *columns):
    return sorted(tuple(r) for r in spark.read.parquet(path).select(*columns).collect())


def test_ingest_reports(spark, data_dir, scratch):
    missing = sorted(duck(data_dir, MISSING)[1])
    ingest.payloads_to_bars(spark, data_dir, f"{scratch}/bars")
    assert values(spark, f"{scratch}/bars/rejected_payloads", "payload_id") == missing
    ingest.incremental_ingest(spark, data_dir, f"{scratch}/ingest")
    assert values(spark, f"{scratch}/ingest/rejected_payloads", "payload_id") == missing
    columns = ["series_id", "stored_rows", "new_rows", "total_rows"]
    counts = duck(data_dir, f"SELECT {','.join(columns)} FROM ({ingest.INGEST_SUMMARY_SQL})")[1]
    found = values(spark, f"{scratch}/ingest/summary", *columns)
    assert set(counts) <= set(found) and all(r[2] == 0 for r in set(found) - set(counts))


def test_training_reports(spark, data_dir, scratch):
    split = training.chronological_split(spark, data_dir, f"{scratch}/split")
    rejected = values(spark, f"{scratch}/split/rejected_series", "series_id")
    assert not set(rejected) & {tuple(r) for r in split.select("series_id").distinct().collect()}
    result = models.train_evaluate_logistic(spark, data_dir, f"{scratch}/train").collect()
    assert len(values(spark, f"{scratch}/train/scored_rows", "datetime")) == sum(r.test_size for r in result)
    assert {r[0] for r in values(spark, f"{scratch}/train/class_report", "series_id")} == {r.series_id for r in result}
