"""The forecast covers every series and builds the feature table once."""

import datetime as dt
import random

from tickwise.operators import features as feat
from tickwise.plans import models
from tickwise.schemas import BAR_HISTORY_SCHEMA

START = dt.datetime(2024, 1, 1)


def test_forecast_builds_the_feature_table_once(spark, scratch, monkeypatch):
    # Made-up prices; the short series has one feature row, too few to train on.
    rng = random.Random(3)
    rows = []
    for series, days in (("long", 120), ("short", 30)):
        for day in range(days):
            price = 100 + 10 * rng.random()
            bar = {"series_id": series, "datetime": START + dt.timedelta(days=day), "price_usd": price, "market_cap_usd": 1e6}
            rows.append({**bar, "total_volume_usd": 1e5 * (1 + rng.random()), "ingest_batch": 0, "loaded_at": START})
    table = [tuple(row[name] for name in BAR_HISTORY_SCHEMA.fieldNames()) for row in rows]
    spark.createDataFrame(table, BAR_HISTORY_SCHEMA).write.parquet(f"{scratch}/bar_history.parquet")

    built, feature_table = [], feat.feature_table
    monkeypatch.setattr(feat, "feature_table", lambda *args, **options: built.append(args) or feature_table(*args, **options))
    forecast = {row.series_id: row.datetime for row in models.next_day_forecast(spark, scratch).collect()}
    assert forecast == {"long": START + dt.timedelta(days=119), "short": START + dt.timedelta(days=29)}
    assert len(built) == 1
