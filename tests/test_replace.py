"""The declarative window replace equals applying deliveries one at a time."""

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import replace
from barlake.session import cut_lineage
from barlake.sources import landing
from tests import models

KEY = ["symbol", "interval", "bar_start_utc", "trading_date", "open", "high", "low", "close", "adj_close",
       "volume", "dividends", "stock_splits"]


def _canon(rows) -> list[tuple]:
    out = []
    for r in rows:
        t = []
        for v in r:
            if v is None or (isinstance(v, float) and math.isnan(v)):
                t.append(None)
            elif isinstance(v, pd.Timestamp):
                t.append(v.to_pydatetime().replace(tzinfo=None))
            elif isinstance(v, float):
                t.append(round(v, 9))
            else:
                t.append(v)
        out.append(tuple(t))
    return sorted(out, key=repr)


def _spark_rows(df):
    return _canon(tuple(r[c] for c in KEY) for r in df.select(*KEY).collect())


def _model_rows(store: pd.DataFrame):
    cols = store[KEY].astype(object).where(store[KEY].notna(), None)
    rows = []
    for r in cols.itertuples(index=False):
        rows.append(tuple(int(v) if isinstance(v, float) and k == "volume" and v is not None else v
                          for k, v in zip(KEY, r)))
    return _canon(rows)


def _pandas_tables(folder):
    feed = pd.read_parquet(os.path.join(folder, "bar_feed.parquet"))
    deliveries = pd.read_parquet(os.path.join(folder, "deliveries.parquet"))
    return feed, deliveries


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stored_bars_match_sequential_model(spark, which, request):
    folder = request.getfixturevalue(which)
    feed_pd, deliveries_pd = _pandas_tables(folder)
    expected = models.sequential_load(feed_pd, deliveries_pd)
    got = replace.stored_bars(landing.read_bar_feed(spark, folder), landing.read_deliveries(spark, folder))
    assert _spark_rows(got) == _model_rows(expected)


def _tiny(spark):
    # Made-up deliveries for the test: two overlapping daily windows, a reload
    # that drops a day, a delivery without rows and a row outside its window.
    deliveries = pd.DataFrame({
        "delivery_id": [1, 2, 3, 4],
        "interval": ["1d", "1d", "1d", "1d"],
        "chunk_kind": ["range"] * 4,
        "window_start": [dt.date(2024, 1, 1), dt.date(2024, 1, 3), dt.date(2024, 1, 1), dt.date(2024, 1, 1)],
        "window_end": [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 9), dt.date(2024, 1, 9)],
        "requested_symbols": [["AAA", "BBB"], ["AAA"], ["AAA"], ["BBB"]],
        "landed_at": pd.to_datetime(["2024-01-06 00:00", "2024-01-07 00:00", "2024-01-05 12:00",
                                     "2024-01-08 00:00"], utc=True),
    })
    rows = []
    for d in (1, 2, 3, 4, 5):
        day = dt.datetime(2024, 1, d)
        rows.append((1, "AAA", "1d", day, 10.0 + d))
        rows.append((1, "BBB", "1d", day, 20.0 + d))
    rows.append((2, "AAA", "1d", dt.datetime(2024, 1, 3), 99.0))
    rows.append((2, "AAA", "1d", dt.datetime(2024, 1, 5), 98.0))
    rows.append((2, "AAA", "1d", dt.datetime(2024, 1, 20), 97.0))
    rows.append((3, "AAA", "1d", dt.datetime(2024, 1, 2), 50.0))
    feed = pd.DataFrame(rows, columns=["delivery_id", "symbol", "interval", "bar_start", "close"])
    for c in ("open", "high", "low", "adj_close", "dividends", "stock_splits"):
        feed[c] = 1.0
    feed["volume"] = 100
    feed = feed[[f.name for f in schemas.FEED_SCHEMA.fields]]
    return feed, deliveries


def test_window_replace_rules_on_built_rows(spark):
    feed_pd, deliveries_pd = _tiny(spark)
    feed = spark.createDataFrame(feed_pd, schemas.FEED_SCHEMA)
    deliveries = spark.createDataFrame(deliveries_pd, schemas.DELIVERY_SCHEMA)
    got = replace.stored_bars(feed, deliveries)
    expected = models.sequential_load(feed_pd, deliveries_pd)
    assert _spark_rows(got) == _model_rows(expected)
    aaa = {(r["trading_date"].day, r["close"]) for r in got.where("symbol = 'AAA'").collect()}
    # Delivery 3 landed first; 1 replaced it, 2 replaced days 3-5 and dropped day 4.
    assert aaa == {(1, 11.0), (2, 12.0), (3, 99.0), (5, 98.0), (20, 97.0)}
    assert got.where("symbol = 'BBB'").count() == 5


def test_incremental_apply_equals_full_load(spark, small):
    feed = landing.read_bar_feed(spark, small)
    deliveries = landing.read_deliveries(spark, small)
    cut = deliveries.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    early = deliveries.where(F.col("landed_at") <= F.lit(cut))
    late = deliveries.where(F.col("landed_at") > F.lit(cut))
    first = replace.stored_bars(feed, early)
    both = replace.apply_deliveries(feed, late, base=first).select(*schemas.BAR_COLUMNS)
    assert _spark_rows(both) == _spark_rows(replace.stored_bars(feed, deliveries))


def test_ambiguous_wall_times_are_not_stored(spark, medium):
    stored = replace.stored_bars(landing.read_bar_feed(spark, medium), landing.read_deliveries(spark, medium))
    assert stored.where(F.col("bar_start_utc").isNull()).count() == 0


def test_covered_days_are_neither_broadcast_nor_expanded_in_one_task(spark):
    feed_pd, deliveries_pd = _tiny(spark)
    feed = spark.createDataFrame(feed_pd, schemas.FEED_SCHEMA)
    deliveries = spark.createDataFrame(deliveries_pd, schemas.DELIVERY_SCHEMA)
    carried = cut_lineage(replace.carried_symbols(feed, deliveries).coalesce(1))
    stored = replace.apply_deliveries(feed, deliveries, carried=carried)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "_c_day" in line and "SortMergeJoin" in line]
    assert not [line for line in plan.splitlines() if "_c_day" in line and "BroadcastHashJoin" in line]
    assert "REPARTITION_BY_NUM" in plan[plan.index("Generate explode"):]
    assert _spark_rows(stored) == _model_rows(models.sequential_load(feed_pd, deliveries_pd))
