"""Backfills from a quote provider: batches, failures, reruns and published tables.  All bars are made up."""

import datetime as dt
import sys

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import chunks
from barlake.plans import inputs, publish, sync
from barlake.plans.store import BarStore, Ledger
from barlake.session import new_run_dir, ship_to_workers
from barlake.sources import provider

START, END = dt.date(2024, 11, 1), dt.date(2025, 2, 10)


def quotes(failing=(), extra=True):
    """A provider with a bar every tenth day; it also sends a symbol and a day that nobody asked for."""
    def fetch(symbols, interval, start, end):
        if any(s in failing for s in symbols) and start.year == 2024:
            raise ConnectionError("made-up outage")
        rows = [(s, dt.datetime(2024, 11, 3, 1, 30) + dt.timedelta(days=10 * n)) for s in [*symbols, "ZZZ"] for n in range(30)]
        rows = [r for r in rows if start <= r[1].date() <= end + dt.timedelta(days=20)]
        return pd.DataFrame(rows, columns=["symbol", "bar_start"]).assign(open=1.0, high=2.0, low=0.5, close=1.5, adj_close=None, volume=7,
                                                                           dividends=0.0, stock_splits=0.0)
    return fetch


@pytest.fixture(scope="module")
def asked(spark):
    ship_to_workers(sys.modules[__name__])
    symbols = spark.createDataFrame([(f"S{i:02}",) for i in range(60)], "symbol string")
    return symbols, chunks.range_requests(spark, START, END, intervals=("60m", "1d"))


def _rows(spark, root):
    return sorted((r["interval"], r["symbol"], r["trading_date"]) for r in BarStore(spark, root).read().collect())


def _expected(symbols):
    # 3 November 2024, 01:30 in New York occurs twice, so that bar is set aside.
    days = [dt.date(2024, 11, 3) + dt.timedelta(days=10 * n) for n in range(1, 10)]
    return sorted((i, s, d) for i in ("60m", "1d") for s in symbols for d in days if d <= END)


def test_failed_batch_is_recorded_and_completed_by_a_rerun(spark, asked):
    symbols, requests = asked
    names, root = [f"S{i:02}" for i in range(60)], new_run_dir(spark, "test-sync")
    plan = sync.sync_bars(spark, root, symbols, requests, quotes(), dry_run=True)
    assert plan.count() == 6 and Ledger(spark, root).read() is None
    # The second batch of fifty holds S50 to S59 and fails for chunks that start in 2024.
    sync.sync_bars(spark, root, symbols, requests, quotes(failing=("S55",)), backoff=0.0, skip_trim=True, chunks_per_step=4)
    stored = _rows(spark, root)
    assert set(stored) < set(_expected(names)) and {s for _, s, d in stored if d.year == 2024} == set(names[:50])
    ledger = {(r["interval"], r["chunk_start"]): (r["status"], r["rows_written"]) for r in Ledger(spark, root).read().collect()}
    assert len(ledger) == 6 and ledger["60m", dt.date(2024, 11, 1)] == ("failed", 0)
    assert ledger["60m", dt.date(2025, 1, 1)] == ("success", 180)
    again = sync.sync_bars(spark, root, symbols, requests, quotes(), skip_trim=True)
    assert {r["chunk_start"].year for r in again.collect()} == {2024}
    assert _rows(spark, root) == _expected(names)
    assert sync.sync_bars(spark, root, symbols, requests, quotes(), skip_trim=True).isEmpty()
    assert _rows(spark, root) == _expected(names)
    assert spark.read.parquet(f"{root}/quarantine").select("reason").distinct().collect() == [("ambiguous_time",)]


def test_requests_are_spread_over_tasks(spark, asked):
    symbols, requests = asked
    plan = provider.batch_requests(symbols, chunks.range_requests(spark, dt.date(2024, 1, 1), END, intervals=("60m",)))
    fetched = provider.fetch_batches(plan, quotes(), sync.BAR_COLUMNS, partitions=4)
    tasks = fetched.where("kind = 'status'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 28


def test_published_names_show_later_loads(spark, made_up, small):
    feed, deliveries = made_up
    pages, root, name = inputs.page_rows(spark, small), new_run_dir(spark, "test-publish"), "test_publish"
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
    seen = []
    for ids in ((1,), (1, 2, 3, 4), (1, 2, 3, 4)):
        publish.publish(spark, name, root, feed, deliveries.where(F.col("delivery_id").isin(*ids)), pages)
        seen.append({r["table"]: tuple(r)[1:] for r in publish.table_contents(spark, name).collect()})
    day = dt.date(2026, 3, 2)
    assert len(seen[0]) == 8 and seen[0]["ohlcv_1d"] == (5, day, day + dt.timedelta(9)) and seen[0]["ohlcv_60m"] == (0, None, None)
    assert seen[0]["ledger"] == (1, None, None) and seen[0]["symbols"][0] > 0 and seen[0]["spells"][0] > 0
    assert seen[1]["ledger"][0] == 4 and seen[1]["ohlcv_60m"][0] == 2 and seen[2] == seen[1]
    spark.sql(f"DROP DATABASE {name} CASCADE")
