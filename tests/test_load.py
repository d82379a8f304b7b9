"""Load runs: idempotent reruns, resume after a stop, retention and daily reloads."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import replace
from barlake.plans import load as loader
from barlake.plans.store import BarStore
from barlake.session import cut_lineage, new_run_dir
from barlake.sources import landing

COLS = [c for c in schemas.BAR_COLUMNS if c != "_ingested_at"]


def _same(a, b):
    return a.select(COLS).exceptAll(b.select(COLS)).count() == 0 and b.select(COLS).exceptAll(a.select(COLS)).count() == 0


@pytest.fixture(scope="module")
def tables(spark, small):
    return landing.read_bar_feed(spark, small), landing.read_deliveries(spark, small)


def test_load_then_rerun_changes_nothing(spark, tables):
    feed, deliveries = tables
    root = new_run_dir(spark, "test-load")
    first = loader.load(spark, feed, deliveries, root, skip_trim=True)
    stored = first.store.read()
    expected = replace.stored_bars(feed, deliveries)
    assert _same(stored, expected)
    ingested = stored.agg(F.max("_ingested_at")).first()[0]
    again = loader.load(spark, feed, deliveries, root, skip_trim=True)
    assert again.applied.count() == 0
    assert _same(again.store.read(), expected)
    assert again.store.read().agg(F.max("_ingested_at")).first()[0] == ingested
    ledger = first.ledger.read()
    assert ledger.count() == deliveries.count()
    counts = {r["delivery_id"]: (r["status"], r["rows_written"]) for r in ledger.collect()}
    fed = {r["delivery_id"]: r["count"] for r in feed.groupBy("delivery_id").count().collect()}
    for d in deliveries.collect():
        n = fed.get(d["delivery_id"], 0)
        assert counts[d["delivery_id"]] == (("success", n) if n else ("empty", 0))


def test_stopped_run_resumed_equals_uninterrupted(spark, tables):
    feed, deliveries = tables
    ordered = [r["delivery_id"] for r in deliveries.orderBy("landed_at", "delivery_id").collect()]
    first_part = deliveries.where(F.col("delivery_id").isin(ordered[: len(ordered) // 2]))
    root = new_run_dir(spark, "test-resume")
    loader.load(spark, feed, first_part, root, skip_trim=True)
    resumed = loader.load(spark, feed, deliveries, root, skip_trim=True)
    assert resumed.applied.count() == len(ordered) - len(ordered) // 2
    assert _same(resumed.store.read(), replace.stored_bars(feed, deliveries))


def test_trim_keeps_the_cutoff_day(spark):
    # Made-up stored rows around the 1m retention cutoff (7 days) and old 60m and 1d rows.
    today = dt.date(2026, 12, 31)
    rows = []
    for interval, day in [("1m", dt.date(2026, 12, 23)), ("1m", dt.date(2026, 12, 24)), ("1m", dt.date(2026, 12, 30)),
                          ("60m", dt.date(2024, 12, 30)), ("60m", dt.date(2024, 12, 31)), ("60m", dt.date(2025, 1, 2)),
                          ("1d", dt.date(2001, 1, 2))]:
        t = dt.datetime.combine(day, dt.time(15, 0))
        rows.append(("AAA", t, t, day, 1.0, 1.0, 1.0, 1.0, None, 1, 0.0, 0.0, interval, t))
    bars = spark.createDataFrame(rows, schemas.BAR_SCHEMA)
    store = BarStore(spark, new_run_dir(spark, "test-trim"))
    store.write_all(bars)
    loader.trim_retention(store, today)
    kept = sorted((r["interval"], r["trading_date"]) for r in store.read().collect())
    assert kept == [("1d", dt.date(2001, 1, 2)), ("1m", dt.date(2026, 12, 24)), ("1m", dt.date(2026, 12, 30)),
                    ("60m", dt.date(2024, 12, 31)), ("60m", dt.date(2025, 1, 2))]


def test_incremental_reload_replaces_and_deletes(spark):
    # Made-up deliveries: a yearly load, then a reload that corrects one day and omits another.
    deliveries = pd.DataFrame({
        "delivery_id": [1, 2], "interval": ["1d", "1d"], "chunk_kind": ["year", "range"],
        "window_start": [dt.date(2026, 1, 1), dt.date(2026, 12, 28)],
        "window_end": [dt.date(2026, 12, 31), dt.date(2026, 12, 31)],
        "requested_symbols": [["AAA", "BBB"], ["AAA"]],
        "landed_at": pd.to_datetime(["2026-12-29 01:00", "2026-12-30 01:00"], utc=True),
    })
    feed_rows = []
    for sym in ("AAA", "BBB"):
        for d in (28, 29, 30):
            feed_rows.append((1, sym, "1d", dt.datetime(2026, 12, d), 1.0, 1.0, 1.0, 10.0 + d, None, 5, 0.0, 0.0))
    feed_rows.append((2, "AAA", "1d", dt.datetime(2026, 12, 28), 1.0, 1.0, 1.0, 99.0, None, 5, 0.0, 0.0))
    feed = spark.createDataFrame(feed_rows, schemas.FEED_SCHEMA)
    d = spark.createDataFrame(deliveries, schemas.DELIVERY_SCHEMA)
    root = new_run_dir(spark, "test-reload")
    loader.load(spark, feed, d.where("delivery_id = 1"), root, skip_trim=True)
    after = loader.load(spark, feed, d, root, skip_trim=True).store.read()
    got = sorted((r["symbol"], r["trading_date"].day, r["close"]) for r in after.collect())
    assert got == [("AAA", 28, 99.0), ("BBB", 28, 38.0), ("BBB", 29, 39.0), ("BBB", 30, 40.0)]


def test_union_of_written_interval_tables_equals_stored_bars(spark, small):
    from barlake.plans import jobs

    union = jobs.run_union_intervals(spark, small)
    expected = replace.stored_bars(landing.read_bar_feed(spark, small), landing.read_deliveries(spark, small))
    assert union.columns == schemas.BAR_COLUMNS
    assert _same(union, expected)


def test_rows_of_a_large_partition_are_not_brought_into_one_task(spark):
    rows = spark.range(1000).selectExpr("'60m' interval", "date '2024-01-01' period", "id")
    found = loader.rows_in(rows, spark.createDataFrame([("60m", dt.date(2024, 1, 1))], "interval string, period date"))
    spread = {r[0]: r[1] for r in found.groupBy(F.spark_partition_id()).count().collect()}
    assert len(spread) > 1 and sum(spread.values()) == 1000


@pytest.fixture
def rows_scanned(spark, monkeypatch):
    """Counts the rows that pass a scan: wraps a frame, and gives the count once it has been read."""
    def counted(df):
        seen = spark.sparkContext.accumulator(0)

        def passing(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        return df.mapInArrow(passing, df.schema), seen

    return counted


def test_rows_to_quarantine_are_found_in_one_read(spark, made_up, rows_scanned):
    feed, deliveries = made_up
    # Made-up faults: a time that occurs twice when clocks go back, and bars without a symbol or a start.
    twice = feed.where("delivery_id = 4").withColumn("bar_start", F.lit(dt.datetime(2024, 11, 3, 1, 30)).cast("timestamp_ntz"))
    bare = twice.withColumn("symbol", F.lit(None).cast("string"))
    unplaced = twice.withColumn("bar_start", F.lit(None).cast("timestamp_ntz"))
    odd = feed.unionByName(twice).unionByName(bare).unionByName(unplaced).select(feed.columns)
    counted, seen = rows_scanned(odd)
    path = new_run_dir(spark, "test-quarantine")
    loader.write_quarantine(counted, deliveries, path)
    n = twice.count()
    found = {r["reason"]: r["count"] for r in spark.read.parquet(path).groupBy("reason").count().collect()}
    assert found == {"ambiguous_time": 2 * n, "missing_value": 2 * n}
    assert seen.value == odd.count()


def _stored_bars(spark, days):
    # Made-up bars, one a day for each interval and day.
    at = [(i, dt.datetime.combine(day, dt.time(15))) for i, day in days]
    rows = [("AAA", t, t, t.date(), 1.0, 1.0, 1.0, 1.0, None, 1, 0.0, 0.0, i, t) for i, t in at]
    return spark.createDataFrame(rows, schemas.BAR_SCHEMA)


def _files_read(df):
    """Files that the scans of ``df`` open, after partitions are left out."""
    spark = df.sparkSession
    # Without adaptive execution, the plan shows its scans after it has run.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        run = df.select("*")
        run.collect()
        leaves = run._jdf.queryExecution().executedPlan().collectLeaves()
        metrics = [leaves.apply(i).metrics().get("numFiles") for i in range(leaves.size())]
        return sum(m.get().value() for m in metrics if m.isDefined())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_only_files_of_touched_days_are_read(spark):
    store = BarStore(spark, new_run_dir(spark, "test-touched"))
    store.write_all(_stored_bars(spark, [("1d", dt.date(2026, 12, d)) for d in range(1, 31)]))
    touched = cut_lineage(spark.createDataFrame([("ohlcv_1d", dt.date(2026, 12, d)) for d in (10, 12)], "table string, period date"))
    found = loader.rows_in(store.read(all_columns=True), touched)
    assert sorted(r["period"].day for r in found.collect()) == [10, 12]
    assert _files_read(found) <= 3


def test_trim_reads_no_file_of_days_that_stay(spark, monkeypatch):
    store = BarStore(spark, new_run_dir(spark, "test-trim-reads"))
    kept = [("1m", dt.date(2026, 12, d)) for d in range(24, 31)] + [("1d", dt.date(2001, 1, 2)), ("60m", dt.date(2026, 12, 1))]
    store.write_all(_stored_bars(spark, [("1m", dt.date(2026, 12, 22)), *kept]))
    opened = []
    monkeypatch.setattr(loader, "cut_lineage", lambda df: opened.append(_files_read(df)) or cut_lineage(df))
    loader.trim_retention(store, dt.date(2026, 12, 31))
    assert opened == [1]
    assert sorted((r["interval"], r["trading_date"]) for r in store.read().collect()) == sorted(kept)


def test_changed_partitions_are_written_once(spark, monkeypatch):
    store = BarStore(spark, new_run_dir(spark, "test-replace"))
    days = [("1d", dt.date(2026, 12, d)) for d in range(1, 6)]
    store.write_all(_stored_bars(spark, days))
    affected = spark.createDataFrame(days[:3] + [("1d", dt.date(2026, 12, 9))], "interval string, period date")
    written = []
    parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: written.append(path) or parquet(self, path, *a, **k))
    # The new rows come from the partitions that they replace; the third one is left empty.
    store.replace_partitions(store.read().where("day(trading_date) < 3").withColumn("close", F.col("close") + 1), affected)
    assert written == [store.path, f"{store.location('1d')}/period=2026-12-03"]
    stored = sorted((r["trading_date"].day, r["close"]) for r in store.read().collect())
    assert stored == [(1, 2.0), (2, 2.0), (4, 1.0), (5, 1.0)]


def test_changed_partitions_keep_their_rows_when_writing_fails(spark):
    store = BarStore(spark, new_run_dir(spark, "test-replace-fails"))
    days = [("1d", dt.date(2026, 12, d)) for d in range(1, 4)]
    store.write_all(_stored_bars(spark, days))
    stop = F.when(F.day("trading_date") == 3, F.raise_error(F.lit("stopped")).cast("double")).otherwise(F.lit(2.0))
    with pytest.raises(Exception, match="stopped"):
        store.replace_partitions(store.read().withColumn("close", stop), spark.createDataFrame(days, "interval string, period date"))
    assert [r["close"] for r in store.read().collect()] == [1.0] * 3
