"""Stores and views after lost ledger rows, stops, late bars and later loads end like one clean load."""

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.ranking import sequential_index
from barlake.operators import adjust, replace
from barlake.plans import catalog
from barlake.plans import load as loader
from barlake.plans.store import BarStore, Ledger
from barlake.session import new_run_dir
from barlake.streaming.stream_load import start_delivery_stream

def _rows(bars):
    return sorted((r["interval"], r["trading_date"], r["close"]) for r in bars.collect())


def test_lost_ledger_rows_double_nothing(spark, made_up, monkeypatch):
    feed, deliveries = made_up
    root = new_run_dir(spark, "test-lost-ledger")
    with monkeypatch.context() as m:
        m.setattr(Ledger, "append", lambda self, rows: False)
        assert not loader.load(spark, feed, deliveries, root, skip_trim=True).ledger_written
    again = loader.load(spark, feed, deliveries, root, skip_trim=True)
    assert again.applied.count() == 4
    assert _rows(again.store.read()) == _rows(replace.stored_bars(feed, deliveries))


def test_stop_while_storing_is_repaired(spark, made_up, monkeypatch):
    feed, deliveries = made_up
    root = new_run_dir(spark, "test-stop")
    loader.load(spark, feed, deliveries.where("delivery_id = 1"), root, skip_trim=True)
    replace_partitions = BarStore.replace_partitions

    def stored_then_stopped(self, rows, affected):
        replace_partitions(self, rows, affected)
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(BarStore, "replace_partitions", stored_then_stopped)
        with pytest.raises(OSError):
            loader.load(spark, feed, deliveries, root, skip_trim=True)
    failed = Ledger(spark, root).read().where("status = 'failed'")
    assert {(r["delivery_id"], r["rows_written"]) for r in failed.collect()} == {(2, 0), (3, 0), (4, 0)}
    after = loader.load(spark, feed, deliveries, root, skip_trim=True).store.read()
    assert _rows(after) == _rows(replace.stored_bars(feed, deliveries))


def test_rows_without_a_required_value_are_set_aside(spark, made_up):
    feed, deliveries = made_up
    root = new_run_dir(spark, "test-missing")
    bare = feed.where("delivery_id = 4")
    odd = feed.unionByName(bare.withColumn("symbol", F.lit(None).cast("string"))).unionByName(bare.withColumn("interval", F.lit(None).cast("string")))
    stored = loader.load(spark, odd, deliveries, root, skip_trim=True)
    assert _rows(stored.store.read()) == _rows(replace.stored_bars(feed, deliveries))
    assert [r["reason"] for r in spark.read.parquet(stored.quarantine_path).collect()] == ["missing_value"] * 2


def test_late_bars_do_not_undo_later_deliveries(spark, made_up):
    feed, deliveries = made_up
    root = new_run_dir(spark, "test-late")
    early = loader.load(spark, feed.where("delivery_id <> 1"), deliveries, root, skip_trim=True)
    assert early.ledger.read().where("delivery_id = 1").first()["status"] == "empty"
    after = loader.load(spark, feed, deliveries, root, skip_trim=True)
    assert _rows(after.store.read()) == _rows(replace.stored_bars(feed, deliveries))
    assert loader.load(spark, feed, deliveries, root, skip_trim=True).applied.isEmpty()


def test_late_delivery_after_older_landing_files_are_gone(spark, made_up):
    feed, deliveries = made_up
    root = new_run_dir(spark, "test-gone")
    loader.load(spark, feed.where("delivery_id <> 1"), deliveries.where("delivery_id <> 1"), root, skip_trim=True)
    only = feed.where("delivery_id = 1"), deliveries.where("delivery_id = 1")
    late = loader.load(spark, *only, root, skip_trim=True)
    assert [r["delivery_id"] for r in late.applied.collect()] == [1]
    assert _rows(late.store.read()) == _rows(replace.stored_bars(feed, deliveries))


@pytest.mark.parametrize("bars_first", [True, False])
def test_stream_applies_a_delivery_once_both_parts_landed(spark, made_up, bars_first):
    feed, deliveries = made_up
    run = new_run_dir(spark, "test-stream")
    parts = [(deliveries, f"{run}/manifest"), (feed, f"{run}/bars")]
    for table, folder in reversed(parts) if bars_first else parts:
        for own in ("delivery_id IN (1, 4)", "delivery_id IN (2, 3)"):
            table.where(own).coalesce(1).write.mode("append").parquet(folder)
        start_delivery_stream(spark, f"{run}/manifest", f"{run}/bars", f"{run}/store", f"{run}/checkpoint",
                              files_per_batch=1).awaitTermination()
    assert _rows(BarStore(spark, f"{run}/store").read()) == _rows(replace.stored_bars(feed, deliveries))


def test_views_show_later_loads(spark, made_up):
    feed, deliveries = made_up
    root = new_run_dir(spark, "test-views")
    name = "test_views"
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
    created = catalog.create_tables(spark, name, root)
    assert created.count() == 8 and created.exceptAll(catalog.create_tables(spark, name, root)).isEmpty()
    catalog.create_adjusted_views(spark, name)
    assert spark.table(f"{name}.ohlcv_1d_adjusted").isEmpty()
    for ids in ((1,), (1, 2, 3, 4)):
        some = deliveries.where(F.col("delivery_id").isin(*ids))
        loader.load(spark, feed, some, root, skip_trim=True, database=name)
        stored = replace.stored_bars(feed, some)
        daily = adjust.adjusted_daily(stored.where("interval = '1d'"))
        view = spark.table(f"{name}.ohlcv_1d_adjusted")
        assert view.columns == daily.columns
        assert sorted(view.collect()) == sorted(daily.collect())
        hourly = adjust.adjusted_intraday(stored.where("interval = '60m'"), daily)
        view = spark.table(f"{name}.ohlcv_60m_adjusted")
        assert view.columns == hourly.columns
        assert sorted(view.collect()) == sorted(hourly.collect())
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_column_comments_are_set_where_missing(spark):
    root, name = new_run_dir(spark, "test-comments"), "test_comments"
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
    catalog.create_tables(spark, name, root)
    spark.sql(f"ALTER TABLE {name}.symbols ALTER COLUMN sector COMMENT ''")
    set_now = {(r["table"], r["column"]): r["comment"] for r in catalog.apply_column_comments(spark, name).collect()}
    assert set_now == {(t.name, f.name): f.metadata["comment"] for t in schemas.stored_tables() for f in t.schema}
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_positions_run_without_gaps_when_sorts_are_not_shared(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = sequential_index(spark.range(30_000).select(F.hash("id").alias("h"), "id"), ["h", "id"])
        assert numbered.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first() == (1, 30_000, 30_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
