"""Loading landed deliveries into the bar tables, with a ledger, resume and retention.

A load applies every pending delivery with the window-replace rule of
:mod:`barlake.operators.replace`, writes the per-interval tables, quarantines
rows that cannot be stored, appends one ledger row per delivery and then
trims intraday retention.  Deliveries whose landed rows the ledger already shows
as loaded are skipped, so running the same load again changes nothing.

Applying a delivery twice has the effect of applying it once, so a run that
stopped anywhere, or whose ledger rows were lost, is repaired by the next one.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import barlake
from barlake import schemas
from barlake.functions.clock import NEW_YORK, is_ambiguous_wall_time
from barlake.operators import conform, replace
from barlake.operators.chunks import COMPLETED_STATUSES
from barlake.plans import catalog
from barlake.plans.store import BarStore, Ledger, _exists, period_of
from barlake.session import broadcast_if_small, cut_lineage

log = logging.getLogger(__name__)

RECORD_COLUMNS = [f.name for f in schemas.LEDGER_SCHEMA.fields]


@dataclass
class LoadOutcome:
    """What one load run did."""

    store: BarStore
    ledger: Ledger
    quarantine_path: str
    applied: DataFrame
    ledger_written: bool


def record_runs(counted: DataFrame, started_at: Column, finished_at: Column, version: str = barlake.__version__,
                failed: bool = False) -> DataFrame:
    """One ledger row per delivery: ``success`` with its row count, ``empty`` with 0, or ``failed`` with 0.

    ``counted`` are deliveries with their number of feed ``rows``.
    """
    status = F.lit("failed") if failed else F.when(F.col("rows") > 0, "success").otherwise("empty")
    return counted.select(
        "delivery_id", "interval",
        F.col("window_start").alias("chunk_start"), F.col("window_end").alias("chunk_end"),
        "chunk_kind",
        F.lit(0).cast("long").alias("rows_written") if failed else F.col("rows").cast("long").alias("rows_written"),
        status.alias("status"),
        started_at.alias("started_at"), finished_at.alias("finished_at"),
        F.lit(version).alias("library_version"),
    )


def loaded_deliveries(ledger: Ledger) -> DataFrame | None:
    """Deliveries our own ledger shows as loaded (success or empty), with the most rows recorded for them."""
    rows = ledger.read()
    if rows is None:
        return None
    done = rows.where(F.col("status").isin(*COMPLETED_STATUSES) & F.col("delivery_id").isNotNull())
    return done.groupBy("delivery_id").agg(F.coalesce(F.max("rows_written"), F.lit(0)).alias("_loaded"))


def feed_of(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The feed rows of ``deliveries``; the range of their ids lets the scan skip files of others."""
    low, high = deliveries.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    near = feed.where(F.col("delivery_id").between(F.lit(low), F.lit(high)))
    return near.join(broadcast_if_small(deliveries.select("delivery_id")), "delivery_id", "left_semi")


def deliveries_to_apply(feed: DataFrame, deliveries: DataFrame, loaded: DataFrame | None,
                        landed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Deliveries a load has to apply, with their number of feed ``rows``, and the symbols they carry.

    These are the ones with more landed rows than ``loaded`` shows, or missing
    there, among ``landed`` (ids; all if None).
    """
    asked = deliveries if landed is None else deliveries.join(landed, "delivery_id", "left_semi")
    carried = cut_lineage(replace.carried_symbols(feed_of(feed, asked), asked))
    counts = carried.groupBy("delivery_id").agg(F.sum("rows").alias("rows"))
    pending = asked.join(counts, "delivery_id", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    if loaded is not None:
        pending = pending.join(loaded, "delivery_id", "left").where(
            F.col("_loaded").isNull() | (F.col("rows") > F.col("_loaded"))).drop("_loaded")
    pending = cut_lineage(pending)
    return pending, carried.join(pending.select("delivery_id"), "delivery_id", "left_semi")


def completed_chunk_deliveries(deliveries: DataFrame, attempts: DataFrame) -> DataFrame:
    """Deliveries whose ``(interval, window_start, window_end)`` an earlier loader completed."""
    done = attempts.where(F.col("status").isin(*COMPLETED_STATUSES)).select(
        "interval", F.col("chunk_start").alias("window_start"), F.col("chunk_end").alias("window_end")
    ).distinct()
    return deliveries.join(done, ["interval", "window_start", "window_end"], "left_semi")


def affected_partitions(feed: DataFrame, deliveries: DataFrame, carried: DataFrame) -> DataFrame:
    """``(interval, period)`` partitions a batch can change: its windows and its rows' dates.

    ``carried`` lists the symbols of the batch, and so which deliveries have rows.
    """
    with_rows = deliveries.join(carried, "delivery_id", "left_semi")
    window_days = with_rows.where(F.col("window_start") <= F.col("window_end")).select(
        "interval", F.explode(F.sequence("window_start", "window_end")).alias("_day")
    )
    from_windows = window_days.select("interval", period_of(F.col("interval"), F.col("_day")).alias("period"))
    from_rows = feed.join(broadcast_if_small(deliveries.select("delivery_id")), "delivery_id", "left_semi").select(
        "interval", period_of(F.col("interval"), F.to_date("bar_start")).alias("period")
    )
    return from_windows.unionByName(from_rows).distinct()


def rows_in(rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """``rows`` of some stored ``partitions``, which are few (one for each table and day at most).

    They are broadcast: a shuffle would bring all rows of a partition into one task.  The range of
    their periods, known before the scan is planned, lets it skip the files of all others.
    """
    first, last = partitions.agg(F.min("period"), F.max("period")).first()
    near = rows.where(F.col("period").between(F.lit(first), F.lit(last)))
    return near.join(F.broadcast(partitions), partitions.columns, "left_semi")


def write_quarantine(feed: DataFrame, deliveries: DataFrame, path: str, zone: str = NEW_YORK) -> None:
    """Write rows that cannot be stored with their reason, replacing each delivery's.

    These are the ones with an ambiguous wall-clock start (``ambiguous_time``), and those without a
    symbol, interval or start (``missing_value``).  They are few, so the feed is read once to find them.
    """
    lacks = F.col("symbol").isNull() | F.col("interval").isNull() | F.col("bar_start").isNull()
    unstorable = feed.where(lacks | is_ambiguous_wall_time(F.col("bar_start"), zone))
    unstorable = cut_lineage(unstorable.select("delivery_id", "symbol", "interval", "bar_start"))
    reasons = conform.quarantine_reasons(unstorable, deliveries, zone).where(F.col("reason") == "ambiguous_time")
    lacking = unstorable.where(lacks)
    reasons = reasons.unionByName(lacking.select("delivery_id", "symbol", "interval", "bar_start", F.lit("missing_value").alias("reason")))
    reasons.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery_id").parquet(path)


def apply_to_store(store: BarStore, feed: DataFrame, deliveries: DataFrame, carried: DataFrame, zone: str = NEW_YORK,
                   ingested_at: Column | None = None) -> None:
    """Apply ``deliveries`` onto the stored tables, rewriting only the partitions they touch.

    ``carried`` lists the symbols they carry.  Deliveries applied before that
    come after one of these keep their rows.
    """
    store.record_carried(carried)
    if not _exists(store.spark, store.path):
        store.write_all(replace.apply_deliveries(feed, deliveries, None, zone, ingested_at, carried))
        return
    first = carried.agg(F.min(F.unix_micros("landed_at"))).first()[0]
    if first is None:
        return
    later = store.carried().where(F.unix_micros("landed_at") >= F.lit(first))
    affected = cut_lineage(affected_partitions(feed, deliveries, carried))
    targets = affected.select(store.table_of(F.col("interval")).alias("table"), "period")
    base = rows_in(store.read(all_columns=True), targets)
    new_rows = replace.apply_deliveries(feed, deliveries, base.drop("table", "period"), zone, ingested_at, later)
    store.replace_partitions(new_rows, affected)


def trim_retention(store: BarStore, today: dt.date, intervals: tuple[str, ...] = schemas.INTRADAY_INTERVALS) -> None:
    """Delete intraday rows dated before ``today - retention``; the cutoff day stays.

    Only partitions that hold expired rows are rewritten: wholly expired ones
    become empty and the boundary partition keeps its rows from the cutoff on.
    Run daily, that is about one partition per interval.
    """
    expired, dated = F.lit(False), F.lit(False)
    for interval in intervals:
        days = schemas.policy(interval).retention_days
        if days is None:
            continue
        # No period starts after its rows, so the scan can skip the files of later ones.
        cutoff = F.lit(today - dt.timedelta(days=days))
        old = (F.col("table") == store.table_name(interval)) & (F.col("period") < cutoff)
        dated |= old
        expired |= old & (F.col("trading_date") < cutoff)
    rows = store.read(all_columns=True).where(dated)
    affected = cut_lineage(rows.where(expired).select("interval", "period").distinct())
    if affected.isEmpty():
        return
    store.replace_partitions(rows_in(rows, affected).where(~expired), affected)


def load(
    spark: SparkSession,
    feed: DataFrame,
    deliveries: DataFrame,
    root: str,
    *,
    skip: DataFrame | None = None,
    landed: DataFrame | None = None,
    today: dt.date | None = None,
    skip_trim: bool = False,
    zone: str = NEW_YORK,
    version: str = barlake.__version__,
    database: str | None = None,
) -> LoadOutcome:
    """Load pending deliveries into the tables under ``root``.

    Pending deliveries are those not in ``skip`` (delivery ids) whose landed
    rows the ledger under ``root`` doesn't show as loaded; with ``landed``
    (delivery ids) only those are looked at.  A failure while applying records
    the batch as ``failed`` and re-raises, so retention is not trimmed.  Tables
    created in ``database`` show the new rows afterwards, as do views on them.
    """
    store = BarStore(spark, root)
    ledger = Ledger(spark, root)
    if skip is not None:
        deliveries = deliveries.join(skip.select("delivery_id"), "delivery_id", "left_anti")
    pending, carried = deliveries_to_apply(feed, deliveries, loaded_deliveries(ledger), landed)
    started = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    quarantine = f"{store.root}/quarantine"
    written = True
    if not pending.isEmpty():
        batch_feed = feed_of(feed, pending)
        try:
            write_quarantine(batch_feed, pending, quarantine, zone)
            apply_to_store(store, batch_feed, pending.drop("rows"), carried, zone)
        except Exception:
            ledger.append(record_runs(pending, started, F.current_timestamp(), version, failed=True))
            raise
        written = ledger.append(record_runs(pending, started, F.current_timestamp(), version))
    if not skip_trim:
        trim_retention(store, today or dt.date.today())
    if database is not None:
        catalog.show_new_rows(spark, database, root)
    return LoadOutcome(store, ledger, quarantine, pending, written)
