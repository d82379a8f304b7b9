"""Backfilling the bar tables from a quote provider.

The history to load is planned as chunks.  A step requests some of them for every symbol, in
parallel tasks, and keeps the answers in a table of their own, so no answer is asked for twice.
Each chunk then loads like a landed delivery whose window is the chunk, and gets its ledger row.
A stopped backfill goes on with the chunks that have no completed ledger row.
"""

from __future__ import annotations

import datetime as dt
import math
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import chunks, replace
from barlake.plans.load import apply_to_store, record_runs, trim_retention, write_quarantine
from barlake.plans.store import BarStore, Ledger
from barlake.session import broadcast_if_small, cut_lineage, new_run_dir
from barlake.sources import provider
from barlake.sources.landing import with_position

CHUNK = ["interval", "chunk_start", "chunk_end"]
BAR_COLUMNS = {f.name: f.dataType.simpleString() for f in schemas.FEED_SCHEMA if f.name not in ("delivery_id", "interval")}


def chunks_to_fetch(requests: DataFrame, ledger: Ledger) -> DataFrame:
    """Planned chunks that no earlier fetch completed.

    Only fetches count, whose ids are negative: a landed delivery of the same dates may hold a few
    symbols only.
    """
    recorded = ledger.read()
    return chunks.pending_chunks(chunks.plan_chunks(requests), None if recorded is None else recorded.where("delivery_id < 0"))


def _outcomes(asked: DataFrame, status: DataFrame, bars: DataFrame) -> DataFrame:
    """Each chunk with the ``rows`` kept and whether any of its requests ``failed``."""
    failed = status.groupBy(*CHUNK).agg(F.max(F.col("status") == "failed").alias("failed"))
    kept = bars.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows"))
    found = asked.join(failed, CHUNK, "left").join(kept, "delivery_id", "left")
    return found.fillna(0, ["rows"]).fillna(False, ["failed"])


def _fetch_step(store: BarStore, ledger: Ledger, symbols: DataFrame, asked: DataFrame, source: provider.Provider, backoff: float) -> None:
    """Request the bars of some chunks, store them and record the chunks."""
    spark, started = store.spark, F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    ranges = asked.select("interval", F.col("chunk_start").alias("range_start"), F.col("chunk_end").alias("range_end"), "chunk_kind")
    plan = provider.batch_requests(symbols, ranges)
    path = new_run_dir(spark, "fetched")
    provider.fetch_batches(plan, source, BAR_COLUMNS, backoff=backoff).write.parquet(path)
    answers = with_position(spark.read.parquet(path))
    # A provider may send more than it was asked for.
    day = F.to_date("bar_start")
    bars = answers.where((F.col("kind") == "bar") & day.between(F.col("chunk_start"), F.col("chunk_end")))
    bars = bars.join(broadcast_if_small(symbols), "symbol", "left_semi").join(F.broadcast(asked.select(*CHUNK, "delivery_id")), CHUNK)
    bars = bars.select(*schemas.FEED_SCHEMA.fieldNames(), "_file", "_row")
    done = cut_lineage(_outcomes(asked, provider.fetch_status(answers), bars))
    deliveries = done.withColumnsRenamed({"chunk_start": "window_start", "chunk_end": "window_end"})
    write_quarantine(bars, deliveries, f"{store.root}/quarantine")
    apply_to_store(store, bars, deliveries, cut_lineage(replace.carried_symbols(bars, deliveries)))
    finished = F.current_timestamp()
    ledger.append(record_runs(deliveries.where("not failed"), started, finished).unionByName(
        record_runs(deliveries.where("failed"), started, finished, failed=True)))


def sync_bars(spark: SparkSession, root: str, symbols: DataFrame, requests: DataFrame, source: provider.Provider, *,
              today: dt.date | None = None, chunks_per_step: int = 250, backoff: float = 1.0, skip_trim: bool = False,
              dry_run: bool = False) -> DataFrame:
    """Fetch the bars of ``symbols`` for the ``requests`` that are still open, into the tables under ``root``.

    ``requests`` holds intervals and date ranges, as ``chunks.range_requests`` makes them.  A
    chunk's bars replace the stored ones of its interval, dates and fetched symbols.  A request that
    fails three times leaves the others of its chunk stored, and the chunk recorded as failed; the
    next run fetches it again.  Bars past their retention are dropped at the end.

    Returns the chunks fetched.  A ``dry_run`` returns those that would be, and writes nothing.
    """
    store, ledger = BarStore(spark, root), Ledger(spark, root)
    pending = chunks_to_fetch(requests, ledger)
    if dry_run:
        return pending
    # Later runs get smaller ids, and none is that of a landed delivery.
    place = F.row_number().over(Window.orderBy("interval", "chunk_start"))
    first = time.time_ns() // 1000
    numbered = pending.withColumn("place", place - 1).withColumns({
        "delivery_id": -F.lit(first) - F.col("place"), "landed_at": F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")})
    numbered, symbols = cut_lineage(numbered), cut_lineage(symbols.select("symbol").distinct())
    for step in range(math.ceil(numbered.count() / chunks_per_step)):
        asked = numbered.where(F.floor(F.col("place") / chunks_per_step) == step).drop("place")
        _fetch_step(store, ledger, symbols, asked, source, backoff)
    if not skip_trim:
        trim_retention(store, today or dt.date.today())
    return numbered.select(pending.columns)
