"""Landing audits: what deliveries carried, what they revised and what the ledger says."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.clock import utc_date
from barlake.functions.numeric import nan_to_null
from barlake.operators.adjust import DAILY_FACTORS_SQL
from barlake.operators.replace import delivery_order
from barlake.session import broadcast_if_small


def delivery_coverage(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per manifest row: rows carried, distinct symbols, first and last bar date, rows outside the window."""
    w = deliveries.select("delivery_id", "window_start", "window_end")
    day = F.to_date("bar_start")
    per = (
        feed.join(w, "delivery_id")
        .groupBy("delivery_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("symbol").alias("symbols"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.count_if(~day.between(F.col("window_start"), F.col("window_end"))).alias("outside_rows"),
        )
    )
    out = deliveries.select("delivery_id").join(per, "delivery_id", "left")
    return out.select(
        "delivery_id",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("symbols", F.lit(0)).cast("long").alias("symbols"),
        "first_date", "last_date",
        F.coalesce("outside_rows", F.lit(0)).cast("long").alias("outside_rows"),
    )


def missing_symbol_returns(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery, each distinct requested symbol that came back without any row."""
    requested = deliveries.select(
        "delivery_id", "interval", "window_start", "window_end",
        F.explode(F.array_distinct("requested_symbols")).alias("symbol"),
    ).where(F.col("symbol").isNotNull())
    returned = feed.select("delivery_id", "symbol").distinct()
    return requested.join(returned, ["delivery_id", "symbol"], "left_anti").select(
        "delivery_id", "symbol", "interval", "window_start", "window_end"
    )


def _keyed_versions(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    d = deliveries.select("delivery_id", delivery_order().alias("_order"))
    return feed.join(d, "delivery_id")


def latest_bar_versions(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per bar key ``(symbol, interval, bar_start)``: the row from the latest delivery carrying it.

    Within that delivery, exact repeats collapse and differing rows keep the
    greatest close, then volume (NULLs lowest).  A ``max_by`` aggregate over
    the key, so repeated keys collapse map-side.
    """
    v = _keyed_versions(feed, deliveries)
    values = ["delivery_id", "open", "high", "low", "close", "adj_close", "volume", "dividends", "stock_splits"]
    def rank(c: str) -> list:
        # present values above missing ones, then the greatest value
        return [nan_to_null(c).isNotNull(), F.coalesce(nan_to_null(c), F.lit(float("-inf")))]

    # Remaining ties (rows equal in close and volume) fall to the other
    # values in column order, so the pick does not depend on row order.
    order = F.struct(
        "_order", *rank("close"),
        F.col("volume").isNotNull(), F.coalesce("volume", F.lit(0)),
        *[x for c in ("open", "high", "low", "adj_close", "dividends", "stock_splits") for x in rank(c)],
    )
    picked = v.groupBy("symbol", "interval", "bar_start").agg(F.max_by(F.struct(*values), order).alias("_v"))
    return picked.select(
        "_v.delivery_id", "symbol", "interval", "bar_start",
        "_v.open", "_v.high", "_v.low", "_v.close", "_v.adj_close", "_v.volume", "_v.dividends", "_v.stock_splits",
    )


def bar_revisions(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Bar keys whose non-missing close or volume values differ between their rows.

    First and last values come from the earliest and latest delivery carrying
    the key (the greatest value when one delivery holds several rows; NULL
    when that delivery's values are all missing).
    """
    v = _keyed_versions(feed, deliveries).withColumn("close", nan_to_null("close"))
    key = ["symbol", "interval", "bar_start"]
    per_delivery = v.groupBy(*key, "delivery_id", "_order").agg(
        F.max("close").alias("_close"), F.max("volume").alias("_volume"),
        F.min("close").alias("_close_lo"), F.min("volume").alias("_volume_lo"),
    )
    per_key = per_delivery.groupBy(*key).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by(F.struct("_close", "_volume"), "_order").alias("_first"),
        F.max_by(F.struct("_close", "_volume"), "_order").alias("_last"),
        F.max("_close").alias("_cmax"), F.min("_close_lo").alias("_cmin"),
        F.max("_volume").alias("_vmax"), F.min("_volume_lo").alias("_vmin"),
    )
    revised = (F.col("_cmax") != F.col("_cmin")) | (F.col("_vmax") != F.col("_vmin"))
    return per_key.where(F.coalesce(revised, F.lit(False))).select(
        *key, F.col("deliveries").cast("long").alias("deliveries"),
        F.col("_first._close").alias("first_close"), F.col("_last._close").alias("last_close"),
        F.col("_first._volume").alias("first_volume"), F.col("_last._volume").alias("last_volume"),
    )


def ledger_status_summary(ledger: DataFrame) -> DataFrame:
    """Per interval and status: attempts, distinct chunks, and rows written (0 if none)."""
    return ledger.groupBy("interval", "status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("chunk_start", "chunk_end").alias("chunks"),
        F.coalesce(F.sum("rows_written"), F.lit(0)).cast("long").alias("rows_written"),
    ).select("interval", "status", F.col("attempts").cast("long"), F.col("chunks").cast("long"), "rows_written")


def split_reload_needed(series: DataFrame) -> DataFrame:
    """Symbols whose stored daily rows predate their latest split and were delivered before it.

    ``series``: the daily series (one row per symbol-day) with ``landed_at``
    of the delivery that stored each row.  Such rows carry the old split
    basis, so the symbol's history needs a full reload.
    """
    split_day = F.when(nan_to_null("stock_splits") > 0, F.col("trading_date"))
    dated = series.withColumn("last_split_date", F.max(split_day).over(Window.partitionBy("symbol")))
    stale = dated.where((F.col("trading_date") < F.col("last_split_date")) & (utc_date(F.col("landed_at")) < F.col("last_split_date")))
    return stale.groupBy("symbol", "last_split_date").agg(F.count(F.lit(1)).cast("long").alias("rows_to_reload"))


def split_reload_chunks(series: DataFrame, planned: DataFrame) -> DataFrame:
    """The ``planned`` daily chunks that hold bars of a symbol whose history needs a reload.

    Bars meet the chunks of their calendar year; a chunk is listed under each year it touches.
    """
    stale = broadcast_if_small(split_reload_needed(series).select("symbol", "last_split_date"))
    days = series.select("symbol", "trading_date", F.year("trading_date").alias("_year")).join(stale, "symbol")
    years = F.explode(F.sequence(F.year("chunk_start"), F.year("chunk_end")))
    by_year = broadcast_if_small(planned.select("chunk_start", "chunk_end", "chunk_kind", years.alias("_year")))
    held = days.join(by_year, "_year").where(F.col("trading_date").between(F.col("chunk_start"), F.col("chunk_end")))
    return held.select("symbol", "chunk_start", "chunk_end", "chunk_kind", "last_split_date").distinct()


# Reference SQL (DuckDB, over tables named bar_feed, deliveries, load_attempts).
DELIVERY_COVERAGE_SQL = """
SELECT d.delivery_id,
  CAST(count(f.delivery_id) AS BIGINT) AS rows,
  CAST(count(DISTINCT f.symbol) AS BIGINT) AS symbols,
  min(CAST(f.bar_start AS DATE)) AS first_date,
  max(CAST(f.bar_start AS DATE)) AS last_date,
  CAST(count(f.delivery_id) FILTER (
    WHERE CAST(f.bar_start AS DATE) NOT BETWEEN d.window_start AND d.window_end) AS BIGINT) AS outside_rows
FROM deliveries d LEFT JOIN bar_feed f ON f.delivery_id = d.delivery_id
GROUP BY d.delivery_id
"""

MISSING_SYMBOL_RETURNS_SQL = """
SELECT r.delivery_id, r.symbol, r.interval, r.window_start, r.window_end
FROM (SELECT DISTINCT delivery_id, interval, window_start, window_end, unnest(requested_symbols) AS symbol
      FROM deliveries) r
WHERE r.symbol IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bar_feed f WHERE f.delivery_id = r.delivery_id AND f.symbol = r.symbol)
"""

LEDGER_STATUS_SUMMARY_SQL = """
SELECT interval, status, CAST(count(*) AS BIGINT) AS attempts,
  CAST(count(DISTINCT (chunk_start, chunk_end)) AS BIGINT) AS chunks,
  CAST(coalesce(sum(rows_written), 0) AS BIGINT) AS rows_written
FROM load_attempts GROUP BY interval, status
"""

LATEST_BAR_VERSIONS_SQL = """
SELECT delivery_id, symbol, interval, bar_start, open, high, low, close, adj_close, volume, dividends, stock_splits
FROM (
  SELECT f.*, row_number() OVER (
    PARTITION BY f.symbol, f.interval, f.bar_start
    ORDER BY d.landed_at DESC, d.delivery_id DESC,
             CASE WHEN isnan(f.close) THEN NULL ELSE f.close END DESC NULLS LAST,
             f.volume DESC NULLS LAST,
             CASE WHEN isnan(f.open) THEN NULL ELSE f.open END DESC NULLS LAST,
             CASE WHEN isnan(f.high) THEN NULL ELSE f.high END DESC NULLS LAST,
             CASE WHEN isnan(f.low) THEN NULL ELSE f.low END DESC NULLS LAST,
             CASE WHEN isnan(f.adj_close) THEN NULL ELSE f.adj_close END DESC NULLS LAST,
             CASE WHEN isnan(f.dividends) THEN NULL ELSE f.dividends END DESC NULLS LAST,
             CASE WHEN isnan(f.stock_splits) THEN NULL ELSE f.stock_splits END DESC NULLS LAST) AS rn
  FROM bar_feed f JOIN deliveries d ON f.delivery_id = d.delivery_id
) WHERE rn = 1
"""

BAR_REVISIONS_SQL = """
WITH v AS (
  SELECT f.symbol, f.interval, f.bar_start, f.delivery_id, d.landed_at,
         max(CASE WHEN isnan(f.close) THEN NULL ELSE f.close END) AS c, max(f.volume) AS vol,
         min(CASE WHEN isnan(f.close) THEN NULL ELSE f.close END) AS c_lo, min(f.volume) AS vol_lo
  FROM bar_feed f JOIN deliveries d ON f.delivery_id = d.delivery_id
  GROUP BY ALL
),
k AS (
  SELECT symbol, interval, bar_start, count(*) AS deliveries,
         arg_min_null(c, (landed_at, delivery_id)) AS first_close, arg_max_null(c, (landed_at, delivery_id)) AS last_close,
         arg_min_null(vol, (landed_at, delivery_id)) AS first_volume, arg_max_null(vol, (landed_at, delivery_id)) AS last_volume,
         max(c) AS cmax, min(c_lo) AS cmin, max(vol) AS vmax, min(vol_lo) AS vmin
  FROM v GROUP BY symbol, interval, bar_start
)
SELECT symbol, interval, bar_start, CAST(deliveries AS BIGINT) AS deliveries,
       first_close, last_close, first_volume, last_volume
FROM k WHERE coalesce(cmax <> cmin, false) OR coalesce(vmax <> vmin, false)
"""

# Reference SQL (DuckDB): symbols whose stored daily rows before their latest
# split were delivered before that split, over the daily series.
SPLIT_RELOAD_NEEDED_SQL = DAILY_FACTORS_SQL + """,
last_split AS (SELECT symbol, max(trading_date) AS last_split_date FROM series WHERE stock_splits > 0 GROUP BY symbol)
SELECT s.symbol, l.last_split_date, CAST(count(*) AS BIGINT) AS rows_to_reload
FROM series s JOIN last_split l ON s.symbol = l.symbol
WHERE s.trading_date < l.last_split_date AND CAST(timezone('UTC', s.landed_at) AS DATE) < l.last_split_date
GROUP BY s.symbol, l.last_split_date
"""
