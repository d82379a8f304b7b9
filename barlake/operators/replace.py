"""Window replace: what the bar tables hold after a sequence of deliveries.

A delivery replaces its window for its symbols: it deletes the stored rows of
its interval whose trading date lies in ``[window_start, window_end]`` and
whose symbol occurs among its rows, then appends all of its rows.  Deliveries
apply in ascending ``(landed_at, delivery_id)``; deliveries without rows change
nothing.

Applied one after another this is a sequential loop.  The same result has a
declarative form: a row delivered by ``d`` is stored at the end exactly when no
delivery applied after ``d`` covers the row's ``(interval, symbol,
trading_date)``.  Covers are exploded to one row per covered day and reduced
to the latest covering delivery per day before they meet the bars, so the
bars join on an equality key that includes the date.  No key is hot: one
symbol holding a large share of all rows still spreads over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.clock import NEW_YORK
from barlake.operators.conform import complete_bars
from barlake.session import broadcast_if_small, spread

ORDER = "_order"


def delivery_order(landed_at: Column | str = "landed_at", delivery_id: Column | str = "delivery_id") -> Column:
    """Application order of a delivery, comparable with ``<``."""
    return F.struct(F.col(landed_at) if isinstance(landed_at, str) else landed_at,
                    F.col(delivery_id) if isinstance(delivery_id, str) else delivery_id)


def attach_deliveries(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Feed rows with their delivery's interval, window and order.

    Rows whose delivery has no manifest row are not applied.  The manifest
    is broadcast only when its row count is within the checked bound.
    """
    d = deliveries.select(
        "delivery_id",
        "landed_at",
        delivery_order().alias(ORDER),
    )
    return feed.join(broadcast_if_small(d), "delivery_id")


def carried_symbols(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How many rows of each symbol every delivery carries, with the delivery's window (``schemas.CARRIED_SCHEMA``)."""
    counts = feed.groupBy("delivery_id", "symbol").agg(F.count(F.lit(1)).alias("rows"))
    windows = deliveries.select("delivery_id", "interval", "window_start", "window_end", "landed_at")
    return counts.join(broadcast_if_small(windows), "delivery_id").select(*schemas.CARRIED_SCHEMA.fieldNames())


def latest_covers(carried: DataFrame) -> DataFrame:
    """Per ``(interval, symbol, day)``, the order of the last delivery that covers it.

    A delivery covers every day of its window for every symbol among its
    rows.  ``carried`` lists these pairs, far fewer than the rows; the
    per-day maximum is a partial aggregate.
    """
    days = F.when(
        F.col("window_start") <= F.col("window_end"),
        F.sequence(F.col("window_start"), F.col("window_end")),
    ).otherwise(F.array().cast("array<date>"))
    return (
        carried.select(
            F.col("interval").alias("_c_interval"),
            F.col("symbol").alias("_c_symbol"),
            F.explode(days).alias("_c_day"),
            delivery_order().alias(ORDER),
        )
        .groupBy("_c_interval", "_c_symbol", "_c_day")
        .agg(F.max(ORDER).alias("_covered_by"))
    )


def surviving_rows(rows: DataFrame, covers: DataFrame) -> DataFrame:
    """Rows not covered by a delivery applied after their own.

    ``rows`` need ``interval``, ``symbol``, ``trading_date`` and ``_order``;
    rows with a NULL ``_order`` have no known delivery and survive only where
    nothing covers them.

    The join is by shuffle: covers grow with symbols and days, but Spark takes
    them for as few as the windows they are expanded from, and would broadcast them.
    """
    cond = [
        rows["interval"] == covers["_c_interval"],
        rows["symbol"] == covers["_c_symbol"],
        rows["trading_date"] == covers["_c_day"],
    ]
    joined = rows.join(covers.hint("merge"), cond, "left")
    keep = F.col("_covered_by").isNull() | (F.col(ORDER).isNotNull() & (F.col("_covered_by") <= F.col(ORDER)))
    return joined.where(keep).drop("_c_interval", "_c_symbol", "_c_day", "_covered_by")


def apply_deliveries(
    feed: DataFrame,
    deliveries: DataFrame,
    base: DataFrame | None = None,
    zone: str = NEW_YORK,
    ingested_at: Column | None = None,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Stored bars after applying ``deliveries`` (with their ``feed`` rows) onto ``base``.

    Returns the 14 bar columns plus ``delivery_id``, ``landed_at``, ``_order``
    and the feed position columns when the feed has them.  Rows whose
    wall-clock start is ambiguous, or that lack a required value, are not stored.

    Where ``base`` carries the columns of ``schemas.APPENDED_BY``, its rows keep
    their place in the order, so a delivery that comes late replaces only what
    was delivered before it.  Rows that one of ``deliveries`` appended earlier are
    removed first, so applying a delivery again gives the same rows as applying
    it once.  ``carried`` lists the symbols of ``deliveries``, and of any
    delivery already in ``base`` that comes after one of them; by default it is
    counted from ``feed``.

    Delivered rows meet the covers before they are conformed: the join
    shuffles them by ``(interval, symbol, trading_date)``, so the per-row
    time-zone work runs spread over the join's tasks, and only for rows
    that survive.
    """
    attached = attach_deliveries(feed, deliveries)
    if carried is None:
        carried = carried_symbols(feed, deliveries)
    else:
        # A stored list is often in one partition, and each of its rows becomes up to a year of days.
        carried = spread(carried, "interval", "symbol", "window_start")
    covers = latest_covers(carried)
    extra = [c for c in ("_file", "_row") if c in feed.columns]
    kept = surviving_rows(attached.withColumn("trading_date", F.to_date("bar_start")), covers)
    rows = complete_bars(kept, zone, ingested_at, keep=("delivery_id", "landed_at", ORDER, *extra))
    if base is not None:
        if "delivery_id" in base.columns:
            base = base.join(broadcast_if_small(deliveries.select("delivery_id")), "delivery_id", "left_anti")
            order = F.when(F.col("delivery_id").isNotNull(), delivery_order())
        else:
            order = F.lit(None).cast(attached.schema[ORDER].dataType)
        rows = rows.unionByName(surviving_rows(base.withColumn(ORDER, order), covers), allowMissingColumns=True)
    return rows


def stored_bars(feed: DataFrame, deliveries: DataFrame, zone: str = NEW_YORK,
                ingested_at: Column | None = None) -> DataFrame:
    """The 14-column stored bars after applying every landed delivery from an empty store."""
    return apply_deliveries(feed, deliveries, None, zone, ingested_at).select(*schemas.BAR_COLUMNS)


# Reference SQL (DuckDB, over tables named bar_feed and deliveries): the stored
# bars as common table expressions ending in ``stored``.  A row is stored when
# no later-applied delivery of its interval covers its symbol and date, and its
# wall-clock start does not occur twice; ``start_us`` is the start instant in
# epoch microseconds (a skipped wall time moves to the transition instant).
STORED_BARS_SQL = """
WITH fd AS (
  SELECT f.*, d.landed_at, d.window_start, d.window_end, d.interval AS d_interval,
         CAST(f.bar_start AS DATE) AS trading_date,
         f.bar_start AT TIME ZONE 'America/New_York' AS t0
  FROM bar_feed f JOIN deliveries d ON f.delivery_id = d.delivery_id
),
pairs AS (
  SELECT DISTINCT delivery_id, d_interval, symbol, window_start, window_end, landed_at FROM fd
),
stored AS (
  SELECT fd.symbol, fd.interval, fd.trading_date, fd.bar_start, fd.delivery_id, fd.landed_at,
    CASE WHEN timezone('America/New_York', fd.t0) <> fd.bar_start
         THEN epoch_us(fd.t0) - epoch_us(fd.t0) % 3600000000 ELSE epoch_us(fd.t0) END AS start_us,
    CASE WHEN isnan(fd.open) THEN NULL ELSE fd.open END AS open,
    CASE WHEN isnan(fd.high) THEN NULL ELSE fd.high END AS high,
    CASE WHEN isnan(fd.low) THEN NULL ELSE fd.low END AS low,
    CASE WHEN isnan(fd.close) THEN NULL ELSE fd.close END AS close,
    CASE WHEN isnan(fd.adj_close) THEN NULL ELSE fd.adj_close END AS adj_close,
    fd.volume,
    CASE WHEN isnan(fd.dividends) THEN NULL ELSE fd.dividends END AS dividends,
    CASE WHEN isnan(fd.stock_splits) THEN NULL ELSE fd.stock_splits END AS stock_splits
  FROM fd
  WHERE NOT (timezone('America/New_York', fd.t0 + INTERVAL 1 HOUR) = fd.bar_start
             OR timezone('America/New_York', fd.t0 - INTERVAL 1 HOUR) = fd.bar_start)
    AND NOT EXISTS (
      SELECT 1 FROM pairs p
      WHERE p.d_interval = fd.interval AND p.symbol = fd.symbol
        AND fd.trading_date BETWEEN p.window_start AND p.window_end
        AND (p.landed_at > fd.landed_at OR (p.landed_at = fd.landed_at AND p.delivery_id > fd.delivery_id)))
)
"""
