"""Conforming delivered rows to the 14-column bar schema, and setting bad rows aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.clock import NEW_YORK, add_instant, is_ambiguous_wall_time
from barlake.functions.numeric import nan_to_null

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close", "dividends", "stock_splits")


def conform_bars(feed: DataFrame, zone: str = NEW_YORK, ingested_at: Column | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One 14-column bar row per feed row, repeats kept; ``keep`` names extra columns to carry.

    ``trading_date`` is the calendar date of the wall-clock start; both
    timestamps hold the instant of that wall time in ``zone`` (NULL when it is
    ambiguous).  NaN prices become NULL.
    """
    with_instant = add_instant(feed, "bar_start", "_instant", zone)
    ingested = ingested_at if ingested_at is not None else F.current_timestamp()
    exprs = {
        "symbol": F.col("symbol"),
        "bar_start_utc": F.col("_instant"),
        "bar_start_et": F.col("_instant"),
        # reuse a date computed upstream, so partitioning on it carries over
        "trading_date": F.col("trading_date") if "trading_date" in feed.columns else F.to_date(F.col("bar_start")),
        "volume": F.col("volume").cast("long"),
        "interval": F.col("interval"),
        "_ingested_at": ingested,
    }
    for c in PRICE_COLUMNS:
        exprs[c] = nan_to_null(F.col(c).cast("double"))
    return with_instant.select(*[exprs[c].alias(c) for c in schemas.BAR_COLUMNS], *[F.col(c) for c in keep])


REQUIRED = [f.name for f in schemas.BAR_SCHEMA if not f.nullable]
STARTS = ("bar_start_utc", "bar_start_et")


def complete_bars(feed: DataFrame, zone: str = NEW_YORK, ingested_at: Column | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """The rows of :func:`conform_bars` that have a value in every required column.

    Whether a bar has a start is seen from its wall-clock time.  Spark would move a filter on the
    finished instants down to all delivered rows, and repeat their whole arithmetic in it.
    """
    placed = feed.where(~is_ambiguous_wall_time(F.col("bar_start"), zone))
    return conform_bars(placed, zone, ingested_at, keep).dropna(subset=[c for c in REQUIRED if c not in STARTS])


def missing_required(bars: DataFrame) -> DataFrame:
    """Rows with a NULL in any required bar column, with the offending column names."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED]), lambda x: x.isNotNull()
    )
    return bars.withColumn("missing_columns", missing).where(F.size("missing_columns") > 0)


def quarantine_reasons(feed: DataFrame, deliveries: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """One row per feed row and reason it cannot be stored as delivered.

    Reasons: ``ambiguous_time`` (a wall time that occurs twice),
    ``outside_window`` (date outside the delivery's window) and
    ``interval_mismatch`` (interval differs from the delivery's).
    """
    d = deliveries.select(
        "delivery_id", F.col("interval").alias("_d_interval"), "window_start", "window_end"
    )
    day = F.to_date("bar_start")
    reasons = F.array(
        F.when(is_ambiguous_wall_time(F.col("bar_start"), zone), F.lit("ambiguous_time")),
        F.when(~day.between(F.col("window_start"), F.col("window_end")), F.lit("outside_window")),
        F.when(F.col("interval") != F.col("_d_interval"), F.lit("interval_mismatch")),
    )
    return (
        feed.join(d, "delivery_id", "left")
        .select("delivery_id", "symbol", "interval", "bar_start", F.explode(reasons).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# Reference SQL (DuckDB, over tables named bar_feed and deliveries).
QUARANTINE_FEED_ROWS_SQL = """
WITH fd AS (
  SELECT f.delivery_id, f.symbol, f.interval, f.bar_start, d.interval AS d_interval, d.window_start, d.window_end,
         f.bar_start AT TIME ZONE 'America/New_York' AS t0
  FROM bar_feed f LEFT JOIN deliveries d ON f.delivery_id = d.delivery_id
)
SELECT delivery_id, symbol, interval, bar_start, 'ambiguous_time' AS reason FROM fd
WHERE timezone('America/New_York', t0 + INTERVAL 1 HOUR) = bar_start
   OR timezone('America/New_York', t0 - INTERVAL 1 HOUR) = bar_start
UNION ALL
SELECT delivery_id, symbol, interval, bar_start, 'outside_window' FROM fd
WHERE CAST(bar_start AS DATE) NOT BETWEEN window_start AND window_end
UNION ALL
SELECT delivery_id, symbol, interval, bar_start, 'interval_mismatch' FROM fd WHERE interval <> d_interval
"""
