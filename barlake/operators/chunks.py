"""Planning load chunks and resuming from a ledger.

A load range is split into inclusive chunks: calendar ``year``, calendar
``month``, ``week`` (seven days counted from the range start, not ISO weeks)
or one ``range``.  Chunks are clipped to the range and tile it; a reversed
range gives no chunks for every kind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas

REQUEST_SCHEMA = "interval string, range_start date, range_end date, chunk_kind string"
COMPLETED_STATUSES = ("success", "empty")


def default_requests(spark: SparkSession, today: dt.date, intervals: tuple[str, ...] = schemas.INTERVALS,
                     chunk_kind: str | None = None) -> DataFrame:
    """One request per interval: ``[today - lookback, today]`` with its default chunk kind."""
    rows = []
    for i in intervals:
        p = schemas.policy(i)
        rows.append((i, today - dt.timedelta(days=p.lookback_days), today, chunk_kind or p.chunk_kind))
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def range_requests(spark: SparkSession, start: dt.date | None, end: dt.date | None,
                   intervals: tuple[str, ...] = schemas.INTERVALS, chunk_kind: str | None = None) -> DataFrame:
    """One request per interval over an explicit inclusive range; a lone bound is an error."""
    if (start is None) != (end is None):
        raise ValueError("give both a start and an end date, or neither")
    rows = [(i, start, end, chunk_kind or schemas.policy(i).chunk_kind) for i in intervals]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def _chunk_starts(kind: Column, start: Column, end: Column) -> Column:
    """Start dates of the chunks of ``[start, end]`` for each kind."""
    year_starts = F.sequence(F.trunc(start, "year"), F.trunc(end, "year"), F.expr("INTERVAL 1 YEAR"))
    month_starts = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    week_starts = F.sequence(start, end, F.expr("INTERVAL 7 DAY"))
    return (
        F.when(kind == "year", year_starts)
        .when(kind == "month", month_starts)
        .when(kind == "week", week_starts)
        .when(kind == "range", F.array(start))
    )


def _chunk_end(kind: Column, chunk_start: Column) -> Column:
    return (
        F.when(kind == "year", F.make_date(F.year(chunk_start), F.lit(12), F.lit(31)))
        .when(kind == "month", F.last_day(chunk_start))
        .when(kind == "week", F.date_add(chunk_start, 6))
    )


def chunk_rows(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Expands rows holding ``interval, range_start, range_end, chunk_kind`` into one row per chunk.

    Chunks are clipped to their range; a reversed range gives none and an
    unknown kind is an error.  ``keep`` names further columns to carry.
    """
    kinds = F.col("chunk_kind")
    known = kinds.isin(*schemas.CHUNK_KINDS)
    checked = requests.withColumn(
        "chunk_kind", F.when(known, kinds).otherwise(F.raise_error(F.concat(F.lit("unknown chunk kind: "), kinds)))
    )
    forward = checked.where(F.col("range_start") <= F.col("range_end"))
    starts = forward.select(
        *keep, "interval", "range_start", "range_end", "chunk_kind",
        F.explode(_chunk_starts(F.col("chunk_kind"), F.col("range_start"), F.col("range_end"))).alias("_s"),
    )
    end = F.coalesce(_chunk_end(F.col("chunk_kind"), F.col("_s")), F.col("range_end"))
    return starts.select(
        *keep,
        "interval",
        F.greatest(F.col("_s"), F.col("range_start")).alias("chunk_start"),
        F.least(end, F.col("range_end")).alias("chunk_end"),
        "chunk_kind",
    )


def plan_chunks(requests: DataFrame) -> DataFrame:
    """Inclusive chunks of each request: ``(interval, chunk_start, chunk_end, chunk_kind)``."""
    return chunk_rows(requests)


def completed_chunks(ledger: DataFrame | None, interval: str | None = None) -> DataFrame | None:
    """Distinct chunks with any ``success`` or ``empty`` attempt, even if another attempt failed."""
    if ledger is None:
        return None
    done = ledger.where(F.col("status").isin(*COMPLETED_STATUSES))
    if interval is not None:
        done = done.where(F.col("interval") == interval)
    return done.select("interval", "chunk_start", "chunk_end").distinct()


def pending_chunks(planned: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Planned chunks without a completed ledger row of the same interval, start and end.

    A chunk covered by a larger or differently aligned completed chunk is
    still pending.
    """
    done = completed_chunks(ledger)
    if done is None:
        return planned
    return planned.join(done, ["interval", "chunk_start", "chunk_end"], "left_anti")


# Reference SQL (DuckDB, over the table load_attempts).
COMPLETED_CHUNKS_SQL = """
SELECT DISTINCT interval, chunk_start, chunk_end FROM load_attempts WHERE status IN ('success', 'empty')
"""

# Reference SQL (DuckDB): inclusive chunks of per-interval ranges, each interval
# by its default kind; then the default daily-run ranges ending 2026-12-31, the
# backfill of 2020-01-01 to 2026-12-31, and the backfill chunks the ledger has
# not completed.
def _chunks_sql(requests: str) -> str:
    """Chunks of ``requests``: SQL rows of (interval, range_start, range_end, chunk_kind)."""
    return f"""
WITH req AS (
  SELECT * FROM (VALUES {requests}) AS t(interval, range_start, range_end, chunk_kind)
),
periods AS (
  SELECT interval, range_start, range_end, chunk_kind,
    CAST(unnest(generate_series(
      CASE chunk_kind WHEN 'week' THEN CAST(range_start AS TIMESTAMP) ELSE date_trunc(chunk_kind, CAST(range_start AS TIMESTAMP)) END,
      CAST(range_end AS TIMESTAMP),
      CASE chunk_kind WHEN 'year' THEN INTERVAL 1 YEAR WHEN 'month' THEN INTERVAL 1 MONTH ELSE INTERVAL 7 DAY END
    )) AS DATE) AS p
  FROM req
)
SELECT interval,
  greatest(p, range_start) AS chunk_start,
  least(CASE chunk_kind
          WHEN 'year' THEN CAST(date_trunc('year', p) + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE)
          WHEN 'month' THEN last_day(p)
          ELSE CAST(p + INTERVAL 6 DAY AS DATE) END,
        range_end) AS chunk_end,
  chunk_kind
FROM periods
"""


PLAN_CHUNKS_SQL = _chunks_sql(
    "('1d', DATE '2026-12-24', DATE '2026-12-31', 'year'), ('60m', DATE '2026-12-24', DATE '2026-12-31', 'month'), "
    "('15m', DATE '2026-12-24', DATE '2026-12-31', 'month'), ('5m', DATE '2026-12-24', DATE '2026-12-31', 'month'), "
    "('1m', DATE '2026-12-28', DATE '2026-12-31', 'week')"
)

BACKFILL_CHUNKS_SQL = _chunks_sql(", ".join(
    f"('{i}', DATE '2020-01-01', DATE '2026-12-31', '{k}')"
    for i, k in (("1d", "year"), ("60m", "month"), ("15m", "month"), ("5m", "month"), ("1m", "week"))
))

PENDING_CHUNKS_SQL = f"""
SELECT * FROM ({BACKFILL_CHUNKS_SQL}) p
WHERE NOT EXISTS (
  SELECT 1 FROM load_attempts a
  WHERE a.status IN ('success', 'empty') AND a.interval = p.interval
    AND a.chunk_start = p.chunk_start AND a.chunk_end = p.chunk_end)
"""
