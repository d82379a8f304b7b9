"""Corporate-action adjustment: split factors, total-return factors, adjusted bars.

Prices arrive already split-adjusted.  The cumulative split factor turns them
back into the prices that actually traded (``close_raw``); the cumulative
dividend factor turns closes into total-return closes (``adj_close_tr``).
Both factors are products over the strictly later rows of a symbol.

The products run on one window ordered by date *descending* with a frame
growing from the first row to the previous one, so both factors and the
previous close share one exchange and one sort, and the frame grows
incrementally instead of being recomputed per row.  A symbol's daily series
has at most one row per calendar day, so the per-symbol window is bounded by
the length of the history, not by the number of deliveries.

Factors depend on later rows and on the previous close: filter dates only
after adjusting.  Filtering symbols first is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.numeric import nan_to_null, share
from barlake.operators.replace import STORED_BARS_SQL

DAILY_ADJUSTED_COLUMNS = [
    "symbol", "trading_date", "open", "high", "low", "close", "volume",
    "cum_split_factor", "close_raw", "cum_div_factor", "adj_close_tr",
]
INTRADAY_BAR_COLUMNS = [
    "symbol", "bar_start_utc", "bar_start_et", "trading_date", "open", "high", "low", "close",
    "volume", "interval",
]
FACTOR_COLUMNS = ["cum_split_factor", "close_raw", "cum_div_factor", "adj_close_tr"]


def latest_per_day(bars: DataFrame, order_cols: list[str]) -> DataFrame:
    """One row per ``(symbol, trading_date)``: the one greatest by ``order_cols`` (the last appended).

    ``bars`` hold one interval.  A ``max_by`` aggregate, so duplicates
    collapse map-side.  When ``bars`` carry ``interval``, it joins the
    grouping key: bars that come out of the window-replace join are already
    hash-partitioned by ``(interval, symbol, trading_date)``, and grouping on
    the same columns reuses that partitioning instead of shuffling again.
    """
    keys = [c for c in ("interval", "symbol", "trading_date") if c in bars.columns]
    value_cols = [c for c in bars.columns if c not in keys]
    picked = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_v")
    rest = [c for c in bars.columns if c not in ("symbol", "trading_date")]
    return bars.groupBy(*keys).agg(picked).select(*keys, "_v.*").select("symbol", "trading_date", *rest)


def _descending(by: str = "symbol", order: str = "trading_date") -> Window:
    return Window.partitionBy(by).orderBy(F.col(order).desc())


def future_product(value: str, by: str = "symbol", order: str = "trading_date"):
    """Product of ``value`` over the strictly later rows of the same key; 1.0 on the last row."""
    frame = _descending(by, order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.product(F.col(value)).over(frame), F.lit(1.0))


def _multipliers(series: DataFrame) -> DataFrame:
    close = nan_to_null("close")
    splits = nan_to_null("stock_splits")
    dividends = nan_to_null("dividends")
    prev_close = F.lead(close).over(_descending())
    return series.withColumns({
        "close": close,
        "_split_m": F.when(splits > 0, F.try_divide(F.lit(1.0), splits)).otherwise(F.lit(1.0)),
        "_div_m": F.when(
            (dividends > 0) & (dividends < prev_close),
            F.lit(1.0) - F.try_divide(dividends, prev_close),
        ).otherwise(F.lit(1.0)),
    })


def adjust_daily(series: DataFrame) -> DataFrame:
    """Adds both factors, ``close_raw`` and ``adj_close_tr`` to a daily series.

    ``series`` must be unique on ``(symbol, trading_date)``.  The split
    multiplier is ``1 / stock_splits`` where positive, else 1; the dividend
    multiplier is ``1 - dividends / prev_close`` where ``0 < dividends <
    prev_close``, else 1.  NaN counts as NULL.
    """
    m = _multipliers(series)
    out = m.withColumns({
        "cum_split_factor": future_product("_split_m"),
        "cum_div_factor": future_product("_div_m"),
    })
    out = out.withColumns({
        "close_raw": F.try_divide(F.col("close"), F.col("cum_split_factor")),
        "adj_close_tr": F.col("close") * F.col("cum_div_factor"),
    })
    return out.drop("_split_m", "_div_m")


def adjusted_daily(series: DataFrame) -> DataFrame:
    """The daily adjusted table: OHLC and volume pass through; the provider's adj_close is unused."""
    return adjust_daily(series).select(*DAILY_ADJUSTED_COLUMNS)


def split_factor(series: DataFrame) -> DataFrame:
    out = adjust_daily(series)
    return out.select("symbol", "trading_date", "close", nan_to_null("stock_splits").alias("stock_splits"),
                      "cum_split_factor", "close_raw")


def total_return_factor(series: DataFrame) -> DataFrame:
    out = adjust_daily(series)
    return out.select("symbol", "trading_date", "close", nan_to_null("dividends").alias("dividends"),
                      "cum_div_factor", "adj_close_tr")


def adjusted_intraday(intraday: DataFrame, daily_adjusted: DataFrame,
                      intervals: tuple[str, ...] = schemas.INTRADAY_INTERVALS) -> DataFrame:
    """Intraday bars with their day's factors; no daily row means factors of 1.0.

    An equi-join on ``(interval, symbol, trading_date)``: the daily factors
    (one row per symbol and day) are repeated for each of ``intervals``, the
    interval labels the intraday bars may carry.  Intraday bars, by far the
    larger side, usually arrive hash-partitioned on exactly those columns
    (from the window replace), so only the small factor side is shuffled.
    Every intraday bar matches at most once.
    """
    labels = F.array(*[F.lit(i) for i in intervals])
    factors = daily_adjusted.select(
        F.explode(labels).alias("interval"), "symbol", "trading_date",
        F.col("cum_split_factor").alias("_sf"), F.col("cum_div_factor").alias("_df"),
    )
    joined = intraday.select(*INTRADAY_BAR_COLUMNS).join(factors, ["interval", "symbol", "trading_date"], "left")
    sf = F.coalesce("_sf", F.lit(1.0))
    dvf = F.coalesce("_df", F.lit(1.0))
    close = nan_to_null("close")
    return joined.select(
        *INTRADAY_BAR_COLUMNS[:7], close.alias("close"), "volume", "interval",
        sf.alias("cum_split_factor"),
        F.try_divide(close, sf).alias("close_raw"),
        dvf.alias("cum_div_factor"),
        (close * dvf).alias("adj_close_tr"),
    )


def corporate_action_events(series: DataFrame) -> DataFrame:
    """One row per non-zero split or dividend: ``(symbol, trading_date, action, value)``."""
    events = series.select(
        "symbol", "trading_date",
        F.explode(F.array(
            F.struct(F.lit("dividend").alias("action"), nan_to_null("dividends").alias("value")),
            F.struct(F.lit("split").alias("action"), nan_to_null("stock_splits").alias("value")),
        )).alias("_e"),
    ).select("symbol", "trading_date", "_e.action", "_e.value")
    return events.where(F.col("value").isNotNull() & (F.col("value") != 0))


def adjusted_close_agreement(series: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per symbol: how often the total-return close misses the provider's adjusted close.

    Compares ``adj_close_tr`` with the provider's ``adj_close`` on every daily
    row where both are present (NaN counts as missing).  Returns ``compared``,
    ``off`` (rows whose absolute difference exceeds ``tolerance``, a cent by
    default), their ``share`` (NULL when nothing is compared) and the largest
    absolute difference.  Symbols with no comparable row are kept with
    ``compared = 0``, so a symbol whose provider column is empty is visible.
    One partial aggregate on top of the factor window.
    """
    out = adjust_daily(series)
    diff = F.abs(F.col("adj_close_tr") - nan_to_null("adj_close"))
    both = diff.isNotNull()
    agg = out.groupBy("symbol").agg(
        F.count_if(both).alias("compared"),
        F.count_if(both & (diff > F.lit(tolerance))).alias("off"),
        F.max(diff).alias("max_abs_diff"),
    )
    return agg.select(
        "symbol", F.col("compared").cast("long"), F.col("off").cast("long"),
        share(F.col("off"), F.col("compared")).alias("share"), "max_abs_diff",
    )


# Reference SQL (DuckDB, over tables named bar_feed and deliveries): the daily
# series and both factors.  Each factor multiplies the strictly later rows from
# the latest day backwards, the same order as the job, so the values agree to
# the last bit.
# Where one delivery carries differing rows for a day, the series keeps the
# greatest values; the job keeps the last appended (its place in the file).
DAILY_FACTORS_SQL = STORED_BARS_SQL + """,
series AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, trading_date
      ORDER BY landed_at DESC, delivery_id DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST,
               dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
    FROM stored WHERE interval = '1d'
  ) WHERE rn = 1
),
multipliers AS (
  SELECT *,
    CASE WHEN stock_splits > 0 THEN 1.0::DOUBLE / stock_splits ELSE 1.0::DOUBLE END AS split_m,
    CASE WHEN dividends > 0 AND dividends < lag(close) OVER (PARTITION BY symbol ORDER BY trading_date)
         THEN 1.0::DOUBLE - dividends / lag(close) OVER (PARTITION BY symbol ORDER BY trading_date)
         ELSE 1.0::DOUBLE END AS div_m
  FROM series
),
factors AS (
  SELECT *,
    coalesce(list_reduce(list(split_m) OVER later, lambda a, b: a * b), 1.0::DOUBLE) AS cum_split_factor,
    coalesce(list_reduce(list(div_m) OVER later, lambda a, b: a * b), 1.0::DOUBLE) AS cum_div_factor
  FROM multipliers
  WINDOW later AS (PARTITION BY symbol ORDER BY trading_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
"""

ADJUSTED_DAILY_SQL = DAILY_FACTORS_SQL + """
SELECT symbol, trading_date, open, high, low, close, volume,
       cum_split_factor, close / cum_split_factor AS close_raw, cum_div_factor, close * cum_div_factor AS adj_close_tr
FROM factors
"""

SPLIT_FACTOR_SQL = DAILY_FACTORS_SQL + """
SELECT symbol, trading_date, close, stock_splits, cum_split_factor, close / cum_split_factor AS close_raw
FROM factors
"""

TOTAL_RETURN_FACTOR_SQL = DAILY_FACTORS_SQL + """
SELECT symbol, trading_date, close, dividends, cum_div_factor, close * cum_div_factor AS adj_close_tr
FROM factors
"""

CORPORATE_ACTION_EVENTS_SQL = DAILY_FACTORS_SQL + """
SELECT symbol, trading_date, 'dividend' AS action, dividends AS value FROM series WHERE dividends <> 0
UNION ALL
SELECT symbol, trading_date, 'split' AS action, stock_splits AS value FROM series WHERE stock_splits <> 0
"""

ADJUSTED_CLOSE_AGREEMENT_SQL = DAILY_FACTORS_SQL + """
SELECT symbol,
  CAST(count(*) FILTER (WHERE d IS NOT NULL) AS BIGINT) AS compared,
  CAST(count(*) FILTER (WHERE d > 0.01) AS BIGINT) AS off,
  CAST(count(*) FILTER (WHERE d > 0.01) AS DOUBLE) / nullif(count(*) FILTER (WHERE d IS NOT NULL), 0) AS share,
  max(d) AS max_abs_diff
FROM (SELECT symbol, abs(close * cum_div_factor - adj_close) AS d FROM factors)
GROUP BY symbol
"""
