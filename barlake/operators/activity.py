"""Analytics over stored bars joined to the symbol dimension and membership spells."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.dates import weekdays_between
from barlake.functions.numeric import nan_to_null
from barlake.operators.universe import spell_holds
from barlake.session import broadcast_if_small


def union_intervals(tables: Iterable[DataFrame]) -> DataFrame:
    """Several per-interval bar tables as one result, told apart by their ``interval`` column.

    All rows are kept, repeats included; columns are matched by name.  A
    narrow union: no shuffle, each table keeps its own scan and pruning.
    """
    frames = [t.select(*schemas.BAR_COLUMNS) for t in tables]
    if not frames:
        raise ValueError("give at least one bar table")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def symbol_attributes(dim: DataFrame) -> DataFrame:
    """One row per symbol: the dimension row refreshed last when the symbol is in several indexes."""
    picked = dim.groupBy("symbol").agg(
        F.max_by(F.struct("sector", "industry", "name", "index_code"),
                 F.struct("last_refreshed_at", "index_code")).alias("_a")
    )
    return picked.select("symbol", "_a.sector", "_a.industry", "_a.name")


def group_activity(daily: DataFrame, dim: DataFrame, level: str) -> DataFrame:
    """Per ``level`` (sector or industry) and trading day: distinct symbols and summed volume.

    Symbols without a dimension row, or with a NULL ``level``, group under
    NULL.  The symbol attributes have one row per symbol, so the left join
    matches each bar at most once.
    """
    if level not in ("sector", "industry"):
        raise ValueError("level must be 'sector' or 'industry'")
    # One row per symbol: broadcast when within the checked bound, so the bars
    # are not shuffled by symbol (a hot symbol would land in one task).
    attrs = broadcast_if_small(symbol_attributes(dim).select("symbol", level))
    joined = daily.select("symbol", "trading_date", "volume").join(attrs, "symbol", "left")
    return joined.groupBy(level, "trading_date").agg(
        F.count_distinct("symbol").cast("long").alias("symbols"),
        F.sum("volume").cast("long").alias("volume"),
    )


def active_symbol_freshness(active: DataFrame, daily: DataFrame, today: dt.date) -> DataFrame:
    """Per active symbol: latest stored daily date on or before ``today`` and its lag in weekdays."""
    last = (
        daily.where(F.col("trading_date") <= F.lit(today))
        .groupBy("symbol").agg(F.max("trading_date").alias("last_bar_date"))
    )
    j = active.select("symbol").join(last, "symbol", "left")
    lag = F.when(F.col("last_bar_date").isNotNull(), weekdays_between(F.col("last_bar_date"), F.lit(today)))
    return j.select("symbol", "last_bar_date", lag.cast("long").alias("lag_weekdays"))


def bars_outside_universe(bars: DataFrame, dim: DataFrame) -> DataFrame:
    """Per symbol and interval, stored bars whose symbol has no dimension row at all."""
    known = broadcast_if_small(dim.select("symbol").distinct())
    return bars.join(known, "symbol", "left_anti").groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).cast("long").alias("bars"),
        F.min("trading_date").alias("first_date"),
        F.max("trading_date").alias("last_date"),
    )


def daily_returns(adjusted: DataFrame) -> DataFrame:
    """``r = adj_close_tr / previous adj_close_tr - 1`` per symbol; NULL for the first row or a missing or zero input.

    The window is per symbol over its daily series, one row per day.
    """
    w = Window.partitionBy("symbol").orderBy("trading_date")
    cur = nan_to_null("adj_close_tr")
    prev = F.lag(cur).over(w)
    r = F.when(cur.isNotNull() & prev.isNotNull() & (prev != 0) & (cur != 0), F.try_divide(cur, prev) - 1)
    return adjusted.select("symbol", "trading_date", r.alias("r"))


def member_total_return_index(adjusted: DataFrame, spells: DataFrame) -> DataFrame:
    """Per index and day: equal-weighted mean return of the point-in-time members priced that day.

    A member is priced on a day when it has a bar with a defined return; days
    without any priced member give no row.
    """
    returns = daily_returns(adjusted)
    s = spells.select("index_code", F.col("symbol").alias("_s_symbol"), "date_added", "date_removed")
    cond = (returns["symbol"] == s["_s_symbol"]) & spell_holds(returns["trading_date"])
    # One shuffle on (index_code, trading_date) serves both the de-duplication of
    # overlapping spells and the per-day mean; a day holds at most the index's members.
    members = (
        returns.join(s, cond).select("index_code", "symbol", "trading_date", "r")
        .repartition("index_code", "trading_date").distinct()
    )
    out = members.groupBy("index_code", "trading_date").agg(
        F.avg("r").alias("mean_return"), F.count("r").cast("long").alias("members_priced")
    )
    return out.where(F.col("members_priced") > 0)
