"""Longer bars beside shorter ones, as they were known when the shorter bar started."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.clock import DAY_US, NEW_YORK, local_micros

SHORT_INTERVALS = ("15m", "5m", "1m")


def with_longer_bars(intraday: DataFrame, daily: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Each short intraday bar with the last finished hourly bar and the previous day's close.

    ``intraday`` and ``daily`` are adjusted bars.  An hourly bar counts from an hour after its start,
    on whatever day that was; a daily bar counts from the next day on.  A missing close stays
    missing: no older bar takes its place.  Of bars that share a start the one with the greatest
    close, then volume, counts.

    A day's hourly bars travel as one array per symbol and date of their end.  What earlier days
    leave behind is carried along the symbol's days, so no window holds its intraday bars.
    """
    key = ["interval", "symbol", "trading_date", "bar_start_utc"]
    once = intraday.where(F.col("interval").isin("60m", *SHORT_INTERVALS)).groupBy(*key).agg(
        F.max(F.struct("close", "volume", "adj_close_tr")).alias("_b")).select(*key, F.col("_b.adj_close_tr").alias("close_tr"))
    short = once.where(F.col("interval") != "60m")
    ended = once.where(F.col("interval") == "60m").withColumn("_end", F.expr("bar_start_utc + interval 1 hour"))
    end_date = F.date_from_unix_date(F.floor(local_micros(F.col("_end"), zone) / F.lit(DAY_US)).cast("int"))
    hours = ended.groupBy("symbol", end_date.alias("trading_date")).agg(
        F.collect_list(F.struct("_end", F.col("bar_start_utc").alias("start"), F.col("close_tr").alias("close"))).alias("_hours"))
    closes = daily.select("symbol", "trading_date", F.struct("trading_date", F.col("adj_close_tr").alias("close")).alias("_day"))
    days = short.select("symbol", "trading_date").distinct().unionByName(hours, True).unionByName(closes, True)
    days = days.groupBy("symbol", "trading_date").agg(F.max("_hours").alias("_hours"), F.max("_day").alias("_day"))
    before = Window.partitionBy("symbol").orderBy("trading_date").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(
        "symbol", "trading_date", "_hours", F.last(F.array_max("_hours"), True).over(before).alias("_earlier"),
        F.last("_day", True).over(before).alias("_previous"))
    last_hour = F.array_max(F.filter("_hours", lambda h: h["_end"] <= F.col("bar_start_utc")))
    return short.join(known, ["symbol", "trading_date"]).withColumn("_hour", F.coalesce(last_hour, "_earlier")).select(
        "interval", "symbol", "bar_start_utc", "close_tr", F.col("_hour.start").alias("hour_start_utc"), F.col("_hour.close").alias("hour_close_tr"),
        F.col("_previous.trading_date").alias("previous_date"), F.col("_previous.close").alias("previous_close_tr"))
