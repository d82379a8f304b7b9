"""Backtests on the members an index had at the time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.numeric import nan_to_null
from barlake.operators.universe import spell_holds
from barlake.session import broadcast_if_small

BUCKETS = 5


def month_end_prices(adjusted: DataFrame, until: dt.date, back: int, ahead: int = 1) -> DataFrame:
    """Each symbol's last total-return close of every month, with those ``back`` months before and ``ahead`` after.

    Rows after ``until`` and closes that are missing or not positive don't count.  A month without
    a price gives NULL, however near the next one is.
    """
    close = nan_to_null("adj_close_tr")
    priced = adjusted.where((F.col("trading_date") <= F.lit(until)) & (close > 0))
    monthly = priced.groupBy("symbol", F.trunc("trading_date", "month").alias("month")).agg(F.max_by("adj_close_tr", "trading_date").alias("price"))
    by_month = Window.partitionBy("symbol").orderBy(F.year("month") * 12 + F.month("month"))
    return monthly.withColumns({"before": F.first("price").over(by_month.rangeBetween(-back, -back)),
                                "after": F.first("price").over(by_month.rangeBetween(ahead, ahead))})


def momentum_backtest(adjusted: DataFrame, spells: DataFrame, until: dt.date, months: int = 6) -> DataFrame:
    """Per index, month and fifth of its members by past return: their number, mean past return and mean next return.

    Members are those of the month's last day that have a price in it and ``months`` before.  They
    are ranked by the return in between, equal ones by symbol; bucket 1 holds the lowest.  A member
    without a price in the next month keeps its place and is left out of the mean next return.
    """
    prices = month_end_prices(adjusted, until, months).where(F.col("before").isNotNull())
    spells = broadcast_if_small(spells.select("index_code", "symbol", "date_added", "date_removed"))
    members = prices.join(spells, "symbol").where(spell_holds(F.last_day("month"))).select(
        "index_code", "symbol", "month", (F.col("price") / F.col("before") - 1).alias("signal"), (F.col("after") / F.col("price") - 1).alias("next")).distinct()
    ranked = Window.partitionBy("index_code", "month")
    place, size = F.row_number().over(ranked.orderBy("signal", "symbol")), F.count(F.lit(1)).over(ranked)
    bucket = (F.floor(BUCKETS * (place - 1) / size) + 1).cast("int")
    return members.withColumn("bucket", bucket).groupBy("index_code", "month", "bucket").agg(
        F.count(F.lit(1)).alias("members"), F.avg("signal").alias("mean_signal"), F.avg("next").alias("mean_next_return"))
