"""The regular trading session: missing intraday bars, intraday bars against daily ones, and volume over the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.clock import DAY_US, MINUTE_US, NEW_YORK, local_micros, minute_of_day
from barlake.session import spread

# The session in New York, as minutes after midnight; its last minute is 15:59.
OPEN_MINUTE, CLOSE_MINUTE = 9 * 60 + 30, 16 * 60
MINUTES = {"60m": 60, "15m": 15, "5m": 5, "1m": 1}
WORD = 60  # slots kept in one whole number


def _minutes(interval: str = "interval") -> Column:
    """Minutes between the bars of an interval; NULL for daily bars."""
    return F.create_map(*[F.lit(x) for item in MINUTES.items() for x in item])[F.col(interval)]


def requested_days(deliveries: DataFrame, bars: DataFrame) -> DataFrame:
    """Weekdays for which an intraday interval of a symbol was requested, and on which it traded.

    A symbol traded on the dates of its stored bars of any interval.
    """
    asked = deliveries.where(F.col("interval").isin(*MINUTES) & (F.col("window_start") <= F.col("window_end")))
    windows = asked.select("interval", F.explode("requested_symbols").alias("symbol"), "window_start", "window_end").distinct()
    windows = spread(windows, "interval", "symbol", "window_start")
    days = windows.select("interval", "symbol", F.explode(F.sequence("window_start", "window_end")).alias("trading_date"))
    weekdays = days.where(~F.dayofweek("trading_date").isin(1, 7)).distinct()
    return weekdays.join(bars.select("symbol", "trading_date").distinct(), ["symbol", "trading_date"], "left_semi")


def session_gaps(bars: DataFrame, deliveries: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Session slots of :func:`requested_days` at which no stored bar starts: ``slot_start`` is the wall-clock time.

    Slots run from the opening to the close, one interval apart.  The filled slots of a symbol's
    day travel as bits of a few numbers, so even 390 one-minute bars are one row.
    """
    wall = F.pmod(local_micros(F.col("bar_start_utc"), zone), F.lit(DAY_US)) - F.lit(OPEN_MINUTE * MINUTE_US)
    starts = bars.where(F.col("interval").isin(*MINUTES)).select("interval", "symbol", "trading_date", wall.alias("_us"), (_minutes().cast("long") * F.lit(MINUTE_US)).alias("_step"))
    inside = (F.col("_us") >= 0) & (F.col("_us") < (CLOSE_MINUTE - OPEN_MINUTE) * MINUTE_US) & (F.col("_us") % F.col("_step") == 0)
    # Bars that fill no slot stay, without one: a filter would repeat the zone arithmetic for every delivered row.
    slot = F.when(inside, (F.col("_us") / F.col("_step")).cast("int"))
    bit = F.expr(f"shiftleft(1L, _slot % {WORD})")
    words = range((CLOSE_MINUTE - OPEN_MINUTE) // WORD + 1)
    filled = starts.withColumn("_slot", slot).groupBy("interval", "symbol", "trading_date").agg(
        *[F.coalesce(F.bit_or(F.when(F.floor(F.col("_slot") / WORD) == i, bit)), F.lit(0)).alias(f"_w{i}") for i in words])
    checked = requested_days(deliveries, bars).join(filled, ["interval", "symbol", "trading_date"], "left")
    filled_words = F.array(*[F.coalesce(f"_w{i}", F.lit(0)) for i in words])
    last = F.ceil(F.lit(CLOSE_MINUTE - OPEN_MINUTE) / _minutes()).cast("int") - 1
    slots = checked.select("interval", "symbol", "trading_date", filled_words.alias("_words"), F.explode(F.sequence(F.lit(0), last)).alias("_slot"))
    taken = F.expr(f"getbit(_words[cast(_slot div {WORD} as int)], _slot % {WORD})")
    start = F.col("trading_date").cast("timestamp_ntz") + F.make_dt_interval(mins=F.lit(OPEN_MINUTE) + F.col("_slot") * _minutes())
    return slots.where(taken == 0).select("interval", "symbol", "trading_date", start.alias("slot_start"))


def _session_bars(bars: DataFrame, zone: str) -> DataFrame:
    """Intraday bars of the regular session, one for each start: the one with the greatest close, then volume."""
    session = bars.where(F.col("interval").isin(*schemas.INTRADAY_INTERVALS) & minute_of_day(F.col("bar_start_et"), zone).between(OPEN_MINUTE, CLOSE_MINUTE - 1))
    return session.groupBy("interval", "symbol", "trading_date", "bar_start_utc").agg(F.max(F.struct("close", "volume", "open", "high", "low")).alias("_b"))


def volume_profile(bars: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """The mean share of a session's volume that a symbol trades in each slot of the day.

    ``slot`` is the slot's start in minutes after midnight, and a bar belongs to the slot it starts in.
    Every session with volume weighs the same, and slots without bars count as zero.  Bars without a
    volume, or with a negative one, are left out.
    """
    key = ["interval", "symbol", "trading_date"]
    traded = _session_bars(bars, zone).where(F.col("_b.volume") >= 0)
    since_open = minute_of_day(F.col("bar_start_utc"), zone) - OPEN_MINUTE
    slot = (since_open - since_open % _minutes() + OPEN_MINUTE).cast("int")
    volumes = traded.groupBy(*key, slot.alias("slot")).agg(F.sum("_b.volume").alias("_volume"))
    session = Window.partitionBy(*key)
    shares = volumes.select(*key, "slot", F.min("slot").over(session).alias("_first"), "_volume", F.sum("_volume").over(session).alias("_total")).where("_total > 0")
    slots = shares.groupBy("interval", "symbol", "slot").agg(
        F.sum(F.col("_volume") / F.col("_total")).alias("_share"), F.count_if(F.col("slot") == F.col("_first")).alias("_sessions"))
    symbols = slots.groupBy("interval", "symbol").agg(
        F.sum("_sessions").alias("sessions"), F.map_from_entries(F.collect_list(F.struct("slot", "_share"))).alias("_shares"))
    every = F.sequence(F.lit(OPEN_MINUTE), F.lit(CLOSE_MINUTE - 1), _minutes())
    return symbols.withColumn("slot", F.explode(every)).select(
        "interval", "symbol", "slot", "sessions", (F.coalesce(F.try_element_at("_shares", "slot"), F.lit(0.0)) / F.col("sessions")).alias("mean_share"))


def reconcile_with_daily(bars: DataFrame, daily: DataFrame, zone: str = NEW_YORK) -> DataFrame:
    """Session bars of each intraday interval rolled up to a day, beside the daily bar.

    ``daily`` has one row per symbol and date.  Of bars that share a start the one with the greatest
    close, then volume, counts.  ``close_diff`` is the relative difference of the closes and
    ``volume_ratio`` the share of the daily volume; both are NULL where they can't be computed.
    """
    key = ["interval", "symbol", "trading_date"]
    once = _session_bars(bars, zone)
    rolled = once.groupBy(*key).agg(
        F.count(F.lit(1)).alias("bars"), F.min_by("_b.open", "bar_start_utc").alias("open"), F.max("_b.high").alias("high"),
        F.min("_b.low").alias("low"), F.max_by("_b.close", "bar_start_utc").alias("close"), F.sum("_b.volume").alias("volume"))
    stored = daily.select("symbol", "trading_date", F.col("close").alias("daily_close"), F.col("volume").alias("daily_volume"))
    return rolled.join(stored, ["symbol", "trading_date"], "left").select(
        *key, "bars", "open", "high", "low", "close", "volume", "daily_close", "daily_volume",
        (F.try_divide("close", "daily_close") - 1).alias("close_diff"),
        F.try_divide(F.col("volume").cast("double"), F.col("daily_volume").cast("double")).alias("volume_ratio"))
