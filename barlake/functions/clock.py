"""Wall-clock and instant arithmetic that does not depend on the session time zone.

Bars arrive with naive New York wall-clock starts.  A wall time maps to an
instant as follows: a normal time maps to its one instant; a time inside the
spring-forward gap moves to the first valid local time after the gap; a time
that occurs twice (the fall-back hour) is ambiguous and maps to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"
MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def wall_micros(wall: Column) -> Column:
    """Microseconds of a wall-clock value counted as if it were UTC (plain field arithmetic)."""
    seconds = F.date_part(F.lit("SECOND"), wall)
    return (
        F.unix_date(F.to_date(wall)).cast("long") * F.lit(DAY_US)
        + F.hour(wall).cast("long") * F.lit(HOUR_US)
        + F.minute(wall).cast("long") * F.lit(MINUTE_US)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def _read_in_zone(wall_us: Column, zone: str) -> Column:
    """Instant of a wall time in ``zone``: gap times move by the gap length, doubled times take the earlier."""
    return F.to_utc_timestamp(F.timestamp_micros(wall_us), zone)


def local_micros(instant: Column, zone: str) -> Column:
    """Microseconds of the wall clock that ``instant`` shows in ``zone``, counted as if UTC."""
    return F.unix_micros(F.from_utc_timestamp(instant, zone))


def is_skipped_wall_time(wall: Column, zone: str = NEW_YORK) -> Column:
    """True for a wall time inside a spring-forward gap."""
    w = wall_micros(wall)
    return local_micros(_read_in_zone(w, zone), zone) != w


def is_ambiguous_wall_time(wall: Column, zone: str = NEW_YORK) -> Column:
    """True for a wall time that occurs twice because clocks fall back."""
    w = wall_micros(wall)
    earlier = F.unix_micros(_read_in_zone(w, zone))
    return local_micros(F.timestamp_micros(earlier + F.lit(HOUR_US)), zone) == w


def wall_clock_to_instant(wall: Column, zone: str = NEW_YORK) -> Column:
    """Instant of a naive wall-clock time in ``zone`` (NULL if ambiguous).

    A skipped time becomes the transition instant, the first valid local time
    after the gap; the zone's transitions fall on whole hours.
    """
    raw_us = F.unix_micros(_read_in_zone(wall_micros(wall), zone))
    moved = F.timestamp_micros(raw_us - F.pmod(raw_us, F.lit(HOUR_US)))
    resolved = F.when(is_skipped_wall_time(wall, zone), moved).otherwise(F.timestamp_micros(raw_us))
    return F.when(is_ambiguous_wall_time(wall, zone), F.lit(None).cast("timestamp")).otherwise(resolved)


def minute_of_day(instant: Column, zone: str = NEW_YORK) -> Column:
    """Hour * 60 + minute of the wall clock ``instant`` shows in ``zone``; seconds ignored."""
    return (F.pmod(local_micros(instant, zone), F.lit(DAY_US)) / F.lit(MINUTE_US)).cast("long")


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(DAY_US)).cast("int"))


def add_instant(df, wall: str, out: str, zone: str = NEW_YORK):
    """``df`` with ``out`` = :func:`wall_clock_to_instant` of column ``wall``.

    The zone arithmetic is staged in helper columns so that each part is
    computed once per row rather than once per use.
    """
    raw = F.col("_raw_us")
    staged = df.withColumn("_wall_us", wall_micros(F.col(wall)))
    staged = staged.withColumn("_raw_us", F.unix_micros(_read_in_zone(F.col("_wall_us"), zone)))
    staged = staged.withColumns({
        "_back_us": local_micros(F.timestamp_micros(raw), zone),
        "_back1_us": local_micros(F.timestamp_micros(raw + F.lit(HOUR_US)), zone),
    })
    instant = (
        F.when(F.col("_back1_us") == F.col("_wall_us"), F.lit(None).cast("timestamp"))
        .when(F.col("_back_us") != F.col("_wall_us"), F.timestamp_micros(raw - F.pmod(raw, F.lit(HOUR_US))))
        .otherwise(F.timestamp_micros(raw))
    )
    return staged.withColumn(out, instant).drop("_wall_us", "_raw_us", "_back_us", "_back1_us")
