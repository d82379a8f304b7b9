"""Wall-clock to instant conversion on normal days and both clock changes."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from barlake.functions.clock import add_instant, minute_of_day, utc_date
from tests import models

WALLS = [
    dt.datetime(2024, 1, 2, 0, 0), dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 11, 3, 1, 30),
    dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 8, 2, 0), dt.datetime(2026, 3, 8, 3, 0),
    dt.datetime(2026, 11, 1, 0, 59), dt.datetime(2026, 11, 1, 1, 0), dt.datetime(2026, 11, 1, 1, 59, 30),
    dt.datetime(2026, 11, 1, 2, 0), dt.datetime(2026, 7, 1, 9, 30, 15, 250000),
]


def _converted(spark, walls):
    df = spark.createDataFrame([(w,) for w in walls], "wall timestamp_ntz")
    return [r["u"] for r in add_instant(df, "wall", "u").orderBy("wall").collect()]


def test_known_instants(spark):
    got = dict(zip(sorted(WALLS), _converted(spark, WALLS)))
    assert got[dt.datetime(2024, 1, 2)] == dt.datetime(2024, 1, 2, 5, 0)
    assert got[dt.datetime(2024, 3, 10, 2, 30)] == dt.datetime(2024, 3, 10, 7, 0)
    assert got[dt.datetime(2024, 11, 3, 1, 30)] is None
    assert got[dt.datetime(2026, 3, 8, 2, 30)] == dt.datetime(2026, 3, 8, 7, 0)


def test_matches_pandas_localisation(spark):
    expected = models.instant(pd.Series(sorted(WALLS)))
    got = _converted(spark, WALLS)
    for e, g in zip(expected, got):
        assert (g is None) if pd.isna(e) else (g == e.to_pydatetime())


def _micros(spark, walls):
    df = spark.createDataFrame([(w,) for w in walls], "wall timestamp_ntz")
    out = add_instant(df, "wall", "u").select("wall", F.unix_micros("u").alias("us"))
    return [r["us"] for r in out.orderBy("wall").collect()]


def test_does_not_depend_on_session_zone(spark):
    before = _micros(spark, WALLS)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = _micros(spark, WALLS)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_minute_of_day_and_utc_date(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 5, 14, 15, 59),), (dt.datetime(2026, 7, 6, 20, 16),), (dt.datetime(2026, 7, 7, 3, 0),)],
        "t timestamp",
    )
    rows = df.select(minute_of_day(F.col("t")).alias("m"), utc_date(F.col("t")).alias("d")).collect()
    assert [r["m"] for r in rows] == [9 * 60 + 15, 16 * 60 + 16, 23 * 60]
    assert [r["d"] for r in rows] == [dt.date(2026, 1, 5), dt.date(2026, 7, 6), dt.date(2026, 7, 7)]

