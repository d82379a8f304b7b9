"""Weekday counts between dates, against counting the days one by one."""

import datetime as dt
import random

from pyspark.sql import functions as F

from barlake.functions.dates import weekdays_between


def test_weekdays_between_matches_counting_days(spark):
    rnd = random.Random(7)
    base = dt.date(1969, 12, 20)
    pairs = [(base + dt.timedelta(days=rnd.randrange(25000)), base + dt.timedelta(days=rnd.randrange(25000)))
             for _ in range(300)]
    # Edges: equal dates, adjacent days over a weekend, and both ends on weekends.
    pairs += [(dt.date(2024, 1, 5), dt.date(2024, 1, 5)), (dt.date(2024, 1, 5), dt.date(2024, 1, 8)),
              (dt.date(2024, 1, 6), dt.date(2024, 1, 7)), (dt.date(2024, 1, 7), dt.date(2024, 1, 13)),
              (dt.date(1970, 1, 4), dt.date(1970, 1, 5)), (dt.date(2026, 12, 31), dt.date(2026, 12, 24))]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(weekdays_between(F.col("a"), F.col("b"))).collect()]

    def brute(a, b):
        return sum(1 for k in range(1, (b - a).days + 1) if (a + dt.timedelta(days=k)).weekday() < 5)

    assert got == [brute(a, b) for a, b in pairs]
