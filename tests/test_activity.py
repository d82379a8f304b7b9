"""Activity by sector and industry, and scans of the stored bars.  All rows are made up."""

import datetime as dt

import pytest

from barlake import schemas
from barlake.operators import activity
from barlake.plans import jobs
from barlake.plans.store import BarStore
from barlake.session import new_run_dir

DAY, NEXT = dt.date(2025, 12, 31), dt.date(2026, 1, 2)


@pytest.mark.parametrize("level, other", [("sector", "Energy"), ("industry", "Oil")])
def test_activity_groups_symbols_by_their_latest_attributes(spark, level, other):
    old, new = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    dim = spark.createDataFrame(
        [("X", "A", "a", "Utilities", "Water", None, None, old), ("Y", "A", "a", "Energy", "Oil", None, None, new),
         ("X", "B", "b", "Energy", "Oil", None, None, old), ("X", "C", "c", None, None, None, None, old)], schemas.SYMBOL_SCHEMA)
    daily = spark.createDataFrame([("A", DAY, 5), ("A", DAY, 7), ("B", DAY, None), ("C", DAY, 1), ("D", DAY, 2), ("B", NEXT, None)],
                                  "symbol string, trading_date date, volume long")
    got = {tuple(r) for r in activity.group_activity(daily, dim, level).collect()}
    assert got == {(other, DAY, 2, 12), (None, DAY, 2, 3), (other, NEXT, 1, None)}


def test_scan_keeps_the_asked_symbols_and_both_end_dates(spark):
    def bar(symbol, interval, day):
        at = dt.datetime.combine(day, dt.time(15))
        return (symbol, at, at, day, 1.0, 1.0, 1.0, 1.0, None, 1, 0.0, 0.0, interval, at)

    first = dt.date(2025, 1, 1)
    days = [first - dt.timedelta(1), first, DAY, NEXT]
    store = BarStore(spark, new_run_dir(spark, "test-scan"))
    store.write_all(spark.createDataFrame([bar(s, i, d) for s in ("A", "a", "B") for i in ("1d", "60m") for d in days], schemas.BAR_SCHEMA))
    found = jobs.scan_bars(store, spark.createDataFrame([("A",), ("A",), ("Q",)], "symbol string"), "1d", first, DAY)
    assert sorted((r["symbol"], r["interval"], r["trading_date"]) for r in found.collect()) == [("A", "1d", first), ("A", "1d", DAY)]
