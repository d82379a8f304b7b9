"""Previous closes and returns on rows whose results are worked out by hand."""

import datetime as dt

from barlake.operators.activity import daily_returns
from barlake.operators.quality import with_prev_close

DAY = dt.date(2024, 3, 4)


def test_previous_close_does_not_depend_on_row_order(spark):
    start = dt.datetime(2024, 3, 4, 14, 30)
    rows = [("5m", "AA", DAY, start, 3.0), ("5m", "AA", DAY, start, 2.0), ("5m", "AA", DAY + dt.timedelta(1), start + dt.timedelta(1), 4.0)]
    schema = "interval string, symbol string, trading_date date, bar_start_utc timestamp, close double"
    for order in (rows, rows[::-1]):
        got = with_prev_close(spark.createDataFrame(order, schema)).select("close", "prev_close").collect()
        assert sorted(map(tuple, got)) == [(2.0, None), (3.0, 2.0), (4.0, 3.0)]


def test_no_return_from_or_to_a_zero_close(spark):
    rows = [("AA", DAY + dt.timedelta(i), close) for i, close in enumerate([2.0, 3.0, 0.0, 4.0, 5.0])]
    got = daily_returns(spark.createDataFrame(rows, "symbol string, trading_date date, adj_close_tr double"))
    assert [r["r"] for r in got.orderBy("trading_date").collect()] == [None, 0.5, None, None, 0.25]
