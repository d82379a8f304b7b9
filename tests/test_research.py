"""Session gaps, the daily cross-check, flagged bars, reload plans and the backtest.  All bars are made up."""

import datetime as dt

import pytest

from barlake import schemas
from barlake.operators import audit, backtest, chunks, conform, quality, replace, sessions
from barlake.plans import inputs, jobs

MONDAY = dt.date(2026, 3, 2)
TODAY = dt.date(2026, 12, 31)


def bars(spark, rows):
    """Stored bars from (symbol, interval, wall-clock start, open, high, low, close, volume, splits)."""
    feed = [(1, s, i, t, o, h, lo, c, None, v, 0.0, x) for s, i, t, o, h, lo, c, v, x in rows]
    return conform.conform_bars(spark.createDataFrame(feed, schemas.FEED_SCHEMA))


def at(hour, minute=0, day=MONDAY):
    return dt.datetime.combine(day, dt.time(hour, minute))


def flat(symbol, interval, start, close=10.0, volume=5, splits=0.0):
    return (symbol, interval, start, close, close, close, close, volume, splits)


def test_session_gaps_are_the_unfilled_slots_of_requested_trading_days(spark):
    saturday = dt.date(2026, 3, 7)
    rows = [flat("A", "60m", at(h, 30), close=None) for h in (9, 10, 11, 12, 14)] + [
        flat("A", "60m", at(13, 31)), flat("A", "60m", at(16, 30)), flat("B", "1d", at(0)), flat("C", "1m", at(9, 30)), flat("A", "60m", at(9, 30, saturday))]
    deliveries = spark.createDataFrame(
        [(1, "60m", "month", MONDAY, saturday, ["A", "B"], at(1)), (2, "60m", "month", MONDAY, MONDAY, ["A", "a"], at(2)),
         (3, "1m", "week", MONDAY, MONDAY, ["C"], at(3)), (4, "1d", "year", MONDAY, MONDAY, ["C"], at(3))], schemas.DELIVERY_SCHEMA)
    got = sessions.session_gaps(bars(spark, rows), deliveries)
    assert dict(got.dtypes)["slot_start"] == "timestamp_ntz"
    found = sorted((r["interval"], r["symbol"], r["slot_start"]) for r in got.collect())
    hourly = [("60m", "A", at(13, 30)), ("60m", "A", at(15, 30))] + [("60m", "B", at(h, 30)) for h in range(9, 16)]
    assert [f for f in found if f[0] == "60m"] == sorted(hourly)
    assert [f[2] for f in found if f[0] == "1m"] == [at(9, 30) + dt.timedelta(minutes=n) for n in range(1, 390)]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def zone_steps_in_filters(plan):
    """The most zone conversions that one filter of a plan makes for each row."""
    return max(line.count("from_utc_timestamp") for line in plan.splitlines() if " Filter " in line)


def test_flagged_bars_convert_times_once(spark, made_up):
    assert zone_steps_in_filters(plan_of(quality.flagged_bars(replace.stored_bars(*made_up), TODAY))) == 1


def test_session_gaps_convert_times_once_and_spread_requested_days(spark, made_up):
    stored = replace.stored_bars(*made_up)
    assert zone_steps_in_filters(plan_of(sessions.session_gaps(stored, made_up[1]))) == 1
    requested = plan_of(sessions.requested_days(made_up[1], bars(spark, [flat("QQA", "1d", at(0))])))
    assert "REPARTITION_BY_NUM" in requested[requested.index("Generate explode(sequence"):]


def test_intraday_bars_roll_up_beside_the_daily_bar(spark):
    rows = [("A", "60m", at(9, 30), 1.0, 5.0, 0.5, 2.0, 10, 0.0), ("A", "60m", at(9, 30), 9.0, 9.0, 9.0, None, 99, 0.0),
            ("A", "60m", at(15, 30), 3.0, None, 2.5, 4.0, None, 0.0), ("A", "60m", at(16), 7.0, 7.0, 7.0, 7.0, 7, 0.0), ("B", "1m", at(12), None, None, None, None, None, 0.0)]
    daily = spark.createDataFrame([("A", MONDAY, 5.0, 40), ("B", MONDAY, 0.0, 0)], "symbol string, trading_date date, close double, volume long")
    got = sorted(map(tuple, sessions.reconcile_with_daily(bars(spark, rows), daily).collect()))
    assert got == [("1m", "B", MONDAY, 1, None, None, None, None, None, 0.0, 0, None, None),
                   ("60m", "A", MONDAY, 2, 1.0, 5.0, 0.5, 4.0, 10, 5.0, 40, pytest.approx(-0.2), 0.25)]


def test_flagged_bars_skip_bars_that_share_a_start(spark):
    tuesday, sunday = MONDAY + dt.timedelta(1), dt.date(2026, 3, 8)
    rows = [flat("A", "1d", at(0), 40.0), flat("A", "1d", at(0, day=tuesday), 10.0, splits=4.0), flat("A", "1d", at(0, day=tuesday), 39.0, splits=4.0),
            flat("A", "1d", at(0, day=sunday), volume=-1), ("B", "60m", at(3), 5.0, 4.0, 6.0, 5.0, 1, 0.0), flat("B", "60m", at(10))]
    got = sorted((r["symbol"], r["trading_date"].day, r["metric"]) for r in quality.flagged_bars(bars(spark, rows), TODAY).collect())
    assert got == sorted([("A", 3, "no_duplicate_bars"), ("A", 3, "no_duplicate_bars"), ("A", 3, "corporate_action_continuity"),
                          ("A", 8, "volume_non_negative"), ("A", 8, "trading_day_alignment"), ("B", 2, "ohlc_monotonic"), ("B", 2, "trading_day_alignment")])


def test_flagged_bars_number_what_the_checks_count(spark, small):
    stored = inputs.stored_bars(spark, small).checkpoint()
    flagged = quality.in_season(quality.flagged_bars(stored, TODAY), 2026).groupBy("interval", "symbol", "metric").count()
    got = {tuple(r)[:3]: r["count"] for r in flagged.collect()}
    for metric in ("ohlc_monotonic", "volume_non_negative", "no_future_bars", "trading_day_alignment", "no_duplicate_bars"):
        for r in quality.bar_check(stored, metric, 2026, TODAY).where("value > 0").collect():
            assert got.pop((r["interval"], r["id"], metric)) == round(r["value"] * r["sample_size"])
    assert {metric for _, _, metric in got} <= {"corporate_action_continuity"}


def test_reload_plan_lists_the_years_that_hold_bars(spark):
    split, loaded = dt.date(2026, 12, 8), dt.datetime(2026, 11, 20)
    rows = [("A", d, loaded, 0.0) for d in (dt.date(2024, 3, 1), dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2019, 5, 5))]
    rows += [("A", split, dt.datetime(2026, 12, 9), 4.0), ("B", split, dt.datetime(2026, 12, 9), 4.0), ("C", dt.date(2024, 1, 2), loaded, 0.0)]
    series = spark.createDataFrame(rows, "symbol string, trading_date date, landed_at timestamp, stock_splits double")
    planned = chunks.plan_chunks(chunks.range_requests(spark, jobs.HISTORY_START, jobs.HISTORY_END, intervals=("1d",)))
    got = sorted(map(tuple, audit.split_reload_chunks(series, planned).collect()))
    assert got == [("A", dt.date(y, 1, 1), dt.date(y, 12, 31), "year", split) for y in (2024, 2025, 2026)]


def test_momentum_ranks_the_members_of_the_time(spark):
    def price(symbol, month, close, day=20):
        return (symbol, dt.date(2025, month, day), close)

    # Six symbols rise by 0 to 50 % over six months; F isn't a member, E has no price in August.
    rows = [price(s, 1, 10.0) for s in "ABCDEF"] + [price(s, 7, 10.0 + n) for n, s in enumerate("ABCDEF")]
    rows += [price(s, 8, 20.0) for s in "ABCDF"] + [price("A", 7, float("nan"), 25), price("A", 7, -1.0, 26), price("A", 7, 99.0, 3), price("E", 9, 5.0)]
    adjusted = spark.createDataFrame(rows, "symbol string, trading_date date, adj_close_tr double")
    spells = [("I", s, None, None) for s in "ABCD"] + [("I", "A", None, dt.date(2030, 1, 1)), ("I", "E", dt.date(2025, 7, 31), dt.date(2025, 8, 1)),
                                                        ("I", "F", None, dt.date(2025, 7, 31))]
    got = backtest.momentum_backtest(adjusted, spark.createDataFrame(spells, "index_code string, symbol string, date_added date, date_removed date"), TODAY)
    got = sorted(map(tuple, got.collect()))
    want = [("I", dt.date(2025, 7, 1), n + 1, 1, pytest.approx(n / 10), None if n == 4 else pytest.approx(20 / (10 + n) - 1)) for n in range(5)]
    assert got == want
