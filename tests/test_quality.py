"""Bar and membership checks, comparisons and verdicts on built rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import quality

BARS = ("symbol string, interval string, trading_date date, bar_start_utc timestamp, open double, high double, "
        "low double, close double, volume long, stock_splits double")


def _bars(spark, rows):
    df = spark.createDataFrame(rows, BARS)
    return df.withColumns({"bar_start_et": F.col("bar_start_utc"), "adj_close": F.lit(None).cast("double"),
                           "dividends": F.lit(0.0), "_ingested_at": F.current_timestamp()})


def _day(d, h=5):
    return dt.datetime(2026, 1, d, h)


def _values(df):
    return {(r["interval"], r["id"]): (r["value"], r["sample_size"]) for r in df.collect()}


def test_ohlc_null_open_rules(spark):
    rows = [
        ("A", "1d", dt.date(2026, 1, 5), _day(5), None, 11.0, 9.0, 12.0, 1, 0.0),   # NULL open, low <= high < close
        ("B", "1d", dt.date(2026, 1, 5), _day(5), None, 9.0, 11.0, 10.0, 1, 0.0),   # NULL open, high < low
        ("C", "1d", dt.date(2026, 1, 5), _day(5), 10.0, 9.0, 8.0, 9.5, 1, 0.0),     # high below open
        ("C", "1d", dt.date(2026, 1, 6), _day(6), 10.0, 11.0, 8.0, 9.5, 1, 0.0),
    ]
    got = _values(quality.bar_check(_bars(spark, rows), "ohlc_monotonic", 2026))
    assert got[("1d", "A")] == (0.0, 1)
    assert got[("1d", "B")] == (1.0, 1)
    assert got[("1d", "C")] == (0.5, 2)


def test_intraday_session_bounds(spark):
    # 09:14, 09:15, 16:15:59, 16:16 New York time in winter (UTC-5) and summer (UTC-4).
    winter = [dt.datetime(2026, 1, 6, 14, 14), dt.datetime(2026, 1, 6, 14, 15),
              dt.datetime(2026, 1, 6, 21, 15, 59), dt.datetime(2026, 1, 6, 21, 16)]
    summer = [dt.datetime(2026, 7, 7, 13, 14), dt.datetime(2026, 7, 7, 13, 15),
              dt.datetime(2026, 7, 7, 20, 15, 59), dt.datetime(2026, 7, 7, 20, 16)]
    rows = [("W", "5m", t.date(), t, 1.0, 1.0, 1.0, 1.0, 1, 0.0) for t in winter]
    rows += [("S", "5m", t.date(), t, 1.0, 1.0, 1.0, 1.0, 1, 0.0) for t in summer]
    got = _values(quality.bar_check(_bars(spark, rows), "trading_day_alignment", 2026,
                                    intervals=schemas.INTRADAY_INTERVALS))
    assert got[("5m", "W")] == (0.5, 4)
    assert got[("5m", "S")] == (0.5, 4)


def test_continuity_and_duplicates(spark):
    rows = [
        ("A", "1d", dt.date(2026, 1, 2), _day(2), 1.0, 1.0, 1.0, 100.0, 1, 0.0),  # season's first bar
        ("A", "1d", dt.date(2026, 1, 5), _day(5), 1.0, 1.0, 1.0, 125.0, 1, 2.0),  # split, exactly +25%: passes
        ("A", "1d", dt.date(2026, 1, 6), _day(6), 1.0, 1.0, 1.0, 50.0, 1, 0.0),   # crash without split: passes
        ("A", "1d", dt.date(2026, 1, 7), _day(7), 1.0, 1.0, 1.0, 100.0, 1, 4.0),  # split, +100%: violation
        ("B", "1d", dt.date(2026, 1, 2), _day(2), 1.0, 1.0, 1.0, 10.0, 1, 0.0),
        ("B", "1d", dt.date(2026, 1, 2), _day(2), 1.0, 1.0, 1.0, 10.0, 1, 0.0),
        ("B", "1d", dt.date(2026, 1, 5), _day(5), 1.0, 1.0, 1.0, 10.0, -1, 0.0),
    ]
    bars = _bars(spark, rows)
    cont = _values(quality.bar_check(bars, "corporate_action_continuity", 2026))
    assert cont[("1d", "A")] == (0.25, 4)
    dup = _values(quality.bar_check(bars, "no_duplicate_bars", 2026))
    assert dup[("1d", "B")] == (pytest.approx(2 / 3), 3)
    assert dup[("1d", "A")] == (0.0, 4)
    vol = _values(quality.bar_check(bars, "volume_non_negative", 2026))
    assert vol[("1d", "B")] == (pytest.approx(1 / 3), 3)


def test_season_filter_runs_first(spark):
    rows = [
        ("A", "1d", dt.date(2025, 12, 31), dt.datetime(2025, 12, 31, 5), 1.0, 1.0, 1.0, 10.0, 1, 0.0),
        ("A", "1d", dt.date(2026, 1, 2), _day(2), 1.0, 1.0, 1.0, 40.0, 1, 4.0),
        ("A", "1d", dt.date(2027, 1, 4), dt.datetime(2027, 1, 4, 5), 1.0, 1.0, 1.0, 10.0, 1, 0.0),
    ]
    bars = _bars(spark, rows)
    assert _values(quality.bar_check(bars, "corporate_action_continuity", 2026))[("1d", "A")] == (0.0, 1)
    assert _values(quality.bar_check(bars, "no_future_bars", 2026, dt.date(2026, 12, 31)))[("1d", "A")] == (0.0, 1)


def test_suite_with_no_bars_fails_every_check(spark):
    bars = _bars(spark, [("A", "1d", dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 5), 1.0, 1.0, 1.0, 1.0, 1, 0.0)])
    suite = quality.verify_suite(bars, 2026, dt.date(2026, 12, 31))
    rows = suite.collect()
    assert len(rows) == 31
    assert all(not r["passed"] and r["total_compared"] == 0 and r["ratio"] == 0.0 for r in rows)


def test_suite_and_report_on_built_rows(spark):
    rows = [
        ("A", "1d", dt.date(2026, 1, 5), _day(5), 10.0, 9.0, 8.0, 9.5, 1, 0.0),
        ("B", "1d", dt.date(2026, 1, 5), _day(5), 10.0, 11.0, 8.0, 9.5, 1, 0.0),
    ]
    bars = _bars(spark, rows)
    suite = {(r["interval"], r["metric"]): r for r in quality.verify_suite(bars, 2026, dt.date(2026, 12, 31)).collect()}
    assert suite[("1d", "ohlc_monotonic")]["total_compared"] == 2
    assert suite[("1d", "ohlc_monotonic")]["within_tolerance_count"] == 1
    assert not suite[("1d", "ohlc_monotonic")]["passed"]
    assert suite[("1d", "volume_non_negative")]["passed"]
    assert not suite[("all", "suite")]["passed"]
    report = {(r["interval"], r["metric"]): json.loads(r["report"])
              for r in quality.verification_report(bars, 2026, dt.date(2026, 12, 31)).collect()}
    assert len(report) == 30
    r = report[("1d", "ohlc_monotonic")]
    assert r["deltas"] == [{"entity_id": "A", "ours": 1.0, "expected": 0.0, "diff": 1.0}]
    assert r["source"] == "internal" and r["total_compared"] == 2


def test_report_keeps_the_worst_of_many_symbols(spark):
    # Made-up bars: symbol n has n + 1 of them, the first with a negative volume; every fourth has none.
    day = dt.date(2026, 1, 5)
    rows = [(f"S{n:02}", day + dt.timedelta(days=i), -1 if i == 0 and n % 4 else 1) for n in range(40) for i in range(n + 1)]
    bars = spark.createDataFrame(rows, "symbol string, trading_date date, volume long").selectExpr(
        "*", "'1d' interval", "timestamp(trading_date) bar_start_utc", "timestamp(trading_date) bar_start_et", "1D open", "1D high", "1D low", "1D close",
        "0D stock_splits")
    report = quality.verification_report(bars, 2026, dt.date(2026, 12, 31), metrics=("volume_non_negative",), intervals=("1d",)).first()["report"]
    report = json.loads(report)
    assert (report["total_compared"], report["within_tolerance_count"]) == (40, 10)
    assert [d["entity_id"] for d in report["deltas"]] == ["S01", "S02", "S03", "S05", "S06"]


def test_compare_verdict_and_top_deltas(spark):
    ours = spark.createDataFrame([("AAPL", 0.0, 252), ("MSFT", 0.05, 252), ("ZZZ", 0.05, None), ("BAD", 0.5, 2)],
                                 "id string, value double, sample_size long")
    comps = quality.compare_series(ours, 0.0, 0.0)
    v = quality.verification_verdict(comps).first()
    assert (v["total_compared"], v["within_tolerance_count"], v["passed"]) == (4, 1, False)
    assert v["threshold"] == 0.99
    top = [(r["rank"], r["entity_id"]) for r in quality.top_deltas(comps).collect()]
    assert top == [(1, "BAD"), (2, "MSFT"), (3, "ZZZ")]
    assert comps.where("entity_id = 'ZZZ'").first()["sample_size"] == 0
    empty = quality.verification_verdict(comps.limit(0)).first()
    assert empty["ratio"] == 0.0 and not empty["passed"]


SPELLS = "index_code string, symbol string, date_added date, date_removed date, source string"


def test_membership_completeness_cases(spark):
    d = dt.date
    rows = [
        ("I", "TOUCH", d(2020, 1, 1), d(2021, 1, 1), "index_page"), ("I", "TOUCH", d(2021, 1, 1), None, "index_page"),
        ("I", "OVER", d(2020, 1, 1), d(2021, 6, 1), "index_page"), ("I", "OVER", d(2021, 1, 1), None, "index_page"),
        ("I", "EMPTY", d(2020, 1, 1), d(2020, 1, 1), "index_page"),
        ("I", "OPEN", None, None, "index_page"), ("I", "OPEN", d(2022, 1, 1), None, "index_page"),
    ]
    got = {r["id"]: r["value"] for r in quality.membership_completeness(spark.createDataFrame(rows, SPELLS)).collect()}
    assert got == {"TOUCH": 0.0, "OVER": 0.5, "EMPTY": 1.0, "OPEN": 0.5}


def test_no_survivorship_and_membership_suite(spark):
    open_only = spark.createDataFrame([("I", "A", None, None, "index_page")], SPELLS)
    assert quality.no_survivorship(open_only).first()["value"] == 1.0
    assert quality.no_survivorship(open_only.limit(0)).first()["value"] == 1.0
    with_former = open_only.union(spark.createDataFrame([("I", "B", None, dt.date(2020, 1, 1), "index_page")], SPELLS))
    suite = {r["metric"]: r for r in quality.verify_membership_suite(with_former).collect()}
    assert suite["no_survivorship"]["passed"] and suite["membership_completeness"]["passed"]
    assert suite["suite"]["passed"] and suite["suite"]["total_compared"] == 3
    empty = {r["metric"]: r for r in quality.verify_membership_suite(open_only.limit(0)).collect()}
    assert not empty["membership_completeness"]["passed"] and not empty["suite"]["passed"]


def test_column_contracts(spark):
    rows = [("A", "1d", dt.date(2026, 1, 5), _day(5), -1.0, 2e6, 1.0, float("nan"), 2 * 10**11, 0.0),
            ("B", "2h", dt.date(2026, 1, 5), _day(5), 1.0, 1.0, 1.0, 1.0, 5, 0.0)]
    out = {(r["column"], r["rule"]): r["violations"] for r in quality.check_column_contracts(_bars(spark, rows)).collect()}
    assert out[("open", "range")] == 1 and out[("high", "range")] == 1 and out[("close", "range")] == 1
    assert out[("volume", "range")] == 1 and out[("interval", "values")] == 1
    assert out[("symbol", "not_null")] == 0 and out[("adj_close", "range")] == 0
