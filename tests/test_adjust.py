"""Split and dividend factors: hand-computed cases, edge cases and a model comparison."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlake.operators import adjust, replace
from barlake.plans import inputs
from barlake.sources import landing
from tests import models

SERIES = "symbol string, trading_date date, close double, dividends double, stock_splits double"


def _series(spark, closes, splits=None, divs=None, symbol="AAPL"):
    n = len(closes)
    splits = splits or [0.0] * n
    divs = divs or [0.0] * n
    rows = [(symbol, dt.date(2024, 1, 1) + dt.timedelta(days=i), closes[i], divs[i], splits[i]) for i in range(n)]
    return spark.createDataFrame(rows, SERIES)


def _col(df, name):
    return [r[name] for r in df.orderBy("trading_date").collect()]


@pytest.mark.parametrize("closes,splits,factors,raw", [
    ([100.0, 100.0, 105.0], [0.0, 4.0, 0.0], [0.25, 1.0, 1.0], [400.0, 100.0, 105.0]),
    ([370.0, 372.0], [0.0, 0.0], [1.0, 1.0], [370.0, 372.0]),
    ([200.0, 200.0, 1200.0, 120.0, 125.0], [0.0, 4.0, 0.0, 10.0, 0.0], [0.025, 0.1, 0.1, 1.0, 1.0],
     [8000.0, 2000.0, 12000.0, 120.0, 125.0]),
    ([100.0, 100.0], [0.0, 0.5], [2.0, 1.0], [50.0, 100.0]),
])
def test_split_factor_cases(spark, closes, splits, factors, raw):
    out = adjust.split_factor(_series(spark, closes, splits))
    assert _col(out, "cum_split_factor") == pytest.approx(factors)
    assert _col(out, "close_raw") == pytest.approx(raw)
    # A true product keeps exact values such as 400.0.
    assert _col(out, "close_raw")[0] == raw[0]


def test_dividend_cases(spark):
    out = adjust.total_return_factor(_series(spark, [100.0, 100.0, 100.0, 101.0], divs=[0.0, 0.0, 2.0, 0.0]))
    assert _col(out, "cum_div_factor") == pytest.approx([0.98, 0.98, 1.0, 1.0])
    assert _col(out, "adj_close_tr") == pytest.approx([98.0, 98.0, 100.0, 101.0])


def test_odd_multipliers_count_as_one(spark):
    nan = float("nan")
    splits = [None, nan, -2.0, 0.0]
    out = adjust.split_factor(_series(spark, [10.0, 10.0, 10.0, 10.0], splits))
    assert _col(out, "cum_split_factor") == [1.0, 1.0, 1.0, 1.0]
    # Dividend on the first row, after a NULL close, and at least the previous close.
    divs = adjust.total_return_factor(
        _series(spark, [10.0, None, 10.0, 5.0, 10.0], divs=[1.0, 0.0, 1.0, 10.0, 0.0])
    )
    assert _col(divs, "cum_div_factor") == [1.0, 1.0, 1.0, 1.0, 1.0]
    assert _col(divs, "adj_close_tr")[1] is None


def test_law_close_raw_times_factor_is_close(spark, small):
    out = adjust.adjusted_daily(inputs.daily_series(inputs.stored_with_provenance(spark, small)))
    bad = out.where(F.abs(F.col("close_raw") * F.col("cum_split_factor") - F.col("close")) > 1e-9 * F.abs("close"))
    assert bad.count() == 0
    last = out.groupBy("symbol").agg(F.max_by("cum_split_factor", "trading_date").alias("f"),
                                     F.max_by("cum_div_factor", "trading_date").alias("g"))
    assert {(r["f"], r["g"]) for r in last.collect()} == {(1.0, 1.0)}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_adjusted_daily_matches_model(spark, which, request):
    folder = request.getfixturevalue(which)
    feed = pd.read_parquet(os.path.join(folder, "bar_feed.parquet"))
    deliveries = pd.read_parquet(os.path.join(folder, "deliveries.parquet"))
    series = models.last_appended_daily(models.sequential_load(feed, deliveries))
    expected = models.adjust(series)
    got = adjust.adjusted_daily(inputs.daily_series(inputs.stored_with_provenance(spark, folder))).toPandas()
    merged = expected.merge(got, on=["symbol", "trading_date"], suffixes=("_e", "_g"))
    assert len(merged) == len(expected) == len(got)
    for c in ("cum_split_factor", "cum_div_factor", "close_raw", "adj_close_tr", "close"):
        e = pd.to_numeric(merged[f"{c}_e"], errors="coerce")
        g = pd.to_numeric(merged[f"{c}_g"], errors="coerce")
        assert ((e - g).abs() <= 1e-9 * e.abs().clip(lower=1)).where(e.notna()).fillna(True).all(), c
        assert (e.isna() == g.isna()).all(), c


def test_intraday_takes_its_days_factors(spark):
    daily = _series(spark, [100.0, 100.0, 105.0], [0.0, 4.0, 0.0])
    adjusted = adjust.adjusted_daily(daily.withColumns({
        "open": F.col("close"), "high": F.col("close"), "low": F.col("close"), "volume": F.lit(1).cast("long"),
    }))
    bars = spark.createDataFrame(
        [("AAPL", dt.datetime(2024, 1, 1, 15), dt.date(2024, 1, 1), 100.0, "60m"),
         ("AAPL", dt.datetime(2024, 1, 9, 15), dt.date(2024, 1, 9), 50.0, "60m"),
         ("AAPL", dt.datetime(2024, 1, 1, 16), dt.date(2024, 1, 1), None, "60m")],
        "symbol string, bar_start_utc timestamp, trading_date date, close double, interval string",
    ).withColumns({"bar_start_et": F.col("bar_start_utc"), "open": F.col("close"), "high": F.col("close"),
                   "low": F.col("close"), "volume": F.lit(5).cast("long")})
    out = {(r["trading_date"].day, r["close"]): r for r in adjust.adjusted_intraday(bars, adjusted).collect()}
    assert out[(1, 100.0)]["cum_split_factor"] == 0.25 and out[(1, 100.0)]["close_raw"] == 400.0
    assert out[(9, 50.0)]["cum_split_factor"] == 1.0 and out[(9, 50.0)]["cum_div_factor"] == 1.0
    assert out[(1, None)]["close_raw"] is None


def test_corporate_action_events(spark):
    s = _series(spark, [10.0, 10.0, 10.0], splits=[0.0, 2.0, float("nan")], divs=[0.5, 0.1, None])
    got = sorted((r["trading_date"].day, r["action"], r["value"]) for r in adjust.corporate_action_events(s).collect())
    assert got == [(1, "dividend", 0.5), (2, "dividend", 0.1), (2, "split", 2.0)]


def test_adjusted_close_agreement_against_brute_force(spark):
    # Made-up daily rows: a dividend, a provider close a cent and a half off,
    # a missing provider close, a NaN close and a symbol with nothing to compare.
    nan = float("nan")
    schema = "symbol string, trading_date date, close double, adj_close double, dividends double, stock_splits double"
    d = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(4)]
    rows = [
        ("AAA", d[0], 100.0, 98.0, 0.0, 0.0),
        ("AAA", d[1], 100.0, 98.015, 0.0, 0.0),
        ("AAA", d[2], 100.0, None, 2.0, 0.0),
        ("AAA", d[3], nan, 101.0, 0.0, 0.0),
        ("BBB", d[0], 50.0, None, 0.0, 0.0),
    ]
    out = {r["symbol"]: r for r in adjust.adjusted_close_agreement(spark.createDataFrame(rows, schema)).collect()}
    # Brute force: factors 0.98, 0.98, 1, 1 give total-return closes 98, 98, 100, NULL.
    expected_diffs = [abs(98.0 - 98.0), abs(98.0 - 98.015)]
    assert out["AAA"]["compared"] == len(expected_diffs)
    assert out["AAA"]["off"] == sum(x > 0.01 for x in expected_diffs) == 1
    assert out["AAA"]["share"] == pytest.approx(0.5)
    assert out["AAA"]["max_abs_diff"] == pytest.approx(0.015)
    assert (out["BBB"]["compared"], out["BBB"]["off"], out["BBB"]["share"]) == (0, 0, None)
