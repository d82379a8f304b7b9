"""Volume profile, bars across timeframes, index change effects and member correlations.  All bars are made up."""

import datetime as dt

import numpy as np
import pytest

from barlake.operators import members, sessions, timeframes
from barlake.plans import jobs
from tests.test_research import MONDAY, at, bars, flat

SPELLS = "index_code string, symbol string, date_added date, date_removed date"
ADJUSTED = "symbol string, trading_date date, adj_close_tr double"


def test_volume_profile_weighs_sessions_alike(spark):
    tuesday = MONDAY + dt.timedelta(1)
    rows = [flat("A", "60m", at(9, 30), volume=30), flat("A", "60m", at(9, 45), volume=30), flat("A", "60m", at(15, 59), volume=60),
            flat("A", "60m", at(9, 30, tuesday), volume=7), flat("A", "60m", at(9, 30, tuesday), close=9.0, volume=99), flat("A", "60m", at(16), volume=5),
            flat("A", "60m", at(10, 30), volume=-4), flat("A", "60m", at(11, 30), volume=None), flat("B", "1m", at(12), volume=0), flat("A", "1d", at(0))]
    got = {(r["interval"], r["symbol"], r["slot"]): (r["sessions"], r["mean_share"]) for r in sessions.volume_profile(bars(spark, rows)).collect()}
    shares = {570: 0.75, 930: 0.25}
    assert got == {("60m", "A", slot): (2, pytest.approx(shares.get(slot, 0.0))) for slot in range(570, 960, 60)}


def test_short_bars_see_only_finished_longer_bars(spark):
    friday = MONDAY - dt.timedelta(3)
    schema = "interval string, symbol string, trading_date date, bar_start_utc timestamp, close double, volume long, adj_close_tr double"

    def bar(interval, hour, minute=0, close=1.0, day=MONDAY, symbol="A"):
        start = at(hour, minute, day) + dt.timedelta(hours=5)  # New York winter time
        return (interval, symbol, day, start.replace(tzinfo=dt.UTC), close, 1, close)

    intraday = [bar("60m", 14, 30, 3.0, friday), bar("60m", 23, 30, 4.0, friday - dt.timedelta(1)), bar("60m", 9, 30, 5.0), bar("60m", 10, 30, None), bar("60m", 9, 30, 2.0),
                *[bar("15m", *t) for t in ((9, 30), (10, 15), (10, 30), (11, 30))], bar("5m", 0, 15, day=friday), bar("5m", 0, 30, day=friday), bar("1m", 12, symbol="B")]
    daily = spark.createDataFrame([("A", friday, 8.0), ("A", friday - dt.timedelta(1), 7.0), ("A", MONDAY, 9.0)], ADJUSTED)
    got = timeframes.with_longer_bars(spark.createDataFrame(intraday, schema), daily)
    found = {(r["interval"], r["bar_start_utc"].strftime("%d %H:%M")): (r["hour_close_tr"], r["hour_start_utc"] is not None, r["previous_close_tr"], r["previous_date"]) for r in got.collect()}
    thursday = friday - dt.timedelta(1)
    assert list(found[("15m", at(14, 30).strftime("%d %H:%M"))]) == [3.0, True, 8.0, friday]
    assert found == {
        ("15m", "02 14:30"): (3.0, True, 8.0, friday), ("15m", "02 15:15"): (3.0, True, 8.0, friday), ("15m", "02 15:30"): (5.0, True, 8.0, friday),
        ("15m", "02 16:30"): (None, True, 8.0, friday), ("5m", "27 05:15"): (None, False, 7.0, thursday), ("5m", "27 05:30"): (4.0, True, 7.0, thursday),
        ("1m", "02 17:00"): (None, False, None, None)}


def test_changes_are_measured_against_the_index(spark):
    days = [MONDAY + dt.timedelta(n) for n in range(4)]
    prices = {"A": [10.0, 11.0, 12.1, 12.1], "B": [10.0, 10.0, 10.0, 20.0], "C": [5.0, 5.0, 5.0, 5.0]}
    adjusted = spark.createDataFrame([(s, d, p) for s, row in prices.items() for d, p in zip(days, row, strict=True)], ADJUSTED)
    spells = spark.createDataFrame([("I", "C", None, None)], SPELLS)
    changes = spark.createDataFrame(
        [("I", days[2], "A", "B"), ("I", days[2], "A", None), ("I", days[0], "B", None), ("I", None, "C", None), ("I", dt.date(2030, 1, 1), "C", None)],
        "index_code string, change_date date, added_ticker string, removed_ticker string")
    got = {(r["change"], r["day"]): tuple(r)[3:] for r in members.index_change_effects(adjusted, spells, changes).collect()}
    near = pytest.approx
    assert got == {("added", -1): (1, near(0.1), near(0.1)), ("added", 0): (1, near(0.1), near(0.2)), ("added", 1): (1, near(0.0), near(0.2)),
                   ("removed", -1): (1, near(0.0), near(0.0)), ("removed", 0): (1, near(0.0), near(0.0)), ("removed", 1): (1, near(1.0), near(1.0))}


def test_correlations_cover_the_days_two_members_share(spark):
    rng = np.random.default_rng(5)
    days = [MONDAY + dt.timedelta(n) for n in range(30)]
    prices = {s: 10 * np.cumprod(1 + rng.normal(0, 0.02, 30)) for s in "ABC"} | {"D": np.full(30, 4.0)}
    adjusted = spark.createDataFrame([(s, d, float(p)) for s, row in prices.items() for d, p in zip(days, row, strict=True)], ADJUSTED)
    spells = [("I", s, None, None) for s in "ABBD"] + [("I", "C", days[10], days[20]), ("J", "A", None, days[2]), ("J", "B", None, None)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in members.member_return_correlations(adjusted, spark.createDataFrame(spells, SPELLS)).collect()}
    returns = {s: np.append(np.nan, row[1:] / row[:-1] - 1) for s, row in prices.items()}
    want = {}
    for a, b in ("AB", "AC", "AD", "BC", "BD", "CD"):
        part = slice(10, 20) if "C" in a + b else slice(1, 30)
        cov = np.cov(returns[a][part], returns[b][part])
        varies = "D" not in a + b
        want["I", a, b] = (len(returns[a][part]), pytest.approx(cov[0, 1], abs=1e-12), pytest.approx(cov[0, 1] / np.sqrt(cov[0, 0] * cov[1, 1])) if varies else None)
    assert got == want


def test_correlations_are_the_same_in_blocks(spark):
    rng = np.random.default_rng(7)
    rows = [(f"S{i}", MONDAY + dt.timedelta(n), float(p)) for i in range(12) for n, p in enumerate(10 * np.cumprod(1 + rng.normal(0, 0.02, 9))) if (i + n) % 4]
    adjusted, spells = spark.createDataFrame(rows, ADJUSTED), spark.createDataFrame([("I", f"S{i}", None, None) for i in range(12)], SPELLS)
    whole, parts = ({tuple(r)[:4]: tuple(r)[4:] for r in members.member_return_correlations(adjusted, spells, block).collect()} for block in (100, 3))
    assert len(whole) == 66 and parts == {k: pytest.approx(v) for k, v in whole.items()}


def test_correlations_shuffle_series_instead_of_pairs_and_days(spark):
    adjusted = spark.createDataFrame([(s, MONDAY + dt.timedelta(n), 1.0 + n * n) for s in "AB" for n in range(4)], ADJUSTED)
    got = members.member_return_correlations(adjusted, spark.createDataFrame([("I", "A", None, None), ("I", "B", None, None)], SPELLS))
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString() and got.count() == 1


def test_profile_shares_sum_to_one(spark, small):
    profile = jobs.run_intraday_volume_profile(spark, small)
    assert {round(r[0], 9) for r in profile.groupBy("interval", "symbol").agg({"mean_share": "sum"}).select("sum(mean_share)").collect()} == {1.0}
