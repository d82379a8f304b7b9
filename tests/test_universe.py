"""Symbol dimension replay, membership spells and point-in-time filters."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from barlake.operators import universe
from barlake.plans import inputs
from barlake.sources import landing, pages
from tests import models

CURRENT = "index_code string, symbol string, date_added date"
CHANGES = "index_code string, change_seq int, change_date date, added_ticker string, removed_ticker string"


def _spells(spark, current, changes):
    return {(r["symbol"], r["date_added"], r["date_removed"])
            for r in universe.reconstruct_membership(spark.createDataFrame(current, CURRENT),
                                                     spark.createDataFrame(changes, CHANGES)).collect()}


def test_membership_is_rebuilt_from_members_and_changes(spark):
    # A made-up index: one founding member, one that joined, one that left, one that came and went.
    joined, left, brief = dt.date(2012, 9, 3), dt.date(2015, 1, 19), dt.date(2015, 7, 1)
    current = [("I", "OLDE", None), ("I", "NEWE", None)]
    changes = [("I", 1, brief, None, "PASS"), ("I", 2, left, "PASS", "GONE"), ("I", 3, joined, "NEWE", None)]
    assert _spells(spark, current, []) == {("OLDE", None, None), ("NEWE", None, None)}
    spells = _spells(spark, current, changes)
    assert {("OLDE", None, None), ("GONE", None, left), ("PASS", left, brief)} < spells
    assert {s for s in spells if s[0] == "NEWE"} == {("NEWE", None, None)}
    # The first removal row counts, even without a date.
    assert _spells(spark, [], [("I", 1, None, None, "GONE"), ("I", 2, left, None, "GONE")]) == {("GONE", None, None)}


def test_members_as_of_boundaries(spark):
    spells = spark.createDataFrame(
        [("I", "A", dt.date(2024, 6, 28), None, "index_page"), ("I", "B", None, dt.date(2024, 6, 28), "index_page"),
         ("I", "C", None, dt.date(2024, 6, 29), "index_page"), ("I", "D", dt.date(2024, 6, 29), None, "index_page")],
        "index_code string, symbol string, date_added date, date_removed date, source string",
    )
    got = {r["symbol"] for r in universe.members_as_of(spells, dt.date(2024, 6, 28)).collect()}
    assert got == {"A", "C"}


def test_member_count_includes_zero_days(spark):
    spells = spark.createDataFrame(
        [("I", "A", dt.date(2024, 1, 3), dt.date(2024, 1, 5), "index_page"),
         ("I", "A", dt.date(2024, 1, 4), None, "index_page")],
        "index_code string, symbol string, date_added date, date_removed date, source string",
    )
    got = {r["as_of"].day: r["members"] for r in
           universe.member_count_by_day(spells, dt.date(2024, 1, 1), dt.date(2024, 1, 8)).collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 1, 5: 1, 8: 1}


def _snapshots(spark, folder):
    rows = inputs.page_rows(spark, folder)
    members = pages.constituent_rows(rows, with_page=True).toPandas()
    status = pages.table_status(rows).where("table_no = 1 AND ok").toPandas()
    snaps = []
    for s in status.itertuples(index=False):
        part = members[members["page_id"] == s.page_id].sort_values("row_idx")
        snaps.append((s.index_code, s.page_id, s.fetched_at.to_pydatetime(), part))
    return rows, snaps


def test_refresh_symbols_matches_sequential_replay(spark, medium):
    rows, snaps = _snapshots(spark, medium)
    expected = models.replay_dimension(snaps)
    got = {(r["index_code"], r["symbol"]): r for r in inputs.symbol_dimension(rows).collect()}
    assert set(got) == set(expected)
    for key, e in expected.items():
        g = got[key]
        assert (g["name"], g["sector"], g["industry"]) == (e["name"], e["sector"], e["industry"])
        assert g["date_added"] == (None if pd.isna(e["date_added"]) else e["date_added"])
        assert g["date_removed"] == e["date_removed"]


def test_returning_symbol_stays_removed(spark):
    # Made-up snapshots: B is dropped by the second list and listed again by the third.
    status = spark.createDataFrame(
        [(p, "I", dt.datetime(2024, 1, p, 12), 1, True) for p in (1, 2, 3)],
        "page_id long, index_code string, fetched_at timestamp, table_no int, ok boolean",
    )
    members = spark.createDataFrame(
        [(1, 1, "A", "a", None, None, None), (1, 2, "B", "b", None, None, dt.date(2000, 1, 1)),
         (2, 1, "A", "a2", None, None, None), (3, 1, "A", "a3", None, None, None),
         (3, 2, "B", "b3", None, None, None)],
        "page_id long, row_idx int, symbol string, name string, sector string, industry string, date_added date",
    )
    dim = {r["symbol"]: r for r in universe.refresh_symbols(members, status).collect()}
    assert dim["B"]["date_removed"] == dt.date(2024, 1, 2)
    assert dim["B"]["name"] == "b3" and dim["B"]["date_added"] == dt.date(2000, 1, 1)
    assert dim["A"]["date_removed"] is None and dim["A"]["name"] == "a3"
    assert universe.active_symbols(universe.refresh_symbols(members, status)).collect()[0]["symbol"] == "A"
    listed = universe.active_symbols(None, " X, ,B ,", spark=spark)
    assert [r["symbol"] for r in listed.collect()] == ["B", "X"]


def test_while_member_keeps_each_row_once(spark):
    spells = spark.createDataFrame(
        [("I", "A", None, None, "index_page"), ("J", "A", dt.date(2024, 1, 1), None, "index_page")],
        "index_code string, symbol string, date_added date, date_removed date, source string",
    )
    rows = spark.createDataFrame([("A", dt.date(2024, 1, 2)), ("A", dt.date(2024, 1, 2)), ("B", dt.date(2024, 1, 2))],
                                 "symbol string, trading_date date")
    assert universe.while_member(rows, spells).count() == 2


def test_spells_from_pages(spark, medium):
    spells = inputs.spells(inputs.page_rows(spark, medium))
    assert spells.where(F.col("date_removed").isNotNull()).count() > 0
    assert spells.groupBy("index_code", "symbol").count().where("count > 1").count() == 0


def test_member_count_grows_with_spells_not_days(spark):
    # Made-up spells: two that overlap, one inside another, one of a day, one outside the span, and gaps.
    day = lambda n: dt.date(2024, 1, n)
    rows = [("A", "X", day(2), day(10)), ("A", "X", day(8), day(12)), ("A", "X", day(3), day(4)), ("A", "X", day(16), None),
            ("A", "Y", None, day(5)), ("A", "Y", day(9), day(10)), ("A", None, None, None), (None, "Z", None, None), ("B", "Z", day(31), None)]
    spells = spark.createDataFrame(rows, "index_code string, symbol string, date_added date, date_removed date")
    counted = universe.member_count_by_day(spells, day(1), day(20))
    got = {(r["index_code"], r["as_of"]): r["members"] for r in counted.collect()}
    weekdays = [day(n) for n in range(1, 21) if day(n).weekday() < 5]
    assert got == {(i, d): len({s for j, s, a, r in rows if i and i == j and s and (a is None or a <= d) and (r is None or r > d)})
                   for i in ("A", "B", None) for d in weekdays}
    # Only the calendar is expanded into days.
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1
