"""HTML member and change tables, both header shapes, and listing dates."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from barlake.functions.dates import parse_listing_date
from barlake.functions.html_table import read_tables
from barlake.sources import pages

# Made-up companies and pages, with either change header.
FLAT = """<table><tr><th>Symbol</th><th>Security</th><th>GICS Sector</th><th>GICS Sub-Industry</th>
<th>Date added</th></tr><tr><td> ZORB </td><td>Zorba &amp; Sons</td><td>Materials</td><td></td><td>1991-05-06</td></tr>
</table><table><tr><th>Date</th><th>Added Ticker</th><th>Added Security</th><th>Removed Ticker</th>
<th>Removed Security</th><th>Reason</th></tr><tr><td>2019-02-11</td><td>KWEL</td><td>Kwelder Dairy</td>
<td>OUDW</td><td>Oudewater Rope</td><td>Merged</td></tr></table>"""
TWO_ROW = """<table><tr><th>Symbol</th><th>Security</th><th>GICS Sector</th><th>GICS Sub-Industry</th>
<th>Date added</th></tr></table><table><tr><th rowspan="2">Effective Date</th><th colspan="2">Added</th>
<th colspan="2">Removed</th><th rowspan="2">Reason</th></tr><tr><th>Ticker</th><th>Security</th><th>Ticker</th>
<th>Security</th></tr><tr><td>February 11, 2019</td><td>KWEL</td><td>Kwelder Dairy</td><td>OUDW</td><td>Oudewater Rope</td>
<td></td></tr></table>"""
NO_CHANGES = """<table><tr><th>Symbol</th><th>Security</th><th>GICS Sector</th><th>Date added</th></tr>
<tr><td>ZORB</td><td>Zorba</td><td>Materials</td><td>1987</td></tr></table>"""


def test_header_shapes():
    assert read_tables(FLAT)[1][0] == ["Date", "Added Ticker", "Added Security", "Removed Ticker",
                                       "Removed Security", "Reason"]
    names, rows = read_tables(TWO_ROW)[1]
    assert names == ["Effective Date", "Added Ticker", "Added Security", "Removed Ticker", "Removed Security",
                     "Reason"]
    assert rows == [["February 11, 2019", "KWEL", "Kwelder Dairy", "OUDW", "Oudewater Rope", None]]
    assert read_tables(FLAT)[0][1] == [["ZORB", "Zorba & Sons", "Materials", None, "1991-05-06"]]


def _rows(spark):
    df = spark.createDataFrame(
        [(1, "I", dt.datetime(2024, 1, 1), "u", FLAT), (2, "I", dt.datetime(2024, 1, 2), "u", TWO_ROW),
         (3, "I", dt.datetime(2024, 1, 3), "u", NO_CHANGES), (4, "I", dt.datetime(2024, 1, 4), "u", "<p>none</p>")],
        "page_id long, index_code string, fetched_at timestamp, url string, html string",
    )
    return pages.page_table_rows(df)


def test_both_change_shapes_parse_the_same(spark):
    rows = _rows(spark)
    changes = {r["page_id"]: (r["change_date"], r["added_ticker"], r["removed_ticker"])
               for r in pages.changes(rows).collect()}
    assert changes == {1: (dt.date(2019, 2, 11), "KWEL", "OUDW"), 2: (dt.date(2019, 2, 11), "KWEL", "OUDW")}
    failed = {r["page_id"]: r["reason"] for r in pages.failed_tables(rows, 2).collect()}
    assert set(failed) == {3, 4}
    failed_members = {r["page_id"]: r["reason"] for r in pages.failed_tables(rows, 1).collect()}
    assert "GICS Sub-Industry" in failed_members[3] and set(failed_members) == {3, 4}
    members = pages.constituents(rows).collect()
    assert [(m["page_id"], m["symbol"], m["name"], m["industry"], m["date_added"]) for m in members] == [
        (1, "ZORB", "Zorba & Sons", None, dt.date(1991, 5, 6))]


def test_listing_dates(spark):
    texts = ["1991-05-06", "March 9, 2008", "1987", "n/a", "", None, "unknown", " December 25, 1995 ", "2017-1-5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["d"] for r in df.select(parse_listing_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(1991, 5, 6), dt.date(2008, 3, 9), dt.date(1987, 1, 1), None, None, None, None,
                   dt.date(1995, 12, 25), None]


def test_long_pages_are_handed_over_in_parts():
    rows = "".join(f"<tr><td>S{i}</td></tr>" for i in range(pages.ROWS_PER_PART))
    batch = pd.DataFrame({"page_id": [1, 2], "html": [f"<table><tr><th>Symbol</th></tr>{rows}</table>"] * 2})
    parts = list(pages._page_rows(iter([batch])))
    assert max(map(len, parts)) <= pages.ROWS_PER_PART
    assert [sum((p["page_id"] == i).sum() for p in parts) for i in (1, 2)] == [pages.ROWS_PER_PART + 2] * 2
