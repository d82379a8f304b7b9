"""Member and change tables extracted from fetched index pages.

Each page is parsed once, inside a ``mapInPandas`` task, into flat rows:
one per data row of its first two tables, plus one status row per table
(``row_idx`` 0).  Every row of a table that is missing or lacks a required
header carries the failure reason.  Everything after the parse (column
choice, date parsing, joins to the index) is ordinary Spark column work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import sys

from barlake.functions import html_table
from barlake.functions.dates import parse_change_date, parse_listing_date
from barlake.functions.html_table import read_tables
from barlake.session import ship_to_workers, spread

TABLE_ROWS_SCHEMA = (
    "page_id long, table_no int, row_idx int, headers array<string>, cells array<string>, error string"
)
TABLE_ROWS_COLUMNS = ["page_id", "table_no", "row_idx", "headers", "cells", "error"]
# Rows that a task hands over at once; a page can hold more.
ROWS_PER_PART = 5000
# Headers the members table must have, and the output column each one feeds.
MEMBER_HEADERS = {
    "Symbol": "symbol",
    "Security": "name",
    "GICS Sector": "sector",
    "GICS Sub-Industry": "industry",
    "Date added": "date_text",
}
# Headers the changes table must have besides its date column.
CHANGE_HEADERS = {
    "Added Ticker": "added_ticker",
    "Added Security": "added_security",
    "Removed Ticker": "removed_ticker",
    "Removed Security": "removed_security",
    "Reason": "reason",
}
CHANGE_DATE_HEADERS = ("Effective Date", "Date")
TABLE_NAMES = {1: "members", 2: "changes"}


def missing_headers(table_no: int, headers: list[str]) -> list[str]:
    """Required headers a table lacks; the changes table accepts either date header."""
    if table_no == 1:
        return [h for h in MEMBER_HEADERS if h not in headers]
    missing = [] if any(h in headers for h in CHANGE_DATE_HEADERS) else [" or ".join(CHANGE_DATE_HEADERS)]
    return missing + [h for h in CHANGE_HEADERS if h not in headers]


def _rows_of(page_id: int, html: str | None) -> Iterator[tuple]:
    """One page's rows, in the columns of ``TABLE_ROWS_SCHEMA``."""
    try:
        tables = read_tables(html)
    except Exception as exc:
        yield from ((page_id, t, 0, None, None, f"unreadable html: {exc}") for t in TABLE_NAMES)
        return
    for t, name in TABLE_NAMES.items():
        if len(tables) < t:
            yield page_id, t, 0, None, None, f"no {name} table"
            continue
        headers, rows = tables[t - 1]
        missing = missing_headers(t, headers)
        error = f"missing column: {', '.join(missing)}" if missing else None
        yield page_id, t, 0, headers, None, error
        for i, cells in enumerate(rows, start=1):
            yield page_id, t, i, headers, cells, error


def _page_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all pages in parts of a bounded size, so that a task holds one parsed page at a time."""
    for batch in batches:
        rows = chain.from_iterable(map(_rows_of, batch["page_id"], batch["html"]))
        for part in batched(rows, ROWS_PER_PART):
            yield pd.DataFrame(part, columns=TABLE_ROWS_COLUMNS)


def page_table_rows(pages: DataFrame) -> DataFrame:
    """Flat rows of the first two tables of every page, with the page's index and fetch time."""
    ship_to_workers(html_table, sys.modules[__name__])
    parsed = spread(pages.select("page_id", "html"), "page_id").mapInPandas(_page_rows, TABLE_ROWS_SCHEMA)
    return parsed.join(pages.select("page_id", "index_code", "fetched_at"), "page_id")


def _cell(header: str) -> Column:
    pos = F.array_position(F.col("headers"), header)
    return F.when(pos > 0, F.element_at(F.col("cells"), pos.cast("int")))


def table_status(table_rows: DataFrame) -> DataFrame:
    """Per page and table: ``ok`` and the failure reason, if any."""
    return table_rows.where(F.col("row_idx") == 0).select(
        "page_id", "index_code", "fetched_at", "table_no",
        F.when(F.col("table_no") == 1, "members").otherwise("changes").alias("table"),
        F.col("error").isNull().alias("ok"), F.col("error").alias("reason"),
    )


def failed_tables(table_rows: DataFrame, table_no: int) -> DataFrame:
    """Pages whose table ``table_no`` could not be read, with the reason."""
    return (
        table_status(table_rows)
        .where((F.col("table_no") == table_no) & ~F.col("ok"))
        .select("page_id", "index_code", "table", "reason")
    )


def _valid_rows(table_rows: DataFrame, table_no: int) -> DataFrame:
    return table_rows.where(
        (F.col("table_no") == table_no) & (F.col("row_idx") > 0) & F.col("error").isNull()
    )


def constituent_rows(table_rows: DataFrame, with_page: bool = False) -> DataFrame:
    """Member rows of pages whose members table has every required header."""
    rows = _valid_rows(table_rows, 1)
    cols = [_cell(h).alias(c) for h, c in MEMBER_HEADERS.items()]
    page_cols = ["index_code", "fetched_at"] if with_page else []
    out = rows.select("page_id", *page_cols, F.col("row_idx").cast("int").alias("row_idx"), *cols)
    return out.withColumn("date_added", parse_listing_date(F.col("date_text")))


def constituents(table_rows: DataFrame) -> DataFrame:
    return constituent_rows(table_rows).select(
        "page_id", "row_idx", "symbol", "name", "sector", "industry", "date_added"
    )


def change_rows(table_rows: DataFrame, with_page: bool = False) -> DataFrame:
    """Change rows of pages whose changes table has every required column."""
    rows = _valid_rows(table_rows, 2)
    date_text = F.when(F.array_contains(F.col("headers"), "Effective Date"), _cell("Effective Date")).otherwise(
        _cell("Date")
    )
    page_cols = ["index_code", "fetched_at"] if with_page else []
    return rows.select(
        "page_id", *page_cols,
        F.col("row_idx").cast("int").alias("change_seq"),
        parse_change_date(date_text).alias("change_date"),
        *[_cell(h).alias(c) for h, c in CHANGE_HEADERS.items()],
    )


def changes(table_rows: DataFrame) -> DataFrame:
    return change_rows(table_rows).select(
        "page_id", "change_seq", "change_date", "added_ticker", "added_security",
        "removed_ticker", "removed_security", "reason",
    )


def listing_date_texts(table_rows: DataFrame) -> DataFrame:
    """Every distinct trimmed 'Date added' text of the valid members tables ('' for empty cells)."""
    rows = constituent_rows(table_rows)
    text = F.coalesce(F.col("date_text"), F.lit(""))
    return rows.select(text.alias("date_text")).distinct().withColumn(
        "date_added", parse_listing_date(F.col("date_text"))
    )
