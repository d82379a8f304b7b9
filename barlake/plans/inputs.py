"""Shared inputs of the jobs, built from a folder of landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import adjust, replace, universe
from barlake.session import cut_lineage
from barlake.sources import landing, pages


def stored_with_provenance(spark: SparkSession, folder: str, deliveries: DataFrame | None = None) -> DataFrame:
    """Stored bars after loading every landed delivery, with the delivery and position of each row."""
    feed = landing.read_bar_feed(spark, folder, positions=True)
    d = deliveries if deliveries is not None else landing.read_deliveries(spark, folder)
    return replace.apply_deliveries(feed, d)


def stored_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The 14-column stored bars of every interval."""
    return replace.stored_bars(landing.read_bar_feed(spark, folder), landing.read_deliveries(spark, folder))


def daily_series(stored: DataFrame) -> DataFrame:
    """Stored 1d rows, one per ``(symbol, trading_date)``: the last appended when several.

    Keeps ``delivery_id`` and ``landed_at`` of the delivery that stored the row.
    """
    daily = stored.where(F.col("interval") == "1d")
    order = [replace.ORDER, "_file", "_row"]
    return adjust.latest_per_day(daily, order).drop(replace.ORDER, "_file", "_row")


def page_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed tables of every fetched page, materialised once in the shared checkpoint folder."""
    return cut_lineage(pages.page_table_rows(landing.read_index_pages(spark, folder)))


def symbol_dimension(rows: DataFrame) -> DataFrame:
    return universe.refresh_symbols(pages.constituent_rows(rows), pages.table_status(rows))


def membership_inputs(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current members and change rows of each index's latest complete page."""
    chosen = universe.latest_complete_pages(pages.table_status(rows)).select("page_id", "index_code")
    current = pages.constituent_rows(rows).join(chosen, "page_id").select("index_code", "symbol", "date_added")
    changes = pages.change_rows(rows).join(chosen, "page_id")
    return current, changes


def spells(rows: DataFrame) -> DataFrame:
    current, changes = membership_inputs(rows)
    return universe.reconstruct_membership(current, changes)
