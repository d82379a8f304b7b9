"""Schemas of the stored and landing tables, and the interval policy.

A stored table is declared once, as a Spark schema.  What a column holds, where
it comes from and which values it may take is metadata of its field, so it
travels with every DataFrame read by that schema; the catalog, the dictionary
and the column checks read it there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TEXT, WHOLE, NUMBER, DAY, INSTANT = T.StringType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampType()


def stored(name: str, kind: T.DataType, comment: str, meaning: str, *, tags: str, required: bool = False,
           between: tuple[float, float] | None = None, one_of: tuple[str, ...] | None = None,
           source: str | None = None) -> T.StructField:
    """A column of a stored table.

    ``between`` (inclusive) and ``one_of`` limit its values; ``source`` names the landing field it
    comes from.  Spark shows ``comment`` as the column's comment in the catalog.
    """
    notes = {"comment": comment, "meaning": meaning, "tags": tags.split(), "between": between and list(between),
             "one_of": one_of and list(one_of), "source": source}
    return T.StructField(name, kind, not required, {k: v for k, v in notes.items() if v is not None})


# Declared domains of the bar columns.
PRICE_RANGE = (0.0, 1e6)
VOLUME_RANGE = (0.0, 1e11)
DIVIDEND_RANGE = (0.0, 1000.0)
SPLIT_RANGE = (0.0, 100.0)
# The five interval labels, finest last.
INTERVALS = ("1d", "60m", "15m", "5m", "1m")
INTRADAY_INTERVALS = ("60m", "15m", "5m", "1m")
# Sector names of the classification the index pages use.
SECTORS = (
    "Communication Services",
    "Consumer Discretionary",
    "Consumer Staples",
    "Energy",
    "Financials",
    "Health Care",
    "Industrials",
    "Information Technology",
    "Materials",
    "Real Estate",
    "Utilities",
)
SPELL_SOURCES = ("index_page",)
LEDGER_STATUSES = ("success", "empty", "failed")
CHUNK_KINDS = ("year", "month", "week", "range")

BAR_SCHEMA = T.StructType([
    stored("symbol", TEXT, "Ticker as the provider sends it; may contain a dot.",
           "Exchange ticker identifying the listed security; the series key together with the bar start.",
           tags="identifier key", required=True, source="symbol"),
    stored("bar_start_utc", INSTANT, "Instant the bar starts.",
           "Start of the bar's interval as an absolute instant, read from the provider's New York wall-clock time.",
           tags="time key", required=True, source="bar_start"),
    stored("bar_start_et", INSTANT, "The same instant as bar_start_utc, meant to be shown in New York time.",
           "Bar start for display in exchange time; equal to bar_start_utc as an instant.",
           tags="time", required=True, source="bar_start"),
    stored("trading_date", DAY, "New York calendar date of the bar start; the partition column.",
           "Session date the bar belongs to, as the exchange's calendar date.",
           tags="time partition", required=True, source="bar_start"),
    stored("open", NUMBER, "Opening price of the bar, split-adjusted, not dividend-adjusted.",
           "The opening trade price of the interval as the provider reports it, rescaled for every split so far.",
           tags="price ohlcv", between=PRICE_RANGE, source="Open"),
    stored("high", NUMBER, "Highest price of the bar, split-adjusted, not dividend-adjusted.",
           "The highest trade price of the interval as the provider reports it, rescaled for every split so far.",
           tags="price ohlcv", between=PRICE_RANGE, source="High"),
    stored("low", NUMBER, "Lowest price of the bar, split-adjusted, not dividend-adjusted.",
           "The lowest trade price of the interval as the provider reports it, rescaled for every split so far.",
           tags="price ohlcv", between=PRICE_RANGE, source="Low"),
    stored("close", NUMBER, "Closing price of the bar, split-adjusted, not dividend-adjusted.",
           "The closing trade price of the interval as the provider reports it, rescaled for every split so far.",
           tags="price ohlcv", between=PRICE_RANGE, source="Close"),
    stored("adj_close", NUMBER, "Provider's dividend-adjusted close; daily bars only.",
           "The provider's own total-return close, kept for reference; the adjusted views compute their own.",
           tags="price provider", between=PRICE_RANGE, source="Adj Close"),
    stored("volume", WHOLE, "Shares traded during the bar.",
           "Number of shares that changed hands during the bar's interval.",
           tags="ohlcv volume", between=VOLUME_RANGE, source="Volume"),
    stored("dividends", NUMBER, "Cash dividend per share going ex on that day; 0.0 if none.",
           "Per-share cash distribution whose ex-date is the bar's trading date.",
           tags="corporate_action", between=DIVIDEND_RANGE, source="Dividends"),
    stored("stock_splits", NUMBER, "Split ratio effective that day (4.0 is 4-for-1, 0.5 is 1-for-2); 0.0 if none.",
           "New shares per old share for a split effective on the bar's trading date.",
           tags="corporate_action", between=SPLIT_RANGE, source="Stock Splits"),
    stored("interval", TEXT, "Bar length label.",
           "Sampling interval of the series: one day, or 60, 15, 5 or 1 minutes.",
           tags="dimension", required=True, one_of=INTERVALS),
    stored("_ingested_at", INSTANT, "When the load wrote the row.",
           "Processing time of the load that stored this row; for audits, not for analysis.",
           tags="audit", required=True),
])
BAR_COLUMNS = BAR_SCHEMA.fieldNames()
# Kept in the stored files beside the bar columns: the delivery that appended the
# row and the row's place in it.  Applying a delivery again removes its rows by it.
APPENDED_BY = T.StructType([
    T.StructField("delivery_id", WHOLE),
    T.StructField("landed_at", INSTANT),
    T.StructField("_file", TEXT),
    T.StructField("_row", WHOLE),
])

# Kept beside the bar tables: which symbols each applied delivery carried, and the
# window it replaced for them.  A delivery that comes late is placed by it.
CARRIED_SCHEMA = T.StructType([
    T.StructField("delivery_id", WHOLE),
    T.StructField("symbol", TEXT),
    T.StructField("rows", WHOLE),
    T.StructField("interval", TEXT),
    T.StructField("window_start", DAY),
    T.StructField("window_end", DAY),
    T.StructField("landed_at", INSTANT),
])

SYMBOL_SCHEMA = T.StructType([
    stored("index_code", TEXT, "Index whose member list the row comes from.",
           "Code of the index whose published member pages maintain this row.",
           tags="identifier key", required=True),
    stored("symbol", TEXT, "Ticker of the listed security.",
           "Exchange ticker as the index member list prints it.",
           tags="identifier key", required=True, source="Symbol"),
    stored("name", TEXT, "Company name.",
           "Legal or trading name of the issuer as the member list prints it.",
           tags="attribute", source="Security"),
    stored("sector", TEXT, "Industry-classification sector.",
           "Top level of the industry classification the member list assigns.",
           tags="attribute classification", one_of=SECTORS, source="GICS Sector"),
    stored("industry", TEXT, "Industry-classification sub-industry.",
           "Finest level of the industry classification the member list assigns.",
           tags="attribute classification", source="GICS Sub-Industry"),
    stored("date_added", DAY, "Date the symbol joined the index.",
           "Date the member list gives for the symbol's addition; kept when a later list omits it.",
           tags="membership", source="Date added"),
    stored("date_removed", DAY, "Date the symbol was first seen missing from the list; NULL while active.",
           "Soft-delete marker: the fetch date of the first member list that no longer showed the symbol.",
           tags="membership"),
    stored("last_refreshed_at", INSTANT, "Fetch time of the latest list that showed the symbol.",
           "When the symbol's attributes were last confirmed by a fetched member list.",
           tags="audit", required=True),
])

SPELL_SCHEMA = T.StructType([
    stored("index_code", TEXT, "Index of the membership spell.",
           "Code of the index the spell belongs to.",
           tags="identifier key", required=True),
    stored("symbol", TEXT, "Ticker of the member.",
           "Ticker that was a member of the index during the spell.",
           tags="identifier key", required=True),
    stored("date_added", DAY, "First day of membership; NULL means since always.",
           "Inclusive start of the half-open membership spell.",
           tags="membership"),
    stored("date_removed", DAY, "Day membership ended; NULL means still a member.",
           "Exclusive end of the half-open membership spell.",
           tags="membership"),
    stored("source", TEXT, "Where the spell was reconstructed from.",
           "Provenance of the spell.",
           tags="audit", required=True, one_of=SPELL_SOURCES),
])

LEDGER_SCHEMA = T.StructType([
    stored("delivery_id", WHOLE, "Landed delivery the attempt applied, if any.",
           "Identifier of the delivery whose rows the attempt loaded.",
           tags="identifier"),
    stored("interval", TEXT, "Bar interval of the chunk.",
           "Interval label of the table the chunk loads.",
           tags="dimension", required=True, one_of=INTERVALS),
    stored("chunk_start", DAY, "First day of the chunk, inclusive.",
           "Inclusive start of the trading-date window the attempt replaced.",
           tags="chunk", required=True),
    stored("chunk_end", DAY, "Last day of the chunk, inclusive.",
           "Inclusive end of the trading-date window the attempt replaced.",
           tags="chunk", required=True),
    stored("chunk_kind", TEXT, "How the range was chunked.",
           "Chunking rule of the attempt: calendar year, calendar month, seven-day week or one range.",
           tags="chunk", required=True, one_of=CHUNK_KINDS),
    stored("rows_written", WHOLE, "Rows the attempt loaded; 0 unless success.",
           "Row count the attempt appended to the bar table.",
           tags="audit"),
    stored("status", TEXT, "Outcome: success, empty or failed.",
           "Whether the attempt loaded rows, found none, or failed.",
           tags="audit", required=True, one_of=LEDGER_STATUSES),
    stored("started_at", INSTANT, "Attempt start.",
           "Processing time the attempt began.",
           tags="audit", required=True),
    stored("finished_at", INSTANT, "Attempt end; NULL if never recorded.",
           "Processing time the attempt finished.",
           tags="audit"),
    stored("library_version", TEXT, "Version of the loader that ran the attempt.",
           "Release of the loading code, for tracing behaviour changes.",
           tags="audit"),
])

# Landing tables as the quote provider and the page fetcher deliver them.
FEED_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("bar_start", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
])
DELIVERY_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("interval", T.StringType()),
    T.StructField("chunk_kind", T.StringType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("requested_symbols", T.ArrayType(T.StringType())),
    T.StructField("landed_at", T.TimestampType()),
])
ATTEMPT_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("interval", T.StringType()),
    T.StructField("chunk_start", T.DateType()),
    T.StructField("chunk_end", T.DateType()),
    T.StructField("chunk_kind", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("library_version", T.StringType()),
])
PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("index_code", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])


@dataclass(frozen=True)
class IntervalPolicy:
    """How one interval is loaded, partitioned and retained."""

    interval: str
    lookback_days: int
    chunk_kind: str
    partition: str
    retention_days: int | None


# Load policy per interval: default lookback for daily runs, default chunk kind,
# partition granularity of the stored table and retention (None keeps everything).
POLICIES: dict[str, IntervalPolicy] = {
    "1d": IntervalPolicy("1d", 7, "year", "day", None),
    "60m": IntervalPolicy("60m", 7, "month", "month", 730),
    "15m": IntervalPolicy("15m", 7, "month", "month", 60),
    "5m": IntervalPolicy("5m", 7, "month", "month", 60),
    "1m": IntervalPolicy("1m", 3, "week", "day", 7),
}


def policy(interval: str) -> IntervalPolicy:
    try:
        return POLICIES[interval]
    except KeyError:
        raise ValueError(f"unknown interval {interval!r}; expected one of {INTERVALS}") from None


def bar_table_name(interval: str, prefix: str = "ohlcv") -> str:
    policy(interval)
    return f"{prefix}_{interval}"


@dataclass(frozen=True)
class StoredTable:
    """A table the loader maintains; only bar tables are partitioned."""

    name: str
    schema: T.StructType
    about: str
    granularity: str | None = None


def stored_tables(prefix: str = "ohlcv") -> list[StoredTable]:
    """Every table the loader maintains, bar tables first."""
    bars = [StoredTable(bar_table_name(i, prefix), BAR_SCHEMA, f"Price bars at interval {i}.", p.partition)
            for i, p in POLICIES.items()]
    return bars + [
        StoredTable("symbols", SYMBOL_SCHEMA, "Symbol dimension with soft-deleted former members."),
        StoredTable("spells", SPELL_SCHEMA, "Point-in-time index membership spells."),
        StoredTable("ledger", LEDGER_SCHEMA, "Append-only record of load attempts."),
    ]
