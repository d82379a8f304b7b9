"""Named jobs over a folder of landing tables.

Each job takes a session and the folder holding ``bar_feed``,
``deliveries``, ``load_attempts`` and ``index_pages`` and returns its result
as a DataFrame.  Jobs that maintain tables write them under a fresh folder of
the session's shared work root (``spark.checkpoint.dir``) and return what
they read back.  Analytical jobs compute the stored state lazily from the
landing tables, which gives the same rows as reading the written tables.

Dates the jobs report against are parameters; their defaults describe the
landed data set: it ends on ``TODAY`` and is checked for the ``SEASON`` year.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import activity, adjust, audit, backtest, chunks, conform, members, quality, replace, sessions, timeframes, universe
from barlake.plans import catalog, inputs, publish
from barlake.plans import load as loader
from barlake.plans import universe as stored_universe
from barlake.plans.store import BarStore, Ledger, write_replacing
from barlake.session import new_run_dir
from barlake.sources import landing, pages, provider

TODAY = dt.date(2026, 12, 31)
SEASON = 2026
AS_OF = dt.date(2024, 6, 28)
RUN_DATE = dt.date(2026, 12, 30)
HISTORY_START = dt.date(2020, 1, 1)
HISTORY_END = dt.date(2026, 12, 31)
SCAN_START = dt.date(2025, 1, 1)
SCAN_END = dt.date(2025, 12, 31)
SCAN_SYMBOLS = 20
OWNER = "market-data"
SOURCE_SYSTEM = "quote_provider"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_bar_feed(spark, folder)


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_deliveries(spark, folder)


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.daily_series(inputs.stored_with_provenance(spark, folder))


def _load(spark: SparkSession, folder: str, name: str, **kwargs) -> loader.LoadOutcome:
    root = new_run_dir(spark, name)
    feed = landing.read_bar_feed(spark, folder, positions=True)
    return loader.load(spark, feed, _deliveries(spark, folder), root, **kwargs)


# ---- Adjustment ---------------------------------------------------------------------------------


def run_adjusted_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and day: as-traded close and total-return close over the stored daily bars."""
    return adjust.adjusted_daily(_series(spark, folder))


def run_split_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative split factor and as-traded close per stored daily bar."""
    return adjust.split_factor(_series(spark, folder))


def run_total_return_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative dividend factor and total-return close per stored daily bar."""
    return adjust.total_return_factor(_series(spark, folder))


def run_adjusted_intraday(spark: SparkSession, folder: str) -> DataFrame:
    """Intraday bars with their day's factors, as-traded close and total-return close."""
    stored = inputs.stored_with_provenance(spark, folder)
    intraday = stored.where(F.col("interval").isin(*schemas.INTRADAY_INTERVALS))
    daily = adjust.adjusted_daily(inputs.daily_series(stored))
    return adjust.adjusted_intraday(intraday, daily)


def run_adjusted_close_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: share of stored daily bars whose total-return close misses the provider's by over a cent."""
    return adjust.adjusted_close_agreement(_series(spark, folder))


def run_corporate_action_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every split and dividend in the stored daily series."""
    return adjust.corporate_action_events(_series(spark, folder))


def run_split_reload_needed(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols whose stored daily history predates their latest split and needs a full reload."""
    return audit.split_reload_needed(_series(spark, folder))


def run_split_reload_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly chunks to fetch again for each symbol whose stored daily history predates a split."""
    planned = chunks.plan_chunks(chunks.range_requests(spark, HISTORY_START, HISTORY_END, intervals=("1d",)))
    return audit.split_reload_chunks(_series(spark, folder), planned)


def run_adjusted_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tables, register the five adjusted views and report how many rows each returns."""
    outcome = _load(spark, folder, "adjusted-views", skip_trim=True)
    database = f"bars_{uuid.uuid4().hex[:10]}"
    catalog.create_tables(spark, database, outcome.store.root)
    views = catalog.create_adjusted_views(spark, database)
    return catalog.view_row_counts(spark, database, views)


# ---- Verification -------------------------------------------------------------------------------


def _check(metric: str, intervals: tuple[str, ...] | None = None):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return quality.bar_check(inputs.stored_bars(spark, folder), metric, SEASON, TODAY, intervals)
    return run


def run_ohlc_monotonic(spark: SparkSession, folder: str) -> DataFrame:
    """Share of bars whose high and low do not bracket open and close, per interval and symbol."""
    return _check("ohlc_monotonic")(spark, folder)


def run_volume_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Share of bars with negative volume, per interval and symbol."""
    return _check("volume_non_negative")(spark, folder)


def run_no_future_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Share of bars dated after today, per interval and symbol."""
    return _check("no_future_bars")(spark, folder)


def run_trading_day_alignment_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of daily bars dated on a weekend, per symbol."""
    return _check("trading_day_alignment", ("1d",))(spark, folder)


def run_trading_day_alignment_intraday(spark: SparkSession, folder: str) -> DataFrame:
    """Share of intraday bars starting outside 09:15-16:15 New York time, per interval and symbol."""
    return _check("trading_day_alignment", schemas.INTRADAY_INTERVALS)(spark, folder)


def run_corporate_action_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Share of split-day bars whose close jumped more than 25%, per interval and symbol."""
    return _check("corporate_action_continuity")(spark, folder)


def run_no_duplicate_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Share of bars whose (symbol, bar_start_utc) occurs more than once, per interval and symbol."""
    return _check("no_duplicate_bars")(spark, folder)


def run_flagged_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored bar that breaks a check, with the check's name."""
    return quality.flagged_bars(inputs.stored_bars(spark, folder), TODAY)


def run_intraday_session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Session times at which a requested intraday bar is missing."""
    return sessions.session_gaps(inputs.stored_bars(spark, folder), _deliveries(spark, folder))


def run_reconcile_intraday_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Intraday bars rolled up to a day, beside the stored daily bar."""
    return sessions.reconcile_with_daily(inputs.stored_bars(spark, folder), run_adjusted_daily(spark, folder))


def run_intraday_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How each symbol's volume spreads over the regular session."""
    return sessions.volume_profile(inputs.stored_bars(spark, folder))


def run_cross_timeframe_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Short intraday bars with the last hourly bar and daily close known at their start."""
    return timeframes.with_longer_bars(run_adjusted_intraday(spark, folder), run_adjusted_daily(spark, folder))


def _daily_ohlc_comparison(spark: SparkSession, folder: str) -> DataFrame:
    ours = run_ohlc_monotonic(spark, folder).where(F.col("interval") == "1d").drop("interval")
    return quality.compare_series(ours, 0.0, 0.0)


def run_compare_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily OHLC-consistency values compared with an expected 0.0 per symbol."""
    return _daily_ohlc_comparison(spark, folder)


def run_verification_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, pass ratio and verdict of the daily OHLC comparison."""
    return quality.verification_verdict(_daily_ohlc_comparison(spark, folder))


def run_top_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """The five daily OHLC comparisons furthest outside tolerance."""
    return quality.top_deltas(_daily_ohlc_comparison(spark, folder), 5)


def run_verify_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar check for every interval in one season, with a verdict per check and overall."""
    return quality.verify_suite(inputs.stored_bars(spark, folder), SEASON, TODAY)


def run_verification_report(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON record per check of the bar suite."""
    return quality.verification_report(inputs.stored_bars(spark, folder), SEASON, TODAY)


def run_check_column_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared column rule evaluated on the stored bars."""
    return quality.check_column_contracts(inputs.stored_bars(spark, folder))


def run_membership_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of malformed membership spells per index and symbol."""
    return quality.membership_completeness(inputs.spells(inputs.page_rows(spark, folder)))


def run_no_survivorship(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the spells keep former members."""
    return quality.no_survivorship(inputs.spells(inputs.page_rows(spark, folder)))


def run_verify_membership_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Both membership checks with verdicts and an overall one."""
    return quality.verify_membership_suite(inputs.spells(inputs.page_rows(spark, folder)))


# ---- Cross-table analytics ----------------------------------------------------------------------


def run_union_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """All stored bars of every interval table as one result."""
    store = _load(spark, folder, "union-intervals", skip_trim=True).store
    return activity.union_intervals(store.read(i) for i in schemas.INTERVALS)


def _activity(level: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        daily = inputs.stored_bars(spark, folder).where(F.col("interval") == "1d")
        dim = inputs.symbol_dimension(inputs.page_rows(spark, folder))
        return activity.group_activity(daily, dim, level)
    return run


def run_sector_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and trading day: symbols that traded and their total volume."""
    return _activity("sector")(spark, folder)


def run_industry_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per industry and trading day: symbols that traded and their total volume."""
    return _activity("industry")(spark, folder)


def run_member_adjusted_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted daily prices on the days the symbol was an index member (factors from the full series)."""
    adjusted = run_adjusted_daily(spark, folder)
    return universe.while_member(adjusted, inputs.spells(inputs.page_rows(spark, folder)))


def run_member_total_return_index(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-weighted daily total return of each index's point-in-time members."""
    adjusted = run_adjusted_daily(spark, folder)
    return activity.member_total_return_index(adjusted, inputs.spells(inputs.page_rows(spark, folder)))


def run_momentum_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's return of each fifth of an index's members by their return over six months."""
    return backtest.momentum_backtest(run_adjusted_daily(spark, folder), inputs.spells(inputs.page_rows(spark, folder)), TODAY)


def run_index_change_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return of shares joining or leaving an index beyond the index's own, by day from the change."""
    current, changes = inputs.membership_inputs(inputs.page_rows(spark, folder))
    return members.index_change_effects(run_adjusted_daily(spark, folder), universe.reconstruct_membership(current, changes), changes)


def run_member_return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Covariance and correlation of daily total returns for every pair of an index's members."""
    return members.member_return_correlations(run_adjusted_daily(spark, folder), inputs.spells(inputs.page_rows(spark, folder)))


def run_active_symbol_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per active symbol: latest stored daily bar and its lag in weekdays."""
    active = universe.active_symbols(inputs.symbol_dimension(inputs.page_rows(spark, folder)))
    daily = inputs.stored_bars(spark, folder).where(F.col("interval") == "1d")
    return activity.active_symbol_freshness(active, daily, TODAY)


def run_bars_outside_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars of symbols missing from the symbol dimension, per symbol and interval."""
    dim = inputs.symbol_dimension(inputs.page_rows(spark, folder))
    return activity.bars_outside_universe(inputs.stored_bars(spark, folder), dim)


def run_bars_while_member(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily bars on days their symbol was an index member."""
    daily = inputs.stored_bars(spark, folder).where(F.col("interval") == "1d")
    return universe.while_member(daily, inputs.spells(inputs.page_rows(spark, folder)))


def run_member_count_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Members of each index on every weekday of the data span."""
    return universe.member_count_by_day(inputs.spells(inputs.page_rows(spark, folder)), HISTORY_START, HISTORY_END)


def run_index_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per index and year: additions and removals on the page the membership is rebuilt from."""
    _, changes = inputs.membership_inputs(inputs.page_rows(spark, folder))
    return universe.index_change_summary(changes)


# ---- Catalog ------------------------------------------------------------------------------------


def _landing_columns(spark: SparkSession, folder: str) -> dict[str, set[str]]:
    return {
        "bar_feed": set(_feed(spark, folder).columns),
        "deliveries": set(_deliveries(spark, folder).columns),
        "load_attempts": set(landing.read_load_attempts(spark, folder).columns),
        "index_pages": set(landing.read_index_pages(spark, folder).columns) | set(pages.MEMBER_HEADERS.values())
        | {"symbol", "name", "sector", "industry", "date_added", "security", "gics_sector", "gics_sub-industry"},
    }


def run_data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store (partitioned by dataset and table) and export the data dictionary."""
    root = new_run_dir(spark, "dictionary")
    rows = catalog.dictionary_rows(spark, "market_data", OWNER, SOURCE_SYSTEM, _landing_columns(spark, folder))
    catalog.write_dictionary(rows, f"{root}/dictionary", f"{root}/dictionary_json")
    return catalog.read_dictionary(spark, f"{root}/dictionary")


def run_replace_dictionary_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dictionary, then replace the ledger table's rows and leave the others untouched."""
    root = new_run_dir(spark, "dictionary")
    path = f"{root}/dictionary"
    rows = catalog.dictionary_rows(spark, "market_data", OWNER, SOURCE_SYSTEM, _landing_columns(spark, folder))
    catalog.write_dictionary(rows, path)
    refreshed = catalog.dictionary_rows(
        spark, "market_data", OWNER, SOURCE_SYSTEM, _landing_columns(spark, folder)
    ).where(F.col("table") == "ledger").withColumn("updated_at", F.current_timestamp())
    catalog.write_dictionary(refreshed, path)
    return catalog.read_dictionary(spark, path)


def run_create_bar_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the stored tables over a loaded store, with partitioning and column descriptions."""
    outcome = _load(spark, folder, "create-tables", skip_trim=True)
    database = f"bars_{uuid.uuid4().hex[:10]}"
    catalog.create_tables(spark, database, outcome.store.root)
    return catalog.create_tables(spark, database, outcome.store.root)


def run_publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Fill every stored table, register each by name, and report what reading the names gives."""
    root, database = new_run_dir(spark, "publish"), f"bars_{uuid.uuid4().hex[:10]}"
    feed = landing.read_bar_feed(spark, folder, positions=True)
    publish.publish(spark, database, root, feed, _deliveries(spark, folder), inputs.page_rows(spark, folder))
    return publish.table_contents(spark, database)


def run_apply_column_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Push each column's short description onto the stored tables; returns the comments now set."""
    outcome = _load(spark, folder, "comments", skip_trim=True)
    database = f"bars_{uuid.uuid4().hex[:10]}"
    catalog.create_tables(spark, database, outcome.store.root)
    return catalog.apply_column_comments(spark, database)


# ---- Landing audits -----------------------------------------------------------------------------


def run_delivery_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: rows, symbols, first and last bar date, rows outside its window."""
    return audit.delivery_coverage(_feed(spark, folder), _deliveries(spark, folder))


def run_missing_symbol_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Requested symbols that came back without rows, per delivery."""
    return audit.missing_symbol_returns(_feed(spark, folder), _deliveries(spark, folder))


def run_latest_bar_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per bar key, the values from the latest delivery carrying it."""
    return audit.latest_bar_versions(_feed(spark, folder), _deliveries(spark, folder))


def run_bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose close or volume changed between deliveries."""
    return audit.bar_revisions(_feed(spark, folder), _deliveries(spark, folder))


def run_ledger_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, distinct chunks and rows per interval and status in the earlier loader's ledger."""
    return audit.ledger_status_summary(landing.read_load_attempts(spark, folder))


def run_quarantine_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows that cannot be stored or break their delivery's promises, with reasons (also written)."""
    rows = conform.quarantine_reasons(_feed(spark, folder), _deliveries(spark, folder))
    path = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_conform_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row as a 14-column bar; rows missing a required value are also written to a report."""
    bars = conform.conform_bars(_feed(spark, folder))
    report = f"{new_run_dir(spark, 'conform')}/invalid_rows"
    conform.missing_required(bars).write.mode("overwrite").parquet(report)
    return bars


# ---- Loading ------------------------------------------------------------------------------------


def run_load_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed delivery into the per-interval tables and read the stored rows back."""
    return _load(spark, folder, "load", skip_trim=True).store.read()


def run_record_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger rows a load appends: one per delivery with status and row count."""
    outcome = _load(spark, folder, "record-runs", skip_trim=True)
    ledger = outcome.ledger.read()
    return ledger.select(*[f.name for f in schemas.LEDGER_SCHEMA.fields])


def run_trim_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Load, then drop intraday rows older than their retention (the cutoff day stays)."""
    outcome = _load(spark, folder, "trim", skip_trim=True)
    loader.trim_retention(outcome.store, TODAY)
    return outcome.store.read()


def run_daily_reload(spark: SparkSession, folder: str) -> DataFrame:
    """The store before ``RUN_DATE``, then that day's trailing-window reloads applied, then retention."""
    feed, deliveries = _feed(spark, folder), _deliveries(spark, folder)
    root = new_run_dir(spark, "daily-reload")
    day_start = dt.datetime.combine(RUN_DATE, dt.time(), dt.timezone.utc)
    run_start = F.lit(day_start).cast("timestamp")
    run_end = F.lit(day_start + dt.timedelta(days=1)).cast("timestamp")
    before = deliveries.where(F.col("landed_at") < run_start)
    loader.load(spark, feed, before, root, skip_trim=True)
    landed_that_day = (F.col("landed_at") >= run_start) & (F.col("landed_at") < run_end)
    reloads = deliveries.where((F.col("chunk_kind") == "range") & landed_that_day)
    outcome = loader.load(spark, feed, reloads, root, today=RUN_DATE)
    return outcome.store.read()


def run_resume_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load only the deliveries whose chunk the earlier loader did not complete."""
    feed, deliveries = _feed(spark, folder), _deliveries(spark, folder)
    done = loader.completed_chunk_deliveries(deliveries, landing.read_load_attempts(spark, folder))
    root = new_run_dir(spark, "resume")
    outcome = loader.load(spark, feed, deliveries, root, skip=done, skip_trim=True)
    return outcome.store.read()


def run_scan_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily bars of the first active symbols for one calendar year."""
    outcome = _load(spark, folder, "scan", skip_trim=True)
    active = universe.active_symbols(inputs.symbol_dimension(inputs.page_rows(spark, folder)))
    wanted = active.orderBy("symbol").limit(SCAN_SYMBOLS)
    return scan_bars(outcome.store, wanted, "1d", SCAN_START, SCAN_END)


def scan_bars(store: BarStore, symbols: DataFrame, interval: str, start: dt.date, end: dt.date) -> DataFrame:
    """Stored bars of ``interval`` for a symbol set and an inclusive date range.

    The date range prunes partitions and row groups; the symbol set is a
    semi join.
    """
    rows = store.read(interval, start, end)
    return rows.join(symbols.select("symbol"), "symbol", "left_semi")


# ---- Chunks and resume --------------------------------------------------------------------------


def _ledger_grain(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk columns of the earlier loader's ledger, which planned chunks must match."""
    return landing.read_load_attempts(spark, folder).select("interval", "chunk_start", "chunk_end", "chunk_kind")


def _conformed_chunks(planned: DataFrame, grain: DataFrame) -> DataFrame:
    return planned.select(*[F.col(f.name).cast(f.dataType) for f in grain.schema.fields])


def run_plan_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Each interval's default daily-run range, chunked by its default kind."""
    planned = chunks.plan_chunks(chunks.default_requests(spark, TODAY))
    return _conformed_chunks(planned, _ledger_grain(spark, folder))


def run_plan_backfill_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The full-history backfill chunked per interval by its default kind."""
    planned = chunks.plan_chunks(chunks.range_requests(spark, HISTORY_START, HISTORY_END))
    return _conformed_chunks(planned, _ledger_grain(spark, folder))


def run_completed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks the earlier loader finished (success or empty)."""
    return chunks.completed_chunks(landing.read_load_attempts(spark, folder))


def run_pending_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill chunks that still need loading given the earlier loader's ledger."""
    planned = run_plan_backfill_chunks(spark, folder)
    return chunks.pending_chunks(planned, landing.read_load_attempts(spark, folder))


def run_batch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Active symbols in download batches of fifty, each paired with each planned chunk."""
    active = universe.active_symbols(inputs.symbol_dimension(inputs.page_rows(spark, folder)))
    return provider.batch_requests(active, chunks.default_requests(spark, TODAY))


# ---- Index pages and the symbol universe --------------------------------------------------------


def _write_failures(spark: SparkSession, rows: DataFrame, table_no: int, name: str) -> None:
    path = f"{new_run_dir(spark, name)}/failed_pages"
    pages.failed_tables(rows, table_no).write.mode("overwrite").parquet(path)


def run_extract_constituents(spark: SparkSession, folder: str) -> DataFrame:
    """Member rows of every page's first table; failing pages are written with the reason."""
    rows = inputs.page_rows(spark, folder)
    _write_failures(spark, rows, 1, "constituents")
    return pages.constituents(rows)


def run_extract_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Dated changes of every page's second table; failing pages are written with the reason."""
    rows = inputs.page_rows(spark, folder)
    _write_failures(spark, rows, 2, "changes")
    return pages.changes(rows)


def run_parse_listing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct 'Date added' text of the members tables, parsed."""
    return pages.listing_date_texts(inputs.page_rows(spark, folder))


def run_refresh_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every index's snapshots into the symbol dimension and store it."""
    dim = inputs.symbol_dimension(inputs.page_rows(spark, folder))
    root = new_run_dir(spark, "symbols")
    write_replacing(dim, f"{root}/symbols", root)
    return spark.read.schema(schemas.SYMBOL_SCHEMA).parquet(f"{root}/symbols")


def run_symbol_refresh_log(spark: SparkSession, folder: str) -> DataFrame:
    """What each index page added, changed or removed in the stored symbol dimension."""
    return stored_universe.refresh_symbols(spark, new_run_dir(spark, "symbols"), inputs.page_rows(spark, folder))


def run_active_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols still active in the dimension, sorted."""
    return universe.active_symbols(inputs.symbol_dimension(inputs.page_rows(spark, folder)))


def run_reconstruct_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Membership spells from each index's latest complete page, replacing the spells table."""
    spells = inputs.spells(inputs.page_rows(spark, folder))
    root = new_run_dir(spark, "spells")
    if write_replacing(spells, f"{root}/spells", root, allow_empty=False) == 0:
        return spells
    return spark.read.schema(schemas.SPELL_SCHEMA).parquet(f"{root}/spells")


def run_members_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Index members on ``AS_OF``, former members included."""
    return universe.members_as_of(inputs.spells(inputs.page_rows(spark, folder)), AS_OF)
