"""Queries compared with reference SQL run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from barlake.operators import adjust, audit, chunks, conform, quality
from barlake.plans import jobs

CASES = {
    "adjusted_daily": (jobs.run_adjusted_daily, adjust.ADJUSTED_DAILY_SQL),
    "split_factor": (jobs.run_split_factor, adjust.SPLIT_FACTOR_SQL),
    "total_return_factor": (jobs.run_total_return_factor, adjust.TOTAL_RETURN_FACTOR_SQL),
    "corporate_action_events": (jobs.run_corporate_action_events, adjust.CORPORATE_ACTION_EVENTS_SQL),
    "adjusted_close_agreement": (jobs.run_adjusted_close_agreement, adjust.ADJUSTED_CLOSE_AGREEMENT_SQL),
    "delivery_coverage": (jobs.run_delivery_coverage, audit.DELIVERY_COVERAGE_SQL),
    "missing_symbol_returns": (jobs.run_missing_symbol_returns, audit.MISSING_SYMBOL_RETURNS_SQL),
    "ledger_status_summary": (jobs.run_ledger_status_summary, audit.LEDGER_STATUS_SUMMARY_SQL),
    "latest_bar_versions": (jobs.run_latest_bar_versions, audit.LATEST_BAR_VERSIONS_SQL),
    "bar_revisions": (jobs.run_bar_revisions, audit.BAR_REVISIONS_SQL),
    "completed_chunks": (jobs.run_completed_chunks, chunks.COMPLETED_CHUNKS_SQL),
    "plan_chunks": (jobs.run_plan_chunks, chunks.PLAN_CHUNKS_SQL),
    "plan_backfill_chunks": (jobs.run_plan_backfill_chunks, chunks.BACKFILL_CHUNKS_SQL),
    "pending_chunks": (jobs.run_pending_chunks, chunks.PENDING_CHUNKS_SQL),
    "corporate_action_continuity": (jobs.run_corporate_action_continuity, quality.CORPORATE_ACTION_CONTINUITY_SQL),
    "quarantine_feed_rows": (jobs.run_quarantine_feed_rows, conform.QUARANTINE_FEED_ROWS_SQL),
    "ohlc_monotonic": (jobs.run_ohlc_monotonic, quality.OHLC_MONOTONIC_SQL),
    "compare_series": (jobs.run_compare_series, quality.DAILY_OHLC_COMPARISON_SQL),
    "verification_verdict": (jobs.run_verification_verdict, quality.DAILY_OHLC_VERDICT_SQL),
    "top_deltas": (jobs.run_top_deltas, quality.DAILY_OHLC_TOP_DELTAS_SQL),
    "check_column_contracts": (jobs.run_check_column_contracts, quality.CHECK_COLUMN_CONTRACTS_SQL),
    "split_reload_needed": (jobs.run_split_reload_needed, audit.SPLIT_RELOAD_NEEDED_SQL),
    "volume_non_negative": (jobs.run_volume_non_negative, quality.VOLUME_NON_NEGATIVE_SQL),
    "no_future_bars": (jobs.run_no_future_bars, quality.NO_FUTURE_BARS_SQL),
    "trading_day_alignment_daily": (jobs.run_trading_day_alignment_daily, quality.TRADING_DAY_ALIGNMENT_DAILY_SQL),
    "trading_day_alignment_intraday": (jobs.run_trading_day_alignment_intraday,
                                       quality.TRADING_DAY_ALIGNMENT_INTRADAY_SQL),
    "no_duplicate_bars": (jobs.run_no_duplicate_bars, quality.NO_DUPLICATE_BARS_SQL),
}
TABLES = ("bar_feed", "deliveries", "load_attempts", "index_pages")


def _norm(v):
    # NaN and NULL both mean missing; every other value must match exactly,
    # floats included, since the SQL repeats the job's arithmetic in order.
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


# The daily series keeps the last appended row where one delivery carries
# differing rows for a day; the SQL cannot see file positions, so these are
# compared on tables without such rows only.
FILE_ORDER_DEPENDENT = {"adjusted_daily", "split_factor", "total_return_factor", "adjusted_close_agreement"}


@pytest.mark.parametrize("which", ["medium", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, request, which, name):
    if which == "odd" and name in FILE_ORDER_DEPENDENT:
        pytest.skip("the odd rows repeat days with differing values inside one delivery")
    folder = request.getfixturevalue(which)
    run, sql = CASES[name]
    df = run(spark, folder)
    got = _rows(tuple(r) for r in df.collect())
    con = duckdb.connect()
    # any session zone: the SQL converts times with explicit zones
    con.execute("SET TimeZone = 'America/Los_Angeles'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.sql(sql)
    assert rel.columns == df.columns
    expected = _rows(rel.fetchall())
    got_set, expected_set = set(got), set(expected)
    missing = [r for r in expected if r not in got_set][:3]
    extra = [r for r in got if r not in expected_set][:3]
    assert (len(got), missing, extra) == (len(expected), [], [])
