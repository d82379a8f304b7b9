"""Plan shape: shuffles of the adjustment path, no Python workers in bar jobs, partition independence."""

import datetime as dt
import re

from barlake import schemas
from barlake.operators import adjust, replace
from barlake.plans import inputs, jobs
from barlake.sources import landing

PYTHON_NODES = re.compile(r"MapInPandas|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|PythonUDF")


def _plan(df) -> str:
    """The physical plan with exchanges inserted, before adaptive execution re-plans it."""
    return df._jdf.queryExecution().executedPlan().toString()


def _hash_exchanges(df) -> int:
    return _plan(df).count("Exchange hashpartitioning")


def test_daily_adjustment_shuffles_once(spark):
    day = dt.date(2024, 1, 1)
    rows = [("AAA", day + dt.timedelta(days=i), 10.0, 11.0, 9.0, 10.5, 100, 0.0, 0.0) for i in range(5)]
    series = spark.createDataFrame(rows, "symbol string, trading_date date, open double, high double, low double, "
                                         "close double, volume long, dividends double, stock_splits double")
    # Both factors and the previous close share one window, hence one exchange.
    assert _hash_exchanges(adjust.adjusted_daily(series)) == 1


def test_daily_series_reuses_the_replace_partitioning(spark, small):
    stored = inputs.stored_with_provenance(spark, small)
    series = inputs.daily_series(stored)
    # Feed rows by (interval, symbol, date), delivery-symbol pairs, and covers: the
    # per-day pick adds no exchange of its own.
    assert _hash_exchanges(stored) == _hash_exchanges(series) == 3
    # The flagship adds only the per-symbol window.
    assert _hash_exchanges(adjust.adjusted_daily(series)) == 4


def test_bar_jobs_run_without_python_workers(spark, small):
    for run in (jobs.run_adjusted_daily, jobs.run_adjusted_intraday, jobs.run_verify_suite,
                jobs.run_latest_bar_versions, jobs.run_bar_revisions, jobs.run_check_column_contracts,
                jobs.run_quarantine_feed_rows):
        plan = _plan(run(spark, small))
        assert not PYTHON_NODES.search(plan), run.__name__


def test_dated_scans_push_the_interval_filter(spark, small):
    plan = _plan(jobs.run_adjusted_daily(spark, small))
    assert "EqualTo(interval,1d)" in plan


def test_stored_bars_do_not_depend_on_partitioning(spark, small):
    feed, deliveries = landing.read_bar_feed(spark, small), landing.read_deliveries(spark, small)
    cols = [c for c in schemas.BAR_COLUMNS if c != "_ingested_at"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, replace.stored_bars(feed, deliveries).select(cols).collect()),
                                  key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_intraday_bars_keep_their_partitioning_for_the_factor_join(spark, small):
    plan = _plan(jobs.run_adjusted_intraday(spark, small))
    # Only the daily factors are shuffled to meet the bars; the bars are not re-keyed.
    assert not re.search(r"Exchange hashpartitioning\(symbol#\d+, trading_date#\d+,", plan)
    assert re.search(r"Exchange hashpartitioning\(interval#\d+, symbol#\d+, trading_date#\d+,", plan)
