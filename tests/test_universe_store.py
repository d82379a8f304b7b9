"""The stored symbol dimension and spells, refreshed page by page.  Companies and dates are made up."""

import datetime as dt

from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import universe
from barlake.plans import inputs
from barlake.plans import universe as stored
from barlake.session import new_run_dir

MEMBERS = "page_id long, row_idx int, symbol string, name string, sector string, industry string, date_added date"
STATUS = "page_id long, index_code string, fetched_at timestamp, table_no int, ok boolean"
JOINED = dt.date(2020, 5, 4)


def _pages(spark):
    """Four pages of one index and one of another: B leaves and returns, C gets a date, then loses it again."""
    def row(page, i, symbol, name=None, added=None):
        return (page, i, symbol, name or symbol, "Energy", None, added)

    rows = [row(1, 0, "A"), row(1, 1, "B"), row(2, 0, "A"), row(2, 1, "C"), row(4, 0, "A", "Aa"), row(4, 1, "B"), row(4, 2, "C", added=JOINED),
            row(5, 0, "C"), row(5, 1, "B", "Bb"), row(3, 0, "A")]
    status = [(p, "Y" if p == 3 else "X", dt.datetime(2026, 1, p, 20), 1, True) for p in range(1, 6)]
    status.append((6, "X", dt.datetime(2026, 1, 6), 1, False))
    return spark.createDataFrame(rows, MEMBERS), spark.createDataFrame(status, STATUS)


def _apply(spark, rows, status, groups):
    dim, log = spark.createDataFrame([], schemas.SYMBOL_SCHEMA), []
    for ids in groups:
        dim, changes = universe.apply_pages(dim, rows, status.where(F.col("page_id").isin(*ids)))
        dim = spark.createDataFrame(dim.collect(), schemas.SYMBOL_SCHEMA)
        log += [tuple(r) for r in changes.collect()]
    return sorted(map(tuple, dim.collect())), sorted(log)


def test_pages_applied_together_or_one_by_one_log_the_same(spark):
    rows, status = _pages(spark)
    want = [(1, "X", "A", "added"), (1, "X", "B", "added"), (2, "X", "B", "removed"), (2, "X", "C", "added"), (3, "Y", "A", "added"),
            (4, "X", "A", "updated"), (4, "X", "C", "updated"), (5, "X", "A", "removed"), (5, "X", "B", "updated")]
    replayed = sorted(map(tuple, universe.refresh_symbols(rows, status).select(*schemas.SYMBOL_SCHEMA.fieldNames()).collect()))
    for groups in ([range(1, 7)], [[1], [2], [3], [4], [5], [6]], [[1, 2], [1, 2, 3, 4], [5, 6]]):
        assert _apply(spark, rows, status, groups) == (replayed, want)


def test_refreshing_the_stored_dimension_again_changes_nothing(spark, small):
    rows, root = inputs.page_rows(spark, small), new_run_dir(spark, "test-symbols")
    log = stored.refresh_symbols(spark, root, rows)
    assert log.where("change = 'added'").count() == stored.read_symbols(spark, root).count() > 0
    columns = schemas.SYMBOL_SCHEMA.fieldNames()
    before = sorted(map(tuple, stored.read_symbols(spark, root).collect()), key=str)
    assert before == sorted(map(tuple, inputs.symbol_dimension(rows).select(columns).collect()), key=str)
    assert stored.refresh_symbols(spark, root, rows).isEmpty()
    assert before == sorted(map(tuple, stored.read_symbols(spark, root).collect()), key=str)
    assert spark.read.parquet(f"{root}/symbol_changes").count() == log.count()


def test_spells_stay_without_a_complete_page(spark, small):
    rows, root = inputs.page_rows(spark, small), new_run_dir(spark, "test-spells")
    written = stored.refresh_spells(spark, root, rows)
    assert written > 0
    assert stored.refresh_spells(spark, root, rows.where("false")) == 0
    assert spark.read.parquet(f"{root}/spells").count() == written
