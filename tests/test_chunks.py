"""Chunk planning and resume against a ledger."""

import datetime as dt

import pytest

from barlake.operators import chunks

d = dt.date


def _plan(spark, kind, start, end):
    req = spark.createDataFrame([("1d", start, end, kind)], chunks.REQUEST_SCHEMA)
    return [(r["chunk_start"], r["chunk_end"]) for r in chunks.plan_chunks(req).orderBy("chunk_start").collect()]


def test_chunk_kinds(spark):
    assert [e for _, e in _plan(spark, "year", d(2022, 6, 15), d(2024, 3, 20))] == [
        d(2022, 12, 31), d(2023, 12, 31), d(2024, 3, 20)]
    assert [e for _, e in _plan(spark, "month", d(2024, 1, 15), d(2024, 3, 10))] == [
        d(2024, 1, 31), d(2024, 2, 29), d(2024, 3, 10)]
    assert [e for _, e in _plan(spark, "week", d(2024, 2, 15), d(2024, 3, 5))] == [
        d(2024, 2, 21), d(2024, 2, 28), d(2024, 3, 5)]
    assert _plan(spark, "range", d(2024, 1, 1), d(2024, 12, 31)) == [(d(2024, 1, 1), d(2024, 12, 31))]
    for kind in ("year", "month", "week", "range"):
        assert _plan(spark, kind, d(2024, 5, 5), d(2024, 5, 5)) == [(d(2024, 5, 5), d(2024, 5, 5))]
        assert _plan(spark, kind, d(2024, 5, 6), d(2024, 5, 5)) == []


def test_unknown_kind_is_an_error(spark):
    with pytest.raises(Exception):
        _plan(spark, "decade", d(2024, 1, 1), d(2024, 2, 1))
    with pytest.raises(ValueError):
        chunks.range_requests(spark, d(2024, 1, 1), None)


def test_chunks_tile_the_backfill(spark):
    planned = chunks.plan_chunks(chunks.range_requests(spark, d(2020, 1, 1), d(2026, 12, 31))).collect()
    by_interval = {}
    for r in planned:
        by_interval.setdefault(r["interval"], []).append((r["chunk_start"], r["chunk_end"]))
    for spans in by_interval.values():
        spans.sort()
        assert spans[0][0] == d(2020, 1, 1) and spans[-1][1] == d(2026, 12, 31)
        for (s0, e0), (s1, _) in zip(spans, spans[1:]):
            assert s1 == e0 + dt.timedelta(days=1)


def test_pending_ignores_larger_completed_chunks(spark):
    ledger = spark.createDataFrame(
        [("60m", d(2024, 1, 1), d(2024, 12, 31), "success"), ("60m", d(2024, 2, 1), d(2024, 2, 29), "failed"),
         ("60m", d(2024, 3, 1), d(2024, 3, 31), "failed"), ("60m", d(2024, 3, 1), d(2024, 3, 31), "empty")],
        "interval string, chunk_start date, chunk_end date, status string",
    )
    req = spark.createDataFrame([("60m", d(2024, 1, 1), d(2024, 4, 30), "month")], chunks.REQUEST_SCHEMA)
    pending = [r["chunk_start"].month for r in chunks.pending_chunks(chunks.plan_chunks(req), ledger).collect()]
    assert sorted(pending) == [1, 2, 4]
    assert chunks.completed_chunks(ledger).count() == 2
