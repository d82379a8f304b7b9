"""Download requests for a quote provider, and calling it in parallel with retries.

Symbols are split into consecutive batches of a fixed size and every batch
is paired with every planned chunk.  Each ``(batch, chunk)`` request becomes
one call of a user-supplied provider inside a ``mapInPandas`` task, so the
calls run in parallel across the cluster.  An exception is retried with
exponential back-off; an empty result is not.  A request that keeps failing
is recorded as ``failed`` and does not stop the others.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.ranking import sequential_index
from barlake.session import ship_to_workers
from barlake.operators.chunks import chunk_rows

DEFAULT_BATCH_SIZE = 50
DEFAULT_ATTEMPTS = 3
REQUESTS = "array<struct<interval: string, range_start: date, range_end: date, chunk_kind: string>>"
REQUEST_COLUMNS = ["interval", "range_start", "range_end", "chunk_kind"]
REQUEST_KEY = ["batch_no", "interval", "chunk_start", "chunk_end"]
# A provider takes (symbols, interval, first day, last day inclusive) and returns long bar rows.
Provider = Callable[[list[str], str, object, object], pd.DataFrame]
STATUS_SCHEMA = (
    "batch_no int, interval string, chunk_start date, chunk_end date, symbols int, "
    "status string, attempts int, rows long, error string"
)


def batch_requests(symbols: DataFrame, requests: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """``(batch_no, symbol, interval, chunk_start, chunk_end)`` for every symbol and planned chunk.

    ``symbols`` holds one ``symbol`` per row; they are numbered in byte
    order and batch ``n`` holds positions ``50n + 1`` to ``50n + 50``.
    ``requests`` holds the load requests (one per interval and range) and is
    small, so it is folded into every symbol row as a literal array and
    expanded into chunks by a column expression.
    """
    numbered = sequential_index(symbols.select("symbol").distinct(), ["symbol"])
    batched = numbered.select(
        F.floor((F.col("position") - 1) / F.lit(batch_size)).cast("int").alias("batch_no"), "symbol"
    )
    # One literal for all requests; a column for each would take seconds to plan.
    listed = [{k: str(v) for k, v in r.asDict().items() if v is not None} for r in requests.select(*REQUEST_COLUMNS).collect()]
    asked = F.from_json(F.lit(json.dumps(listed)), REQUESTS)
    paired = batched.select("batch_no", "symbol", F.explode(asked).alias("_r")).select("batch_no", "symbol", "_r.*")
    return chunk_rows(paired, keep=("batch_no", "symbol")).select(
        "batch_no", "symbol", "interval", "chunk_start", "chunk_end"
    )


def _fetcher(provider: Provider, attempts: int, backoff: float, bar_schema):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for req in batch.itertuples(index=False):
                symbols = list(req.symbols)
                error, frame, tries = None, None, 0
                for tries in range(1, attempts + 1):
                    try:
                        frame = provider(symbols, req.interval, req.chunk_start, req.chunk_end)
                        error = None
                        break
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                        if tries < attempts:
                            time.sleep(backoff * (2 ** (tries - 1)))
                rows = 0 if frame is None else len(frame)
                status = "failed" if error else ("success" if rows else "empty")
                head = {
                    "kind": "status", "batch_no": req.batch_no, "interval": req.interval,
                    "chunk_start": req.chunk_start, "chunk_end": req.chunk_end, "symbols": len(symbols),
                    "status": status, "attempts": tries, "rows": rows, "error": error,
                }
                out = pd.DataFrame([head])
                if frame is not None and rows:
                    bars = frame.copy()
                    bars["kind"] = "bar"
                    bars["batch_no"] = req.batch_no
                    bars["interval"] = req.interval
                    bars["chunk_start"] = req.chunk_start
                    bars["chunk_end"] = req.chunk_end
                    out = pd.concat([out, bars], ignore_index=True)
                for f in bar_schema:
                    if f not in out.columns:
                        out[f] = None
                yield out[[*bar_schema]]
    return run


def fetch_batches(batch_plan: DataFrame, provider: Provider, bar_columns: dict[str, str],
                  attempts: int = DEFAULT_ATTEMPTS, backoff: float = 1.0,
                  partitions: int | None = None) -> DataFrame:
    """Call ``provider`` once per ``(batch_no, interval, chunk)`` with retries.

    Returns one ``kind = 'status'`` row per request and the provider's bar
    rows as ``kind = 'bar'`` rows; ``bar_columns`` maps the provider's bar
    columns to Spark types.  A batch holds at most the batch size of
    symbols, so each request is small; requests are spread over
    ``partitions`` tasks.
    """
    ship_to_workers(sys.modules[__name__])
    n = partitions or int(batch_plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spread before grouping: adaptive execution would bring the few grouped requests into one task.
    spread = batch_plan.repartition(n, *REQUEST_KEY)
    requests = spread.groupBy(*REQUEST_KEY).agg(F.sort_array(F.collect_list("symbol")).alias("symbols"))
    status_cols = {
        "kind": "string", "batch_no": "int", "interval": "string", "chunk_start": "date", "chunk_end": "date",
        "symbols": "int", "status": "string", "attempts": "int", "rows": "long", "error": "string",
    }
    cols = dict(status_cols)
    for c, t in bar_columns.items():
        cols.setdefault(c, t)
    schema = ", ".join(f"`{c}` {t}" for c, t in cols.items())
    return requests.mapInPandas(_fetcher(provider, attempts, backoff, list(cols)), schema)


def fetch_status(fetched: DataFrame) -> DataFrame:
    """The per-request status rows of :func:`fetch_batches`."""
    return fetched.where(F.col("kind") == "status").select(
        "batch_no", "interval", "chunk_start", "chunk_end", "symbols", "status", "attempts", "rows", "error"
    )


def fetched_bars(fetched: DataFrame) -> DataFrame:
    """The bar rows of :func:`fetch_batches`."""
    return fetched.where(F.col("kind") == "bar").drop(
        "kind", "symbols", "status", "attempts", "rows", "error"
    )
