"""Data-quality checks over stored bars and membership spells.

A bar check keeps one calendar year ("season") of ``trading_date`` first,
then per ``(interval, symbol)`` reports ``value`` = violating rows / rows and
``sample_size`` = rows.  A predicate that evaluates to NULL is not a
violation.  The suite computes every check in one aggregation over the
season's bars, compares the per-symbol values with an expected value and
summarises each check into a verdict.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import schemas
from barlake.functions.clock import NEW_YORK, minute_of_day
from barlake.functions.numeric import nan_to_null, share
from barlake.operators.replace import STORED_BARS_SQL

BAR_METRICS = (
    "ohlc_monotonic",
    "volume_non_negative",
    "no_future_bars",
    "trading_day_alignment",
    "corporate_action_continuity",
    "no_duplicate_bars",
)
# Regular-session bounds for intraday bar starts, as minutes after midnight New York time.
SESSION_OPEN_MINUTE = 9 * 60 + 15
SESSION_CLOSE_MINUTE = 16 * 60 + 15
SPLIT_JUMP = 0.25
DEFAULT_THRESHOLD = 0.99
SUITE_THRESHOLD = 1.0
# Parts that the symbols of a check are dealt into for its report.
REPORT_PARTS = 64


def in_season(bars: DataFrame, season: int) -> DataFrame:
    """Bars whose trading date falls in calendar year ``season`` (a date range, so it prunes)."""
    return bars.where(F.col("trading_date").between(F.lit(dt.date(season, 1, 1)), F.lit(dt.date(season, 12, 31))))


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def ohlc_violation() -> Column:
    o, h, lo, c = (nan_to_null(x) for x in ("open", "high", "low", "close"))
    both = o.isNotNull() & c.isNotNull()
    top = F.when(both, F.greatest(o, c))
    bottom = F.when(both, F.least(o, c))
    return _true(~((h >= top) & (lo <= bottom) & (h >= lo)))


def volume_violation() -> Column:
    return _true(F.col("volume") < 0)


def future_violation(today: dt.date) -> Column:
    return _true(F.col("trading_date") > F.lit(today))


def weekend_violation() -> Column:
    return _true(F.dayofweek("trading_date").isin(1, 7))


def session_violation(zone: str = NEW_YORK) -> Column:
    m = minute_of_day(F.col("bar_start_et"), zone)
    return _true((m < SESSION_OPEN_MINUTE) | (m > SESSION_CLOSE_MINUTE))


def alignment_violation(zone: str = NEW_YORK) -> Column:
    """Weekend check for daily bars, session-hours check for intraday bars."""
    return F.when(F.col("interval") == "1d", weekend_violation()).otherwise(session_violation(zone))


def continuity_violation() -> Column:
    c, p, s = nan_to_null("close"), nan_to_null("prev_close"), nan_to_null("stock_splits")
    return _true((s > 0) & (p > 0) & (F.abs(F.try_divide(c, p) - 1) > SPLIT_JUMP))


def with_prev_close(bars: DataFrame) -> DataFrame:
    """Adds ``prev_close``: the close of the previous bar of the same ``(interval, symbol)``.

    Bars are ordered by ``(trading_date, bar_start_utc)``, and by close where two share a start.  The lag is taken
    within each day, and the first bar of a day takes the last close of the
    symbol's previous day from a one-row-per-day summary.  No window
    partition is larger than one symbol-day, so a symbol holding a large
    share of all rows does not end up in one task.
    """
    day_key = ["interval", "symbol", "trading_date"]
    in_day = Window.partitionBy(*day_key).orderBy("bar_start_utc", "close")
    rows = bars.withColumns({
        "_lag": F.lag("close").over(in_day),
        "_first": F.row_number().over(in_day) == 1,
    })
    # The day summary reads the same day-partitioned rows, so both sides of the
    # join below sit on one exchange of the bars, which Spark reuses.
    last = rows.groupBy(*day_key).agg(F.max_by("close", F.struct("bar_start_utc", "close")).alias("_day_close"))
    by_day = Window.partitionBy("interval", "symbol").orderBy("trading_date")
    prev_day = last.select(*day_key, F.lag("_day_close").over(by_day).alias("_prev_day_close"))
    joined = rows.join(prev_day, day_key, "left")
    prev = F.when(F.col("_first"), F.col("_prev_day_close")).otherwise(F.col("_lag"))
    return joined.withColumn("prev_close", prev).drop("_lag", "_first", "_prev_day_close")


def _row_flags(metrics: tuple[str, ...], today: dt.date, zone: str) -> dict[str, Column]:
    flags = {
        "ohlc_monotonic": ohlc_violation,
        "volume_non_negative": volume_violation,
        "no_future_bars": lambda: future_violation(today),
        "trading_day_alignment": lambda: alignment_violation(zone),
        "corporate_action_continuity": continuity_violation,
    }
    return {m: flags[m]() for m in metrics if m in flags}


def check_counts(bars: DataFrame, metrics: tuple[str, ...] = BAR_METRICS, today: dt.date | None = None,
                 zone: str = NEW_YORK) -> DataFrame:
    """Per ``(interval, symbol)``: ``rows`` and one ``<metric>`` violation count per metric.

    Row-level checks are counted in a first aggregation by ``(interval,
    symbol, bar_start_utc)``, which also counts each key's rows for the
    duplicate check; a second aggregation rolls up to the symbol.  Both
    aggregate partially before shuffling.
    """
    today = today or dt.date.today()
    src = with_prev_close(bars) if "corporate_action_continuity" in metrics else bars
    flags = _row_flags(metrics, today, zone)
    key = ["interval", "symbol", "bar_start_utc"]
    per_key = src.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(flag).alias(m) for m, flag in flags.items()],
    )
    roll = [F.sum(m).alias(m) for m in flags]
    if "no_duplicate_bars" in metrics:
        dup = F.when((F.col("_n") > 1) & F.col("bar_start_utc").isNotNull(), F.col("_n")).otherwise(F.lit(0))
        roll.append(F.sum(dup).alias("no_duplicate_bars"))
    return per_key.groupBy("interval", "symbol").agg(F.sum("_n").alias("rows"), *roll)


def with_earlier_close(bars: DataFrame) -> DataFrame:
    """Adds ``prev_close``: the close at the latest earlier start of the same ``(interval, symbol)``.

    Bars that share a start are passed over together; where several share the earlier start, the
    greatest close counts.  As in :func:`with_prev_close`, no window is larger than a symbol-day.
    """
    day_key = ["interval", "symbol", "trading_date"]
    rows = bars.withColumn("_at", F.struct(F.unix_micros("bar_start_utc").alias("us"), nan_to_null("close").alias("close")))
    earlier = Window.partitionBy(*day_key).orderBy(F.unix_micros("bar_start_utc")).rangeBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy(*day_key).agg(F.max("_at").alias("_at"))
    by_day = Window.partitionBy("interval", "symbol").orderBy("trading_date")
    day_before = last.select(*day_key, F.lag("_at").over(by_day).alias("_day_before"))
    joined = rows.withColumn("_earlier", F.max("_at").over(earlier)).join(day_before, day_key, "left")
    return joined.withColumn("prev_close", F.coalesce("_earlier", "_day_before")["close"]).drop("_at", "_earlier", "_day_before")


def flagged_bars(bars: DataFrame, today: dt.date | None = None, zone: str = NEW_YORK) -> DataFrame:
    """Every bar that breaks a check, once for each check: its key and date, and the check as ``metric``.

    Repeated bars are listed each.  All bars that share their interval, symbol and start with another
    break ``no_duplicate_bars``.
    """
    sharing = F.count(F.lit(1)).over(Window.partitionBy("interval", "symbol", "trading_date", "bar_start_utc")) > 1
    flags = _row_flags(BAR_METRICS, today or dt.date.today(), zone) | {"no_duplicate_bars": F.col("_shared")}
    broken = F.array_compact(F.array(*[F.when(flag, F.lit(metric)) for metric, flag in flags.items()]))
    return with_earlier_close(bars.withColumn("_shared", sharing & F.col("bar_start_utc").isNotNull())).select(
        "interval", "symbol", "bar_start_utc", "trading_date", F.explode(broken).alias("metric"))


def check_values(counts: DataFrame, metric: str) -> DataFrame:
    """``(interval, id, value, sample_size)`` of one metric from :func:`check_counts`."""
    return counts.select(
        "interval",
        F.col("symbol").alias("id"),
        share(F.col(metric), F.col("rows")).alias("value"),
        F.col("rows").cast("long").alias("sample_size"),
    )


def bar_check(bars: DataFrame, metric: str, season: int, today: dt.date | None = None,
              intervals: tuple[str, ...] | None = None, zone: str = NEW_YORK) -> DataFrame:
    """One check over one season: ``(interval, id, value, sample_size)``."""
    b = in_season(bars, season)
    if intervals is not None:
        b = b.where(F.col("interval").isin(*intervals))
    return check_values(check_counts(b, (metric,), today, zone), metric)


def compare_series(ours: DataFrame, expected: DataFrame | float = 0.0, tolerance: float = 0.0,
                   names: DataFrame | None = None, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of our values with expected ones on id (and ``group_cols``).

    ``ours``: ``id, value, sample_size``; ``expected``: ``id, value`` or one
    value for every id.  ``entity_name`` defaults to the id and
    ``sample_size`` to 0.
    """
    keys = [*group_cols, "id"]
    o = ours.select(*keys, F.col("value").alias("ours"), "sample_size")
    if isinstance(expected, DataFrame):
        e = expected.select(*keys, F.col("value").alias("expected"))
        joined = o.join(e, keys, "inner")
    else:
        joined = o.withColumn("expected", F.lit(float(expected)))
    if names is not None:
        joined = joined.join(names.select("id", F.col("name").alias("_name")), "id", "left")
    else:
        joined = joined.withColumn("_name", F.lit(None).cast("string"))
    diff = F.col("ours") - F.col("expected")
    return joined.select(
        *group_cols,
        F.col("id").alias("entity_id"),
        F.coalesce("_name", "id").alias("entity_name"),
        "ours", "expected",
        diff.alias("diff"),
        _true(F.abs(diff) <= F.lit(float(tolerance))).alias("within_tolerance"),
        F.coalesce(F.col("sample_size").cast("long"), F.lit(0).cast("long")).alias("sample_size"),
    )


def verdict_columns(total: Column, within: Column, threshold: float) -> list[Column]:
    ratio = F.coalesce(share(within, total), F.lit(0.0))
    return [
        total.cast("long").alias("total_compared"),
        within.cast("long").alias("within_tolerance_count"),
        ratio.alias("ratio"),
        F.lit(float(threshold)).alias("threshold"),
        (ratio >= F.lit(float(threshold))).alias("passed"),
    ]


def verification_verdict(comparisons: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                         group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Counts, pass ratio (0.0 when nothing was compared) and verdict; counts entities, not bars."""
    agg = comparisons.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_total"), F.count_if(F.col("within_tolerance")).alias("_within")
    )
    return agg.select(*group_cols, *verdict_columns(F.col("_total"), F.col("_within"), threshold))


def top_deltas(comparisons: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` out-of-tolerance comparisons with the largest ``abs(diff)``, ties by entity id."""
    out = comparisons.where(~F.col("within_tolerance"))
    order = [F.abs("diff").desc(), F.col("entity_id").asc()]
    top = out.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "entity_id", "ours", "expected", "diff")


def _requested_grid(spark, intervals, metrics) -> DataFrame:
    return spark.createDataFrame([(i, m) for i in intervals for m in metrics], "interval string, metric string")


def suite_comparisons(bars: DataFrame, season: int, today: dt.date, tolerance: float = 0.0,
                      metrics: tuple[str, ...] = BAR_METRICS, zone: str = NEW_YORK) -> DataFrame:
    """Per check ``(interval, metric)`` and symbol: the comparison with an expected 0.0."""
    unknown = [m for m in metrics if m not in BAR_METRICS]
    if unknown:
        raise ValueError(f"unknown metric(s): {unknown}")
    counts = check_counts(in_season(bars, season), metrics, today, zone)
    per_metric = counts.select(
        "interval", F.col("symbol").alias("id"), F.col("rows").cast("long").alias("sample_size"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), share(F.col(m), F.col("rows")).alias("value"))
                            for m in metrics])).alias("_m"),
    ).select("interval", "_m.metric", "id", "_m.value", "sample_size")
    return compare_series(per_metric, 0.0, tolerance, group_cols=("interval", "metric"))


def verify_suite(bars: DataFrame, season: int, today: dt.date, tolerance: float = 0.0,
                 threshold: float = SUITE_THRESHOLD, intervals: tuple[str, ...] = schemas.INTERVALS,
                 metrics: tuple[str, ...] = BAR_METRICS, zone: str = NEW_YORK) -> DataFrame:
    """One verdict per interval and metric, always one row each, plus an overall ``suite`` row.

    A check with no bars in the season compares nothing, so its ratio is
    0.0 and it fails.  The suite passes only if every check does.
    """
    comps = suite_comparisons(bars, season, today, tolerance, metrics, zone)
    return _suite_verdicts(comps, season, threshold, intervals, metrics)


def _suite_verdicts(comps: DataFrame, season: int, threshold: float, intervals: tuple[str, ...],
                    metrics: tuple[str, ...]) -> DataFrame:
    verdicts = verification_verdict(comps, threshold, ("interval", "metric"))
    grid = _requested_grid(comps.sparkSession, intervals, metrics)
    per_check = grid.join(verdicts.drop("ratio", "threshold", "passed"), ["interval", "metric"], "left").select(
        "interval", "metric",
        *verdict_columns(F.coalesce("total_compared", F.lit(0)), F.coalesce("within_tolerance_count", F.lit(0)),
                         threshold),
    )
    return _with_suite_row(per_check, "all", season, "symbol", threshold)


def _with_suite_row(per_check: DataFrame, interval: str, season: int, aggregation: str,
                    threshold: float) -> DataFrame:
    """The per-check rows plus one ``suite`` row that passes only if every check does.

    One aggregate with two grouping sets, ``(interval, metric)`` and the
    grand total, so the checks behind ``per_check`` are evaluated once
    rather than once for the rows and again for the total.
    """
    g = per_check.groupingSets([["interval", "metric"], []], "interval", "metric").agg(
        F.sum("total_compared").alias("_t"), F.sum("within_tolerance_count").alias("_w"),
        F.bool_and("passed").alias("_all"), F.grouping_id().alias("_gid"),
    )
    is_suite = F.col("_gid") != 0
    return g.select(
        F.when(is_suite, F.lit(interval)).otherwise(F.col("interval")).alias("interval"),
        F.when(is_suite, F.lit("suite")).otherwise(F.col("metric")).alias("metric"),
        F.lit(season).cast("int").alias("season"), F.lit(aggregation).alias("aggregation"),
        *verdict_columns(F.coalesce("_t", F.lit(0)), F.coalesce("_w", F.lit(0)), threshold)[:4],
        F.coalesce("_all", F.lit(False)).alias("passed"),
    )


def verification_report(bars: DataFrame, season: int, today: dt.date, tolerance: float = 0.0,
                        threshold: float = SUITE_THRESHOLD, k: int = 5,
                        intervals: tuple[str, ...] = schemas.INTERVALS,
                        metrics: tuple[str, ...] = BAR_METRICS, zone: str = NEW_YORK) -> DataFrame:
    """One JSON record per check of the suite with its settings, counts and worst deltas.

    The per-symbol comparisons are read once.  The symbols of a check are dealt
    into parts; windows give each part's counts and ``k`` worst comparisons, and
    an aggregate per check merges the parts.  Requested checks without
    comparisons still get a (failing) record.
    """
    comps = suite_comparisons(bars, season, today, tolerance, metrics, zone)
    check = ["interval", "metric"]
    comps = comps.withColumn("_part", F.pmod(F.xxhash64("entity_id"), F.lit(REPORT_PARTS)))
    part = Window.partitionBy(*check, "_part")
    # Greatest difference first, missing ones last.
    order = F.coalesce(-F.abs("diff"), F.lit(float("inf")))
    ranked = comps.select(
        *check, "within_tolerance", F.struct(order.alias("order"), "entity_id", "ours", "expected", "diff").alias("_delta"),
        F.count(F.lit(1)).over(part).alias("_total"),
        F.count_if(F.col("within_tolerance")).over(part).alias("_within"),
        F.row_number().over(part.orderBy("within_tolerance", order, "entity_id")).alias("_rank"),
    ).where(F.col("_rank") <= k)
    first = F.col("_rank") == 1
    per_check = ranked.groupBy(*check).agg(
        F.sum(F.when(first, F.col("_total"))).alias("_total"), F.sum(F.when(first, F.col("_within"))).alias("_within"),
        F.slice(F.sort_array(F.collect_list(F.when(~F.col("within_tolerance"), F.col("_delta")))), 1, k).alias("_worst"),
    )
    grid = _requested_grid(comps.sparkSession, intervals, metrics)
    checks = grid.join(per_check, check, "left").select(
        *check, "_worst",
        *verdict_columns(F.coalesce("_total", F.lit(0)), F.coalesce("_within", F.lit(0)), threshold),
    )
    deltas = F.transform(
        F.coalesce("_worst", F.array().cast(per_check.schema["_worst"].dataType)),
        lambda x: F.struct(x["entity_id"].alias("entity_id"), x["ours"].alias("ours"),
                           x["expected"].alias("expected"), x["diff"].alias("diff")),
    )
    record = F.struct(
        F.col("metric"), F.col("interval"), F.lit(season).cast("int").alias("season"),
        F.lit("symbol").alias("aggregation"), F.lit("internal").alias("source"),
        F.lit(float(tolerance)).alias("tolerance"), F.col("threshold"),
        "total_compared", "within_tolerance_count", "ratio", "passed", deltas.alias("deltas"),
    )
    return checks.select(*check, F.to_json(record).alias("report"))


def check_column_contracts(df: DataFrame, declared: T.StructType = schemas.BAR_SCHEMA) -> DataFrame:
    """Each declared rule evaluated on the data: ``(column, rule, violations, total)``.

    ``not_null`` counts NULLs of required columns; ``range`` counts non-NULL
    values outside the inclusive range (NaN violates); ``values`` counts
    non-NULL values outside the allowed list.  One aggregation computes all.
    """
    rules: list[tuple[str, str, Column]] = []
    for field in declared:
        c = F.col(field.name)
        if not field.nullable:
            rules.append((field.name, "not_null", c.isNull()))
        if "between" in field.metadata:
            lo, hi = field.metadata["between"]
            bad = F.isnan(c.cast("double")) | (c < F.lit(lo)) | (c > F.lit(hi))
            rules.append((field.name, "range", c.isNotNull() & bad))
        if "one_of" in field.metadata:
            rules.append((field.name, "values", c.isNotNull() & ~c.isin(*field.metadata["one_of"])))
    aggs = [F.count_if(_true(p)).alias(f"_r{i}") for i, (_, _, p) in enumerate(rules)]
    totals = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    entries = F.array(*[
        F.struct(F.lit(col).alias("column"), F.lit(rule).alias("rule"), F.col(f"_r{i}").cast("long").alias("violations"))
        for i, (col, rule, _) in enumerate(rules)
    ])
    return totals.select(F.explode(entries).alias("_e"), "_total").select(
        "_e.column", "_e.rule", "_e.violations", F.col("_total").cast("long").alias("total")
    )


def membership_completeness(spells: DataFrame) -> DataFrame:
    """Per index and symbol: share of spells that are inverted, empty, overlapping, or open before a later one.

    Spells are ordered by ``date_added`` (NULL first) then ``date_removed``
    (NULL last); spells that merely touch pass.  A symbol's spells are few,
    so the window partitions are small.
    """
    w = Window.partitionBy("index_code", "symbol").orderBy(
        F.col("date_added").asc_nulls_first(), F.col("date_removed").asc_nulls_last()
    )
    nxt_added = F.lead("date_added").over(w)
    has_next = F.lead(F.lit(1)).over(w).isNotNull()
    added, removed = F.col("date_added"), F.col("date_removed")
    bad = (
        _true(removed <= added)
        | _true(has_next & (removed > nxt_added))
        | (removed.isNull() & has_next)
    )
    flagged = spells.withColumn("_bad", bad)
    return flagged.groupBy("index_code", "symbol").agg(
        F.count_if("_bad").alias("_v"), F.count(F.lit(1)).alias("_n")
    ).select(
        "index_code", F.col("symbol").alias("id"), share(F.col("_v"), F.col("_n")).alias("value"),
        F.col("_n").cast("long").alias("sample_size"),
    )


def no_survivorship(spells: DataFrame) -> DataFrame:
    """One row for the whole table: 0.0 if any spell is closed, else 1.0 (also when empty)."""
    return spells.agg(
        F.count_if(F.col("date_removed").isNotNull()).alias("_closed"), F.count(F.lit(1)).alias("_n")
    ).select(
        F.lit("__table__").alias("id"),
        F.when(F.col("_closed") > 0, F.lit(0.0)).otherwise(F.lit(1.0)).alias("value"),
        F.col("_n").cast("long").alias("sample_size"),
    )


def verify_membership_suite(spells: DataFrame, tolerance: float = 0.0,
                            threshold: float = SUITE_THRESHOLD) -> DataFrame:
    """Both membership checks with verdicts, plus a ``suite`` row that passes only if both do."""
    spark = spells.sparkSession
    completeness = compare_series(membership_completeness(spells).drop("index_code"), 0.0, tolerance)
    survivorship = compare_series(no_survivorship(spells), 0.0, tolerance)
    comps = completeness.withColumn("metric", F.lit("membership_completeness")).unionByName(
        survivorship.withColumn("metric", F.lit("no_survivorship"))
    )
    verdicts = verification_verdict(comps, threshold, ("metric",))
    grid = spark.createDataFrame([("membership_completeness",), ("no_survivorship",)], "metric string")
    per_check = grid.join(verdicts.drop("ratio", "threshold", "passed"), "metric", "left").select(
        F.lit("membership").alias("interval"), "metric",
        *verdict_columns(F.coalesce("total_compared", F.lit(0)), F.coalesce("within_tolerance_count", F.lit(0)),
                         threshold),
    )
    return _with_suite_row(per_check, "membership", 0, "membership-spell", threshold)


# Reference SQL (DuckDB) of the season-2026 bar checks over the stored bars.
_SEASON_2026 = "trading_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'"


def _check_sql(violation: str, where: str = "TRUE") -> str:
    return STORED_BARS_SQL + f"""
SELECT interval, symbol AS id,
  CAST(count(*) FILTER (WHERE coalesce({violation}, false)) AS DOUBLE) / count(*) AS value,
  CAST(count(*) AS BIGINT) AS sample_size
FROM (SELECT *, count(*) OVER (PARTITION BY interval, symbol, start_us) AS _n,
             timezone('America/New_York', timezone('UTC', make_timestamp(start_us))) AS _local
      FROM stored WHERE {_SEASON_2026}) s
WHERE {where}
GROUP BY interval, symbol
"""


OHLC_MONOTONIC_SQL = _check_sql(
    "NOT (high >= CASE WHEN open IS NULL OR close IS NULL THEN NULL ELSE greatest(open, close) END "
    "AND low <= CASE WHEN open IS NULL OR close IS NULL THEN NULL ELSE least(open, close) END AND high >= low)"
)
VOLUME_NON_NEGATIVE_SQL = _check_sql("volume < 0")
NO_FUTURE_BARS_SQL = _check_sql("trading_date > DATE '2026-12-31'")
TRADING_DAY_ALIGNMENT_DAILY_SQL = _check_sql("dayofweek(trading_date) IN (0, 6)", "interval = '1d'")
TRADING_DAY_ALIGNMENT_INTRADAY_SQL = _check_sql(
    "(hour(_local) * 60 + minute(_local)) NOT BETWEEN 555 AND 975", "interval IN ('60m', '15m', '5m', '1m')"
)
NO_DUPLICATE_BARS_SQL = _check_sql("_n > 1")

# Previous close per (interval, symbol) after the season filter; ties in time
# (repeated bars) are ordered by close so the SQL is deterministic.
CORPORATE_ACTION_CONTINUITY_SQL = STORED_BARS_SQL + f"""
SELECT interval, symbol AS id,
  CAST(count(*) FILTER (WHERE coalesce(
    stock_splits > 0 AND prev_close > 0 AND abs(close / prev_close - 1) > 0.25, false)) AS DOUBLE) / count(*) AS value,
  CAST(count(*) AS BIGINT) AS sample_size
FROM (SELECT *, lag(close) OVER (PARTITION BY interval, symbol ORDER BY trading_date, start_us, close) AS prev_close
      FROM stored WHERE {_SEASON_2026}) s
GROUP BY interval, symbol
"""

# The daily OHLC check compared with an expected 0.0 per symbol (tolerance 0.0),
# its verdict at a 0.99 threshold, and its five worst comparisons.
DAILY_OHLC_COMPARISON_SQL = f"""
SELECT id AS entity_id, id AS entity_name, value AS ours, 0.0::DOUBLE AS expected, value - 0.0 AS diff,
       coalesce(abs(value - 0.0) <= 0.0, false) AS within_tolerance, coalesce(sample_size, 0) AS sample_size
FROM ({OHLC_MONOTONIC_SQL}) c
WHERE interval = '1d'
"""

DAILY_OHLC_VERDICT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_compared,
  CAST(count(*) FILTER (WHERE within_tolerance) AS BIGINT) AS within_tolerance_count,
  coalesce(CAST(count(*) FILTER (WHERE within_tolerance) AS DOUBLE) / nullif(count(*), 0), 0.0::DOUBLE) AS ratio,
  0.99::DOUBLE AS threshold,
  coalesce(CAST(count(*) FILTER (WHERE within_tolerance) AS DOUBLE) / nullif(count(*), 0), 0.0) >= 0.99 AS passed
FROM ({DAILY_OHLC_COMPARISON_SQL}) c
"""

DAILY_OHLC_TOP_DELTAS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY abs(diff) DESC, entity_id) AS INTEGER) AS rank,
       entity_id, ours, expected, diff
FROM ({DAILY_OHLC_COMPARISON_SQL}) c
WHERE NOT within_tolerance
ORDER BY rank
LIMIT 5
"""

# Declared column rules over the stored bars of every interval: required columns,
# inclusive ranges (prices 0 to 1e6, volume 0 to 1e11, dividends 0 to 1000,
# splits 0 to 100) and the five interval labels.  _ingested_at is stamped by the
# load and never NULL.
CHECK_COLUMN_CONTRACTS_SQL = STORED_BARS_SQL + """,
s AS (SELECT * FROM stored)
SELECT 'symbol' AS column, 'not_null' AS rule, count(*) FILTER (WHERE symbol IS NULL) AS violations, count(*) AS total FROM s
UNION ALL SELECT 'bar_start_utc', 'not_null', count(*) FILTER (WHERE start_us IS NULL), count(*) FROM s
UNION ALL SELECT 'bar_start_et', 'not_null', count(*) FILTER (WHERE start_us IS NULL), count(*) FROM s
UNION ALL SELECT 'trading_date', 'not_null', count(*) FILTER (WHERE trading_date IS NULL), count(*) FROM s
UNION ALL SELECT 'open', 'range', count(*) FILTER (WHERE open < 0 OR open > 1e6), count(*) FROM s
UNION ALL SELECT 'high', 'range', count(*) FILTER (WHERE high < 0 OR high > 1e6), count(*) FROM s
UNION ALL SELECT 'low', 'range', count(*) FILTER (WHERE low < 0 OR low > 1e6), count(*) FROM s
UNION ALL SELECT 'close', 'range', count(*) FILTER (WHERE close < 0 OR close > 1e6), count(*) FROM s
UNION ALL SELECT 'adj_close', 'range', count(*) FILTER (WHERE adj_close < 0 OR adj_close > 1e6), count(*) FROM s
UNION ALL SELECT 'volume', 'range', count(*) FILTER (WHERE volume < 0 OR volume > 100000000000), count(*) FROM s
UNION ALL SELECT 'dividends', 'range', count(*) FILTER (WHERE dividends < 0 OR dividends > 1000), count(*) FROM s
UNION ALL SELECT 'stock_splits', 'range', count(*) FILTER (WHERE stock_splits < 0 OR stock_splits > 100), count(*) FROM s
UNION ALL SELECT 'interval', 'not_null', count(*) FILTER (WHERE interval IS NULL), count(*) FROM s
UNION ALL SELECT 'interval', 'values', count(*) FILTER (WHERE interval NOT IN ('1d', '60m', '15m', '5m', '1m')), count(*) FROM s
UNION ALL SELECT '_ingested_at', 'not_null', 0, count(*) FROM s
"""
