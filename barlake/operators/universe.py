"""Symbol dimension and point-in-time index membership.

The dimension is maintained by replaying each index's member-list snapshots
in fetch order: listed symbols are upserted, active symbols missing from a
snapshot are soft-deleted.  Replaying is a sequential loop; the result is
computed here in closed form with windows and joins, so that every index and
symbol is handled in parallel:

* attributes come from the latest snapshot listing the symbol;
* ``date_added`` is the latest non-NULL date any listing snapshot gave;
* ``date_removed`` is the fetch date of the first snapshot after the
  symbol's first listing that no longer lists it (the end of its first run of
  consecutive snapshots, as islands of a gaps-and-islands numbering).  It
  never changes afterwards, so a symbol that returns stays removed.

Membership spells are half-open ``[date_added, date_removed)`` with NULL
meaning unbounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.clock import utc_date
from barlake.session import broadcast_if_small

SPELL_SOURCE = "index_page"


def snapshot_order(constituent_rows: DataFrame, table_status: DataFrame) -> DataFrame:
    """Valid, non-empty snapshots per index numbered 1.. in ``(fetched_at, page_id)`` order."""
    listed = constituent_rows.select("page_id").distinct()
    valid = table_status.where((F.col("table_no") == 1) & F.col("ok")).join(listed, "page_id", "left_semi")
    w = Window.partitionBy("index_code").orderBy("fetched_at", "page_id")
    return valid.select("index_code", "page_id", "fetched_at", F.row_number().over(w).alias("snap"))


def refresh_symbols(constituent_rows: DataFrame, table_status: DataFrame) -> DataFrame:
    """The symbol dimension after replaying every index's snapshots from an empty start.

    ``constituent_rows`` are member rows with ``page_id``, ``row_idx``,
    ``symbol``, ``name``, ``sector``, ``industry`` and ``date_added``;
    ``table_status`` marks which pages' members tables are valid.
    """
    snaps = snapshot_order(constituent_rows, table_status)
    rows = constituent_rows.join(snaps, "page_id").where(F.col("symbol").isNotNull())
    key = ["index_code", "symbol"]
    order = F.struct("snap", "row_idx")
    attrs = rows.groupBy(*key).agg(
        F.max_by(F.struct("name", "sector", "industry", "fetched_at"), order).alias("_last"),
        F.max_by("date_added", F.when(F.col("date_added").isNotNull(), order)).alias("date_added"),
        F.min("snap").alias("_first"),
    )
    # Islands: consecutive snapshots share snap - rank; the first island ends the first listing run.
    seen = rows.select(*key, "snap").distinct()
    w = Window.partitionBy(*key).orderBy("snap")
    islands = seen.withColumn("_island", F.col("snap") - F.row_number().over(w))
    first_run = islands.groupBy(*key).agg(F.min("_island").alias("_i0"))
    run_end = (
        islands.join(first_run, key).where(F.col("_island") == F.col("_i0"))
        .groupBy(*key).agg(F.max("snap").alias("_run_end"))
    )
    removal = snaps.select(
        "index_code", (F.col("snap") - 1).alias("_run_end"), utc_date(F.col("fetched_at")).alias("date_removed")
    )
    dim = attrs.join(run_end, key).join(removal, ["index_code", "_run_end"], "left")
    return dim.select(
        "index_code", "symbol", "_last.name", "_last.sector", "_last.industry", "date_added", "date_removed",
        F.col("_last.fetched_at").alias("last_refreshed_at"),
    )


def apply_pages(dim: DataFrame, constituent_rows: DataFrame, table_status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring a stored symbol dimension up to date with index pages fetched since.

    ``dim`` is the dimension as earlier pages left it; the other inputs are those of
    :func:`refresh_symbols`.  Pages fetched no later than the last one in ``dim`` of their index
    are passed over, so older pages needn't be read again and applying a page twice changes nothing.

    Returns the new dimension, the same as a replay of all pages gives, and a log with a row for
    each symbol that a page changed: ``page_id``, ``index_code``, ``symbol`` and ``change``.  A
    symbol is ``added`` when first listed and ``removed`` by the first page that leaves it out.  It
    is ``updated`` when a page gives it another name, sector, industry or date added, also after
    its removal, which stays.
    """
    key, attributes = ["index_code", "symbol"], ["name", "sector", "industry"]
    applied = dim.groupBy("index_code").agg(F.max("last_refreshed_at").alias("_applied"))
    fresh = table_status.join(applied, "index_code", "left").where(F.col("_applied").isNull() | (F.col("fetched_at") > F.col("_applied")))
    snaps = snapshot_order(constituent_rows, fresh.drop("_applied"))
    rows = constituent_rows.join(snaps, "page_id").where(F.col("symbol").isNotNull())
    listed = rows.groupBy(*key, "snap", "page_id", "fetched_at").agg(
        F.max_by(F.struct(*attributes), "row_idx").alias("_is"),
        F.max_by("date_added", F.when(F.col("date_added").isNotNull(), F.col("row_idx"))).alias("date_added"))
    before = dim.select(*key, F.lit(0).alias("snap"), F.lit(None).cast("long").alias("page_id"), F.col("last_refreshed_at").alias("fetched_at"),
                        F.struct(*attributes).alias("_is"), "date_added", "date_removed")
    history = before.unionByName(listed, allowMissingColumns=True)
    in_order = Window.partitionBy(*key).orderBy("snap")
    history = history.withColumn("date_added", F.last("date_added", ignorenulls=True).over(in_order))
    history = history.withColumn("_now", F.struct("_is", "date_added")).withColumns({
        "_was": F.lag("_now").over(in_order),
        # The next page leaves the symbol out, if there is one.
        "_left_out": F.coalesce(F.lead("snap").over(in_order) > F.col("snap") + 1, F.lit(True)),
    })
    latest = history.groupBy(*key).agg(
        F.max_by(F.struct("_is.*", "date_added", F.col("fetched_at").alias("last_refreshed_at")), "snap").alias("_last"),
        F.max("date_removed").alias("_removed"), (F.min(F.when(F.col("_left_out"), F.col("snap"))) + 1).alias("snap"))
    leaving = snaps.select("index_code", "snap", "page_id", utc_date(F.col("fetched_at")).alias("_leaves"))
    latest = latest.join(leaving, ["index_code", "snap"], "left")
    removed = latest.where(F.col("_removed").isNull() & F.col("_leaves").isNotNull()).select("page_id", *key, F.lit("removed").alias("change"))
    change = F.when(F.col("_was").isNull(), "added").when(~F.col("_was").eqNullSafe(F.col("_now")), "updated")
    log = history.where("snap > 0").select("page_id", *key, change.alias("change")).where("change is not null").unionByName(removed)
    new = latest.select(*key, "_last.name", "_last.sector", "_last.industry", "_last.date_added",
                        F.coalesce("_removed", "_leaves").alias("date_removed"), "_last.last_refreshed_at")
    return new, log


def active_symbols(dim: DataFrame | None, override: str | None = None, spark=None) -> DataFrame:
    """Symbols with NULL ``date_removed``, one row each, sorted; an explicit list wins.

    The override is a comma-separated list; entries are trimmed and blanks
    dropped.  Giving neither a dimension nor a list is an error.
    """
    if override is not None:
        session = spark or (dim.sparkSession if dim is not None else None)
        if session is None:
            raise ValueError("an override list needs a session")
        names = [s.strip() for s in override.split(",") if s.strip()]
        listed = session.createDataFrame([(n,) for n in names], "symbol string")
        return listed.distinct().orderBy("symbol")
    if dim is None:
        raise ValueError("give a symbol dimension or an explicit symbol list")
    return dim.where(F.col("date_removed").isNull()).select("symbol").distinct().orderBy("symbol")


def latest_complete_pages(table_status: DataFrame) -> DataFrame:
    """Per index, the latest page (by fetch time, then id) whose members and changes both read."""
    both = (
        table_status.groupBy("page_id", "index_code", "fetched_at")
        .agg(F.sum(F.col("ok").cast("int")).alias("_ok"), F.count(F.lit(1)).alias("_n"))
        .where((F.col("_ok") == 2) & (F.col("_n") == 2))
    )
    latest = both.groupBy("index_code").agg(F.max(F.struct("fetched_at", "page_id")).alias("_p"))
    return latest.select("index_code", F.col("_p.page_id").alias("page_id"), F.col("_p.fetched_at").alias("fetched_at"))


def reconstruct_membership(current: DataFrame, changes: DataFrame, source: str = SPELL_SOURCE) -> DataFrame:
    """Spells from a current member list and its change log.

    ``current``: ``index_code, symbol, date_added``.  ``changes``:
    ``index_code, change_seq, change_date, added_ticker, removed_ticker``,
    where a smaller ``change_seq`` comes first.  Each current row gives an
    open spell.  Each removed ticker that is not current gives one closed
    spell ending at its first removal row and starting at its first addition
    row (NULL if none); nothing checks that the addition comes first.
    """
    key = ["index_code", "symbol"]
    open_spells = current.select(*key, "date_added", F.lit(None).cast("date").alias("date_removed"))
    removals = (
        changes.where(F.col("removed_ticker").isNotNull())
        .groupBy("index_code", F.col("removed_ticker").alias("symbol"))
        .agg(F.min_by("change_date", "change_seq").alias("date_removed"))
    )
    additions = (
        changes.where(F.col("added_ticker").isNotNull())
        .groupBy("index_code", F.col("added_ticker").alias("symbol"))
        .agg(F.min_by("change_date", "change_seq").alias("date_added"))
    )
    former = removals.join(current.select(*key), key, "left_anti").join(additions, key, "left")
    closed = former.select(*key, "date_added", "date_removed")
    return open_spells.unionByName(closed).withColumn("source", F.lit(source))


def spell_holds(as_of: Column) -> Column:
    """Whether a spell covers ``as_of``: added on or before it and not removed by then."""
    added = F.col("date_added")
    removed = F.col("date_removed")
    return (added.isNull() | (added <= as_of)) & (removed.isNull() | (removed > as_of))


def members_as_of(spells: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Distinct ``(index_code, symbol)`` with a spell holding on ``as_of``, former members included."""
    day = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return spells.where(spell_holds(day)).select("index_code", "symbol").distinct()


def while_member(rows: DataFrame, spells: DataFrame, date_col: str = "trading_date") -> DataFrame:
    """Rows whose symbol had a spell holding on the row's date; each row kept once.

    A left-semi join on ``symbol`` with the spell condition.  The spells
    (a few per member or former member) are broadcast when within the
    checked bound, so the rows are not shuffled by symbol.
    """
    s = broadcast_if_small(spells.select(
        F.col("symbol").alias("_s_symbol"),
        F.col("date_added").alias("_s_added"),
        F.col("date_removed").alias("_s_removed"),
    ))
    d = rows[date_col]
    cond = (
        (rows["symbol"] == s["_s_symbol"])
        & (s["_s_added"].isNull() | (s["_s_added"] <= d))
        & (s["_s_removed"].isNull() | (s["_s_removed"] > d))
    )
    return rows.join(s, cond, "left_semi")


def weekdays(start: dt.date, end: dt.date) -> Column:
    """Array of the Monday-to-Friday dates from ``start`` to ``end`` inclusive."""
    days = F.sequence(F.lit(start), F.lit(end))
    return F.filter(days, lambda d: ~F.dayofweek(d).isin(1, 7))


def member_count_by_day(spells: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per index and weekday in ``[start, end]``: distinct symbols with a holding spell (zeros included).

    Each spell is clipped to the span and to the days that no earlier spell of its symbol holds.
    It then counts as one more member on its first day and one less after its last, so the work
    grows with the spells, not with their days.  Indexes with any spell get a row for every weekday.
    """
    lo = F.greatest(F.coalesce("date_added", F.lit(start)), F.lit(start))
    hi = F.least(F.coalesce(F.date_sub("date_removed", 1), F.lit(end)), F.lit(end))
    known = F.col("index_code").isNotNull() & F.col("symbol").isNotNull()
    earlier = Window.partitionBy("index_code", "symbol").orderBy("_lo").rowsBetween(Window.unboundedPreceding, -1)
    held = spells.where(known & (lo <= hi)).select("index_code", "symbol", lo.alias("_lo"), hi.alias("_hi"))
    held = held.withColumn("_lo", F.greatest("_lo", F.date_add(F.max("_hi").over(earlier), 1))).where("_lo <= _hi")
    joins = held.select("index_code", F.col("_lo").alias("as_of"), F.lit(1).alias("_step"))
    leaves = held.select("index_code", F.date_add("_hi", 1).alias("as_of"), F.lit(-1).alias("_step"))
    changes = joins.unionByName(leaves).groupBy("index_code", "as_of").agg(F.sum("_step").alias("_step"))
    calendar = spells.select("index_code").distinct().select("index_code", F.explode(weekdays(start, end)).alias("as_of"))
    days = calendar.withColumn("_listed", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    so_far = F.sum("_step").over(Window.partitionBy("index_code").orderBy("as_of"))
    return (
        days.withColumn("members", F.coalesce(so_far, F.lit(0)).cast("long")).where("_listed")
        .select("index_code", "as_of", "members")
    )


def index_change_summary(changes: DataFrame) -> DataFrame:
    """Per index and year of the change date: additions and removals recorded."""
    return changes.groupBy("index_code", F.year("change_date").alias("year")).agg(
        F.count(F.col("added_ticker")).alias("additions"),
        F.count(F.col("removed_ticker")).alias("removals"),
    )
