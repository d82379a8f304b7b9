"""How the members of an index move: against it around changes, and with one another."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.activity import daily_returns, member_total_return_index
from barlake.operators.universe import spell_holds
from barlake.session import broadcast_if_small, cut_lineage, ship_to_workers

PAIRS = "index_code string, symbol_a string, symbol_b string, days long, covariance double, correlation double"
DAYS_AT_ONCE = 1024
# Share of the squares that must be left as variation for sums to be exact to about nine digits.
LEAST_VARIATION = 1e-5


def index_change_effects(adjusted: DataFrame, spells: DataFrame, changes: DataFrame, span: int = 20) -> DataFrame:
    """Mean return of joining and leaving shares beyond the index's, per day from the change.

    Day 0 is the share's first daily bar on the change date or later, and the days count its own
    bars, ``span`` to either side.  A share without a bar before day 0 is left out.  The excess is the
    share's return less the mean return of the index's members that day.
    """
    sides = F.array(*[F.struct(F.lit(label).alias("change"), F.col(ticker).alias("symbol"))
                      for label, ticker in (("added", "added_ticker"), ("removed", "removed_ticker"))])
    events = changes.select("index_code", "change_date", F.explode(sides).alias("_c")).select("index_code", "_c.*", "change_date")
    events = events.where(F.col("symbol").isNotNull() & F.col("change_date").isNotNull()).distinct()
    numbered = daily_returns(adjusted).withColumn("_n", F.row_number().over(Window.partitionBy("symbol").orderBy("trading_date")))
    first = numbered.join(broadcast_if_small(events), "symbol").where(F.col("trading_date") >= F.col("change_date")).groupBy(*events.columns).agg(
        F.min("_n").alias("_first")).where(F.col("_first") > 1)
    around = first.withColumn("day", F.explode(F.sequence(F.lit(-span), F.lit(span)))).withColumn("_n", F.col("_first") + F.col("day"))
    market = member_total_return_index(adjusted, spells).select("index_code", "trading_date", "mean_return")
    excess = around.join(numbered, ["symbol", "_n"]).where(F.col("r").isNotNull()).join(market, ["index_code", "trading_date"])
    effects = excess.groupBy("index_code", "change", "day").agg(
        F.count(F.lit(1)).alias("events"), F.avg(F.col("r") - F.col("mean_return")).alias("mean_excess"))
    so_far = Window.partitionBy("index_code", "change").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return effects.withColumn("cumulative_excess", F.sum("mean_excess").over(so_far))


def _on_common_days(days: tuple[np.ndarray, np.ndarray], returns: tuple[np.ndarray, np.ndarray]) -> tuple[float, float, bool]:
    """Covariance and correlation of two series from their common days alone, and whether there is a correlation."""
    _, *at = np.intersect1d(*days, assume_unique=True, return_indices=True)
    a, b = (r[i] for r, i in zip(returns, at, strict=True))
    da, db = a - a.mean(), b - b.mean()
    shared, scale = da @ db, np.sqrt(da @ da) * np.sqrt(db @ db)
    defined = len(np.unique(a)) > 1 and len(np.unique(b)) > 1 and scale != 0
    return shared / (len(a) - 1), shared / scale if defined else 0.0, defined


def _tile_pairs(tile: pa.Table) -> pa.Table:
    """All pairs between two blocks of an index's members, or within one, from matrix products over days.

    Sums can't tell a return that hardly varies on the common days from one that never does, so such
    pairs are measured again one by one, as are those of returns too large to be squared.
    """
    tile = tile.sort_by("symbol").combine_chunks()
    own, low, high = (tile[c].to_numpy() for c in ("own", "low", "high"))
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    sizes = pc.list_value_length(tile["days"]).to_numpy()
    starts, row = np.append(0, np.cumsum(sizes)), np.repeat(np.arange(len(tile)), sizes)
    days, returns = (pc.list_flatten(tile[c]).to_numpy() for c in ("days", "returns"))
    usual = np.abs(returns) < 1e100
    odd = np.bincount(row, ~usual, len(tile)) > 0
    x = np.where(usual, returns, 0)
    x = x - (np.bincount(row, x, len(tile)) / sizes)[row]
    distinct, place = np.unique(days, return_inverse=True)
    sums = np.zeros((6, len(left), len(right)))
    for first in range(0, len(distinct), DAYS_AT_ONCE):
        part = (place >= first) & (place < first + DAYS_AT_ONCE)
        held, value = np.zeros((2, len(tile), DAYS_AT_ONCE))
        held[row[part], place[part] - first], value[row[part], place[part] - first] = 1, x[part]
        ha, hb, va, vb = held[left], held[right], value[left], value[right]
        for total, a, b in zip(sums, (ha, va, ha, va, va * va, ha), (hb, hb, vb, vb, hb, vb * vb), strict=True):
            total += a @ b.T
    wanted = sums[0] > 1
    if low[0] == high[0]:
        wanted &= left[:, None] < right
    i, j = np.nonzero(wanted)
    n, a, b, ab, aa, bb = sums[:, i, j]
    i, j = left[i], right[j]
    shared, var_a, var_b = ab - a * b / n, aa - a * a / n, bb - b * b / n
    unclear = (var_a <= LEAST_VARIATION * aa) | (var_b <= LEAST_VARIATION * bb) | odd[i] | odd[j]
    covariance, defined = shared / (n - 1), np.ones(len(n), bool)
    with np.errstate(all="ignore"):
        correlation = shared / (np.sqrt(var_a) * np.sqrt(var_b))
        for k in np.flatnonzero(unclear):
            both = [slice(starts[m], starts[m + 1]) for m in (i[k], j[k])]
            covariance[k], correlation[k], defined[k] = _on_common_days([days[m] for m in both], [returns[m] for m in both])
    symbols = tile["symbol"].combine_chunks()
    return pa.table({
        "index_code": pa.repeat(tile["index_code"][0], len(n)), "symbol_a": symbols.take(pa.array(np.minimum(i, j))),
        "symbol_b": symbols.take(pa.array(np.maximum(i, j))), "days": n.astype(np.int64), "covariance": covariance,
        "correlation": pa.array(correlation, mask=~defined)})


def member_return_correlations(adjusted: DataFrame, spells: DataFrame, block: int = 1500) -> DataFrame:
    """Covariance and correlation of daily total returns for each pair of an index's members.

    A pair is measured over the days on which both were members with a return, and needs two of them.
    The correlation is NULL if one of the returns never changes.  Members are dealt into blocks of
    about ``block``, and each pair of blocks is one task's matrix products, so nothing is shuffled for
    each pair and day.
    """
    ship_to_workers(sys.modules[__name__])
    returns = daily_returns(adjusted).where(F.col("r").isNotNull() & F.col("trading_date").isNotNull())
    held = broadcast_if_small(spells.select("index_code", "symbol", "date_added", "date_removed").where(F.col("index_code").isNotNull()))
    members = returns.join(held, "symbol").where(spell_holds(F.col("trading_date"))).select("index_code", "symbol", "trading_date", "r")
    members = members.repartition("index_code", "symbol").distinct()
    series = cut_lineage(members.groupBy("index_code", "symbol").agg(F.collect_list(F.struct(F.unix_date("trading_date").alias("day"), "r")).alias("s")).select(
        "index_code", "symbol", F.col("s.day").alias("days"), F.col("s.r").alias("returns")))
    largest = series.groupBy("index_code").count().agg(F.max("count")).first()[0] or 0
    blocks = largest // block + 1
    dealt = series.withColumn("own", F.pmod(F.xxhash64("symbol"), F.lit(blocks))).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tiles = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other")
    return tiles.groupBy("index_code", "low", "high").applyInArrow(_tile_pairs, PAIRS)
