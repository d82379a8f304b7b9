"""Straightforward single-machine models of the jobs, used as test oracles.

They follow the written rules one step at a time (deliveries in order,
snapshots in order) with pandas, so they are independent of the Spark
formulations they check.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

NY = "America/New_York"
BAR_COLUMNS = ["symbol", "bar_start_utc", "bar_start_et", "trading_date", "open", "high", "low", "close",
               "adj_close", "volume", "dividends", "stock_splits", "interval"]


def instant(wall: pd.Series) -> pd.Series:
    """Wall clock in New York to UTC: gaps shift forward, doubled times give NaT."""
    local = pd.DatetimeIndex(wall).tz_localize(NY, ambiguous="NaT", nonexistent="shift_forward")
    return pd.Series(local.tz_convert("UTC").tz_localize(None), index=wall.index)


def conform(feed: pd.DataFrame) -> pd.DataFrame:
    out = feed.copy()
    out["bar_start_utc"] = instant(out["bar_start"])
    out["bar_start_et"] = out["bar_start_utc"]
    out["trading_date"] = out["bar_start"].dt.date
    for c in ["open", "high", "low", "close", "adj_close", "dividends", "stock_splits"]:
        out[c] = out[c].astype("float64").where(~np.isnan(out[c].astype("float64")), None)
    return out


def sequential_load(feed: pd.DataFrame, deliveries: pd.DataFrame, base: pd.DataFrame | None = None) -> pd.DataFrame:
    """Apply deliveries one at a time in (landed_at, delivery_id) order."""
    feed = feed.copy()
    feed["_pos"] = np.arange(len(feed))
    store = base.copy() if base is not None else pd.DataFrame(columns=[*feed.columns, "bar_start_utc",
                                                                        "bar_start_et", "trading_date"])
    order = deliveries.sort_values(["landed_at", "delivery_id"])
    conformed = conform(feed)
    for d in order.itertuples(index=False):
        rows = conformed[conformed["delivery_id"] == d.delivery_id]
        if rows.empty:
            continue
        symbols = set(rows["symbol"])
        hit = (
            (store["interval"] == d.interval)
            & store["symbol"].isin(symbols)
            & (store["trading_date"] >= d.window_start)
            & (store["trading_date"] <= d.window_end)
        )
        store = pd.concat([store[~hit], rows[rows["bar_start_utc"].notna()]], ignore_index=True)
    return store


def last_appended_daily(store: pd.DataFrame) -> pd.DataFrame:
    """One row per (symbol, trading_date) of the 1d rows: the last appended."""
    daily = store[store["interval"] == "1d"]
    return daily.groupby(["symbol", "trading_date"], as_index=False).tail(1)


def adjust(series: pd.DataFrame) -> pd.DataFrame:
    """Split and dividend factors by walking each symbol's days backwards."""
    out = []
    for _, g in series.sort_values(["symbol", "trading_date"]).groupby("symbol"):
        g = g.copy()
        closes = [None if c is None or (isinstance(c, float) and np.isnan(c)) else c for c in g["close"]]
        splits = list(g["stock_splits"])
        divs = list(g["dividends"])
        n = len(g)
        split_m, div_m = [], []
        for i in range(n):
            s = splits[i]
            split_m.append(1.0 / s if s is not None and not np.isnan(s) and s > 0 else 1.0)
            p = closes[i - 1] if i > 0 else None
            dv = divs[i]
            ok = dv is not None and not np.isnan(dv) and p is not None and 0 < dv < p
            div_m.append(1.0 - dv / p if ok else 1.0)
        cs, cd = [1.0] * n, [1.0] * n
        for i in range(n - 2, -1, -1):
            cs[i] = cs[i + 1] * split_m[i + 1]
            cd[i] = cd[i + 1] * div_m[i + 1]
        g["cum_split_factor"] = cs
        g["cum_div_factor"] = cd
        g["close_raw"] = [None if c is None else c / f for c, f in zip(closes, cs)]
        g["adj_close_tr"] = [None if c is None else c * f for c, f in zip(closes, cd)]
        out.append(g)
    return pd.concat(out, ignore_index=True) if out else series.iloc[0:0]


def replay_dimension(snapshots: list[tuple[str, int, dt.datetime, pd.DataFrame]]) -> dict:
    """Replay (index_code, page_id, fetched_at, rows) snapshots in order into a dimension."""
    dim: dict[tuple[str, str], dict] = {}
    for index_code, _, fetched_at, rows in sorted(snapshots, key=lambda s: (s[0], s[2], s[1])):
        rows = rows[rows["symbol"].notna()]
        if rows.empty:
            continue
        listed = set()
        for r in rows.itertuples(index=False):
            key = (index_code, r.symbol)
            listed.add(r.symbol)
            old = dim.get(key)
            added = r.date_added if r.date_added is not None and not pd.isna(r.date_added) else (
                old["date_added"] if old else None)
            dim[key] = {
                "name": r.name, "sector": r.sector, "industry": r.industry, "date_added": added,
                "date_removed": old["date_removed"] if old else None, "last_refreshed_at": fetched_at,
            }
        for key, v in dim.items():
            if key[0] == index_code and key[1] not in listed and v["date_removed"] is None:
                v["date_removed"] = fetched_at.astimezone(dt.timezone.utc).date()
    return dim
