"""Provider-shaped wide frames to long bar rows, and column-name normalisation.

A wide frame has a time column and one struct column per ticker holding that
ticker's fields.  The column is named for the ticker, unless the struct itself
names it in a ``Ticker`` field: frames with different tickers then share columns.  A NULL struct means the ticker is not part of that frame;
a struct whose fields are all NULL is a ticker with no data at that time and
is kept.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names after normalisation that take another name.
RENAMES = {"date": "bar_start", "datetime": "bar_start", "ticker": "symbol"}


def normalized_name(name: str) -> str:
    """Lower case, spaces as underscores, then the renames above."""
    n = re.sub(r"\s+", "_", name.strip().lower())
    return RENAMES.get(n, n)


def normalize_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalized_name(c) for c in df.columns])


def wide_to_long(wide: DataFrame, time_col: str | None = None, id_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per time and ticker, with the ticker in ``symbol`` and its fields as columns.

    Every struct column is a ticker; a frame with none is an error.  An
    unnamed time column is the first non-struct column that is not an id.
    Rows whose fields are all NULL are kept; tickers whose struct is NULL are
    not part of that frame and give no row.
    """
    tickers = [f.name for f in wide.schema.fields if isinstance(f.dataType, T.StructType)]
    if not tickers:
        raise ValueError("the frame has no ticker columns")
    others = [c for c in wide.columns if c not in tickers and c not in id_cols]
    if time_col is None:
        if not others:
            raise ValueError("the frame has no time column")
        time_col = others[0]
    fields = wide.schema[tickers[0]].dataType
    named = "Ticker" in fields.fieldNames()
    entries = F.array(*[
        F.struct((F.col(f"`{t}`.Ticker") if named else F.lit(t)).alias("Ticker"), F.col(f"`{t}`").alias("_v"))
        for t in tickers
    ])
    long = wide.select(*[F.col(c) for c in id_cols], F.col(f"`{time_col}`").alias("Date"),
                       F.explode(entries).alias("_e"))
    long = long.where(F.col("_e._v").isNotNull()).select(
        *id_cols, "Date", F.col("_e.Ticker").alias("Ticker"),
        *[F.col("_e._v").getField(f.name).alias(f.name) for f in fields if f.name != "Ticker"],
    )
    return normalize_columns(long)
