"""Catalog: stored tables with column descriptions, adjusted views and the data dictionary."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import schemas
from barlake.operators.adjust import INTRADAY_BAR_COLUMNS
from barlake.plans.store import BarStore, make_folder

DICTIONARY_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType(), False),
    T.StructField("table", T.StringType(), False),
    T.StructField("column", T.StringType(), False),
    T.StructField("dtype", T.StringType(), False),
    T.StructField("description", T.StringType(), False),
    T.StructField("business_definition", T.StringType(), False),
    T.StructField("owner", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("source_system", T.StringType()),
    T.StructField("upstream_lineage_json", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])
PERIOD = T.StructField("period", T.DateType(), True, {"comment": "Partition: trading date at the table's granularity."})


def table_locations(spark: SparkSession, root: str, prefix: str = "ohlcv") -> dict[str, str]:
    """Where each stored table lives under ``root``."""
    store = BarStore(spark, root, prefix)
    locs = {store.table_name(i): store.location(i) for i in schemas.INTERVALS}
    locs.update({name: f"{root.rstrip('/')}/{name}" for name in ("symbols", "spells", "ledger")})
    return locs


def create_tables(spark: SparkSession, database: str, root: str, prefix: str = "ohlcv") -> DataFrame:
    """Create every stored table that is absent, with column comments and partitioning.

    Bar tables are external Parquet tables partitioned by ``period`` (the
    trading date at the interval's granularity) over the store's folders, which
    may still be empty.  They also show which delivery appended a row.  Creating
    again changes nothing.  Returns one row per table: name, partition column,
    granularity and the number of declared columns.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    locations = table_locations(spark, root, prefix)
    made = []
    for table in schemas.stored_tables(prefix):
        columns, partitioning = table.schema, ""
        if table.granularity:
            columns = T.StructType([*columns, *schemas.APPENDED_BY, PERIOD])
            partitioning = "PARTITIONED BY (period)"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{table.name} ({columns.toDDL()}) USING parquet {partitioning} "
            "COMMENT :about LOCATION :location", args={"about": table.about, "location": locations[table.name]})
        made.append((table.name, "trading_date" if table.granularity else None, table.granularity, len(table.schema)))
    show_new_rows(spark, database, root, prefix)
    return spark.createDataFrame(made, "table string, partitioned_by string, granularity string, columns int")


def show_new_rows(spark: SparkSession, database: str, root: str, prefix: str = "ohlcv") -> None:
    """Make the tables in ``database``, and the views on them, show what is stored now."""
    store = BarStore(spark, root, prefix)
    for interval in schemas.INTERVALS:
        make_folder(spark, store.location(interval))
        spark.sql(f"MSCK REPAIR TABLE {database}.{store.table_name(interval)}")
    for table in schemas.stored_tables(prefix):
        spark.catalog.refreshTable(f"{database}.{table.name}")


def apply_column_comments(spark: SparkSession, database: str, prefix: str = "ohlcv") -> DataFrame:
    """Set each declared column's comment on the catalog tables where it differs; returns the comments now set."""
    tables = schemas.stored_tables(prefix)

    def comments(table: str) -> dict[str, str | None]:
        return {c.name: c.description for c in spark.catalog.listColumns(f"{database}.{table}")}

    for table in tables:
        current = comments(table.name)
        for field in table.schema:
            if current[field.name] != field.metadata["comment"]:
                spark.sql(f"ALTER TABLE {database}.{table.name} ALTER COLUMN {field.name} COMMENT :text",
                          args={"text": field.metadata["comment"]})
    found = [(t.name, name, text) for t in tables for name, text in comments(t.name).items()
             if name in t.schema.fieldNames()]
    return spark.createDataFrame(found, "table string, column string, comment string")


# Factors multiply what happened on later days only, so few values are gathered
# per row: days without a split or dividend give NULL, which collect_list skips.
ADJUSTED_DAILY_VIEW_SQL = """
WITH days AS (
  SELECT symbol, trading_date,
    max_by(struct(open, high, low, close, volume, dividends, stock_splits),
           struct(landed_at, delivery_id, _file, _row)) AS bar
  FROM {bars}
  GROUP BY symbol, trading_date
), events AS (
  SELECT symbol, trading_date, bar,
    CASE WHEN bar.stock_splits > 0 THEN 1 / bar.stock_splits END AS split,
    CASE WHEN bar.dividends > 0 AND bar.dividends < close_before THEN 1 - bar.dividends / close_before END AS payout
  FROM (SELECT *, lead(bar.close) OVER (PARTITION BY symbol ORDER BY trading_date DESC) AS close_before FROM days)
)
SELECT symbol, trading_date, bar.open, bar.high, bar.low, bar.close, bar.volume,
  reduce(collect_list(split) OVER later, 1D, (product, m) -> product * m) AS cum_split_factor,
  try_divide(bar.close, cum_split_factor) AS close_raw,
  reduce(collect_list(payout) OVER later, 1D, (product, m) -> product * m) AS cum_div_factor,
  bar.close * cum_div_factor AS adj_close_tr
FROM events
WINDOW later AS (PARTITION BY symbol ORDER BY trading_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

ADJUSTED_INTRADAY_VIEW_SQL = """
WITH factors AS (SELECT symbol, trading_date, cum_split_factor AS split, cum_div_factor AS payout FROM {daily})
SELECT {columns},
  nvl(split, 1D) AS cum_split_factor, try_divide(close, cum_split_factor) AS close_raw,
  nvl(payout, 1D) AS cum_div_factor, close * cum_div_factor AS adj_close_tr
FROM {bars} LEFT JOIN factors USING (symbol, trading_date)
"""


def create_adjusted_views(spark: SparkSession, database: str, prefix: str = "ohlcv") -> list[str]:
    """Create or replace the five ``{table}_adjusted`` views: daily first, intraday ones on top of it."""
    daily = f"{database}.{schemas.bar_table_name('1d', prefix)}_adjusted"
    names = []
    for interval in schemas.INTERVALS:
        table = schemas.bar_table_name(interval, prefix)
        query = ADJUSTED_DAILY_VIEW_SQL if interval == "1d" else ADJUSTED_INTRADAY_VIEW_SQL
        body = query.format(bars=f"{database}.{table}", daily=daily, columns=", ".join(INTRADAY_BAR_COLUMNS))
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{table}_adjusted AS {body}")
        names.append(f"{table}_adjusted")
    return names


def view_row_counts(spark: SparkSession, database: str, views: list[str]) -> DataFrame:
    """One row per view with the number of rows it returns now (one job for all)."""
    parts = [
        spark.table(f"{database}.{v}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(v).alias("view_name"), F.col("row_count").cast("long"))
        for v in views
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dictionary_rows(spark: SparkSession, dataset: str, owner: str, source_system: str,
                    landing_columns: dict[str, set[str]] | None = None, now: dt.datetime | None = None,
                    prefix: str = "ohlcv") -> DataFrame:
    """One documented row per column of every stored table.

    The lineage JSON names the landing field a column comes from; a field
    that the landing tables do not have, or a column with no source, is
    JSON null.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    landing = set().union(*landing_columns.values()) if landing_columns else None
    rows = []
    for table in schemas.stored_tables(prefix):
        for field in table.schema:
            notes = field.metadata
            source = notes.get("source")
            if landing is not None and source is not None and source.lower().replace(" ", "_") not in landing:
                source = None
            lineage = json.dumps({"source_system": source_system, "source_field": source})
            rows.append((dataset, table.name, field.name, field.dataType.simpleString().upper(), notes["comment"],
                         notes["meaning"], owner, notes["tags"], source_system, lineage, now, now))
    return spark.createDataFrame(rows, DICTIONARY_SCHEMA)


def write_dictionary(rows: DataFrame, path: str, json_path: str | None = None) -> None:
    """Replace the dictionary partitions of the given ``(dataset, table)`` pairs; export JSON lines."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "dataset", "table"
    ).parquet(path)
    if json_path:
        rows.write.mode("overwrite").json(json_path)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DICTIONARY_SCHEMA).parquet(path).select(*DICTIONARY_SCHEMA.fieldNames())
