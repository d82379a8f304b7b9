"""Readers for the landing tables, always with an explicit schema.

``bar_feed`` holds bars as delivered, ``deliveries`` the manifest of each
delivery, ``load_attempts`` an earlier loader's ledger and ``index_pages``
fetched member-list pages.  A folder holding ``<name>.parquet`` for each table
is the usual layout; every reader also takes a full path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def with_position(feed: DataFrame) -> DataFrame:
    """Bars just read from files, with ``_file`` and ``_row``: the row's place in its file."""
    return feed.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))


def read_bar_feed(spark: SparkSession, folder: str, *, positions: bool = False) -> DataFrame:
    """Delivered bars, optionally with the position columns of :func:`with_position`."""
    df = spark.read.schema(schemas.FEED_SCHEMA).parquet(table_path(folder, "bar_feed"))
    return with_position(df) if positions else df


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.DELIVERY_SCHEMA).parquet(table_path(folder, "deliveries"))


def read_load_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.ATTEMPT_SCHEMA).parquet(table_path(folder, "load_attempts"))


def read_index_pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.PAGE_SCHEMA).parquet(table_path(folder, "index_pages"))
