"""Keeping every stored table filled and readable by its name in the catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.plans import catalog, universe
from barlake.plans.load import load


def publish(spark: SparkSession, database: str, root: str, feed: DataFrame, deliveries: DataFrame, page_rows: DataFrame) -> None:
    """Load new deliveries and index pages into the tables under ``root``, and show them in ``database``.

    The tables are created where loads and refreshes write, so later ones show up under the same
    names.  Publishing the same deliveries and pages again changes nothing.
    """
    catalog.create_tables(spark, database, root)
    load(spark, feed, deliveries, root, skip_trim=True)
    universe.refresh_symbols(spark, root, page_rows)
    universe.refresh_spells(spark, root, page_rows)
    catalog.show_new_rows(spark, database, root)


def table_contents(spark: SparkSession, database: str) -> DataFrame:
    """What a reader of each stored table's name sees: ``table``, ``row_count``, ``first_date`` and ``last_date``.

    The dates are those of the trading dates, NULL for tables without any.
    """
    def contents(table: schemas.StoredTable) -> DataFrame:
        day = F.col("trading_date") if table.granularity else F.lit(None).cast("date")
        return spark.table(f"{database}.{table.name}").agg(
            F.count(F.lit(1)).alias("row_count"), F.min(day).alias("first_date"), F.max(day).alias("last_date")
        ).select(F.lit(table.name).alias("table"), "row_count", "first_date", "last_date")

    return reduce(DataFrame.unionByName, map(contents, schemas.stored_tables()))
