"""The stored symbol dimension and membership spells."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.operators import universe
from barlake.plans.inputs import spells
from barlake.plans.store import _only_missing, write_replacing
from barlake.session import cut_lineage
from barlake.sources import pages


def read_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The symbol dimension under ``root``, empty before the first refresh."""
    try:
        return spark.read.schema(schemas.SYMBOL_SCHEMA).parquet(f"{root}/symbols")
    except AnalysisException as error:
        _only_missing(error)
        return spark.createDataFrame([], schemas.SYMBOL_SCHEMA)


def refresh_symbols(spark: SparkSession, root: str, page_rows: DataFrame) -> DataFrame:
    """Apply new index pages to the symbol dimension under ``root``; returns the log of what each changed.

    ``page_rows`` are parsed pages.  Those already applied are passed over.  The log is kept under
    ``root``, one partition per page, and is complete before the dimension is replaced; a refresh
    that stopped in between writes the same partitions again.
    """
    new, log = universe.apply_pages(read_symbols(spark, root), pages.constituent_rows(page_rows), pages.table_status(page_rows))
    log, path = cut_lineage(log), f"{root}/symbol_changes"
    log.repartition("page_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("page_id").parquet(path)
    write_replacing(new, f"{root}/symbols", root, allow_empty=False)
    return log


def refresh_spells(spark: SparkSession, root: str, page_rows: DataFrame) -> int:
    """Rebuild the membership spells under ``root`` from each index's latest complete page.

    Without such a page the stored spells stay.  Returns the number of spells written.
    """
    return write_replacing(spells(page_rows), f"{root}/spells", root, allow_empty=False)
