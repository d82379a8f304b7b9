"""Parquet storage of the bar tables, the ledger and the small dimension tables.

Bar tables live under one folder, one sub-folder per interval::

    <root>/<prefix>/table=<prefix>_<interval>/period=<yyyy-mm-dd>/part-*.parquet

``period`` is the trading date for day-partitioned intervals and the first
day of the month for month-partitioned ones, so every interval's folder is
its own table (all 14 columns in its files, and which delivery appended the row), partitioned by trading date at
its policy's granularity.  One
write covers every interval; readers filter on ``period`` to prune
partitions and on ``trading_date`` for row-group skipping (files are sorted by
symbol and time within each partition).

Changing stored rows rewrites whole partitions with dynamic partition overwrite,
which replaces them once their new contents are complete.  After a failure part way each partition holds either its
old or its new rows, and applying the same deliveries again completes it.  A partition that ends up empty is overwritten with an empty file.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import schemas

log = logging.getLogger(__name__)

DAY_GRANULAR = tuple(i for i, p in schemas.POLICIES.items() if p.partition == "day")
STORED_BAR_SCHEMA = T.StructType(
    schemas.BAR_SCHEMA.fields + schemas.APPENDED_BY.fields
    + [T.StructField("table", T.StringType(), False), T.StructField("period", T.DateType(), False)]
)
PARTITION_COLUMNS = ["table", "period"]
# Rows per output file; a partition larger than this is split into several files.
MAX_ROWS_PER_FILE = 5_000_000


def period_of(interval: Column, trading_date: Column) -> Column:
    """Partition value of a bar: its date for day-partitioned intervals, else its month."""
    return F.when(interval.isin(*DAY_GRANULAR), trading_date).otherwise(F.trunc(trading_date, "month"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _first_file(spark: SparkSession, folder: str) -> str | None:
    """A file in ``folder``, or None where there is none."""
    if not _exists(spark, folder):
        return None
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return found[0].getPath().toString() if len(found) else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder at ``path`` unless it exists."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def write_replacing(df: DataFrame, path: str, staging_root: str, partition_by: list[str] | None = None,
                    allow_empty: bool = True) -> int:
    """Replace the table at ``path`` with ``df`` only once the new contents are complete.

    The new contents are written to a fresh staging folder first; the table
    is overwritten from that copy.  With ``allow_empty=False`` an empty
    result leaves the table unchanged.  Returns the number of rows written.
    """
    spark = df.sparkSession
    stage = f"{staging_root.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(stage)
    staged = spark.read.parquet(stage)
    n = staged.count()
    if n == 0 and not allow_empty:
        _remove_own(spark, stage)
        return 0
    out = staged.write.mode("overwrite")
    if partition_by:
        out = out.partitionBy(*partition_by)
    out.parquet(path)
    _remove_own(spark, stage)
    return n


def _only_missing(error: AnalysisException) -> None:
    """Pass over a path that doesn't exist yet; raise anything else that keeps it from being read."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


class BarStore:
    """The per-interval bar tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "ohlcv") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.path = f"{self.root}/{prefix}"

    def record_carried(self, carried: DataFrame) -> None:
        """Note which symbols the deliveries about to be applied carry."""
        carried.write.mode("append").parquet(f"{self.root}/carried")

    def carried(self) -> DataFrame:
        """Which symbols the deliveries applied so far carried; a delivery applied again is listed again."""
        try:
            return self.spark.read.schema(schemas.CARRIED_SCHEMA).parquet(f"{self.root}/carried")
        except AnalysisException as error:
            _only_missing(error)
            return self.spark.createDataFrame([], schemas.CARRIED_SCHEMA)

    def table_name(self, interval: str) -> str:
        return schemas.bar_table_name(interval, self.prefix)

    def location(self, interval: str) -> str:
        return f"{self.path}/table={self.table_name(interval)}"

    def table_of(self, interval: Column) -> Column:
        return F.concat(F.lit(f"{self.prefix}_"), interval)

    def _prepared(self, bars: DataFrame) -> DataFrame:
        """Bars with their partition, brought together by it; adaptive execution splits large ones."""
        appended_by = [F.col(f.name) if f.name in bars.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schemas.APPENDED_BY]
        with_period = bars.select(*schemas.BAR_COLUMNS, *appended_by).withColumns({
            "table": self.table_of(F.col("interval")),
            "period": period_of(F.col("interval"), F.col("trading_date")),
        })
        return with_period.hint("rebalance", "table", "period").sortWithinPartitions(
            "table", "period", "symbol", "bar_start_utc"
        )

    def write_all(self, bars: DataFrame) -> None:
        """Replace every bar table with ``bars`` (all intervals in one job)."""
        (
            self._prepared(bars).write.mode("overwrite")
            .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
            .partitionBy(*PARTITION_COLUMNS).parquet(self.path)
        )

    def read(self, interval: str | None = None, start: dt.date | None = None, end: dt.date | None = None,
             all_columns: bool = False) -> DataFrame:
        """Stored bars, optionally of one interval and an inclusive trading-date range.

        ``all_columns`` adds the delivery that appended each row, and the
        ``table`` and ``period`` partition columns.
        """
        try:
            df = self.spark.read.schema(STORED_BAR_SCHEMA).option("basePath", self.path).parquet(
                self.location(interval) if interval else self.path
            )
        except AnalysisException as error:
            _only_missing(error)
            df = self.spark.createDataFrame([], STORED_BAR_SCHEMA)
        if interval:
            df = df.where(F.col("table") == self.table_name(interval))
        if start is not None:
            df = df.where((F.col("period") >= F.trunc(F.lit(start), "month")) & (F.col("trading_date") >= F.lit(start)))
        if end is not None:
            df = df.where((F.col("period") <= F.lit(end)) & (F.col("trading_date") <= F.lit(end)))
        return df if all_columns else df.select(*schemas.BAR_COLUMNS)

    def replace_partitions(self, new_rows: DataFrame, affected: DataFrame) -> None:
        """Overwrite the ``affected`` ``(interval, period)`` partitions with ``new_rows``.

        ``new_rows`` must hold the complete new contents of those partitions, and may be computed
        from them: Spark puts new files in their place only once all are written.  The list of
        affected partitions is metadata, at most the partitions of the applied windows.
        """
        targets = {
            f"{self.path}/table={self.prefix}_{r['interval']}/period={r['period']}"
            for r in affected.select("interval", "period").distinct().collect()
        }
        old = {folder: _first_file(self.spark, folder) for folder in sorted(targets)}
        (
            self._prepared(new_rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
            .partitionBy(*PARTITION_COLUMNS).parquet(self.path)
        )
        # Partitions left without rows still have their old files.  They are overwritten with an
        # empty one (about one per interval and day when retention is trimmed daily).
        for folder, file in old.items():
            if file and _exists(self.spark, file):
                self.spark.createDataFrame([], schemas.BAR_SCHEMA).write.mode("overwrite").parquet(folder)


class Ledger:
    """Append-only record of load attempts."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.path = f"{root.rstrip('/')}/ledger"

    def append(self, rows: DataFrame) -> bool:
        """Append rows; a failed write is logged and reported as False, never raised."""
        try:
            rows.select(*[f.name for f in schemas.LEDGER_SCHEMA.fields]).write.mode("append").parquet(self.path)
            return True
        except Exception as exc:
            log.warning("ledger write failed: %s", exc)
            return False

    def read(self) -> DataFrame | None:
        """The ledger, or None when nothing has been recorded yet."""
        try:
            return self.spark.read.schema(schemas.LEDGER_SCHEMA).parquet(self.path)
        except AnalysisException as error:
            _only_missing(error)
            return None
