"""Sequential numbering of a sorted DataFrame without funnelling it through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import cut_lineage


def sequential_index(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Adds ``name`` = 1-based position of each row in ``order``.

    The rows are range-partitioned and sorted; each row's position is its
    offset inside its partition plus the sizes of the partitions before it.
    Only the per-partition counts (one row per partition) are combined in one
    place, never the rows themselves.  The sorted rows are stored first: a
    second sort could cut them at other places than the counts assume.
    """
    sorted_df = cut_lineage(df.orderBy(*order).withColumns({
        "_pid": F.spark_partition_id(),
        "_mid": F.monotonically_increasing_id(),
    }))
    local = sorted_df.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_pid", "_mid", "_local", "_offset")
    )
