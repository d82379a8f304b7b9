"""Loading deliveries continuously as their manifest rows and bars land.

Both landing folders are read as one stream of delivery ids.  A delivery is
applied by the first micro-batch that finds its manifest row and bars landed,
in either order; bars that land later still are applied with the rest of their
delivery.  Each micro-batch uses the same window replace as the batch load, so
the tables end as if everything had been loaded at once.  No watermark is used,
so late deliveries are applied when they arrive rather than dropped.

Restarts resume from the stream checkpoint.  A micro-batch that is replayed
after a failure skips the deliveries that the load ledger shows as loaded;
applying one again has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.functions.clock import NEW_YORK
from barlake.plans.load import load
from barlake.plans.store import make_folder
from barlake.session import cut_lineage
from barlake.sources.landing import with_position


def start_delivery_stream(
    spark: SparkSession,
    manifest_dir: str,
    feed_dir: str,
    store_root: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
    zone: str = NEW_YORK,
):
    """Start the stream over the two landing folders; returns the ``StreamingQuery``.

    The stream itself reads only delivery ids.  The bars of a micro-batch's
    deliveries are then read from ``feed_dir``, where files of other
    deliveries are skipped by the range of ids they hold.
    """
    def landed_ids(schema, folder: str) -> DataFrame:
        make_folder(spark, folder)
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(folder).select("delivery_id")

    ids = landed_ids(schemas.DELIVERY_SCHEMA, manifest_dir).unionByName(landed_ids(schemas.FEED_SCHEMA, feed_dir))

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        landed = cut_lineage(batch.distinct())
        feed = with_position(session.read.schema(schemas.FEED_SCHEMA).parquet(feed_dir))
        deliveries = session.read.schema(schemas.DELIVERY_SCHEMA).parquet(manifest_dir)
        load(session, feed, deliveries, store_root, landed=landed, skip_trim=True, zone=zone)

    writer = ids.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
