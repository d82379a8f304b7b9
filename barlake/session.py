"""Session helpers: building a session, the shared work folder, checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows up to which a dimension-like side (delivery manifest, symbols, spells) is
# broadcast to every executor; at well under 100 bytes a row this stays near
# Spark's own broadcast threshold.
DEFAULT_BROADCAST_ROWS = 200_000


def build_session(app: str = "barlake", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    The session time zone is set to UTC so that timestamps print as instants;
    the library's own time arithmetic does not depend on it.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints a job writes.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  Only a
    local session without one gets a fresh temporary folder; a cluster session
    must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="barlake-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the work root for one job run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count stops at ``max_rows + 1``; above the bound the side stays a
    normal shuffled join input, which adaptive execution can still convert.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt over all shuffle partitions by ``columns``, for rows that are about to become many.

    Adaptive execution sizes tasks by the rows they read, so a short list would be expanded in one or two.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def ship_to_workers(*modules) -> None:
    """Serialise these modules' functions by value, so Python tasks need no installed copy."""
    from pyspark import cloudpickle

    for m in modules:
        cloudpickle.register_pickle_by_value(m)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and read it back."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
