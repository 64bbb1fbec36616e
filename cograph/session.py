"""Spark session settings and the shared work folder.

Jobs that cut lineage or write tables need a folder every executor can
reach.  The cluster names it in ``spark.checkpoint.dir``; we read that
setting from the session.  Only a local session (tests, a laptop) without
the setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; a cluster deployment may raise the
# partition count and file split size to fit its executors.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

ROWS_A_TASK = 150_000


def build_session(master: str | None = None, app: str = "cograph",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the library's settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  When unset on a local master a
    private folder is created and registered; on a cluster the setting is
    required, since a machine-local folder would not survive a lost executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="cograph-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def checkpoint(df):
    """Reliable checkpoint of ``df`` into the shared folder: cuts lineage and
    survives the loss of the executor that computed it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str, run: str | None = None) -> str:
    """Folder under the shared folder for one run of a job (a new one unless ``run``)."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{name}/{run or uuid.uuid4().hex}"


def saved(df, name: str):
    """``df`` written to a new folder under the shared one and read again.

    For loops of many rounds: a checkpoint keeps the estimated size of its plan,
    and that estimate multiplies with every join until planning itself is slow.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(table) -> int | None:
    """In how many tasks to group or join the rows of a stored ``table``, so that the
    memory of one task doesn't grow with it.  None if the session's own number will do."""
    spark, rows = table.sparkSession, table.count()
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return None if rows <= usual * ROWS_A_TASK else 1 + rows // ROWS_A_TASK


def dealt(df, tasks: int | None, *keys: str):
    """``df`` with rows of equal ``keys`` together, in ``tasks`` tasks; as it is for None."""
    return df if tasks is None else df.repartition(tasks, *keys)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
