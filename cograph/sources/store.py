"""Parquet tables written so that a stopped job leaves nothing half done.

A table is written to a staging folder beside its target and renamed into
place only after Spark's commit succeeded, so readers see either the whole
table or none.  A table updated "in place" (an upsert) is kept as numbered
versions: every update writes the next version the same way and readers
take the newest complete one; rerunning an update after a stop simply writes
that version again.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed table (its ``_SUCCESS`` marker)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p.suffix("/_SUCCESS")))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, new: bool = False) -> str:
    """Write ``df`` as Parquet at ``path`` atomically; an existing table is kept,
    or raises an error if the table has to be ``new``.  What a stopped write left
    without its success marker is set aside under another name.

    Returns the path.  Call sites that want to replace a table write a new
    version with ``write_version`` instead.
    """
    spark = df.sparkSession
    if exists(spark, path):
        if new:
            raise RuntimeError(f"{path} has been written meanwhile: read the newest version and try again")
        return path
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    fs, target = _fs(spark, path)
    _, src = _fs(spark, staging)
    parent = target.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(target) and not exists(spark, path):
        fs.rename(target, target.suffix(f".unfinished-{uuid.uuid4().hex}"))
    if fs.exists(target) or not fs.rename(src, target):
        if exists(spark, path) and not new:
            fs.delete(src, True)
            return path
        raise RuntimeError(f"could not move {staging} to {path}")
    return path


def move_into_place(spark: SparkSession, staging: str, path: str) -> None:
    """Rename a complete ``staging`` folder to ``path``, unless another run was first."""
    fs, target = _fs(spark, path)
    _, source = _fs(spark, staging)
    fs.mkdirs(target.getParent())
    if not fs.exists(target) and fs.rename(source, target):
        return
    if not fs.exists(target):
        raise RuntimeError(f"could not move {staging} to {path}")


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def _version_path(table_dir: str, n: int) -> str:
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{n:08d}"


def write_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of a versioned table."""
    have = versions(df.sparkSession, table_dir)
    nxt = (have[-1] + 1) if have else 1
    return write_table(df, _version_path(table_dir, nxt), new=True)


def read_latest(spark: SparkSession, table_dir: str,
                schema: StructType | None = None) -> DataFrame | None:
    """The newest committed version of a versioned table, or None."""
    have = versions(spark, table_dir)
    if not have:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(_version_path(table_dir, have[-1]))


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short hash of the files behind ``paths`` (names, sizes, modification times)."""
    h = hashlib.sha1()
    for path in paths:
        fs, p = _fs(spark, path)
        for top in fs.globStatus(p) or []:
            files = fs.listFiles(top.getPath(), True)
            found = []
            while files.hasNext():
                status = files.next()
                found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
            h.update("\n".join(sorted(found)).encode())
    return h.hexdigest()[:16]
