"""Parquet tables that are replaced atomically by writing whole new versions.

A table lives in a folder of version folders ``v=000001``, ``v=000002``, ...
plus a commit log ``_commits/000002.json`` per finished version. A version
counts only once its commit file exists, and that file is written after the
data is complete, so readers never see a half-written version and a failed
write leaves the previous version current. Nothing is deleted: old versions
stay until an operator's retention policy removes them.

All file access goes through Hadoop's FileSystem API, so the same code works
on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _child(spark: SparkSession, parent: str, name: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent + "/" + name)


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def commits(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed versions."""
    return [int(name[:-5]) for name in _list_names(spark, f"{root}/{COMMITS}") if name.endswith(".json")]


def read_text(spark: SparkSession, path: str) -> dict:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return json.loads("\n".join(lines))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, record: dict) -> None:
    """Create ``path`` with ``record`` as JSON; fails if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(json.dumps(record, sort_keys=True).encode("utf-8")))
    finally:
        out.close()


def current_version(spark: SparkSession, root: str) -> tuple[int | None, dict]:
    done = commits(spark, root)
    if not done:
        return None, {}
    v = max(done)
    return v, read_text(spark, f"{root}/{COMMITS}/{v:06d}.json")


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version:06d}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed version, or None when nothing was committed yet."""
    v, _ = current_version(spark, root)
    return None if v is None else spark.read.parquet(version_path(root, v))


def write_version(df: DataFrame, root: str, record: dict | None = None, partition_by=()) -> int:
    """Write ``df`` as a new version and commit it with ``record``; returns the version number.

    The number is one past every version folder seen, committed or not, so a
    version left half-written by a failed run is never reused.
    """
    spark = df.sparkSession
    seen = [int(n[2:]) for n in _list_names(spark, root) if n.startswith("v=")]
    seen += commits(spark, root)
    v = max(seen, default=0) + 1
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(root, v))
    write_text(spark, f"{root}/{COMMITS}/{v:06d}.json", dict(record or {}, version=v))
    return v
