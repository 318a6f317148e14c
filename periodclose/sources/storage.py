"""Stored tables that readers always see whole.

A table that is replaced as a whole lives in versions under one root:
``<root>/v=<id>/``.  A new version is written next to the old ones and becomes
current when Spark's job commit writes its ``_SUCCESS`` marker, so readers see
the old or the new table, never a partial or empty one.  Versions are never
deleted here; retention is the operator's decision.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def new_version_id() -> str:
    """Sortable by creation time, unique across concurrent writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders of ``root`` whose write committed, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(name[len(_VERSION_PREFIX):])
    return sorted(out)


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """Paths of the folders in ``root`` by name; none if it does not exist."""
    fs, p = _fs(spark, root)
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []


def current_version_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{versions[-1]}" if versions else None


def write_version(df: DataFrame, root: str, fmt: str = "parquet",
                  partition_by: tuple[str, ...] = (), options: dict | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and return its path."""
    path = f"{root.rstrip('/')}/{_VERSION_PREFIX}{new_version_id()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)
    return path


def read_current(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """The current version of the table at ``root``, or None if it has none."""
    path = current_version_path(spark, root)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a folder of its own.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="periodclose-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's stored tables and streaming checkpoints,
    under the shared checkpoint folder."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{new_version_id()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For an intermediate result that several branches of a job read: it is
    computed once, and a lost executor costs a re-read, not a recomputation
    from the sources.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    """Path without a file: scheme, for local reads in tests and tools."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = ["committed_versions", "current_version_path", "local_path", "materialize",
           "new_version_id", "path_exists", "read_current", "run_folder",
           "shared_folder", "subfolders", "write_version"]
