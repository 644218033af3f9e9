"""Tables kept as whole versions ``v=<n>`` in one folder: a new version replaces the last one for readers,
and a write that breaks off leaves it in place."""

from __future__ import annotations

from pyspark.sql import SparkSession


def table_versions(spark: SparkSession, path: str) -> tuple[str | None, str]:
    """(folder of the latest complete version or None, folder for the next one)."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    base = to_path(path)
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(base)] if fs.exists(base) else []
    taken = [int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit()]
    complete = [n for n in taken if fs.exists(to_path(f"{path}/v={n}/_SUCCESS"))]
    # A version left by a failed write is skipped, never overwritten.
    return (f"{path}/v={max(complete)}" if complete else None), f"{path}/v={max(taken, default=-1) + 1}"
