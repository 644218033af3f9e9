"""Outputs of numbered batches, each of which counts once.

Nothing is deleted or replaced: each attempt at a batch writes into its own folder, then creates a commit
marker for the batch (create-if-absent, so only one attempt can commit). A batch replayed after a failure
finds its marker and does nothing; readers read committed attempts only, so a half-written one is never seen.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from placeworks.session import no_rows


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


class BatchOutputs:
    """Committed per-batch outputs below ``base``: ``attempts/<batch>-<attempt>/<name>`` plus a
    marker ``commits/<batch>`` that names the one attempt of each batch that committed."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self.fs = self._path(self.base).getFileSystem(spark._jsc.hadoopConfiguration())

    def _committed_attempt(self, batch_id: int) -> str | None:
        """The attempt named in the batch's marker; an empty marker was left by an attempt that broke off."""
        marker = self._path(f"{self.base}/commits/{batch_id}")
        if not self.fs.exists(marker):
            return None
        return self.spark.read.text(marker.toString()).first()[0] if self.fs.getFileStatus(marker).getLen() else None

    def names(self) -> list[str]:
        """What lies in the folder itself."""
        folder = self._path(self.base)
        return [f.getPath().getName() for f in self.fs.listStatus(folder)] if self.fs.exists(folder) else []

    def commits(self) -> list[str]:
        """The attempts that count, by batch; one read for all markers."""
        folder = f"{self.base}/commits"
        if not self.fs.exists(self._path(folder)):
            return []
        return sorted((r[0] for r in self.spark.read.text(folder).collect()), key=lambda a: int(a.partition("-")[0]))

    def last(self) -> int:
        """The greatest committed batch, or -1."""
        return max((int(a.partition("-")[0]) for a in self.commits()), default=-1)

    def parts(self, column: str) -> list[tuple[int, int, str]]:
        """(batch, part, folder) of committed tables that were written in parts by ``column``, by batch."""
        counts = {a: int(a.partition("-")[0]) for a in self.commits()}
        found = self.fs.globStatus(self._path(f"{self.base}/attempts/*/*/{column}=*")) or []
        paths = [f.getPath() for f in found]
        return sorted((counts[attempt], int(p.getName().partition("=")[2]), p.toString())
                      for p in paths if (attempt := p.getParent().getParent().getName()) in counts)

    def committed(self, batch_id: int) -> bool:
        return self._committed_attempt(batch_id) is not None

    def new_attempt(self, batch_id: int) -> str:
        return f"{batch_id}-{uuid.uuid4().hex[:12]}"

    def path(self, attempt: str, name: str) -> str:
        return f"{self.base}/attempts/{attempt}/{name}"

    def commit(self, attempt: str) -> bool:
        """Create the batch's marker with the attempt in it; False when another attempt committed first."""
        batch_id = int(attempt.partition("-")[0])
        marker = self._path(f"{self.base}/commits/{batch_id}")
        try:
            out = self.fs.create(marker, False)
        except Py4JJavaError:  # it exists
            if self.committed(batch_id):
                return False
            out = self.fs.create(marker, True)
        out.write(bytearray(attempt.encode()))
        out.close()
        return True

    def read(self, name: str, schema) -> DataFrame:
        paths = [self.path(attempt, name) for attempt in self.commits()]
        paths = [p for p in paths if _exists(self.spark, p)]
        if not paths:
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)
