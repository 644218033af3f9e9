"""Session construction and the shared work folder.

Jobs that persist intermediate results (run outputs, ledgers, streaming
checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; a local
session without one gets a fresh private folder, so that tests and
single-machine runs work without configuration.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "placeworks",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, or a fresh private folder where it is unset.

    Every executor must reach the folder, so a cluster without the setting is refused.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="placeworks-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def shared_store(spark: SparkSession, name: str) -> str:
    """The folder of what runs keep for each other, also across sessions if the cluster names a shared folder."""
    return f"{spark.conf.get('spark.checkpoint.dir', None) or work_root(spark)}".rstrip("/") + f"/kept/{name}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """The path of a fresh folder for one job run; whatever writes there first creates it."""
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table at ``path`` and read it back.

    Later steps read the table instead of repeating its plan, also after an executor is lost.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that Spark knows to be small, unlike one made from a list."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder, computing it once.

    A reliable checkpoint recomputes its input when writing unless the input
    is persisted, so it is persisted for the duration of the checkpoint.
    """
    work_root(df.sparkSession)
    kept = df.persist()
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
