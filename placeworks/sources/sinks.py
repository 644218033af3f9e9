"""Run outputs: published tables and the append-only run ledger.

A :class:`RunSink` owns one folder.  Tables are written with Spark's output
commit protocol, so a retried task or a lost executor never leaves partial
files behind; ledger rows are appended as new files and never rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeworks.session import new_run_dir
from placeworks.sources.tables import LEDGER_SCHEMA


def ledger_rows(keys: DataFrame, stage: str, ok: Column, reason: Column, run_id: int,
                key_col: str = "key") -> DataFrame:
    """Shape outcomes as ledger rows: one per key, ``success`` when ``ok`` else ``failed``."""
    return keys.select(
        F.lit(stage).alias("stage"),
        F.col(key_col).cast("string").alias("key"),
        F.when(ok, F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        F.when(ok, F.lit(None).cast("string")).otherwise(reason.cast("string")).alias("reason"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.localtimestamp().cast("timestamp_ntz").alias("written_at"),
    )


def route_outcomes(df: DataFrame, ok: Column, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split results into the success rows and the failed rows (with a ``reason``): every row
    lands in exactly one of the two."""
    judged = df.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    success = judged.filter(F.col("_ok")).drop("_ok")
    failed = judged.filter(~F.col("_ok")).drop("_ok").withColumn("reason", reason.cast("string"))
    return success, failed


class RunSink:
    """Where one run writes its tables and ledger rows."""

    def __init__(self, spark: SparkSession, root: str, run_id: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id if run_id is not None else uuid.uuid4().int >> 65

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "RunSink":
        return cls(spark, new_run_dir(spark, job))

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    def write_table(self, name: str, df: DataFrame, mode: str = "errorifexists",
                    partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` of this run; an existing table is never replaced."""
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_path(name))
        # Read back with the written schema, so partition columns keep their types.
        return self.spark.read.schema(df.schema).parquet(self.table_path(name)).select(df.columns)

    def append_ledger(self, rows: DataFrame) -> DataFrame:
        rows.select([F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields]) \
            .write.mode("append").partitionBy("stage").parquet(self.ledger_path)
        return self.read_ledger()

    def read_ledger(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path) \
            .select([f.name for f in LEDGER_SCHEMA.fields])
