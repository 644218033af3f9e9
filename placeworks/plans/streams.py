"""Incremental jobs over the listing tables: per-stage ledger runs and the review dedupe stream."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from placeworks.session import new_run_dir
from placeworks.sources.tables import Tables
from placeworks.streaming import incremental as inc


def incremental_stage_run(spark: SparkSession, data_dir: str, stages: tuple[str, ...] = ("features", "faq", "geocode"),
                          root: str | None = None) -> DataFrame:
    """Run each enrichment stage over the source keys its ledger has not seen; return the
    ledger rows appended (stage, key, status, reason)."""
    t = Tables(spark, data_dir)
    root = root or new_run_dir(spark, "incremental_stage_run")

    def run(stage: str) -> DataFrame:
        rows = inc.incremental_stage_run(spark, t.path(inc.STAGE_SOURCES[stage]), stage, t.run_ledger, root)
        return rows.select("stage", "key", "status", "reason")

    # Stages share neither input nor output, so one fills the cluster while another waits for its last tasks.
    with ThreadPoolExecutor(len(stages)) as pool:
        return reduce(DataFrame.unionByName, pool.map(run, stages))


def faq_ledger_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The FAQ stage alone: the ledger rows it appended for keys its ledger had not seen."""
    return incremental_stage_run(spark, data_dir, ("faq",), root)


def review_stream_dedupe(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Consume the review feed as a stream and return one row per review, earliest capture first."""
    root = root or new_run_dir(spark, "review_stream_dedupe")
    return inc.review_stream_dedupe(spark, Tables(spark, data_dir).path("review_feed"), root)
