"""Incremental runs over new files, restartable and exactly-once per key.

Both jobs read their source with the file stream source and
``trigger(availableNow=True)``: every run consumes whatever files arrived
since the last one and stops.  Progress (which files were consumed) lives in a checkpoint folder below the
shared checkpoint directory, so a stopped run resumes where it left off.

Micro-batches only put their rows into buckets by key. When all new files are in, one step works on the
buckets that they touched, so the number of micro-batches doesn't matter. Each step commits once under the
number of the last batch it covers; a run that broke off repeats it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeworks.operators.keys import earliest_by, valid_key_filter
from placeworks.operators.ledger import pending_work
from placeworks.session import stored
from placeworks.sources.batches import BatchOutputs
from placeworks.sources.buckets import BucketTable
from placeworks.sources.sinks import ledger_rows
from placeworks.sources.tables import LEDGER_SCHEMA, SCHEMAS

STAGE_SOURCES = {"features": "about_items", "faq": "faq_blocks", "geocode": "geo_components"}
STAGE_REASONS = {"features": "no features", "faq": "no answered question", "geocode": "no admin data"}
DEDUPE_COLUMNS = ["review_id", "code", "page_no", "pos", "review_text", "relative_date", "fetched_at"]


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single file becomes a one-file glob."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        return path[:-1] + f"[{path[-1]}]"
    return path


def stage_output(stage: str, rows: DataFrame) -> DataFrame:
    """The stage's run job applied to the given source rows."""
    from placeworks.plans.places import faq_table, features_table, geocode_locations
    if stage == "features":
        return features_table(rows)
    if stage == "faq":
        return faq_table(rows)
    if stage == "geocode":
        return geocode_locations(rows)
    raise ValueError(f"unknown stage {stage!r}; expected one of {sorted(STAGE_SOURCES)}")


def _collect_files(spark: SparkSession, source_path: str, schema: T.StructType, arrived: BucketTable, checkpoint: str,
                   max_files_per_trigger: int | None) -> None:
    """Put the rows of all new files into buckets and stop."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(stream_path(source_path)).writeStream
             .foreachBatch(lambda batch, number: arrived.add(batch, number) and None)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def incremental_stage_run(spark: SparkSession, source_path: str, stage: str, base_ledger: DataFrame,
                          root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply ``stage`` to keys of new source files that no ledger row names yet.

    Appends one ledger row per new key (success when the stage gives it output) and the stage output below
    ``root``; returns the ledger rows appended so far. A key's rows may lie in several files, so it is judged on
    all that arrived; only the buckets of new keys are read for that, once a run.
    """
    source, base = SCHEMAS[STAGE_SOURCES[stage]], f"{root}/stage={stage}"
    arrived = BucketTable(spark, f"{base}/arrived", source, ["code"])
    _collect_files(spark, source_path, source, arrived, f"{root}/checkpoint/stage={stage}", max_files_per_trigger)
    outputs = BatchOutputs(spark, base)
    judged, last = outputs.last(), arrived.outputs.last()
    if last > judged:
        attempt = outputs.new_attempt(last)
        known = base_ledger.unionByName(outputs.read("ledger", LEDGER_SCHEMA))
        new = valid_key_filter(arrived.added(after=judged)).select("code").distinct()
        keys = stored(pending_work(new, known, stage), outputs.path(attempt, "keys"))
        rows = arrived.added(arrived.touched(keys)).join(keys, "code", "left_semi").select(source.names)
        out = stored(stage_output(stage, rows), outputs.path(attempt, "output"))
        done = keys.join(out.select("code").distinct().withColumn("_ok", F.lit(True)), "code", "left")
        ledger_rows(done, stage, F.coalesce(F.col("_ok"), F.lit(False)), F.lit(STAGE_REASONS[stage]), last,
                    key_col="code").write.parquet(outputs.path(attempt, "ledger"))
        outputs.commit(attempt)
    return outputs.read("ledger", LEDGER_SCHEMA)


def review_stream_dedupe(spark: SparkSession, source_path: str, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain one row per review id, its earliest capture winning even when it arrives late.

    Each run merges what arrived since the last one, and rewrites only the buckets of these reviews. No review
    text is held in streaming state.
    """
    schema = T.StructType([SCHEMAS["review_feed"][c] for c in DEDUPE_COLUMNS])
    arrived = BucketTable(spark, f"{root}/arrived", schema, ["review_id"])
    _collect_files(spark, source_path, schema, arrived, f"{root}/checkpoint", max_files_per_trigger)
    reviews = BucketTable(spark, f"{root}/reviews", schema, ["review_id"])
    merged, last = reviews.outputs.last(), arrived.outputs.last()
    if last > merged:
        reviews.merge(arrived.added(after=merged), lambda rows: earliest_by(rows, ["review_id"]), last)
    return reviews.current()
