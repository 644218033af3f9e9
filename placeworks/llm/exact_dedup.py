"""Exact copies by radix partitioning from the first byte on.

Texts are split into groups by their leading bytes, each group by the bytes that follow, and so on,
until a group is a single text or its texts have ended. Texts that end together after agreeing in every
byte are equal, so no digest decides. The runs of bytes that are compared grow from round to round,
which keeps the rounds few; texts that differ from all others drop out in the first ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeworks.session import new_run_dir, stored

FIRST_BYTES, GROWTH, MOST_BYTES = 64, 16, 1 << 20


def _normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lowered = pc.ascii_lower(batch["text"].fill_null("")).cast(pa.binary())
        digests = [hashlib.sha256(text.as_buffer()).hexdigest() for text in lowered]
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "rest": lowered, "text_sha256": digests})


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the ``docs`` (doc_id, text) whose texts are equal but for the case of A-Z.

    Returns a row per row of ``docs``: doc_id, keep_id (the group's largest doc_id, whose row stays),
    group_size, kept, text_sha256 (of the text with a-z for A-Z). A null text counts as empty. Of rows
    that share the largest id one is kept. An empty table gives no rows.
    """
    run_dir = new_run_dir(docs.sparkSession, "exact-dedup")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(_normalize, "doc_id long, rest binary, text_sha256 string")
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), f"{run_dir}/texts")
    open_rows = texts.select("row", "doc_id", F.lit(0).cast("long").alias("group"), "rest")
    found = texts.select("row", F.lit(0).cast("long").alias("keep_row"), F.col("doc_id").alias("keep_id"),
                         F.lit(0).cast("long").alias("group_size")).limit(0)
    depth, width = 0, FIRST_BYTES
    while not open_rows.isEmpty():
        cut = open_rows.withColumn("head", F.substring("rest", 1, width)) \
            .withColumn("ended", F.octet_length("rest") <= width)
        groups = cut.groupBy("group", "head", "ended").agg(
            F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row")).alias("last"))
        groups = stored(groups.filter("group_size > 1"), f"{run_dir}/groups_{depth}")
        # Always a merge join: the groups grow with the texts, so a broadcast would only suit small inputs.
        split = stored(cut.join(groups.hint("merge"), ["group", "head", "ended"]).select(
            "row", "doc_id", F.col("last.row").alias("group"), F.col("last.doc_id").alias("keep_id"), "group_size",
            "ended", F.expr(f"substring(rest, {width + 1})").alias("rest")), f"{run_dir}/split_{depth}")
        found = found.unionByName(split.filter("ended").select(
            "row", F.col("group").alias("keep_row"), "keep_id", "group_size"))
        open_rows = split.filter("NOT ended").select("row", "doc_id", "group", "rest")
        depth, width = depth + 1, min(width * GROWTH, MOST_BYTES)
    return texts.select("row", "doc_id", "text_sha256").join(found, "row", "left").select(
        "doc_id", F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")
