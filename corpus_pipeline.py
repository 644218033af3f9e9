"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before kept; the tables
beside ``documents`` are read below ``data_dir``. All but the last return the columns of ``documents``.

Columns that a stage doesn't use may have any name and come out unchanged. Null texts count as empty. Rows
may repeat, also with their id, or have none. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeworks.llm import line_dedup, mixing, near_dedup, packing, quality
from placeworks.llm.queries import source_mix
from placeworks.session import new_run_dir, stored


def _apart(docs: DataFrame, used: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Do ``work`` on documents whose columns, but for those ``used``, bear names that clash with none of its own."""
    names = {c: c if c in used else f"carried_{i}" for i, c in enumerate(docs.columns)}
    done = work(docs.select([F.col(f"`{c}`").alias(name) for c, name in names.items()]))
    return done.select([F.col(name).alias(c) for c, name in names.items()])


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number of their own, as ids may repeat or lack. Written, as new numbers may differ."""
    return stored(docs.withColumn("row", F.monotonically_increasing_id()), f"{new_run_dir(spark, 'numbered')}/documents")


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the line model rejects; it learns from the labelled ones.

    Without labels of both kinds all score alike. Equal texts score alike, so repeated rows stay or go together.
    """
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), F.lit(True))
    return _apart(docs, ["doc_id", "text"], lambda d: quality.score_quality(d, model).filter(F.col("score") >= quality.REJECT_BELOW))


def drop_repeated_runs(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of words that an earlier document holds; documents of which nothing is left go.

    Rows that repeat both id and text are one document, and rows without an id stay as they are.
    """
    def cut(d: DataFrame) -> DataFrame:
        done = line_dedup.remove_repeated_runs(d)
        done = done.filter((F.col("removed_lines") == 0) | (mixing.word_count(F.col("text")) > 0))
        return done.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in d.columns else done
    return _apart(docs, ["doc_id", "text", "n_chars"], cut)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, whatever their ids; texts without words stay."""
    def drop(d: DataFrame) -> DataFrame:
        numbered = _numbered(spark, d)
        copies = near_dedup.near_duplicates(numbered.select(F.col("row").alias("doc_id"), "text")).filter("NOT kept")
        return numbered.join(copies.select(F.col("doc_id").alias("row")), "row", "left_anti")
    return _apart(docs, ["text"], drop)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target size; documents stay whole.

    Texts without words have no size and go. Rows without an id are drawn by their text.
    """
    def repeat(d: DataFrame) -> DataFrame:
        numbered = _numbered(spark, d)
        drawn = numbered.withColumn("doc_id", F.coalesce("doc_id", F.xxhash64("text")))
        taken = source_mix(drawn, "row").filter("size > 0") \
            .select("row", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
        repeats = taken.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row")
        return numbered.join(repeats, "row")
    return _apart(docs, ["doc_id", "text", "source"], repeat)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill training sequences with lexically similar documents."""
    return packing.pack_documents(docs)


STAGES = [("quality classifier", keep_good_text), ("line dedup", drop_repeated_runs),
          ("MinHash near-dedup", drop_near_copies), ("mixing sources", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read by the next."""
    run_dir = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, data_dir), f"{run_dir}/stage_{number}")
    return docs
