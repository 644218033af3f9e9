"""The operators applied to the tables below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeworks.llm import (chat, exact_dedup, fill_middle, line_dedup, mixing, near_dedup, packing, quality, token_files,
                            url_rules, vector_dedup, warc, whitening)

#: Source weights repeat in this order over the sources by code point.
SOURCE_WEIGHTS = [3, 1, 2]
HOST_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
              ("allow", "org", "/fr/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's capture as the merged index over freshly written archives tells it."""
    return warc.archive_pages(_table(spark, data_dir, "pages"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on every page's url, by host rules and then by words in the address."""
    rules = url_rules.host_rules(spark, HOST_RULES).unionByName(url_rules.word_rules(spark))
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), rules)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), keep_ids=False).drop("ids")


def source_mix(docs: DataFrame, *carried: str) -> DataFrame:
    """Mix documents (doc_id, source, text) to 150 % of their words, sources weighing 3, 1, 2 in turn."""
    sized = docs.select("doc_id", *carried, "source", "text", mixing.word_count(F.col("text")).alias("size"))
    weighed = sized.withColumn("quality", mixing.plain_text_weight(F.col("text"), F.col("size"))).drop("text")
    weight = F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), F.col("source_rank") % len(SOURCE_WEIGHTS))
    return mixing.mix_sources(weighed, weight, carried=carried)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return source_mix(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids as read back from token files."""
    return token_files.encode_and_read_back(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by a model that never saw the held-out fifth of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.train(docs, labels, ~held_out)
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= quality.REJECT_BELOW).cast("int").alias("predicted"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near copies of every embedding within its label, at a cosine of 0.98."""
    return vector_dedup.near_vectors(_table(spark, data_dir, "embeddings"))


def repeated_runs_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds already."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_runs(docs)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near copies of every document, at a similarity of 0.85."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), 85)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact copies of every document, but for the case of letters."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one per row."""
    white = whitening.whiten(_table(spark, data_dir, "embeddings"))
    value = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value")
    return white.select("vec_id", "n", "deviation", "identity_error", value).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold when they are read back."""
    return chat.conversation_digests(chat.format_conversations(turns))


def filled_in_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is laid out for filling in its middle, and whether that can be undone."""
    done = fill_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(fill_middle.restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"))
