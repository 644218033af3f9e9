"""Mixing sources to target sizes by weighted sampling without replacement.

A source whose target is several times its size is taken whole so often, and the rest of the target
is sampled: each document draws an exponential key, divided by its quality weight, and documents are
taken in the order of their keys until the target is reached. The draw hashes the id, so reruns agree.

Prefix sums over a source are built from the totals of key ranges. Ranges are cut on the key's
logarithm, where no range holds more than about a hundredth of a source whatever the weights are, and
cut once more within each; only documents of one small range are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeworks.session import new_run_dir, stored

RANGES_PER_OCTAVE = 64


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to ``sources`` (source_size, source_weight): ``share`` of all sizes, dealt by weight.

    A target stops at ``most`` times its source's size; what is left over is dealt anew among the others.
    Sources are few, so one ordered pass over them finds the level at which all is dealt.
    """
    rising = Window.orderBy(most * F.col("source_size") / F.col("source_weight"), "source")
    everything = Window.partitionBy()
    full = most * F.col("source_size")
    spent = F.coalesce(F.sum(full).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("source_weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    budget = share * F.sum("source_size").over(everything)
    dealt = sources.withColumn("_level", (budget - spent) / weight_left)
    is_full = full <= F.col("_level") * F.col("source_weight")
    level = F.max(F.when(~is_full, F.col("_level"))).over(everything)
    return dealt.withColumn("target", F.when(is_full, full).otherwise(level * F.col("source_weight"))).drop("_level")


def _totals_before(totals: DataFrame, within: list[str], by: str, name: str) -> DataFrame:
    before = Window.partitionBy(*within).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn(name, F.coalesce(F.sum("total").over(before), F.lit(0))).drop("total")


def mix_sources(docs: DataFrame, source_weight: Column, share: float = 1.5, most: float = 2.0,
                seed: int = 0, carried: tuple[str, ...] = ()) -> DataFrame:
    """How many words of each of the ``docs`` (doc_id, source, size, quality) a mix takes.

    ``source_weight`` is computed from ``source_rank``, the source's place by code point from 0 on, null
    last. Returns doc_id, the ``carried`` columns, size, source_size, target and taken; taken counts repeats, and the document in
    which a target is reached gives a part. Null or negative sizes count as 0, a null quality as 1, and
    quality below 0.001 as 0.001. Empty documents are never taken. An empty table gives no rows.
    """
    run_dir = new_run_dir(docs.sparkSession, "mixing")
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    key = -F.log(draw) / F.greatest(F.coalesce("quality", F.lit(1.0)), F.lit(0.001))
    place = F.log2(key) * RANGES_PER_OCTAVE
    rows = docs.select(
        "doc_id", *carried, F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source"),
        F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("long").alias("size"), key.alias("key"),
        F.floor(place).alias("range"), F.floor((place - F.floor(place)) * RANGES_PER_OCTAVE).alias("part"))
    rows = stored(rows, f"{run_dir}/rows")

    parts = rows.groupBy("source", "range", "part").agg(F.sum("size").alias("total"))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("total"))
    parts = stored(_totals_before(parts, ["source", "range"], "part", "in_range"), f"{run_dir}/parts")
    ranges = stored(_totals_before(ranges, ["source"], "range", "in_source"), f"{run_dir}/ranges")

    rank = F.row_number().over(Window.orderBy(F.col("source") == "", "source")) - 1
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_rank", rank)
    sources = source_targets(sources.withColumn("source_weight", source_weight), share, most)
    sources = stored(sources.select("source", "source_size", "target"), f"{run_dir}/sources")

    in_part = Window.partitionBy("source", "range", "part").orderBy("key", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("in_part", F.coalesce(F.sum("size").over(in_part), F.lit(0))) \
        .join(parts, ["source", "range", "part"]).join(ranges, ["source", "range"]).join(sources, "source")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    before = F.col("in_source") + F.col("in_range") + F.col("in_part")
    sampled = F.greatest(F.least(rest - before, F.col("size")), F.lit(0))
    return placed.select("doc_id", *carried, "size", "source_size", "target", (epochs * F.col("size") + sampled).alias("taken"))


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space and control characters 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def plain_text_weight(text: Column, size: Column) -> Column:
    """A quality weight from 0.2 to 1 that falls with the number of symbol runs per word."""
    runs = F.coalesce(F.regexp_count(text, F.lit("[!#$%&*|]+")), F.lit(0))
    return 1 / (1 + 4 * F.least(F.coalesce(F.try_divide(runs, size), F.lit(0.0)), F.lit(1.0)))
