"""Near-copy texts: MinHash over word 3-shingles with LSH banding.  With ``bands``
bands of ``rows`` hashes, a pair of Jaccard similarity s becomes a candidate
with probability 1 - (1 - s^rows)^bands; the defaults (10 x 4) catch pairs at
0.9 with probability > 0.9999 while pairs of unrelated texts almost never
collide.  Every candidate is then scored with its exact Jaccard index, so no
reported pair is below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeworks.functions.text import WS
from placeworks.session import cut_lineage, new_run_dir, stored

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SETS_AT_ONCE = 1024


def shingle_sets(docs: DataFrame, text_col: str = "review_text", min_words: int = 10, k: int = 3) -> DataFrame:
    """Distinct word k-shingles of each document with at least ``min_words`` words."""
    words = F.filter(F.split(F.lower(F.col(text_col)), f"(?U){WS}+", -1), lambda w: w != "")
    rows = docs.select("doc_id", words.alias("_w")).filter(F.size("_w") >= min_words)
    n = F.size("_w")
    shingles = F.transform(F.sequence(F.lit(0), n - k),
                           lambda i: F.concat_ws(" ", *[F.get(F.col("_w"), i + j) for j in range(k)]))
    return rows.select("doc_id", F.array_distinct(shingles).alias("shingles"))


def _bucket_keys(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """One key per band for each set of 64-bit hashes, from ``rows`` MinHash values and the band's number."""
    seeds = np.random.Generator(np.random.PCG64(1)).integers(0, 2**64, bands * rows, dtype=np.uint64)
    for batch in batches:
        for at in range(0, batch.num_rows, _SETS_AT_ONCE):
            part = batch.slice(at, _SETS_AT_ONCE)
            sets = part["hashes"]
            starts = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
            hashes = sets.flatten().to_numpy().view(np.uint64)
            keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sets), 1))
            for i, seed in enumerate(seeds):
                value = (hashes ^ seed) * _ODD
                least = np.minimum.reduceat((value ^ (value >> np.uint64(32))) * _ODD, starts)
                mixed = (keys[:, i // rows] ^ least) * _ODD
                keys[:, i // rows] = mixed ^ (mixed >> np.uint64(32))
            ends = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(ends, keys.view(np.int64).ravel())],
                                             ["doc_id", "buckets"])


def minhash_bands(shingles: DataFrame, bands: int = 10, rows: int = 4) -> DataFrame:
    """(doc_id, buckets) rows: one LSH bucket per band of ``rows`` MinHash values; no rows are moved for it."""
    id_type = shingles.schema["doc_id"].dataType.simpleString()
    hashes = F.transform("shingles", lambda s: F.xxhash64(s)).alias("hashes")
    return shingles.filter(F.size("shingles") > 0).select("doc_id", hashes).mapInArrow(
        lambda b: _bucket_keys(b, bands, rows), f"doc_id {id_type}, buckets array<long>")


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(shingles: DataFrame, threshold: float = 0.7, bands: int = 10, rows: int = 4) -> DataFrame:
    """Pairs (a < b) of documents whose exact shingle Jaccard index is at least ``threshold``.

    Documents with equal shingle sets are represented by the smallest of them: only different sets are
    hashed and compared, and the pairs found are unfolded to all members at the end. What is known to be
    short is stored before it is joined, so that Spark need not shuffle all shingles to find a few of them.
    """
    run_dir = new_run_dir(shingles.sparkSession, "near-pairs")
    same = F.unhex(F.sha2(F.concat_ws("\n", F.array_sort("shingles")), 256))
    members = cut_lineage(shingles.select("doc_id", same.alias("_set"), "shingles"))
    copies = members.groupBy("_set").agg(F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    copies = stored(copies.select("_set", "_first"), f"{run_dir}/copies")
    others = members.join(copies, "_set").filter(F.col("doc_id") != F.col("_first")).select("doc_id")
    signed = stored(minhash_bands(members, bands, rows), f"{run_dir}/signed")
    buckets = signed.join(others, "doc_id", "left_anti").select("doc_id", F.explode("buckets").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("bucket")
    shared = stored(shared, f"{run_dir}/shared")
    buckets = stored(buckets.join(shared, "bucket"), f"{run_dir}/buckets")
    left, right = (buckets.select(F.col("doc_id").alias(name), "bucket") for name in ("doc_a", "doc_b"))
    cand = left.join(right, "bucket").filter(F.col("doc_a") < F.col("doc_b")).select("doc_a", "doc_b").distinct()
    cand = stored(cand, f"{run_dir}/candidates")
    compared = cand.select(F.col("doc_a").alias("doc_id")).union(cand.select("doc_b")).distinct()
    sets = stored(members.join(stored(compared, f"{run_dir}/compared"), "doc_id", "left_semi"), f"{run_dir}/sets")
    sa = sets.select(F.col("doc_id").alias("doc_a"), F.col("_set").alias("set_a"), F.col("shingles").alias("_sa"))
    sb = sets.select(F.col("doc_id").alias("doc_b"), F.col("_set").alias("set_b"), F.col("shingles").alias("_sb"))
    scored = cand.join(sa, "doc_a").join(sb, "doc_b").select(
        "set_a", "set_b", jaccard(F.col("_sa"), F.col("_sb")).alias("similarity")).filter(F.col("similarity") >= threshold)
    linked = stored(scored.unionByName(copies.select(F.col("_set").alias("set_a"), F.col("_set").alias("set_b"),
                                                     F.lit(1.0).alias("similarity"))), f"{run_dir}/linked")
    a = members.select(F.col("_set").alias("set_a"), F.col("doc_id").alias("_a"))
    b = members.select(F.col("_set").alias("set_b"), F.col("doc_id").alias("_b"))
    pairs = linked.join(a, "set_a").join(b, "set_b").filter((F.col("set_a") != F.col("set_b")) | (F.col("_a") < F.col("_b")))
    return pairs.select(F.least("_a", "_b").alias("doc_a"), F.greatest("_a", "_b").alias("doc_b"), "similarity")
