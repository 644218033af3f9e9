"""Near copies by MinHash with tensored banding, confirmed on full shingle sets.

Two small collections of hashes, each of two MinHash values, give a table key for every pair of one
hash from either: 6 x 6 tables of four values cost 24 MinHash values instead of 144. Texts of Jaccard
similarity s share a table with probability (1 - (1 - s^2)^6)^2: 0.9991 at 0.85, 0.996 at 0.8.

Texts with equal shingle sets form one class, and only classes are compared. In each table, every class
is paired with its bucket's first; pairs that a sketch of the sets finds alike join their classes into
families. Where a bucket holds classes unlike its first, such as a page and its copy among longer pages that
quote it, the sketches of all that aren't close to the first are compared with each other.

Full sets are compared within a family. Only components are asked for, so its texts are dealt into blocks, each
with the family's first text; what reaches the first within its block is settled. The rest, usually little, is
compared with the whole family. So a family of near copies costs in proportion to its size, no link that matters
is lost, and a bucket or family of any size is neither cut short nor spelled out in pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeworks.llm.forest import components
from placeworks.llm.shingles import mix, shingle_sets
from placeworks.operators.graph import connected_components
from placeworks.session import new_run_dir, stored

SHINGLE_WORDS = 5
COLLECTION = 6
BINS = 64
#: Share of equal bins from which two texts are of one family; links have at least 0.8.
ALIKE = 0.5
#: The same where two texts are compared directly, not by way of a third one.
DIRECTLY_ALIKE = 0.6
BLOCK_DOCUMENTS = 128
BLOCK_SKETCHES = 1024
_SLICE = 1 << 14
_COLUMNS = 1 << 13
_FACTORS = mix(np.arange(1, 4 * COLLECTION + 1, dtype=np.uint64)) | np.uint64(1)
_BIN_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(58)


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    parts = [(shingles[i:i + _SLICE] * _FACTORS[:, None]).min(axis=1) for i in range(0, len(shingles), _SLICE)]
    pairs = np.min(parts, axis=0).reshape(-1, 2)
    return mix(pairs[:, 0] * _FACTORS[0] + pairs[:, 1])


def _bins(shingles: np.ndarray) -> bytes:
    """The smallest shingle in each of 64 equal ranges, as 16 bits; 0 where there is none."""
    first = np.searchsorted(shingles, _BIN_STARTS)
    value = shingles[np.minimum(first, len(shingles) - 1)]
    held = (value >> np.uint64(58)) == np.arange(BINS, dtype=np.uint64)
    return np.where(held, value & np.uint64(0xFFFF) | np.uint64(1), 0).astype("<u2").tobytes()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, halves, bins = [], [], [], []
        for shingles in shingle_sets(batch["text"], SHINGLE_WORDS):
            full = len(shingles) > 0
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if full else None)
            halves.append(_min_hashes(shingles).view(np.int64) if full else None)
            bins.append(_bins(shingles) if full else None)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()), "halves": pa.array(halves, pa.list_(pa.int64())),
            "bins": pa.array(bins, pa.binary())})


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u2").reshape(-1, BINS) for c in ("bins_a", "bins_b"))
        share = ((a == b) & (a > 0)).sum(axis=1) / ((a > 0) | (b > 0)).sum(axis=1)
        # What is closer to a than this can't be directly alike to a text that is unlike a.
        apart = share < ALIKE + 1 - DIRECTLY_ALIKE
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], batch["keys"], pa.array(share >= ALIKE), pa.array(apart)],
                                         ["a", "b", "keys", "alike", "apart"])


def _link_sketches(table: pa.Table) -> pa.Table:
    """Links among some sketches, as edges to each component's smallest id."""
    ids = table["id"].to_numpy()
    bins = np.frombuffer(b"".join(table["bins"].to_pylist()), "<u2").reshape(-1, BINS)
    same, either = np.zeros((2, len(ids), len(ids)), np.uint8)
    for column in bins.T:
        held = column > 0
        same += (column[:, None] == column) & held
        either += held[:, None] | held
    linked = same >= np.float32(DIRECTLY_ALIKE) * either
    np.fill_diagonal(linked, True)
    return pa.table({"a": components(linked, ids), "b": ids})


def _links_beside_first(apart: DataFrame, classes: DataFrame, run_dir: str) -> DataFrame:
    """Links (a, b) among the classes (key, id, alike) that aren't close to their bucket's first."""
    busy = apart.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"),
                                    F.count_if(~F.col("alike")).alias("unlike")).filter("n > 1 AND unlike > 0")
    # Buckets of different tables that hold the same classes are compared once.
    busy = busy.groupBy("n", "members").agg(F.min("key").alias("key"))
    busy = stored(busy.select("key", F.ceil(F.col("n") / BLOCK_SKETCHES).alias("blocks")), f"{run_dir}/busy")
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    cells = apart.join(busy, "key").join(classes.select("id", "bins"), "id") \
        .select("key", "id", "bins", block.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")) \
        .select("key", "id", "bins", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    links = cells.groupBy("key", "i", "j").applyInArrow(lambda t: _link_sketches(t.select(["id", "bins"])), "a long, b long")
    return links.filter("a < b")


def _families(classes: DataFrame, run_dir: str) -> DataFrame:
    """(node, root) of the classes that may be near another one."""
    keys = F.array(*[F.xxhash64(F.lit(COLLECTION * i + j), F.get("halves", F.lit(i)), F.get("halves", F.lit(COLLECTION + j)))
                     for i in range(COLLECTION) for j in range(COLLECTION)])
    rows = classes.select("id", F.explode(keys).alias("key"))
    buckets = rows.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    buckets = stored(buckets.filter("first < last").select("key", "first"), f"{run_dir}/buckets")
    pairs = rows.join(buckets, "key").filter("id > first").groupBy(F.col("first").alias("a"), F.col("id").alias("b"))
    pairs = stored(pairs.agg(F.collect_list("key").alias("keys")), f"{run_dir}/pairs")
    of_a = classes.select(F.col("id").alias("a"), F.col("bins").alias("bins_a"))
    of_b = classes.select(F.col("id").alias("b"), F.col("bins").alias("bins_b"))
    compared = stored(pairs.join(of_a, "a").join(of_b, "b").mapInArrow(
        _alike, "a long, b long, keys array<long>, alike boolean, apart boolean"), f"{run_dir}/compared")
    apart = compared.filter("apart").select(F.explode("keys").alias("key"), F.col("b").alias("id"), "alike")
    return connected_components(compared.filter("alike").select("a", "b").unionByName(_links_beside_first(apart, classes, run_dir)))


def _compare(table: pa.Table, percent: int) -> pa.Table:
    """Links of at least ``percent`` similarity among some texts, as edges to each component's smallest id."""
    ids = table["id"].to_numpy()
    sets = list(shingle_sets(table["text"].combine_chunks(), SHINGLE_WORDS))
    size = np.array([len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(ids)), size), held[column] > 1
    number = np.cumsum(held > 1) - 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(ids), len(ids)))
    for at in range(0, int((held > 1).sum()), _COLUMNS):
        part = slice(*np.searchsorted(column, [at, at + _COLUMNS]))
        has = np.zeros((len(ids), _COLUMNS), np.float32)
        has[row[part], column[part] - at] = 1
        common += has @ has.T
    linked = 100 * common >= percent * (size[:, None] + size - common)
    np.fill_diagonal(linked, True)
    return pa.table({"a": components(linked, ids), "b": ids, "root": table["root"], "blocks": table["blocks"]})


def _links_in_families(texts: DataFrame, percent: int, run_dir: str) -> DataFrame:
    """Links (a, b) that join the same of the ``texts`` (id, text, root, blocks) as all links within each family do."""
    def compared(cells: DataFrame, name: str) -> DataFrame:
        links = cells.select("id", "text", "root", "blocks", "cell.*").groupBy("root", "i", "j").applyInArrow(
            lambda t: _compare(t, percent), "a long, b long, root long, blocks long")
        return stored(links, f"{run_dir}/{name}")

    numbers = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    cell = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    block, part = (F.pmod(F.xxhash64("id"), F.col(n)) for n in ("blocks", "parts"))
    alone = F.lit(0).cast("long")
    own = F.when(F.col("id") == F.col("root"), numbers("blocks")).otherwise(F.array(block))
    links = compared(texts.withColumn("cell", F.explode(F.transform(own, lambda i: cell(i, alone)))), "links")
    loose = links.filter("blocks > 1 AND a > root").select("root", F.col("b").alias("id")).distinct()
    loose = stored(loose, f"{run_dir}/loose")
    if loose.isEmpty():
        return links.select("a", "b")
    parts = loose.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("parts"))
    members = texts.join(parts, "root").join(loose.select("id", F.lit(True).alias("loose")), "id", "left")
    as_member = F.transform(numbers("parts"), lambda i: cell(i, block))
    as_loose = F.when(F.col("loose"), F.transform(numbers("blocks"), lambda j: cell(part, j)))
    cells = F.array_distinct(F.concat(as_member, F.coalesce(as_loose, F.slice(as_member, 1, 0))))
    return links.unionByName(compared(members.withColumn("cell", F.explode(cells)), "links_of_loose")).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Link the ``docs`` (doc_id, text) whose sets of 5-word shingles have a Jaccard index of ``percent`` or more.

    Returns a row per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id that links
    reach, itself included) and kept (doc_id = component_id). A text of fewer words has one shingle; a
    null text or one without words has none and links with nothing, as do rows without an id. Texts that
    share an id count as one document. An empty table gives no rows.
    """
    run_dir = new_run_dir(docs.sparkSession, "near-dedup")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    signed = stored(texts.mapInArrow(_sign, "doc_id long, text_hash long, n_shingles long, digest binary, "
                                            "halves array<long>, bins binary"), f"{run_dir}/signed")
    first = signed.filter("doc_id IS NOT NULL AND digest IS NOT NULL").groupBy("digest") \
        .agg(F.min(F.struct("doc_id", "text_hash", "halves", "bins")).alias("c"))
    classes = stored(first.select("digest", F.col("c.doc_id").alias("id"), "c.text_hash", "c.halves", "c.bins"),
                     f"{run_dir}/classes")
    families = _families(classes, run_dir)
    sizes = families.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("blocks"))
    sizes = stored(sizes, f"{run_dir}/family_sizes")
    members = families.join(sizes, "root").join(classes.select(F.col("id").alias("node"), "text_hash"), "node")
    related = texts.join(members.withColumnRenamed("node", "doc_id"), ["doc_id", "text_hash"]) \
        .select(F.col("doc_id").alias("id"), "text", "root", "blocks")
    links = _links_in_families(related, percent, run_dir)
    roots = connected_components(links)
    classes = classes.select("digest", "id").join(roots, F.col("id") == F.col("node"), "left") \
        .select("digest", F.coalesce("root", "id").alias("component"))
    classes = stored(classes, f"{run_dir}/components")
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
