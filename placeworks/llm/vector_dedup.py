"""Near copies among embeddings by product quantisation, with nothing lost on the way.

Unit vectors lie in coarse lists around fitted centres; a vector is stored as codes of its residual in
each subspace, with the length of what the codes miss. A vector probes every list in which a partner
could lie: one whose border with its own list is no further than the largest distance of a link. In a
list, table lookups give distances to the coded vectors; what the codes miss bounds their error, so
only pairs that can't be links are passed over, and the rest are decided by their cosine.

Equal vectors are compared once. Lists are worked on in blocks, which return each vector's number of
links and a spanning forest of them instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeworks.operators.graph import connected_components
from placeworks.session import new_run_dir, stored

#: Centres and codes are fitted on at most so many vectors.
SAMPLED_VECTORS = 20_000
MOST_LISTS = 4096
SUBSPACES, CODES, ROUNDS = 8, 64, 8
BLOCK_VECTORS = 512


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def _k_means(x: np.ndarray, k: int) -> np.ndarray:
    centres = x[np.random.Generator(np.random.PCG64(7)).permutation(len(x))[:k]]
    for _ in range(ROUNDS):
        own = _nearest(x, centres)
        held = np.bincount(own, minlength=len(centres))
        order = np.argsort(own, kind="stable")
        full = np.flatnonzero(held)
        sums = np.add.reduceat(x[order], (np.cumsum(held) - held)[full])
        centres[full] = sums / held[full, None]
    return centres


@dataclass
class Quantizer:
    """Centres of the coarse lists, and per subspace the dimensions it takes and its code vectors."""

    centres: np.ndarray
    parts: list[np.ndarray]
    codes: list[np.ndarray]

    @classmethod
    def fit(cls, x: np.ndarray, lists: int) -> Quantizer:
        centres = _k_means(x, lists)
        residual = x - centres[_nearest(x, centres)]
        parts = [p for p in np.array_split(np.arange(x.shape[1]), SUBSPACES) if len(p)]
        return cls(centres, parts, [_k_means(residual[:, p], CODES) for p in parts])

    def encode(self, x: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Residual codes, and the length of what they miss."""
        residual = x - self.centres[own]
        codes = np.stack([_nearest(residual[:, p], c) for p, c in zip(self.parts, self.codes)], axis=1)
        for s, (p, c) in enumerate(zip(self.parts, self.codes)):
            residual[:, p] -= c[codes[:, s]]
        return codes.astype(np.uint8), np.sqrt((residual**2).sum(axis=1))

    def probes(self, x: np.ndarray, own: np.ndarray, reach: float) -> np.ndarray:
        """Which lists may hold a vector within ``reach`` (vectors by lists)."""
        squares = (self.centres**2).sum(axis=1)
        distance = squares - 2 * x @ self.centres.T
        apart = np.sqrt(np.maximum(squares[own, None] + squares - 2 * self.centres[own] @ self.centres.T, 0))
        return distance - distance[np.arange(len(x)), own, None] <= 2 * reach * apart + 1e-9

    def distances(self, query: np.ndarray, own: int, codes: np.ndarray) -> np.ndarray:
        """Distances from queries to the coded vectors of one list, by table lookup."""
        residual, total = query - self.centres[own], np.zeros((len(query), len(codes)))
        for s, (p, c) in enumerate(zip(self.parts, self.codes)):
            q = residual[:, p]
            table = (q**2).sum(axis=1)[:, None] + (c**2).sum(axis=1) - 2 * q @ c.T
            total += table[:, codes[:, s]]
        return np.sqrt(np.maximum(total, 0))


def _unit(column: pa.Array) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x**2).sum(axis=1, keepdims=True))


def _assign(batches: Iterator[pa.RecordBatch], quantizer: Quantizer, reach: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _unit(batch["vector"])
        own = _nearest(x, quantizer.centres)
        lists = [np.flatnonzero(row).tolist() for row in quantizer.probes(x, own, reach)]
        yield pa.RecordBatch.from_arrays(
            [batch["label"], batch["id"], batch["n"], batch["vector"], pa.array(own), pa.array(lists, pa.list_(pa.int64()))],
            ["label", "id", "n", "vector", "own", "lists"])


def _link(table: pa.Table, quantizer: Quantizer, cosine: float, reach: float) -> pa.Table:
    """Link the queries of a block with the members of its list."""
    x, ids, n = _unit(table["vector"].combine_chunks()), table["id"].to_numpy(), table["n"].to_numpy()
    member = table["member"].to_numpy(zero_copy_only=False)
    held, asks = np.flatnonzero(member), np.flatnonzero(~member)
    own = table["list"][0].as_py()
    codes, missed = quantizer.encode(x[held], np.full(len(held), own))
    near = quantizer.distances(x[asks], own, codes) - missed <= reach
    linked = np.zeros(near.shape, bool)
    for row in np.flatnonzero(near.any(axis=1)).tolist():
        at = np.flatnonzero(near[row])
        linked[row, at] = x[held[at]] @ x[asks[row]] >= cosine
    linked &= ids[asks][:, None] != ids[held]
    links = linked @ n[held]
    label_asks, label_held = ids[asks], ids[held]
    most = np.iinfo(np.int64).max
    while linked.any():
        new_held = np.minimum(label_held, np.where(linked, label_asks[:, None], most).min(axis=0))
        new_asks = np.minimum(label_asks, np.where(linked, new_held, most).min(axis=1))
        if (new_held == label_held).all() and (new_asks == label_asks).all():
            break
        label_asks, label_held = new_asks, new_held
    return pa.table({"a": np.concatenate([ids[asks], ids[held]]), "b": np.concatenate([label_asks, label_held]),
                     "links": np.concatenate([links, np.zeros(len(held), np.int64)]).astype(np.int64)})


def _linked(classes: DataFrame, total: int, cosine: float, run_dir: str) -> DataFrame:
    """Links and component of each class (label, id, n, vector) of equal vectors; all vectors are of one length."""
    sample = classes.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLED_VECTORS).toArrow()
    lists = min(MOST_LISTS, max(1, int(total**0.5) // 4))
    quantizer = Quantizer.fit(_unit(sample["vector"].combine_chunks()), lists)
    reach = (2 - 2 * cosine)**0.5 + 1e-6

    kept = "label string, id long, n long, vector array<double>, own long, lists array<long>"
    known = classes.filter("id IS NOT NULL")
    assigned = stored(known.mapInArrow(lambda b: _assign(b, quantizer, reach), kept), f"{run_dir}/assigned")
    asks = assigned.select("label", F.explode("lists").alias("list"), "id", "n", "vector", F.lit(False).alias("member"))
    members = assigned.select("label", F.col("own").alias("list"), "id", "n", "vector", F.lit(True).alias("member"))
    both = asks.unionByName(members)
    blocks = stored(both.groupBy("label", "list").agg(*[
        F.greatest(F.ceil(F.count(F.when(F.col("member") == m, 1)) / BLOCK_VECTORS), F.lit(1)).alias(c)
        for m, c in ((False, "ask_blocks"), (True, "member_blocks"))]), f"{run_dir}/blocks")
    spread = lambda c: F.sequence(F.lit(0).cast("long"), F.col(c) - 1)
    block = lambda c: F.array(F.pmod(F.xxhash64("id"), F.col(c)))
    cells = both.join(blocks, ["label", "list"]) \
        .withColumn("i", F.explode(F.when(F.col("member"), spread("ask_blocks")).otherwise(block("ask_blocks")))) \
        .withColumn("j", F.explode(F.when(F.col("member"), block("member_blocks")).otherwise(spread("member_blocks"))))
    links = cells.select("label", "list", "i", "j", "id", "n", "vector", "member").groupBy("label", "list", "i", "j") \
        .applyInArrow(lambda t: _link(t, quantizer, cosine, reach), "a long, b long, links long")
    links = stored(links, f"{run_dir}/links")
    roots = connected_components(links.select("a", "b"))
    counted = links.groupBy("a").agg(F.sum("links").alias("links"))
    known = known.join(counted, F.col("id") == F.col("a")).join(roots, F.col("id") == F.col("node"), "left").select(
        "label", "vector", (F.col("links") + F.col("n") - 1).alias("links"), F.coalesce("root", "id").alias("component"))
    return stored(known, f"{run_dir}/linked")


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link the ``vectors`` (vec_id, embedding, label) of equal labels whose cosine is at least ``cosine``.

    Returns a row per row of ``vectors``: vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id that links reach, itself included) and kept (vec_id = component_id). Vectors link with
    nothing if they or their label are null, if all components are 0, or one is null or not finite. Only vectors
    of one length are compared; each length has lists of its own. Rows without an id count as links but join no
    component.
    """
    run_dir = new_run_dir(vectors.sparkSession, "vector-dedup")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    number = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = rows.filter(F.col("label").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda v: v != 0))
    classes = stored(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")),
                     f"{run_dir}/classes")
    sizes = classes.groupBy(F.size("vector").alias("size")).count().collect()
    linked = [_linked(classes.filter(F.size("vector") == size), total, cosine, f"{run_dir}/length_{size}") for size, total in sizes]
    if not linked:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    component = F.coalesce("component", "vec_id")
    return rows.join(reduce(DataFrame.unionByName, linked), ["label", "vector"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
