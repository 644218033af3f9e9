"""Packing documents into training sequences beside lexically similar ones.

Documents are laid out by a sketch of their token set, so that similar ones lie close together, and
cut into index shards of a fixed number of documents. A shard holds a BM25 inverted index over token
ids; document frequencies and the mean length come from the whole corpus. A seed document asks the
index for its unused neighbours, which fill its window in rank order; the best one that is too long is
cut to end the window exactly, and its rest stays unused. A window that a shard can't fill goes on to
the next, so only the last sequence of a partition is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeworks.llm.tokens import WordEncoder, document_ids, id_bytes, shared_encoder
from placeworks.session import new_run_dir, stored

WINDOW = 2048
SHARD_DOCUMENTS = 512
K1, B = 1.2, 0.75
#: Three MinHashes of a token set, 21 bits each, make up its sketch.
_SKETCH = np.random.Generator(np.random.PCG64(5)).integers(1 << 21, size=(3, 1 << 16), dtype=np.int64)
_ROWS = 1000
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


def _tokenize(batches: Iterator[pa.RecordBatch], words: Broadcast[WordEncoder], width: int) -> Iterator[pa.RecordBatch]:
    """Ids and sketch per document; behind them one row that counts the documents that hold each token."""
    names = ["doc_id", "sketch", "ids", "counts"]
    seen = np.zeros(words.value.tokenizer.get_vocab_size(), np.uint16)
    held, total, documents = seen.copy(), np.zeros(len(seen), "<i8"), 0
    for part in (batch.slice(at, _ROWS) for batch in batches for at in range(0, batch.num_rows, _ROWS)):
        arrays, sketches = [], []
        for ids in document_ids(part["text"], words.value):
            at = ids.astype(np.intp)
            seen[at] = 1
            held += seen
            seen[at] = 0
            arrays.append(ids.astype(f"<u{width}").tobytes())
            a, b, c = (int(table[at & 0xFFFF].min()) for table in _SKETCH)
            sketches.append(a << 42 | b << 21 | c)
        documents += len(arrays)
        if documents > (1 << 16) - 1 - _ROWS:
            total, documents = total + held, 0
            held[:] = 0
        yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sketches, pa.int64()), pa.array(arrays, pa.binary()),
                                          pa.nulls(len(arrays), pa.binary())], names)
    counts = pa.array([(total + held).astype("<i8").tobytes()], pa.binary())
    yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), counts], names)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(np.frombuffer(row.as_buffer(), "<i8") for batch in batches for row in batch["counts"])
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"token": pa.array(held), "documents": pa.array(np.atleast_1d(total)[held])})


class Shard:
    """BM25 inverted index over the token ids of some documents, and what is unused of each."""

    def __init__(self, docs: list[tuple[int | None, np.ndarray]], idf: np.ndarray, mean: float):
        self.docs, self.used = docs, np.zeros(len(docs), np.int64)
        self.size = np.array([len(ids) for _, ids in docs])
        counted = [np.unique(ids, return_counts=True) for _, ids in docs]
        terms, tf = np.concatenate([t for t, _ in counted]), np.concatenate([c for _, c in counted])
        held = np.array([len(t) for t, _ in counted])
        doc = np.repeat(np.arange(len(docs)), held)
        weight = idf[terms] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * self.size[doc] / mean))
        order = np.argsort(terms, kind="stable")
        self.doc, self.weight = doc[order], weight[order]
        self.terms, number, self.postings = np.unique(terms, return_inverse=True, return_counts=True)
        self.first = np.cumsum(self.postings) - self.postings
        self.query = np.split(number, np.cumsum(held)[:-1])

    def among(self, terms: np.ndarray) -> np.ndarray:
        """The places of another shard's terms in this index, where it has them."""
        at = np.searchsorted(self.terms, terms)
        at = at[at < len(self.terms)]
        return at[self.terms[at] == terms[:len(at)]]

    def neighbours(self, query: np.ndarray) -> np.ndarray:
        """The documents with unused ids, best BM25 score first."""
        count = self.postings[query]
        ends = np.cumsum(count)
        rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[query] - ends + count, count)
        score = np.bincount(self.doc[rows], self.weight[rows], len(self.docs))
        left = np.flatnonzero(self.used < self.size)
        return left[np.argsort(-score[left], kind="stable")]


class Packer:
    """Fills sequences from one shard after another."""

    def __init__(self, idf: np.ndarray, mean: float, partition: int, keep_ids: bool):
        self.idf, self.mean, self.keep_ids = idf, mean, keep_ids
        self.sequence, self.room, self.terms = partition << 32, 0, None
        self.pieces: list[tuple] = []

    def _take(self, shard: Shard, doc: int, length: int) -> None:
        (doc_id, ids), start = shard.docs[doc], int(shard.used[doc])
        data = ids[start:start + length].tobytes()
        self.pieces.append((doc_id, start, length, zlib.crc32(data), len(ids), self.sequence, WINDOW - self.room,
                            data if self.keep_ids else None))
        shard.used[doc] += length
        self.room -= length

    def _fill(self, shard: Shard) -> None:
        ranked = shard.neighbours(shard.among(self.terms))
        left = (shard.size - shard.used)[ranked]
        gone = np.iinfo(left.dtype).max
        while self.room and len(ranked) and left[best := int((left <= self.room).argmax())] <= self.room:
            self._take(shard, int(ranked[best]), int(left[best]))
            left[best] = gone
        if self.room and (longer := np.flatnonzero(left < gone)).size:
            self._take(shard, int(ranked[longer[0]]), self.room)

    def add(self, docs: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
        """Pack a shard's documents; the last window may stay open for the next shard."""
        shard = Shard(docs, self.idf, self.mean)
        if self.room:
            self._fill(shard)
        for doc in range(len(docs)):
            while (left := int(shard.size[doc] - shard.used[doc])) > 0:
                self.sequence, self.room, self.terms = self.sequence + 1, WINDOW, shard.terms[shard.query[doc]]
                self._take(shard, doc, min(left, WINDOW))
                if self.room:
                    self._fill(shard)
        columns = list(zip(*self.pieces))
        self.pieces = []
        types = [pa.int64()] * 7 + [pa.binary()]
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _pack(batches: Iterator[pa.RecordBatch], idf: np.ndarray, mean: float, width: int,
          keep_ids: bool) -> Iterator[pa.RecordBatch]:
    packer, waiting = Packer(idf, mean, TaskContext.get().partitionId(), keep_ids), []
    for batch in batches:
        for doc_id, data in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            waiting.append((doc_id, np.frombuffer(data.as_py(), f"<u{width}").astype("<u4")))
            if len(waiting) == SHARD_DOCUMENTS:
                yield packer.add(waiting)
                waiting = []
    if waiting:
        yield packer.add(waiting)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most 2048 ids; return a row per piece.

    A piece is doc_id, start (its document's ids before it), length, ids_crc32, doc_tokens (ids of its
    document, the end id included), sequence_id, offset in the sequence and, with ``keep_ids``, its ids
    as little-endian unsigned 32-bit numbers. Every id lies in one piece. A null or empty text has only
    the end id; rows that share an id are documents of their own; an empty table gives no piece.
    """
    words = shared_encoder(docs.sparkSession, tokenizer)
    vocabulary, width = words.value.tokenizer.get_vocab_size(), id_bytes(words.value)
    run_dir = new_run_dir(docs.sparkSession, "packing")
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda b: _tokenize(b, words, width), "doc_id long, sketch long, ids binary, counts binary"), f"{run_dir}/tokens")
    # At most a row per entry of the vocabulary comes to the driver.
    counts = rows.filter("counts IS NOT NULL").select("counts").mapInArrow(_add_counts, "token long, documents long") \
        .groupBy("token").agg(F.sum("documents").alias("documents")).collect()
    tokens = rows.filter("ids IS NOT NULL").drop("counts")
    total, mean = tokens.agg(F.count(F.lit(1)), F.avg(F.octet_length("ids") / width)).first()
    frequency = np.zeros(vocabulary)
    frequency[[r.token for r in counts]] = [r.documents for r in counts]
    idf = np.log1p((total - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)
    near = tokens.repartitionByRange("sketch", "doc_id").sortWithinPartitions("sketch", "doc_id")
    return near.mapInArrow(lambda b: _pack(b, idf, float(mean or 1), width, keep_ids), PIECES)
