"""Token files: each document's ids compressed alone, with one dictionary for all of them.

A short document has too little text to compress well by itself, and documents compressed together
can't be read singly. So a zstandard dictionary is trained on serialized id arrays, and each document
is one frame compressed with it. A file holds, in this order:

    magic, SHA-256 of the dictionary, bytes per id (1 byte)
    one frame per document
    index: document id, frame offset, number of ids (three little-endian 64-bit numbers per document;
           a null document id is the smallest number)
    number of documents, offset of the index, magic

The dictionary lies beside the files under its hash. Documents stand in ascending id order within a
file and over the files, in the order of the manifest's ``shard``.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeworks.llm.shared_files import create, open_file
from placeworks.llm.tokens import WordEncoder, document_ids, id_bytes, shared_encoder
from placeworks.session import new_run_dir, stored

MAGIC = b"TOKENS01"
HEADER, FOOTER = "<8s32sB", "<qq8s"
NO_ID = -2**63
DICTIONARY_BYTES = 64 * 1024
#: The dictionary is fitted on about so many documents, and on so many first characters of each.
SAMPLED_DOCUMENTS, SAMPLED_CHARS = 1000, 20_000
_ROWS = 5000


def train_dictionary(docs: DataFrame, words: WordEncoder) -> bytes:
    """Fit the shared dictionary on a bounded sample of documents, picked by a hash of their id."""
    every = max(1, docs.count() // SAMPLED_DOCUMENTS)
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0) \
        .select(F.substring("text", 1, SAMPLED_CHARS).alias("text")).limit(2 * SAMPLED_DOCUMENTS)
    texts = pa.array([r.text for r in sample.toLocalIterator()], pa.string())
    arrays = [ids.astype(f"<u{id_bytes(words)}").tobytes() for ids in document_ids(texts, words)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:  # too few documents to train on: their ids serve as the dictionary
        return (b"".join(arrays) or b"\0" * 8)[:DICTIONARY_BYTES]


def _write(batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes,
           words: Broadcast[WordEncoder]) -> Iterator[pa.RecordBatch]:
    width, index, at, out = id_bytes(words.value), [], struct.calcsize(HEADER), None
    squeeze = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
    for batch in batches:
        if out is None:
            out, name = create(folder, ".tokens")
            out.write(struct.pack(HEADER, MAGIC, hashlib.sha256(dictionary).digest(), width))
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), document_ids(batch["text"], words.value)):
            frame = squeeze.compress(ids.astype(f"<u{width}").tobytes())
            out.write(frame)
            index.append((NO_ID if doc_id is None else doc_id, at, len(ids)))
            at += len(frame)
    if out is not None:
        table = np.array(index, "<i8").reshape(-1, 3)
        out.write(table.tobytes())
        out.write(struct.pack(FOOTER, len(table), at, MAGIC))
        out.close()
        yield pa.RecordBatch.from_pydict({"shard": [TaskContext.get().partitionId()], "file": [name],
                                          "documents": [len(table)], "tokens": [int(table[:, 2].sum())]})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files below ``folder``; return their manifest.

    The manifest has a row per file: shard, file, documents, tokens. A null text counts as empty, rows
    that share an id are documents of their own, and an empty table gives no file.
    """
    words = shared_encoder(docs.sparkSession, tokenizer)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(docs, words.value)
    out, name = create(f"{folder}/dictionary", ".zdict")
    with out:
        out.write(dictionary)
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(lambda rows: _write(rows, f"{folder}/files", dictionary, words),
                                 "shard long, file string, documents long, tokens long")
    return stored(written.withColumn("dictionary", F.lit(name)), f"{folder}/manifest")


class TokenFile:
    """Reads single documents, or all, from one token file."""

    def __init__(self, file: str, dictionary: str):
        with open_file(dictionary) as f:
            words = f.read()
        self.file = open_file(file)
        magic, digest, self.width = struct.unpack(HEADER, self.file.read(struct.calcsize(HEADER)))
        self.file.seek(self.file.size() - struct.calcsize(FOOTER))
        n, self.end, last = struct.unpack(FOOTER, self.file.read(struct.calcsize(FOOTER)))
        if magic != MAGIC or last != MAGIC or digest != hashlib.sha256(words).digest():
            raise ValueError(f"{file} is cut, no token file, or of another dictionary than {dictionary}")
        self.file.seek(self.end)
        self.index = np.frombuffer(self.file.read(n * 24), "<i8").reshape(-1, 3)
        self.expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words))

    def ids(self, row: int) -> np.ndarray:
        """The ids of the document in one row of the index; reads only its frame."""
        at = int(self.index[row, 1])
        to = int(self.index[row + 1, 1]) if row + 1 < len(self.index) else self.end
        self.file.seek(at)
        return np.frombuffer(self.expand.decompress(self.file.read(to - at)), f"<u{self.width}").astype("<u4")

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document by its id."""
        row = int(np.searchsorted(self.index[:, 0], doc_id))
        return self.ids(row) if row < len(self.index) and self.index[row, 0] == doc_id else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        held, start = TokenFile(shard["file"], shard["dictionary"]), shard["start"]
        for at in range(0, len(held.index), _ROWS):
            rows = range(at, min(at + _ROWS, len(held.index)))
            part = held.index[rows.start:rows.stop]
            before = start + np.cumsum(part[:, 2]) - part[:, 2]
            start += int(part[:, 2].sum())
            found = [(len(ids), zlib.crc32(ids.tobytes())) for ids in map(held.ids, rows)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(part[:, 0], mask=part[:, 0] == NO_ID), "start": pa.array(before),
                "n_tokens": pa.array([n for n, _ in found], pa.int64()),
                "ids_crc32": pa.array([crc for _, crc in found], pa.int64())})


def read_token_files(manifest: DataFrame) -> DataFrame:
    """What the files of a manifest hold: per document doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (CRC-32 of its ids as little-endian unsigned 32-bit numbers)."""
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.withColumn("start", F.coalesce(before, F.lit(0))).select("file", "dictionary", "start")
    return files.repartition(max(1, manifest.count())).mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_and_read_back(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write token files below the shared work folder and return what they hold."""
    return read_token_files(write_token_files(docs, new_run_dir(docs.sparkSession, "token-files"), tokenizer))
