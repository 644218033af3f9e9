"""Repeated runs of words, found exactly by hashes of word windows, and removed from later texts.

A run of ``min_words`` words or more that came before consists of windows of ``min_words`` words that came
before, so a text loses all words of such windows: a longer run goes as a whole, wherever it begins or ends.

Hashing every window of a corpus would fill disks, so a first pass gives each window an anchor, the smallest
hash among its short runs of words. Equal windows have equal anchors, and neighbours mostly share theirs. Only
windows whose anchor is in two different texts are compared. Anchors are looked up in a bit map of fixed size;
where two fall on one bit, some windows more are compared, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeworks.llm.shingles import mix, text_bytes, word_hashes, word_starts
from placeworks.session import new_run_dir, stored

_M = np.uint64(0x9E3779B97F4A7C15)
MIN_WORDS = 40
ANCHOR_WORDS = 10
_MAP_BITS = 26
_WHOLE = -1
_ROWS = 500


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where lines begin in texts that stand behind one another, with the end of all at the end.

    A line ends behind a line feed, and behind a space that follows a full stop, ``!`` or ``?``.
    """
    after = (data == 10)
    after[1:] |= (data[1:] == 32) & np.isin(data[:-1], np.frombuffer(b".!?", np.uint8))
    return np.unique(np.concatenate([offsets, np.flatnonzero(after) + 1]))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash per run of ``n`` words, put together from runs of 1, 2, 4 and so on."""
    size = max(len(words) - n + 1, 0)
    out, name, at, span = np.full(size, n, np.uint64), words, 0, 1
    while size and at < n:
        if n & span:
            out = mix(out * _M + name[at:at + size])
            at += span
        name, span = mix(name[:-span] * _M + name[span:]), 2 * span
    return out


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each ``n`` neighbours."""
    size, span = len(values) - n + 1, 1
    while 2 * span <= n:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:size], values[n - span:n - span + size])


def _windows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[tuple]:
    """Some rows at a time: the rows, all word hashes, and each window's first word, text, place in it and anchor."""
    short = min(ANCHOR_WORDS, min_words)
    for batch in batches:
        for part in (batch.slice(at, _ROWS) for at in range(0, batch.num_rows, _ROWS)):
            words, counts = word_hashes(*text_bytes(part["text"]))
            if len(words) < min_words:
                continue
            text = np.repeat(np.arange(len(counts)), counts)
            at = np.flatnonzero(text[:len(text) - min_words + 1] == text[min_words - 1:])
            anchor = _smallest(run_hashes(words, short), min_words - short + 1)[at]
            yield part, words, at, text[at], at - (np.cumsum(counts) - counts)[text[at]], anchor


def _stretches(text: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Where another text or anchor begins."""
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
    return np.flatnonzero(new)


def _anchors(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for part, _, _, text, _, anchor in _windows(batches, min_words):
        new = _stretches(text, anchor)
        yield pa.RecordBatch.from_arrays([part["text_hash"].take(pa.array(text[new])), pa.array(anchor[new].view(np.int64))],
                                         ["text_hash", "anchor"])


def _again(text: np.ndarray, place: np.ndarray, anchor: np.ndarray, name: np.ndarray, min_words: int) -> np.ndarray:
    """Which windows repeat one that ends before them in their own text."""
    again, new = np.zeros(len(text), bool), _stretches(text, anchor)
    length = np.diff(np.append(new, len(text)))
    _, group, held = np.unique(mix(anchor[new] + text[new].astype(np.uint64) * _M), return_inverse=True, return_counts=True)
    # An anchor that stands only once in a text lies in this many windows in a row at most.
    once = min_words - ANCHOR_WORDS + 1
    at = np.flatnonzero(np.repeat((held[group] > 1) | (length > once), length))
    _, first, group = np.unique(mix(name[at] + text[at].astype(np.uint64) * _M), return_index=True, return_inverse=True)
    again[at] = place[at] >= place[at][first][group] + min_words
    return again


def _compared(batches: Iterator[pa.RecordBatch], min_words: int, shared: Broadcast[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The windows that another text may hold, and without a name those that repeat one of their own text."""
    for part, words, at, text, place, anchor in _windows(batches, min_words):
        name = run_hashes(words, min_words)[at]
        again = _again(text, place, anchor, name, min_words)
        bit = anchor & np.uint64((1 << _MAP_BITS) - 1)
        held = (shared.value[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1)
        out = np.flatnonzero(again | (held > 0))
        rows = pa.array(text[out])
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"].take(rows), part["text_hash"].take(rows), pa.array(place[out], pa.int32()),
             pa.array(name[out].view(np.int64), mask=again[out])], ["doc_id", "text_hash", "place", "name"])


def _cut(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, places in zip(batch["text"], batch["places"]):
            if not places.is_valid:
                texts.append(text.as_py())
                removed.append(0)
                continue
            data, places = np.frombuffer(text.as_buffer(), np.uint8), places.values.to_numpy()
            starts = word_starts(data)
            gone = np.zeros(len(starts) + 1, np.int64)
            if (places == _WHOLE).any():
                gone[0] = len(starts) >= min_words
            else:
                gone[places] += 1
                gone[places + min_words] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            lines = np.searchsorted(line_bounds(data, np.array([0, len(data)])), starts[gone], "right")
            # White space goes with the word before it, at the start of a text with the first word.
            bounds = np.concatenate([[0], starts[1:], [len(data)]])
            texts.append(data[np.repeat(~gone, np.diff(bounds))].tobytes().decode() if gone.any() else text.as_py())
            removed.append(len(np.unique(lines)))
        columns = [batch[n] for n in batch.schema.names if n not in ("text", "places")]
        names = [n for n in batch.schema.names if n not in ("text", "places")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                                         [*names, "text", "removed_lines"])


def _shared_anchors(texts: DataFrame, min_words: int) -> np.ndarray:
    """A bit map of the anchors that two different texts hold."""
    anchors = texts.mapInArrow(lambda r: _anchors(r, min_words), "text_hash long, anchor long").groupBy("anchor") \
        .agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b")).filter("a < b")
    bit = F.col("anchor").bitwiseAND((1 << _MAP_BITS) - 1)
    # At most 2^20 rows come to the driver, whatever the number of texts.
    rows = anchors.select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, int(anchor & 63))").alias("bit")) \
        .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    found = np.zeros(1 << (_MAP_BITS - 6), np.uint64)
    found[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return found


def remove_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove from the ``docs`` (doc_id, text) each run of ``min_words`` words or more that came before.

    The copy in the smallest doc_id stays, within one text the earliest. Case of A-Z and white space don't
    count. Returns the rows of ``docs`` with all their columns and removed_lines, the number of lines that
    lost words; texts without such a run stay as they are, null included. Rows that repeat both id and text
    are one document, and rows without an id are left alone. An empty table gives no rows.
    """
    spark, run_dir = docs.sparkSession, new_run_dir(docs.sparkSession, "line-dedup")
    others = [c for c in docs.columns if c not in ("doc_id", "text", "removed_lines")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text",
                       *[F.col(f"`{c}`").alias(f"other_{i}") for i, c in enumerate(others)])
    texts = rows.select("doc_id", "text_hash", "text").filter("doc_id IS NOT NULL AND text <> ''")
    shared = spark.sparkContext.broadcast(_shared_anchors(texts, min_words))
    windows = stored(texts.mapInArrow(lambda r: _compared(r, min_words, shared),
                                      "doc_id long, text_hash long, place int, name long"), f"{run_dir}/windows")
    named = windows.filter("name IS NOT NULL")
    first = named.groupBy("name").agg(F.min("doc_id").alias("first"), F.min("text_hash").alias("a"), F.max("text_hash").alias("b"))
    held = named.join(first.filter("a < b").select("name", "first"), "name")

    ids = stored(texts.select("doc_id", "text_hash"), f"{run_dir}/ids")
    copied = ids.groupBy("text_hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    copies = ids.join(copied, "text_hash").filter("doc_id > first").select("doc_id", "text_hash", F.lit(_WHOLE).alias("place"))

    place = ["doc_id", "text_hash", "place"]
    later = held.filter("doc_id > first").select(place).unionByName(windows.filter("name IS NULL").select(place)) \
        .unionByName(copies)
    several = ids.groupBy("doc_id").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b")).filter("a < b")
    several = stored(several.select("doc_id"), f"{run_dir}/several")
    if not several.isEmpty():
        # Of different texts with one id, the one with the smallest hash comes first.
        tied = stored(named.join(several, "doc_id"), f"{run_dir}/tied")
        before = tied.groupBy("name", "doc_id").agg(F.min("text_hash").alias("before"))
        later = later.unionByName(tied.join(before, ["name", "doc_id"]).filter("text_hash > before").select(place))
    places = stored(later.groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places")), f"{run_dir}/places")
    cut = rows.join(places, ["doc_id", "text_hash"], "left").drop("text_hash")
    schema = rows.drop("text", "text_hash").schema.add("text", "string").add("removed_lines", "long")
    cut = cut.mapInArrow(lambda r: _cut(r, min_words), schema).toDF("doc_id", *others, "text", "removed_lines")
    return cut.select(*[c for c in docs.columns if c != "removed_lines"], "removed_lines")
