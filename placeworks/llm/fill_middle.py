"""Fill-in-the-middle documents: a text's prefix and suffix first, then the middle that a model learns to fill.

A text is cut between units, by default its characters. A Fenwick tree over blocks of the text's bytes
holds how many units and code points begin in each; going down the tree finds the block of a cut, and
only that block is searched for the boundary itself.

Where a text is cut and how it is laid out follow from its id and a seed alone, so a rerun and any split
of the table give the same documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ROWS = 256


class CutIndex:
    """Finds where a text's n-th unit begins. ``unit`` matches units from left to right, without it each
    code point is one; what no match covers belongs to the unit before it, or to the first."""

    def __init__(self, text: bytes, unit: re.Pattern | None = None, block: int = BLOCK_BYTES):
        data = np.frombuffer(text, np.uint8)
        self.block, self.points = block, (data & 0xC0) != 0x80
        self.units = self.points
        if unit is not None:
            at = [m.start() for m in unit.finditer(text.decode()) if m.end() > m.start()]
            self.units = np.zeros(len(data), bool)
            self.units[np.flatnonzero(self.points)[[0, *at[1:]] if at else []]] = True
        starts = np.arange(0, len(data), block)
        counts = [np.add.reduceat(flags, starts, dtype=np.int64) if len(data) else starts
                  for flags in (self.units, self.points)]
        before = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(np.stack(counts, axis=1), axis=0)])
        node = np.arange(len(starts) + 1)
        self.tree = before - before[node & (node - 1)]
        self.n, self.n_points = before[-1].tolist()

    def find(self, unit: int) -> tuple[int, int]:
        """Byte offset of a unit's begin and the code points before it; the end of the text for unit ``n``."""
        at, points, last = 0, 0, len(self.tree) - 1
        step = 1 << last.bit_length()
        while step := step >> 1:
            if at + step <= last and self.tree[at + step, 0] <= unit:
                at += step
                unit -= int(self.tree[at, 0])
                points += int(self.tree[at, 1])
        if at == last:
            return len(self.points), self.n_points
        begin = at * self.block
        inside = int(np.flatnonzero(self.units[begin:begin + self.block])[unit])
        return begin + inside, points + int(np.count_nonzero(self.points[begin:begin + inside]))


def _cut(text: str, form: str, a: int, b: int, unit: re.Pattern | None) -> tuple:
    data = text.encode()
    index = CutIndex(data, unit)
    if form == "plain":
        return index.n, None, None, text
    first, second = sorted((a % (index.n + 1), b % (index.n + 1)))
    (p, p_points), (m, m_points) = index.find(first), index.find(second)
    prefix, middle, suffix = data[:p].decode(), data[p:m].decode(), data[m:].decode()
    parts = (PREFIX, prefix, SUFFIX, suffix) if form == "psm" else (SUFFIX, suffix, PREFIX, prefix)
    return index.n, p_points, m_points - p_points, "".join((*parts, MIDDLE, middle))


def fill_in_middle(docs: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20,
                   unit: str | None = None) -> DataFrame:
    """Lay out each of the ``docs`` (doc_id, text) for filling in its middle.

    ``rate`` percent of the texts are cut; of these, ``suffix_first`` percent have the suffix before the
    prefix. ``unit`` is a pattern that texts aren't cut within, such as ``\\S+``.

    Returns a row per row of ``docs``: doc_id, n (units), form (``psm``, ``spm`` or ``plain``), prefix_chars and
    middle_chars (code points; null if plain) and output. Empty texts and those that hold a marker stay plain;
    null counts as empty. Repeated ids are cut alike, rows without an id as if it were empty. Other columns of
    ``docs`` are left out.
    """
    pattern = re.compile(unit) if unit else None
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    number = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (number(2) % 100 >= rate), "plain") \
        .when(number(3) % 100 < suffix_first, "spm").otherwise("psm")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                rows = [_cut(*row, pattern) for row in zip(*(part[c].to_pylist() for c in ("text", "form", "a", "b")))]
                n, prefix, middle, output = (pa.array(c, t) for c, t in zip(zip(*rows), types))
                yield pa.RecordBatch.from_arrays([part["doc_id"], n, part["form"], prefix, middle, output],
                                                 ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
    drawn = docs.select("doc_id", text.alias("text"), form.alias("form"), number(0).alias("a"), number(1).alias("b"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return drawn.mapInArrow(run, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that a laid-out document was made from."""
    part = lambda i: F.get(F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE))), F.lit(i))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))) \
        .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)
