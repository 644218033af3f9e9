"""Conversations as training text, with a mask over what the assistant says.

A template marks turns with control strings. Every formatted turn is read back by the template's parser
and compared with its source; where they differ, the control strings inside the text are escaped. The
parser stands at the same state between any two turns, so turns that read back alone do so in a row.

Turns are formatted and compared row by row, before conversations are put together. These are written
in parts of a bounded size, so that a conversation of any length streams through a task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"
PART_CHARS = 1 << 20
_ROWS = 1024
_LOSS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings by role: before and behind a turn's text. One role may do without the first. Turns of
    ``other`` roles carry the role's name between the first two."""

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")})
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    reserved: tuple[str, ...] = ("<s>",)

    def __post_init__(self):
        controls = sorted({m for pair in self.marks.values() for m in pair if m} | {*self.other, *self.reserved})
        for a in controls:
            if any(b.startswith(a[i:]) or a[i:].startswith(b) for b in controls for i in range(1, len(a))):
                raise ValueError(f"control string {a!r} overlaps another one")
        pattern = lambda escapes: re.compile("|".join(
            re.escape(c[0]) + re.escape(ESCAPE) + escapes + re.escape(c[1:]) for c in controls))
        object.__setattr__(self, "control", re.compile("|".join(map(re.escape, controls))))
        object.__setattr__(self, "plain_or_escaped", pattern("*"))
        object.__setattr__(self, "escaped", pattern("+"))
        object.__setattr__(self, "roles", {begin: role for role, (begin, _) in self.marks.items()})

    def escape(self, text: str) -> str:
        """Put one more escape character into each control string, escaped ones included."""
        return self.plain_or_escaped.sub(lambda m: m[0][0] + ESCAPE + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(lambda m: m[0][0] + m[0][2:], text)

    def parse(self, formatted: str) -> Iterator[tuple[str, int, int]]:
        """Each turn's role and where its text, still escaped, begins and ends."""
        controls, at = self.control.finditer(formatted), 0

        def expect(mark: str) -> re.Match:
            found = next(controls, None)
            if found is None or found[0] != mark:
                raise ValueError(f"{mark} expected behind character {at}")
            return found
        while at < len(formatted):
            first = next(controls, None)
            if first is None:
                raise ValueError(f"turn without an end at character {at}")
            if first.start() == at and first[0] == self.other[0]:
                name = expect(self.other[1])
                end = expect(self.other[2])
                yield self.unescape(formatted[first.end():name.start()]), name.end(), end.start()
            elif first.start() == at and first[0] in self.roles:
                role = self.roles[first[0]]
                end = expect(self.marks[role][1])
                yield role, first.end(), end.start()
            elif "" in self.roles and first[0] == self.marks[self.roles[""]][1]:
                end = first
                yield self.roles[""], at, end.start()
            else:
                raise ValueError(f"{first[0]} isn't expected at character {first.start()}")
            at = end.end()

    def _reads_back(self, formatted: str, role: str, text: str) -> tuple[int, int] | None:
        try:
            turns = [(r, self.unescape(formatted[b:e]), b, e) for r, b, e in self.parse(formatted)]
        except ValueError:
            return None
        return turns[0][2:] if [t[:2] for t in turns] == [(role, text)] else None

    def turn(self, role: str, text: str) -> tuple[str, int, int]:
        """A turn's formatted text and where what was said lies in it."""
        for change in (str, self.escape):
            begin, end = self.marks.get(role) or (self.other[0] + change(role) + self.other[1], self.other[2])
            formatted = begin + change(text) + end
            if span := self._reads_back(formatted, role, text):
                return formatted, *span
        raise ValueError("the template can't tell this turn from its marks")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), learned: str = "assistant") -> DataFrame:
    """Format the ``turns`` (conv_id, turn, role, text) of each conversation, in the order of ``turn``.

    Returns conv_id, part (from 0), text, and loss: the stretches of the text (begin, end in characters) that a
    model learns, which are the texts of the role ``learned``. A part ends with the turn that fills it up; most
    conversations have one. A conversation's parts lie behind one another in one partition.

    A null text or role counts as empty, and null turn numbers come first. Turns of one number are ordered by
    role and text, and repeated ones stay. Rows without a conv_id form one conversation. Other columns are left out.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    turn_type = turns.schema["turn"].dataType.simpleString()

    def format_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                roles = part["role"].to_pylist()
                done = [template.turn(r, t) for r, t in zip(roles, part["text"].to_pylist())]
                text, begin, end = (pa.array(c) for c in zip(*done))
                yield pa.RecordBatch.from_arrays([part["conv_id"], part["turn"], part["role"], text, begin, end],
                                                 ["conv_id", "turn", "role", "text", "begin", "end"])

    def join_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, number, texts, loss, size, rows = None, -1, [], [], 0, []

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            ids, parts, joined, spans = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(ids, id_arrow), pa.array(parts, pa.int64()), pa.array(joined),
                                               pa.array(spans, _LOSS)], ["conv_id", "part", "text", "loss"])
        waiting = 0
        for batch in batches:
            id_arrow = batch.schema.field("conv_id").type
            for conv_id, role, text, begin, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "begin", "end"))):
                if texts and (conv_id != conv or size >= PART_CHARS):
                    rows.append((conv, number, "".join(texts), loss))
                    waiting += size
                    texts, loss, size = [], [], 0
                    if waiting >= PART_CHARS:
                        yield packed(rows)
                        rows, waiting = [], 0
                if not texts:
                    number = number + 1 if number >= 0 and conv_id == conv else 0
                    conv = conv_id
                if role == learned:
                    loss.append({"begin": size + begin, "end": size + end})
                texts.append(text)
                size += len(text)
        if texts:
            yield packed([*rows, (conv, number, "".join(texts), loss)])
    said = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    formatted = said.mapInArrow(format_turns, f"conv_id {id_type}, turn {turn_type}, role string, text string, begin long, end long")
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(join_turns, f"conv_id {id_type}, part long, text string, loss array<struct<begin: long, end: long>>")


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What the formatted conversations hold, as their parser reads them.

    Takes the parts as ``format_conversations`` returns them: in order, a conversation in one partition. Returns
    per conversation conv_id, n_turns, turns_sha256 (of each turn's role and text, with a line feed behind
    both), loss_chars and loss_sha256 (of all text that a model learns) and formatted_chars.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        last = None
        for batch in batches:
            done, id_arrow = [], batch.schema.field("conv_id").type
            for conv_id, part, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    if last:
                        done.append(last)
                    last = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, begin, end in template.parse(text):
                    last[1] += 1
                    last[2].update(f"{role}\n{template.unescape(text[begin:end])}\n".encode())
                for span in loss:
                    learned = template.unescape(text[span["begin"]:span["end"]])
                    last[3] += len(learned)
                    last[4].update(learned.encode())
                last[5] += len(text)
            yield packed(done, id_arrow, names)
        if last:
            yield packed([last], id_arrow, names)

    def packed(rows: list[list], id_arrow: pa.DataType, names: list[str]) -> pa.RecordBatch:
        types = [id_arrow, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        values = [[v.hexdigest() if hasattr(v, "hexdigest") else v for v in row] for row in rows]
        return pa.RecordBatch.from_arrays([pa.array([v[i] for v in values], t) for i, t in enumerate(types)], names)
    return formatted.select("conv_id", "part", "text", "loss").mapInArrow(
        read, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
