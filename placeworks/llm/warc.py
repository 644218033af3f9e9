"""WARC archives of page captures, and one sorted index over all of them.

Captures are written as gzipped WARC 1.1 records. A payload that another capture holds already becomes a
revisit record, which has no payload of its own. Reading an archive gives one run of index entries in
order of URL key, time and page. Runs are merged outside of memory: the key space is cut into ranges, and
a task merges one range of a bounded number of runs with a loser tree. Further passes follow while there
are more runs, so neither files nor memory per task grow with the number of archives.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeworks.llm.shared_files import create, open_file
from placeworks.session import new_run_dir, stored

SHARED_BYTES = 100
ARCHIVE_BYTES = 1 << 30
RANGE_ENTRIES = 50_000
#: Runs that one task merges at most; 4 or more.
FAN_IN = 64
#: Range bounds are picked from so many keys per range.
SAMPLED_KEYS = 20
_CHUNK = 1 << 20
_BATCH = 4096
KEY = ["url_key", "timestamp", "page_id"]
ENTRY = ("url_key string, timestamp string, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long, file string, offset long, length long")
_ENTRY = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in ENTRY.split(", ")])


def url_key(url: str | None) -> str:
    """The URL with its host's labels from the top domain down, as capture indexes sort it; null: empty."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return url or ""
    host, tail = re.match(r"([^/?#]*)(.*)", rest, re.DOTALL).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + (tail or "/")


def _record(row: dict, payload: bytes) -> bytes:
    kind = "response" if row["refers_to"] is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if kind == "response" else b"")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Date: {row['timestamp']}"]
    if row["page_id"] is not None:
        head.append(f"WARC-Record-ID: <urn:page:{row['page_id']}>")
    if row["url"] is not None:
        head.append("WARC-Target-URI: " + quote(row["url"], safe="!#$&'()*+,/:;=?@[]~"))
    head.append(f"WARC-Payload-Digest: sha256:{row['payload_digest']}")
    if kind == "revisit":
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    out, names = None, []
    for batch in batches:
        for at in range(0, batch.num_rows, _BATCH // 8):
            for row in batch.slice(at, _BATCH // 8).to_pylist():
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    out, name = create(folder, ".warc.gz")
                    names.append(name)
                squeeze = zlib.compressobj(5, zlib.DEFLATED, 31)
                out.write(squeeze.compress(_record(row, (row["html"] or "").encode())) + squeeze.flush())
    if out is not None:
        out.close()
    yield pa.RecordBatch.from_pydict({"file": pa.array(names, pa.string())})


def write_archives(pages: DataFrame, folder: str, crawled: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``; return the files.

    Of equal payloads of at least 100 bytes, that of the smallest page_id is kept and the others revisit it.
    A null html is an empty payload. ``crawled`` dates captures when ``pages`` has no ``timestamp``.
    """
    when = F.col("timestamp").cast("string") if "timestamp" in pages.columns else F.lit(crawled)
    captures = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", when.alias("timestamp"),
                            F.sha2(F.coalesce("html", F.lit("")), 256).alias("payload_digest"))
    shared = captures.filter(F.octet_length("html") >= SHARED_BYTES).groupBy("payload_digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("captures")).filter("captures > 1")
    shared = stored(shared.drop("captures"), f"{folder}/shared")
    refers = F.when(F.col("page_id") != F.col("first"), F.col("first"))
    known = captures.join(shared, "payload_digest", "left").select(
        "page_id", "url", "html", "timestamp", "payload_digest", refers.alias("refers_to"))
    return stored(known.mapInArrow(lambda rows: _write(rows, f"{folder}/archives"), "file string"), f"{folder}/files")


def records(file: str) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """The offset, compressed length, header fields and block of each record of an archive."""
    with open_file(file) as source:
        data, at = source.read(_CHUNK), 0
        while data:
            member, parts, used = zlib.decompressobj(31), [], 0
            while True:
                parts.append(member.decompress(data))
                used += len(data) - len(member.unused_data)
                if member.eof:
                    break
                data = source.read(_CHUNK)
                if not data:
                    raise ValueError(f"{file} is cut at {at}")
            data = member.unused_data or source.read(_CHUNK)
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield at, used, fields, block[:int(fields["Content-Length"])]
            at += used


def _page(field: str | None) -> int | None:
    return int(field[len("<urn:page:"):-1]) if field else None


def _entry(file: str, at: int, length: int, fields: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "response" and (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, size):
        raise ValueError(f"{file} holds a damaged payload at {at}")
    url = fields.get("WARC-Target-URI")
    return {"url_key": url_key(url and unquote(url)), "timestamp": fields["WARC-Date"],
            "page_id": _page(fields.get("WARC-Record-ID")), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To")),
            "file": file, "offset": at, "length": length}


def _key(url: str, timestamp: str, page: int | None) -> tuple[str, str, int]:
    return url, timestamp, -2**63 if page is None else page


def _save_run(table: pa.Table, folder: str) -> str:
    out, name = create(folder, ".arrow")
    with out, pa.ipc.new_file(out, _ENTRY) as run:
        run.write_table(table, max_chunksize=_BATCH)
    return name


def _index(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for file in (f for batch in batches for f in batch["file"].to_pylist()):
        entries = sorted((_entry(file, *record) for record in records(file)), key=lambda e: _key(*[e[k] for k in KEY]))
        if entries:
            run = _save_run(pa.Table.from_pylist(entries, _ENTRY), folder)
            keys = [{k: e[k] for k in KEY} for e in entries[::max(1, len(entries) // 100)]]
            yield pa.RecordBatch.from_pydict({"run": [run], "entries": [len(entries)],
                                              "keys": pa.array([keys], pa.list_(pa.struct([_ENTRY.field(k) for k in KEY])))})


class LoserTree:
    """Merges sorted lists: inner nodes keep the loser of their match, so each step replays one path."""

    def __init__(self, lists: list[list[tuple]]):
        self.lists, self.at, self.k = lists, [0] * len(lists), len(lists)
        self.losers = [0] * self.k
        self.winner = self._play(1) if self.k > 1 else 0

    def _less(self, a: int, b: int) -> bool:
        if self.at[a] >= len(self.lists[a]):
            return False
        return self.at[b] >= len(self.lists[b]) or self.lists[a][self.at[a]] <= self.lists[b][self.at[b]]

    def _play(self, node: int) -> int:
        if node >= self.k:
            return node - self.k
        a, b = self._play(2 * node), self._play(2 * node + 1)
        winner, self.losers[node] = (a, b) if self._less(a, b) else (b, a)
        return winner

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """(list, position) of each item in order."""
        while self.lists and self.at[self.winner] < len(self.lists[self.winner]):
            best = self.winner
            yield best, self.at[best]
            self.at[best] += 1
            node = (best + self.k) // 2
            while node:
                if self._less(self.losers[node], best):
                    self.losers[node], best = best, self.losers[node]
                node //= 2
            self.winner = best


def _first_of(run: pa.ipc.RecordBatchFileReader, batch: int) -> tuple:
    return _key(*[run.get_batch(batch)[k][0].as_py() for k in KEY])


def _part(file: str, low: tuple | None, high: tuple | None) -> pa.Table:
    """The entries of a run from ``low`` on and below ``high``; only batches that may hold some are read."""
    with open_file(file) as source:
        run = pa.ipc.open_file(source)
        batches, key = range(run.num_record_batches), lambda i: _first_of(run, i)
        start = max(0, bisect.bisect_left(batches, low, key=key) - 1) if low else 0
        stop = bisect.bisect_left(batches, high, key=key) if high else len(batches)
        table = pa.Table.from_batches([run.get_batch(i) for i in range(start, stop)], _ENTRY)
    keys = _keys(table)
    return table.slice(a := bisect.bisect_left(keys, low) if low else 0,
                       (bisect.bisect_left(keys, high) if high else len(keys)) - a)


def _keys(table: pa.Table) -> list[tuple]:
    return [_key(*k) for k in zip(*(table[c].to_pylist() for c in KEY))]


def _merge(runs: list[str], low: tuple | None, high: tuple | None) -> pa.Table:
    parts = [part for part in (_part(run, low, high) for run in runs) if len(part)]
    if not parts:
        return _ENTRY.empty_table()
    first = [0]
    for part in parts:
        first.append(first[-1] + len(part))
    return pa.concat_tables(parts).take([first[i] + at for i, at in LoserTree([_keys(p) for p in parts])])


def merged_index(files: DataFrame, folder: str) -> DataFrame:
    """Read archives (file) back and return the index over all, a sorted partition per key range."""
    runs = stored(files.repartition(max(1, files.count())).mapInArrow(
        lambda rows: _index(rows, f"{folder}/runs"),
        "run string, entries long, keys array<struct<url_key:string,timestamp:string,page_id:long>>"), f"{folder}/runs_0")
    n_runs, entries = runs.agg(F.count(F.lit(1)), F.coalesce(F.sum("entries"), F.lit(0))).first()
    ranges = max(1, -(-entries // RANGE_ENTRIES))
    sample = runs.select("run", F.explode("keys").alias("k")).orderBy(F.xxhash64("run", "k")).limit(SAMPLED_KEYS * ranges)
    keys = sorted(_key(*r.k) for r in sample.collect()) if ranges > 1 else []
    bounds = [None, *(keys[len(keys) * i // ranges] for i in range(1, ranges)), None]

    def merge_and_save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (t for batch in batches for t in batch.to_pylist()):
            table = _merge(task["runs"], bounds[task["part"]], bounds[task["part"] + 1])
            yield pa.RecordBatch.from_pydict({"run": [_save_run(table, f"{folder}/runs")], "part": pa.array([task["part"]], pa.int32())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (t for batch in batches for t in batch.to_pylist()):
            yield from _merge(task["runs"], bounds[task["part"]], bounds[task["part"] + 1]).to_batches(_BATCH)

    tasks = runs.select("run", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("part"))
    level = 0
    while n_runs > FAN_IN:
        level, groups = level + 1, -(-2 * n_runs // FAN_IN)  # a hash deals the runs out: half full on average
        grouped = tasks.groupBy("part", F.pmod(F.xxhash64("run"), F.lit(groups)).alias("group")) \
            .agg(F.collect_list("run").alias("runs"))
        tasks = stored(grouped.select("part", "runs").mapInArrow(merge_and_save, "run string, part int"),
                       f"{folder}/runs_{level}")
        n_runs = groups
    last = tasks.groupBy("part").agg(F.collect_list("run").alias("runs"))
    return last.repartitionByRange(ranges, "part").mapInArrow(merge, ENTRY)


def archive_pages(pages: DataFrame, crawled: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` to archives below the shared work folder and return the merged index over them.

    Returns a row per row of ``pages`` with the columns of ``ENTRY``: what the archives say of the capture,
    and where its record lies. An empty table gives no rows; rows may share an id, url or payload.
    """
    folder = new_run_dir(pages.sparkSession, "warc")
    return merged_index(write_archives(pages, folder, crawled), folder)
