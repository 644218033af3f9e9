"""Replies of a paid service, kept so that no request is sent twice.

Requests are told apart by a hash of their text and of what is sent along. A task sends a few of them at a
time and writes their replies to a file before it goes on, so a task that is tried again sends only the
rest. A run that finishes leaves one table; of a run that broke off, later ones read the single files.
"""

from __future__ import annotations

import io
import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPLY_SCHEMA = "key string, response string, input_tokens int, output_tokens int"
_FILE_SCHEMA = pa.schema([("key", pa.string()), ("response", pa.string()), ("input_tokens", pa.int32()),
                          ("output_tokens", pa.int32())])

#: Takes request texts and parameters; returns a frame with response, input_tokens and output_tokens.
#: One marked by ``reads_files`` gets an open text file for each text, so a long text isn't held in memory.
Backend = Callable[[pd.Series, dict], pd.DataFrame]

PART_BYTES = 1 << 20


def reads_files(backend: Backend) -> Backend:
    backend.reads_files = True
    return backend


def request_key(text: Column, params: dict, *more: Column) -> Column:
    """A hash of a request's text, its parameters and any ``more`` that tells it from another one."""
    return F.sha2(F.concat_ws("\n", F.lit(json.dumps(params, sort_keys=True)), *more, text).cast("binary"), 256)


def byte_parts(text: Column) -> Column:
    """The UTF-8 bytes of a text in parts; one part for an empty text, a NULL part for NULL."""
    def cut(data: Column) -> Column:
        last = F.floor(F.greatest(F.length(data) - 1, F.lit(0)) / PART_BYTES).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * PART_BYTES + 1, F.lit(PART_BYTES)))
    # As a lambda's variable, the text is turned into bytes once, not for every part.
    parts = F.element_at(F.transform(F.array(text.cast("binary")), cut), 1)
    return F.when(text.isNull(), F.array(F.lit(None).cast("binary"))).otherwise(parts)


def put_together(batches: Iterator[pd.DataFrame], as_files: bool, at_once: int) -> Iterator[pd.DataFrame]:
    """Frames of up to ``at_once`` requests (key, request) from their parts (key, part, data), which follow each other.

    Long requests lie in temporary files, which are gone when the next frame is asked for.
    """
    keys, files = [], []

    def frame() -> pd.DataFrame:
        for file in filter(None, files):
            file.seek(0)
        read = (lambda f: io.TextIOWrapper(f, "utf-8", newline="")) if as_files else (lambda f: f.read().decode())
        return pd.DataFrame({"key": keys, "request": pd.Series([f and read(f) for f in files], dtype=object)})

    for batch in batches:
        for key, part, data in zip(batch["key"], batch["part"], batch["data"]):
            if part == 0:
                if len(keys) == at_once:
                    yield frame()
                    for file in filter(None, files):
                        file.close()
                    keys, files = [], []
                keys.append(key)
                files.append(None if data is None else tempfile.SpooledTemporaryFile(PART_BYTES))
            if data is not None:
                files[-1].write(data)
    if keys:
        yield frame()
        for file in filter(None, files):
            file.close()


def send_unanswered(batches: Iterator[pd.DataFrame], folder: str, backend: Backend, params: dict,
                    at_once: int) -> Iterator[pd.DataFrame]:
    """Reply to a partition's requests (key, request); ``folder`` keeps the replies of all tries at it."""
    files, path = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))
    files.create_dir(path, recursive=True)
    known = set()
    for found in files.get_file_info(fs.FileSelector(path)):
        if found.path.endswith(".parquet") and not found.base_name.startswith("_"):
            replies = pq.read_table(found.path, filesystem=files).to_pandas()
            replies = replies[~replies["key"].isin(known)]
            known.update(replies["key"])
            yield replies
    for batch in batches:
        left = batch[~batch["key"].isin(known)]
        for at in range(0, len(left), at_once):
            few = left.iloc[at:at + at_once]
            replies = backend(few["request"].reset_index(drop=True), dict(params)).assign(key=few["key"].values)
            table = pa.Table.from_pandas(replies[_FILE_SCHEMA.names], _FILE_SCHEMA, preserve_index=False)
            name = f"{uuid.uuid4().hex}.parquet"
            pq.write_table(table, f"{path}/_{name}", filesystem=files)
            files.move(f"{path}/_{name}", f"{path}/{name}")  # readers skip names with an underscore
            yield table.to_pandas()


class ReplyStore:
    """The replies below one folder that executors share. Its runs may follow each other, not overlap."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def replies(self) -> DataFrame:
        """All stored replies (key, response, input_tokens, output_tokens)."""
        to_path = self.spark._jvm.org.apache.hadoop.fs.Path
        base = to_path(self.folder)
        files = base.getFileSystem(self.spark._jsc.hadoopConfiguration())
        runs = [f.getPath().toString() for f in files.listStatus(base)] if files.exists(base) else []
        whole = [r for r in runs if files.exists(to_path(f"{r}/replies/_SUCCESS"))]
        broken = [f"{r}/sent" for r in runs if r not in whole and files.exists(to_path(f"{r}/sent"))]
        paths = [f"{r}/replies" for r in whole] + broken
        if not paths:
            return self.spark.createDataFrame([], REPLY_SCHEMA)
        found = self.spark.read.schema(REPLY_SCHEMA).option("recursiveFileLookup", True).parquet(*paths)
        return found.dropDuplicates(["key"]) if broken else found

    def answer(self, requests: DataFrame, backend: Backend, params: dict | None = None, parallelism: int | None = None,
               at_once: int = 16) -> DataFrame:
        """Reply to every request (key, request), sending those without a stored reply, each once.

        ``parallelism`` bounds how many tasks call the backend at once, ``at_once`` how many requests are lost
        with a task. ``requests`` should be a stored table, as it is read again when a task is.
        """
        asked = requests.select("key", "request").dropDuplicates(["key"])
        unanswered = asked.join(self.replies().select("key"), "key", "left_anti")
        run, params = f"{self.folder}/{uuid.uuid4().hex}", dict(params or {})
        as_files = getattr(backend, "reads_files", False)

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            folder = f"{run}/sent/{TaskContext.get().partitionId()}"
            whole = put_together(batches, as_files, at_once)
            return send_unanswered(whole, folder, backend, params, at_once)
        dealt = unanswered.repartition(parallelism or self.spark.sparkContext.defaultParallelism, "key")
        if not unanswered.isEmpty():
            parts = dealt.select("key", F.posexplode(byte_parts(F.col("request"))).alias("part", "data"))
            parts.mapInPandas(send, REPLY_SCHEMA).write.parquet(f"{run}/replies")
        return self.replies().join(asked.select("key"), "key", "left_semi")
