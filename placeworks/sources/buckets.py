"""Tables kept in buckets by a hash of their key, so that a change touches only the buckets of its keys.

Each change writes one folder per bucket below an attempt of its own; a commit marker makes it count (see
``BatchOutputs``). Nothing is deleted: a merged bucket's last folder replaces the earlier ones for readers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeworks.session import no_rows, stored
from placeworks.sources.batches import BatchOutputs

BUCKETS = 64


class BucketTable:
    """A table below ``base``. The number of buckets is part of its folder and holds for good."""

    def __init__(self, spark: SparkSession, base: str, schema: T.StructType, keys: list[str], buckets: int = BUCKETS):
        self.spark, self.schema, self.keys = spark, schema, keys
        found = [int(name[3:]) for name in BatchOutputs(spark, base).names() if name.startswith("of=")]
        self.buckets = found[0] if found else buckets
        self.outputs = BatchOutputs(spark, f"{base.rstrip('/')}/of={self.buckets}")

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``; no more numbers than buckets reach the driver."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def _read(self, choose: Callable[[list[tuple[int, int, str]]], Iterable[str]]) -> DataFrame:
        """Read the folders chosen from all (number, bucket, folder); a change that is wanted as a whole is one path."""
        parts = self.outputs.parts("bucket")
        parent = lambda folder: folder.rpartition("/")[0]
        chosen = set(choose(parts))
        held, wanted = Counter(parent(f) for _, _, f in parts), Counter(map(parent, chosen))
        paths = sorted({parent(f) if wanted[parent(f)] == held[parent(f)] else f for f in chosen})
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", True).parquet(*paths) if paths \
            else no_rows(self.spark, self.schema)

    def added(self, buckets: list[int] | None = None, after: int = -1) -> DataFrame:
        """All rows that changes later than number ``after`` wrote into these buckets."""
        return self._read(lambda parts: [folder for number, b, folder in parts
                                         if number > after and (buckets is None or b in buckets)])

    def current(self, buckets: list[int] | None = None) -> DataFrame:
        """What the last merge of each bucket left in it."""
        return self._read(lambda parts: {b: folder for _, b, folder in parts if buckets is None or b in buckets}.values())

    def _write(self, rows: DataFrame, attempt: str) -> bool:
        placed = rows.select(*self.schema.names, self.bucket().alias("bucket"))
        placed.repartition("bucket").write.partitionBy("bucket").parquet(self.outputs.path(attempt, "rows"))
        return self.outputs.commit(attempt)

    def add(self, rows: DataFrame, number: int) -> bool:
        """Write ``rows`` as change ``number``; nothing happens if that was committed before."""
        return not self.outputs.committed(number) and self._write(rows, self.outputs.new_attempt(number))

    def merge(self, rows: DataFrame, pick: Callable[[DataFrame], DataFrame], number: int | None = None) -> bool:
        """Unite ``rows`` with what their buckets hold, keep what ``pick`` does, and rewrite these buckets alone.

        ``pick`` must give the same rows for any order and split of its input. ``rows`` are written first, so
        that the buckets they touch and the rows merged are of one reading.
        """
        attempt = self.outputs.new_attempt(self.outputs.last() + 1 if number is None else number)
        rows = stored(rows.select(self.schema.names), self.outputs.path(attempt, "changes"))
        return self._write(pick(self.current(self.touched(rows)).unionByName(rows)), attempt)
