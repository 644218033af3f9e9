"""Bucketed tables: a change reads and rewrites only the buckets of its keys."""

import datetime as dt

from pyspark.sql import functions as F

from placeworks.operators.keys import latest_by
from placeworks.plans.profiles import profiles_upsert_into
from placeworks.sources.buckets import BucketTable
from placeworks.sources.tables import SCHEMAS, Tables
from placeworks.streaming import incremental as inc

NOON = dt.datetime(2025, 3, 9, 12)


def test_one_updated_key_rewrites_one_bucket(spark, sf001, tmp_path):
    profiles = Tables(spark, sf001).place_profiles
    parts = profiles.randomSplit([1.0, 1.0], seed=5)
    path = str(tmp_path / "current")
    profiles_upsert_into(spark, parts[1], path)
    current = profiles_upsert_into(spark, parts[0], path)
    want = latest_by(profiles.filter("length(code) = 36"), ["code"], "fetched_at")
    assert sorted(map(repr, current.collect())) == sorted(map(repr, want.collect()))
    table = BucketTable(spark, path, SCHEMAS["place_profiles"], ["code"], buckets=7)
    assert table.buckets == 64  # the table's own number holds
    before = {b: p for _, b, p in table.outputs.parts("bucket")}
    one = want.orderBy("code").limit(1).withColumn("fetched_at", F.lit(dt.datetime(2030, 1, 1))).withColumn("phone", F.lit("new"))
    one = one.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["place_profiles"]])
    after = profiles_upsert_into(spark, one, path)
    assert after.count() == want.count() and after.filter("phone = 'new'").count() == 1
    now = {b: p for _, b, p in table.outputs.parts("bucket")}
    assert [b for b in now if now[b] != before.get(b)] == table.touched(one)
    assert profiles_upsert_into(spark, parts[0], path).filter("phone = 'new'").count() == 1
    assert profiles_upsert_into(spark, one.limit(0), path).count() == want.count()


def test_many_small_files_are_judged_once(spark, tmp_path, monkeypatch):
    """Each trigger takes one file; a place's items are spread over files, some of which arrive later."""
    codes = [f"{i:036d}" for i in range(8)]
    schema = SCHEMAS["about_items"]

    def arrive(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "about" / name))
    for n in range(6):
        arrive(f"a{n}", [(c, "Amenities", n, f"item {n}", NOON) for c in codes[:4]])
    reads = []
    added = BucketTable.added
    monkeypatch.setattr(BucketTable, "added", lambda self, buckets=None, after=-1:
                        reads.append(buckets) or added(self, buckets, after))
    run = lambda: inc.incremental_stage_run(spark, str(tmp_path / "about" / "*"), "features", ledger, str(tmp_path / "run"), 1)
    ledger = spark.createDataFrame([(("features"), codes[0], "failed", None, 1, NOON)], inc.LEDGER_SCHEMA)
    assert {r.key for r in run().collect()} == set(codes[1:4])
    assert len(reads) == 2  # new keys, then their buckets
    table = BucketTable(spark, str(tmp_path / "run/stage=features/arrived"), schema, ["code"])
    assert table.outputs.last() == 5
    assert reads[1] == table.touched(spark.createDataFrame([(c,) for c in codes[1:4]], "code string"))
    output = lambda: spark.read.parquet(str(tmp_path / "run/stage=features/attempts/*/output"))
    assert output().count() == 18
    arrive("b", [(codes[1], "Amenities", 9, "late", NOON), (codes[5], "Amenities", 0, "new", NOON)])
    assert {r.key for r in run().collect()} == {*codes[1:4], codes[5]}
    assert reads[-1] == table.touched(spark.createDataFrame([(codes[5],)], "code string"))
    assert output().count() == 19 and run().count() == 4 and len(reads) == 4
