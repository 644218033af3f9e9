"""Runs route every source key to exactly one outcome, and success means the key has output."""

import pytest
from pyspark.sql import functions as F

from placeworks.plans import content, places, reviews
from placeworks.sources.sinks import RunSink
from placeworks.sources.tables import Tables

RUNS = {
    # run, stage, output column holding the key, source table, whether keys must be 36 characters,
    # whether keys already in the ledger are skipped
    "gallery_run": (places.gallery_run, "gallery", "code", "photo_tiles", False, False),
    "features_run": (places.features_run, "features", "code", "about_items", True, True),
    "faq_run": (places.faq_run, "faq", "code", "faq_blocks", True, False),
    "geocode_run": (places.geocode_run, "geocode", "code", "geo_components", False, False),
    "review_feed_run": (reviews.review_feed_run, "reviews", "code", "review_feed", False, True),
}


@pytest.mark.parametrize("name", sorted(RUNS))
def test_each_key_gets_exactly_one_outcome(spark, sf001, name):
    run, stage, key, source, valid_only, skips = RUNS[name]
    t = Tables(spark, sf001)
    sink = RunSink.fresh(spark, f"ledger-test-{name}")
    out = run(spark, sf001, sink)
    ledger = sink.read_ledger().filter(F.col("stage") == stage)
    keys = t.read(source).select("code").filter(F.col("code").isNotNull())
    if valid_only:
        keys = keys.filter(F.length("code") == 36)
    if skips:
        done = t.run_ledger.filter((F.col("stage") == stage) & F.col("key").isNotNull()).select(F.col("key").alias("code"))
        keys = keys.join(done, "code", "left_anti")
    keys = {r.code for r in keys.distinct().collect()}
    rows = ledger.collect()
    assert len(rows) == len({r.key for r in rows}) == len(keys)
    assert {r.key for r in rows} == keys
    with_output = {r[0] for r in out.select(key).distinct().collect()}
    assert {r.key for r in rows if r.status == "success"} == with_output
    assert all(r.reason is not None for r in rows if r.status == "failed")


def test_copy_runs_ledger_every_pending_code(spark, sf001):
    sink = RunSink.fresh(spark, "ledger-test-overview")
    out = content.overview_content_run(spark, sf001, sink)
    rows = sink.read_ledger().filter(F.col("stage") == "overview").collect()
    assert len(rows) == len({r.key for r in rows})
    assert {r.key for r in rows if r.status == "success"} == {r.code for r in out.collect()}
