"""Jobs without reference SQL, checked against brute force, exact recomputation or round trips."""

import itertools
import os
import random
import tempfile

import pytest

from pyspark.sql import functions as F

from placeworks.operators import similarity as sim
from placeworks.operators.reviews import reviewer_count_approx
from placeworks.sources.tables import SCHEMAS, Tables
from placeworks.streaming import incremental as inc


def _texts(seed=7, n=120):
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(vocab) for _ in range(rng.randint(12, 60))) for _ in range(n)]
    docs = list(base)
    for i in range(0, n, 6):  # near copies: one word replaced, one word appended
        words = base[i].split()
        words[len(words) // 2] = "changed"
        docs.append(" ".join(words))
        docs.append(base[i] + " extra")
    docs.append("too short text")
    docs.append(None)
    return docs


def _brute(docs, k=3, min_words=10):
    sets = {}
    for i, t in enumerate(docs):
        if t is None:
            continue
        w = t.lower().split()
        if len(w) >= min_words:
            sets[i] = {tuple(w[j:j + k]) for j in range(len(w) - k + 1)}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        out[(a, b)] = inter / (len(sets[a]) + len(sets[b]) - inter)
    return out


def test_near_duplicates_against_brute_force(spark):
    docs = _texts()
    df = spark.createDataFrame([(f"{i:05d}", t) for i, t in enumerate(docs)], "doc_id string, review_text string")
    got = {(int(r.doc_a), int(r.doc_b)): r.similarity
           for r in sim.near_duplicate_pairs(sim.shingle_sets(df), 0.7).collect()}
    truth = _brute(docs)
    assert all(abs(truth[p] - s) < 1e-9 and s >= 0.7 for p, s in got.items())
    high = [p for p, s in truth.items() if s >= 0.9]
    assert high and sum(p in got for p in high) >= 0.95 * len(high)


def test_sets_are_hashed_where_they_lie(spark):
    sets = spark.range(5000).selectExpr("id AS doc_id", "transform(sequence(0, 20), i -> concat(id % 2500, ' ', i)) AS shingles")
    bands = sim.minhash_bands(sets, 10, 4)
    assert "Exchange" not in bands._jdf.queryExecution().executedPlan().toString()
    found = {r.doc_id: tuple(r.buckets) for r in bands.collect()}
    assert len(found) == 5000 and all(found[i] == found[i + 2500] for i in range(2500))
    assert len({b for buckets in found.values() for b in buckets}) == 10 * 2500


def test_reviewer_estimate_is_exact_below_one_hundred(spark):
    rows = [("a", f"r{i}", f"u{i % 40}") for i in range(90)] + [("b", f"s{i}", None) for i in range(5)] + \
           [("c", f"x{i}", f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "code string, review_id string, user_name string")
    got = {r.code: (r.reviews, r.reviewers) for r in reviewer_count_approx(df).collect()}
    assert got["a"] == (90, 40) and got["b"] == (5, 0)
    assert got["c"][0] == 3000 and abs(got["c"][1] - 3000) <= 0.05 * 3000


def test_review_stream_dedupe_restart_and_late_rows(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(scratch, "src")
    root = os.path.join(scratch, "run")
    feed = Tables(spark, sf001).review_feed
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=11)
    # The first run sees one file; the restarted run picks up the two files that arrive later,
    # which hold captures older than some rows already consumed.
    parts[0].write.parquet(os.path.join(src, "a"))
    inc.review_stream_dedupe(spark, src + "/*", root)
    parts[1].write.parquet(os.path.join(src, "b"))
    parts[2].write.parquet(os.path.join(src, "c"))
    got = inc.review_stream_dedupe(spark, src + "/*", root)
    expected = feed.groupBy("review_id").agg(F.min("fetched_at").alias("fetched_at"))
    assert got.count() == expected.count()
    assert got.select("review_id", "fetched_at").exceptAll(expected).count() == 0


def test_incremental_stage_rerun_adds_nothing(spark, sf001):
    t = Tables(spark, sf001)
    root = tempfile.mkdtemp(prefix="incr-test-")
    first = inc.incremental_stage_run(spark, t.path("about_items"), "features", t.run_ledger, root)
    n = first.count()
    source_keys = t.about_items.filter(F.length("code") == 36).select("code").distinct()
    done = t.run_ledger.filter((F.col("stage") == "features") & F.col("key").isNotNull()).select("key")
    expected = source_keys.join(done, source_keys.code == done.key, "left_anti").count()
    assert n == expected and first.select("key").distinct().count() == n
    again = inc.incremental_stage_run(spark, t.path("about_items"), "features", t.run_ledger, root)
    assert again.count() == n
    # A fresh run over the same input whose ledger already holds the appended rows adds nothing.
    ledger = t.run_ledger.unionByName(first)
    root2 = tempfile.mkdtemp(prefix="incr-test-")
    assert inc.incremental_stage_run(spark, t.path("about_items"), "features", ledger, root2).count() == 0


def test_schemas_cover_every_listing_table(spark, sf001):
    t = Tables(spark, sf001)
    for name in SCHEMAS:
        assert t.read(name).schema == SCHEMAS[name]
