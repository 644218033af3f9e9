"""Jobs over stored pages, hours, aspects, tokens and CSV tables, on rows written by hand or recomputed in Python."""

import datetime as dt
from collections import Counter, defaultdict

from compare import duckdb_result
from placeworks.operators import ledger as lg
from placeworks.operators import reviews as rv
from placeworks.plans import content
from placeworks.sources import csv
from placeworks.sources.tables import SCHEMAS, Tables

NOON = dt.datetime(2025, 3, 9, 12)


def test_aspect_ratings(spark):
    rows = [("a", ["Food", "4", "Food", " 2,5 ", "Service", "great", "Food"]), ("a", [None, "3", " ", "3", "Food", None, "food", "1"]),
            ("a", []), ("a", None), ("b", ["Food", "5/5", "Room", "4.0"])]
    got = rv.aspect_ratings(spark.createDataFrame(rows, "code string, aspect_spans array<string>")).collect()
    assert sorted(map(tuple, got)) == [("a", "Food", 2, 3.25, 1), ("a", "food", 1, 1.0, 1), ("b", "Room", 1, 4.0, 0)]


def test_filter_over_finished_keys_changes_nothing(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    want = lg.pending_work(t.review_feed, t.run_ledger, "reviews")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "getbit" not in plan(want)
    monkeypatch.setattr(lg, "FILTERED_BYTES", 0)
    got = lg.pending_work(t.review_feed, t.run_ledger, "reviews")
    assert "getbit" in plan(got)
    assert 0 < got.count() == want.count() < t.review_feed.count() and got.exceptAll(want).count() == 0
    nulls = spark.createDataFrame([(None,), ("x",)], "code string")
    assert lg.pending_work(nulls, t.run_ledger, "reviews").count() == 2
    assert lg.pending_work(nulls, t.run_ledger.limit(0), "reviews").count() == 2


def test_token_report(spark, sf001):
    got = {(r.kind, r.month): r for r in content.copy_token_report(spark, sf001).collect()}
    want = duckdb_result(sf001, """
        SELECT kind, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS responses, count(DISTINCT code) AS places,
               sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0)) AS tokens
        FROM (SELECT DISTINCT ON (code, kind, created_at) * FROM completions) GROUP BY 1, 2""")
    assert {k: (r.responses, r.places, r.tokens) for k, r in got.items()} == \
        {(w.kind, w.month.date()): (w.responses, w.places, w.tokens) for w in want.itertuples()}
    t = Tables(spark, sf001)
    overviews = content.ct.accepted_overviews(t.completions, t.taxonomy).collect()
    months = Counter(r.created_at.date().replace(day=1) for r in overviews)
    assert {m: r.published for (kind, m), r in got.items() if kind == "overview" and r.published} == months
    assert sum(r.published_tokens for (kind, _), r in got.items() if kind == "overview") == \
        sum(r.input_token + r.output_token for r in overviews)
    assert all(r.published <= r.places for r in got.values())


def test_outcomes_are_appended_once(spark, tmp_path):
    # Made-up keys with everything that CSV treats specially.
    odd = ['say "hi"', "a,b", "back\\slash\\", "two\nlines", " outer ", "phở 😀", "", None, '"', "x", "x"]
    at = dt.datetime(2025, 1, 2, 3, 4, 5, 678901)
    rows = [(f"stage {i % 2}", key, "failed" if i % 3 else "success", odd[-i], 7 + i % 2, at) for i, key in enumerate(odd)]
    ledger = spark.createDataFrame(rows, SCHEMAS["run_ledger"])
    tables = csv.OutcomeTables(spark, str(tmp_path))
    assert tables.read().count() == 0
    # An attempt that broke off left part of its files; they don't count.
    ledger.select("stage", "status", "key").write.partitionBy("stage", "status").csv(f"{tables.tables}/attempt=7-broken")
    assert [tables.append(ledger, n) for n in (7, 8, 8, 7)] == [True, True, False, False]
    want = [(s, o, k or None, r or None, n, a) for s, k, o, r, n, a in rows]
    assert sorted(map(repr, map(tuple, tables.read().collect()))) == sorted(map(repr, want))


def test_curated_lists_keep_their_lines(spark, tmp_path):
    (tmp_path / "c.csv").write_text('category\n"Cafe "\n""\n"Bar, ""B"""\n', encoding="utf-8")
    (tmp_path / "f.csv").write_text('﻿main_feature,feature\n Rooms ,wifi\nRooms,\n,N/A\nRooms,wifi\n', encoding="utf-8")
    got = csv.taxonomy_records(spark, str(tmp_path), [("c.csv", "category", False), ("f.csv", "feature", True)])
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        ("category", 1, None, "Cafe"), ("category", 3, None, 'Bar, "B"'),
        ("feature", 1, "Rooms", "wifi"), ("feature", 3, None, "N/A"), ("feature", 4, "Rooms", "wifi")]
