import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placeworks.llm import mixing, quality, url_rules, vector_dedup, warc


def test_loser_tree_merges_lists():
    rng = random.Random(1)
    for k in range(9):
        lists = [sorted((rng.randrange(20),) for _ in range(rng.randrange(6))) for _ in range(k)]
        assert [lists[i][at] for i, at in warc.LoserTree(lists)] == sorted(x for part in lists for x in part)


def test_archives_give_back_every_capture(spark, monkeypatch):
    big, pages = "ä" * 60, []
    for i, html in enumerate([big, big, "short", "short", None, "", big + "\r\n\r\n", "x" * 300_000]):
        pages.append((i, f"https://www.Example.org/p{i % 3}?q=é {i}", html))
    pages += [(1, "no scheme", big), (None, None, big)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(6)
    monkeypatch.setattr(warc, "FAN_IN", 4)  # more than one pass
    rows = warc.archive_pages(df).collect()
    assert [r.url_key for r in rows] == sorted(warc.url_key(u) for _, u, _ in pages)
    want = sorted((i if i is not None else -1, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                   0 if h == big and i == 1 else None) for i, _, h in pages)
    got = sorted((-1 if r.page_id is None else r.page_id, r.payload_bytes, r.payload_digest,
                  r.refers_to if r.page_id is not None else None) for r in rows)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert {(r.page_id, r.refers_to) for r in rows if r.record_type == "revisit"} == {(1, 0)}
    assert warc.archive_pages(df.limit(0)).collect() == []


def test_longest_rule_decides(spark):
    urls = ["https://a.example.net/en/1", "http://NET/x", "http://net", "ftp://example.com/de/", "https://x.org/fr/?a",
            "https://x.org/frx", None, "example.net/en/", "https://notnet/", "https://x.org/login", "http://a/?u=http://net/"]
    rules = url_rules.host_rules(spark, [("block", "net", "/"), ("allow", "example.net", "/en/"),
                                         ("block", "example.com", "/de/"), ("allow", "org", "/fr/")])
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_rules.judge_urls(df, rules.unionByName(url_rules.word_rules(spark))).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("net", "/x", "net/", "block"),
        2: ("net", "", None, "allow"), 3: ("example.com", "/de/", "example.com/de/", "block"),
        4: ("x.org", "/fr/", "org/fr/", "allow"), 5: ("x.org", "/frx", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("notnet", "/", None, "allow"), 9: ("x.org", "/login", None, "block"),
        10: ("a", "/", None, "allow")}


def _deal(sizes, weights):
    """Deal 150 % of all sizes by weight, stopping sources at twice their size, until none is above."""
    left, target, full = 1.5 * sum(sizes), [0.0] * len(sizes), set()
    while True:
        rest = [i for i in range(len(sizes)) if i not in full]
        budget = left - sum(2 * sizes[i] for i in full)
        for i in rest:
            target[i] = budget * weights[i] / sum(weights[j] for j in rest)
        above = {i for i in rest if target[i] > 2 * sizes[i]}
        if not above:
            return target
        for i in above:
            target[i] = 2 * sizes[i]
        full |= above


def test_sources_reach_their_targets(spark):
    rng = random.Random(2)
    rows = [(n, s, rng.randrange(200), rng.random()) for n, s in enumerate(rng.choices(["a", "b", "é", "z", None], [9, 1, 3, 2, 1], k=900))]
    rows += [(5000, "a", None, None), (5000, "a", 7, 0.0), (None, "void", 0, 1.0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    weight = F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), F.col("source_rank") % 3)
    out = mixing.mix_sources(df, weight)
    got = out.collect()
    assert sorted(got, key=repr) == sorted(mixing.mix_sources(df.repartition(5), weight).collect(), key=repr)
    names = ["a", "b", "void", "z", "é", None]
    sizes = [sum(r[2] or 0 for r in rows if r[1] == n) for n in names]
    want = _deal(sizes, [3, 1, 2, 3, 1, 2])
    for size, target in zip(sizes, want):
        own = [r for r in got if r.source_size == size]
        assert all(abs(r.target - target) < 1e-6 and r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 1
    assert mixing.mix_sources(df.limit(0), weight).collect() == []


def _junk(rng):
    return " ".join(f"BUY{rng.randrange(99)}!! $$$" for _ in range(12))


def _prose(rng):
    return " ".join(f"word{'abcdefg'[rng.randrange(7)]}" for _ in range(12)).capitalize() + "."


def test_quality_of_unseen_texts(spark):
    rng = random.Random(3)
    docs = [(n, "\n".join((_prose if n % 2 else _junk)(rng) for _ in range(rng.randrange(1, 9)))) for n in range(300)]
    labels = spark.createDataFrame([(n, n % 2) for n in range(300)] + [(300, None)], "doc_id long, quality int")
    df = spark.createDataFrame(docs + [(300, None), (301, ""), (302, "\n\n")], "doc_id long, text string")
    model = quality.train(df, labels, F.col("doc_id") < 200)
    scores = {r.doc_id: r.score for r in quality.score_quality(df.withColumn("score", F.lit("x")), model).collect()}
    assert all((scores[n] >= 0.5) == n % 2 for n in range(200, 300)) and all(0 <= s <= 1 for s in scores.values())
    mixed = model.line_quality(*[quality.line_features(pa.array(["\n".join([_prose(rng)] * 4 + [_junk(rng)] * 4)]))[i] for i in (0, 2)])
    assert mixed[0] > mixed[-1]
    assert quality.train(df, labels.limit(0), F.lit(True)).score(pa.array(["a"])).tolist() == pytest.approx([0.5])


def test_messages_give_the_marginals_of_all_labelings():
    rng = np.random.default_rng(4)
    evidence, t = rng.normal(size=5), rng.normal(size=(2, 2))
    forward, backward = quality.messages(evidence, np.array([5]), t)
    weights = {}
    for n in range(32):
        y = [n >> i & 1 for i in range(5)]
        weights[tuple(y)] = np.exp(sum(e for e, on in zip(evidence, y) if on) + sum(t[a, b] for a, b in zip(y, y[1:])))
    for i in range(5):
        good = sum(w for y, w in weights.items() if y[i]) / sum(weights.values())
        assert 1 / (1 + np.exp(-(forward + evidence + backward)[i])) == pytest.approx(good)


def test_vector_links_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(40):
        base = rng.normal(size=16)
        label = int(rng.integers(3))
        rows += [((base + rng.normal(size=16) * noise).tolist(), label) for noise in (0, 0, 0.03, 0.1, 0.14, 0.2)]
    rows += [(None, 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None] * 16, 1), ([1.0], 1), (rows[0][0], None)]
    usable = [i for i, (v, label) in enumerate(rows) if i < 240]
    x = np.array([rows[i][0] for i in usable])
    x /= np.sqrt((x**2).sum(axis=1))[:, None]
    labels = np.array([rows[i][1] for i in usable])
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    root = np.arange(len(usable))
    for _ in usable:
        root = np.where(linked, root, len(rows)).min(axis=1)
    df = spark.createDataFrame([(i, v, label) for i, (v, label) in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_vectors(df).collect()}
    want = {i: (int(linked[i].sum()) - 1, int(root[i]), root[i] == i) for i in usable}
    assert got == want | {i: (0, i, True) for i in range(240, len(rows))}
    assert vector_dedup.near_vectors(df.limit(0)).collect() == []


def test_vectors_of_each_length_are_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 0.0]), (5, [0.0, 1.0, 0.0]), (6, [3.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_vectors(df).collect()} == \
        {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6)}


def test_quality_learns_from_whole_texts(spark, monkeypatch):
    """Made-up texts whose last lines alone tell good from bad."""
    rng = random.Random(12)
    start = [_prose(rng) for _ in range(80)]
    rows = [(n, "\n".join(start + [(_junk if n % 2 else _prose)(rng) for _ in range(80)])) for n in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(80)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(df, quality.train(df, labels, F.col("doc_id") < 60)).collect()}
    assert all((scores[n] > 0.5) == (n % 2 == 0) for n in range(60, 80))


def test_thousands_of_url_rules_judge_as_if_each_was_tried(spark):
    """Made-up rules and URLs over a few words, so that many rules fit one URL."""
    rng, words = random.Random(4), ["shop", "news", "blog", "de", "en", "old", "a", "b1", "wiki", "my-site"]
    host = lambda most: ".".join(rng.choices(words, k=rng.randint(1, most)))
    path = lambda most: "/" + "".join(rng.choice(words) + rng.choice(["/", "/", "-", ""]) for _ in range(rng.randint(0, most)))
    rules = {(host(3), path(2)): rng.choice(["allow", "block"]) for _ in range(3000)}
    urls = [f"https://{host(4)}{path(4)}{rng.choice(['', '?q=shop', '#news'])}" for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    indexed = url_rules.host_rules(spark, [(verdict, *rule) for rule, verdict in rules.items()])
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(df, indexed).collect()}
    for i, url in enumerate(urls):
        site, _, rest = url.removeprefix("https://").partition("/")
        rest = "/" + rest.partition("?")[0].partition("#")[0]
        fit = [(len(h + p), h + p, verdict) for (h, p), verdict in rules.items()
               if f".{site}".endswith(f".{h}") and rest.startswith(p)]
        assert got[i] == (max(fit)[1:] if fit else (None, "allow")), url
    assert url_rules.judge_urls(df.limit(0), indexed).collect() == []
