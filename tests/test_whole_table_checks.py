"""Whole-table checks of jobs against plain-Python readings of the same rules."""

import datetime as dt
import json
import math
import re
import tempfile
import unicodedata

import duckdb

from placeworks.plans import captures, content, profiles, reviews
from placeworks.sources.tables import Tables


def _table(data_dir, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')").fetchall(), \
        [d[0] for d in duckdb.sql(f"DESCRIBE SELECT * FROM read_parquet('{data_dir}/{name}.parquet')").fetchall()]


def _rows(data_dir, name):
    rows, cols = _table(data_dir, name)
    return [dict(zip(cols, r)) for r in rows]


def _path(obj, *idx):
    for i in idx:
        if not isinstance(obj, list) or not -len(obj) <= i < len(obj) or i < 0:
            return None
        obj = obj[i]
    return obj


def _str(v):
    if v is None or isinstance(v, (list, dict)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def _int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return int(v)
    return None


def _state(body):
    try:
        outer = json.loads(body)
    except (TypeError, ValueError):
        return None
    s = _path(outer, 3, 6)
    if not isinstance(s, str) or not s.startswith(")]}'"):
        return None
    try:
        return json.loads(s[4:])
    except ValueError:
        return None


def _ts(us):
    if not isinstance(us, (int, float)) or isinstance(us, bool):
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=math.floor(us / 1_000_000))


def test_featured_reviews_extract_matches_json_reading(spark, sf001):
    expected = []
    for c in _rows(sf001, "page_captures"):
        if c["kind"] != "place" or c["status"] != 200:
            continue
        st = _state(c["body"])
        if st is None:
            continue
        p = _path(st, 6)
        items = _path(p, 175, 9, 0, 0) if isinstance(p, list) else None
        for i, item in enumerate(items if isinstance(items, list) else []):
            r = _path(item, 0)
            o = _path(r, 3)
            guide = _str(_path(r, 1, 4, 0, 12, 0))
            photos = _path(r, 2, 2)
            photo_urls = [_str(_path(ph, 1, 6, 0)) for ph in (photos if isinstance(photos, list) else [])]
            expected.append((
                c["capture_id"], _str(_path(p, 78)), i, _str(_path(r, 0)), _int(_path(r, 2, 0, 0)),
                _str(_path(r, 2, 15, 0, 0)), _str(_path(r, 2, 15, 1, 0)), _str(_path(r, 1, 6)),
                _ts(_path(r, 1, 2) if _path(r, 1, 2) is not None else _path(r, 1, 3)),
                _str(_path(o, 14, 0, 0)), _str(_path(o, 14, 1, 0)),
                _str(_path(o, 3)) if _path(o, 3) is not None else _str(_path(o, 4)),
                _ts(_path(o, 1) if _path(o, 1) is not None else _path(o, 2)),
                _int(_path(r, 4, 1)), _int(_path(r, 1, 4, 0, 1)), _int(_path(r, 1, 4, 0, 2)),
                guide is not None and "local " in guide.lower(), [u for u in photo_urls if u is not None]))
    got = [tuple(r) for r in captures.featured_reviews_extract(spark, sf001).collect()]
    assert len(got) == len(expected) > 0
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_place_records_export_contacts_and_reviews(spark, sf001):
    caps = _rows(sf001, "page_captures")
    places = {}
    for c in caps:
        if c["kind"] != "place" or c["status"] != 200:
            continue
        st = _state(c["body"])
        pid = _str(_path(_path(st, 6), 78)) if st is not None else None
        if pid is None:
            continue
        key = (c["fetched_at"], c["capture_id"])
        if pid not in places or key > places[pid][0]:
            places[pid] = (key, _path(st, 6))
    contacts = {}
    for c in caps:
        if c["kind"] == "contact" and c["ref"] is not None:
            key = (c["fetched_at"], c["capture_id"])
            if c["ref"] not in contacts or key > contacts[c["ref"]][0]:
                contacts[c["ref"]] = (key, c)
    got = {r.place_id: r for r in captures.place_records_export(spark, sf001).collect()}
    assert set(got) == set(places)
    for pid, (_, p) in places.items():
        r = got[pid]
        w = _str(_path(p, 7, 0))
        if w is not None and w.startswith("/url?q="):
            w = w[7:]
        if w is not None and "&opi" in w:
            w = w.split("&opi")[0]
        assert r.website == w
        items = _path(p, 175, 9, 0, 0)
        ids = [_str(_path(x, 0, 0)) for x in (items if isinstance(items, list) else [])]
        assert [x.review_id for x in r.detailed_reviews] == ids
        if w is None:
            assert r.contact_status == "no_website"
        elif pid not in contacts:
            assert r.contact_status == "no_result"
        else:
            body = contacts[pid][1]
            try:
                v = json.loads(body["body"])
            except (TypeError, ValueError):
                v = None
            if body["status"] == 200 and isinstance(v, dict):
                assert r.contact_status == "ok" and r.emails == (v.get("emails") or [])
            else:
                assert r.contact_status != "ok" and r.emails == [] and r.linkedin is None


def _card(text):
    if text is None or text.strip() == "":
        return ""
    t = unicodedata.normalize("NFKD", text.replace("\n", "."))
    t = "".join(ch for ch in t if not unicodedata.combining(ch)).replace("\t", "")
    return " ".join(t.split())


def test_review_text_clean_card_mode(spark, sf001):
    expected = sorted((r["review_id"], _card(r["review_text"])) for r in _rows(sf001, "review_feed"))
    got = sorted((r.review_id, r.text_clean) for r in reviews.review_text_clean(spark, sf001).collect())
    assert got == expected


def test_place_codes_are_stable_unique_and_shaped(spark, sf001):
    a = {r.place_id: r.code for r in captures.place_code_assign(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.place_id: r.code for r in captures.place_code_assign(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b and len(set(a.values())) == len(a)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", c) for c in a.values())
    ids = {r.place_id for r in captures.place_state_extract(spark, sf001).collect() if r.place_id is not None}
    assert set(a) == ids


def test_rating_quantiles_within_one_percent(spark, sf001):
    latest = {}
    for p in _rows(sf001, "place_profiles"):
        if p["code"] is None or len(p["code"]) != 36:
            continue
        if p["code"] not in latest or p["fetched_at"] > latest[p["code"]]["fetched_at"]:
            latest[p["code"]] = p
    groups = {}
    for p in latest.values():
        tok = (p["rating"] or "").split(" ")[0] if p["rating"] is not None else None
        try:
            r = float(tok) if tok is not None else None
        except ValueError:
            r = None
        if r is not None and p["brand_type"] is not None:
            groups.setdefault(p["brand_type"], []).append(r)
    got = {r.brand_type: r for r in profiles.rating_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k].n == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90)):
            target = math.ceil(q * n)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_profiles_upsert_is_idempotent_and_order_free(spark, sf001):
    t = Tables(spark, sf001)
    rows = t.place_profiles
    first, second = rows.randomSplit([1.0, 1.0], seed=5)
    root = tempfile.mkdtemp(prefix="upsert-test-")
    profiles.profiles_upsert_into(spark, second, f"{root}/a")
    two_step = profiles.profiles_upsert_into(spark, first, f"{root}/a")
    again = profiles.profiles_upsert_into(spark, rows, f"{root}/a")
    one_step = profiles.profiles_upsert_into(spark, rows, f"{root}/b")
    assert two_step.exceptAll(one_step).count() == 0 and one_step.exceptAll(two_step).count() == 0
    assert again.exceptAll(one_step).count() == 0 and one_step.count() == again.count()
    n_codes = rows.filter("length(code) = 36").select("code").distinct().count()
    assert one_step.count() == n_codes


def test_category_criteria_summary_from_published_photo_copy(spark, sf001):
    photos = content.photo_content_run(spark, sf001).collect()
    accepted = {r.code: r.category for r in content.place_attributes_lookup(spark, sf001).collect()}
    sums = {}
    for r in photos:
        for k, v in (r.sub_score or {}).items():
            sums.setdefault((accepted[r.code], k), []).append(v)
    got = {(r.category, r.criterion): r for r in content.category_criteria_summary(spark, sf001).collect()}
    # photo_content_run skips codes with a success ledger row; the summary does not, so it covers more.
    for key, vals in sums.items():
        assert got[key].places >= len(vals)
    assert all(g.min_score <= g.avg_score <= g.max_score for g in got.values())


def test_place_duplicate_clusters_match_union_find(spark, sf001):
    from placeworks.plans import quality
    caps = _rows(sf001, "page_captures")
    nodes, host_of, phones_of = set(), {}, {}
    for c in caps:
        if c["kind"] == "place" and c["status"] == 200:
            st = _state(c["body"])
            if st is None:
                continue
            p = _path(st, 6)
            pid = _str(_path(p, 78))
            if pid is None:
                continue
            nodes.add(pid)
            w = _str(_path(p, 7, 0))
            if w is not None and w.startswith("/url?q="):
                w = w[7:]
            if w is not None and "&opi" in w:
                w = w.split("&opi")[0]
            if w is not None and "//" in w:
                host = w.split("//", 1)[1].split("/")[0].lower()
                host_of.setdefault(pid, set()).add(host[4:] if host.startswith("www.") else host)
    for c in caps:
        if c["kind"] == "contact" and c["status"] == 200 and c["ref"] in nodes:
            try:
                v = json.loads(c["body"])
            except (TypeError, ValueError):
                continue
            if isinstance(v, dict):
                for ph in v.get("phones") or []:
                    digits = re.sub(r"[^0-9]", "", ph or "")
                    if len(digits) >= 7:
                        phones_of.setdefault(c["ref"], set()).add(digits)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_token = {}
    for n in nodes:
        for h in host_of.get(n, ()):
            by_token.setdefault(("h", h), []).append(n)
        for ph in phones_of.get(n, ()):
            by_token.setdefault(("p", ph), []).append(n)
    for members in by_token.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in comp.values() for n in g}
    got = {r.place_id: (r.cluster_id, r.cluster_size) for r in quality.place_duplicate_clusters(spark, sf001).collect()}
    assert got == expected
    assert any(size > 1 for _, size in expected.values())


def _feed_clean(text):
    if text is None:
        return None
    t = "".join(" " if ch.isspace() else ch for ch in text)
    return t.replace("'", "").replace('"', "").strip()


def test_review_text_clean_feed_mode(spark, sf001):
    expected = sorted(((r["review_id"], _feed_clean(r["review_text"])) for r in _rows(sf001, "review_feed")),
                      key=repr)
    got = sorted(((r.review_id, r.text_clean) for r in reviews.review_text_clean(spark, sf001, "feed").collect()),
                 key=repr)
    assert got == expected


def test_compact_text_drops_stop_words_and_keeps_negations(spark, sf001):
    rows = reviews.review_text_compact(spark, sf001).collect()
    assert rows
    words = {w for r in rows if r.text_compact is not None for w in r.text_compact.split(" ") if w}
    assert not words & {"the", "and", "was", "is"}
    assert all(w == w.lower() and w.isascii() for w in words)
    df = spark.createDataFrame([("r", dt.datetime(2024, 1, 1), "The food was NOT good, and never cheap.")],
                               "review_id string, fetched_at timestamp_ntz, review_text string")
    from placeworks.operators.reviews import review_text_compact
    assert review_text_compact(df).first().text_compact == "food not good , never cheap ."


def test_batch_generate_one_completion_per_prompt(spark, sf001):
    gen = content.batch_generate(spark, sf001)
    prompts = content.prompt_build(spark, sf001)
    assert gen.count() == prompts.count() > 0
    keys = {(r.code, r.kind) for r in gen.collect()}
    assert keys == {(r.code, r.kind) for r in prompts.collect()}
    overview = {r.code: r.response for r in gen.filter("kind = 'overview'").collect()}
    assert all("Brand Category:" in v for v in overview.values())


def _rating(label):
    m = re.search(r"(\d+(?:[.,]\d+)?)", label or "")
    return float(m.group(1).replace(",", ".")) if m else 0.0


def test_reviews_top_n_by_rating(spark, sf001):
    latest = {}
    for r in _rows(sf001, "review_feed"):
        k = (r["code"], r["review_id"])
        if k not in latest or r["fetched_at"] > latest[k]["fetched_at"]:
            latest[k] = r
    by_code = {}
    for (code, rid), r in latest.items():
        by_code.setdefault(code, []).append(r)
    for mode, sign in (("highest", -1), ("lowest", 1)):
        expected = set()
        for code, rows in by_code.items():
            rows.sort(key=lambda r: (sign * _rating(r["rating_label"]), r["page_no"], r["pos"], r["review_id"]))
            expected |= {(code, i + 1, r["review_id"]) for i, r in enumerate(rows[:20])}
        got = {(r.code, r.rank, r.review_id) for r in reviews.reviews_top_n(spark, sf001, 20, mode).collect()}
        assert got == expected
