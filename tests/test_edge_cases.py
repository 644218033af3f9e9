"""Edge cases of the row-level rules, on small rows built here."""

import datetime as dt
import json

from pyspark.sql import functions as F
from placeworks.functions.urls import form_encode, url_keys
from placeworks.operators import captures as cap
from placeworks.operators import content as ct
from placeworks.operators import faq as fq
from placeworks.operators import hours as hr
from placeworks.operators import images as im
from placeworks.operators import reviews as rv


def hours_rows(spark, text):
    df = spark.createDataFrame([("c", "n", text)], "code string, orignalname string, hour string")
    return [(r.day, r.openingHour, r.openingType, r.closingHour, r.closingType)
            for r in hr.hours_explode(df).collect()]


def test_hours_day_entries_and_closed(spark):
    assert hours_rows(spark, "Monday, 9 AM to 5:30 PM; Tuesday, Closed") == [
        ("Monday", "09:00", "AM", "05:30", "PM")]


def test_hours_single_marker_applies_to_both_ends(spark):
    rows = hours_rows(spark, "Friday, 11 AM to 2 PM, 5 to 10 PM")
    assert rows == [("Friday", "11:00", "AM", "02:00", "PM"), ("Friday", "05:00", "PM", "10:00", "PM")]


def test_hours_single_24h_entry_gives_monday_to_saturday(spark):
    rows = hours_rows(spark, "14:00 - 11:00")
    assert len(rows) == 6 and rows[0] == ("Monday", "02:00", "PM", "11:00", "AM")
    assert {r[0] for r in rows} == {"Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"}


def test_hours_open_all_day_and_last_entry_wins(spark):
    assert hours_rows(spark, "Sunday, Open 24 hours") == [("Sunday", "00:01", "AM", "23:59", "PM")]
    assert hours_rows(spark, "Monday, 9 AM to 5 PM; Monday, 10 AM to 4 PM") == [
        ("Monday", "10:00", "AM", "04:00", "PM")]
    # A note with an apostrophe keeps its day; a bad range (hour 13) gives no row.
    assert hours_rows(spark, "Monday (New Year's Day), 9 AM to 5 PM; Tuesday, 13 to 14") == [
        ("Monday", "09:00", "AM", "05:00", "PM")]


def test_url_keys_prefer_3d_4d(spark):
    u = "https://m.test/maps/place/Caf%C3%A9+Uno/@1.0,2.0,17z/data=!4m6!3m5!1s0xab:0xcd!8m2!3d3.5!4d-4.5?hl=pt"
    df = spark.createDataFrame([(u,)], "map_url string")
    k = url_keys("map_url")
    r = df.select(*[v.alias(n) for n, v in k.items()]).first()
    assert (r.latitude, r.longitude, r.faq_id, r.feature_id, r.slug_decoded, r.lang) == (
        3.5, -4.5, "0xab:0xcd", "0xab:0xcd", "Café Uno", "pt")


def test_form_encoding_matches_quote_plus(spark):
    from urllib.parse import quote_plus
    texts = ["cafe in Port Meridel", "a*b~c/d", "Đà Nẵng  ", "x+y&z=1"]
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    assert [r[0] for r in df.select(form_encode("q")).collect()] == [quote_plus(t) for t in texts]


def test_review_text_clean_card_and_feed(spark):
    df = spark.createDataFrame([("r", dt.datetime(2024, 1, 1), t) for t in ["Đà Nẵng", "a\nb\tc  d", "   ", None]],
                               "review_id string, fetched_at timestamp_ntz, review_text string")
    card = [r.text_clean for r in rv.review_text_clean(df, "card").collect()]
    feed = [r.text_clean for r in rv.review_text_clean(df.limit(2).union(df.filter("review_text is null")),
                                                       "feed").collect()]
    assert card == ["Đa Nang", "a.bc d", "", ""]
    assert feed == ["Đà Nẵng", "a b c  d", None]


def test_criteria_scores(spark):
    df = spark.createDataFrame([("c", dt.datetime(2024, 1, 1), t) for t in
                                ["A###7.5###B###n/a###A###8", "A###7.5###B", "", " Food ### 9 "]],
                               "code string, created_at timestamp_ntz, score_text string")
    got = [r.sub_score for r in ct.criteria_scores(df).collect()]
    assert got == [{"A": 8.0}, {"A": 7.5}, {}, {"Food": 9.0}]


def test_overview_parse_and_validation(spark):
    words = " ".join(["word"] * 101)
    ok = f"Overview Page Content: {words}\nBrand Category:\n  Cafe \nBrand Advantage: a####b\nBrand Disadvantage: c#### d ####"
    short = f"Overview Page Content: {' '.join(['w'] * 100)}\nBrand Category: Cafe\nBrand Advantage: a####b\nBrand Disadvantage: c####d"
    df = spark.createDataFrame([("ok", "overview", ok, 1, 2, dt.datetime(2024, 1, 1)),
                                ("short", "overview", short, 1, 2, dt.datetime(2024, 1, 1)),
                                ("none", "overview", None, 1, 2, dt.datetime(2024, 1, 1))],
                               "code string, kind string, response string, input_tokens int, output_tokens int, "
                               "created_at timestamp_ntz")
    parsed = ct.overview_parse(df)
    assert parsed.count() == 2
    r = parsed.filter("code = 'ok'").first()
    assert (r.category, r.pros, r.cons, len(r.content.split(" "))) == ("Cafe", ["a", "b"], ["c", "d"], 101)
    cats = spark.createDataFrame([("Cafe",)], "category string")
    verdict = {x.code: x.accepted for x in ct.overview_verdict(parsed, cats).collect()}
    assert verdict == {"ok": True, "short": False}


def test_faq_text_clean_and_tags(spark):
    blocks = spark.createDataFrame([
        ("c", "t1", 0, "(Translated) Hi(Original) Hola", dt.datetime(2024, 1, 1)),
        ("c", "t1", 1, "And", dt.datetime(2024, 1, 1)),
        ("c", "t2", 0, "Hi", dt.datetime(2024, 1, 2)), ("c", "t2", 1, 'yes, "sure"', dt.datetime(2024, 1, 2)),
        ("c", "t3", 0, "Other?", dt.datetime(2024, 1, 3)), ("c", "t3", 1, "no", dt.datetime(2024, 1, 3))],
        "code string, thread_id string, pos int, text string, fetched_at timestamp_ntz")
    cleaned = blocks.withColumn("text", fq.clean_faq_text(F.col("text")))
    assert [r.text for r in cleaned.orderBy("thread_id", "pos").collect()] == ["Hi", "", "Hi", "yes sure", "Other?", "no"]
    tags = {(r.thread_id, r.pos): (r.question_tag, r.answer_tag)
            for r in fq.faq_tag(cleaned).collect()}
    assert tags == {("t1", 1): ("Q1", "Q1.A1"), ("t2", 1): ("Q1", "Q1.A2"), ("t3", 1): ("Q2", "Q2.A1")}


def test_gallery_thresholds(spark):
    def tiles(code, n_all, n_menu):
        rows = [(code, "all", i, "photo", f'url("https://img.placecdn.test/p/{code}a{i}=w1")', dt.datetime(2024, 1, 1))
                for i in range(n_all)]
        rows += [(code, "menu", i, "photo", f'url("https://img.placecdn.test/p/{code}m{i}=w1")', dt.datetime(2024, 1, 1))
                 for i in range(n_menu)]
        return rows
    data = tiles("six", 6, 0) + tiles("seven", 7, 5) + tiles("forty", 40, 6)
    df = spark.createDataFrame(data, "code string, tab string, pos int, media string, style string, "
                                     "fetched_at timestamp_ntz")
    latest, per_code = im.latest_capture(df)
    images, _ = im.gallery_select(im.gallery_subtract(im.photo_urls_extract(latest)), per_code)
    counts = {(r.code, r.type): r["count"] for r in images.groupBy("code", "type").count().collect()}
    assert counts == {("seven", "MAIN"): 1, ("seven", "IMAGE"): 6, ("forty", "MAIN"): 1, ("forty", "IMAGE"): 29,
                      ("forty", "MENU"): 6}


def test_image_policy_promotion(spark):
    rows = [("p", "all", i, dt.datetime(2024, 1, 1), f"u{i}") for i in range(6)]
    rows += [("q", "all", i, dt.datetime(2024, 1, 1), f"v{i}") for i in range(7)]
    rows += [("q", "menu", i, dt.datetime(2024, 1, 1), f"m{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "code string, tab string, pos int, fetched_at timestamp_ntz, image string")
    got = {(r.code, r.type): r["count"] for r in im.image_policy(df).groupBy("code", "type").count().collect()}
    assert got == {("q", "MAIN"): 1, ("q", "IMAGE"): 6}


def test_contact_classification(spark):
    # Replies below are made up for the test.
    bodies = [(200, json.dumps({"emails": ["a@x.test"], "phones": None, "linkedin": "l"})),
              (429, json.dumps({"message": "Too many requests"})),
              (403, json.dumps({"message": "You have exceeded the MONTHLY quota"})),
              (403, json.dumps({"message": "You are not subscribed to this API."})),
              (500, "<html>oops")]
    df = spark.createDataFrame([(i, "contact", "https://w.test/", "P1", dt.datetime(2024, 1, 1), s, b)
                                for i, (s, b) in enumerate(bodies)],
                               "capture_id bigint, kind string, url string, ref string, fetched_at timestamp_ntz, "
                               "status int, body string")
    rows = {r.capture_id: r for r in cap.contact_responses_classify(df).collect()}
    assert [rows[i].contact_status for i in range(5)] == [
        "ok", "rate_limited", "credits_exhausted", "not_subscribed", "unknown_error"]
    assert (rows[0].emails, rows[0].phones, rows[0].linkedin, rows[0].pinterest) == (["a@x.test"], [], "l", None)


def test_place_state_missing_paths_give_null(spark):
    place = [None] * 184
    place[11] = "Name"
    place[78] = "Px1"
    place[4] = [None, None, None, ["https://r.test"], None, None, None, 4.5, None]
    place[7] = ["/url?q=https://site.test/&opi=123"]
    state = ")]}'\n" + json.dumps([None] * 6 + [place])
    body = json.dumps([None, None, None, [None] * 6 + [state]])
    df = spark.createDataFrame([(1, "place", "https://m.test/p", None, dt.datetime(2024, 1, 1), 200, body),
                                (2, "place", "https://m.test/q", None, dt.datetime(2024, 1, 1), 200, body[:40])],
                               "capture_id bigint, kind string, url string, ref string, fetched_at timestamp_ntz, "
                               "status int, body string")
    rows = cap.place_state_extract(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.place_id, r.name, r.rating, r.reviews, r.website, r.address, r.reviews_link) == (
        "Px1", "Name", 4.5, 0, "https://site.test/", None, "https://r.test")
    problems = {x.capture_id: x.problem for x in cap.captures_validate(df).collect()}
    assert problems == {1: None, 2: "bad_json"}


def test_csv_scan_pads_short_rows_and_skips_long_ones(spark, tmp_path):
    from pyspark.sql import types as T
    from placeworks.sources.csv import csv_scan
    path = tmp_path / "t.csv"
    # Made-up rows: a quoted multi-line field, a short row, an over-long row and N/A.
    path.write_bytes("﻿code,name,num\n1,\"a\nb\",3\n2,short\n3,x,4,extra\n4,N/A,\n".encode("utf-8"))
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("name", T.StringType()),
                           T.StructField("num", T.IntegerType())])
    rows = sorted(tuple(r) for r in csv_scan(spark, str(path), schema).collect())
    assert rows == [("1", "a\nb", 3), ("2", "short", None), ("4", None, None)]


def test_csv_export_refuses_to_replace(spark, tmp_path):
    import pytest
    from placeworks.sources.csv import csv_append, csv_export, csv_scan
    df = spark.createDataFrame([("c", ["x", "y"], True)], "code string, links array<string>, ok boolean")
    out = str(tmp_path / "export")
    csv_export(df, out, ["code", "links", "ok"])
    with pytest.raises(Exception):
        csv_export(df, out, ["code"])
    csv_append(df, str(tmp_path / "ledger"))
    csv_append(df, str(tmp_path / "ledger"))
    from pyspark.sql import types as T
    layout = T.StructType([T.StructField(c, T.StringType()) for c in ["code", "links", "ok"]])
    back = csv_scan(spark, str(tmp_path / "ledger"), layout).collect()
    assert [tuple(r) for r in back] == [("c", '["x","y"]', "True")] * 2


def test_canonical_links(spark):
    from placeworks.functions.urls import canonical_link
    df = spark.createDataFrame([(
        "/url?q=https://site.test/&opi=1", "https://img.placecdn.test/p/AF1=w408-h306",
        "https://lh5.googleusercontent.com/p/AF1QipX=w100-h100", "https://maps.example.test/maps/contrib/1234?hl=en",
        "https://other.test/x")], "w string, g string, r string, u string, o string")
    r = df.select(canonical_link("w", "website"), canonical_link("g", "gallery_photo"),
                  canonical_link("r", "review_photo"), canonical_link("u", "reviewer"),
                  canonical_link("o", "reviewer")).first()
    assert tuple(r) == ("https://site.test/", "https://img.placecdn.test/p/AF1=s0",
                        "https://lh3.ggpht.com/p/AF1QipX=s1024",
                        "https://maps.example.test/maps/contrib/1234/reviews?entry=ttu", None)


def test_record_mask(spark):
    rec = spark.createDataFrame([tuple([None] * len(cap.RECORD_COLUMNS))], cap.place_records_schema())
    masked = cap.place_record_project(rec, with_contacts=False, mask=("website",)).first()
    assert masked.website == "*****" and "emails" not in masked.asDict()


def test_questions_are_numbered_by_first_appearance(spark):
    blocks = spark.createDataFrame(
        [("c", f"t{i}", p, txt, dt.datetime(2024, 1, i + 1)) for i, q in enumerate(["a", "a", "b"])
         for p, txt in ((0, q), (1, f"ans{i}"))] + [("c", "t9", 1, "lone", dt.datetime(2024, 1, 9))],
        "code string, thread_id string, pos int, text string, fetched_at timestamp_ntz")
    rows = sorted((r.type, r.section, r.content) for r in fq.faq_long(fq.faq_tag(blocks)).collect())
    assert rows == [("Answer", "Q1.A1", "ans0"), ("Answer", "Q1.A2", "ans1"), ("Answer", "Q2.A1", "ans2"),
                    ("Answer", "Q3.A1", "lone"), ("Question", "Q1", "a"), ("Question", "Q2", "b"), ("Question", "Q3", "")]


def test_captures_validate_writes_clean_and_quarantine(spark, sf001):
    from placeworks.plans import captures as plan
    from placeworks.sources.sinks import RunSink
    sink = RunSink.fresh(spark, "validate-test")
    verdict = plan.captures_validate(spark, sf001, sink)
    clean = plan.clean_captures(spark, sink)
    bad = plan.quarantined_captures(spark, sink)
    assert clean.count() + bad.count() == verdict.count()
    assert clean.count() == verdict.filter("valid").count() > 0
    assert bad.filter("problem is null").count() == 0 and "body" in clean.columns


def test_route_outcomes_and_taxonomy_scan(spark, tmp_path):
    from placeworks.operators.content import taxonomy_lists
    from placeworks.sources.csv import taxonomy_scan
    from placeworks.sources.sinks import route_outcomes
    df = spark.createDataFrame([("a", 7), ("b", 3), ("c", None)], "code string, n int")
    ok, failed = route_outcomes(df, F.col("n") > 5, F.lit("too few"))
    assert [r.code for r in ok.collect()] == ["a"]
    assert sorted((r.code, r.reason) for r in failed.collect()) == [("b", "too few"), ("c", "too few")]
    # Small made-up taxonomy lists in the curated CSV layout.
    (tmp_path / "category.csv").write_text("category\nCafe\nPark \n")
    (tmp_path / "catesub.csv").write_text('category,sub_category\nCafe,Espresso Bar\nCafe,"Tea, Room"\nPark,Garden\n')
    (tmp_path / "danhmucdanhgia.csv").write_text("cat,sub_cat\nCafe,Value\n")
    (tmp_path / "features.csv").write_text("main_feature,feature\nParking,Free lot\n")
    lists = {r.category: (r.category_pos, r.sub_categories, r.criteria)
             for r in taxonomy_lists(taxonomy_scan(spark, str(tmp_path))).collect()}
    assert lists == {"Cafe": (1, ["Espresso Bar", "Tea, Room"], ["Value"]), "Park": (2, ["Garden"], [])}


def test_photo_verdict(spark):
    words = " ".join(["w"] * 101)
    parsed = spark.createDataFrame([
        ("star", dt.datetime(2024, 1, 1), words, ["*Espresso Bar*", "Garden", "Tea Room"], "A###7", 1, 2),
        ("short", dt.datetime(2024, 1, 1), words, ["Espresso Bar", "Tea Room"], "A###7", 1, 2),
        ("odd", dt.datetime(2024, 1, 1), words, ["Espresso Bar", "Garden"], "A###7###B", 1, 2)],
        "code string, created_at timestamp_ntz, content string, labels array<string>, score_text string, "
        "input_token int, output_token int")
    cats = spark.createDataFrame([(c, "Cafe") for c in ("star", "short", "odd")], "code string, category string")
    lists = spark.createDataFrame([("Cafe", ["Espresso Bar", "Tea Room"])],
                                  "category string, sub_categories array<string>")
    default = {r.code: (r.accepted, r.subcate1, r.subcate2, r.subcate3)
               for r in ct.photo_verdict(parsed, cats, lists).collect()}
    assert default == {"star": (True, "Espresso Bar", None, None), "short": (True, "Espresso Bar", "Tea Room", None),
                       "odd": (True, "Espresso Bar", None, None)}
