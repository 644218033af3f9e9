"""Row rules with expected rows written by hand."""

import datetime as dt
from placeworks.operators import captures as cap
from placeworks.operators import content as ct
from placeworks.operators import ledger as lg
from placeworks.operators import reviews as rv
from placeworks.plans import places, reviews
from placeworks.plans.places import image_policy
from placeworks.sources import csv
from placeworks.streaming import incremental as inc
from pyspark.sql import functions as F
from pyspark.sql import types as T

CODE = "c" * 36
NOON = dt.datetime(2025, 3, 9, 12)


def test_repeated_tiles_count_and_stay(spark, odd_dir):
    assert image_policy(spark, odd_dir).count() == 2587


def test_compact_text_keeps_negations(spark):
    df = spark.createDataFrame([("r", NOON, "I don't like it, cannot recommend, wasn't good, won't return")],
                               "review_id string, fetched_at timestamp_ntz, review_text string")
    assert rv.review_text_compact(df).first().text_compact == \
        "don't like , cannot recommend , wasn't good , won't return"


def test_scores_are_decimal_numbers(spark):
    df = spark.createDataFrame([("A###NaN###B###8d###C###Infinity###D###7.5###E### 8 ",)], "s string")
    assert df.select(ct.score_map(F.col("s"))).first()[0] == {"D": 7.5, "E": 8.0}


def test_latest_status_in_a_zone_with_daylight_saving(spark):
    rows = [("faq", "k", s, None, n, dt.datetime(2025, 3, 9, h, m))
            for n, (s, h, m) in enumerate([("failed", 2, 30), ("success", 3, 10)])]
    df = spark.createDataFrame(rows, "stage string, key string, status string, reason string, run_id long, "
                                     "written_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert lg.ledger_latest_status(df).first().status == "success"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_placeholder_within_a_review_stays(spark):
    grouped = spark.createDataFrame([(CODE, "They print {choices} and {name}")], "code string, content string")
    place = spark.createDataFrame([(CODE, "Cafe", "Main St")], "code string, name string, address string")
    kinds = spark.createDataFrame([("Bar",), ("Cafe",)], "category string")
    prompt = ct.prompt_build("overview", place, grouped, categories=kinds).first().prompt
    assert "Reviews: They print {choices} and {name}\n" in prompt and "this list: Bar, Cafe\n" in prompt


def test_thread_without_a_question_shares_the_empty_tag(spark):
    blocks = spark.createDataFrame([(CODE, "t1", 0, "", NOON), (CODE, "t1", 1, "yes", NOON), (CODE, "t2", 1, "no", NOON)],
                                   "code string, thread_id string, pos int, text string, fetched_at timestamp_ntz")
    rows = {(r.type, r.section, r.content) for r in places.faq_table(blocks).collect()}
    assert rows == {("Question", "Q1", ""), ("Answer", "Q1.A1", "yes"), ("Answer", "Q1.A2", "no")}


def test_json_that_repeats_a_key_is_valid(spark):
    body = '{"emails": ["a@shop.example"], "phones": [], "phones": ["1234567"]}'  # made up for the test
    df = spark.createDataFrame([(1, "contact", "https://shop.example", "p", NOON, 200, body)],
                               "capture_id long, kind string, url string, ref string, fetched_at timestamp_ntz, "
                               "status int, body string")
    assert cap.contact_responses_classify(df).first().contact_status == "ok"
    assert cap.captures_validate(df).first().valid


def test_feed_rows_have_no_page_token(spark, sf001):
    assert reviews.review_feed_extract(spark, sf001).filter("next_page_token IS NOT NULL").isEmpty()


def test_long_records_are_skipped_and_short_ones_filled(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b\n1,2\n3,4,,x\n5\n"6,""6",7\n8,9,\n')
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    got = {tuple(r) for r in csv.csv_scan(spark, str(tmp_path), schema).collect()}
    assert got == {("1", "2"), ("5", None), ('6,"6', "7")}


def test_key_in_two_files_keeps_all_its_rows(spark, tmp_path):
    schema = inc.SCHEMAS["about_items"]
    for n, item in enumerate(["wifi", "parking"]):
        spark.createDataFrame([(CODE, "Amenities", n, item, NOON)], schema).coalesce(1) \
            .write.mode("append").parquet(str(tmp_path / "about"))
    ledger = spark.createDataFrame([], inc.LEDGER_SCHEMA)
    run = str(tmp_path / "run")
    rows = inc.incremental_stage_run(spark, str(tmp_path / "about"), "features", ledger, run, max_files_per_trigger=1)
    assert [(r.key, r.status) for r in rows.collect()] == [(CODE, "success")]
    assert spark.read.parquet(f"{run}/stage=features/attempts/*/output").count() == 2


def test_of_two_racing_attempts_one_commits(spark, tmp_path):
    outputs = inc.BatchOutputs(spark, str(tmp_path))
    first, second = outputs.new_attempt(0), outputs.new_attempt(0)
    assert not outputs.committed(0)
    assert [outputs.commit(first), outputs.commit(second)] == [True, False]
    assert outputs.commits() == [first]


def test_published_csv_keeps_every_character(spark, tmp_path):
    # Made-up fields with everything that CSV treats specially.
    odd = ['say "hi"', 'a,b', 'back\\slash\\', 'two\nlines', 'cr\rlf\r\n', ' outer ', '\t', 'phở 😀', 'N/A', '"', '\\"', '""', '#', "x" * 9000]
    rows = [(str(i), v, w) for i, (v, w) in enumerate(zip(odd, odd[1:] + odd[:1]))] + [("e", "", None), ("e", "", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = str(tmp_path / "table")
    csv.csv_publish(df.limit(1), path, ["a", "b", "c"])
    got = csv.csv_publish(df, path, ["b", "c", "a"])
    assert got.count() == len(rows)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((b or None, c or None, a)) for a, b, c in rows)
