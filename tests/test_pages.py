"""Stored HTML pages, website contacts and profile versions, with rows written by hand."""

import datetime as dt

import pyarrow as pa
from placeworks.operators import captures as cap
from placeworks.operators.hours import WEEKDAYS
from placeworks.operators.reviews import reviews_group
from placeworks.plans import content, reviews
from placeworks.plans.captures import places_filter
from placeworks.plans.pages import place_pages_assemble
from placeworks.plans.places import faq_table, features_table, gallery_images
from placeworks.plans.profiles import hours_table
from placeworks.plans.quality import place_publish_readiness
from placeworks.sources.sinks import RunSink
from placeworks.sources.tables import SCHEMAS, Tables

NOON = dt.datetime(2025, 1, 1, 12)
# Made-up page: a commented-out card, a card of each layout and one without reviewer link, guide or text.
REVIEWS = """<html><script>"<div class='card'>"</script><!-- <div class="card"></div> -->
<div class="card own"><button class="who" data-href="https://maps.example.test/maps/contrib/12?hl=en&amp;x=1"><div class="name">Ann &amp; Bo</div>
<div class="guide">Local Guide</div></button><span class="stars" aria-label="5 stars"></span><span class="when">a week ago</span>
<span class="text">so <b>good</b>\nand &quot;new&quot;</span><div class="aspects"><span> Food\n</span><span>5</span><span>Noise</span></div>
<div class="aspects"><span>Service</span><span>4</span></div><div class="reply"><span class="reply-text">thanks</span></div></div>
<div class="card"><button class="who"><div class="name">Cy</div></button><br><span class="score" aria-label="2/5"></span><span class="posted">today</span></div></html>"""


def pages(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["html_captures"])


def test_review_pages_need_ten_cards(spark, sf001):
    sink = RunSink.fresh(spark, "pages-test")
    out = reviews.review_pages_run(spark, sf001, sink)
    ledger = {r.key: r.status for r in sink.read_ledger().collect()}
    counts = {r.code: r["count"] for r in out.groupBy("code").count().collect()}
    assert counts and all(n >= 10 for n in counts.values())
    assert {k for k, status in ledger.items() if status == "success"} == set(counts)
    t = Tables(spark, sf001)
    done = {r.key for r in t.run_ledger.filter("stage = 'reviews'").collect()}
    codes = {r.code for r in t.html_captures.filter("kind = 'reviews' AND length(code) = 36").collect()}
    assert set(ledger) == codes - done


def test_an_error_never_replaces_contact_data(spark, monkeypatch):
    sites = spark.createDataFrame([("https://a.test",), ("https://b.test",), (None,)], "website string")
    monkeypatch.setattr(cap, "place_state_extract", lambda captures: sites)
    ok, bad = '{"emails": ["x@a.test"]}', '{"message": "quota"}'
    rows = [(1, "contact", "https://a.test", "p", NOON, 200, ok),
            (2, "contact", "https://a.test", "q", NOON + dt.timedelta(1), 403, bad),
            (3, "contact", "https://a.test/", "p", NOON + dt.timedelta(2), 200, ok)]
    got = {r.website: (r.contact_status, r.emails) for r in cap.website_contacts(
        spark.createDataFrame(rows, SCHEMAS["page_captures"])).collect()}
    assert got == {"https://a.test": ("ok", ["x@a.test"]), "https://b.test": ("no_result", [])}


def test_finished_copy_is_not_requested_again(spark, sf001):
    first = RunSink.fresh(spark, "copy-test")
    sent = content.copy_generation_run(spark, sf001, sink=first)
    assert sent.count() == sent.select("code", "kind").distinct().count() > 0
    ledger = Tables(spark, sf001).run_ledger.unionByName(first.read_ledger())
    again = content.copy_generation_run(spark, sf001, ledger=ledger)
    failed = first.read_ledger().filter("status = 'failed'").count()
    assert again.count() == failed < sent.count()


def test_page_records_hold_the_rows_of_each_table(spark, sf001):
    t = Tables(spark, sf001)
    records = place_pages_assemble(spark, sf001).collect()
    codes = {r.code for r in records}
    assert codes == {r.code for r in place_publish_readiness(spark, sf001).collect() if r.ready} and codes
    tables = {"hours": hours_table(t.place_profiles), "images": gallery_images(t.photo_tiles)[0],
              "faq": faq_table(t.faq_blocks), "features": features_table(t.about_items)}
    for name, rows in tables.items():
        got = sorted(repr((r.code, item.asDict())) for r in records for item in r[name])
        fields = next(r[name][0].asDict() for r in records if r[name])
        want = sorted(repr((r.code, {f: r[f] for f in fields})) for r in rows.collect() if r.code in codes)
        assert got == want, name
    for r in records:
        days = [WEEKDAYS.index(h.day) for h in r.hours]
        assert days == sorted(days) and r.images[0].type == "MAIN" and len(r.reviews) <= 100
        assert not r.faq or (r.faq[0].section, r.faq[1].section) == ("Q1", "Q1.A1")


def test_word_budget_cuts_grouped_reviews(spark, sf001):
    feed = Tables(spark, sf001).review_feed
    full = {r.code: " ".join(r.content.split(" ")[:500]) for r in reviews_group(feed).collect()}
    assert {r.code: r.content for r in reviews_group(feed, 500).collect()} == full


def test_places_filter_parameters(spark, sf001):
    rows = places_filter(spark, sf001).collect()
    def kept(**how):
        return sorted(r.capture_id for r in places_filter(spark, sf001, **how).collect())
    assert kept(has_website=True) == sorted(r.capture_id for r in rows if r.website is not None)
    assert kept(has_website=False, min_reviews=50) == \
        sorted(r.capture_id for r in rows if r.website is None and r.reviews is not None and r.reviews >= 50)
