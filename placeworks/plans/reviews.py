"""Jobs over the review feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeworks.operators import ledger as lg
from placeworks.operators import pages as pg
from placeworks.operators import reviews as rv
from placeworks.operators.captures import featured_reviews_extract
from placeworks.operators.keys import valid_key_filter
from placeworks.sources.sinks import RunSink, ledger_rows
from placeworks.sources.tables import Tables


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).review_feed


def review_numbers_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.review_numbers_parse(_feed(spark, data_dir))


def review_dates_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.review_dates_resolve(_feed(spark, data_dir))


def review_text_clean(spark: SparkSession, data_dir: str, mode: str = "card") -> DataFrame:
    return rv.review_text_clean(_feed(spark, data_dir), mode)


def review_text_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.review_text_compact(_feed(spark, data_dir))


def review_aspect_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reviewers gave each place for single aspects; each review counts once."""
    feed = Tables(spark, data_dir).review_feed.select("review_id", "fetched_at", "code", "aspect_spans")
    return rv.aspect_ratings(rv.reviews_dedupe_first(feed))


def review_aspects_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.review_aspects_concat(_feed(spark, data_dir))


def reviews_dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.reviews_dedupe_first(_feed(spark, data_dir))


def detailed_reviews_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.detailed_reviews_normalize(_feed(spark, data_dir))


def min_reviews_gate(spark: SparkSession, data_dir: str, n: int = 10, sink: RunSink | None = None) -> DataFrame:
    """Keep reviews of places with at least ``n`` distinct reviews; fail the others with their count."""
    kept, counts = rv.min_reviews_gate(_feed(spark, data_dir), n)
    sink = sink or RunSink.fresh(spark, "min_reviews_gate")
    few = counts.filter(F.col("n_reviews") < n)
    sink.append_ledger(ledger_rows(few, "min_reviews", F.lit(False),
                                   F.concat(F.lit("only "), F.col("n_reviews").cast("string"), F.lit(" reviews")),
                                   sink.run_id, key_col="code"))
    return kept.select("review_id", "code", "page_no", "pos", "fetched_at")


def review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.review_stats(_feed(spark, data_dir))


def reviews_top_n(spark: SparkSession, data_dir: str, n: int = 100, sort: str = "relevance") -> DataFrame:
    return rv.reviews_top_n(_feed(spark, data_dir), n, sort)


def reviews_group(spark: SparkSession, data_dir: str, max_words: int | None = None) -> DataFrame:
    return rv.reviews_group(_feed(spark, data_dir), max_words)


def reviews_nest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    places = valid_key_filter(t.place_profiles.select("code")).distinct()
    return rv.reviews_nest(places, t.review_feed)


def reviewer_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.reviewer_count_approx(_feed(spark, data_dir))


def review_feed_run(spark: SparkSession, data_dir: str, sink: RunSink | None = None, cap: int = 100) -> DataFrame:
    """Export pending places' reviews in the seven-column layout (first ``cap`` per place)."""
    t = Tables(spark, data_dir)
    pending = lg.pending_work(t.review_feed, t.run_ledger, "reviews")
    sink = sink or RunSink.fresh(spark, "review_feed_run")
    out = sink.write_table("reviews", rv.review_feed_layout(rv.first_reviews(pending, cap)))
    written = out.select("code").distinct().withColumn("_ok", F.lit(True))
    keys = pending.select("code").distinct().join(written, "code", "left")
    sink.append_ledger(ledger_rows(keys, "reviews", F.coalesce(F.col("_ok"), F.lit(False)),
                                   F.lit("no review text"), sink.run_id, key_col="code"))
    return out


def review_text_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts in the feed style: plain spaces, no quotes, trimmed."""
    return review_text_clean(spark, data_dir, "feed")


def review_cards_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review card of the stored review pages."""
    return pg.review_cards_extract(Tables(spark, data_dir).html_captures)


def review_links_canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reviewer and review photo link with the one form by which it is recognized elsewhere."""
    t = Tables(spark, data_dir)
    return pg.review_links(pg.review_cards_extract(t.html_captures), featured_reviews_extract(t.page_captures))


def review_pages_run(spark: SparkSession, data_dir: str, sink: RunSink | None = None, min_cards: int = 10) -> DataFrame:
    """Publish the cards of pending places' latest review page.

    Places without a usable page, or with fewer than ``min_cards`` cards on it, fail. Pages are chosen by
    their narrow columns, so only the chosen ones are parsed.
    """
    t = Tables(spark, data_dir)
    pages = valid_key_filter(t.html_captures.filter(F.col("kind") == "reviews"))
    pending = lg.pending_work(pages, t.run_ledger, "reviews")
    sink = sink or RunSink.fresh(spark, "review_pages_run")
    chosen = pages.join(pg.usable_review_pages(pending).select("page_id"), "page_id", "left_semi")
    cards = sink.write_table("cards", pg.review_cards_extract(chosen))
    counts = cards.groupBy("code").agg(F.count(F.lit(1)).alias("_cards"))
    enough = counts.filter(F.col("_cards") >= min_cards).select("code", F.lit(True).alias("_ok"))
    out = sink.write_table("review_cards", cards.join(enough, "code", "left_semi").select(
        "code", F.col("url").alias("gg_url"), "reviewer", "status", "time", "star",
        rv.clean_card_text(F.col("text")).alias("review"), pg.aspect_pairs(F.col("aspects")).alias("cat")))
    keys = pending.select("code").distinct().join(enough, "code", "left")
    sink.append_ledger(ledger_rows(keys, "reviews", F.coalesce(F.col("_ok"), F.lit(False)),
                                   F.lit(f"no page with {min_cards} reviews"), sink.run_id, key_col="code"))
    return out


def review_feed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed pages as extracted rows: each review with its page's review count, the token of the
    next page (always NULL: stored feed rows keep no token) and the parse errors found in the row."""
    feed = _feed(spark, data_dir)
    pages = feed.groupBy("code", "fetched_at", "page_no").agg(F.count(F.lit(1)).alias("page_reviews"))
    nums = rv.review_numbers(feed)
    errors = F.filter(F.array(
        F.when(F.col("review_text").isNull(), F.lit("missing text")),
        F.when(F.regexp_extract(F.coalesce(F.col("rating_label"), F.lit("")), r"(\d)", 1) == "",
               F.lit("unreadable rating")),
        F.when(rv.published_date().isNull(), F.lit("unreadable date")),
        F.when(F.col("likes") < 0, F.lit("unknown likes"))), lambda e: e.isNotNull())
    rows = feed.select("review_id", "code", "page_no", "pos", "fetched_at", "review_text", "review_translated",
                       nums["rating"].alias("rating"), "user_name", "relative_date", "owner_reply",
                       "owner_reply_translated", "trip_type", errors.alias("errors"))
    joined = rows.join(pages, ["code", "fetched_at", "page_no"])
    return joined.select("review_id", "code", "page_no", "pos", "fetched_at", "page_reviews",
                         F.lit(None).cast("string").alias("next_page_token"), "review_text", "review_translated", "rating", "user_name",
                         "relative_date", "owner_reply", "owner_reply_translated", "trip_type", "errors")
