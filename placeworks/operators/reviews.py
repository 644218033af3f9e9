"""Review feed jobs: parsing, cleaning, dedupe, top-n, grouping, statistics and gates.

The feed has a hot place holding a large share of all rows, so per-place work
avoids windows over whole places where it can:

* latest/first row per review is an aggregate keyed by review id, partly done before the shuffle;
* per-place counts use partial aggregation before the shuffle;
* top-n per place filters ``row_number() <= n`` directly, which Spark plans
  as a partial ``WindowGroupLimit`` before the exchange;
* per-place texts and nested arrays are built in two stages, first per
  (place, page) and then per place, so the sort and concatenation of a hot
  place is spread over many tasks.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeworks.functions.dates import resolve_relative_date
from placeworks.functions.numbers import digit_runs, first_decimal, nth_int
from placeworks.functions.text import WS, ascii_fold, collapse_ws, is_blank, nfkd_fold, strip
from placeworks.operators.keys import earliest_by, latest_by

MIN_REVIEWS = 10
SORT_MODES = ("relevance", "newest", "highest", "lowest")


def review_numbers(df: DataFrame) -> dict[str, Column]:
    runs = digit_runs(F.col("reviewer_meta"))
    return {
        "rating": first_decimal(F.col("rating_label"), 0.0),
        "reviewer_reviews": nth_int(runs, 0),
        "reviewer_photos": nth_int(runs, 1),
    }


def review_numbers_parse(reviews: DataFrame) -> DataFrame:
    cols = review_numbers(reviews)
    return reviews.select("review_id", "fetched_at", *[v.alias(k) for k, v in cols.items()])


def published_date() -> Column:
    return resolve_relative_date(F.col("relative_date"), F.col("lang"), F.col("fetched_at"))


def review_dates_resolve(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "fetched_at", "relative_date",
                          published_date().alias("published_at_date"))


def clean_card_text(c: Column) -> Column:
    """Card style: line feed -> '.', NFKD without combining marks, tabs deleted, spaces collapsed."""
    folded = nfkd_fold(F.replace(c, F.lit("\n"), F.lit(".")))
    return F.when(is_blank(c), F.lit("")).otherwise(collapse_ws(F.replace(folded, F.lit("\t"), F.lit(""))))


def clean_feed_text(c: Column) -> Column:
    """Feed style: each white-space character -> space, quotes deleted, trimmed."""
    spaced = F.regexp_replace(c, f"(?U){WS}", " ")
    return strip(F.translate(spaced, "'\"", ""))


def clean_ascii_text(c: Column) -> Column:
    """ASCII style: NFKD, non-ASCII characters dropped, spaces collapsed."""
    return collapse_ws(ascii_fold(c))


def review_text_clean(reviews: DataFrame, mode: str = "card") -> DataFrame:
    """Clean review texts in the card, feed or ASCII style."""
    cleaners = {"card": clean_card_text, "feed": clean_feed_text, "ascii": clean_ascii_text}
    if mode not in cleaners:
        raise ValueError(f"unknown clean mode {mode!r}; expected one of {sorted(cleaners)}")
    cleaned = cleaners[mode](F.col("review_text"))
    return reviews.select("review_id", "fetched_at", cleaned.alias("text_clean"))


def negates(word: str) -> bool:
    """Whether leaving the word out would turn a sentence's meaning round."""
    return word in ("no", "nor") or word.endswith(("not", "n't"))


def english_stop_words() -> list[str]:
    return [w for w in StopWordsRemover.loadDefaultStopWords("english") if not negates(w)]


def review_text_compact(reviews: DataFrame) -> DataFrame:
    """Lower-case ASCII word and punctuation tokens without English stop words (negations kept)."""
    ascii_text = ascii_fold(F.col("review_text"))
    tokens = F.regexp_extract_all(F.lower(ascii_text), F.lit(r"([a-z0-9]+(?:'[a-z]+)?|[^\sa-z0-9])"), 1)
    stop = F.array(*[F.lit(w) for w in english_stop_words()])
    kept = F.filter(tokens, lambda t: ~F.array_contains(stop, t))
    return reviews.select("review_id", "fetched_at", F.array_join(kept, " ").alias("text_compact"))


def aspects_text(spans: Column) -> Column:
    """Alternating spans as 'name: value' joined by ', '; an odd last name gets an empty value."""
    n = F.size(spans)
    starts = F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda i: i % 2 == 0)
    pairs = F.transform(starts, lambda i: F.concat(F.coalesce(F.get(spans, i), F.lit("")), F.lit(": "),
                                                   F.coalesce(F.get(spans, i + 1), F.lit(""))))
    return F.when(F.coalesce(n, F.lit(0)) <= 0, F.lit("")).otherwise(F.array_join(pairs, ", "))


def aspect_ratings(reviews: DataFrame) -> DataFrame:
    """Per place and aspect, the number, mean and low ones (below 3) of the ratings in its reviews' aspect spans.

    Values that aren't plain numbers are no ratings.
    """
    spans = F.col("aspect_spans")
    name = F.filter(spans, lambda _, i: i % 2 == 0)
    value = F.filter(spans, lambda _, i: i % 2 == 1)
    pairs = reviews.select("code", F.explode(F.arrays_zip(name.alias("name"), value.alias("value"))).alias("p"))
    text = F.replace(strip(F.col("p.value")), F.lit(","), F.lit("."))
    rated = pairs.select("code", strip(F.col("p.name")).alias("aspect"),
                         F.when(text.rlike(r"^\d+(\.\d+)?\z"), text.try_cast("double")).alias("rating"))
    return rated.filter((F.col("aspect") != "") & F.col("rating").isNotNull()).groupBy("code", "aspect").agg(
        F.count("rating").alias("ratings"), F.avg("rating").alias("avg_rating"),
        F.count_if(F.col("rating") < 3).alias("low_ratings"))


def review_aspects_concat(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "fetched_at", aspects_text(F.col("aspect_spans")).alias("aspects"))


def reviews_dedupe_first(reviews: DataFrame) -> DataFrame:
    """First capture of every review."""
    return earliest_by(reviews, ["review_id"], "fetched_at")


def latest_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each review once per place: its row with the greatest fetched_at.

    ``columns`` limits the row to what the caller needs, so long texts that
    are not used are never shuffled.
    """
    if columns is not None:
        reviews = reviews.select(*dict.fromkeys(["code", "review_id", "fetched_at", *columns]))
    return latest_by(reviews, ["code", "review_id"], "fetched_at")


def latest_by_review(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each review id once: its row with the greatest fetched_at."""
    if columns is not None:
        reviews = reviews.select(*dict.fromkeys(["review_id", "fetched_at", *columns]))
    return latest_by(reviews, ["review_id"], "fetched_at")


def detailed_reviews_normalize(reviews: DataFrame) -> DataFrame:
    """The fourteen-field detailed review layout with cleaned numbers and empty values made NULL."""
    nums = review_numbers(reviews)
    null_ts = F.lit(None).cast("timestamp_ntz")
    return reviews.select(
        "review_id", "fetched_at",
        F.floor(nums["rating"]).cast("int").alias("rating"),
        "review_text",
        F.col("relative_date").alias("published_at"),
        published_date().alias("published_at_date"),
        F.col("owner_reply").alias("response_from_owner_text"),
        F.lit(None).cast("string").alias("response_from_owner_ago"),
        null_ts.alias("response_from_owner_date"),
        F.when(F.col("likes") < 0, F.lit(0)).otherwise(F.col("likes")).cast("int").alias("review_likes_count"),
        F.nullif(nums["reviewer_reviews"], F.lit(0)).alias("total_number_of_reviews_by_reviewer"),
        F.nullif(nums["reviewer_photos"], F.lit(0)).alias("total_number_of_photos_by_reviewer"),
        F.coalesce(F.lower(F.col("reviewer_meta")).contains("local "), F.lit(False)).alias("is_local_guide"),
        F.nullif(F.col("review_translated"), F.lit("")).alias("review_translated_text"),
        F.nullif(F.col("owner_reply_translated"), F.lit("")).alias("response_from_owner_translated_text"),
    )


def review_counts(reviews: DataFrame) -> DataFrame:
    """Distinct review ids per place (two-phase distinct aggregation, skew safe)."""
    return reviews.groupBy("code").agg(F.count_distinct("review_id").alias("n_reviews"))


def min_reviews_gate(reviews: DataFrame, n: int = MIN_REVIEWS) -> tuple[DataFrame, DataFrame]:
    """(kept rows of places with at least ``n`` distinct reviews, per-place counts)."""
    counts = review_counts(reviews)
    passing = counts.filter(F.col("n_reviews") >= n).select("code")
    kept = reviews.join(passing, "code", "left_semi")
    return kept, counts


def review_stats(reviews: DataFrame) -> DataFrame:
    """Mean (half to even), largest and smallest number of non-empty reviews per place."""
    has_text = F.col("review_text").isNotNull() & (F.col("review_text") != "")
    per_place = reviews.groupBy("code").agg(F.count_if(has_text).alias("n"))
    return per_place.agg(
        F.count(F.lit(1)).cast("bigint").alias("places"),
        F.bround(F.avg("n"), 0).cast("bigint").alias("avg_reviews"),
        F.max("n").cast("bigint").alias("max_reviews"),
        F.min("n").cast("bigint").alias("min_reviews"))


def top_n(df: DataFrame, n: int, order: list[Column], part: str = "code") -> DataFrame:
    """First ``n`` rows per ``part`` by ``order``, numbered from 1 as ``rank``."""
    w = Window.partitionBy(part).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n)


def reviews_top_n(reviews: DataFrame, n: int = 100, sort: str = "relevance") -> DataFrame:
    if sort not in SORT_MODES:
        raise ValueError(f"unknown review sort {sort!r}; expected one of {SORT_MODES}")
    needs = {"relevance": [], "newest": ["relative_date", "lang"], "highest": ["rating_label"],
             "lowest": ["rating_label"]}[sort]
    latest = latest_reviews(reviews, ["page_no", "pos", *needs])
    ties = [F.col("page_no").asc(), F.col("pos").asc(), F.col("review_id").asc()]
    if sort == "relevance":
        order = ties
    elif sort == "newest":
        latest = latest.withColumn("_key", published_date())
        order = [F.col("_key").desc_nulls_last(), *ties]
    else:
        latest = latest.withColumn("_key", review_numbers(latest)["rating"])
        key = F.col("_key").desc() if sort == "highest" else F.col("_key").asc()
        order = [key, *ties]
    return top_n(latest, n, order).select("code", F.col("rank").cast("int"), "review_id")


def _page_then_place(rows: DataFrame, item: Column, order_in_page: list[str]) -> DataFrame:
    """Ordered items per place, built per (code, page_no) first and then per code."""
    pages = rows.groupBy("code", "page_no").agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order_in_page], item.alias("_v"))))
        .alias("_items"))
    pages = pages.select("code", "page_no", F.transform("_items", lambda x: x["_v"]).alias("_vals"))
    places = pages.groupBy("code").agg(
        F.sort_array(F.collect_list(F.struct("page_no", "_vals"))).alias("_pages"))
    return places.select("code", F.flatten(F.transform("_pages", lambda p: p["_vals"])).alias("items"))


def reviews_group(reviews: DataFrame, max_words: int | None = None) -> DataFrame:
    """One review text per place in review order; optionally the first ``max_words`` parts only.

    With a word budget, pages after the budget is reached are dropped before
    any text is collected, so a place with thousands of reviews ships only the
    pages it needs.
    """
    latest = latest_reviews(reviews, ["page_no", "pos", "review_text"])
    texts = latest.filter(F.col("review_text").isNotNull() & (F.col("review_text") != "")) \
        .select("code", "page_no", "pos", "review_id", "review_text")
    if max_words is not None:
        parts = F.size(F.split(F.col("review_text"), " ", -1))
        page_parts = texts.groupBy("code", "page_no").agg(F.sum(parts).alias("_parts"))
        w = Window.partitionBy("code").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
        needed = page_parts.withColumn("_before", F.coalesce(F.sum("_parts").over(w), F.lit(0))) \
            .filter(F.col("_before") < max_words).select("code", "page_no")
        texts = texts.join(needed, ["code", "page_no"], "left_semi")
    grouped = _page_then_place(texts, F.col("review_text"), ["pos", "review_id"])
    return first_words(grouped.select("code", F.array_join("items", " ").alias("content")), max_words)


def first_words(grouped: DataFrame, max_words: int | None) -> DataFrame:
    """Grouped review texts cut to ``max_words`` parts (all of them with None)."""
    if max_words is None:
        return grouped
    return grouped.select("code", F.array_join(F.slice(F.split("content", " ", -1), 1, max_words), " ").alias("content"))


NEST_TYPE = "array<struct<review_id:string,rating_label:string,review_text:string,relative_date:string>>"


def reviews_nest(places: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every place with its reviews as one ordered nested array ([] when none)."""
    latest = latest_reviews(reviews, ["page_no", "pos", "rating_label", "review_text", "relative_date"])
    item = F.struct("review_id", "rating_label", "review_text", "relative_date")
    nested = _page_then_place(latest, item, ["pos", "review_id"])
    joined = places.join(nested, "code", "left")
    return joined.select("code", F.coalesce(F.col("items"), F.array().cast(NEST_TYPE))
                         .cast(NEST_TYPE).alias("reviews"))


def reviewer_count_approx(reviews: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact distinct reviews and a mergeable HLL estimate of distinct reviewer names per place.

    The two are aggregated apart: beside a distinct count, one sketch per review would be shuffled.
    """
    names = reviews.groupBy("code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_config_k)).cast("bigint").alias("reviewers"))
    return review_counts(reviews).join(names, "code").select(
        "code", F.col("n_reviews").cast("bigint").alias("reviews"), "reviewers")


def first_reviews(reviews: DataFrame, cap: int = 100) -> DataFrame:
    """The latest row of each place's first ``cap`` reviews, all columns.

    The rows are chosen by their narrow columns, so texts are moved once, by the join that fetches them.
    """
    latest = latest_reviews(reviews, ["page_no", "pos"])
    first = top_n(latest, cap, [F.col("page_no").asc(), F.col("pos").asc(), F.col("review_id").asc()])
    keys = ["code", "review_id", "fetched_at"]
    return reviews.join(first.select(keys), keys, "left_semi").dropDuplicates(keys)


def review_feed_layout(first: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Seven-column review layout, and the columns named in ``keep``; reviews without text are left out."""
    kept = first.filter(F.col("review_text").isNotNull() & (F.col("review_text") != ""))
    runs = digit_runs(F.col("reviewer_meta"))
    return kept.select(
        "code", F.col("review_text").alias("reviews"), F.col("review_translated").alias("translated"),
        "user_name", F.coalesce(nth_int(runs, 0), F.lit(0)).cast("int").alias("user_reviews"),
        aspects_text(F.col("aspect_spans")).alias("cat"),
        first_decimal(F.col("rating_label"), 0.0).alias("rating"), *keep)
