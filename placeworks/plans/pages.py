"""Nested page records of places that are ready to publish."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeworks.operators import content as ct
from placeworks.operators import hours as hr
from placeworks.operators import profiles as pf
from placeworks.operators import reviews as rv
from placeworks.plans.places import faq_table, features_table, gallery_images, geocode_locations
from placeworks.plans.profiles import published_profiles
from placeworks.plans.quality import readiness
from placeworks.session import new_run_dir, stored
from placeworks.sources.tables import Tables


def nested(rows: DataFrame, name: str, order: list[Column], columns: list[str]) -> DataFrame:
    """Each code's rows as one array ``name`` of structs of ``columns``, in the given order; repeats stay."""
    ranked = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*columns).alias("_item"))
    return rows.groupBy("code").agg(F.transform(F.sort_array(F.collect_list(ranked)), lambda x: x["_item"]).alias(name))


def week(hours: Column) -> Column:
    """The ranges of a weekly hours text from Monday to Sunday, a day's ranges as written."""
    days = F.array(*[F.lit(d) for d in hr.WEEKDAYS])
    placed = F.transform(hr.hours_ranges(hours), lambda r, i: F.struct(
        F.array_position(days, r["day"]).alias("day"), i.alias("i"), r.alias("range")))
    return F.transform(F.sort_array(placed), lambda x: x["range"])


def place_pages_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per place that passed all stages: profile, copy, location, hours, photos, features, FAQ, reviews.

    The ready places are found first, so only their rows are collected; a part that a place lacks is empty.
    """
    t = Tables(spark, data_dir)
    ready = stored(readiness(t).filter("ready").select("code"), f"{new_run_dir(spark, 'place_pages')}/ready")

    def of_ready(rows: DataFrame) -> DataFrame:
        return rows.join(ready, "code", "left_semi")

    latest = pf.place_fields_normalize(pf.latest_profiles(of_ready(t.place_profiles)))
    profiles = published_profiles(latest).select("code", "orignalname", "fulladdress", "phone", "rating", "num_reviews",
                                                 "ordinatex", "ordinatey")
    # Ready places aren't closed, so their cleaned hours are those of the hours table.
    hours = latest.select("code", week(F.col("_hour")).alias("hours"))
    copy = ct.accepted_overviews(of_ready(t.completions), t.taxonomy).select(
        "code", "category", "content", F.col("pros").alias("advantages"), F.col("cons").alias("disadvantages"))
    places = geocode_locations(of_ready(t.geo_components)).select(
        "code", F.col("lv0_or").alias("country"), F.col("lv1_or").alias("state"), "sublocality")
    images, _ = gallery_images(of_ready(t.photo_tiles))
    kinds = F.array(*[F.lit(k) for k in ("MAIN", "IMAGE", "MENU")])

    def number(tag: str) -> Column:
        return F.coalesce(F.regexp_extract("section", rf"{tag}(\d+)", 1).try_cast("int"), F.lit(0))

    reviews = rv.review_feed_layout(rv.first_reviews(of_ready(t.review_feed)), ("page_no", "pos", "review_id"))
    arrays = {
        "images": nested(images, "images", [F.array_position(kinds, F.col("type")), F.col("pos")], ["type", "pos", "image"]),
        "features": nested(features_table(of_ready(t.about_items)), "features", [F.col("pos")], ["main_feature", "feature"]),
        "faq": nested(faq_table(of_ready(t.faq_blocks)), "faq", [number("Q"), number("A")], ["type", "section", "content"]),
        "reviews": nested(reviews, "reviews", [F.col("page_no"), F.col("pos"), F.col("review_id")],
                          ["user_name", "rating", "reviews"]),
    }
    parts = [profiles, copy, places, hours, *arrays.values()]
    joined = reduce(lambda page, part: page.join(part, "code", "left"), parts, ready)
    filled = {name: F.coalesce(F.col(name), F.array()) for name in ("hours", *arrays)}
    return joined.select(*[filled[c].alias(c) if c in filled else c for c in joined.columns])
