"""Search requests and their result cards: request plans, ranked links, sponsored flags,
and the discovery of gated places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeworks.functions.urls import form_encode
from placeworks.operators.captures import discovery_gate


def search_request_plan(terms: DataFrame) -> DataFrame:
    """Encoded query, language (default 'en'), map viewport and an error for zoom without geo."""
    geo, zoom = F.col("geo"), F.col("zoom")
    viewport = (F.when(geo.isNull(), F.lit(None).cast("string"))
                .when(zoom.isNotNull(), F.concat(F.lit("@"), geo, F.lit(","), zoom.cast("string"), F.lit("z")))
                .otherwise(F.concat(F.lit("@"), geo)))
    error = F.when(zoom.isNotNull() & geo.isNull(), F.lit("zoom_without_geo"))
    return terms.select("term_id", form_encode(F.col("query")).alias("query_encoded"),
                        F.coalesce(F.col("lang"), F.lit("en")).alias("lang"), viewport.alias("viewport"),
                        error.alias("error"))


def feed_links(hits: DataFrame) -> DataFrame:
    """Distinct non-sponsored links per request, each placed by its smallest pos."""
    return hits.filter(~F.col("sponsored")).groupBy("term_id", "link").agg(F.min("pos").alias("pos"))


def search_top_links(terms: DataFrame, hits: DataFrame) -> DataFrame:
    """Ranked distinct links per request, cut to the request's ``max_places`` when set."""
    links = feed_links(hits)
    w = Window.partitionBy("term_id").orderBy("pos", "link")
    ranked = links.withColumn("rank", F.row_number().over(w).cast("int"))
    limits = terms.select("term_id", "max_places")
    kept = ranked.join(limits, "term_id", "left").filter(
        F.col("max_places").isNull() | (F.col("rank") <= F.col("max_places")))
    return kept.select("term_id", "rank", "link")


def sponsored_flag(hits: DataFrame) -> DataFrame:
    """Each distinct feed link per request, flagged when the request also showed it as sponsored."""
    feed = hits.filter(~F.col("sponsored")).select("term_id", "link").distinct()
    ads = hits.filter(F.col("sponsored")).select("term_id", "link").distinct() \
        .withColumn("_ad", F.lit(True))
    return feed.join(ads, ["term_id", "link"], "left").select(
        "term_id", "link", F.coalesce(F.col("_ad"), F.lit(False)).alias("is_spending_on_ads"))


def places_flatten(terms: DataFrame, top_links: DataFrame, link_places: DataFrame) -> DataFrame:
    """Per request, its ranked links mapped to place ids, stamped with the query; no dedupe."""
    mapped = top_links.join(link_places.select("link", "place_id"), "link") \
        .filter(F.col("place_id").isNotNull())
    return mapped.join(terms.select("term_id", "query"), "term_id").select("term_id", "query", "rank", "place_id")


DISCOVERED_COLUMNS = ["term_id", "query", "map_url", "place_id", "orignalname", "rating", "num", "fulladdress",
                      "category", "subcate1", "subcate2", "subcate3", "is_spending_on_ads"]


def discover(pending_terms: DataFrame, hits: DataFrame, link_places: DataFrame) -> DataFrame:
    """Gated places per pending request, with category slots and the sponsored flag."""
    top = search_top_links(pending_terms, hits)
    places = top.join(link_places, "link")
    gated = discovery_gate(places)
    flags = sponsored_flag(hits)
    out = gated.join(flags, ["term_id", "link"], "left").join(pending_terms.select("term_id", "query"), "term_id")
    cats = F.col("categories")
    return out.select(
        "term_id", "query", F.col("link").alias("map_url"), "place_id", F.col("name").alias("orignalname"),
        "rating", F.col("reviews").alias("num"), F.col("address").alias("fulladdress"),
        F.get(cats, 0).alias("category"), F.get(cats, 0).alias("subcate1"), F.get(cats, 1).alias("subcate2"),
        F.get(cats, 2).alias("subcate3"), F.coalesce(F.col("is_spending_on_ads"), F.lit(False)).alias("is_spending_on_ads"))
