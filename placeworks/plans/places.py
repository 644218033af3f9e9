"""Enrichment jobs per place: gallery, features, FAQ and geocoded location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeworks.functions.text import strip
from placeworks.operators import faq as fq
from placeworks.operators import geo
from placeworks.operators import images as im
from placeworks.operators import ledger as lg
from placeworks.operators.keys import rows_of_latest, valid_key_filter
from placeworks.sources.sinks import RunSink, ledger_rows
from placeworks.sources.tables import Tables

# ------------------------------------------------------------------ gallery


def photo_urls_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return im.photo_urls_extract(Tables(spark, data_dir).photo_tiles)


def gallery_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    return im.gallery_subtract(im.latest_photo_urls(Tables(spark, data_dir).photo_tiles))


def image_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return im.image_policy(im.latest_photo_urls(Tables(spark, data_dir).photo_tiles))


def gallery_images(tiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(published images, general/menu counts per code) from the latest capture of each code."""
    latest, per_code = im.latest_capture(tiles)
    lists = im.gallery_subtract(im.photo_urls_extract(latest))
    return im.gallery_select(lists, per_code)


def gallery_run(spark: SparkSession, data_dir: str, sink: RunSink | None = None) -> DataFrame:
    """Write the images table; success for kept codes, failed with the general count otherwise.

    The general/menu lists are written once to the run folder, so the images
    table and the ledger rows both read them instead of rescanning the tiles.
    """
    tiles = Tables(spark, data_dir).photo_tiles
    sink = sink or RunSink.fresh(spark, "gallery_run")
    latest, per_code = im.latest_capture(tiles)
    per_code = sink.write_table("gallery_places", per_code)
    lists = sink.write_table("gallery_lists", im.gallery_subtract(im.photo_urls_extract(latest)))
    images, counts = im.gallery_select(lists, per_code)
    out = sink.write_table("images", images)
    n_general = F.col("n_general").cast("string")
    sink.append_ledger(ledger_rows(counts, "gallery", F.col("n_general") > 6,
                                   F.concat(F.lit("general photos: "), n_general), sink.run_id, key_col="code"))
    return out


def image_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    images, _ = gallery_images(Tables(spark, data_dir).photo_tiles)
    return im.image_stats(images)


# ------------------------------------------------------------------ features


def features_table(items: DataFrame) -> DataFrame:
    """Feature rows of each code's latest About capture, under their section headings."""
    latest = rows_of_latest(items).select("code", "section", "pos", "item").distinct()
    feature = strip(F.col("item"))
    return latest.filter(feature.isNotNull() & (feature != "")).select(
        "code", F.coalesce(F.col("section"), F.lit("Amenities")).alias("main_feature"),
        feature.alias("feature"), F.col("pos").cast("int"))


def features_run(spark: SparkSession, data_dir: str, sink: RunSink | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    pending = lg.pending_work(valid_key_filter(t.about_items), t.run_ledger, "features")
    sink = sink or RunSink.fresh(spark, "features_run")
    out = sink.write_table("features", features_table(pending))
    ok = out.select("code").distinct().withColumn("_ok", F.lit(True))
    keys = pending.select("code").distinct().join(ok, "code", "left")
    sink.append_ledger(ledger_rows(keys, "features", F.coalesce(F.col("_ok"), F.lit(False)),
                                   F.lit("no features"), sink.run_id, key_col="code"))
    return out


# ------------------------------------------------------------------ FAQ


def faq_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return fq.faq_text_clean(Tables(spark, data_dir).faq_blocks)


def faq_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return fq.faq_pairs(Tables(spark, data_dir).faq_blocks)


def faq_tagged(blocks: DataFrame) -> DataFrame:
    return fq.faq_tag(valid_key_filter(blocks).withColumn("text", fq.clean_faq_text(F.col("text"))))


def faq_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return faq_tagged(Tables(spark, data_dir).faq_blocks).select(
        "code", "thread_id", "pos", "question_tag", "answer_tag")


FAQ_LONG_COLUMNS = ["code", "type", "section", "likes", "content"]


def faq_table(blocks: DataFrame) -> DataFrame:
    return fq.faq_long(faq_tagged(blocks)).select(FAQ_LONG_COLUMNS)


def faq_run(spark: SparkSession, data_dir: str, sink: RunSink | None = None) -> DataFrame:
    blocks = Tables(spark, data_dir).faq_blocks
    sink = sink or RunSink.fresh(spark, "faq_run")
    out = sink.write_table("faq_long", faq_table(blocks))
    ok = out.select("code").distinct().withColumn("_ok", F.lit(True))
    keys = valid_key_filter(blocks).select("code").distinct().join(ok, "code", "left")
    sink.append_ledger(ledger_rows(keys, "faq", F.coalesce(F.col("_ok"), F.lit(False)),
                                   F.lit("no answered question"), sink.run_id, key_col="code"))
    return out


# ------------------------------------------------------------------ geocode


def geocode_components_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component key/value rows of the first geocoder result, with its location line, in pos order."""
    comps = Tables(spark, data_dir).geo_components.distinct()
    return comps.select("code", "pos", F.col("comp_key").alias("key"), F.col("comp_value").alias("value"),
                        "location")


def geocode_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geocode_pivot(Tables(spark, data_dir).geo_components)


def geocode_locations(components: DataFrame) -> DataFrame:
    return geo.geocode_pivot(components).filter(geo.has_admin_data())


def geocode_run(spark: SparkSession, data_dir: str, sink: RunSink | None = None) -> DataFrame:
    comps = Tables(spark, data_dir).geo_components
    pivot = geo.geocode_pivot(comps).withColumn("_ok", geo.has_admin_data())
    sink = sink or RunSink.fresh(spark, "geocode_run")
    judged = sink.write_table("locations_judged", pivot)
    out = sink.write_table("locations", judged.filter("_ok").select(geo.LOCATION_COLUMNS))
    sink.append_ledger(ledger_rows(judged, "geocode", F.col("_ok"), F.lit("no admin data"), sink.run_id,
                                   key_col="code"))
    return out
