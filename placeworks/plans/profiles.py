"""Jobs over scraped place profiles: cleaning, gating, publishing, hours and lookups plans."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeworks.functions.numbers import decimal, first_token
from placeworks.functions.urls import url_keys
from placeworks.operators import hours as hr
from placeworks.operators import ledger as lg
from placeworks.operators import profiles as pf
from placeworks.operators.keys import earliest_by, latest_by, valid_key_filter
from placeworks.operators.nearby import nearest_places
from placeworks.session import new_run_dir, shared_store, stored
from placeworks.sources.buckets import BucketTable
from placeworks.sources.replies import ReplyStore, request_key
from placeworks.sources.sinks import RunSink, ledger_rows
from placeworks.sources.tables import SCHEMAS, Tables


def valid_key_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_key_filter(Tables(spark, data_dir).place_profiles)


def place_url_filter(spark: SparkSession, data_dir: str, sink: RunSink | None = None) -> DataFrame:
    """Flag usable place URLs (they contain 'data=!') and send the others to the failed ledger."""
    rows = valid_key_filter(Tables(spark, data_dir).place_profiles).select("code", "map_url").distinct()
    flagged = rows.select("code", "map_url", F.coalesce(F.col("map_url").contains("data=!"), F.lit(False))
                          .alias("usable"))
    sink = sink or RunSink.fresh(spark, "place_url_filter")
    out = sink.write_table("place_urls", flagged)
    bad = out.filter(~F.col("usable"))
    sink.append_ledger(ledger_rows(bad, "place_url", F.lit(False), F.lit("unusable map_url"), sink.run_id,
                                   key_col="code"))
    return out


def place_fields_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.normalized_view(pf.place_fields_normalize(Tables(spark, data_dir).place_profiles))


def names_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.names_clean(Tables(spark, data_dir).place_profiles)


def profile_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.profile_gate(Tables(spark, data_dir).place_profiles)


def url_keys_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.url_keys_derive(Tables(spark, data_dir).place_profiles)


def _gated_latest(profiles: DataFrame) -> DataFrame:
    latest = pf.place_fields_normalize(pf.latest_profiles(profiles))
    return latest.filter(pf.gate_reason().isNull())


def order_link_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.order_link_domains(_gated_latest(Tables(spark, data_dir).place_profiles))


def order_links_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.order_links_extract(_gated_latest(Tables(spark, data_dir).place_profiles))


def place_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.place_page_extract(Tables(spark, data_dir).place_profiles)


def pending_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    rows = valid_key_filter(t.place_profiles.select("code", "fetched_at", "map_url", "place_id"))
    source = lg.pending_work(rows, t.run_ledger, "profile")
    return earliest_by(source, ["code"], "fetched_at").select("code", "map_url", "place_id")


def profiles_upsert_into(spark: SparkSession, updates: DataFrame, table_path: str) -> DataFrame:
    """Merge profile rows into the current-profile table at ``table_path``.

    Only the buckets of the updated codes are read and rewritten. The latest fetched_at per code wins (ties keep
    the greatest row), so a repeated or reordered merge converges to the same state.
    """
    table = BucketTable(spark, table_path, SCHEMAS["place_profiles"], ["code"])
    table.merge(valid_key_filter(updates), lambda rows: latest_by(rows, ["code"], "fetched_at"))
    return table.current()


def profiles_upsert(spark: SparkSession, data_dir: str, sink: RunSink | None = None) -> DataFrame:
    sink = sink or RunSink.fresh(spark, "profiles_upsert")
    return profiles_upsert_into(spark, Tables(spark, data_dir).place_profiles, sink.table_path("current_profiles"))


def profile_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.profile_history(Tables(spark, data_dir).place_profiles)


def geocode_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = pf.latest_profiles(Tables(spark, data_dir).place_profiles, ["place_id", "orignalname", "fulladdress"])
    has_id = F.col("place_id").isNotNull() & (F.col("place_id") != "")
    query = F.concat(F.coalesce(F.col("orignalname"), F.lit("")), F.lit(" "), F.coalesce(F.col("fulladdress"), F.lit("")))
    return latest.select("code", F.when(has_id, F.lit("place_id")).otherwise(F.lit("name_address")).alias("method"),
                         F.when(has_id, F.col("place_id")).otherwise(query).alias("query"))


def faq_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = pf.latest_profiles(Tables(spark, data_dir).place_profiles, ["map_url"])
    faq_id = url_keys(F.col("map_url"))["faq_id"]
    return latest.select("code", "map_url", faq_id.alias("faq_id")) \
        .filter(F.col("faq_id").isNotNull() & (F.col("faq_id") != ""))


def rating_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile rating per business type, with mergeable approximate quantiles."""
    latest = pf.latest_profiles(Tables(spark, data_dir).place_profiles, ["rating", "brand_type"])
    latest = latest.select("*", decimal(first_token(F.col("rating"))).alias("_rating"))
    rated = latest.filter(F.col("_rating").isNotNull() & F.col("brand_type").isNotNull())
    q = F.percentile_approx("_rating", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return rated.groupBy("brand_type").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        "brand_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def hours_table(profiles: DataFrame) -> DataFrame:
    """One row per open place, weekday and range, in the fixed column order."""
    latest = pf.latest_profiles(profiles, ["hours", "closed_label", "orignalname"])
    open_places = latest.filter(F.col("closed_label").isNull() & F.col("hours").isNotNull()).select(
        "code", "orignalname", F.replace(F.col("hours"), F.lit(pf.HOURS_SUFFIX), F.lit("")).alias("hour"))
    return hr.hours_explode(open_places)


def stay_times_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in and check-out times of accommodations, whose pages show them in place of opening hours."""
    return pf.stay_times(pf.latest_profiles(Tables(spark, data_dir).place_profiles, ["hours", "closed_label"]))


def hours_table_run(spark: SparkSession, data_dir: str, sink: RunSink | None = None) -> DataFrame:
    """Write the hours table."""
    sink = sink or RunSink.fresh(spark, "hours_table_run")
    return sink.write_table("hours", hours_table(Tables(spark, data_dir).place_profiles))


# ---------------------------------------------------------------------------------------------
# Name translation through a supplied backend

Translator = Callable[[pd.Series], pd.Series]


def spelled_letters(names: pd.Series) -> pd.Series:
    """Stands in for a translation service: writes letters of scripts without case as their code points."""
    return names.map(lambda name: "".join(f" {ord(c):x} " if unicodedata.category(c) == "Lo" else c for c in name))


def translations(names: DataFrame, translator: Translator, store: ReplyStore | None = None) -> DataFrame:
    """The English form of each distinct ``name_clean``; the translator gets only names without a stored answer.

    All runs with one translator share their answers, unless they bring a ``store`` of their own.
    """
    spark, service = names.sparkSession, f"{translator.__module__}.{translator.__qualname__}".replace("<locals>", "")
    store = store or ReplyStore(spark, shared_store(spark, f"name_translations/{service}"))
    asked = stored(names.select("name_clean").distinct().select(
        F.col("name_clean").alias("request"), request_key(F.col("name_clean"), {}).alias("key")),
        f"{new_run_dir(spark, 'names')}/asked")
    answers = store.answer(asked, lambda texts, _: pd.DataFrame(
        {"response": translator(texts), "input_tokens": None, "output_tokens": None}), at_once=64)
    return asked.join(answers, "key").select(F.col("request").alias("name_clean"),
                                             pf.english_name(F.col("response")).alias("englishname"))


def names_english_from(names: DataFrame, translator: Translator, store: ReplyStore | None = None) -> DataFrame:
    """Cleaned names; those with pictographic or non-Latin letters get an English form (NULL if nothing is left)."""
    english = translations(names.filter("flagged"), translator, store) \
        .select("name_clean", F.nullif("englishname", F.lit("")).alias("englishname"))
    flagged = names.filter("flagged").join(english, "name_clean", "left").select(*names.columns, "englishname")
    return flagged.unionByName(names.filter("NOT flagged"), allowMissingColumns=True)


def names_english(spark: SparkSession, data_dir: str, translator: Translator = spelled_letters,
                  store: ReplyStore | None = None) -> DataFrame:
    return names_english_from(pf.names_clean(Tables(spark, data_dir).place_profiles), translator, store)


def name_translation_run(spark: SparkSession, data_dir: str, translator: Translator = spelled_letters,
                         store: ReplyStore | None = None) -> DataFrame:
    """An English name for each place and name that holds pictographic or non-Latin letters."""
    names = pf.names_clean(Tables(spark, data_dir).place_profiles).filter("flagged").select("code", "name_clean").distinct()
    return names.join(translations(names, translator, store), "name_clean").select("code", "name_clean", "englishname")


PUBLISHED_COLUMNS = ["code", "orignalname", "fulladdress", "price_levels", "phone", "phone_code", "rating",
                     "num_reviews", "ordinatex", "ordinatey", "emble", "map_url", "hour", "brand_type",
                     "about_status", "num_image", "place_id"]


def published_profiles(passing: DataFrame) -> DataFrame:
    """Normalized profiles that passed the gate, in the published layout."""
    keys = url_keys(F.col("map_url"))
    return passing.select(
        "code", pf.clean_name(F.col("orignalname")).alias("orignalname"), F.col("_fulladdress").alias("fulladdress"),
        "price_levels", F.col("_phone").alias("phone"), F.col("_phone_code").alias("phone_code"),
        F.col("_rating").alias("rating"), F.col("_num_reviews").alias("num_reviews"),
        keys["latitude"].alias("ordinatex"), keys["longitude"].alias("ordinatey"),
        F.col("_embed_url").alias("emble"), "map_url", F.col("_hour").alias("hour"), "brand_type",
        "about_status", F.col("_num_image").alias("num_image"), "place_id")


def nearby_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other publishable places within 10 km of each, for the 'nearby' list on its page."""
    published = published_profiles(_gated_latest(Tables(spark, data_dir).place_profiles))
    places = published.select("code", F.col("orignalname").alias("name"), F.col("ordinatex").alias("lat"),
                              F.col("ordinatey").alias("lon"))
    # Many steps read the places; the table spares them the cleaning.
    return nearest_places(stored(places, new_run_dir(spark, "nearby_places")))


def profile_run(spark: SparkSession, data_dir: str, sink: RunSink | None = None,
                translator: Translator = spelled_letters, store: ReplyStore | None = None) -> DataFrame:
    """Clean and gate pending profiles; write published profiles, order links and ledger rows."""
    t = Tables(spark, data_dir)
    pending = lg.pending_work(valid_key_filter(t.place_profiles), t.run_ledger, "profile")
    latest = pf.place_fields_normalize(latest_by(pending, ["code"], "fetched_at"))
    reason = pf.gate_reason()
    judged = latest.withColumn("_reason", reason)
    sink = sink or RunSink.fresh(spark, "profile_run")
    judged = sink.write_table("profiles_judged", judged)
    passing = judged.filter(F.col("_reason").isNull())
    published = published_profiles(passing)
    flagged = published.filter(pf.has_pictographic(F.col("orignalname"))).select("code", F.col("orignalname").alias("name_clean"))
    english = flagged.join(translations(flagged, translator, store), "name_clean") \
        .select("code", F.nullif("englishname", F.lit("")).alias("englishname"))
    out = sink.write_table("profiles", published.join(english, "code", "left"))
    sink.write_table("order_links", pf.order_links_extract(passing))
    sink.append_ledger(ledger_rows(judged, "profile", F.col("_reason").isNull(), F.col("_reason"), sink.run_id,
                                   key_col="code"))
    return out.select(PUBLISHED_COLUMNS)
