"""Copy generation jobs: taxonomy, prompts, generation, parsing and the publishing runs."""

from __future__ import annotations

import io
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeworks.functions import long_text as lt
from placeworks.operators import content as ct
from placeworks.operators import ledger as lg
from placeworks.operators import profiles as pf
from placeworks.operators import reviews as rv
from placeworks.operators.keys import latest_by
from placeworks.plans.places import gallery_images
from placeworks.sources.replies import ReplyStore, reads_files
from placeworks.sources.sinks import RunSink, ledger_rows
from placeworks.sources.tables import Tables


def overview_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.overview_parse(Tables(spark, data_dir).completions).select(
        "code", "created_at", "content", "category", "pros", "cons")


def photo_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.photo_parse(Tables(spark, data_dir).completions).select(
        "code", "created_at", "content", "labels", "score_text")


def criteria_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.criteria_scores(ct.photo_parse(Tables(spark, data_dir).completions))


def taxonomy_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.taxonomy_lists(Tables(spark, data_dir).taxonomy)


def _accepted(t: Tables) -> DataFrame:
    return ct.accepted_overviews(t.completions, t.taxonomy)


def pros_cons_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.pros_cons_explode(_accepted(Tables(spark, data_dir)))


def taxonomy_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ct.taxonomy_attach(_accepted(t), ct.taxonomy_lists(t.taxonomy))


def place_attributes_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    codes = t.completions.select("code").filter(F.col("code").isNotNull()).distinct()
    rows = t.place_profiles.select("code", "fetched_at", "orignalname", "fulladdress") \
        .filter(F.col("code").isNotNull())
    profiles = latest_by(rows, ["code"], "fetched_at") \
        .select("code", F.col("orignalname").alias("name"), F.col("fulladdress").alias("address"))
    cats = _accepted(t).select("code", "category")
    return codes.join(profiles, "code", "left").join(cats, "code", "left").select("code", "name", "address",
                                                                                   "category")


def category_criteria_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    photos = ct.accepted_photos(t.completions, t.taxonomy)
    scores = photos.select("code", "category", F.explode("sub_score").alias("criterion", "score"))
    return scores.groupBy("category", "criterion").agg(
        F.count_distinct("code").cast("bigint").alias("places"), F.avg("score").alias("avg_score"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))


def copy_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per month and kind of copy, and how many of them went into copy that was published."""
    t = Tables(spark, data_dir)
    with_menu = gallery_images(t.photo_tiles)[0].filter(F.col("type") == "MENU").select("code")
    published = {"overview": _accepted(t), "photo": ct.accepted_photos(t.completions, t.taxonomy),
                 "menu": ct.latest_response(t.completions, "menu").join(with_menu, "code", "left_semi")}
    used = reduce(DataFrame.unionByName, [rows.select("code", F.lit(kind).alias("kind"), "created_at", F.lit(True).alias("_used"))
                                          for kind, rows in published.items()])
    responses = ct.unique_completions(t.completions.select("code", "kind", "created_at", "input_tokens", "output_tokens"))
    zero = F.lit(0).cast("bigint")
    tokens = F.coalesce(F.col("input_tokens"), zero) + F.coalesce(F.col("output_tokens"), zero)
    return responses.join(used, ["code", "kind", "created_at"], "left") \
        .groupBy("kind", F.trunc("created_at", "month").alias("month")).agg(
            F.count(F.lit(1)).alias("responses"), F.count_distinct("code").alias("places"), F.sum(tokens).alias("tokens"),
            F.count("_used").alias("published"), F.coalesce(F.sum(F.when(F.col("_used"), tokens)), zero).alias("published_tokens"))


def overview_content_run(spark: SparkSession, data_dir: str, sink: RunSink | None = None) -> DataFrame:
    """Validate pending overviews; write overview copy and pros/cons; ledger every pending code."""
    t = Tables(spark, data_dir)
    overviews = t.completions.filter(F.col("kind") == "overview")
    pending = lg.pending_work(overviews.select("code").distinct(), t.run_ledger, "overview")
    latest = ct.latest_response(overviews.join(pending, "code", "left_semi"), "overview")
    verdict = ct.overview_verdict(ct.overview_parse(latest), ct.category_labels(t.taxonomy))
    sink = sink or RunSink.fresh(spark, "overview_content_run")
    verdict = sink.write_table("overview_verdicts", verdict)
    accepted = verdict.filter("accepted")
    out = sink.write_table("overview", ct.overview_rows(accepted))
    sink.write_table("pros_cons", ct.pros_cons_explode(accepted))
    judged = pending.join(verdict.select("code", "accepted", "reason"), "code", "left")
    sink.append_ledger(ledger_rows(judged, "overview", F.coalesce(F.col("accepted"), F.lit(False)),
                                   F.coalesce(F.col("reason"), F.lit("no parsable response")), sink.run_id,
                                   key_col="code"))
    return out


def photo_content_run(spark: SparkSession, data_dir: str, sink: RunSink | None = None) -> DataFrame:
    """Validate photo copy of eligible codes against their category taxonomy; write the table
    with scores as JSON text; ledger every eligible code."""
    t = Tables(spark, data_dir)
    sink = sink or RunSink.fresh(spark, "photo_content_run")
    eligible = sink.write_table("eligible", lg.pending_work(_accepted(t).select("code", "category"), t.run_ledger, "photo_copy"))
    photos = t.completions.filter(F.col("kind") == "photo").join(eligible, "code", "left_semi")
    parsed = ct.photo_parse(ct.latest_response(photos, "photo"))
    verdict = ct.photo_verdict(parsed, eligible, ct.taxonomy_lists(t.taxonomy))
    verdict = sink.write_table("photo_verdicts", verdict)
    ok = verdict.filter("accepted").select(ct.PHOTO_COLUMNS)
    sink.write_table("photo_content", ok.withColumn("sub_score", F.to_json("sub_score")))
    judged = eligible.join(verdict.select("code", "accepted", "reason"), "code", "left")
    sink.append_ledger(ledger_rows(judged, "photo_copy", F.coalesce(F.col("accepted"), F.lit(False)),
                                   F.coalesce(F.col("reason"), F.lit("no parsable response")), sink.run_id,
                                   key_col="code"))
    return ok


def menu_content_run(spark: SparkSession, data_dir: str, sink: RunSink | None = None) -> DataFrame:
    """Menu copy for places whose published gallery has menu photos."""
    t = Tables(spark, data_dir)
    images, _ = gallery_images(t.photo_tiles)
    with_menu = images.filter(F.col("type") == "MENU").select("code").distinct()
    sink = sink or RunSink.fresh(spark, "menu_content_run")
    eligible = sink.write_table("eligible", lg.pending_work(with_menu, t.run_ledger, "menu_copy"))
    menus = t.completions.filter(F.col("kind") == "menu").join(eligible, "code", "left_semi")
    rows = ct.menu_rows(ct.latest_response(menus, "menu"))
    out = sink.write_table("menu_content", rows)
    judged = eligible.join(out.select("code", F.lit(True).alias("_ok")), "code", "left")
    sink.append_ledger(ledger_rows(judged, "menu_copy", F.coalesce(F.col("_ok"), F.lit(False)),
                                   F.lit("no menu response"), sink.run_id, key_col="code"))
    return out


# ---------------------------------------------------------------------------------------------
# Prompts and generation


def _prompt_inputs(t: Tables) -> tuple[DataFrame, DataFrame]:
    latest = pf.latest_profiles(t.place_profiles, ["orignalname", "fulladdress", "brand_type"]).select(
        "code", F.col("orignalname").alias("name"), F.col("fulladdress").alias("address"),
        F.col("brand_type").alias("category"))
    return latest, t.taxonomy


def prompts(t: Tables) -> DataFrame:
    """Overview, photo and menu prompts for every profiled place with reviews.

    Photo prompts use the place's business type as its category; places whose
    type is not a taxonomy category get no photo prompt.
    """
    places, taxonomy = _prompt_inputs(t)
    lists = ct.taxonomy_lists(taxonomy)
    full = rv.reviews_group(t.review_feed)
    cut = rv.first_words(full, ct.GENERATION_PARAMS["photo"]["max_words"])
    overview = ct.prompt_build("overview", places, full, categories=ct.category_labels(taxonomy))
    photo = ct.prompt_build("photo", places, cut, lists=lists)
    menu = ct.prompt_build("menu", places, cut)
    return overview.unionByName(photo).unionByName(menu)


def prompt_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts(Tables(spark, data_dir))


@reads_files
def extractive_backend(texts: pd.Series, params: dict) -> pd.DataFrame:
    """A deterministic stand-in model: echoes the reviews section in the requested layout.

    It lets the whole generation path run without a model service; token counts
    are white-space word counts. Prompts are strings or text files, which are read in parts.
    """
    limit = int(params.get("max_tokens") or 300)
    out, n_in, n_out = [], [], []
    for text in texts:
        prompt = io.StringIO(text, newline="") if isinstance(text, str) else text
        words = lt.first_words(lt.line_after(prompt, "Reviews: "), limit)
        body = " ".join(words)
        if lt.holds(prompt, "Pick its category"):
            choices = "".join(lt.line_after(prompt, "from this list: ")).split(", ")
            reply = (f"{ct.OVERVIEW_CONTENT} {body}\n{ct.CATEGORY_MARK} {choices[0]}\n"
                     f"{ct.PROS_MARK} {' '.join(words[:3])}####{' '.join(words[3:6])}\n"
                     f"{ct.CONS_MARK} {' '.join(words[6:9])}####{' '.join(words[9:12])}")
        elif lt.holds(prompt, "Choose three sub-categories"):
            subs = "".join(lt.line_after(prompt, "sub-categories from: ")).split(", ")
            crit = "".join(lt.line_after(prompt, "9.5: ")).split(", ")
            scores = "###".join(f"{c}###{8.0}" for c in crit if c)
            reply = (f"{ct.PHOTO_CONTENT} {body}\n{ct.SUBCATEGORY_MARK} {'###'.join(subs[:3])}\n"
                     f"{ct.SCORE_MARK} {scores}")
        else:
            reply = body
        out.append(reply)
        n_in.append(lt.count_words(lt.parts(prompt)))
        n_out.append(len(reply.split()))
    return pd.DataFrame({"response": out, "input_tokens": n_in, "output_tokens": n_out})


def batch_generate(spark: SparkSession, data_dir: str, backend=extractive_backend, sink: RunSink | None = None,
                   parallelism: int | None = None, store: ReplyStore | None = None) -> DataFrame:
    """Generate one completion per prompt and write them before anything reads them.

    Runs that share a ``store`` pay for a prompt once; by default each run has its own.
    """
    sink = sink or RunSink.fresh(spark, "batch_generate")
    store = store or ReplyStore(spark, sink.table_path("replies"))
    built = sink.write_table("prompts", prompts(Tables(spark, data_dir)))
    parts = [ct.batch_generate(built.filter(F.col("kind") == kind), backend, store, params, parallelism)
             for kind, params in ct.GENERATION_PARAMS.items()]
    stamped = reduce(DataFrame.unionByName, parts).withColumn("created_at", F.localtimestamp().cast("timestamp_ntz"))
    return sink.write_table("completions", stamped)


COPY_STAGES = {"overview": "overview", "photo": "photo_copy", "menu": "menu_copy"}


def copy_requests(t: Tables, grouped: DataFrame, accepted: DataFrame, ledger: DataFrame) -> DataFrame:
    """The (code, kind, category) requests without a success row: an overview for every place with reviews,
    photo copy for profiled places with an accepted category, menu copy for places with published menu photos."""
    codes = grouped.select("code")
    images, _ = gallery_images(t.photo_tiles)
    no_category = F.lit(None).cast("string").alias("category")
    profiled = t.place_profiles.select("code").distinct()
    wanted = {
        "overview": codes.select("code", no_category),
        "photo": codes.join(profiled, "code", "left_semi").join(accepted.select("code", "category"), "code"),
        "menu": codes.join(images.filter(F.col("type") == "MENU"), "code", "left_semi").select("code", no_category),
    }
    parts = [lg.pending_work(rows, ledger, COPY_STAGES[kind], success_only=True).withColumn("kind", F.lit(kind))
             for kind, rows in wanted.items()]
    return reduce(DataFrame.unionByName, parts)


def copy_verdicts(completions: DataFrame, accepted: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(code, kind) of completions that are fit to publish."""
    overviews = ct.overview_verdict(ct.overview_parse(completions), ct.category_labels(taxonomy))
    photos = ct.photo_verdict(ct.photo_parse(completions), accepted, ct.taxonomy_lists(taxonomy))
    menus = completions.filter((F.col("kind") == "menu") & F.col("response").isNotNull())
    return overviews.filter("accepted").select("code", F.lit("overview").alias("kind")) \
        .unionByName(photos.filter("accepted").select("code", F.lit("photo").alias("kind"))) \
        .unionByName(menus.select("code", "kind"))


def copy_generation_run(spark: SparkSession, data_dir: str, backend=extractive_backend, sink: RunSink | None = None,
                        parallelism: int | None = None, ledger: DataFrame | None = None,
                        store: ReplyStore | None = None) -> DataFrame:
    """Generate copy only where it is still lacking, so no finished request is paid for twice.

    Requests with a success row in ``ledger`` (the stored run ledger by default) are dropped before the model
    is called. Completions are written before they are judged; accepted copy gives a success row, the rest
    failed rows, which the next run sends again. If a run breaks off, the next one with the same ``store``
    uses what was paid for.
    """
    t = Tables(spark, data_dir)
    sink = sink or RunSink.fresh(spark, "copy_generation_run")
    store = store or ReplyStore(spark, sink.table_path("replies"))
    ledger = t.run_ledger if ledger is None else ledger
    grouped = sink.write_table("review_texts", rv.reviews_group(t.review_feed))
    accepted = sink.write_table("accepted_overviews", _accepted(t).select("code", "category"))
    requests = sink.write_table("requests", copy_requests(t, grouped, accepted, ledger))
    attributes = latest_by(t.place_profiles.select("code", "fetched_at", "orignalname", "fulladdress"), ["code"]) \
        .select("code", F.col("orignalname").alias("name"), F.col("fulladdress").alias("address"))
    places = requests.join(attributes, "code", "left")
    parts = []
    for kind, params in ct.GENERATION_PARAMS.items():
        built = ct.prompt_build(kind, places.filter(F.col("kind") == kind).drop("kind"), rv.first_words(grouped, params["max_words"]),
                                lists=ct.taxonomy_lists(t.taxonomy), categories=ct.category_labels(t.taxonomy))
        failed = ledger.filter((F.col("stage") == COPY_STAGES[kind]) & (F.col("status") == "failed")) \
            .groupBy(F.col("key").alias("code")).agg(F.count(F.lit(1)).alias("tries"))
        built = sink.write_table(f"prompts_{kind}", built.join(failed, "code", "left").fillna(0, "tries"))
        parts.append(ct.batch_generate(built, backend, store, params, parallelism)
                     .withColumn("max_tokens", F.lit(params["max_tokens"])))
    now = F.localtimestamp().cast("timestamp_ntz")
    done = sink.write_table("completions", reduce(DataFrame.unionByName, parts).withColumn("created_at", now))
    fit = copy_verdicts(done, accepted, t.taxonomy).withColumn("_ok", F.lit(True))
    judged = done.select("code", "kind").join(fit, ["code", "kind"], "left")
    for kind, stage in COPY_STAGES.items():
        sink.append_ledger(ledger_rows(judged.filter(F.col("kind") == kind), stage, F.col("_ok").isNotNull(),
                                       F.lit("copy not accepted"), sink.run_id, key_col="code"))
    return done.select("code", "kind", "max_tokens", F.col("response").alias("completion"), "input_tokens", "output_tokens")


def stage_sources(t: Tables) -> dict[str, DataFrame]:
    comp = t.completions
    return {
        "profile": t.place_profiles, "gallery": t.photo_tiles, "reviews": t.review_feed,
        "features": t.about_items, "faq": t.faq_blocks, "geocode": t.geo_components,
        **{stage: comp.filter(F.col("kind") == kind) for kind, stage in COPY_STAGES.items()},
    }


def stage_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return lg.stage_progress(stage_sources(t), t.run_ledger)


def done_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.done_keys(Tables(spark, data_dir).run_ledger)


def ledger_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.ledger_latest_status(Tables(spark, data_dir).run_ledger)
