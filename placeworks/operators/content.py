"""Generated copy: taxonomy lists, prompt building, batch generation, response parsing
and validation of overview, photo and menu copy.

No join forces a broadcast: Spark broadcasts the short taxonomy lists by their size.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeworks.functions.numbers import decimal
from placeworks.functions.text import strip
from placeworks.functions.urls import after_first
from placeworks.operators.keys import latest_by
from placeworks.sources.replies import Backend, ReplyStore, request_key

OVERVIEW_TYPE = "HOME.S1.P1.C1"
PHOTO_TYPE = "PHOTO.S20.P1.C1"
MENU_TYPE = "MENU.S34.P1.C1"

# Output markers the prompts ask for and the parsers look for.
OVERVIEW_CONTENT = "Overview Page Content:"
CATEGORY_MARK = "Brand Category:"
PROS_MARK = "Brand Advantage:"
CONS_MARK = "Brand Disadvantage:"
PHOTO_CONTENT = "Photo Page Content:"
SUBCATEGORY_MARK = "Brand Sub-Category:"
SCORE_MARK = "Brand Criteria Score:"
MIN_CONTENT_PARTS = 100

# Generation limits per kind: output token budget, temperature, top-p and input word budget.
GENERATION_PARAMS = {
    "overview": {"max_tokens": 500, "temperature": 0.7, "top_p": 0.9, "max_words": None},
    "photo": {"max_tokens": 350, "temperature": 0.7, "top_p": 0.9, "max_words": 500},
    "menu": {"max_tokens": 300, "temperature": None, "top_p": None, "max_words": 500},
}

def unique_completions(completions: DataFrame) -> DataFrame:
    """Completions with exact copies collapsed (copies share code, created_at and kind)."""
    return completions.dropDuplicates(["code", "created_at", "kind"])


def _split_items(text: Column, sep: str) -> Column:
    parts = F.transform(F.split(text, sep, -1), strip)
    return F.filter(parts, lambda p: p != "")


def overview_parse(completions: DataFrame) -> DataFrame:
    """Page content, category, pros and cons of overview completions that hold all markers."""
    r = F.col("response")
    rows = unique_completions(completions.filter(
        (F.col("kind") == "overview") & r.contains(CATEGORY_MARK) & r.contains(PROS_MARK) & r.contains(CONS_MARK)))
    before = strip(F.substring_index(r, CATEGORY_MARK, 1))
    content = F.replace(strip(F.replace(before, F.lit(OVERVIEW_CONTENT), F.lit(""))), F.lit("\n"), F.lit(" "))
    after_cat = after_first(r, CATEGORY_MARK)
    category = strip(F.regexp_extract(after_cat, r"(?U)^\s*([^\n]*)", 1))
    after_pros = after_first(r, PROS_MARK)
    pros_text = F.substring_index(after_pros, CONS_MARK, 1)
    cons_text = after_first(r, CONS_MARK)
    return rows.select("code", "created_at", content.alias("content"), category.alias("category"),
                       _split_items(pros_text, "####").alias("pros"), _split_items(cons_text, "####").alias("cons"),
                       F.col("input_tokens").alias("input_token"), F.col("output_tokens").alias("output_token"))


def photo_parse(completions: DataFrame) -> DataFrame:
    """Content, proposed sub-category labels and raw score text of photo completions."""
    r = F.col("response")
    rows = unique_completions(completions.filter(
        (F.col("kind") == "photo") & r.contains(SUBCATEGORY_MARK) & r.contains(SCORE_MARK)))
    before = strip(F.substring_index(r, SUBCATEGORY_MARK, 1))
    content = F.replace(strip(F.replace(before, F.lit(PHOTO_CONTENT), F.lit(""))), F.lit("\n"), F.lit(" "))
    labels_text = strip(F.substring_index(after_first(r, SUBCATEGORY_MARK), SCORE_MARK, 1))
    labels = F.transform(F.split(labels_text, "###", -1), strip)
    score_text = strip(after_first(r, SCORE_MARK))
    return rows.select("code", "created_at", content.alias("content"), labels.alias("labels"),
                       score_text.alias("score_text"),
                       F.col("input_tokens").alias("input_token"), F.col("output_tokens").alias("output_token"))


SCORE_MAP = "map<string,double>"


def score_map(score_text: Column) -> Column:
    """'A###7.5###B###n/a###A###8' -> {A: 8.0}: pairs of name and number, the last readable score wins."""
    tokens = F.split(score_text, "###", -1)
    n = F.size(tokens)
    idx = F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda i: (i % 2 == 0) & (i + 1 < n))
    pairs = F.transform(idx, lambda i: F.struct(i.alias("i"), strip(F.get(tokens, i)).alias("k"),
                                                 decimal(strip(F.get(tokens, i + 1))).alias("v")))
    readable = F.filter(pairs, lambda p: p["v"].isNotNull())
    last = F.filter(readable, lambda p: ~F.exists(readable, lambda q: (q["k"] == p["k"]) & (q["i"] > p["i"])))
    entries = F.transform(last, lambda p: F.struct(p["k"].alias("key"), p["v"].alias("value")))
    return F.when(F.coalesce(n, F.lit(0)) < 2, F.create_map().cast(SCORE_MAP)) \
        .otherwise(F.coalesce(F.map_from_entries(entries), F.create_map().cast(SCORE_MAP))).cast(SCORE_MAP)


def criteria_scores(parsed: DataFrame) -> DataFrame:
    """Score maps of parsed photo copy."""
    return parsed.select("code", "created_at", score_map(F.col("score_text")).alias("sub_score"))


def taxonomy_lists(taxonomy: DataFrame) -> DataFrame:
    """Per trimmed category label: its rank by seq and its sub-categories and criteria in seq order."""
    t = taxonomy.select("kind", strip(F.col("category")).alias("category"), strip(F.col("label")).alias("label"),
                        "seq")
    cats = t.filter(F.col("kind") == "category").groupBy("label").agg(F.min("seq").alias("_seq"))
    # The category list is fixed and small: rank it as one sorted array instead of a global window.
    ordered = cats.agg(F.sort_array(F.collect_list(F.struct("_seq", "label"))).alias("_all"))
    cats = ordered.select(F.posexplode("_all").alias("_i", "_c")).select(
        F.col("_c.label").alias("label"), (F.col("_i") + 1).cast("int").alias("category_pos"))
    members = t.filter(F.col("kind").isin("sub_category", "criterion")).groupBy("category").agg(
        F.sort_array(F.collect_list(F.when(F.col("kind") == "sub_category", F.struct("seq", "label"))))
        .alias("_subs"),
        F.sort_array(F.collect_list(F.when(F.col("kind") == "criterion", F.struct("seq", "label"))))
        .alias("_crit"))
    joined = cats.join(members, cats["label"] == members["category"], "left")
    empty = F.array().cast("array<string>")
    return joined.select(
        F.col("label").alias("category"), "category_pos",
        F.coalesce(F.transform("_subs", lambda x: x["label"]), empty).alias("sub_categories"),
        F.coalesce(F.transform("_crit", lambda x: x["label"]), empty).alias("criteria"))


def category_labels(taxonomy: DataFrame) -> DataFrame:
    return taxonomy.filter(F.col("kind") == "category").select(strip(F.col("label")).alias("category")).distinct()


def latest_response(completions: DataFrame, kind: str) -> DataFrame:
    """Per code, its latest completion of ``kind`` with a non-NULL response."""
    rows = completions.filter((F.col("kind") == kind) & F.col("response").isNotNull())
    return latest_by(rows, ["code"], "created_at")


def content_parts(c: Column) -> Column:
    return F.size(F.split(c, " ", -1))


def overview_verdict(parsed: DataFrame, categories: DataFrame) -> DataFrame:
    """Each parsed overview with ``accepted`` and the first failing ``reason``."""
    cats = categories.select(F.col("category").alias("_cat"), F.lit(True).alias("_known"))
    joined = parsed.join(cats, parsed["category"] == cats["_cat"], "left")
    reason = (F.when(content_parts(F.col("content")) <= MIN_CONTENT_PARTS, F.lit("short content"))
              .when(F.col("_known").isNull(), F.lit("unknown category"))
              .when((F.size("pros") != 2) | (F.size("cons") != 2), F.lit("pros and cons are not two each")))
    return joined.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()) \
        .drop("_cat", "_known")


def accepted_overviews(completions: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The accepted overview of every code whose latest overview response passes validation."""
    parsed = overview_parse(latest_response(completions, "overview"))
    return overview_verdict(parsed, category_labels(taxonomy)).filter("accepted").drop("accepted", "reason")


def overview_rows(accepted: DataFrame) -> DataFrame:
    return accepted.select("code", "content", F.lit(OVERVIEW_TYPE).alias("type"), "category",
                           F.col("input_token").cast("int"), F.col("output_token").cast("int"))


def pros_cons_explode(accepted: DataFrame) -> DataFrame:
    """Two rows per accepted overview pairing the i-th pro with the i-th con."""
    return accepted.select("code", F.inline(F.arrays_zip(
        F.array(F.lit(1), F.lit(2)).alias("pair"), F.slice("pros", 1, 2).alias("advantages"),
        F.slice("cons", 1, 2).alias("disadvantages")))).select(
        "code", F.col("pair").cast("int"), "advantages", "disadvantages")


def taxonomy_attach(accepted: DataFrame, lists: DataFrame) -> DataFrame:
    return accepted.select("code", "category").join(lists, "category").select(
        "code", "category", "sub_categories", "criteria")


PHOTO_COLUMNS = ["code", "content", "type", "subcate1", "subcate2", "subcate3", "sub_score", "input_token",
                 "output_token"]


def photo_verdict(parsed: DataFrame, categories: DataFrame, lists: DataFrame) -> DataFrame:
    """Validate parsed photo copy against its place's category: content length and the
    sub-category cascade (first label required, later ones NULL once one is invalid).

    Labels have '*' removed and are trimmed before they are checked.
    """
    lists = lists.select("category", "sub_categories")
    rows = parsed.join(categories.select("code", "category"), "code").join(lists, "category", "left")
    clean = F.transform("labels", lambda x: strip(F.replace(x, F.lit("*"), F.lit(""))))
    valid = F.coalesce(F.col("sub_categories"), F.array().cast("array<string>"))
    c1, c2, c3 = F.get(clean, 0), F.get(clean, 1), F.get(clean, 2)
    ok1 = F.coalesce(F.array_contains(valid, c1), F.lit(False))
    ok2 = F.coalesce(F.array_contains(valid, c2), F.lit(False))
    ok3 = F.coalesce(F.array_contains(valid, c3), F.lit(False))
    reason = (F.when(content_parts(F.col("content")) <= MIN_CONTENT_PARTS, F.lit("short content"))
              .when(~ok1, F.lit("invalid first sub-category")))
    return rows.select(
        "code", "created_at", "content", F.lit(PHOTO_TYPE).alias("type"),
        c1.alias("subcate1"), F.when(ok2, c2).alias("subcate2"), F.when(ok2 & ok3, c3).alias("subcate3"),
        F.coalesce(score_map(F.col("score_text")), F.create_map().cast(SCORE_MAP)).alias("sub_score"),
        F.col("input_token").cast("int"), F.col("output_token").cast("int"), "category",
        reason.alias("reason"), reason.isNull().alias("accepted"))


def accepted_photos(completions: DataFrame, taxonomy: DataFrame) -> DataFrame:
    overviews = accepted_overviews(completions, taxonomy)
    parsed = photo_parse(latest_response(completions, "photo"))
    return photo_verdict(parsed, overviews, taxonomy_lists(taxonomy)).filter("accepted")


def menu_rows(latest_menu: DataFrame) -> DataFrame:
    return latest_menu.select("code", F.replace(F.col("response"), F.lit("\n"), F.lit("")).alias("content"),
                              F.lit(MENU_TYPE).alias("type"), F.col("input_tokens").cast("int").alias("input_token"),
                              F.col("output_tokens").cast("int").alias("output_token"))


# ---------------------------------------------------------------------------------------------
# Prompts and generation

PROMPT_TEMPLATES = {
    "overview": (
        "Write an overview page for the business below, using only what its reviews say.\n"
        "Business: {name}\nAddress: {address}\nReviews: {reviews}\n"
        "Pick its category from this list: {choices}\n"
        "Answer in this layout:\n" + OVERVIEW_CONTENT + " <at least 100 words>\n" + CATEGORY_MARK + " <one category>\n"
        + PROS_MARK + " <advantage>####<advantage>\n" + CONS_MARK + " <disadvantage>####<disadvantage>"),
    "photo": (
        "Write a photo page for the business below, using only what its reviews say.\n"
        "Business: {name}\nAddress: {address}\nReviews: {reviews}\n"
        "Choose three sub-categories from: {choices}\nScore each criterion from 6.0 to 9.5: {criteria}\n"
        "Answer in this layout:\n" + PHOTO_CONTENT + " <at least 100 words>\n" + SUBCATEGORY_MARK
        + " <label>###<label>###<label>\n" + SCORE_MARK + " <criterion>###<score>###..."),
    "menu": (
        "Write a short menu page for the business below, using only what its reviews say.\n"
        "Business: {name}\nAddress: {address}\nReviews: {reviews}"),
}


def prompt_build(kind: str, places: DataFrame, grouped: DataFrame, lists: DataFrame | None = None,
                 categories: DataFrame | None = None) -> DataFrame:
    """One prompt per place for ``kind`` from its name, address and grouped reviews.

    ``places`` holds code, name, address and (for photo prompts) category.
    """
    template = PROMPT_TEMPLATES[kind]
    rows = grouped.join(places, "code")
    choices = F.lit("")
    criteria = F.lit("")
    if kind == "overview" and categories is not None:
        choices = categories.select(F.array_join(F.array_sort(F.collect_set("category")), ", ")).scalar()
    if kind == "photo" and lists is not None:
        rows = rows.join(lists, "category")
        choices = F.array_join("sub_categories", ", ")
        criteria = F.array_join("criteria", ", ")
    values = {"{name}": F.coalesce(F.col("name"), F.lit("")), "{address}": F.coalesce(F.col("address"), F.lit("")),
              "{reviews}": F.col("content"), "{choices}": choices, "{criteria}": criteria}
    # Joined from parts, so a placeholder within a review stays as it is.
    text = F.concat(*[values.get(part, F.lit(part)) for part in re.split(r"(\{\w+\})", template)])
    return rows.select("code", F.lit(kind).alias("kind"), text.alias("prompt"))


def batch_generate(prompts: DataFrame, backend: Backend, store: ReplyStore, params: dict | None = None,
                   parallelism: int | None = None) -> DataFrame:
    """One completion per prompt (code, kind, prompt) from a caller-supplied backend.

    Replies that ``store`` holds for the same prompt and parameters are used again. A column ``tries``, if there
    is one, tells apart prompts that are sent anew because their last completion was no good.
    """
    params = dict(params or {})
    tries = [F.col("tries").cast("string")] if "tries" in prompts.columns else []
    asked = prompts.select("code", "kind", F.col("prompt").alias("request"),
                           request_key(F.col("prompt"), params, *tries).alias("key"))
    replies = store.answer(asked, backend, params, parallelism)
    return asked.join(replies, "key").select("code", "kind", "response", "input_tokens", "output_tokens")
