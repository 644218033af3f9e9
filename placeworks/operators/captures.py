"""Stored page captures: validation, place state, featured reviews and contact replies.

All parsing is column expressions over VARIANT values, so the work stays in
whole-stage codegen and a bad capture only yields NULLs or an error entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeworks.functions.dates import epoch_micros_to_ntz
from placeworks.functions.state import allow_repeated_keys, is_json_string, place_array, with_parsed_state
from placeworks.functions.urls import clean_website
from placeworks.operators.keys import code_from_place_id, latest_by

SOCIAL_LINKS = ["linkedin", "twitter", "facebook", "youtube", "instagram", "tiktok", "github",
                "snapchat", "pinterest"]

# Message fragments of the contact API's error replies, checked in this order.
CONTACT_ERRORS = [
    ("credits_exhausted", ["exceeded the MONTHLY quota"]),
    ("rate_limited", ["exceeded the rate limit per second for your plan", "many requests"]),
    ("not_subscribed", ["You are not subscribed to this API."]),
]


def _g(v: Column, path: str, dtype: str = "string") -> Column:
    return F.try_variant_get(v, path, dtype)


def captures_validate(captures: DataFrame, keep_columns: bool = False) -> DataFrame:
    """Classify each capture as usable or not, with the first problem found.

    With ``keep_columns`` every capture column is kept next to the verdict, so
    clean and quarantined captures can be written from one pass.
    """
    columns = captures.columns if keep_columns else ["capture_id", "kind", "status", "body"]
    parsed = with_parsed_state(captures.select(*columns))
    parsed = parsed.select(*columns, "_outer", "_inner",
                           F.try_variant_get(place_array(F.col("_inner")), "$[78]", "variant").alias("_pid"))
    outer = F.col("_outer")
    is_object = F.coalesce(F.startswith(F.schema_of_variant(outer), F.lit("OBJECT")), F.lit(False))
    problem = (
        F.when(F.col("status") != 200, F.lit("http_status"))
        .when(F.col("body").isNull() | (F.col("body") == ""), F.lit("no_body"))
        .when(outer.isNull(), F.lit("bad_json"))
        .when((F.col("kind") == "place") & F.col("_inner").isNull(), F.lit("bad_state"))
        .when((F.col("kind") == "place") & ~is_json_string(F.col("_pid")), F.lit("no_place_id"))
        .when((F.col("kind") == "contact") & ~is_object, F.lit("not_object"))
    )
    if keep_columns:
        return parsed.select(*columns, problem.isNull().alias("valid"), problem.alias("problem"))
    return parsed.select("capture_id", "kind", problem.isNull().alias("valid"), problem.alias("problem"))


def _place_columns(captures: DataFrame, state_required: bool = True) -> DataFrame:
    """Status-200 place captures whose state parses (or, without ``state_required``, whose body
    parses), with the place array ``_p`` (NULL when the state is unreadable).

    Rows are kept or dropped by a generator rather than a filter, so the
    optimizer cannot push the condition (and the JSON parse it contains)
    below the projection that parses each body once.
    """
    rows = with_parsed_state(captures.filter((F.col("kind") == "place") & (F.col("status") == 200))
                             .select("capture_id", "url", "fetched_at", "body"))
    keep = F.col("_inner").isNotNull() if state_required else F.col("_outer").isNotNull()
    row = F.struct(F.col("capture_id"), F.col("url"), F.col("fetched_at"),
                   place_array(F.col("_inner")).alias("_p"))
    return rows.select(F.inline(F.when(keep, F.array(row))))


def place_fields(captures: DataFrame, state_required: bool = True) -> DataFrame:
    """Typed place fields of each parsable place capture (plus ``fetched_at`` and the raw count).

    Without ``state_required``, captures whose body parses but whose state does
    not are kept too, with every field NULL.
    """
    p = F.col("_p")
    reviews_raw = _g(p, "$[4][8]", "bigint")
    return _place_columns(captures, state_required).select(
        "capture_id",
        F.col("url").alias("link"),
        _g(p, "$[78]").alias("place_id"),
        _g(p, "$[11]").alias("name"),
        _g(p, "$[4][7]", "double").alias("rating"),
        F.coalesce(reviews_raw, F.lit(0).cast("bigint")).alias("reviews"),
        _g(p, "$[13]", "array<string>").alias("categories"),
        clean_website(_g(p, "$[7][0]")).alias("website"),
        F.coalesce(_g(p, "$[39]"), _g(p, "$[37][0][0][17][0]")).alias("address"),
        _g(p, "$[4][3][0]").alias("reviews_link"),
        _g(p, "$[183][1][0]").alias("ward"),
        _g(p, "$[183][1][1]").alias("street"),
        _g(p, "$[183][1][3]").alias("city"),
        _g(p, "$[183][1][4]").alias("postal_code"),
        _g(p, "$[183][1][5]").alias("state"),
        _g(p, "$[183][1][6]").alias("country"),
        "fetched_at",
        reviews_raw.alias("reviews_raw"),
        "_p",
    )


PLACE_STATE_COLUMNS = ["capture_id", "link", "place_id", "name", "rating", "reviews", "categories",
                       "website", "address", "reviews_link", "ward", "street", "city", "postal_code",
                       "state", "country"]


def place_state_extract(captures: DataFrame) -> DataFrame:
    return place_fields(captures).select(PLACE_STATE_COLUMNS)


def latest_place_per_id(captures: DataFrame) -> DataFrame:
    """Per place id, the fields of its latest parsable capture (NULL ids dropped)."""
    rows = place_fields(captures).filter(F.col("place_id").isNotNull()).drop("_p")
    return latest_by(rows, ["place_id"], ["fetched_at", "capture_id"])


def latest_place_per_link(captures: DataFrame, state_required: bool = True) -> DataFrame:
    """Per capture URL, the fields of its latest parsable capture."""
    rows = place_fields(captures, state_required).drop("_p")
    return latest_by(rows, ["link"], ["fetched_at", "capture_id"])


def discovery_gate(places: DataFrame, min_reviews: int = 10, min_rating: float = 3.8) -> DataFrame:
    """Places worth profiling: more than ``min_reviews`` reviews, rating at least ``min_rating``,
    and a name and address that are not '' (NULL passes)."""
    return places.filter(
        (F.col("reviews") > min_reviews) & (F.col("rating") >= min_rating)
        & ~F.col("name").eqNullSafe("") & ~F.col("address").eqNullSafe(""))


def places_filter(places: DataFrame, has_website: bool | None = None,
                  min_reviews: int | None = None, reviews_col: str = "reviews_raw") -> DataFrame:
    """Optional website and minimum-review filters, as a caller chooses."""
    out = places
    if has_website is True:
        out = out.filter(F.col("website").isNotNull())
    elif has_website is False:
        out = out.filter(F.col("website").isNull())
    if min_reviews is not None:
        out = out.filter(F.col(reviews_col).isNotNull() & (F.col(reviews_col) >= min_reviews))
    return out


def _review_struct(x: Column) -> dict[str, Column]:
    """Fields of one embedded review item ``x`` (the review is ``x[0]``)."""
    guide = _g(x, "$[0][1][4][0][12][0]")
    return {
        "review_id": _g(x, "$[0][0]"),
        "rating": _g(x, "$[0][2][0][0]", "int"),
        "review_text": _g(x, "$[0][2][15][0][0]"),
        "review_translated_text": _g(x, "$[0][2][15][1][0]"),
        "published_at": _g(x, "$[0][1][6]"),
        "published_at_date": epoch_micros_to_ntz(
            F.coalesce(_g(x, "$[0][1][2]", "bigint"), _g(x, "$[0][1][3]", "bigint"))),
        "response_from_owner_text": _g(x, "$[0][3][14][0][0]"),
        "response_from_owner_translated_text": _g(x, "$[0][3][14][1][0]"),
        "response_from_owner_ago": F.coalesce(_g(x, "$[0][3][3]"), _g(x, "$[0][3][4]")),
        "response_from_owner_date": epoch_micros_to_ntz(
            F.coalesce(_g(x, "$[0][3][1]", "bigint"), _g(x, "$[0][3][2]", "bigint"))),
        "review_likes_count": _g(x, "$[0][4][1]", "int"),
        "total_number_of_reviews_by_reviewer": _g(x, "$[0][1][4][0][1]", "int"),
        "total_number_of_photos_by_reviewer": _g(x, "$[0][1][4][0][2]", "int"),
        "is_local_guide": F.coalesce(F.lower(guide).contains("local "), F.lit(False)),
        "review_photos": F.coalesce(
            F.filter(F.transform(_g(x, "$[0][2][2]", "array<variant>"),
                                 lambda ph: _g(ph, "$[1][6][0]")), lambda s: s.isNotNull()),
            F.array().cast("array<string>")),
    }


FEATURED_COLUMNS = ["capture_id", "place_id", "pos", "review_id", "rating", "review_text",
                    "review_translated_text", "published_at", "published_at_date",
                    "response_from_owner_text", "response_from_owner_translated_text",
                    "response_from_owner_ago", "response_from_owner_date", "review_likes_count",
                    "total_number_of_reviews_by_reviewer", "total_number_of_photos_by_reviewer",
                    "is_local_guide", "review_photos"]


def featured_reviews_extract(captures: DataFrame) -> DataFrame:
    """One typed row per review embedded in each parsable place state."""
    return featured_reviews_from_fields(place_fields(captures))


def featured_reviews_from_fields(fields: DataFrame) -> DataFrame:
    """Featured reviews of place rows that carry their place array ``_p``."""
    places = fields.filter(F.col("_p").isNotNull()).select(
        "capture_id", "place_id", "link",
        F.try_variant_get(F.col("_p"), "$[175][9][0][0]", "array<variant>").alias("_items"))
    exploded = places.select("capture_id", "place_id", "link",
                             F.posexplode("_items").alias("pos", "_x"))
    fields = _review_struct(F.col("_x"))
    return exploded.select("capture_id", "place_id", F.col("pos").cast("int"), "link",
                           *[v.alias(k) for k, v in fields.items()]).select(*FEATURED_COLUMNS, "link")


def featured_reviews_layout(featured: DataFrame) -> DataFrame:
    """Featured reviews in the flat layout: line feeds to spaces, '' texts dropped."""
    return featured.filter(~F.col("review_text").eqNullSafe("")).select(
        "capture_id", "pos", F.col("link").alias("map_url"), "review_id", "published_at_date",
        F.replace(F.col("review_text"), F.lit("\n"), F.lit(" ")).alias("reviews_original"),
        F.replace(F.col("review_translated_text"), F.lit("\n"), F.lit(" ")).alias("reviews_translated"),
        "rating", F.lit("REVIEW").alias("type"))


def _contact_status(status: Column, body: Column) -> dict[str, Column]:
    v = F.try_parse_json(body)
    is_object = F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))
    ok = (status == 200) & is_object
    message = _g(v, "$.message")
    decided = F.when(ok, F.lit("ok"))
    for label, fragments in CONTACT_ERRORS:
        cond = F.lit(False)
        for frag in fragments:
            cond = cond | F.coalesce(message.contains(frag), F.lit(False))
        decided = decided.when(cond, F.lit(label))
    empty = F.array().cast("array<string>")
    cols = {
        "contact_status": decided.otherwise(F.lit("unknown_error")),
        "emails": F.when(ok, F.coalesce(_g(v, "$.emails", "array<string>"), empty)).otherwise(empty),
        "phones": F.when(ok, F.coalesce(_g(v, "$.phones", "array<string>"), empty)).otherwise(empty),
    }
    for link in SOCIAL_LINKS:
        cols[link] = F.when(ok, _g(v, f"$.{link}"))
    return cols


CONTACT_COLUMNS = ["emails", "phones", *SOCIAL_LINKS]


def contact_responses_classify(captures: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each contact reply as data or a known error kind, with emails, phones and social links, and the
    capture columns named in ``keep``."""
    allow_repeated_keys(captures)
    contacts = captures.filter(F.col("kind") == "contact")
    cols = _contact_status(F.col("status"), F.col("body"))
    return contacts.select("capture_id", F.col("ref").alias("place_id"), F.col("url").alias("website"),
                           cols["contact_status"].alias("contact_status"),
                           *[cols[c].alias(c) for c in CONTACT_COLUMNS], *[F.col(c) for c in keep])


def contact_request_plan(latest_places: DataFrame) -> DataFrame:
    """One contact lookup per place with a website."""
    return latest_places.filter(F.col("website").isNotNull() & (F.col("website") != "")) \
        .select("place_id", "website")


def review_request_plan(latest_places: DataFrame, n: int = 100, page_size: int = 10) -> DataFrame:
    """Which link to page through per place and how many pages of ``page_size`` to fetch."""
    return latest_places.filter(F.col("reviews") != 0).select(
        "place_id", F.coalesce(F.col("reviews_link"), F.col("link")).alias("url"),
        F.ceil(F.least(F.lit(n).cast("bigint"), F.col("reviews")) / page_size).cast("int").alias("pages"))


def place_code_assign(places: DataFrame) -> DataFrame:
    """A stable code for every distinct place id."""
    ids = places.select("place_id").filter(F.col("place_id").isNotNull()).distinct()
    return ids.select("place_id", code_from_place_id(F.col("place_id")).alias("code"))


def website_contacts(captures: DataFrame) -> DataFrame:
    """Contact details or lookup error of every website of the captured places.

    A website takes its latest usable reply, else its latest reply of any kind, so an error never replaces
    data; one without replies is 'no_result'. Replies are found by website, however many places share it.
    """
    websites = place_state_extract(captures).select("website").filter(F.col("website").isNotNull()).distinct()
    replies = contact_responses_classify(captures, ("fetched_at",)).select(
        "website", (F.col("contact_status") == "ok").alias("_ok"), "fetched_at", "capture_id", "contact_status",
        *CONTACT_COLUMNS)
    best = latest_by(replies, ["website"], ["_ok", "fetched_at", "capture_id"])
    empty = F.array().cast("array<string>")
    return websites.join(best, "website", "left").select(
        "website", F.coalesce("contact_status", F.lit("no_result")).alias("contact_status"),
        F.coalesce("emails", empty).alias("emails"), F.coalesce("phones", empty).alias("phones"), *SOCIAL_LINKS)


RECORD_COLUMNS = ["place_id", "name", "main_category", "rating", "reviews", "address", "link", "website",
                  "emails", "phones", *SOCIAL_LINKS, "contact_status", "detailed_reviews"]


def place_records_export(captures: DataFrame) -> DataFrame:
    """One nested record per place: latest state, latest contact reply and embedded reviews."""
    rows = place_fields(captures).filter(F.col("place_id").isNotNull())
    items = F.try_variant_get(F.col("_p"), "$[175][9][0][0]", "array<variant>")
    nested = F.transform(items, lambda x: F.struct(
        _g(x, "$[0][0]").alias("review_id"),
        _g(x, "$[0][2][0][0]", "int").alias("rating"),
        _g(x, "$[0][2][15][0][0]").alias("review_text"),
        epoch_micros_to_ntz(F.coalesce(_g(x, "$[0][1][2]", "bigint"),
                                       _g(x, "$[0][1][3]", "bigint"))).alias("published_at_date")))
    review_type = "array<struct<review_id:string,rating:int,review_text:string,published_at_date:timestamp_ntz>>"
    places = rows.select(
        "place_id", "name", F.get(F.col("categories"), 0).alias("main_category"), "rating", "reviews",
        "address", "link", "website", "fetched_at", "capture_id",
        F.coalesce(nested, F.array().cast(review_type)).alias("detailed_reviews"))
    places = latest_by(places, ["place_id"], ["fetched_at", "capture_id"])

    contacts = captures.filter((F.col("kind") == "contact") & F.col("ref").isNotNull()) \
        .select(F.col("ref").alias("place_id"), "fetched_at", "capture_id", "status", "body")
    contacts = latest_by(contacts, ["place_id"], ["fetched_at", "capture_id"])
    cc = _contact_status(F.col("status"), F.col("body"))
    contacts = contacts.select("place_id", F.lit(True).alias("_has_reply"),
                               *[cc[c].alias(c) for c in ["contact_status", *CONTACT_COLUMNS]])

    joined = places.join(contacts, "place_id", "left")
    has_reply = F.coalesce(F.col("_has_reply"), F.lit(False))
    status = (F.when(F.col("website").isNull(), F.lit("no_website"))
              .when(~has_reply, F.lit("no_result"))
              .otherwise(F.col("contact_status")))
    ok = status == "ok"
    empty = F.array().cast("array<string>")
    return joined.select(
        "place_id", "name", "main_category", "rating", "reviews", "address", "link", "website",
        F.when(ok, F.col("emails")).otherwise(empty).alias("emails"),
        F.when(ok, F.col("phones")).otherwise(empty).alias("phones"),
        *[F.when(ok, F.col(c)).alias(c) for c in SOCIAL_LINKS],
        status.alias("contact_status"),
        F.col("detailed_reviews").cast(review_type).alias("detailed_reviews"),
    )


MASK = "*****"


def place_records_schema() -> str:
    """DDL of the place record layout."""
    types = {"rating": "double", "reviews": "bigint", "emails": "array<string>", "phones": "array<string>",
             "detailed_reviews": "array<struct<review_id:string,rating:int,review_text:string,"
                                 "published_at_date:timestamp_ntz>>"}
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in RECORD_COLUMNS)


def place_record_project(records: DataFrame, with_contacts: bool = True, mask: tuple[str, ...] = ()) -> DataFrame:
    """Place records in the fixed column order, optionally without the contact columns, with the
    ``mask`` columns overwritten by '*****' (arrays become a one-element array of it).

    A column of the layout that is missing is an error.
    """
    contact_cols = {"emails", "phones", *SOCIAL_LINKS, "contact_status"}
    cols = [c for c in RECORD_COLUMNS if with_contacts or c not in contact_cols]
    missing = [c for c in cols if c not in records.columns]
    if missing:
        raise ValueError(f"place records lack columns {missing}")
    out = []
    for c in cols:
        if c in mask:
            dtype = records.schema[c].dataType
            value = F.array(F.lit(MASK)) if dtype.typeName() == "array" else F.lit(MASK)
            out.append(value.alias(c) if dtype.typeName() == "array" else value.cast("string").alias(c))
        else:
            out.append(F.col(c))
    return records.select(out)


def contact_error_counts(contacts: DataFrame) -> DataFrame:
    """How many contact replies fell in each class (ok and each error kind)."""
    return contacts.groupBy("contact_status").agg(F.count(F.lit(1)).cast("bigint").alias("replies"))
