"""URL column helpers: hosts, domains, form encoding, place-URL keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeworks.functions.text import col

NUMBER = r"-?\d+\.\d+"


def host_after_slashes(c: Column | str) -> Column:
    """Text after the first '//' up to the next '/', or to the end; NULL without '//'."""
    c = col(c)
    return F.when(F.instr(c, "//") > 0, F.substring_index(after_first(c, "//"), "/", 1))


def last_two_labels(host: Column | str) -> Column:
    """'www.shop.co.uk' -> 'co.uk'; a host without a dot is kept whole."""
    return F.substring_index(col(host), ".", -2)


def form_encode(c: Column | str) -> Column:
    """Form-encode like Python's ``quote_plus``: space -> '+', keep letters, digits and '_.-~'.

    Spark's ``url_encode`` follows Java's form encoder, which escapes '~' and
    keeps '*'; both are patched so the two agree.
    """
    encoded = F.url_encode(col(c))
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def clean_website(c: Column | str) -> Column:
    """Drop a leading '/url?q=' redirect prefix and cut everything from '&opi'."""
    c = col(c)
    no_prefix = F.when(c.startswith("/url?q="), F.substring(c, 8, 1 << 30)).otherwise(c)
    return F.when(F.instr(no_prefix, "&opi") > 0,
                  F.substring_index(no_prefix, "&opi", 1)).otherwise(no_prefix)


def after_first(c: Column | str, marker: str) -> Column:
    """Text after the first occurrence of ``marker`` ('' when absent)."""
    c = col(c)
    pos = F.instr(c, marker)
    return F.when(pos > 0, c.substr(pos + F.lit(len(marker)), F.lit(1 << 30))).otherwise(F.lit(""))


def url_keys(map_url: Column | str) -> dict[str, Column]:
    """Keys encoded in a place URL: coordinates, FAQ id, feature id, slug and language."""
    u = col(map_url)
    pair = F.regexp_extract(u, rf"3d({NUMBER}).*?4d({NUMBER})", 0)
    lat_34 = F.regexp_extract(u, rf"3d({NUMBER}).*?4d({NUMBER})", 1)
    lng_34 = F.regexp_extract(u, rf"3d({NUMBER}).*?4d({NUMBER})", 2)
    lat_at = F.regexp_extract(u, rf"@({NUMBER}),({NUMBER})", 1)
    lng_at = F.regexp_extract(u, rf"@({NUMBER}),({NUMBER})", 2)
    has_34 = pair != ""
    has_at = lat_at != ""
    latitude = F.when(has_34, lat_34.try_cast("double")).when(has_at, lat_at.try_cast("double"))
    longitude = F.when(has_34, lng_34.try_cast("double")).when(has_at, lng_at.try_cast("double"))
    faq_id = F.when(u.contains("!1s"), F.substring_index(after_first(u, "!1s"), "!", 1))
    feature_id = F.nullif(F.regexp_extract(u, "(0x[0-9A-Fa-f]+:0x[0-9A-Fa-f]+)", 1), F.lit(""))
    slug = F.when(u.contains("/place/"), F.substring_index(after_first(u, "/place/"), "/", 1))
    slug_decoded = F.try_url_decode(slug)
    hl = F.regexp_extract(u, r"[?&]hl=([^&#]*)", 1)
    lang = F.when(u.rlike(r"[?&]hl="), hl).otherwise(F.lit("en"))
    return {
        "latitude": latitude,
        "longitude": longitude,
        "faq_id": faq_id,
        "feature_id": feature_id,
        "slug": slug,
        "slug_decoded": slug_decoded,
        "lang": lang,
    }


# Hosts and formats of canonical photo and reviewer links.
REVIEW_PHOTO_HOST = "usercontent."
REVIEW_PHOTO_BASE = "https://lh3.ggpht.com/p/"
REVIEW_PHOTO_SIZE = "=s1024"
GALLERY_PHOTO_SIZE = "=s0"
CONTRIBUTOR_BASE = "https://maps.example.test/maps/contrib/"
CONTRIBUTOR_SUFFIX = "/reviews?entry=ttu"
LINK_KINDS = ("website", "gallery_photo", "review_photo", "reviewer")
# Scheme, user, host, port and path of a link; unlike a strict URL parser it also reads links with odd characters.
LINK_PARTS = r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)"


def canonical_link(c: Column | str, kind: str, photo_host: str = REVIEW_PHOTO_HOST,
                   contributor_base: str = CONTRIBUTOR_BASE) -> Column:
    """Canonical form of a link of the given kind; a canonical link is its own canonical form.

    * website: drop a '/url?q=' redirect prefix, cut at '&opi';
    * gallery_photo: everything from the first '=' becomes '=s0';
    * review_photo: on the user-content host, rebuilt from its id at 1024 px;
    * reviewer: the contributor URL plus its reviews path, else NULL.
    """
    c = col(c)
    if kind == "website":
        return clean_website(c)
    if kind == "gallery_photo":
        return F.when(F.instr(c, "=") > 0, F.concat(F.substring_index(c, "=", 1), F.lit(GALLERY_PHOTO_SIZE))) \
            .otherwise(c)
    if kind == "review_photo":
        host = F.lower(F.regexp_extract(c, LINK_PARTS, 1))
        image_id = F.substring_index(F.substring_index(F.regexp_extract(c, LINK_PARTS, 2), "/", -1), "=", 1)
        return F.when(host.contains(photo_host),
                      F.concat(F.lit(REVIEW_PHOTO_BASE), image_id, F.lit(REVIEW_PHOTO_SIZE))).otherwise(c)
    if kind == "reviewer":
        found = F.regexp_extract(c, rf"\Q{contributor_base}\E[0-9]+", 0)
        return F.when(found != "", F.concat(found, F.lit(CONTRIBUTOR_SUFFIX)))
    raise ValueError(f"unknown link kind {kind!r}; expected one of {LINK_KINDS}")
