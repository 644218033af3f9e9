"""Geocoder components -> one location row per place, and the admin-data gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeworks.functions.numbers import decimal
from placeworks.functions.text import strip

# Component keys and the location columns they fill.
LEVELS = [
    ("country", "lv0_or"),
    ("administrative_area_level_1", "lv1_or"),
    ("administrative_area_level_2", "lv2_or"),
    ("administrative_area_level_3", "lv3_or"),
    ("administrative_area_level_4", "lv4_or"),
    ("sublocality_level_1", "sublocality"),
]
MISSING = "N/A"
ADMIN_COLUMNS = ["lv0_or", "lv1_or", "lv2_or", "lv3_or", "lv4_or", "sublocality", "lv1_short"]
LOCATION_COLUMNS = ["code", "latitude", "longitude", *ADMIN_COLUMNS[:-1], "lv1_short"]


def clean_component(c: Column) -> Column:
    """Line feed -> space, tab -> '-', strip, keep the text before three spaces, strip."""
    c = strip(F.translate(F.replace(c, F.lit("\n"), F.lit(" ")), "\t", "-"))
    return strip(F.substring_index(c, "   ", 1))


def short_form(c: Column) -> Column:
    """Second line of the stripped value, stripped, tabs to '-'."""
    lines = F.split(strip(c), "\n", -1)
    return F.translate(strip(F.get(lines, 1)), "\t", "-")


def geocode_pivot(components: DataFrame) -> DataFrame:
    """One row per code: first non-empty value per level (lowest pos), short state, coordinates."""
    usable = F.col("comp_value").isNotNull() & (strip(F.col("comp_value")) != "")
    aggs = []
    for key, name in LEVELS:
        pick = F.when((F.col("comp_key") == key) & usable, F.struct("pos", "comp_value"))
        aggs.append(F.min(pick)["comp_value"].alias(f"_{name}"))
    loc = F.when(F.col("location").isNotNull(), F.struct("pos", "location"))
    aggs.append(F.min(loc)["location"].alias("_location"))
    per_code = components.groupBy("code").agg(*aggs)
    has_colon = F.instr(F.col("_location"), ":") > 0
    coords = F.when(has_colon, strip(F.regexp_extract(F.col("_location"), "(?s)^[^:]*:(.*)$", 1)))
    lat = strip(F.substring_index(coords, ",", 1))
    lng_raw = F.when(F.instr(coords, ",") > 0, F.regexp_extract(coords, "(?s)^[^,]*,(.*)$", 1))
    lng = strip(F.substring_index(lng_raw, "   ", 1))
    cols = [F.col("code"),
            decimal(lat).alias("latitude"),
            decimal(lng).alias("longitude")]
    for _, name in LEVELS:
        cols.append(F.coalesce(F.nullif(clean_component(F.col(f"_{name}")), F.lit("")),
                               F.lit(MISSING)).alias(name))
    cols.append(F.coalesce(F.nullif(short_form(F.col("_lv1_or")), F.lit("")), F.lit(MISSING)).alias("lv1_short"))
    return per_code.select(*cols)


def has_admin_data() -> Column:
    return F.exists(F.array(*[F.col(c) for c in ADMIN_COLUMNS]), lambda v: v != MISSING)
