"""Photo tiles -> canonical photo URLs -> published gallery and its statistics.

The gallery is built in one pass over the latest capture: an aggregate picks
each place's latest capture, one window over (code, image) decides which URLs
are owner, general or menu photos, and a window over (code, list) numbers the
survivors.  No window is partitioned by place alone, so a hot place's work is
spread over its images and lists, and the numbering window is filtered with
``<= cap`` so Spark applies a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PHOTO_HOST_PATH = "placecdn.test/p/"
MIN_GENERAL = 6  # a published gallery has more general photos than this


def photo_url(host_path: str = PHOTO_HOST_PATH) -> Column:
    """Canonical full-size URL of a tile; NULL for videos and images outside the gallery."""
    style = F.col("style")
    start = F.instr(style, 'url("')
    after = F.when(start > 0, style.substr(start + F.lit(5), F.lit(1 << 30)))
    url = F.when(F.instr(after, '")') > 0, F.substring_index(after, '")', 1))
    image = F.when(F.instr(url, "=") > 0, F.concat(F.substring_index(url, "=", 1), F.lit("=s0"))).otherwise(url)
    return F.when((F.col("media") == "photo") & url.contains(host_path), image)


def photo_urls_extract(tiles: DataFrame, host_path: str = PHOTO_HOST_PATH) -> DataFrame:
    """Canonical full-size URL of each photo tile; videos and non-gallery images are skipped."""
    rows = tiles.select("code", "tab", "pos", "fetched_at", photo_url(host_path).alias("image"))
    return rows.filter(F.col("image").isNotNull())


def general_photo_counts(tiles: DataFrame) -> DataFrame:
    """General photos (in the 'all' tab, not the owner's) in each place's latest capture.

    Counted from the image upward by aggregates alone, without building the gallery.
    """
    rows = tiles.select("code", "fetched_at", "tab", "pos", photo_url().alias("image"))
    images = rows.groupBy("code", "fetched_at", "image").agg(
        F.count_distinct(F.when(F.col("tab") == "all", F.col("pos"))).alias("_all"),
        F.bool_or(F.col("tab") == "owner").alias("_owner"))
    general = F.sum(F.when(F.col("image").isNotNull() & ~F.col("_owner"), F.col("_all")).otherwise(0))
    captures = images.groupBy("code", "fetched_at").agg(general.alias("n_general"))
    return captures.groupBy("code").agg(F.max(F.struct("fetched_at", "n_general"))["n_general"].alias("n_general"))


def latest_photo_urls(tiles: DataFrame) -> DataFrame:
    """Photo URLs of each code's greatest fetched_at capture."""
    return photo_urls_extract(latest_capture(tiles)[0])


def latest_capture(tiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tiles of each code's greatest fetched_at; one row per code with ``has_menu``).

    One aggregate finds each code's latest capture and whether that capture
    has any menu tile: the maximum of (fetched_at, is_menu) is the latest
    capture, with true when any of its tiles is a menu tile.
    """
    per_code = tiles.groupBy("code").agg(
        F.max(F.struct("fetched_at", (F.col("tab") == "menu").alias("m"))).alias("_l"))
    per_code = per_code.select("code", F.col("_l.fetched_at").alias("_latest"),
                               F.coalesce(F.col("_l.m"), F.lit(False)).alias("has_menu"))
    latest = tiles.join(per_code.select(F.col("code").alias("_code"), "_latest"),
                        (tiles["code"] == F.col("_code")) & (tiles["fetched_at"] == F.col("_latest")),
                        "left_semi")
    return latest, per_code.select("code", "has_menu")


def gallery_subtract(urls: DataFrame) -> DataFrame:
    """general = 'all' minus 'owner'; menu = 'menu' minus general and owner; order and repeats kept.

    One window over (code, image) tells, for every URL of a place, whether it
    is an owner photo and whether it is an 'all' photo; a menu URL survives
    only when it is neither (an 'all' URL that is not owner's is general).
    """
    w = Window.partitionBy("code", "image")
    # Exact copies of a tile (same code, capture, tab and pos) are one tile.
    flagged = urls.dropDuplicates(["code", "tab", "pos"]).filter(F.col("tab").isin("all", "menu", "owner")).select(
        "code", "tab", "pos", "image",
        F.bool_or(F.col("tab") == "owner").over(w).alias("_owner"),
        F.bool_or(F.col("tab") == "all").over(w).alias("_all"))
    general = (F.col("tab") == "all") & ~F.col("_owner")
    menu = (F.col("tab") == "menu") & ~F.col("_owner") & ~F.col("_all")
    return flagged.filter(general | menu).select(
        "code", F.when(F.col("tab") == "all", F.lit("general")).otherwise(F.lit("menu")).alias("list"),
        "pos", "image")


def gallery_select(lists: DataFrame, per_code: DataFrame, min_general: int = MIN_GENERAL, cap: int = 30,
                   min_menu: int = 6) -> tuple[DataFrame, DataFrame]:
    """(published images, per-code general and menu counts).

    A code needs more than ``min_general`` general photos; the first is MAIN,
    the next ``cap - 1`` IMAGE; its first ``cap`` menu photos are kept when it
    has at least ``min_menu``.  ``menu_check`` is 'x' when its capture has any
    menu tile.
    """
    counts = lists.groupBy("code").agg(
        F.count_if(F.col("list") == "general").alias("n_general"),
        F.count_if(F.col("list") == "menu").alias("n_menu"))
    counts = per_code.join(counts, "code", "left").select(
        "code", "has_menu", F.coalesce("n_general", F.lit(0)).alias("n_general"),
        F.coalesce("n_menu", F.lit(0)).alias("n_menu"))
    w = Window.partitionBy("code", "list").orderBy("pos", "image")
    numbered = lists.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= cap)
    kept = numbered.join(counts.filter(F.col("n_general") > min_general), "code")
    kept = kept.filter((F.col("list") == "general") | (F.col("n_menu") >= min_menu))
    is_general = F.col("list") == "general"
    out = kept.select(
        "code",
        F.when(is_general & (F.col("_n") == 1), F.lit("MAIN"))
         .when(is_general, F.lit("IMAGE")).otherwise(F.lit("MENU")).alias("type"),
        F.when(is_general & (F.col("_n") > 1), F.col("_n") - 1).otherwise(F.col("_n")).cast("int").alias("pos"),
        "image",
        F.when(F.col("has_menu"), F.lit("x")).otherwise(F.lit("")).alias("menu_check"))
    return out, counts


def image_policy(urls: DataFrame, min_gen: int = 6, min_menu: int = 6) -> DataFrame:
    """Typed images: guarantee a MAIN image, require ``min_gen`` IMAGE rows, drop thin menus."""
    typed = urls.filter(F.col("tab").isin("all", "menu")).select(
        "code", F.when(F.col("tab") == "all", F.lit("IMAGE")).otherwise(F.lit("MENU")).alias("type"),
        "pos", "image")
    per_code = typed.groupBy("code").agg(
        F.count_if(F.col("type") == "IMAGE").alias("n_image"),
        F.count_if(F.col("type") == "MENU").alias("n_menu"),
        F.bool_or(F.col("type") == "MAIN").alias("has_main"),
        F.min(F.when(F.col("type") == "IMAGE", F.struct("pos", "image"))).alias("first_image"))
    joined = typed.join(per_code, "code")
    promote = ~F.col("has_main") & (F.col("type") == "IMAGE") & \
        (F.struct("pos", "image") == F.col("first_image"))
    # Only one row is promoted even when the first image repeats at the same position.
    w = Window.partitionBy("code", "pos", "image", "type")
    typed2 = joined.withColumn("_dup", F.when(promote, F.row_number().over(w.orderBy(F.lit(1)))))
    promoted = typed2.withColumn("type", F.when(promote & (F.col("_dup") == 1), F.lit("MAIN"))
                                 .otherwise(F.col("type")))
    n_image_after = F.col("n_image") - F.when(~F.col("has_main") & (F.col("n_image") > 0), 1).otherwise(0)
    kept = promoted.filter(n_image_after >= min_gen)
    kept = kept.filter((F.col("type") != "MENU") | (F.col("n_menu") >= min_menu))
    return kept.select("code", "type", F.col("pos").cast("int"), "image")


def image_stats(images: DataFrame) -> DataFrame:
    """Types, mean images per place (half to even), places with every type, per-type averages.

    The ALL row is one aggregate over a table of at most (number of types + 1)
    rows: the totals, and how many places have k distinct types for each k.
    """
    per_type = images.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("code").alias("codes"))
    typed = per_type.select("type", F.lit(1).cast("bigint").alias("n_types"),
                            F.bround(F.col("rows") / F.col("codes"), 0).cast("bigint").alias("avg_rows"),
                            F.col("codes").cast("bigint").alias("places"))
    null = F.lit(None).cast("bigint")
    totals = images.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("code").alias("codes"),
                        F.count_distinct("type").alias("n_types")) \
        .select("rows", "codes", "n_types", null.alias("k"), null.alias("n"))
    by_k = images.groupBy("code").agg(F.count_distinct("type").alias("k")).groupBy("k") \
        .agg(F.count(F.lit(1)).alias("n")).select(null.alias("rows"), null.alias("codes"), null.alias("n_types"),
                                                  "k", "n")
    tiny = totals.unionByName(by_k).agg(
        F.max("rows").alias("rows"), F.max("codes").alias("codes"), F.max("n_types").alias("n_types"),
        F.collect_list(F.when(F.col("k").isNotNull(), F.struct("k", "n"))).alias("ks"))
    with_all = F.aggregate(F.filter("ks", lambda x: x["k"] == F.col("n_types")), F.lit(0).cast("bigint"),
                           lambda acc, x: acc + x["n"])
    every = tiny.filter(F.col("n_types") > 0).select(
        F.lit("ALL").alias("type"), F.col("n_types").cast("bigint"),
        F.bround(F.col("rows") / F.col("codes"), 0).cast("bigint").alias("avg_rows"),
        with_all.cast("bigint").alias("places"))
    return typed.unionByName(every)
