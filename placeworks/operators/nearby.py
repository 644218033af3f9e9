"""The nearest other places of every place, found through cells of many sizes.

Positions are points of a sphere in metres, so cells need no care at the poles or the 180th meridian. A point
searches among cells as small as its surroundings allow: the smallest that holds enough places bounds how far
the nearest can be, and the cells next to it, one size up, hold all that lie so near. Places at one point are
searched for once, and only the first few of them can be anybody's neighbours. So a crowded town, or an
address that thousands of places share, is never spelled out in pairs.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000
#: Cells are halved this often at most; three cell numbers of 21 bits then fit into a long.
FINEST = 10
_BITS = 21


def great_circle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two positions in degrees, along the sphere."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    share = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def _positioned(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns({"x": EARTH_RADIUS * F.cos(lat) * F.cos(lon), "y": EARTH_RADIUS * F.cos(lat) * F.sin(lon),
                               "z": EARTH_RADIUS * F.sin(lat)})


def _cell(edge: Column, *steps: Column) -> Column:
    """The number of the cell that is so many steps away from the row's own, along each axis."""
    number = F.lit(0).cast("long")
    for axis, step in zip("xyz", steps or [F.lit(0)] * 3):
        number = F.shiftleft(number, _BITS) + F.floor(F.col(axis) / edge) + step + (1 << (_BITS - 1))
    return number


def nearest_places(places: DataFrame, reach: int = 10_000, most: int = 5) -> DataFrame:
    """For each of the ``places`` (code, name, lat, lon), up to ``most`` others within ``reach`` metres.

    Returns code, rank from 1, neighbour, neighbour_name and distance_m, in whole metres; nearer ones come first,
    then smaller codes. Codes are unique. Rows without a code or a position on the globe take no part; a place
    without neighbours gives no row. ``reach`` is 5 km or more, as the smallest cells are to be wider than rounding.
    """
    if reach < 5_000:
        raise ValueError("reach must be 5000 metres or more")
    places = places.filter("code IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    edge = (reach + 1) / F.pow(F.lit(2.0), F.col("level"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST))).alias("level")

    # One more than wanted, as each place finds itself too.
    first = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("code"))
    shown = _positioned(places.withColumn("_n", first).filter(F.col("_n") <= most + 1).drop("_n"))
    celled = shown.select("*", levels).withColumn("cell", _cell(edge))
    full = celled.groupBy("level", "cell").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > most).drop("n")
    points = shown.select("lat", "lon", "x", "y", "z").distinct()
    finest = points.select("*", levels).withColumn("cell", _cell(edge)).join(full, ["level", "cell"], "left") \
        .groupBy("lat", "lon", "x", "y", "z").agg(F.max(F.when(full["cell"].isNotNull(), F.col("level"))).alias("level"))

    # All that is wanted lies within the diagonal of the full cell; a metre more, as distances are rounded.
    radius = F.least(F.coalesce(sqrt(3) * edge + 1.01, F.lit(reach + 1.0)), F.lit(reach + 1.0))
    steps = [F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias(f"d{a}") for a in "xyz"]
    probes = finest.select("lat", "lon", "x", "y", "z", radius.alias("radius"),
                           F.greatest(F.coalesce("level", F.lit(0)) - 1, F.lit(0)).alias("level"))
    for step in steps:
        probes = probes.select("*", step)
    probes = probes.withColumn("cell", _cell(edge, F.col("dx"), F.col("dy"), F.col("dz"))).drop("dx", "dy", "dz")
    found = celled.select("level", "cell", F.col("code").alias("neighbour"), F.col("name").alias("neighbour_name"),
                          *[F.col(c).alias(f"to_{c}") for c in ("lat", "lon", "x", "y", "z")])
    apart = sum(F.pow(F.col(f"to_{axis}") - F.col(axis), 2) for axis in "xyz")
    metres = F.round(great_circle(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))).cast("long")
    near = probes.join(found, ["level", "cell"]).filter(apart <= F.pow("radius", F.lit(2))) \
        .select("lat", "lon", metres.alias("distance_m"), "neighbour", "neighbour_name").filter(F.col("distance_m") <= reach)
    rank = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("distance_m", "neighbour"))
    nearest = near.withColumn("_n", rank).filter(F.col("_n") <= most + 1).groupBy("lat", "lon") \
        .agg(F.array_sort(F.collect_list(F.struct("distance_m", "neighbour", "neighbour_name"))).alias("near"))

    others = F.slice(F.filter("near", lambda n: n["neighbour"] != F.col("code")), 1, most)
    return places.select("code", "lat", "lon").join(nearest, ["lat", "lon"]) \
        .select("code", F.posexplode(others).alias("_at", "_n")) \
        .select("code", (F.col("_at") + 1).alias("rank"), "_n.neighbour", "_n.neighbour_name", "_n.distance_m")
