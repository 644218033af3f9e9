"""Key handling shared by every stage: valid codes, latest and first rows per key.

"Latest row per key" is an aggregate, not a window: ``max(struct(order, row))``
runs as a sort aggregate with a map-side partial step, so a hot key is
reduced inside each input partition before the shuffle instead of being
sorted whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE_LEN = 36


def valid_key_filter(df: DataFrame, key: str = "code", n: int = CODE_LEN) -> DataFrame:
    """Rows whose key is exactly ``n`` characters (length only, no syntax check; NULL dropped)."""
    return df.filter(F.length(F.col(key)) == n)


def _pick(df: DataFrame, keys: list[str], order: list[str], fn) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("_r")
    picked = df.groupBy(*keys).agg(fn(packed).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in df.columns if c not in keys])


def latest_by(df: DataFrame, keys: list[str], order: list[str] | str = "fetched_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` (remaining columns break ties)."""
    order = [order] if isinstance(order, str) else order
    return _pick(df, keys, order, F.max).select(df.columns)


def earliest_by(df: DataFrame, keys: list[str], order: list[str] | str = "fetched_at") -> DataFrame:
    """One row per key: the row with the smallest ``order`` (remaining columns break ties)."""
    order = [order] if isinstance(order, str) else order
    return _pick(df, keys, order, F.min).select(df.columns)


def rows_of_latest(df: DataFrame, key: str = "code", ts: str = "fetched_at") -> DataFrame:
    """All rows of each key's greatest ``ts`` (a whole capture, not one row)."""
    latest = df.groupBy(key).agg(F.max(ts).alias("_latest"))
    return df.join(latest, (df[key] == latest[key]) & (df[ts] == latest["_latest"]), "left_semi")


def code_from_place_id(place_id: Column) -> Column:
    """A stable 36-character code for a place id: its MD5 as lower-case 8-4-4-4-12 hex."""
    h = F.md5(place_id)
    return F.when(place_id.isNotNull(), F.concat_ws(
        "-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12)))
