"""The listing tables: names, schemas and lazy Parquet readers.

Every job reads its inputs through :class:`Tables`, which only builds the
scan; Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, TS, B = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "search_terms": _schema(("term_id", L), ("query", S), ("lang", S), ("geo", S), ("zoom", I),
                            ("max_places", I), ("submitted_at", TS)),
    "search_hits": _schema(("term_id", L), ("pos", I), ("link", S), ("sponsored", B), ("fetched_at", TS)),
    "page_captures": _schema(("capture_id", L), ("kind", S), ("url", S), ("ref", S), ("fetched_at", TS),
                             ("status", I), ("body", S)),
    "html_captures": _schema(("page_id", L), ("kind", S), ("term_id", L), ("code", S), ("url", S),
                             ("fetched_at", TS), ("status", I), ("body", S)),
    "place_profiles": _schema(("code", S), ("place_id", S), ("map_url", S), ("orignalname", S),
                              ("fulladdress", S), ("price_levels", S), ("phone", S), ("rating", S),
                              ("num_reviews", S), ("hours", S), ("closed_label", S), ("embed", S),
                              ("brand_type", S), ("about_status", S), ("num_image", S),
                              ("order_links", T.ArrayType(S)), ("fetched_at", TS)),
    "photo_tiles": _schema(("code", S), ("tab", S), ("pos", I), ("media", S), ("style", S), ("fetched_at", TS)),
    "review_feed": _schema(("review_id", S), ("code", S), ("page_no", I), ("pos", I), ("user_name", S),
                           ("rating_label", S), ("review_text", S), ("review_translated", S),
                           ("owner_reply", S), ("owner_reply_translated", S), ("relative_date", S),
                           ("reviewer_meta", S), ("likes", I), ("trip_type", S),
                           ("aspect_spans", T.ArrayType(S)), ("lang", S), ("fetched_at", TS)),
    "about_items": _schema(("code", S), ("section", S), ("pos", I), ("item", S), ("fetched_at", TS)),
    "faq_blocks": _schema(("code", S), ("thread_id", S), ("pos", I), ("text", S), ("fetched_at", TS)),
    "geo_components": _schema(("code", S), ("pos", I), ("comp_key", S), ("comp_value", S), ("location", S)),
    "completions": _schema(("code", S), ("kind", S), ("response", S), ("input_tokens", I),
                           ("output_tokens", I), ("created_at", TS)),
    "run_ledger": _schema(("stage", S), ("key", S), ("status", S), ("reason", S), ("run_id", L),
                          ("written_at", TS)),
    "taxonomy": _schema(("kind", S), ("category", S), ("label", S), ("seq", I)),
}

LEDGER_SCHEMA = SCHEMAS["run_ledger"]


class Tables:
    """Lazy readers for the listing tables stored as ``<data_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        schema = SCHEMAS.get(name)
        if schema is None:
            return df
        # Fix the column order and types so every job sees the same schema.
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
