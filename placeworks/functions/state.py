"""Reading the positional JSON state stored in captured place pages.

A place capture's body is a JSON array whose element [3][6] is a string:
the prefix ``)]}'``, a newline, then another JSON array whose [6] is the
place array.  Bodies are parsed once into Spark's VARIANT type and every
field is read with ``try_variant_get``, so a missing path or a value of the
wrong shape gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATE_PREFIX = ")]}'"



def is_json_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))



def place_array(inner: Column) -> Column:
    return F.try_variant_get(inner, "$[6]", "variant")


def allow_repeated_keys(df: DataFrame) -> None:
    """Let the session read JSON objects that repeat a key (the last value counts); they are valid JSON."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_state(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_outer`` (the parsed body) and ``_inner`` (the parsed state) to ``df``, parsing
    each JSON document exactly once.

    Each step is its own projection and every parsed value is used more than
    once by the next step, so the optimizer keeps them as separate columns
    instead of inlining (and re-running) the parse into each use.
    """
    allow_repeated_keys(df)
    keep = [c for c in df.columns]
    step1 = df.select(*keep, F.try_parse_json(F.col(body)).alias("_outer"))
    step2 = step1.select(*keep, "_outer", F.try_variant_get(F.col("_outer"), "$[3][6]", "variant").alias("_sv"))
    is_text = is_json_string(F.col("_sv"))
    step3 = step2.select(*keep, "_outer", F.when(is_text, F.try_variant_get(F.col("_sv"), "$", "string"))
                         .alias("_ss"))
    has_prefix = F.coalesce(F.startswith(F.col("_ss"), F.lit(STATE_PREFIX)), F.lit(False))
    return step3.select(*keep, "_outer", F.when(has_prefix, F.try_parse_json(
        F.substring(F.col("_ss"), len(STATE_PREFIX) + 1, 1 << 30))).alias("_inner"))
