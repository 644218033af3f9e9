"""URL filtering by pattern rules that are found through their rarest token.

A rule's literal tokens are those that every URL it fits must hold. Rules are indexed by the one that
the fewest URLs hold; a URL fetches the rules under its own tokens, and only those run their pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Path words of pages without running text of their own.
PAGE_WORDS = ["cart", "checkout", "login", "logout", "register", "signin", "signup"]
#: Host or path words of sites left out of training text.
SITE_WORDS = ["casino", "poker", "porn", "torrent", "viagra", "xxx"]


def url_host(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, with a-z for A-Z; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(address: Column) -> Column:
    """The distinct runs of letters and digits of an address; the empty token finds rules without any."""
    return F.array_distinct(F.concat(F.split(address, r"[^\p{L}\p{N}]+"), F.array(F.lit(""))))


def _rows(spark: SparkSession, rows: list[tuple[str, ...]], *names: str) -> DataFrame:
    """A small table of texts as literals of the plan."""
    literals = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows])
    return spark.range(1).select(F.inline(literals))


def host_rules(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules (verdict, host, path): each fits its host and all subdomains, below its path."""
    df = _rows(spark, rules, "verdict", "host", "path")
    # The last word of a path may go on in the URL, so only words before a separator are literal.
    literal = F.concat(F.lit("."), "host", F.regexp_replace("path", r"[\p{L}\p{N}]+$", ""))
    return df.select(
        F.concat("host", "path").alias("rule"), "verdict",
        F.concat(F.lit(r"^([^/]*\.)?\Q"), "host", "path", F.lit(r"\E")).alias("pattern"),
        F.filter(F.split(literal, r"[^\p{L}\p{N}]+"), lambda t: t != "").alias("literals"),
        F.length(F.concat("host", "path")).alias("strength"))


def word_rules(spark: SparkSession) -> DataFrame:
    """Block pages of no use as text and sites left out, where no host rule fits."""
    rows = [(w, rf"^[^/]*/(.*[^\p{{L}}\p{{N}}])?{w}([^\p{{L}}\p{{N}}]|$)") for w in PAGE_WORDS]
    rows += [(w, rf"(^|[^\p{{L}}\p{{N}}]){w}([^\p{{L}}\p{{N}}]|$)") for w in SITE_WORDS]
    return _rows(spark, rows, "word", "pattern").select(
        F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"), "pattern",
        F.array("word").alias("literals"), F.lit(0).alias("strength"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge the ``pages`` (page_id, url) by ``rules`` (rule, verdict, pattern, literals, strength).

    Patterns run on host and path. Of the rules that fit, the strongest decides; of equally strong ones,
    the last by rule and verdict. Returns page_id, host, path, rule and verdict per row of ``pages``; where
    no rule fits, rule is null and the verdict is allow. A url that is null or has no ``://`` has an
    empty host and path. Rows may repeat, also by id.
    """
    addresses = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    held = addresses.select(F.explode(tokens(F.concat("host", "path"))).alias("token"))
    numbered = rules.withColumn("number", F.xxhash64("rule", "verdict", "pattern"))
    literals = numbered.select("number", F.explode(
        F.when(F.size("literals") > 0, F.col("literals")).otherwise(F.array(F.lit("")))).alias("token"))
    frequency = held.join(literals.select("token").distinct(), "token").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    rarest = literals.join(frequency, "token", "left").groupBy("number").agg(
        F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token")).alias("_r")).select("number", "_r.token")
    index = numbered.join(rarest, "number").select("token", "rule", "verdict", "pattern", "strength")

    rows = addresses.withColumn("row", F.monotonically_increasing_id())
    candidates = rows.withColumn("token", F.explode(tokens(F.concat("host", "path")))).join(index, "token", "left")
    fits = F.expr("concat(host, path) RLIKE pattern")
    best = candidates.groupBy("row").agg(
        *[F.any_value(c).alias(c) for c in ("page_id", "host", "path")],
        F.max(F.when(fits, F.struct("strength", "rule", "verdict"))).alias("_best"))
    return best.select("page_id", "host", "path", "_best.rule",
                       F.coalesce("_best.verdict", F.lit("allow")).alias("verdict"))
