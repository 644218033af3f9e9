"""Text column helpers.

Java regexes need ``(?U)`` for ``\\s`` to match the Unicode spaces that
Python's ``str.strip`` and ``str.split`` treat as white space; the
information separators U+001C..U+001F are added for the same reason.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WS = r"[\s\x{1C}-\x{1F}]"
_STRIP = rf"(?U)^{WS}+|{WS}+$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col(c), _STRIP, "")


def collapse_ws(c: Column | str) -> Column:
    """Split on white space and rejoin with single spaces (also strips)."""
    return strip(F.regexp_replace(col(c), rf"(?U){WS}+", " "))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = col(c)
    return c.isNull() | (strip(c) == "")


@cache
def _combining_marks() -> str:
    """The class of all characters that combine with the one before them."""
    marks = [c for c in range(0x110000) if unicodedata.combining(chr(c))]
    starts = [c for c in marks if not unicodedata.combining(chr(c - 1))]
    ends = [c for c in marks if not unicodedata.combining(chr(c + 1))]
    return "[" + "".join(rf"\x{{{a:x}}}-\x{{{b:x}}}" for a, b in zip(starts, ends)) + "]"


def _decomposed_without(pattern: str):
    """Spark has no Unicode normalisation, so this one step runs on Arrow columns: NFKD, then delete a pattern."""
    @F.arrow_udf(T.StringType())
    def fold(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.utf8_normalize(texts, "NFKD"), pattern, "")
    return fold


def nfkd_fold(c: Column | str) -> Column:
    """NFKD-decompose and drop combining marks ('Đà Nẵng' -> 'Đa Nang')."""
    return _decomposed_without(_combining_marks())(col(c))


def ascii_fold(c: Column | str) -> Column:
    """NFKD-decompose and keep only ASCII characters."""
    return _decomposed_without(r"[^\x00-\x7F]")(col(c))
