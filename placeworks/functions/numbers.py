"""Number parsing from display labels ('Rated 4,0 out of 5', '1,234 reviews · 56 photos')."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeworks.functions.text import col


def decimal(c: Column | str) -> Column:
    """Text that is a plain decimal number, else NULL: no exponent, type suffix, NaN or infinity."""
    return F.when(col(c).rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), col(c).try_cast("double"))


def first_decimal(c: Column | str, default: float | None = 0.0) -> Column:
    """First number (digits, optionally ',' or '.' and digits), comma read as the point."""
    raw = F.regexp_extract(col(c), r"(\d+(?:[.,]\d+)?)", 1)
    value = F.when(raw != "", F.replace(raw, F.lit(","), F.lit(".")).try_cast("double"))
    return F.coalesce(value, F.lit(default).cast("double")) if default is not None else value


def digit_runs(c: Column | str) -> Column:
    """Runs of digits once ',' and '.' are removed: '1,234 reviews · 56 photos' -> [1234, 56]."""
    return F.regexp_extract_all(F.translate(col(c), ",.", ""), F.lit(r"(\d+)"), 1)


def nth_int(runs: Column, n: int, dtype: str = "int") -> Column:
    """The n-th (0-based) digit run as an integer, NULL when absent or out of range."""
    return F.get(runs, n).try_cast(dtype)


def first_token(c: Column | str) -> Column:
    """First space-separated token (Python ``text.split(' ')[0]``)."""
    return F.get(F.split(col(c), " ", -1), 0)


def first_token_int(c: Column | str, dtype: str = "bigint") -> Column:
    """First space-separated token with ',' removed, as an integer; NULL when unreadable."""
    tok = F.replace(first_token(c), F.lit(","), F.lit(""))
    return F.when(tok.rlike(r"^\s*[+-]?\d+\s*$"), tok.try_cast(dtype))
