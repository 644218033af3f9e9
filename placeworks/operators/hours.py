"""Weekly opening-hours text -> one row per place, weekday and time range.

The whole grammar is evaluated with array higher-order functions inside each
row, so reshaping needs no shuffle: entries are split, the last entry per
weekday wins, ranges are parsed and the result is exploded.

Two grammars are accepted:

* one entry containing '-' (``11:00 - 21:30``): Monday to Saturday, 24-hour
  times written in 12-hour form; ``Open 24 hours`` anywhere gives all days.
* ``Day[ (note)], range[, range...]`` entries separated by '; '.  A range
  needs exactly two times (``H`` or ``H:MM``, hour 1..12); two AM/PM markers
  apply in order, a single one to both ends, none gives AM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeworks.functions.text import strip

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
ALL_DAY = ("00:01", "AM", "23:59", "PM")

_TIME_24 = r"(\d{1,2}:\d{2})"
_TIME_12 = r"(\d{1,2}(?::\d{2})?)"
_MARKER = r"\b(AM|PM)\b"

RANGE_TYPE = "struct<day:string,openingHour:string,openingType:string,closingHour:string,closingType:string>"


def _rng(day: Column, oh: Column, ot: Column, ch: Column, ct: Column) -> Column:
    return F.struct(day.alias("day"), oh.alias("openingHour"), ot.alias("openingType"),
                    ch.alias("closingHour"), ct.alias("closingType"))


def _all_day(day: Column) -> Column:
    return _rng(day, *[F.lit(v) for v in ALL_DAY])


def _hour_part(t: Column) -> Column:
    return F.substring_index(t, ":", 1).try_cast("int")


def _minute_part(t: Column) -> Column:
    return F.when(F.instr(t, ":") > 0, F.substring_index(t, ":", -1)).otherwise(F.lit("00"))


def _valid_24(t: Column) -> Column:
    h, m = _hour_part(t), _minute_part(t).try_cast("int")
    return (h >= 0) & (h <= 23) & (m >= 0) & (m <= 59)


def _valid_12(t: Column) -> Column:
    h, m = _hour_part(t), _minute_part(t).try_cast("int")
    return (h >= 1) & (h <= 12) & (m >= 0) & (m <= 59)


def _fmt_12_from_24(t: Column) -> Column:
    h = _hour_part(t)
    h12 = F.when(h % 12 == 0, F.lit(12)).otherwise(h % 12)
    return F.concat(F.lpad(h12.cast("string"), 2, "0"), F.lit(":"), _minute_part(t))


def _fmt_12(t: Column) -> Column:
    return F.concat(F.lpad(_hour_part(t).cast("string"), 2, "0"), F.lit(":"), _minute_part(t))


def _single_entry_ranges(entry: Column) -> Column:
    """Ranges of the one-entry 24-hour grammar (Monday to Saturday)."""
    times = F.regexp_extract_all(entry, F.lit(_TIME_24), 1)
    marks = F.regexp_extract_all(entry, F.lit(_MARKER), 1)
    t0, t1 = F.get(times, 0), F.get(times, 1)
    no_marks = F.size(marks) == 0
    ot = F.when(no_marks, F.when(_hour_part(t0) >= 12, "PM").otherwise("AM")).otherwise(F.get(marks, 0))
    ct = F.when(no_marks, F.when(_hour_part(t1) >= 12, "PM").otherwise("AM")) \
        .otherwise(F.coalesce(F.get(marks, 1), F.get(marks, 0)))
    ok = (F.size(times) == 2) & _valid_24(t0) & _valid_24(t1)
    days = F.array(*[F.lit(d) for d in WEEKDAYS[:6]])
    timed = F.transform(days, lambda d: _rng(d, _fmt_12_from_24(t0), ot, _fmt_12_from_24(t1), ct))
    all_days = F.transform(F.array(*[F.lit(d) for d in WEEKDAYS]), _all_day)
    return (F.when(entry.contains("Open 24 hours"), all_days)
            .when(ok, timed)
            .otherwise(F.array().cast(f"array<{RANGE_TYPE}>")))


def _range(day: Column, r: Column) -> Column:
    times = F.regexp_extract_all(r, F.lit(_TIME_12), 1)
    marks = F.regexp_extract_all(r, F.lit(_MARKER), 1)
    t0, t1 = F.get(times, 0), F.get(times, 1)
    ot = F.coalesce(F.get(marks, 0), F.lit("AM"))
    # A lone marker belongs to both ends.
    ct = F.coalesce(F.get(marks, 1), F.get(marks, 0), F.lit("AM"))
    ok = (F.size(times) == 2) & _valid_12(t0) & _valid_12(t1)
    return F.when(ok, _rng(day, _fmt_12(t0), ot, _fmt_12(t1), ct))


def hours_ranges(hours: Column) -> Column:
    """All (day, opening, closing) ranges of one weekly hours text, as an array of structs."""
    entries = F.split(hours, "; ", -1)
    single = (F.size(entries) == 1) & F.get(entries, 0).contains("-")
    day_part = r"^([^,]+),"
    # Day entries: 'Day[ (note)], ranges'; the last entry per weekday wins.
    parsed = F.transform(entries, lambda e, i: F.struct(
        i.alias("i"),
        F.get(F.split(strip(F.regexp_extract(e, day_part, 1)), " ", -1), 0).alias("day"),
        F.regexp_replace(F.regexp_extract(e, r"^[^,]+,(.+)$", 1), r"(?U)^\s+|\s+$", "").alias("time"),
        e.rlike(day_part + r"\s*\S").alias("ok")))
    weekdays = F.array(*[F.lit(d) for d in WEEKDAYS])
    kept = F.filter(parsed, lambda p: p["ok"] & F.array_contains(weekdays, p["day"]) & ~F.exists(
        parsed, lambda q: q["ok"] & (q["day"] == p["day"]) & (q["i"] > p["i"])))
    per_day = F.flatten(F.transform(kept, lambda p: F.when(
        p["time"].contains("Open 24 hours"), F.array(_all_day(p["day"]))).otherwise(
        F.filter(F.transform(F.split(p["time"], ", ", -1), lambda r: _range(p["day"], r)),
                 lambda s: s.isNotNull()))))
    return F.when(single, _single_entry_ranges(F.get(entries, 0))).otherwise(per_day)


def hours_explode(profiles: DataFrame, hours_col: str = "hour") -> DataFrame:
    """One row per place, weekday and range; NULL hours give no row."""
    rows = profiles.filter(F.col(hours_col).isNotNull()) \
        .select("code", "orignalname", F.inline(hours_ranges(F.col(hours_col))))
    return rows.select("code", "day", "openingHour", "openingType", "closingHour", "closingType",
                       "orignalname")
