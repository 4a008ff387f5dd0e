"""Small column expressions shared across jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (Java needs (?U) for \s to cover it).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c: str | Column) -> Column:
    """Trim Unicode white space at both ends, then lower-case; NULL stays NULL."""
    return F.lower(F.regexp_replace(col_of(c), _EDGE_SPACE, ""))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hms(ts: str | Column) -> Column:
    """`HH:MM:SS` of a timestamp in UTC, whatever the session time zone."""
    secs = F.pmod(F.floor(F.unix_micros(col_of(ts)) / F.lit(1_000_000)), F.lit(86_400))
    return F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                           ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"))


def utc_iso(ts: str | Column) -> Column:
    """ISO-8601 UTC text with microseconds and a trailing Z."""
    c = col_of(ts)
    micros = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    secs = F.floor(F.unix_micros(c) / F.lit(1_000_000))
    day = F.date_from_unix_date(F.floor(secs / 86_400).cast("int"))
    sod = F.pmod(secs, F.lit(86_400))
    return F.format_string("%sT%02d:%02d:%02d.%06dZ", day.cast("string"),
                           (sod / 3600).cast("int"), ((sod % 3600) / 60).cast("int"),
                           (sod % 60).cast("int"), micros.cast("int"))


def half_up(c: Column, digits: int = 4) -> Column:
    """Round half away from zero on the decimal value, as `round` does."""
    return F.round(c, digits)


def is_json_object(text: str | Column) -> Column:
    """True when the text is exactly one JSON object (white space around allowed).

    The JSON reader stops after the first value, so the text is read once
    inside an array and once inside an object: whatever follows the value
    breaks one of them, or adds an element. Repeated keys are allowed; single
    quotes and raw control characters in strings are not.
    """
    c = col_of(text)
    strict = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<map<string,string>>", strict)
    nested = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), "v map<string,string>", strict)
    return F.coalesce((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull()
                      & nested["v"].isNotNull(), F.lit(False))
