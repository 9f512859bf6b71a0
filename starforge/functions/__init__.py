"""Column expressions shared by the jobs.

All of them are built from Spark's own SQL functions, so they stay inside
whole-stage code generation and never call into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The numbering of weekdays differs between systems; Sunday is
#   "spark":  1 (Sunday) .. 7 (Saturday)
#   "iso":    7 (Sunday), Monday 1 .. Saturday 6
#   "pandas": 6 (Sunday), Monday 0 .. Saturday 5
#   "sql":    0 (Sunday) .. 6 (Saturday)
WEEKDAY_CONVENTIONS = ("spark", "iso", "pandas", "sql")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lowercase(col) -> Column:
    return F.lower(_c(col))


def split_tokens(col, pattern: str = " ") -> Column:
    """Split text into an array at every match of ``pattern``; empty tokens stay."""
    return F.split(_c(col), pattern, -1)


def split_field(col, sep: str, index: int) -> Column:
    """The trimmed ``index``-th field (1-based) of ``col`` split on ``sep``.

    NULL when the separator is absent or the field does not exist, instead of
    raising like an out-of-range index would under ANSI mode.
    """
    c = _c(col)
    field = F.get(F.split(c, _regex_literal(sep), -1), index - 1)
    return F.when(c.contains(sep), strip_blank(field))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\-" else ch for ch in text)


def strip_blank(col) -> Column:
    """Remove outer spaces and tabs (plain ``trim`` leaves tabs in place)."""
    return F.regexp_replace(_c(col), r"^[ \t]+|[ \t]+$", "")


def strip_quotes(col) -> Column:
    """Strip outer blanks, then every outer single quote, then blanks again."""
    once = strip_blank(col)
    unquoted = F.regexp_replace(once, r"^'+|'+$", "")
    return strip_blank(unquoted)


def replace_pattern(col, pattern: str, text: str) -> Column:
    return F.regexp_replace(_c(col), pattern, text)


def extract_pattern(col, pattern: str, group: int) -> Column:
    """Capture group ``group`` of ``pattern``, NULL when the text does not match."""
    c = _c(col)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def concat_text(*cols) -> Column:
    """Concatenation where any NULL part makes the whole result NULL."""
    return F.concat(*[_c(c) for c in cols])


def first_non_null(*cols) -> Column:
    return F.coalesce(*[_c(c) for c in cols])


def flag_when(predicate: Column) -> Column:
    """1 where ``predicate`` holds, else 0 (also for NULL)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def whole_number_text(col) -> Column:
    """The decimal text of a whole-number code stored as a double or string.

    ``582.0`` becomes ``'582'``; NULL and unreadable values become NULL.
    """
    as_double = _c(col).cast("string").try_cast("double")
    return as_double.try_cast("long").cast("string")


def strict_int(col) -> Column:
    """Text to int: NULL for empty, padded, non-numeric or out-of-range text."""
    c = _c(col).cast("string")
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))


def epoch_ms_to_timestamp(col) -> Column:
    """Epoch milliseconds to a zone-less timestamp that keeps the milliseconds."""
    return F.timestamp_millis(_c(col)).cast("timestamp_ntz")


def epoch_ms_to_second(col) -> Column:
    """Epoch milliseconds to a zone-less timestamp truncated to the whole second."""
    return F.timestamp_seconds(F.floor(_c(col) / 1000)).cast("timestamp_ntz")


def date_key(col) -> Column:
    """A date as an integer such as 20170214."""
    return F.date_format(_c(col), "yyyyMMdd").cast("int")


def weekday_number(col, convention: str = "spark") -> Column:
    c = _c(col)
    if convention == "spark":
        return F.dayofweek(c)
    if convention == "iso":
        return F.weekday(c) + 1
    if convention == "pandas":
        return F.weekday(c)
    if convention == "sql":
        return F.dayofweek(c) - 1
    raise ValueError(f"unknown weekday convention {convention!r}; use one of {WEEKDAY_CONVENTIONS}")


def is_weekend(col) -> Column:
    """True on Saturday and Sunday, False otherwise (also for NULL)."""
    return F.coalesce(F.weekday(_c(col)) >= 5, F.lit(False))


def date_parts(col) -> dict[str, Column]:
    """Hour, day, ISO week, month, quarter and year of a timestamp column."""
    c = _c(col)
    return {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "quarter": F.quarter(c),
        "year": F.year(c),
    }


def money(col, scale: int = 2, precision: int = 18) -> Column:
    """A fixed-point amount rounded half up; NULL when it does not fit."""
    return _c(col).try_cast(f"decimal({precision},{scale})")


def round_half_away(col, digits: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` rounds HALF_UP on magnitude)."""
    return F.round(_c(col), digits)


def md5_text(*cols) -> Column:
    """Lower-case hex MD5 of the concatenated text of ``cols`` (NULL if any is NULL)."""
    return F.md5(F.concat(*[_c(c).cast("string") for c in cols]))
