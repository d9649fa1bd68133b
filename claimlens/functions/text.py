"""Scalar column functions used by cleaning, reporting and profiling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The first run of ASCII digits; Java's \d would also be ASCII-only, but the
# explicit class keeps full-width digits out regardless of regex flags.
FIRST_DIGITS = "[0-9]+"


def first_digits_int(text: Column) -> Column:
    """Integer value of the first run of ASCII digits in ``text``.

    '= 45.0' -> 45, '30-35 yrs' -> 30, '-7' -> 7. No digits, NULL text or a
    value beyond the int range give NULL (``try_cast`` never raises, whatever
    the session's ANSI setting).
    """
    return F.regexp_extract(text, FIRST_DIGITS, 0).try_cast(T.IntegerType())


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; a NULL part is skipped.

    Two NULL parts give ''; an empty part still contributes its space.
    """
    return F.concat_ws(" ", first, last)


def token_count(packed: Column, sep: str = " ") -> Column:
    """Number of ``sep``-separated tokens: separators plus one.

    '' gives 1, doubled or trailing separators add empty tokens, NULL gives
    NULL. ``array_size`` keeps NULL in both ANSI modes (``size`` would give -1).
    """
    return F.array_size(F.split(packed, _regex_literal(sep), -1))


def normalize_key(text: Column) -> Column:
    """Trim leading and trailing blanks, then upper-case; NULL stays NULL."""
    return F.upper(F.trim(text))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def nan_safe(value: Column) -> Column:
    """A double with NaN mapped to NULL, for aggregates that must ignore NaN."""
    return F.when(~F.isnan(value), value)


def is_missing(value: Column, dtype: T.DataType) -> Column:
    """NULL, or NaN for float and double columns only (``isnan`` on text raises under ANSI)."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def _regex_literal(sep: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
