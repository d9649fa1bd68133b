"""Column expressions: pure ``Column -> Column`` building blocks.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off.
"""

from claimlens.functions.text import (
    first_digits_int,
    full_name,
    normalize_key,
    token_count,
    utc_date,
    nan_safe,
    is_missing,
)

__all__ = [
    "first_digits_int",
    "full_name",
    "normalize_key",
    "token_count",
    "utc_date",
    "nan_safe",
    "is_missing",
]
