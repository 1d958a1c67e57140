"""Column expressions that clean and parse dirty source text.

Every function returns a native Spark ``Column``, so cleaning runs inside
whole-stage code generation with no Python on the executors.
"""

from riskledger.functions.cleanse import (
    blank_to_null,
    cut,
    flag_key_prefix,
    format_phone,
    is_blank,
    lag_days,
    normalize_state,
    normalize_zip,
    null_safe_differs,
    parse_date,
    parse_flag,
    parse_int,
    parse_money,
    parse_truncated_int,
    sentence_case,
    tracked_changed,
)

__all__ = [
    "blank_to_null",
    "cut",
    "flag_key_prefix",
    "format_phone",
    "is_blank",
    "lag_days",
    "normalize_state",
    "normalize_zip",
    "null_safe_differs",
    "parse_date",
    "parse_flag",
    "parse_int",
    "parse_money",
    "parse_truncated_int",
    "sentence_case",
    "tracked_changed",
]
