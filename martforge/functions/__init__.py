"""Column expressions shared by the jobs; all are built-in Spark functions, so they stay in codegen."""

from martforge.functions.dates import date_lit, days_between, ts_lit, yyyymmdd
from martforge.functions.hashing import hash_diff, md5_key, md5_parts
from martforge.functions.text import (
    EMAIL_PATTERN,
    capitalize_words,
    collation_key,
    is_valid_email,
    trim_spaces,
    upper_trim,
)

__all__ = [
    "EMAIL_PATTERN", "capitalize_words", "collation_key", "date_lit", "days_between",
    "hash_diff", "is_valid_email", "md5_key", "md5_parts", "trim_spaces", "ts_lit",
    "upper_trim", "yyyymmdd",
]
