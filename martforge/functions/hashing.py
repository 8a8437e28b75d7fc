"""Hash keys for Data Vault tables and snapshot versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of hashed key parts, and the marker written for a NULL attribute in a digest.
KEY_SEPARATOR = "||"
NULL_MARKER = "\\N"


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def md5_key(c: Column | str) -> Column:
    """Lower-case hexadecimal MD5 of a value written as text ('17' for 17)."""
    return F.md5(_text(c))


def md5_parts(*cols: Column | str, null_as: str = "") -> Column:
    """MD5 of several values written as text and joined by '||'; NULL parts become ``null_as``."""
    return F.md5(F.concat_ws(KEY_SEPARATOR, *[F.coalesce(_text(c), F.lit(null_as)) for c in cols]))


def hash_diff(*cols: Column | str) -> Column:
    """Digest of descriptive attributes: equal values give equal digests, NULL differs from ''.

    Each value is escaped (backslash and separator) so that no two different attribute
    lists can produce the same text before hashing.
    """
    parts = []
    for c in cols:
        t = _text(c)
        escaped = F.replace(F.replace(t, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))
        parts.append(F.coalesce(escaped, F.lit(NULL_MARKER)))
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
