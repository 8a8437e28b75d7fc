"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted e-mail shape of the retail silver layer: ASCII local part, a dot in the domain,
# and a top-level domain of two or more letters.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing space characters only; tabs and newlines stay."""
    return F.trim(_col(c))


def upper_trim(c: Column | str) -> Column:
    """Trim spaces, then upper-case with full Unicode case mapping."""
    return F.upper(F.trim(_col(c)))


def is_valid_email(c: Column | str) -> Column:
    """True when the address matches EMAIL_PATTERN; NULL addresses give false.

    As in the regex dialect the rule was written for, ``$`` also matches before one final
    newline, so a single trailing newline is accepted (and nothing else after the match).
    """
    anchored = EMAIL_PATTERN[:-1] + r"\n?\z"
    return F.coalesce(_col(c).rlike(anchored), F.lit(False))


def capitalize_words(c: Column | str) -> Column:
    """First letter of each whitespace-separated word upper-case, the rest lower-case.

    'jean-PIERRE' gives 'Jean-pierre'.  Unlike ``initcap``, a tab or newline also starts a
    new word.  The word split keeps the separators, so the text keeps its spacing.
    """
    text = _col(c)
    pieces = F.split(text, r"(?<=\s)", -1)
    capped = F.transform(pieces, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                                    F.lower(F.substring(w, 2, 1 << 30))))
    return F.when(text.isNull(), F.lit(None)).otherwise(F.array_join(capped, ""))


def collation_key(c: Column | str) -> Column:
    """Grouping key under a case- and accent-insensitive collation that ignores trailing blanks.

    Leading blanks still count.  Values with equal keys fall into one group.
    """
    return F.collate(F.rtrim(_col(c)), "UNICODE_CI_AI")
