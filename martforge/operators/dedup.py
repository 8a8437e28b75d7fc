"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values.

    Remaining ties are broken by the other columns, so the choice is deterministic.  The
    maximum is taken with a map-side partial aggregate, so a key with very many rows is
    reduced inside each task before the shuffle instead of landing whole in one task.
    Rows whose key holds a NULL form their own group, as in SQL ``GROUP BY``.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = list(order) + rest
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in fields]) \
               .select(*df.columns)
