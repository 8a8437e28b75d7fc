"""Dimension lookups: natural key to surrogate key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.dedup import latest_per_key


def dimension_lookup(df: DataFrame, dim: DataFrame, on: Column | str, natural_key: str, value: str,
                     alias: str | None = None) -> DataFrame:
    """Attach ``dim.value`` to each row of ``df`` whose ``on`` matches ``dim.natural_key``.

    A miss (NULL or unknown key) keeps the row with a NULL value; a natural key that occurs
    several times in the dimension still yields one row (its largest ``value``).  The
    dimension side is reduced to (key, value) pairs before the join, so the planner's
    broadcast decision sees only those two columns.
    """
    left = F.col(on) if isinstance(on, str) else on
    pairs = latest_per_key(dim.select(F.col(natural_key).alias("_nk"), F.col(value).alias("_val")),
                           ["_nk"], ["_val"])
    out = df.join(pairs, left == F.col("_nk"), "left").drop("_nk")
    return out.withColumnRenamed("_val", alias or value)
