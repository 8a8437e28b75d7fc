"""Reading the corpus tables and cutting Arrow batches into pieces of bounded text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_BYTES = 2_500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``size`` bytes of text, a longer text alone; NULLs become empty.

    An empty array gives one empty slice, so that callers can always concatenate results.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts) or not start:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts[start:end]
        start = end


def even_sample(df: DataFrame, key: list[str], rows: int, total: int) -> DataFrame:
    """At most ``rows`` of ``total`` rows, drawn by a hash of their key.

    A first cut by that hash leaves about twice as many, so that no task sends on more than its share of them.
    """
    drawn = F.xxhash64(*key)
    return df.where(F.pmod(drawn, F.lit(max(total, 1))) < 2 * rows).orderBy(drawn, *key).limit(rows)
