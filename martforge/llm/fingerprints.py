"""Document fingerprints: the k smallest hashes of a text's word shingles.

Fingerprints of parts merge into the fingerprint of the whole, and estimate how alike two texts
are (resemblance), how much of one lies in the other (containment) and how many distinct
shingles a text has.  A text of fewer than k distinct shingles has them all, so that estimates
between such texts are exact.  A NULL or blank text has an empty fingerprint.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.documents import pieces
from martforge.llm.shingles import shingle_hashes

HASHES = 128


def smallest(hashes: np.ndarray, k: int) -> np.ndarray:
    """The k smallest distinct hashes, in order; sorting a text's few hashes is faster than ``np.unique``, which tables them first."""
    ordered = np.sort(hashes)
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return ordered[first][:k]


def sketches(texts: pa.Array, k: int = HASHES) -> Iterator[np.ndarray]:
    for piece in pieces(texts):
        starts, hashes = shingle_hashes(piece)
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            yield smallest(hashes[start:end], k)


def merged(parts: Iterable[np.ndarray], k: int = HASHES) -> np.ndarray:
    return np.unique(np.concatenate([np.empty(0, np.uint64), *parts]))[:k]


def shared(a: np.ndarray, b: np.ndarray, k: int = HASHES) -> tuple[int, np.ndarray]:
    """Of the k smallest hashes of either text: how many both have, and the hashes."""
    both, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    return int((counts[:k] == 2).sum()), both[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = HASHES) -> float:
    """Estimated share of all distinct shingles that both texts have; 1 for two texts without any."""
    common, both = shared(a, b, k)
    return common / len(both) if len(both) else 1.0


def distinct_shingles(sketch: np.ndarray, k: int = HASHES) -> float:
    return float(len(sketch)) if len(sketch) < k else (k - 1) * 2.0**64 / float(sketch[k - 1])


def containment(a: np.ndarray, b: np.ndarray, k: int = HASHES) -> float:
    """Estimated share of the first text's distinct shingles that the second has; 1 if it has none."""
    common, both = shared(a, b, k)
    if not len(a):
        return 1.0
    return min(1.0, common / len(both) * distinct_shingles(both, k) / distinct_shingles(a, k))


def packed(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">u8").tobytes()).decode()


def unpacked(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), ">u8").astype(np.uint64)


def fingerprint(text: str | Column, k: int = HASHES) -> Column:
    """A text column's fingerprints, as base64 of the sorted hashes."""
    return F.arrow_udf(lambda texts: pa.array([packed(s) for s in sketches(texts, k)][:len(texts)], pa.string()),
                       "string")(text)


def compared(a: str | Column, b: str | Column, measure=resemblance, k: int = HASHES) -> Column:
    """``resemblance`` or ``containment`` of two fingerprint columns."""
    return F.arrow_udf(lambda x, y: pa.array([measure(unpacked(p), unpacked(q), k) for p, q in
                                              zip(x.to_pylist(), y.to_pylist())], pa.float64()), "double")(a, b)


def distinct_count(column: str | Column, k: int = HASHES) -> Column:
    """Estimated number of distinct shingles behind each fingerprint."""
    return F.arrow_udf(lambda x: pa.array([distinct_shingles(unpacked(p), k) for p in x.to_pylist()], pa.float64()),
                       "double")(column)


def merge_fingerprints(df: DataFrame, key: str, column: str = "fingerprint", k: int = HASHES) -> DataFrame:
    """One fingerprint for each key from those of its parts, such as the sections of a book.

    Each task merges what it has before anything moves, so a key brings one row from each task.
    """
    def merge_batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict = {}
        for frame in frames:
            for name, parts in frame.groupby("key", dropna=False)["part"]:
                name = None if pd.isna(name) else name
                known[name] = merged([known.get(name, merged([])), *map(unpacked, parts)], k)
            if len(known) > 50_000:
                yield pd.DataFrame({"key": list(known), "part": list(map(packed, known.values()))})
                known = {}
        yield pd.DataFrame({"key": pd.Series(list(known), dtype=object), "part": list(map(packed, known.values()))})

    parts = df.select(F.col(key).alias("key"), F.col(column).alias("part"))
    partial = parts.mapInPandas(merge_batches, parts.schema)
    whole = partial.groupBy("key").applyInPandas(
        lambda g: pd.DataFrame({"key": g["key"][:1], "part": [packed(merged(map(unpacked, g["part"]), k))]}), parts.schema)
    return whole.select(F.col("key").alias(key), F.col("part").alias(column))
