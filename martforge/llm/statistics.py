"""Statistics of whole texts that the document classifiers learn from."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.documents import pieces
from martforge.llm.shingles import mix, word_codes
from martforge.llm.trees import table

LETTER, CAPITAL, DIGIT, SPACE, LINE, SHOUT, STOP, SIGN, OTHER, REST = range(10)


def byte_kinds() -> np.ndarray:
    kinds = np.full(256, SIGN)
    for kind, members in ((LETTER, range(97, 123)), (CAPITAL, range(65, 91)), (DIGIT, range(48, 58)), (SPACE, b" \t\r"),
                          (LINE, b"\n"), (SHOUT, b"!"), (STOP, b".,;:?'\"-()"), (REST, range(128, 192)), (OTHER, range(192, 256))):
        kinds[list(members)] = kind
    return kinds


KINDS = byte_kinds()


def byte_shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Characters in each text, and the share of each kind among them (letters past ASCII are OTHER)."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    kinds = KINDS[np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]]
    owner = np.repeat(np.arange(len(texts)), np.diff(ends))
    counts = np.bincount(owner * 10 + kinds, minlength=10 * len(texts)).reshape(-1, 10)[:, :REST]
    total = counts.sum(1)
    return total, counts / np.maximum(total, 1)[:, None]


def per_text(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's words."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=float)])
    return sums[starts[1:]] - sums[starts[:-1]]


def distinct(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Number of distinct values in each text."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    _, first = np.unique(mix(mix(values.astype(np.uint64)) ^ owner.astype(np.uint64)), return_index=True)
    return np.bincount(owner[first], minlength=len(starts) - 1)


def scored(texts: pa.Array, measure: Callable[[pa.Array], np.ndarray], answer: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``answer`` of the features that ``measure`` finds, piece by piece."""
    return np.concatenate([answer(measure(piece)) for piece in pieces(texts)])[:len(texts)]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """doc_id, text and label ``y`` of at most ``rows`` usable labels; those without a value or an id are left out."""
    chosen = (labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("double").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int,
                      measure: Callable[[pa.Array], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``rows`` labelled documents, the first by a hash of their id.

    Only this bounded sample comes to the driver.
    """
    features = F.arrow_udf(lambda texts: pa.array(list(scored(texts, measure, lambda x: x)), pa.list_(pa.float64())),
                           "array<double>")
    found = (labelled_sample(docs, labels, label, usable, rows)
             .select("doc_id", "y", features("text").alias("x")).collect())
    found.sort(key=lambda row: (row["doc_id"], row["y"], row["x"]))
    return table([row["x"] for row in found]), np.array([row["y"] for row in found])
