"""Document quality: boosted trees over statistics of the whole text.

A score near 1 means a text like those labelled good.  NULL texts are scored as empty ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.documents import read_table
from martforge.llm.statistics import LINE, byte_shares, distinct, labelled_features, per_text, scored
from martforge.llm.shingles import word_codes
from martforge.llm.trees import BoostedTrees, fit_trees

LABELLED_ROWS = 20_000
KEPT_FROM = 0.3


def quality_features(texts: pa.Array) -> np.ndarray:
    """Length, kinds of characters, and how much words, pairs of words and their neighbours repeat."""
    characters, shares = byte_shares(texts)
    starts, codes, words = word_codes(texts)
    n = np.diff(starts)
    some = np.maximum(n, 1)
    last = np.zeros(len(codes), bool)
    last[starts[1:][n > 0] - 1] = True
    pair = codes.astype(np.int64) * (len(words) + 1) + np.where(last, len(words), np.roll(codes, -1))
    same = (codes == np.roll(codes, -1)) & ~last
    _, parts = byte_shares(words.cast(pa.large_string()))
    no_letter = (parts[:, 0] + parts[:, 1] + parts[:, 2] + parts[:, 8] == 0)[codes]
    return np.column_stack([
        np.log1p(characters), np.log1p(n), characters / some, shares, shares[:, LINE] * characters / some,
        distinct(starts, codes) / some, distinct(starts, pair) / some, per_text(starts, same) / some,
        per_text(starts, no_letter) / some])


def is_held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, never teaches the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> BoostedTrees:
    return fit_trees(*labelled_features(docs, labels, "quality", ~is_held_out(), rows, quality_features))


def quality_score(text: str, model: BoostedTrees) -> Column:
    return F.arrow_udf(lambda texts: pa.array(scored(texts, quality_features, model.predict)), "double")(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", is_held_out().alias("held_out"), quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEPT_FROM).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that the classifier does not reject."""
    return docs.where(quality_score("text", fit_quality(docs, labels)) >= KEPT_FROM)
