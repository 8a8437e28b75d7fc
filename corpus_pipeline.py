"""A training corpus from raw documents: filtered, deduplicated, redacted and packed.

Each stage reads the table that the one before it wrote, and works on every row of it.  Repeated rows and
other columns pass through until packing; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.bpe import tokenizer_path
from martforge.llm.documents import read_table
from martforge.llm.near_duplicates import drop_near_duplicates
from martforge.llm.packing import pack
from martforge.llm.personal_data import redact
from martforge.llm.quality import keep_good
from martforge.llm.toxicity import drop_toxic
from martforge.session import stage_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity classifier lets pass; one with a NULL or empty text is scored like any other."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier lets pass; one with a NULL or empty text is scored like any other."""
    return keep_good(docs, read_table(spark, folder, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates; texts without words, NULL ones included, are one group."""
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data replaced by its kind, and ``n_chars`` counted anew."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents with their places in sequences; a document without text is its end mark alone."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("quality", of_good_quality),
    ("near-duplicates", one_of_each_group),
    ("personal-data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus as pieces of documents with their places in training sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), f"corpus-{name}")
    return docs
