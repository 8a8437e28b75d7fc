"""How text filters interact: what each removes in every order in which they could run.

Each document is reduced to a mask of the filters that it fails.  A recursive query then extends every
prefix of filters with each filter not yet used, joins the counts of the masks, carries the bits that
were applied, and gives the new filter's figures at that place.  The work after the first pass over
the texts depends on the number of parts and filters alone, not on the number of documents.

NULL texts are empty, NULL parts are the empty string.  Of rows with equal texts the one with the
smallest doc_id is the original, the others fail as copies; a NULL doc_id comes last, and of rows equal
in both one is the original.  An empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.documents import pieces, read_table
from martforge.session import stage_table

SHORT, REPETITIVE, CAPITALS, SIGNS, COPY = 1, 2, 4, 8, 16
LETTERS = {"A": SHORT, "B": REPETITIVE, "C": CAPITALS, "D": SIGNS, "E": COPY}


@dataclass(frozen=True)
class Limits:
    """Bounds that the filters on single texts set."""

    least_words: int = 200
    least_distinct_percent: int = 50
    most_capital_percent: int = 3
    signs: str = "#$%&*|"


def failed_filters(text: str | Column, limits: Limits = Limits()) -> Column:
    """Bits of the filters on single texts that a text fails; words are separated by ASCII white space."""
    signs = np.isin(np.arange(256), list(limits.signs.encode()))

    def of(texts: pa.LargeStringArray) -> np.ndarray:
        split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
        words = split.flatten().dictionary_encode()
        real = pc.greater(pc.binary_length(words.dictionary), 0).to_numpy(zero_copy_only=False)
        codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        owner, codes = owner[real[codes]], codes[real[codes]]
        n_words = np.bincount(owner, minlength=len(texts))
        n_distinct = np.bincount(np.unique(owner << 32 | codes) >> 32, minlength=len(texts))

        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        letters = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]

        def count(chosen: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(chosen), ends - ends[0]))

        n_chars = count((letters & 0xC0) != 0x80)
        return (SHORT * (n_words < limits.least_words)
                + REPETITIVE * (100 * n_distinct < limits.least_distinct_percent * n_words)
                + CAPITALS * (100 * count((letters >= 65) & (letters <= 90)) > limits.most_capital_percent * n_chars)
                + SIGNS * (count(signs[letters]) > 0))

    @F.arrow_udf("int")
    def failed(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([of(piece) for piece in pieces(texts)])[:len(texts)].astype(np.int32))

    return failed(text)


def mask_counts(docs: DataFrame, labels: DataFrame, part: str = "lang", limits: Limits = Limits()) -> DataFrame:
    """(part, mask, n, good, toxic): documents that fail just the filters in the mask, and the labelled ones among them.

    All rows count as copies first; the original of each text is then moved to the mask without that bit.
    So a text with very many copies needs no join and is summed before it moves.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("long")).alias(c) for c in ("quality", "toxic")))
    rows = docs.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
                       failed_filters(text, limits).alias("mask")).join(marks, "doc_id", "left")
    rows = stage_table(rows.select("doc_id", "digest", F.struct(
        "part", "mask", F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")).alias("row")), "failed-filters")
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    moved = F.explode(F.array(F.struct(F.lit(0).alias("copy"), F.lit(1).alias("n")), F.struct(F.lit(COPY).alias("copy"), F.lit(-1).alias("n"))))
    counted = rows.select("row.*", F.lit(COPY).alias("copy"), F.lit(1).alias("n")).union(
        first.select("row", moved.alias("to")).select("row.*", "to.*"))
    return counted.groupBy("part", (F.col("mask") + F.col("copy")).alias("mask")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def total(what: str, where: str) -> str:
    """SQL for the sum of a count over a part's masks that meet a condition on ``c``."""
    return f"aggregate(filter(p.cells, c -> {where}), 0L, (sum, c) -> sum + c.{what})"


# one row for each part and each sequence of different filters, with the figures of its last filter
PREFIXES = f"""
WITH RECURSIVE steps (part, filters, applied, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
    SELECT part, '', 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {{parts}}
    UNION ALL
    SELECT s.part, concat(s.filters, f.letter), s.applied | f.bit,
           {total("n", "c.mask & (s.applied | f.bit) = 0")},
           {total("n", "c.mask & f.bit <> 0 AND c.mask & s.applied = 0")},
           {total("n", "c.mask & f.bit <> 0 AND c.mask & s.applied <> 0")},
           {total("n", "c.mask = f.bit")},
           {total("good", "c.mask & f.bit <> 0 AND c.mask & s.applied = 0")},
           {total("toxic", "c.mask & f.bit <> 0 AND c.mask & s.applied = 0")}
    FROM steps s JOIN {{filters}} f ON s.applied & f.bit = 0 JOIN {{parts}} p ON p.part = s.part
)
SELECT * FROM steps LIMIT ALL
"""


def every_order(counts: DataFrame, letters: dict[str, int] = LETTERS) -> DataFrame:
    """One row for each part, order of all filters and step in it, from (part, mask, n, good, toxic).

    ``letters`` names the bit of each filter.  n filters have n! orders, so this suits a handful of them.
    """
    spark = counts.sparkSession
    parts = stage_table(counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")), "mask-counts")
    filters = spark.createDataFrame(list(letters.items()), "letter string, bit int")
    prefixes = stage_table(spark.sql(PREFIXES, parts=parts, filters=filters), "filter-prefixes")
    orders = prefixes.where(F.length("filters") == len(letters)).select(
        "part", F.col("filters").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    letter = F.expr("substring(filter_order, step, 1)")
    return (orders.withColumn("filters", F.expr("left(filter_order, step)")).join(prefixes, ["part", "filters"])
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language's documents, in all 120 orders."""
    return every_order(mask_counts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
