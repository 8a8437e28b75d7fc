"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are inner products of integer vectors.  Each row also keeps a one-bit code, the signs of its
vector after a random rotation, with the vector's length and its alignment with the code.  A query's
rotated components are rounded to a few bits, so that counting bits estimates its product with a code.
What the vector has beside its code is at right angles to it, so by Cauchy and Schwarz its share of the
score lies in a known interval.  Only rows whose interval reaches into the wanted scores are scored.

Anchors meet all rows in blocks of bounded size, first for their best positives, then for the negatives
in each positive's range of scores.  A block sends on no more than its own best rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import stage_table

POSITIVES, NEGATIVES = 5, 3
LEAST_PERCENT, MOST_PERCENT = 50, 95  # of the positive's score
QUERY_BITS = 6
ANCHOR_BLOCK, ROW_BLOCK = 2_048, 4_096
ANCHORS_AT_ONCE = 128


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((width, width)))[0]


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    found = np.zeros((len(vectors), width))
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    found[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return found


def words_of(bits: np.ndarray) -> np.ndarray:
    """Bits in 64-bit words, along the last axis."""
    return np.packbits(bits, axis=-1).view(np.uint64)


def coded(vector: str | Column, width: int) -> Column:
    """One-bit codes of vectors with at most ``width`` components, a multiple of 64."""
    @F.arrow_udf("code array<long>, norm double, alignment double")
    def codes(vectors: pa.Array) -> pa.Array:
        turned = matrix(vectors, width) @ rotation(width)
        code = words_of(turned >= 0).view(np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(list(code), pa.list_(pa.int64())), pa.array(np.linalg.norm(turned, axis=1)),
             pa.array(np.abs(turned).sum(axis=1) / np.sqrt(width))], ["code", "norm", "alignment"])

    return codes(vector)


def score_bounds(queries: np.ndarray, code: np.ndarray, norm: np.ndarray, alignment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of each query with each coded vector."""
    width = queries.shape[1]
    turned = queries @ rotation(width)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-9) / (2**QUERY_BITS - 1)
    levels = np.rint((turned - low) / step).astype(np.int64)
    rounding = np.abs(turned - low - step * levels).sum(axis=1, keepdims=True) / np.sqrt(width)
    hits = np.zeros((len(queries), len(code)))
    for bit in range(QUERY_BITS):
        plane = words_of(levels >> bit & 1)
        for word in range(code.shape[1]):
            hits += np.bitwise_count(plane[:, word, None] & code[:, word]) * float(1 << bit)
    ones = np.bitwise_count(code).sum(axis=1)
    along = (low * (2.0 * ones - width) + step * (2 * hits - levels.sum(axis=1, keepdims=True))) / np.sqrt(width)
    size = np.linalg.norm(queries, axis=1, keepdims=True)
    across = np.sqrt(np.maximum(size**2 - np.maximum(np.abs(along) - rounding, 0)**2, 0) * np.maximum(norm**2 - alignment**2, 0))
    radius = across + alignment * rounding + 1e-6 * (1 + size * norm)
    return alignment * along - radius, alignment * along + radius


def best(owner: np.ndarray, scores: np.ndarray, ids: np.ndarray, wanted: int) -> np.ndarray:
    """Places of each owner's first rows, higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, owner))
    owner = owner[order]
    return order[np.arange(len(order)) - np.searchsorted(owner, owner) < wanted]


def numbers(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def compared(anchors: pa.Table, rows: pa.Table, width: int, choose: Callable[..., list[np.ndarray]], names: list[str]) -> pa.Table:
    """What ``choose`` finds between a block of anchors and a block of rows, a few anchors at a time."""
    found = [np.zeros((len(names), 0), np.int64)]
    if len(anchors) and len(rows):
        vectors = matrix(rows["vector"].combine_chunks(), width)
        code = np.stack(rows["code"].to_numpy()).view(np.uint64)
        for first in range(0, len(anchors), ANCHORS_AT_ONCE):
            some = anchors.slice(first, ANCHORS_AT_ONCE)
            queries = matrix(some["vector"].combine_chunks(), width)
            low, high = score_bounds(queries, code, numbers(rows, "norm"), numbers(rows, "alignment"))
            same = numbers(some, "label")[:, None] == numbers(rows, "label")

            def score(a: np.ndarray, r: np.ndarray) -> np.ndarray:
                return np.einsum("ij,ij->i", queries[a], vectors[r]).astype(np.int64)

            found.append(np.stack(choose(some, rows, low, high, same, score)))
    return pa.table(dict(zip(names, np.concatenate(found, axis=1))))


def positives_in(anchors, rows, low, high, same, score) -> list[np.ndarray]:
    """Each anchor's best rows of its own label."""
    same &= numbers(anchors, "row")[:, None] != numbers(rows, "row")
    surely = np.where(same, low, -np.inf)
    if surely.shape[1] > POSITIVES:
        least = np.partition(surely, -POSITIVES, axis=1)[:, -POSITIVES]
    else:
        least = np.full(len(surely), -np.inf)
    a, r = np.nonzero(same & (high >= least[:, None]))
    scores, ids = score(a, r), numbers(rows, "vec_id")[r]
    top = best(a, scores, ids, POSITIVES)
    return [numbers(anchors, "row")[a[top]], numbers(anchors, "vec_id")[a[top]], numbers(rows, "row")[r[top]], ids[top], scores[top]]


def negatives_in(anchors, rows, low, high, same, score) -> list[np.ndarray]:
    """For each anchor and positive, the best rows of other labels in the positive's range of scores."""
    positives = anchors["positives"].combine_chunks()
    owner = np.repeat(np.arange(len(anchors)), pc.list_value_length(positives).to_numpy(zero_copy_only=False))
    members = positives.flatten()
    goal, name = (members.field(k).to_numpy() for k in ("score", "positive"))
    least = np.full(len(anchors), np.inf)
    most = -least
    np.minimum.at(least, owner, goal * LEAST_PERCENT / 100)
    np.maximum.at(most, owner, goal * MOST_PERCENT / 100)
    a, r = np.nonzero(~same & (high >= least[:, None]) & (low <= most[:, None]))
    scores = score(a, r)
    near = (scores >= least[a]) & (scores <= most[a])
    a, r, scores = a[near], r[near], scores[near]
    # pair each survivor with its anchor's positives, which stand side by side
    first, each = np.searchsorted(owner, a), np.bincount(owner, minlength=len(anchors))[a]
    pair = np.repeat(np.arange(len(a)), each)
    p = first[pair] + np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
    fits = (LEAST_PERCENT * goal[p] <= 100 * scores[pair]) & (100 * scores[pair] <= MOST_PERCENT * goal[p])
    pair, p = pair[fits], p[fits]
    ids = numbers(rows, "vec_id")[r[pair]]
    top = best(p, scores[pair], ids, NEGATIVES)
    return [name[p[top]], numbers(rows, "row")[r[pair[top]]], ids[top], scores[pair[top]]]


def meet(anchors: DataFrame, rows: DataFrame, width: int, choose: Callable, columns: list[str]) -> DataFrame:
    """``choose`` between every block of anchors and every block of rows."""
    n_anchors, n_rows = (1 + df.count() // size for df, size in ((anchors, ANCHOR_BLOCK), (rows, ROW_BLOCK)))

    def dealt(df: DataFrame, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        return df.withColumn(names[0], F.pmod(F.xxhash64("row"), F.lit(own))).withColumn(
            names[1], F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    keys = ("anchor_block", "row_block")
    return dealt(anchors, n_anchors, n_rows, keys).groupBy(*keys).cogroup(
        dealt(rows, n_rows, n_anchors, keys[::-1]).groupBy(*keys)).applyInArrow(
        partial(compared, width=width, choose=choose, names=columns), ", ".join(f"{c} long" for c in columns))


def first_by(df: DataFrame, key: str, score: str, *ties: str, wanted: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc(score), *ties)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor's best positives, the best rows of other labels that score 50 to 95 percent as high.

    ``vectors`` has vec_id, label and an integer array ``vector``; rows with a NULL in any of them take no part.
    Shorter vectors count as filled up with zeros.  Scores are exact below 2**53.  Repeated rows are rows of
    their own, so a copy of an anchor can be its positive.  An empty table gives no rows.
    """
    columns = ["vec_id", "label", "vector"]
    sound = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"),
                           is_anchor.alias("is_anchor")).dropna(subset=columns).where(~F.exists("vector", F.isnull))
    width = -(-(sound.agg(F.max(F.size("vector"))).first()[0] or 1) // 64) * 64
    rows = stage_table(sound.select(F.monotonically_increasing_id().alias("row"), *columns, "is_anchor", coded("vector", width).alias("c"))
                       .select("row", *columns, "is_anchor", "c.*"), "coded-vectors")
    anchors = rows.where("is_anchor").select("row", *columns)
    rows = rows.drop("is_anchor")
    near = meet(anchors, rows, width, positives_in, ["row", "anchor_id", "positive_row", "positive_id", "positive_score"])
    positives = stage_table(first_by(near, "row", "positive_score", "positive_id", "positive_row", wanted=POSITIVES)
                            .drop("rank").withColumn("positive", F.monotonically_increasing_id()), "positives")
    aims = positives.groupBy("row").agg(F.collect_list(F.struct("positive", F.col("positive_score").alias("score"))).alias("positives"))
    found = meet(stage_table(anchors.join(aims, "row"), "anchor-aims"), rows, width, negatives_in, ["positive", "negative_row", "negative_id", "negative_score"])
    return (first_by(found, "positive", "negative_score", "negative_id", "negative_row", wanted=NEGATIVES)
            .join(positives, "positive").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
