"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors at the median of a random projection, again and again.  Vectors near a
cut go to both sides (spill), so that close ones seldom part, and several trees catch those that do.
The trees are fitted on a bounded sample and index every vector.  Vectors of one leaf and one label
are compared exactly, in blocks of bounded size.  A pair that shares several leaves is counted in the
first of them alone.  A block sends on one row for each vector, never its pairs.

Equal vectors of one label are one from the start, and count as many links as they have copies.

Vectors without a label, or that are NULL, zero or hold a NULL or non-finite component, link with
nothing, and neither do vectors of different lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.components import components, least_tied
from martforge.llm.documents import even_sample, read_table
from martforge.session import stage_table

LIKENESS = 0.93
TREES = 5
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 1_000
SPILL = 0.5  # of the spread that a pair at the threshold has on a random projection


@dataclass
class Forest:
    """Nodes of all trees; ``left`` is the first of a node's two children, 0 for a leaf."""

    roots: list[int]
    normals: np.ndarray
    cuts: np.ndarray
    left: np.ndarray
    margin: float

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) pairs: each vector's leaves in every tree."""
        row = np.tile(np.arange(len(vectors)), len(self.roots))
        node, found = np.repeat(self.roots, len(vectors)), []
        while len(row):
            ended = self.left[node] == 0
            found.append((row[ended], node[ended]))
            row, node = row[~ended], node[~ended]
            side = np.einsum("ij,ij->i", vectors[row], self.normals[node]) - self.cuts[node]
            low, high = side < self.margin, side >= -self.margin
            row, node = np.concatenate([row[low], row[high]]), np.concatenate([self.left[node[low]], self.left[node[high]] + 1])
        return tuple(np.concatenate(x) for x in zip(*found))


def fit_forest(sample: np.ndarray, leaf_rows: int, trees: int = TREES, likeness: float = LIKENESS) -> Forest:
    """Trees whose leaves hold at most ``leaf_rows`` of the sample, unless a split would part next to none of them."""
    width, random = sample.shape[1], np.random.default_rng(7)
    margin = SPILL * np.sqrt((2 - 2 * likeness) / max(width, 1))
    normals, cuts, left = [np.zeros(width)] * trees, [0.0] * trees, [0] * trees
    waiting = [(tree, np.arange(len(sample))) for tree in range(trees)]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) <= leaf_rows:
            continue
        normal = random.standard_normal(width)
        normal /= np.linalg.norm(normal)
        side = sample[rows] @ normal
        cut = float(np.median(side))
        low, high = rows[side < cut + margin], rows[side >= cut - margin]
        if max(len(low), len(high)) > 0.9 * len(rows):
            continue
        normals[node], cuts[node], left[node] = normal, cut, len(left)
        waiting += [(len(left), low), (len(left) + 1, high)]
        normals += [np.zeros(width)] * 2
        cuts += [0.0, 0.0]
        left += [0, 0]
    return Forest(list(range(trees)), np.array(normals).reshape(len(left), width), np.array(cuts), np.array(left), margin)


def units(vectors: list, width: int | None = None) -> np.ndarray:
    """Vectors of length 1 in double precision, cut or filled with zeros to ``width``."""
    if width is not None:
        vectors = [np.pad(np.asarray(v, float)[:width], (0, max(0, width - len(v)))) for v in vectors]
    found = np.array(list(vectors), float) if len(vectors) else np.zeros((0, width or 1))
    found = found / np.maximum(np.abs(found).max(axis=1, initial=0), 1e-300)[:, None]
    return found / np.maximum(np.linalg.norm(found, axis=1), 1e-300)[:, None]


def compare_block(group: pd.DataFrame) -> pd.DataFrame:
    """For each vector of a block: how many it links with that no earlier leaf holds too, and the least it is tied to."""
    leaf, one, other = group[["leaf", "one", "other"]].iloc[0]
    vectors, rows = units(group["vector"].tolist()), group["row"].to_numpy()
    alike = vectors @ vectors.T >= LIKENESS
    np.fill_diagonal(alike, False)
    if one != other:
        alike &= group["block"].to_numpy()[:, None] != group["block"].to_numpy()
    sizes = group["leaves"].map(len).to_numpy()
    leaves = np.concatenate(group["leaves"].tolist())
    owner = np.repeat(np.arange(len(group)), sizes)[leaves < leaf]
    names, place = np.unique(leaves[leaves < leaf], return_inverse=True)
    inside = np.zeros((len(group), len(names)), np.float32)
    inside[owner, place] = 1
    links = (alike & (inside @ inside.T == 0)) @ group["copies"].to_numpy()
    root = least_tied(alike, rows)
    linked = alike.any(axis=1)
    return pd.DataFrame({"row": rows[linked], "links": links[linked], "root": root[linked]})


def link_vectors(vectors: DataFrame) -> DataFrame:
    """(row, n_links, component) of every linked vector, from (row, label, vector, copies) of the comparable ones.

    A link to a vector counts once for each of its copies.
    """
    total = vectors.count()
    sample = even_sample(vectors, ["row"], SAMPLE_ROWS, total).select("vector").collect()
    if not sample:
        return vectors.select("row", F.lit(0).cast("long").alias("n_links"), F.col("row").alias("component"))
    widths = pd.Series([len(r["vector"]) for r in sample])
    width = int(widths.mode()[0])
    forest = fit_forest(units([r["vector"] for r in sample], width), max(8, BLOCK_ROWS * len(sample) // total))

    @F.arrow_udf("array<int>")
    def leaves_of(column: pa.Array) -> pa.Array:
        row, leaf = forest.leaves(units(column.to_pylist(), width))
        order = np.lexsort((leaf, row))
        ends = np.searchsorted(row[order], np.arange(len(column) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf[order].astype(np.int32)))

    indexed = stage_table(vectors.withColumn("leaves", leaves_of("vector")).withColumn("width", F.size("vector")), "vector-leaves")
    placed = indexed.withColumn("leaf", F.explode("leaves"))
    key = ["leaf", "label", "width"]
    sizes = placed.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocked = placed.join(sizes, key).withColumn("block", F.pmod(F.hash("row"), "blocks"))
    met = blocked.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *key, "row", "vector", "copies", "leaves", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
    found = stage_table(met.groupBy(*key, "one", "other").applyInPandas(compare_block, "row long, links long, root long"), "vector-links")
    groups = components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    return (found.groupBy("row").agg(F.sum("links").alias("n_links")).join(groups, F.col("row") == F.col("node"), "left")
            .select("row", "n_links", F.coalesce("component", "row").alias("component")))


def with_copies(rows: DataFrame) -> DataFrame:
    """Comparable vectors with the ``first`` row that has the same label and vector, and the number of such rows.

    Only hashes of 128 bits are grouped, so that a vector with very many copies costs no more than others.
    """
    key = ["label", "code", "check"]
    coded = rows.withColumn("code", F.xxhash64("vector")).withColumn("check", F.xxhash64(F.lit("second"), "vector"))
    return coded.join(coded.groupBy(*key).agg(F.min("row").alias("first"), F.count("*").alias("copies")), key).drop("code", "check")


def embedding_duplicates(embeddings: DataFrame) -> DataFrame:
    """One row for each vector: how many others it links with, its component's least vec_id, and whether it is that one."""
    rows = stage_table(embeddings.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label",
                                         F.col("embedding").alias("vector")), "vectors")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & sound & F.exists("vector", lambda x: x != 0), F.lit(False))
    copies = stage_table(with_copies(rows.where(usable)).select(
        "row", "vec_id", "first", "copies", "label", F.when(F.col("row") == F.col("first"), F.col("vector")).alias("vector")), "vector-copies")
    linked = link_vectors(copies.where("row = first").select("row", "label", "vector", "copies"))
    known = (copies.select("vec_id", "first", "copies").union(rows.where(~usable).select("vec_id", "row", F.lit(1).cast("long")))
             .join(linked.withColumnRenamed("row", "first"), "first", "left")
             .select("vec_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
                     F.coalesce("component", "first").alias("component")))
    names = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return known.join(names, "component").select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings of the corpus."""
    return embedding_duplicates(read_table(spark, folder, "embeddings"))
