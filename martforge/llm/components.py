"""Connected components of links between rows, found with joins and groupings alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import stage_table


def least_tied(alike: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each of a few rows, the least one that it is tied to by a table of which are alike, itself included."""
    root, before = rows.copy(), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(alike, root, np.iinfo(np.int64).max).min(axis=1))
    return root


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's neighbours (its larger or its smaller ones) to the least node among all of them and itself."""
    if larger:
        links = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    tied = links.join(least, "a")
    if larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    own = least.select("a", F.col("root").alias("b"))
    return tied.select(F.col("b").alias("a"), F.col("root").alias("b")).union(own).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between numbered nodes: (node, component), the component's least node.

    Nodes without links, and the least nodes themselves, have no row.  Each round ties larger
    neighbours and then smaller ones to the least node around, until every component is one star;
    the number of rounds grows with the logarithm of the longest chain.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = stage_table(_stars(_stars(links, True), False), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
