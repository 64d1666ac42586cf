"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import materialised


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``size`` points over the links ``a[i] - b[i]``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; ``root`` is the smallest node reachable.

    Each round links all larger neighbours of a node to the smallest node around it, then does the
    same for its smaller neighbours, until every node hangs on its root alone. A round joins links
    with one minimum a node: minima are combined before the shuffle, and a node with very many links
    is split over tasks by the adaptive join. Rounds grow with the logarithm of the longest chain.
    """
    edges = materialised(links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("v > u").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        lowest = both.groupBy("v").agg(F.min("u").alias("low")).select(F.col("v").alias("u"), F.least("v", "low").alias("low"))
        # Larger neighbours of u move to the smallest node around u.
        larger = edges.join(lowest, "u").select("v", F.col("low").alias("u")).distinct()
        lowest = larger.groupBy("v").agg(F.min("u").alias("low"))
        # v and its smaller neighbours move to the smallest of them.
        smaller = larger.join(lowest, "v").select(F.explode(F.array("u", "v")).alias("v"), F.col("low").alias("u")).where("v > u").distinct()
        edges = materialised(smaller)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("v").alias("node"), F.col("u").alias("root")).unionByName(edges.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct())
