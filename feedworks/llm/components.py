"""Connected components, inside one array and over a whole table of links."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.storage import stored


def component_roots(count: int, links: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``count`` places, the smallest place it is linked with."""
    root = np.arange(count)
    for a, b in links:
        while len(a):
            x, y = root[a], root[b]
            open_ = x != y
            a, b, x, y = a[open_], b[open_], x[open_], y[open_]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(flat := root[root], root):
                root = flat
    return root


def smallest_member(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, least)``: per node, the smallest ``least`` in its component.

    ``nodes`` has a unique ``node`` and its value ``least``; ``links`` has node
    pairs ``a, b``. Stars are contracted in turns: every node points its larger
    neighbours to its smallest one, then its smaller neighbours too. The number
    of turns grows with the logarithm of the longest chain. A node with many
    neighbours costs one row per neighbour, and minima are combined before
    they are shuffled.
    """
    edges, before = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = stored(small.where("u <> v").distinct(), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.groupBy("u").agg(F.min("v").alias("root"))
    joined = nodes.join(roots, nodes["node"] == roots["u"], "left").select(
        "node", "least", F.coalesce("root", "node").alias("root")
    )
    least = joined.groupBy("root").agg(F.min("least").alias("least"))
    return joined.drop("least").join(least, "root").select("node", "least")
