"""Groups of linked items: inside one task with numpy, and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.llm.storage import stage


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` for every i, in place.

    ``label`` holds for each item the smallest item of its group; it starts as
    ``np.arange(n)``.
    """
    while True:
        left, right = label[a], label[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(label, higher := label[label]):
            label[:] = higher


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b), in either direction -> (node, component) with the smallest node reachable.

    Nodes that are the smallest of their component are left out, and so are rows with
    a NULL.  Every pass hangs each node's larger neighbours below its smallest one, then
    does the same with the smaller neighbours, until only stars remain; the number of
    passes grows with the logarithm of the longest path.  No pass brings a component
    together in one task: each is an aggregation and an equi-join.
    """
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                  .distinct(), "links")
    mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
    while mark[0]:
        both = edges.unionAll(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        lowest = both.groupBy("node").agg(F.least(F.min("component"), "node").alias("low"))
        large = (both.where("component > node").join(lowest, "node")
                 .select(F.col("component").alias("node"), F.col("low").alias("component")).distinct())
        lowest = large.groupBy("node").agg(F.min("component").alias("low"))
        small = large.join(lowest, "node")
        edges = stage(small.select("node", F.col("low").alias("component"))
                      .unionAll(small.where("component > low").select(F.col("component").alias("node"), F.col("low").alias("component")))
                      .distinct(), "links")
        before, mark = mark, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if mark == before:
            break
    return edges
